"""Labelled datasets, gradient-boosted trees, and scoring with externally trained models."""
