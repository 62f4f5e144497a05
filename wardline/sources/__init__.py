"""Data sources and sinks: warehouses, databases, table stores and scratch storage."""
