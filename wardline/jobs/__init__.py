"""Batch jobs that write and update tables. Each is safe to rerun after an interruption."""
