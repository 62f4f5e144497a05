"""Registry code definitions and their mappings to output columns."""
