"""Operators that prepare text corpora for language model training.

Operators read only the specified columns, so an input table may have additional columns with any
name. Null text is treated as empty, and invalid UTF-8 bytes are read as U+FFFD.
"""
