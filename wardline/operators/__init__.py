"""Generic DataFrame operators, independent of specific clinical codes.

All operators assume skewed data, where a single key may account for a large share of the rows.
"""
