"""Integer bitsets stored as rows of 64-bit words.

Nearby integers share a word, which reduces the number of rows in a join or shuffle. ``bit_or``
computes the union and ``bit_count`` the cardinality; both are exact.
"""

from wardline.functions.text import Sql


def word(value: Sql) -> Sql:
    """Return the index of the 64-bit word for an integer."""
    return f"shiftright({value}, 6)"


def bit_mask(value: Sql) -> Sql:
    """Return a mask with only this integer's bit set."""
    return f"shiftleft(1L, int(({value}) & 63))"


def holds(bits: Sql, value: Sql) -> Sql:
    """Check whether an integer's bit is set in its word. A null word is treated as empty."""
    return f"(({bits} & {bit_mask(value)}) <> 0) IS TRUE"
