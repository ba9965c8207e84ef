"""Column expressions for comma-separated export lines.

The format has no header and no quoting: every comma separates fields, so a
quoted field holding a comma is simply one field too many.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest string a table stores; longer text is cut to this many characters.
MAX_STRING_LENGTH = 128

# Characters trimmed from both ends of a field: every code point up to U+0020.
LOW_CHARACTERS = "".join(chr(i) for i in range(0x21))

INT_SHAPE = "\\A[+-]?[0-9]+\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def remove_cr(line: Column | str) -> Column:
    """Drop every CR of the line."""
    return F.translate(_col(line), "\r", "")


def split_fields(line: Column | str) -> Column:
    """All comma-separated fields, empty ones included."""
    return F.split(_col(line), ",", -1)


def trim_low(text: Column | str) -> Column:
    """Trim characters up to U+0020 (controls, tabs, blanks) from both ends."""
    return F.btrim(_col(text), F.lit(LOW_CHARACTERS))


def strict_int(text: Column | str) -> Column:
    """The 32-bit integer spelled by `text` (optional sign, decimal digits), else NULL.

    '+5' is 5; '1.5', '1e3', '0x1F', '12a', '' and out-of-range values are NULL.
    """
    text = _col(text)
    return F.when(text.rlike(INT_SHAPE), text.try_cast("int"))


def cut(text: Column | str, max_len: int = MAX_STRING_LENGTH) -> Column:
    """Keep the first `max_len` characters."""
    return F.substring(_col(text), 1, max_len)
