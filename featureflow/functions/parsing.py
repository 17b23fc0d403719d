"""Lenient reading of numbers that arrive as text.

Raw loads keep every cell as text. A cell counts as an integer when, trimmed of
spaces, it is an optional sign, digits and an optional '.' followed by digits; its
integer part is the value (' 7 ' -> 7, '-65.7' -> -65, '208500.00' -> 208500). Any
other text ('NA', '', '1e3'), NULL, and values outside the target width are missing.
Everything is a built-in expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sign and digits, then an optional fraction: group 1 is the integer part.
INTEGER_TEXT = r"^([+-]?[0-9]+)([.][0-9]+)?\z"

_WIDTH_TYPES = {32: "int", 64: "bigint"}


def integer_part_text(col: Column | str) -> Column:
    """The integer-part text of a lenient integer, or NULL when the cell is not one."""
    c = F.col(col) if isinstance(col, str) else col
    part = F.regexp_extract(F.trim(c), INTEGER_TEXT, 1)
    return F.when(part != "", part)


def lenient_int(col: Column | str, bits: int = 32) -> Column:
    """Read text as an integer of ``bits`` width; anything else becomes NULL."""
    return integer_part_text(col).try_cast(_WIDTH_TYPES[bits])


def is_na_marker(col: Column | str) -> Column:
    """True when the cell is the text 'NA' once surrounding spaces are trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c) == "NA"
