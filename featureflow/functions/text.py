"""Tokens of a text line.

A line is split on the single space character U+0020 only; empty pieces (from
leading, trailing or doubled spaces) are dropped. Tabs, punctuation, case and
Unicode form stay inside tokens, so tokens compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(value: Column | str = "value") -> Column:
    """array<string> of the line's non-empty space-separated pieces."""
    c = F.col(value) if isinstance(value, str) else value
    # limit -1 keeps every piece; the regex is a literal space (no trimming of tabs).
    return F.filter(F.split(c, " ", -1), lambda t: t != F.lit(""))
