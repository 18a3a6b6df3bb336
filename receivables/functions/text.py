"""Text comparison rules of the ledger.

The ledger stores CHAR-style keys, so equality ignores trailing blanks while
leading blanks stay significant. Codes (categories, document types) also ignore
case. Some reports trim both ends of a key before matching; that is ``trim_key``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode white space plus the four
# ASCII separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"


def key(col: str | Column) -> Column:
    """Key as compared by the ledger: trailing blanks removed."""
    return F.rtrim(F.col(col) if isinstance(col, str) else col)


def trim_key(col: str | Column) -> Column:
    """Key with blanks removed at both ends."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def code(col: str | Column) -> Column:
    """Code as compared by the ledger: trailing blanks removed, upper case."""
    return F.upper(key(col))


def strip_ws(col: str | Column) -> Column:
    """White space removed at both ends, as Python's ``str.strip``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, rf"(?U)^{_WS}+|{_WS}+$", "")


def contains_any(col: str | Column, patterns: tuple[str, ...]) -> Column:
    """True when the text holds any pattern, ignoring case; NULL text counts as a match.

    With no patterns nothing matches, except NULL text.
    """
    c = F.upper(F.col(col) if isinstance(col, str) else col)
    hits = [c.contains(p.upper()) for p in patterns]
    any_hit = reduce(lambda a, b: a | b, hits) if hits else F.lit(False)
    return F.coalesce(any_hit, F.lit(True)) if hits else c.isNull()
