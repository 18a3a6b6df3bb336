"""Instants and day counts.

Reports run at one explicit instant, a timestamp without time zone. Day counts
are calendar midnights crossed, which is ``datediff`` on dates.
"""

from __future__ import annotations

import calendar
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_lit(as_of: str | Column) -> Column:
    """The reporting instant as a TIMESTAMP_NTZ literal (ISO text in).

    A column is passed through unchanged: plans that evaluate several instants
    at once carry the instant as a column of the data.
    """
    if isinstance(as_of, Column):
        return as_of
    datetime.fromisoformat(as_of)
    return F.lit(as_of).cast("timestamp_ntz")


def at_instants(df, instants: list[str], date_col: str, name: str = "as_of"):
    """One copy of each row per instant at or after its ``date_col`` (none when
    the date is NULL), the instant in column ``name``.

    A row dated before all instants is seen at every one of them; the copies
    are made by a generator inside one scan, not by a join.
    """
    ts = F.array(*[as_of_lit(t) for t in instants])
    return df.withColumn(name, F.explode(F.filter(ts, lambda i: i >= F.col(date_col))))


def at_first_instant(df, instants: list[str], date_col: str, name: str = "as_of"):
    """Each row once, with the first instant at or after its ``date_col`` in column ``name``;
    rows without a date or dated after all instants are left out."""
    first = F.coalesce(*[F.when(F.col(date_col) <= as_of_lit(t), as_of_lit(t)) for t in sorted(instants)])
    return df.withColumn(name, first).where(F.col(name).isNotNull())


def midnights_between(start: Column, end: Column) -> Column:
    """Calendar midnights from ``start`` to ``end`` (negative when end is earlier)."""
    return F.datediff(end.cast("date"), start.cast("date"))


def month_end_instants(as_of: str, months: int) -> list[str]:
    """Noon on the last day of each of the ``months`` months ending with as_of's month."""
    t = datetime.fromisoformat(as_of)
    out = []
    year, month = t.year, t.month
    for _ in range(months):
        last = calendar.monthrange(year, month)[1]
        out.append(f"{year:04d}-{month:02d}-{last:02d} 12:00:00")
        month -= 1
        if month == 0:
            year, month = year - 1, 12
    return sorted(out)
