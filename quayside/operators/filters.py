"""Row filters and load stamps shared by the loads and the analyses."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stamp_load(df: DataFrame, day: datetime.date, clock: datetime.datetime | None = None) -> DataFrame:
    """Adds ``extraction_date`` (the processed day) and ``last_modified`` (the job clock,
    the processed day at midnight unless given)."""
    when = clock or datetime.datetime.combine(day, datetime.time())
    return df.withColumns(
        {"extraction_date": F.lit(day).cast("date"), "last_modified": F.lit(when).cast("timestamp_ntz")}
    )


def filter_dates(
    df: DataFrame, col: str, start: datetime.date | None = None, end: datetime.date | None = None, closed: str = "both"
) -> DataFrame:
    """Date range filter on a plain column, so it reaches the scan. ``closed`` is 'both',
    'left' (half-open [start, end)), 'right' or 'neither'; a missing bound is open."""
    c = F.col(col)
    cond = F.lit(True)
    if start is not None:
        cond = cond & ((c >= F.lit(start)) if closed in ("both", "left") else (c > F.lit(start)))
    if end is not None:
        cond = cond & ((c <= F.lit(end)) if closed in ("both", "right") else (c < F.lit(end)))
    return df.where(cond)


def filter_codes(df: DataFrame, col: str, codes: Sequence) -> DataFrame:
    """Membership filter; a single code is an equality test."""
    codes = list(codes)
    return df.where(F.col(col) == F.lit(codes[0]) if len(codes) == 1 else F.col(col).isin(codes))


def drop_missing(df: DataFrame, cols: Sequence[str], placeholders: Sequence[str] = ("nan",)) -> DataFrame:
    """Rows without NULLs in ``cols``, placeholder texts such as 'nan' counting as missing."""
    cond = F.lit(True)
    for c in cols:
        x = F.col(c)
        cond = cond & x.isNotNull()
        if placeholders and df.schema[c].dataType.typeName() == "string":
            cond = cond & ~x.isin(list(placeholders))
    return df.where(cond)
