"""Column expressions shared by the jobs. All are Spark built-ins, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field(c: str | Column, sep: str, index: int) -> Column:
    """Field ``index`` (from 0) of a delimited string, NULL when absent.

    ``sep`` is a literal; ``get`` returns NULL past the end instead of raising.
    """
    import re

    return F.get(F.split(col_of(c), re.escape(sep)), index)


PLAIN_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def finite_double(c: str | Column) -> Column:
    """Text to double; NaN, infinities and anything but a plain decimal number become NULL."""
    x = col_of(c)
    d = F.when(x.rlike(PLAIN_NUMBER), x.try_cast("double"))
    return F.when(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(d)


def nan_to_null(c: str | Column) -> Column:
    """NaN in a float column becomes NULL; other values keep their type."""
    x = col_of(c)
    return F.when(F.isnan(x), F.lit(None)).otherwise(x)


def yyyymmdd_to_date(c: str | Column) -> Column:
    """A ``yyyyMMdd`` integer (or text) as a date; NULL unless it is a real calendar day."""
    s = col_of(c).cast("string")
    return F.when(F.length(s) == 8, F.try_to_date(s, "yyyyMMdd"))


def date_to_yyyymmdd(c: str | Column) -> Column:
    return F.date_format(col_of(c), "yyyyMMdd").cast("int")


def duration_days(start: str | Column, end: str | Column) -> Column:
    """Elapsed time in fractional days (seconds / 86400); NULL when either end is NULL."""
    micros = F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))
    return micros / F.lit(86_400_000_000.0)


def proper_case(c: str | Column) -> Column:
    """Upper-case the first character of the whole string and lower-case the rest.

    Unlike ``initcap`` this does not work per word: 'united STATES' gives 'United states'.
    """
    x = col_of(c)
    return F.concat(F.upper(F.substring(x, 1, 1)), F.lower(F.substring(x, 2, 1 << 30)))


def clean_email(c: str | Column) -> Column:
    """Trimmed, lower-cased address when it has an '@' followed later by a '.', else NULL."""
    x = col_of(c)
    return F.when(x.like("%@%.%"), F.lower(F.trim(x)))


def join_text(cols: Sequence[str | Column], sep: str = " ") -> Column:
    """Concatenation in which any NULL part makes the result NULL (unlike concat_ws)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(col_of(c))
    return F.concat(*parts)


def first_word(c: str | Column) -> Column:
    return F.substring_index(col_of(c), " ", 1)


def shorten(c: str | Column, n: int, suffix: str = "...") -> Column:
    """Cut text longer than ``n`` characters and mark the cut."""
    x = col_of(c)
    return F.when(F.length(x) > n, F.concat(F.substring(x, 1, n), F.lit(suffix))).otherwise(x)


def safe_ratio(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """``scale * num / den`` in double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(col_of(num).cast("double") * F.lit(scale), col_of(den).cast("double"))


def percent(num: str | Column, den: str | Column) -> Column:
    return safe_ratio(num, den, 100.0)


def round_cents(c: str | Column) -> Column:
    """Money to 2 places, half away from zero, on the stored decimal value.

    The double is read as the decimal it prints as (4 places in the inputs), so 1.005
    becomes 1.01 exactly as a decimal calculator would give.
    """
    return F.round(col_of(c).cast("decimal(20,4)"), 2).cast("double")


def to_cents(c: str | Column) -> Column:
    """Money rounded to cents as an exact long number of cents."""
    return (F.round(col_of(c).cast("decimal(20,4)"), 2) * 100).cast("long")


def cents_ratio(cents: str | Column, count: str | Column) -> Column:
    """``cents / count`` rounded half away from zero to whole cents, as a double in units.

    Integer arithmetic keeps it exact, so averages of money agree with any exact engine.
    """
    s, n = col_of(cents).cast("long"), col_of(count).cast("long")
    mag = F.floor((F.abs(s) * 2 + n) / (n * 2)).cast("long")
    q = F.when(s < 0, -mag).otherwise(mag)
    return F.when(n > 0, q.cast("double") / F.lit(100.0))


def strip_chars(c: str | Column, pattern: str = r"[\s-]") -> Column:
    """Text with every match of ``pattern`` removed (by default spaces and dashes)."""
    return F.regexp_replace(col_of(c), pattern, "")


def shift_day(c: str | Column, days: int) -> Column:
    """The date ``days`` later (negative for earlier); the clock is never read here."""
    return F.date_add(col_of(c), days)
