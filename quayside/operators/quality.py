"""Data-quality checks. Each check counts offending rows (or, for uniqueness, repeated
values); zero is a pass. Checks are lazy DataFrames, so many of them run as one job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _result(name: str, failures: Column, frame: DataFrame) -> DataFrame:
    return frame.agg(failures.cast("long").alias("failures")).select(F.lit(name).alias("test"), "failures")


def check_unique(df: DataFrame, col: str, name: str) -> DataFrame:
    """Non-NULL values that occur more than once (counted once each)."""
    repeated = df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)
    return _result(name, F.count(F.lit(1)), repeated)


def check_not_null(df: DataFrame, col: str, name: str) -> DataFrame:
    return _result(name, F.count_if(F.col(col).isNull()), df)


def check_accepted(df: DataFrame, col: str, allowed: Sequence[str], name: str) -> DataFrame:
    """Values outside ``allowed``; NULL passes and matching is case-sensitive."""
    return _result(name, F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(list(allowed))), df)


def check_negative(df: DataFrame, col: str, name: str) -> DataFrame:
    """Values below zero; NULL passes."""
    return _result(name, F.count_if(F.col(col) < 0), df)


def check_rule(df: DataFrame, violation: Column, name: str) -> DataFrame:
    """Rows for which ``violation`` is true; NULL passes."""
    return _result(name, F.count_if(F.coalesce(violation, F.lit(False))), df)


def offending_rows(df: DataFrame, violation: Column) -> DataFrame:
    """The rows a rule rejects, for inspection."""
    return df.where(F.coalesce(violation, F.lit(False)))


def model_checks(df: DataFrame, model: str, specs: Sequence[tuple]) -> DataFrame:
    """All row-level checks of one table in one aggregation pass, one row per check.

    ``specs`` holds (column, kind[, allowed]) with kind 'not_null', 'accepted' or
    'negative'; each becomes ``model.column.kind``. Uniqueness needs its own grouping and
    stays with ``check_unique``.
    """
    conds = []
    for spec in specs:
        col, kind = spec[0], spec[1]
        x = F.col(col)
        if kind == "not_null":
            cond = x.isNull()
        elif kind == "accepted":
            cond = x.isNotNull() & ~x.isin(list(spec[2]))
        elif kind == "negative":
            cond = F.coalesce(x < 0, F.lit(False))
        else:
            raise ValueError(f"unknown check kind {kind!r}")
        conds.append((f"{model}.{col}.{kind}", cond))
    one = df.agg(*[F.count_if(c).alias(f"_c{i}") for i, (_, c) in enumerate(conds)])
    pairs = F.array(*[F.struct(F.lit(n).alias("test"), F.col(f"_c{i}").cast("long").alias("failures"))
                      for i, (n, _) in enumerate(conds)])
    return one.select(F.explode(pairs).alias("_t")).select("_t.test", "_t.failures")


def run_checks(checks: Sequence[DataFrame]) -> DataFrame:
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.withColumn("passed", F.col("failures") == 0)


def check_field_counts(lines: DataFrame, sep: str, expected: int, line_col: str = "line") -> DataFrame:
    """Raw delimited lines that do not split into exactly ``expected`` fields; counting on
    the raw text (before parsing) is what lets a ragged row be seen at all."""
    import re

    return lines.where(F.size(F.split(F.col(line_col), re.escape(sep))) != expected)
