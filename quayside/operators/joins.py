"""Join shapes used across the jobs, each one Spark join with the right type.

None of them multiplies fact rows: dimensions are joined on their key, membership tests use
semi or anti joins, and flags join to distinct keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich(fact: DataFrame, dim: DataFrame, key: str | Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Left join that brings chosen dimension columns onto every fact row."""
    keys = [key] if isinstance(key, str) else list(key)
    return fact.join(dim.select(*keys, *cols), keys, "left")


def enrich_many(fact: DataFrame, dims: Sequence[tuple[DataFrame, str | Sequence[str], Sequence[str]]]) -> DataFrame:
    """Successive left joins, e.g. diagnoses with admissions and then patients."""
    out = fact
    for dim, key, cols in dims:
        out = enrich(out, dim, key, cols)
    return out


def restrict_to(df: DataFrame, cohort: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows whose key occurs in the cohort (semi join: cohort repeats never duplicate rows)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.join(cohort.select(*keys), keys, "left_semi")


def exclude(df: DataFrame, cohort: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows whose key does not occur in the cohort (anti join)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.join(cohort.select(*keys), keys, "left_anti")


def flag_membership(df: DataFrame, cohort: DataFrame, key: str | Sequence[str], name: str) -> DataFrame:
    """A boolean column: the row's key occurs in the cohort; row count is unchanged."""
    keys = [key] if isinstance(key, str) else list(key)
    marks = cohort.select(*keys).distinct().withColumn("_member", F.lit(True))
    return df.join(marks, keys, "left").withColumn(name, F.coalesce("_member", F.lit(False))).drop("_member")


def decode(
    fact: DataFrame, dictionary: DataFrame, keys: Sequence[str], title: str, broadcast_limit: int = 5_000_000
) -> DataFrame:
    """Left join to a code dictionary on all ``keys``; the dictionary is broadcast once its
    row count is checked against ``broadcast_limit``."""
    d = dictionary.select(*keys, title).dropDuplicates(list(keys))
    if d.count() <= broadcast_limit:
        d = F.broadcast(d)
    return fact.join(d, list(keys), "left")
