"""Shared DataFrame helpers of the corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.tables import new_workspace

#: Separator characters of words: space, tab, line feed, vertical tab, form feed, return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Settings of steps that run at once: shuffle files go as soon as the step is done, and Python
#: workers get a few MB at a time, however long the rows are.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def column(name: str) -> Column:
    """A top-level column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed(df: DataFrame, **work: Column) -> DataFrame:
    """The whole row as one struct ``doc`` beside work columns, so that no input column can
    clash with them."""
    row = F.struct(*[column(c) for c in df.columns]).alias("doc")
    return df.select(row, *[expr.alias(name) for name, expr in work.items()])


def unpacked(df: DataFrame, names: list[str], *added: str) -> list[Column]:
    """Columns that undo ``packed``: the input's own ``names`` and the ``added`` work columns.
    An input column of the same name as an added one gives way to it."""
    taken = {a.lower() for a in added}
    kept = [F.col("doc").getField(n).alias(n) for n in names if n.lower() not in taken]
    return [*kept, *[F.col(a) for a in added]]


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """The session with ``STEP_SETTINGS``, and with its own settings again afterwards."""
    before = {name: spark.conf.get(name, None) for name in STEP_SETTINGS}
    try:
        for name, value in STEP_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def stored(df: DataFrame, name: str, *parts: str) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared folder and read back: later steps
    reuse it, and a lost executor costs no recomputation. ``parts`` are columns whose values get
    folders of their own."""
    spark = df.sparkSession
    path = f"{new_workspace(spark, name)}/rows"
    with step_settings(spark):
        df.write.partitionBy(*parts).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
