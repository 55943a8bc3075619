"""Mixing the sources of a corpus to target weights.

Each source's rows get hash-random keys. Sums of their sizes over key ranges, and within a range
over its sorted rows, give every row the number of words before it in its source's random order.
A source's budget is cut at that running sum; a budget beyond the source's size repeats it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.frames import column, packed, stored, unpacked, word_count
from quayside.sources.tables import read_table

#: Rows that one key range of a source holds on average; results do not depend on it.
RANGE_ROWS = 20_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeats: float) -> DataFrame:
    """Adds ``target`` to one row per source (source, name, source_size).

    Sources in code point order, null last, take the weights in turn and split ``share`` of the
    whole size by them. No target exceeds ``max_repeats`` times its source; what is cut off goes
    to the others by weight. With the sources sorted by cap over weight, the capped ones come
    first; the level, words per weight, that the rest can share is highest where they end.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    whole = Window.partitionBy()
    ranked = (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(max_repeats))
        .withColumn("budget", F.sum("source_size").over(whole) * float(share))
        .withColumn("fill", F.col("cap") / F.col("weight"))
    )
    by_fill = Window.orderBy("fill", F.asc_nulls_last("source"))
    before, rest = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    levels = ranked.withColumn("level", level)
    target = F.least("cap", F.max("level").over(whole) * F.col("weight"))
    return levels.select("source", "name", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: float = 2.0,
    id_col: str = "doc_id",
    source_col: str = "source",
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """The rows of ``docs`` with ``size`` (words), ``source_size``, ``target`` and ``repeats``:
    how many times the mix takes the row (0: not at all).

    Each source's taken words differ from its target by at most half of one document. A null
    source is a source of its own; null and empty texts have no words and cost nothing. The
    same input and seed give the same mix. Input columns of the four names are replaced.
    """
    size = word_count(F.col("text")) if size is None else size
    row_id = column(id_col)
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_id), 1)
    # A key without nulls: the join below and the sums after it then share one exchange.
    source = column(source_col).cast("string")
    named = F.coalesce(F.concat(F.lit("="), source), F.lit(""))
    rows = packed(docs, size=size, name=named, key=key, row_id=row_id)
    # Sizes are needed twice; as a narrow table they are taken from the texts once.
    slim = stored(docs.select(source.alias("source"), named.alias("name"), key.alias("key"), size.alias("size")), "mix-sizes")
    sizes = slim.groupBy("source", "name").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    sizes = stored(sizes, "mix-sources")
    n = sizes.agg(F.sum("rows")).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(1, n / RANGE_ROWS))))
    rows, slim = (d.withColumn("range", F.shiftright("key", 63 - bits) if bits else F.lit(0).cast("long")) for d in (rows, slim))
    earlier = Window.partitionBy("name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = slim.groupBy("name", "range").agg(F.sum("size").alias("n"))
    ranges = ranges.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    targets = source_targets(sizes.drop("rows"), weights, share, max_repeats)
    planned = rows.join(ranges.join(targets.drop("source"), "name"), ["name", "range"])
    running = Window.partitionBy("name", "range").orderBy("key", "row_id").rowsBetween(Window.unboundedPreceding, -1)
    mixed = planned.withColumn("before", F.coalesce(F.sum("size").over(running), F.lit(0)))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.col("target") - epochs * F.col("source_size")
    extra = (F.col("offset") + F.col("before") + F.col("size") / 2 <= left) & (left > 0)
    mixed = mixed.withColumn("repeats", (epochs + extra.cast("int")).cast("int"))
    return mixed.select(*unpacked(mixed, docs.columns, "size", "source_size", "target", "repeats"))


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, weighted 3, 1, 2 in turn."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mixed = mix_sources(docs, size=F.col("words"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).cast("long").alias("taken")
    )
