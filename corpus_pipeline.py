"""From raw documents to training shards, in five stages.

Each stage takes (spark, docs, tables_dir) and gives back documents; ``run`` applies them to the
``documents`` table, writing the result of each as Parquet for the next.

Documents keep all their columns, whatever their names, up to the last stage, which replaces columns
called size, shard and slot. Null and empty texts are scored, compared and mixed as texts without
words. Repeated rows stay or go together; no documents give no shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.contamination import find_leaks
from quayside.llm.frames import column, stored
from quayside.llm.mixing import mix_sources
from quayside.llm.near_copies import near_copies
from quayside.llm.quality import score_quality
from quayside.llm.shards import shard_by_bytes
from quayside.sources.tables import read_table


#: Columns that the stages read.
READ = {"doc_id", "text", "source"}


def set_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns that no stage reads renamed, so that no result can replace them."""
    return docs.select(*[column(c).alias(c if c in READ else f"own column {i}") for i, c in enumerate(docs.columns)])


def own_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` out of what a stage made of ``set_apart(docs)``."""
    return result.select(*[column(c if c in READ else f"own column {i}").alias(c) for i, c in enumerate(docs.columns)])


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, learnt from ``labels``, holds for good."""
    scored = score_quality(set_apart(docs), read_table(spark, tables_dir, "labels"))
    return own_columns(scored.where("score >= 0.5"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one of the smallest id."""
    dropped = near_copies(docs.select("doc_id", "text")).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*[column(c) for c in docs.columns])


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    found = find_leaks(set_apart(docs), read_table(spark, tables_dir, "benchmark"))
    return own_columns(found.where(F.size("leaks") == 0), docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, once or twice."""
    mixed = mix_sources(set_apart(docs))
    return own_columns(mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("repeats")))), docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their shard, one of 40 of nearly equal bytes, and their slot in it."""
    return shard_by_bytes(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sharded training documents made from ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
