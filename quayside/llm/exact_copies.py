"""Exact deduplication by a stream with keyed state that never expires.

Each distinct text is one key of a RocksDB state store: its digest, with the row that stays so far
(length, id and the file that holds it) and the number of copies. New files can arrive at any
time. Digests only nominate copies: the full text of each is compared with that of the row that
stays, and texts that merely share a digest are told apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.frames import stored
from quayside.sources.tables import new_workspace

#: State on disk, without room reserved for each of its many partitions.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
FILES_PER_BATCH = 1000


def without_spaces(text: Column) -> Column:
    """The text without space, tab, line feed, vertical tab, form feed and return; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def update_groups(arriving: DataFrame, folder: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Runs the stream ``arriving`` (doc_id, text, file) until its present input is used up, and
    returns (digest, best, group_size) of every text seen so far.

    State and results are in ``folder``: a further call with the same folder goes on from there,
    also after a failure. ``best`` orders by length, longest first, then by smallest id.
    """
    spark = arriving.sparkSession
    text = F.coalesce("text", F.lit(""))
    groups = arriving.select(
        digest(without_spaces(text)).alias("digest"),
        F.struct((-F.length(text)).alias("shorter"), F.col("doc_id").alias("keep_id"), "file").alias("row"),
    ).groupBy("digest").agg(F.min("row").alias("best"), F.count(F.lit(1)).alias("group_size"))

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/groups/batch={batch}")

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = (
            groups.writeStream.outputMode("update")
            .option("checkpointLocation", f"{folder}/state")
            .trigger(availableNow=True)
            .foreachBatch(write)
            .start()
        )
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    kind = "digest string, best struct<shorter: int, keep_id: bigint, file: string>, group_size bigint, batch bigint"
    latest = F.max_by(F.struct("best", "group_size"), "batch").alias("now")
    return spark.read.schema(kind).parquet(f"{folder}/groups").groupBy("digest").agg(latest).select("digest", "now.*")


def mark_copies(docs: DataFrame, groups: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for each row of ``docs`` (doc_id, text).

    Equal texts, white space aside, are one group; the longest original, then the smallest id
    stays. Null and empty texts are equal. Of rows with the same id and text all are marked alike.
    """
    plain = without_spaces(F.col("text"))
    rows = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("chars"), plain.alias("plain")).withColumn(
        "digest", digest(F.col("plain"))
    )
    grouped = rows.join(groups.select("digest", "best.keep_id", "group_size"), "digest")
    grouped = stored(
        grouped.select(
            "doc_id", "digest", "keep_id", "group_size", sha256(F.col("plain")).alias("text_sha256"), "chars",
            F.when(F.col("group_size") > 1, F.col("plain")).alias("plain"),
        ),
        "copies",
    )
    copies = grouped.where("group_size > 1")
    staying = copies.where("doc_id = keep_id").select("digest", F.col("plain").alias("kept_text")).dropDuplicates(["digest"])
    shared = copies.join(staying, "digest").where("plain != kept_text").select("digest").distinct()
    told_apart = copies.join(shared, "digest", "left_semi")
    exact = told_apart.groupBy("plain").agg(
        F.min(F.struct((-F.col("chars")).alias("shorter"), "doc_id")).getField("doc_id").alias("keep_id"),
        F.count(F.lit(1)).alias("group_size"),
    )
    result = ["doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"]
    return (
        grouped.join(shared, "digest", "left_anti")
        .select(*result)
        .unionByName(told_apart.drop("keep_id", "group_size").join(exact, "plain").select(*result))
    )


def exact_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies of which, white space aside."""
    path = f"{tables_dir.rstrip('/')}/documents.parquet"
    docs = spark.read.parquet(path).select("doc_id", "text")
    arriving = spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
    # As a pattern the path may name a single file as well as a folder of them.
    arriving = arriving.parquet(path[:-1] + "[t]")
    arriving = arriving.select("doc_id", "text", F.col("_metadata.file_path").alias("file"))
    groups = update_groups(arriving, new_workspace(spark, "exact-copies"))
    return mark_copies(docs, groups)
