"""Upserts and inserts on date-partitioned Parquet tables, as DataFrame transforms.

Parquet has no MERGE, so a merge rewrites only the partitions it touches: the new content of
those partitions is staged, then swapped in with a dynamic partition overwrite. A partition
whose rows all moved to a later partition is cleared with a static partition overwrite. The
design is single-writer; every step is idempotent, so a rerun after a failure converges.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_SEP = "\u001f"


def null_safe_key(cols: Sequence[str | Column]) -> Column:
    """SHA-256 over several columns, NULL-safe: NULL and '' give different keys.

    Joining on one hash column instead of many wide text columns keeps the shuffle narrow.
    """
    parts = []
    for c in cols:
        x = F.col(c) if isinstance(c, str) else c
        parts.append(F.when(x.isNull(), F.lit("\u0000")).otherwise(F.concat(F.lit("v"), x.cast("string"))))
    return F.sha2(F.concat_ws(KEY_SEP, *parts), 256)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def _remove_own_path(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this run created; never used on caller paths."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(jpath, True)


def _sql_literal(value) -> str:
    import datetime

    if isinstance(value, datetime.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


@dataclass
class PartitionedTable:
    """A Parquet table partitioned by one column, rewritten partition by partition."""

    spark: SparkSession
    path: str
    partition_col: str
    # Rows are sorted by this column within each written file, so Parquet row-group ranges
    # stay tight and filters on it (pushed to the scan) skip most row groups.
    cluster_col: str | None = None

    def _clustered(self, df: DataFrame) -> DataFrame:
        out = df.hint("rebalance", self.partition_col)
        return out.sortWithinPartitions(self.partition_col, self.cluster_col) if self.cluster_col else out

    def exists(self) -> bool:
        return _path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def _catalog_name(self) -> str:
        return "quayside_t_" + uuid.uuid5(uuid.NAMESPACE_URL, self.path).hex

    def replace_partitions(self, df: DataFrame, touched: Sequence | None = None, reads_self: bool = False) -> None:
        """Make each partition in ``touched`` (default: those present in ``df``) hold exactly
        the rows of ``df`` for it.

        When ``df`` reads this table it is staged first, since Spark cannot overwrite a path
        it is reading. REBALANCE lets AQE size each partition's files and split a skewed one.
        """
        part = self.partition_col
        stage = None
        if reads_self:
            stage = f"{self.path.rstrip('/')}_staging_{uuid.uuid4().hex[:12]}"
            self._clustered(df).write.mode("overwrite").partitionBy(part).parquet(stage)
            source = self.spark.read.schema(df.schema).parquet(stage).select(*df.columns)
        else:
            source = df.persist(StorageLevel.MEMORY_AND_DISK)
        present = {r[0] for r in source.select(part).distinct().collect()}
        if present:
            (
                self._clustered(source)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(part)
                .parquet(self.path)
            )
        if touched is not None:
            on_disk = self._partitions_on_disk()
            emptied = [v for v in touched if v not in present and str(v) in on_disk]
            if emptied:
                self._clear(emptied, df.schema)
        if stage is not None:
            _remove_own_path(self.spark, stage)
        else:
            source.unpersist()

    def _partitions_on_disk(self) -> set[str]:
        if not self.exists():
            return set()
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        prefix = self.partition_col + "="
        names = [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]
        return {n[len(prefix):] for n in names if n.startswith(prefix)}

    def _clear(self, values: Sequence, schema: T.StructType) -> None:
        """Empty whole partitions with a static partition overwrite that writes no rows."""
        name = self._catalog_name()
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"PARTITIONED BY ({self.partition_col}) LOCATION '{self.path}'"
        )
        self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        cols = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema.fields
            if f.name != self.partition_col
        )
        for v in values:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION ({self.partition_col} = {_sql_literal(v)}) "
                f"SELECT {cols} WHERE 1 = 0"
            )
        self.spark.sql(f"REFRESH TABLE {name}")


def split_batch(
    batch: DataFrame,
    key_col: str,
    version_col: str,
    row_cols: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Resolve one batch of delivered rows into (winners, conflicts).

    Within one load day identical rows count once; different rows sharing a key on the same
    day are conflicts and are not loaded. Across days the latest non-conflicting day wins.
    One shuffle by key serves both windows, since (key, day) clustering is satisfied by it.
    """
    row_hash = null_safe_key(list(row_cols))
    by_key = batch.withColumn("_row_hash", row_hash).repartition(key_col)
    w_day = Window.partitionBy(key_col, version_col)
    flagged = by_key.withColumn(
        "_conflict", F.min("_row_hash").over(w_day) != F.max("_row_hash").over(w_day)
    )
    conflicts = flagged.where("_conflict").drop("_row_hash", "_conflict")
    clean = flagged.where(~F.col("_conflict"))
    w_latest = Window.partitionBy(key_col).orderBy(F.col(version_col).desc())
    winners = (
        clean.withColumn("_n", F.row_number().over(w_latest))
        .where("_n = 1")
        .drop("_row_hash", "_conflict", "_n")
    )
    return winners, conflicts


def upsert_latest(
    table: PartitionedTable,
    incoming: DataFrame,
    key_col: str,
    version_col: str,
    prune: Column | None = None,
) -> list:
    """Upsert one-row-per-key ``incoming`` into ``table``; the greater version wins.

    Stored rows lose to incoming rows of the same or a later version, so replaying a batch
    or an old day leaves the table unchanged. ``prune`` narrows the scan of stored keys
    (e.g. to the batch's dates). Returns the partitions that were rewritten.
    """
    spark = table.spark
    part = table.partition_col
    incoming = incoming.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not table.exists():
            touched = [r[0] for r in incoming.select(part).distinct().collect()]
            table.replace_partitions(incoming, touched)
            return touched
        stored = table.read()
        stored_keys = stored.where(prune) if prune is not None else stored
        stored_keys = stored_keys.select(key_col, F.col(version_col).alias("_old_v"), F.col(part).alias("_old_p"))
        inc_keys = incoming.select(key_col, F.col(version_col).alias("_new_v"))
        matched = stored_keys.join(inc_keys, key_col).persist(StorageLevel.MEMORY_AND_DISK)
        beaten = matched.where(F.col("_old_v") > F.col("_new_v")).select(key_col)
        winners = incoming.join(beaten, key_col, "left_anti")
        replaced = matched.where(F.col("_old_v") <= F.col("_new_v")).select(key_col, "_old_p")
        touched_rows = (
            replaced.select(F.col("_old_p").alias("p"))
            .unionByName(winners.select(F.col(part).alias("p")))
            .distinct()
            .collect()
        )
        touched = sorted(r[0] for r in touched_rows)
        if not touched:
            matched.unpersist()
            return []
        kept = stored.where(F.col(part).isin(touched)).join(
            replaced.select(key_col), key_col, "left_anti"
        )
        table.replace_partitions(kept.unionByName(winners.select(*stored.columns)), touched, reads_self=True)
        matched.unpersist()
        return touched
    finally:
        incoming.unpersist()


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is not in the target: the rows an insert-only merge adds."""
    return source.join(target.select(*keys).distinct(), list(keys), "left_anti")


def upsert_frames(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The table after replacing matched rows with source rows and inserting the rest.

    Keys compare NULL-safely. Source keys must be unique.
    """
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(source[k])
        cond = c if cond is None else cond & c
    kept = target.join(source, cond, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """SQL UPDATE as a projection: matching rows take the new values; no match is a no-op."""
    return df.withColumns({c: F.when(predicate, v).otherwise(F.col(c)) for c, v in assignments.items()})
