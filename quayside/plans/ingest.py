"""Loading daily archives into typed tables, malformed lines kept apart."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.operators.merge import PartitionedTable
from quayside.sources.archives import archive_lines
from quayside.sources.news import NEWS_FEED_SCHEMA

#: Columns of a line of a news archive; the load day comes from the archive's name.
NEWS_LINE = T.StructType(NEWS_FEED_SCHEMA.fields[:-1])


def typed_lines(lines: DataFrame, schema: T.StructType, sep: str = "\t") -> DataFrame:
    """``lines`` (load_day, line) with a column for each field of ``schema``, all NULL unless the
    line has exactly as many fields. Empty fields and values that do not fit their type are NULL."""
    fields = F.split("line", sep, -1)
    whole = F.size("fields") == len(schema)
    columns = [
        F.when(whole, F.nullif(F.get("fields", F.lit(i)), F.lit(""))).try_cast(f.dataType).alias(f.name)
        for i, f in enumerate(schema.fields)
    ]
    return lines.withColumn("fields", fields).select("load_day", "line", whole.alias("whole"), *columns)


class ArchiveTable:
    """Rows of daily archives and their malformed lines, both partitioned by load day."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType = NEWS_LINE):
        self.spark, self.schema = spark, schema
        self.rows = PartitionedTable(spark, f"{folder.rstrip('/')}/rows", "load_day")
        self.quarantine = PartitionedTable(spark, f"{folder.rstrip('/')}/quarantine", "load_day")

    def load(self, archives: str) -> DataFrame:
        """Load every archive under ``archives`` and report each: (load_day, rows, malformed, error).

        An archive replaces its day, so loading it again changes nothing. One that cannot be read
        gives its error and leaves its day as it was, and the other days load all the same.
        """
        lines = archive_lines(self.spark, archives)
        read = typed_lines(lines.where("error IS NULL"), self.schema).persist(StorageLevel.MEMORY_AND_DISK)
        counts = read.where("line IS NOT NULL").groupBy("load_day").agg(
            F.count_if("whole").alias("rows"), F.count_if(~F.col("whole")).alias("malformed")
        )
        failed = lines.where("error IS NOT NULL").select("load_day", "error")
        days = read.select("load_day").distinct()
        report = days.join(counts, "load_day", "left").fillna(0).withColumn("error", F.lit(None).cast("string"))
        # One row for each archive.
        outcome = report.unionByName(failed, allowMissingColumns=True).collect()
        loaded = [r.load_day for r in outcome if r.error is None]
        self.rows.replace_partitions(read.where("line IS NOT NULL AND whole").drop("line", "whole"), loaded)
        self.quarantine.replace_partitions(read.where("line IS NOT NULL AND NOT whole").select("line", "load_day"), loaded)
        read.unpersist()
        return self.spark.createDataFrame(outcome, "load_day date, rows long, malformed long, error string")

    def read(self) -> DataFrame:
        """The typed rows of all days."""
        return self._stored(self.rows, self.schema.fields)

    def malformed(self) -> DataFrame:
        """The whole lines (load_day, line) that had too few or too many fields."""
        return self._stored(self.quarantine, [T.StructField("line", T.StringType())])

    def _stored(self, table: PartitionedTable, fields: list[T.StructField]) -> DataFrame:
        schema = T.StructType([T.StructField("load_day", T.DateType()), *fields])
        if not table.exists():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(table.path).select(*schema.names)
