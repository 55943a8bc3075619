"""Landing and publishing tables: one folder per day, catalog tables, appends, JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_days(df: DataFrame, path: str, day_col: str) -> None:
    """One folder per day; rewriting a day replaces only that day's folder."""
    (
        df.hint("rebalance", day_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(path)
    )


def read_day(spark: SparkSession, path: str, day_col: str, day) -> DataFrame:
    """One staged day, read through partition pruning."""
    from pyspark.sql import functions as F

    return spark.read.parquet(path).where(F.col(day_col) == F.lit(day))


def create_table(df: DataFrame, name: str, path: str) -> None:
    """Create or replace a catalog table stored at ``path``."""
    df.write.mode("overwrite").option("path", path).saveAsTable(name)


def append(df: DataFrame, path: str) -> None:
    """Blind append: rerunning it duplicates rows, so only use it for logs."""
    df.write.mode("append").parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Staging results are views; the caller reads them back by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def read_csv(spark: SparkSession, path: str, schema, sep: str = ",", header: bool = True) -> DataFrame:
    return spark.read.schema(schema).option("sep", sep).option("header", header).csv(path)


def read_database(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """A relational table read in parallel ranges of a numeric key; filters push down."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions)
        )
    return reader.load()
