"""Reading the input tables and the job's own work area."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<base_dir>/<name>.parquet``; Catalyst prunes columns and pushes
    filters into the scan, so callers just select what they use."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, name: str, where: str | None = None, **params) -> DataFrame:
    """A catalog table, optionally filtered by a SQL predicate with named parameters
    (``where="d >= :start", start=day``); values are bound, never pasted into the text."""
    if where is None:
        return spark.table(name)
    return spark.sql(f"SELECT * FROM {name} WHERE {where}", args=params)


def typed_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` in its order and types, and ``cast_error``: NULL, or which value
    of the row does not fit its type. Such a value becomes NULL instead of ending the job."""
    delivered = {f.name: f.dataType for f in df.schema.fields}
    errors = [
        F.when(
            F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(),
            F.concat(F.lit(f"{f.name} is not {f.dataType.simpleString()}: "), F.col(f.name).cast("string")),
        )
        for f in schema.fields
        if delivered[f.name] != f.dataType
    ]
    columns = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*columns, F.coalesce(*errors, F.lit(None).cast("string")).alias("cast_error"))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It comes from ``spark.checkpoint.dir``. Only a local session without that setting gets
    a fresh temporary folder, because on a cluster a machine-local folder would not be
    visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="quayside-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    root = shared_root(spark)
    path = f"{root.rstrip('/')}/quayside/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
