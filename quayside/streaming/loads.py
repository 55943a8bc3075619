"""The daily loads as Structured Streaming jobs over a landing folder of load days.

The stream tells which load days have new files; its checkpoint remembers the files it has seen.
Those days are then read whole from the landing folder, in ascending order, and go through the same
idempotent loads as the batch jobs, so it does not matter how a day's rows are split over files. A
day's folder should be complete when it lands. Progress is recorded last, and replaying a batch
after a failure rewrites the same rows. No watermark is used: late corrections must overwrite, not
be dropped.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quayside.sources.events import GEO_EVENTS_SCHEMA
from quayside.sources.news import NEWS_FEED_SCHEMA


def stream_load_days(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    load_days: Callable[[DataFrame, list[datetime.date]], None],
    checkpoint: str,
) -> None:
    """Pass the landing table and its load days with new files to ``load_days``, then stop."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = sorted(r[0] for r in batch.distinct().collect() if r[0] is not None)
        if days:
            load_days(spark.read.parquet(landing), days)

    new_files = spark.readStream.schema(schema).parquet(landing).select("extraction_date")
    query = (
        new_files.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_news(pipeline, landing: str, pages: DataFrame, checkpoint: str, days_per_batch: int | None = None) -> None:
    """Take the load days now in ``landing`` through the raw, cleaned and report tables."""

    def load(feed: DataFrame, days: list[datetime.date]) -> None:
        pipeline.load_days(feed, days, pages, days_per_batch=days_per_batch)

    stream_load_days(pipeline.spark, landing, NEWS_FEED_SCHEMA, load, checkpoint)


def stream_events(pipeline, landing: str, checkpoint: str, days_per_batch: int | None = None) -> None:
    """Take the event load days now in ``landing`` into the raw table and its summary."""

    def load(events: DataFrame, days: list[datetime.date]) -> None:
        pipeline.load_days(events, days, days_per_batch)

    stream_load_days(pipeline.spark, landing, GEO_EVENTS_SCHEMA, load, checkpoint)
