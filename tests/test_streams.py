"""Streamed loads keep their checkpoint between runs and end equal to the batch result."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from quayside.plans import news
from quayside.sources.files import write_days
from quayside.sources.news import conform_news
from quayside.sources.tables import new_workspace
from quayside.streaming.loads import stream_news
from tests.compare import normalise


def _rows(df, cols):
    return normalise([tuple(r) for r in df.select(*cols).collect()])


def test_news_stream_resumes_from_checkpoint(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/news_feed.parquet")
    pages = spark.read.parquet(f"{sf0001}/news_pages.parquet")
    lo, hi = feed.agg(F.min("extraction_date"), F.max("extraction_date")).first()
    mid = lo + (hi - lo) // 2
    ws = new_workspace(spark, "t-stream")
    pipe = news.NewsPipeline(spark, ws)
    pipe.seed_progress(lo)
    write_days(conform_news(feed.where(F.col("extraction_date") <= F.lit(mid))), f"{ws}/landing", "extraction_date")
    stream_news(pipe, f"{ws}/landing", pages, f"{ws}/checkpoint", days_per_batch=30)
    assert pipe.progress.last_day(news.NEWS_REPORT) == mid
    # Later days arrive; the next run consumes only them.
    write_days(conform_news(feed.where(F.col("extraction_date") > F.lit(mid))), f"{ws}/landing", "extraction_date")
    stream_news(pipe, f"{ws}/landing", pages, f"{ws}/checkpoint", days_per_batch=30)
    assert pipe.progress.last_day(news.NEWS_REPORT) == hi
    assert _rows(pipe.report.read(), news.REPORT_COLUMNS) == _rows(news.report_rows(spark, sf0001), news.REPORT_COLUMNS)
