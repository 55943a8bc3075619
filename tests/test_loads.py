"""Laws of the stored loads: reruns change nothing, day-by-day equals one batch, a stop
between writing and recording progress is repaired by the next run, and a missing
progress entry is an error."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from quayside.plans import news
from quayside.sources.tables import new_workspace
from tests.compare import normalise


def _rows(df, cols):
    return normalise([tuple(r) for r in df.select(*cols).collect()])


def test_news_raw_rerun_and_batches_agree(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/news_feed.parquet")
    first = feed.agg(F.min("extraction_date")).first()[0]
    whole = news.NewsPipeline(spark, new_workspace(spark, "t-news-whole"))
    whole.seed_progress(first)
    whole.catch_up(feed, through=news.RAW_NEWS)
    want = _rows(whole.raw_rows(), news.RAW_NEWS_COLUMNS)

    weekly = news.NewsPipeline(spark, new_workspace(spark, "t-news-weekly"))
    weekly.seed_progress(first)
    weekly.catch_up(feed, through=news.RAW_NEWS, days_per_batch=45)
    assert _rows(weekly.raw_rows(), news.RAW_NEWS_COLUMNS) == want

    # Replaying every delivered row again, and one old day on its own, changes nothing.
    weekly.load_raw_batch(feed)
    weekly.load_raw_batch(feed.where(F.col("extraction_date") == F.lit(first)))
    assert _rows(weekly.raw_rows(), news.RAW_NEWS_COLUMNS) == want
    assert weekly.progress.last_day(news.RAW_NEWS) == feed.agg(F.max("extraction_date")).first()[0]


def test_news_restart_after_unrecorded_day(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/news_feed.parquet")
    first, last = feed.agg(F.min("extraction_date"), F.max("extraction_date")).first()
    mid = first + (last - first) // 2
    pipe = news.NewsPipeline(spark, new_workspace(spark, "t-news-stop"))
    pipe.seed_progress(first)
    pages = spark.read.parquet(f"{sf0001}/news_pages.parquet")
    pipe.catch_up(feed.where(F.col("extraction_date") <= F.lit(mid)), pages, through=news.NEWS_REPORT, last_day=mid)
    # A stop after writing the next day but before recording it.
    nxt = mid + datetime.timedelta(days=1)
    dates = pipe.load_raw_batch(feed.where(F.col("extraction_date") == F.lit(nxt)))
    pipe.refresh_clean(dates, spark.read.parquet(f"{sf0001}/news_pages.parquet"))
    assert pipe.progress.next_day(news.RAW_NEWS) == nxt
    pipe.catch_up(feed, spark.read.parquet(f"{sf0001}/news_pages.parquet"), through=news.NEWS_REPORT)
    full = news.report_rows(spark, sf0001)
    assert _rows(pipe.report.read(), news.REPORT_COLUMNS) == _rows(full, news.REPORT_COLUMNS)


def test_moved_key_clears_its_old_partition(spark):
    from quayside.operators.merge import PartitionedTable, upsert_latest

    table = PartitionedTable(spark, new_workspace(spark, "t-move") + "/t", "day")
    d1, d2 = datetime.date(2024, 1, 1), datetime.date(2024, 1, 2)
    upsert_latest(table, spark.createDataFrame([(1, "a", d1)], "k long, v string, day date"), "k", "day")
    upsert_latest(table, spark.createDataFrame([(1, "b", d2)], "k long, v string, day date"), "k", "day")
    assert [tuple(r) for r in table.read().select("k", "v", "day").collect()] == [(1, "b", d2)]
    # An older version arriving late loses to the stored newer one.
    upsert_latest(table, spark.createDataFrame([(1, "old", d1)], "k long, v string, day date"), "k", "day")
    assert [tuple(r) for r in table.read().select("k", "v", "day").collect()] == [(1, "b", d2)]


FIRST_DAY = datetime.date(2024, 3, 1)


def _feed(spark, counts_by_day, pub_date="20240301"):
    """Made-up articles: per load day, the counts of its rows, each row with its own number of articles."""
    rows = [
        (pub_date, n, counts, "PORT;", None, None, None, "1,2,3,4,5,6", None, "a.example", "https://a.example/1",
         FIRST_DAY + datetime.timedelta(days=day))
        for day, rows_of_day in counts_by_day.items()
        for n, counts in rows_of_day
    ]
    columns = "pub_date string, numarts int, counts string, themes string, locations string, persons string, " \
        "organizations string, tone string, cameoeventids string, sources string, sourceurls string, extraction_date date"
    return spark.createDataFrame(rows, columns)


def test_run_takes_the_next_day_and_records_each_day(spark):
    feed = _feed(spark, {0: [(1, "a")], 1: [(2, "b")], 3: [(3, "c")]})
    pipe = news.NewsPipeline(spark, new_workspace(spark, "t-next-day"))
    pipe.seed_progress(FIRST_DAY)
    pipe.run(feed, through=news.RAW_NEWS)
    assert pipe.raw_rows().count() == 1
    assert pipe.progress.last_day(news.RAW_NEWS) == FIRST_DAY
    pipe.catch_up(feed, through=news.RAW_NEWS)
    assert pipe.raw_rows().count() == 3
    recorded = pipe.progress.records().where(f"table_name = '{news.RAW_NEWS}'")
    assert recorded.count() == 1 + 3  # the starting point and one record for each load day
    pipe.progress.advance(news.RAW_NEWS, [FIRST_DAY])
    assert pipe.progress.last_day(news.RAW_NEWS) == FIRST_DAY + datetime.timedelta(days=3)


def test_late_day_is_still_loaded(spark):
    days = {0: [(1, "a")], 2: [(3, "c")]}
    pipe = news.NewsPipeline(spark, new_workspace(spark, "t-late-day"))
    pipe.seed_progress(FIRST_DAY)
    pipe.catch_up(_feed(spark, days), through=news.RAW_NEWS)
    pipe.run(_feed(spark, days | {1: [(2, "b")]}), through=news.RAW_NEWS)
    assert pipe.raw_rows().count() == 3
    assert pipe.progress.last_day(news.RAW_NEWS) == FIRST_DAY + datetime.timedelta(days=2)


def test_malformed_value_is_quarantined(spark):
    feed = _feed(spark, {0: [(1, "a")]}).union(_feed(spark, {1: [(2, "b")]}, pub_date="March"))
    ws = new_workspace(spark, "t-malformed")
    pipe = news.NewsPipeline(spark, ws)
    status = news.backfill_status(pipe, feed, FIRST_DAY, FIRST_DAY + datetime.timedelta(days=2), f"{ws}/log")
    assert [r.status for r in status.orderBy("load_day").collect()] == ["loaded", "loaded", "missing"]
    assert [r.reject_reason for r in pipe.quarantine.read().collect()] == ["pub_date is not int: March"]
    assert pipe.raw_rows().count() == 1


def test_failed_day_leaves_the_others_and_is_tried_again(spark, monkeypatch):
    feed = _feed(spark, {0: [(1, "a")], 1: [(2, "b")], 2: [(3, "c")]})
    ws = new_workspace(spark, "t-failed-day")
    pipe = news.NewsPipeline(spark, ws)
    load = pipe.load_raw_batch

    def failing(batch):
        if not batch.where("numarts = 2").isEmpty():
            raise RuntimeError("made-up storage error")
        return load(batch)

    last = FIRST_DAY + datetime.timedelta(days=2)
    monkeypatch.setattr(pipe, "load_raw_batch", failing)
    status = news.backfill_status(pipe, feed, FIRST_DAY, last, f"{ws}/log")
    assert [r.status for r in status.orderBy("load_day").collect()] == ["loaded", "failed", "loaded"]
    monkeypatch.undo()
    status = news.backfill_status(pipe, feed, FIRST_DAY, last, f"{ws}/log")
    assert [r.status for r in status.orderBy("load_day").collect()] == ["loaded"] * 3
    assert pipe.raw_rows().count() == 3
