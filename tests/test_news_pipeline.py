"""The cleaned table, top stories, backfill and progress against SQL and the page scanner."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quayside.plans import clinical, news
from tests.compare import assert_same_rows, duckdb_rows
from tests.test_functions import scan_paragraphs


def test_clean_rank_rows_and_page_text(spark, sf001):
    cleaned = news.news_clean_rank_job(spark, sf001)
    assert_same_rows(cleaned.drop("content", "fetch_error"), sf001, news.CLEAN_RANK_WITHOUT_PAGES_SQL)
    pages = spark.read.parquet(f"{sf001}/news_pages.parquet").collect()
    latest = {}
    for p in pages:
        if p.url not in latest or p.fetched_at > latest[p.url].fetched_at:
            latest[p.url] = p
    for r in cleaned.collect():
        page = latest.get(r.source_url) if r.rank <= 3 else None
        want_content = " ".join(scan_paragraphs(page.html)) if page is not None and page.html is not None else None
        assert r.content == want_content
        assert r.fetch_error == (page.fetch_error if page is not None else None)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_top_stories_without_summary(spark, request, folder):
    tables = request.getfixturevalue(folder)
    df = news.top_story_report_job(spark, tables)
    assert_same_rows(df.drop("summary"), tables, news.TOP_STORIES_WITHOUT_SUMMARY_SQL)
    assert df.where("summary IS NULL").count() == 0


def test_backfill_twice_loads_nothing_new(spark, sf0001):
    import datetime

    from quayside.sources.tables import new_workspace

    feed = spark.read.parquet(f"{sf0001}/news_feed.parquet")
    lo, hi = feed.agg(F.min("extraction_date"), F.max("extraction_date")).first()
    ws = new_workspace(spark, "t-backfill")
    pipe = news.NewsPipeline(spark, ws)
    status = news.backfill_status(pipe, feed, lo - datetime.timedelta(days=2), hi, f"{ws}/load_log")
    summary = news.backfill_summary(status).first()
    assert summary.missing_days >= 2 and summary.loaded_days > 0
    before = pipe.raw_rows().count()
    news.backfill_status(pipe, feed, lo, hi, f"{ws}/load_log").collect()
    assert pipe.raw_rows().count() == before
    assert spark.read.parquet(f"{ws}/load_log").count() == summary.loaded_days


def test_progress_state_after_all_loads(spark, sf0001):
    state = {r.table_name: r.last_update_date for r in news.load_progress_state_job(spark, sf0001).collect()}
    feed_max = duckdb_rows(sf0001, "SELECT max(extraction_date) FROM news_feed")[1][0][0]
    geo_max = duckdb_rows(sf0001, "SELECT max(extraction_date) FROM geo_events")[1][0][0]
    assert state == {"raw_news": feed_max, "clean_news": feed_max, "news_report": feed_max, "raw_events": geo_max}


def test_approximate_quartiles_rank_bound(spark, sf001):
    got = {r.admission_type: r for r in clinical.stay_quantiles_approx_job(spark, sf001).collect()}
    cols, rows = duckdb_rows(sf001, f"SELECT admission_type, {clinical.LOS_SQL} AS x FROM admissions WHERE dischtime IS NOT NULL")
    groups: dict = {}
    for t, x in rows:
        groups.setdefault(t, []).append(x)
    assert set(got) == set(groups)
    for t, xs in groups.items():
        xs.sort()
        n = len(xs)
        assert got[t].n == n
        for p, v in ((0.25, got[t].q25), (0.5, got[t].median), (0.75, got[t].q75)):
            ranks = [i + 1 for i, x in enumerate(xs) if abs(x - v) < 1e-9]
            # An integer rank can be 0.5 from a fractional p * n, more than 0.01 * n in small
            # groups, so one position is the least error any returned value can have there.
            assert ranks and min(abs(r - p * n) for r in ranks) <= max(1.0, 0.01 * n)
