"""Port news: raw load, cleaning and ranking, the weighted daily report and the disruption
score, plus the theme series built from the same articles.

The set-based functions (``latest_articles``, ``clean_articles``, ``weighted_report`` ...)
are pure DataFrame transforms. ``NewsPipeline`` runs them as stored, date-partitioned tables
with a progress table, one batch of load days at a time.
"""

from __future__ import annotations

import datetime
import logging
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.columns import field, finite_double
from quayside.functions.html import paragraph_list, paragraph_text
from quayside.operators.merge import PartitionedTable, _path_exists, split_batch, upsert_latest
from quayside.sources.news import (
    ARTICLE_KEY,
    NEWS_FEED_SCHEMA,
    RAW_NEWS_COLUMNS,
    conform_news,
    validate_news,
)
from quayside.sources.pages import PageStore
from quayside.sources.tables import new_workspace, read_table
from quayside.streaming.progress import ProgressTable, day_batches

log = logging.getLogger(__name__)

# Location codes of ports on each shipping route (CA10 lies on both).
PACIFIC_CODES = ["CA02", "CA10", "USCA", "CH23", "CH30", "CH02", "JA40", "JA19", "JA01"]
ATLANTIC_CODES = ["UKF2", "UKN5", "GM04", "GM03", "SP51", "SP60", "USNY", "USGA", "USFL", "CA10", "CA07"]

# Themes whose presence scores an article, in their reporting order.
SCORING_THEMES = ["TRANSPORT_INFRASTRUCTURE", "TRADE", "MACROECONOMIC", "PUBLIC_SECTOR", "MARITIME_INCIDENT"]

# Weight of an article by its number of scoring themes; other counts weigh 0.
THEME_WEIGHTS = {5: 500, 4: 250, 3: 100, 2: 5}

# Page texts that are error notices, not articles.
UNUSABLE_PAGE_MARKERS = ["Client Error", "OK XID"]

CLEAN_COLUMNS = [
    "news_date",
    "extraction_date",
    "country_code",
    "location_code",
    "themes",
    "average_tone",
    "positive_score",
    "negative_score",
    "polarity",
    "pacific",
    "atlantic",
    "cape",
    "rank",
    "source_url",
    "content",
    "fetch_error",
]

REPORT_COLUMNS = [
    "news_date",
    "theme_count",
    "location_code",
    "pacific",
    "atlantic",
    "cape",
    "number_of_news",
    "weighted_count",
]

RAW_NEWS, CLEAN_NEWS, NEWS_REPORT = "raw_news", "clean_news", "news_report"


# --------------------------------------------------------------------------- raw articles


def latest_articles(feed: DataFrame, where: Column | None = None) -> DataFrame:
    """The raw news table as a full load of ``feed`` leaves it: one row per article key,
    holding its latest load day; invalid and same-day conflicting rows never load.

    ``where`` may test the parsed place, tone, themes and URL (see ``parse_articles``). All
    of these come from key columns, which every version of a key shares, so the filter is
    applied before the shuffle by key and only the matching articles travel.
    """
    valid = validate_news(conform_news(feed)).where(F.col("reject_reason").isNull()).drop("reject_reason")
    if where is not None:
        valid = parse_articles(valid).where(where).select(*valid.columns)
    winners, _ = split_batch(valid, "article_id", "extraction_date", ARTICLE_KEY + ["counts"])
    return winners.select(*RAW_NEWS_COLUMNS, "article_id")


# --------------------------------------------------------------------------- parsing and filters


def has(themes: str | Column, token: str) -> Column:
    """Case-sensitive substring test (so PORT also matches TRANSPORT and AIRPORT)."""
    c = F.col(themes) if isinstance(themes, str) else themes
    return c.contains(token)


def broad_port_filter(themes: str = "themes") -> Column:
    return (has(themes, "PORT") | has(themes, "SHIPPING") | has(themes, "MARITIME")) & ~has(themes, "AIRPORT")


def strict_port_filter(themes: str = "themes") -> Column:
    return has(themes, "PORT") & has(themes, "TRANSPORT") & ~has(themes, "AIRPORT")


def not_charged(tone: str = "average_tone", polarity: str = "polarity", band: float = 0.5, limit: float = 9.0) -> Column:
    """False only for near-neutral but highly polarised rows; a NULL in either keeps the row."""
    charged = F.col(tone).between(-band, band) & (F.col(polarity) >= limit)
    return ~F.coalesce(charged, F.lit(False))


def theme_flags(themes: str = "themes") -> dict[str, Column]:
    return {t.lower(): F.when(has(themes, t), 1).otherwise(0) for t in SCORING_THEMES}


def theme_count(themes: str = "themes") -> Column:
    total = None
    for c in theme_flags(themes).values():
        total = c if total is None else total + c
    return total.cast("int")


def theme_weight(count: str | Column) -> Column:
    c = F.col(count) if isinstance(count, str) else count
    w = F.lit(0)
    for n, weight in sorted(THEME_WEIGHTS.items()):
        w = F.when(c == n, F.lit(weight)).otherwise(w)
    return w.cast("long")


def parse_articles(raw: DataFrame) -> DataFrame:
    """Place (first location only), tone fields as finite doubles, and the article URL."""
    first_location = F.substring_index(F.col("locations"), ";", 1)
    return raw.withColumns(
        {
            "country_code": field(first_location, "#", 2),
            "location_code": field(first_location, "#", 3),
            "average_tone": finite_double(field("tone", ",", 0)),
            "positive_score": finite_double(field("tone", ",", 1)),
            "negative_score": finite_double(field("tone", ",", 2)),
            "polarity": finite_double(field("tone", ",", 3)),
            "source_url": F.substring_index(F.col("sourceurls"), "<UDIV>", 1),
        }
    )


def route_flags(codes: str = "location_code") -> dict[str, Column]:
    c = F.col(codes)
    return {
        "pacific": F.when(c.isin(PACIFIC_CODES), 1).otherwise(0),
        "atlantic": F.when(c.isin(ATLANTIC_CODES), 1).otherwise(0),
        "cape": F.lit(0),
    }


# --------------------------------------------------------------------------- pages


def latest_fetches(pages: DataFrame) -> DataFrame:
    """The most recent fetch of every URL: (url, fetched_at, html, fetch_error)."""
    latest = pages.groupBy("url").agg(
        F.max_by(F.struct("fetched_at", "html", "fetch_error"), "fetched_at").alias("f")
    )
    return latest.select("url", "f.fetched_at", "f.html", "f.fetch_error")


def page_paragraphs(pages: DataFrame) -> DataFrame:
    """Readable paragraph text of every fetched page (rows with NULL html are left out)."""
    paras = pages.where(F.col("html").isNotNull()).select(
        "url", "fetched_at", paragraph_list(F.col("html")).alias("_p")
    )
    return paras.select(
        "url",
        "fetched_at",
        F.size("_p").cast("int").alias("n_paragraphs"),
        paragraph_text(F.col("_p")).alias("text"),
    )


def page_texts(pages: DataFrame) -> DataFrame:
    """Each page's status, error and readable text: NULL without html, empty without paragraphs."""
    text = F.when(F.col("html").isNotNull(), paragraph_text(paragraph_list(F.col("html"))))
    return pages.select(F.col("url").alias("source_url"), "http_status", "fetch_error", text.alias("content"))


# --------------------------------------------------------------------------- cleaning and ranking


def rank_articles(articles: DataFrame) -> DataFrame:
    """Rank per (news_date, location_code) by negative score, most negative news first.

    Ties fall back to the URL and then to the remaining key text, so ranks are stable.
    """
    w = Window.partitionBy("news_date", "location_code").orderBy(
        F.col("negative_score").desc_nulls_last(),
        F.col("source_url").asc_nulls_last(),
        F.col("extraction_date"),
        F.col("article_id"),
    )
    return articles.withColumn("rank", F.row_number().over(w).cast("int"))


def clean_articles(raw: DataFrame, routes: Sequence[str] = PACIFIC_CODES) -> DataFrame:
    """Cleaned and ranked port articles of the given route codes, without page text."""
    parsed = parse_articles(raw)
    kept = parsed.where(F.col("location_code").isin(list(routes)) & broad_port_filter())
    return rank_articles(kept.withColumns(route_flags()))


def attach_pages(ranked: DataFrame, pages: DataFrame, top: int = 3) -> DataFrame:
    """Page text and fetch error of the latest fetch for articles ranked ``top`` or better.

    Only the top URLs are looked up and only their pages are parsed; other rows keep NULLs.
    """
    wanted = ranked.where(F.col("rank") <= top).select(F.col("source_url").alias("url")).distinct()
    fetched = latest_fetches(pages.join(wanted, "url", "left_semi"))
    texts = fetched.select(
        F.col("url").alias("source_url"),
        F.when(F.col("html").isNotNull(), paragraph_text(paragraph_list(F.col("html")))).alias("_content"),
        F.col("fetch_error").alias("_fetch_error"),
    )
    joined = ranked.join(texts, "source_url", "left")
    top_rows = F.col("rank") <= top
    return joined.withColumns(
        {
            "content": F.when(top_rows, F.col("_content")),
            "fetch_error": F.when(top_rows, F.col("_fetch_error")),
        }
    ).drop("_content", "_fetch_error")


def weighted_report(cleaned: DataFrame) -> DataFrame:
    """Strictly port-related negative articles per (day, theme count, place, routes),
    counted and weighted by theme count; zero-weight groups stay."""
    kept = (
        cleaned.where(not_charged() & strict_port_filter() & (F.col("average_tone") < 0))
        .withColumn("theme_count", theme_count())
    )
    grouped = kept.groupBy("news_date", "theme_count", "location_code", "pacific", "atlantic", "cape").agg(
        F.count(F.lit(1)).alias("number_of_news")
    )
    return grouped.withColumn("weighted_count", F.col("number_of_news") * theme_weight("theme_count")).select(
        *REPORT_COLUMNS
    )


def disruption_score(report: DataFrame) -> DataFrame:
    """Summed weighted counts per day and location code, strongest first."""
    return (
        report.groupBy("news_date", "location_code")
        .agg(F.sum("weighted_count").cast("long").alias("disruption_score"))
        .orderBy(F.col("disruption_score").desc(), "news_date", "location_code")
    )


# --------------------------------------------------------------------------- theme series


def theme_daily_counts(raw: DataFrame) -> DataFrame:
    """Strictly port-related, non-charged articles of every place, counted per day, place and
    theme count, with the number of articles carrying each scoring theme."""
    parsed = parse_articles(raw).where(F.col("location_code").isNotNull())
    kept = parsed.where(not_charged() & strict_port_filter())
    flags = theme_flags()
    flagged = kept.withColumns(flags).withColumn("theme_count", theme_count())
    aggs = [F.sum(name).cast("long").alias(name) for name in flags]
    return flagged.groupBy("news_date", "location_code", "theme_count").agg(
        *aggs,
        F.sum("theme_count").cast("long").alias("theme_sum"),
        F.count(F.lit(1)).alias("articles"),
    )


def fill_series(
    counts: DataFrame, date_col: str, keys: Sequence[str], value: str, bounds: tuple | None = None
) -> DataFrame:
    """Every observed date for every observed key combination, zero where no row exists.

    The grid is built with equi-joins, not a Cartesian product: each key combination spans a
    date range (two scalars read back), and a semi join on the observed dates keeps only
    dates that occur somewhere. ``bounds`` may be any range covering the observed dates,
    e.g. from a cheap scan of the input, so the counts are not computed twice.
    """
    keys = list(keys)
    dates = counts.select(date_col).distinct()
    if bounds is None:
        row = dates.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).first()
        bounds = (row["lo"], row["hi"])
    if bounds[0] is None:
        return counts.select(date_col, *keys, value).limit(0)
    span = F.explode(F.sequence(F.lit(bounds[0]), F.lit(bounds[1])))
    grid = counts.select(*keys).distinct().select(*keys, span.alias(date_col))
    # At most one row per calendar day between the bounds: a proven, small broadcast.
    grid = grid.join(F.broadcast(dates), date_col, "left_semi")
    filled = grid.join(counts.select(date_col, *keys, value), [date_col] + keys, "left")
    return filled.select(date_col, *keys, F.coalesce(F.col(value), F.lit(0)).cast("long").alias(value))


def theme_series_filled(counts: DataFrame, bounds: tuple | None = None) -> DataFrame:
    return fill_series(counts, "news_date", ["location_code", "theme_count"], "articles", bounds)


def growth(series: DataFrame, keys: Sequence[str], date_col: str, value: str) -> DataFrame:
    """Previous row's value, relative growth and the previous growth; NULLs become 0 last."""
    w = Window.partitionBy(*keys).orderBy(date_col)
    prev = F.lag(value).over(w)
    with_prev = series.withColumn("prev_" + value, prev)
    g = F.try_divide(
        (F.col(value) - F.col("prev_" + value)).cast("double"),
        F.when(F.col("prev_" + value) != 0, F.col("prev_" + value)).cast("double"),
    )
    with_growth = with_prev.withColumn("growth", g)
    with_prev_growth = with_growth.withColumn("prev_growth", F.lag("growth").over(w))
    return with_prev_growth.fillna(0, subset=["prev_" + value, "growth", "prev_growth"])


def theme_growth(series: DataFrame) -> DataFrame:
    out = growth(series, ["location_code", "theme_count"], "news_date", "articles")
    return out.select(
        "news_date",
        "location_code",
        "theme_count",
        "articles",
        F.col("prev_articles").cast("long").alias("prev_articles"),
        F.col("growth").cast("double").alias("growth"),
        F.col("prev_growth").cast("double").alias("prev_growth"),
    )


def score_two_back(scores: DataFrame, offset: int = 2) -> DataFrame:
    """Each place's score beside its score ``offset`` observed days earlier, else 0."""
    w = Window.partitionBy("location_code").orderBy("news_date")
    return scores.select(
        "news_date",
        "location_code",
        "disruption_score",
        F.lag("disruption_score", offset, 0).over(w).cast("long").alias("score_two_back"),
    )


def port_status(scores: DataFrame, warning: float = 50.0, critical: float = 80.0, keep: Sequence[str] = ()) -> DataFrame:
    """Risk percent against the place's running maximum, and its status level, beside the columns
    in ``keep``."""
    w = Window.partitionBy("location_code").orderBy("news_date").rowsBetween(Window.unboundedPreceding, 0)
    with_max = scores.withColumn("running_max", F.max("disruption_score").over(w).cast("long"))
    risk = F.try_divide(
        F.col("disruption_score").cast("double") * 100.0,
        F.when(F.col("running_max") != 0, F.col("running_max")).cast("double"),
    )
    status = F.when(risk > critical, "critical").when(risk > warning, "warning").otherwise("normal")
    return with_max.select(
        "news_date", "location_code", "disruption_score", "running_max", risk.alias("risk_percent"), status.alias("status"), *keep
    )


# --------------------------------------------------------------------------- checks and lists


def packed_field_check(feed: DataFrame) -> DataFrame:
    """Ragged tones (not six values) and ragged location records (not seven fields)."""
    tone_bad = F.col("tone").isNotNull() & (F.size(F.split("tone", ",")) != 6)
    loc_bad = F.col("locations").isNotNull() & F.exists(
        F.split("locations", ";"), lambda r: F.size(F.split(r, "#")) != 7
    )
    flagged = feed.select(
        F.col("extraction_date").alias("load_day"),
        F.explode(
            F.array(
                F.struct(F.lit("tone").alias("field"), tone_bad.alias("bad")),
                F.struct(F.lit("locations").alias("field"), loc_bad.alias("bad")),
            )
        ).alias("f"),
    ).where("f.bad")
    return flagged.groupBy("load_day", F.col("f.field").alias("field")).agg(F.count(F.lit(1)).alias("bad_rows"))


def page_fetch_list(cleaned: DataFrame, pages: DataFrame, top: int = 3) -> DataFrame:
    """Top-ranked article URLs that have no successful page yet."""
    fetched = pages.where(F.col("html").isNotNull()).select(F.col("url").alias("source_url"))
    todo = cleaned.where((F.col("rank") <= top) & F.col("source_url").isNotNull())
    missing = todo.join(fetched, "source_url", "left_anti")
    return missing.groupBy("source_url").agg(
        F.min("news_date").alias("first_news_date"), F.count(F.lit(1)).alias("articles")
    )


def usable_pages(pages: DataFrame) -> DataFrame:
    """URLs whose latest fetch holds a real page, not an error notice."""
    latest = latest_fetches(pages)
    ok = F.col("html").isNotNull() & F.col("fetch_error").isNull()
    for marker in UNUSABLE_PAGE_MARKERS:
        ok = ok & ~F.col("html").contains(marker)
    return latest.where(ok)


# --------------------------------------------------------------------------- stored pipeline


class NewsPipeline:
    """Raw, cleaned and report news tables with progress, under one workspace folder.

    raw_news     partitioned by load day (extraction_date), upserted by article key
    clean_news   partitioned by news_date, rewritten whole for every touched news date
    news_report  partitioned by news_date, rewritten whole for every touched news date
    quarantine   rejected rows with a reason, partitioned by load day
    pages        pages fetched for the top-ranked articles, if there is a ``fetcher`` (see
                 ``fetch_pages``); cleaning then reads these instead of pages it is given
    """

    def __init__(
        self, spark: SparkSession, workspace: str, routes: Sequence[str] = PACIFIC_CODES, fetcher: Callable | None = None
    ):
        self.spark = spark
        self.ws = workspace.rstrip("/")
        self.routes = list(routes)
        self.raw = PartitionedTable(spark, f"{self.ws}/raw_news", "extraction_date", "news_date")
        self.clean = PartitionedTable(spark, f"{self.ws}/clean_news", "news_date")
        self.report = PartitionedTable(spark, f"{self.ws}/news_report", "news_date")
        self.quarantine = PartitionedTable(spark, f"{self.ws}/news_quarantine", "extraction_date")
        self.progress = ProgressTable(spark, f"{self.ws}/progress")
        self.pages = PageStore(spark, f"{self.ws}/pages")
        self.fetcher = fetcher

    # raw ----------------------------------------------------------------
    def load_raw_batch(self, batch: DataFrame) -> list[datetime.date]:
        """Upsert one batch of delivered rows; returns the news dates it touched."""
        checked = validate_news(conform_news(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid = checked.where(F.col("reject_reason").isNull()).drop("reject_reason")
            winners, conflicts = split_batch(valid, "article_id", "extraction_date", ARTICLE_KEY + ["counts"])
            rejected = checked.where(F.col("reject_reason").isNotNull()).unionByName(
                conflicts.withColumn("reject_reason", F.lit("conflicting rows for one key on one day"))
            )
            load_days = [r[0] for r in checked.select("extraction_date").distinct().collect() if r[0] is not None]
            self.quarantine.replace_partitions(rejected, load_days)
            winners = winners.select(*RAW_NEWS_COLUMNS, "article_id").persist(StorageLevel.MEMORY_AND_DISK)
            dates = sorted(r[0] for r in winners.select("news_date").distinct().collect())
            if dates:
                upsert_latest(
                    self.raw, winners, "article_id", "extraction_date", prune=F.col("news_date").isin(dates)
                )
            winners.unpersist()
            return dates
        finally:
            checked.unpersist()

    def raw_rows(self) -> DataFrame:
        return self.raw.read()

    # derived ------------------------------------------------------------
    def refresh_clean(self, dates: Sequence[datetime.date], pages: DataFrame) -> None:
        if not dates:
            return
        raw = self.raw.read().where(F.col("news_date").isin(list(dates)))
        ranked = clean_articles(raw, self.routes)
        if self.fetcher is not None:
            self.pages.fetch_missing(ranked.where("rank <= 3").select(F.col("source_url").alias("url")), self.fetcher)
            pages = self.pages.latest()
        cleaned = attach_pages(ranked, pages).select(*CLEAN_COLUMNS)
        self.clean.replace_partitions(cleaned, list(dates))

    def refresh_report(self, dates: Sequence[datetime.date]) -> None:
        if not dates:
            return
        cleaned = self.clean.read().where(F.col("news_date").isin(list(dates)))
        self.report.replace_partitions(weighted_report(cleaned), list(dates))

    # driving ------------------------------------------------------------
    def seed_progress(self, first_day: datetime.date, tables: Sequence[str] = (RAW_NEWS, CLEAN_NEWS, NEWS_REPORT)) -> None:
        for t in tables:
            self.progress.seed(t, first_day - datetime.timedelta(days=1))

    def run(self, feed: DataFrame, pages: DataFrame | None = None, through: str = NEWS_REPORT) -> None:
        """Process the first delivered load day that is not recorded yet, and no other."""
        days = self.progress.pending_days(feed, self._stages(through))
        self.load_days(feed, days[:1], pages, through)

    def catch_up(
        self,
        feed: DataFrame,
        pages: DataFrame | None = None,
        through: str = NEWS_REPORT,
        days_per_batch: int | None = None,
        last_day: datetime.date | None = None,
    ) -> None:
        """Process every delivered load day that is not recorded yet, up to ``last_day``."""
        days = self.progress.pending_days(feed, self._stages(through), last_day)
        self.load_days(feed, days, pages, through, days_per_batch)

    @staticmethod
    def _stages(through: str) -> list[str]:
        stages = [RAW_NEWS, CLEAN_NEWS, NEWS_REPORT]
        return stages[: stages.index(through) + 1]

    def load_days(
        self,
        feed: DataFrame,
        days: Sequence[datetime.date],
        pages: DataFrame | None = None,
        through: str = NEWS_REPORT,
        days_per_batch: int | None = None,
    ) -> None:
        """Load whole load days in batches of ascending days.

        ``through`` stops after the raw or cleaned stage. Each stage records its days only after
        its tables are written, so a rerun repeats unrecorded days.
        """
        for batch in day_batches(days, days_per_batch):
            dates = self.load_raw_batch(feed.where(F.col("extraction_date").isin(batch)))
            self.progress.advance(RAW_NEWS, batch)
            if through in (CLEAN_NEWS, NEWS_REPORT):
                self.refresh_clean(dates, pages)
                self.progress.advance(CLEAN_NEWS, batch)
            if through == NEWS_REPORT:
                self.refresh_report(dates)
                self.progress.advance(NEWS_REPORT, batch)


# --------------------------------------------------------------------------- jobs over a table folder


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "news_feed")


def _pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "news_pages")


def run_pipeline(spark: SparkSession, base: str, through: str, days_per_batch: int | None = None) -> NewsPipeline:
    feed = _feed(spark, base)
    pipe = NewsPipeline(spark, new_workspace(spark, "news"))
    first = feed.agg(F.min("extraction_date")).first()[0]
    pipe.seed_progress(first)
    pipe.catch_up(feed, _pages(spark, base), through=through, days_per_batch=days_per_batch)
    return pipe


def news_raw_load_job(spark: SparkSession, base: str) -> DataFrame:
    """Load every delivered day into the raw table; the table as loaded."""
    pipe = run_pipeline(spark, base, RAW_NEWS)
    return pipe.raw_rows().select(*RAW_NEWS_COLUMNS)


def news_clean_rank_job(spark: SparkSession, base: str) -> DataFrame:
    pipe = run_pipeline(spark, base, CLEAN_NEWS)
    return pipe.clean.read().select(*CLEAN_COLUMNS)


def news_weighted_report_job(spark: SparkSession, base: str) -> DataFrame:
    pipe = run_pipeline(spark, base, NEWS_REPORT)
    return pipe.report.read().select(*REPORT_COLUMNS)


def route_articles_filter(routes: Sequence[str] = PACIFIC_CODES) -> Column:
    return F.col("location_code").isin(list(routes)) & broad_port_filter()


def report_rows(spark: SparkSession, base: str) -> DataFrame:
    """The weighted report computed in one plan from the delivered rows."""
    return weighted_report(clean_articles(latest_articles(_feed(spark, base), route_articles_filter())))


def scored_articles(cleaned: DataFrame) -> DataFrame:
    """Articles the report counts, each with its weight."""
    kept = cleaned.where(not_charged() & strict_port_filter() & (F.col("average_tone") < 0))
    return kept.withColumn("weight", theme_weight(theme_count()))


def disruption_score_from_articles(cleaned: DataFrame) -> DataFrame:
    """The disruption score in one aggregation: summing each report group's count times its
    weight equals summing the weights of the articles themselves."""
    return (
        scored_articles(cleaned)
        .groupBy("news_date", "location_code")
        .agg(F.sum("weight").cast("long").alias("disruption_score"))
        .orderBy(F.col("disruption_score").desc(), "news_date", "location_code")
    )


def score_rows(spark: SparkSession, base: str) -> DataFrame:
    feed = _feed(spark, base)
    return disruption_score_from_articles(clean_articles(latest_articles(feed, route_articles_filter())))


def port_disruption_score_job(spark: SparkSession, base: str) -> DataFrame:
    return score_rows(spark, base)


def theme_articles_filter() -> Column:
    return F.col("location_code").isNotNull() & not_charged() & strict_port_filter()


def theme_daily_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return theme_daily_counts(latest_articles(_feed(spark, base), theme_articles_filter()))


def theme_date_bounds(feed: DataFrame) -> tuple:
    """News-date range of the valid, matching delivered rows: one scan, no shuffle. Every
    counted article's date lies in it, since its key (and so its date) is among these rows."""
    valid = validate_news(conform_news(feed)).where(F.col("reject_reason").isNull())
    row = parse_articles(valid).where(theme_articles_filter()).agg(F.min("news_date"), F.max("news_date")).first()
    return (row[0], row[1])


def theme_series_filled_job(spark: SparkSession, base: str) -> DataFrame:
    return theme_series_filled(theme_daily_counts_job(spark, base), theme_date_bounds(_feed(spark, base)))


def theme_growth_job(spark: SparkSession, base: str) -> DataFrame:
    return theme_growth(theme_series_filled_job(spark, base))


def score_two_back_job(spark: SparkSession, base: str) -> DataFrame:
    return score_two_back(score_rows(spark, base))


def port_status_levels_job(spark: SparkSession, base: str) -> DataFrame:
    return port_status(score_rows(spark, base))


def packed_field_check_job(spark: SparkSession, base: str) -> DataFrame:
    return packed_field_check(_feed(spark, base))


def page_paragraphs_job(spark: SparkSession, base: str) -> DataFrame:
    return page_paragraphs(_pages(spark, base))


def page_fetch_list_job(spark: SparkSession, base: str) -> DataFrame:
    ranked = clean_articles(latest_articles(_feed(spark, base), route_articles_filter()))
    return page_fetch_list(ranked, _pages(spark, base))


# --------------------------------------------------------------------------- reference SQL (DuckDB)
# Written independently of the DataFrame code above, over the delivered tables registered as
# views under their own names; the tests compare both.

LATEST_ARTICLES_CTE = """
conformed AS (
    SELECT pub_date, numarts,
           NULLIF(counts, 'nan') AS counts, NULLIF(themes, 'nan') AS themes,
           NULLIF(locations, 'nan') AS locations, NULLIF(persons, 'nan') AS persons,
           NULLIF(organizations, 'nan') AS organizations, NULLIF(tone, 'nan') AS tone,
           NULLIF(cameoeventids, 'nan') AS cameoeventids, NULLIF(sources, 'nan') AS sources,
           NULLIF(sourceurls, 'nan') AS sourceurls, extraction_date
    FROM news_feed
),
valid AS (
    SELECT *, CAST(try_strptime(CAST(pub_date AS VARCHAR), '%Y%m%d') AS DATE) AS news_date
    FROM conformed
    WHERE pub_date IS NOT NULL AND extraction_date IS NOT NULL
      AND length(CAST(pub_date AS VARCHAR)) = 8
      AND try_strptime(CAST(pub_date AS VARCHAR), '%Y%m%d') IS NOT NULL
),
day_groups AS (
    SELECT pub_date, numarts, themes, locations, persons, organizations, tone, cameoeventids,
           sources, sourceurls, extraction_date, any_value(news_date) AS news_date,
           max(counts) AS counts,
           count(DISTINCT coalesce('v' || counts, '')) AS variants
    FROM valid
    GROUP BY pub_date, numarts, themes, locations, persons, organizations, tone, cameoeventids,
             sources, sourceurls, extraction_date
),
raw AS (
    SELECT news_date, numarts, counts, themes, locations, persons, organizations, tone,
           cameoeventids, sources, sourceurls, extraction_date,
           sha256(concat_ws(chr(31),
               CASE WHEN pub_date IS NULL THEN chr(0) ELSE 'v' || CAST(pub_date AS VARCHAR) END,
               CASE WHEN numarts IS NULL THEN chr(0) ELSE 'v' || CAST(numarts AS VARCHAR) END,
               CASE WHEN themes IS NULL THEN chr(0) ELSE 'v' || themes END,
               CASE WHEN locations IS NULL THEN chr(0) ELSE 'v' || locations END,
               CASE WHEN persons IS NULL THEN chr(0) ELSE 'v' || persons END,
               CASE WHEN organizations IS NULL THEN chr(0) ELSE 'v' || organizations END,
               CASE WHEN tone IS NULL THEN chr(0) ELSE 'v' || tone END,
               CASE WHEN cameoeventids IS NULL THEN chr(0) ELSE 'v' || cameoeventids END,
               CASE WHEN sources IS NULL THEN chr(0) ELSE 'v' || sources END,
               CASE WHEN sourceurls IS NULL THEN chr(0) ELSE 'v' || sourceurls END)) AS article_id
    FROM day_groups
    WHERE variants = 1
    QUALIFY row_number() OVER (
        PARTITION BY pub_date, numarts, themes, locations, persons, organizations, tone,
                     cameoeventids, sources, sourceurls
        ORDER BY extraction_date DESC) = 1
)"""

PARSED_ARTICLES_CTE = LATEST_ARTICLES_CTE + """,
parsed AS (
    SELECT *,
           string_split(split_part(locations, ';', 1), '#')[3] AS country_code,
           string_split(split_part(locations, ';', 1), '#')[4] AS location_code,
           CASE WHEN isfinite(TRY_CAST(string_split(tone, ',')[1] AS DOUBLE))
                THEN TRY_CAST(string_split(tone, ',')[1] AS DOUBLE) END AS average_tone,
           CASE WHEN isfinite(TRY_CAST(string_split(tone, ',')[2] AS DOUBLE))
                THEN TRY_CAST(string_split(tone, ',')[2] AS DOUBLE) END AS positive_score,
           CASE WHEN isfinite(TRY_CAST(string_split(tone, ',')[3] AS DOUBLE))
                THEN TRY_CAST(string_split(tone, ',')[3] AS DOUBLE) END AS negative_score,
           CASE WHEN isfinite(TRY_CAST(string_split(tone, ',')[4] AS DOUBLE))
                THEN TRY_CAST(string_split(tone, ',')[4] AS DOUBLE) END AS polarity,
           split_part(sourceurls, '<UDIV>', 1) AS source_url,
           (CASE WHEN contains(themes, 'TRANSPORT_INFRASTRUCTURE') THEN 1 ELSE 0 END
            + CASE WHEN contains(themes, 'TRADE') THEN 1 ELSE 0 END
            + CASE WHEN contains(themes, 'MACROECONOMIC') THEN 1 ELSE 0 END
            + CASE WHEN contains(themes, 'PUBLIC_SECTOR') THEN 1 ELSE 0 END
            + CASE WHEN contains(themes, 'MARITIME_INCIDENT') THEN 1 ELSE 0 END) AS theme_count
    FROM raw
),
cleaned AS (
    SELECT *,
           CASE WHEN location_code IN ('CA02','CA10','USCA','CH23','CH30','CH02','JA40','JA19','JA01') THEN 1 ELSE 0 END AS pacific,
           CASE WHEN location_code IN ('UKF2','UKN5','GM04','GM03','SP51','SP60','USNY','USGA','USFL','CA10','CA07') THEN 1 ELSE 0 END AS atlantic,
           0 AS cape,
           row_number() OVER (PARTITION BY news_date, location_code
                              ORDER BY negative_score DESC NULLS LAST, source_url ASC NULLS LAST,
                                       extraction_date, article_id) AS rank
    FROM parsed
    WHERE location_code IN ('CA02','CA10','USCA','CH23','CH30','CH02','JA40','JA19','JA01')
      AND (contains(themes, 'PORT') OR contains(themes, 'SHIPPING') OR contains(themes, 'MARITIME'))
      AND NOT contains(themes, 'AIRPORT')
),
report AS (
    SELECT news_date, theme_count, location_code, pacific, atlantic, cape,
           count(*) AS number_of_news,
           count(*) * CASE theme_count WHEN 5 THEN 500 WHEN 4 THEN 250 WHEN 3 THEN 100 WHEN 2 THEN 5 ELSE 0 END
               AS weighted_count
    FROM cleaned
    WHERE NOT coalesce(average_tone BETWEEN -0.5 AND 0.5 AND polarity >= 9, false)
      AND contains(themes, 'PORT') AND contains(themes, 'TRANSPORT') AND NOT contains(themes, 'AIRPORT')
      AND average_tone < 0
    GROUP BY news_date, theme_count, location_code, pacific, atlantic, cape
),
scores AS (
    SELECT news_date, location_code, CAST(sum(weighted_count) AS BIGINT) AS disruption_score
    FROM report GROUP BY news_date, location_code
),
theme_counts AS (
    SELECT news_date, location_code, theme_count,
           CAST(sum(CASE WHEN contains(themes, 'TRANSPORT_INFRASTRUCTURE') THEN 1 ELSE 0 END) AS BIGINT) AS transport_infrastructure,
           CAST(sum(CASE WHEN contains(themes, 'TRADE') THEN 1 ELSE 0 END) AS BIGINT) AS trade,
           CAST(sum(CASE WHEN contains(themes, 'MACROECONOMIC') THEN 1 ELSE 0 END) AS BIGINT) AS macroeconomic,
           CAST(sum(CASE WHEN contains(themes, 'PUBLIC_SECTOR') THEN 1 ELSE 0 END) AS BIGINT) AS public_sector,
           CAST(sum(CASE WHEN contains(themes, 'MARITIME_INCIDENT') THEN 1 ELSE 0 END) AS BIGINT) AS maritime_incident,
           CAST(sum(theme_count) AS BIGINT) AS theme_sum,
           count(*) AS articles
    FROM parsed
    WHERE location_code IS NOT NULL
      AND NOT coalesce(average_tone BETWEEN -0.5 AND 0.5 AND polarity >= 9, false)
      AND contains(themes, 'PORT') AND contains(themes, 'TRANSPORT') AND NOT contains(themes, 'AIRPORT')
    GROUP BY news_date, location_code, theme_count
),
series AS (
    SELECT d.news_date, p.location_code, p.theme_count, coalesce(t.articles, 0) AS articles
    FROM (SELECT DISTINCT news_date FROM theme_counts) d
    CROSS JOIN (SELECT DISTINCT location_code, theme_count FROM theme_counts) p
    LEFT JOIN theme_counts t
      ON t.news_date = d.news_date AND t.location_code = p.location_code AND t.theme_count = p.theme_count
)"""

NEWS_RAW_LOAD_SQL = "WITH " + LATEST_ARTICLES_CTE + """
SELECT news_date, numarts, counts, themes, locations, persons, organizations, tone,
       cameoeventids, sources, sourceurls, extraction_date
FROM raw"""

NEWS_WEIGHTED_REPORT_SQL = "WITH " + PARSED_ARTICLES_CTE + """
SELECT news_date, theme_count, location_code, pacific, atlantic, cape, number_of_news, weighted_count
FROM report"""

PORT_DISRUPTION_SCORE_SQL = "WITH " + PARSED_ARTICLES_CTE + """
SELECT news_date, location_code, disruption_score
FROM scores
ORDER BY disruption_score DESC, news_date, location_code"""

THEME_DAILY_COUNTS_SQL = "WITH " + PARSED_ARTICLES_CTE + """
SELECT * FROM theme_counts"""

THEME_SERIES_FILLED_SQL = "WITH " + PARSED_ARTICLES_CTE + """
SELECT news_date, location_code, theme_count, articles FROM series"""

THEME_GROWTH_SQL = "WITH " + PARSED_ARTICLES_CTE + """,
lagged AS (
    SELECT *, lag(articles) OVER w AS prev_articles
    FROM series
    WINDOW w AS (PARTITION BY location_code, theme_count ORDER BY news_date)
),
grown AS (
    SELECT *, CASE WHEN prev_articles <> 0
                   THEN (articles - prev_articles) / CAST(prev_articles AS DOUBLE) END AS growth
    FROM lagged
)
SELECT news_date, location_code, theme_count, articles,
       coalesce(prev_articles, 0) AS prev_articles,
       coalesce(growth, 0) AS growth,
       coalesce(lag(growth) OVER (PARTITION BY location_code, theme_count ORDER BY news_date), 0) AS prev_growth
FROM grown"""

SCORE_TWO_BACK_SQL = "WITH " + PARSED_ARTICLES_CTE + """
SELECT news_date, location_code, disruption_score,
       lag(disruption_score, 2, 0) OVER (PARTITION BY location_code ORDER BY news_date) AS score_two_back
FROM scores"""

PORT_STATUS_LEVELS_SQL = "WITH " + PARSED_ARTICLES_CTE + """,
running AS (
    SELECT *, max(disruption_score) OVER (PARTITION BY location_code ORDER BY news_date
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_max
    FROM scores
),
risk AS (
    SELECT *, CASE WHEN running_max <> 0 THEN 100.0 * disruption_score / running_max END AS risk_percent
    FROM running
)
SELECT news_date, location_code, disruption_score, running_max, risk_percent,
       CASE WHEN risk_percent > 80 THEN 'critical' WHEN risk_percent > 50 THEN 'warning' ELSE 'normal' END AS status
FROM risk"""

PACKED_FIELD_CHECK_SQL = """
WITH flagged AS (
    SELECT extraction_date AS load_day, 'tone' AS field
    FROM news_feed
    WHERE tone IS NOT NULL AND len(string_split(tone, ',')) <> 6
    UNION ALL
    SELECT extraction_date, 'locations'
    FROM news_feed
    WHERE locations IS NOT NULL
      AND list_bool_or(list_transform(string_split(locations, ';'), lambda r: len(string_split(r, '#')) <> 7))
)
SELECT load_day, field, count(*) AS bad_rows FROM flagged GROUP BY load_day, field"""

PAGE_FETCH_LIST_SQL = "WITH " + PARSED_ARTICLES_CTE + """
SELECT source_url, min(news_date) AS first_news_date, count(*) AS articles
FROM cleaned c
WHERE rank <= 3 AND source_url IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM news_pages p WHERE p.url = c.source_url AND p.html IS NOT NULL)
GROUP BY source_url"""


# --------------------------------------------------------------------------- streams, progress, backfill


def news_stream_refresh_job(spark: SparkSession, base: str, days_per_batch: int = 64) -> DataFrame:
    """Land each load day as its own folder, then stream the days through all three tables."""
    from quayside.sources.files import write_days
    from quayside.streaming.loads import stream_news

    feed = _feed(spark, base)
    ws = new_workspace(spark, "news-stream")
    landing = f"{ws}/landing"
    write_days(feed, landing, "extraction_date")
    pipe = NewsPipeline(spark, ws)
    first = feed.agg(F.min("extraction_date")).first()[0]
    pipe.seed_progress(first)
    stream_news(pipe, landing, _pages(spark, base), f"{ws}/checkpoint", days_per_batch)
    return pipe.report.read().select(*REPORT_COLUMNS)


def load_progress_state_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the news loads (raw, cleaned, report) and the event load into one progress table."""
    from quayside.plans.events import RAW_EVENTS, EventPipeline

    ws = new_workspace(spark, "progress")
    feed = _feed(spark, base)
    news_pipe = NewsPipeline(spark, ws)
    news_pipe.seed_progress(feed.agg(F.min("extraction_date")).first()[0])
    news_pipe.catch_up(feed, _pages(spark, base), through=NEWS_REPORT)
    geo = read_table(spark, base, "geo_events")
    event_pipe = EventPipeline(spark, ws)
    event_pipe.progress.seed(RAW_EVENTS, geo.agg(F.min("extraction_date")).first()[0] - datetime.timedelta(days=1))
    event_pipe.catch_up(geo, summarise=False)
    return event_pipe.progress.read()


def backfill_status(
    pipe: NewsPipeline, feed: DataFrame, start: datetime.date, end: datetime.date, log_path: str
) -> DataFrame:
    """Load the days of [start, end] not loaded yet and report every calendar day's outcome.

    A day is 'loaded', 'missing' (nothing was delivered) or 'failed' (its load raised an error,
    which is logged). Neither stops the other days. Days in the load log are skipped, so a second
    backfill of the same range loads nothing twice and tries failed days again.
    """
    spark = pipe.spark
    in_range = feed.where(F.col("extraction_date").between(F.lit(start), F.lit(end)))
    delivered = {r[0]: r[1] for r in in_range.groupBy("extraction_date").agg(F.count(F.lit(1))).collect()}
    loaded = {}
    if _path_exists(spark, log_path):
        loaded = {r.load_day: r.rows_loaded for r in spark.read.parquet(log_path).collect()}
    todo = sorted(delivered.keys() - loaded.keys())
    done = _load_what_loads(pipe, feed, todo)
    if done:
        rows = [(day, delivered[day]) for day in done]
        spark.createDataFrame(rows, "load_day date, rows_loaded long").coalesce(1).write.mode("append").parquet(log_path)
        loaded |= dict(rows)
    days = [start + datetime.timedelta(days=i) for i in range((end - start).days + 1)]
    outcome = [
        (day, "loaded" if day in loaded else "failed" if day in delivered else "missing", loaded.get(day, 0)) for day in days
    ]
    return spark.createDataFrame(outcome, "load_day date, status string, rows_loaded long")


def _load_what_loads(pipe: NewsPipeline, feed: DataFrame, days: list[datetime.date]) -> list[datetime.date]:
    """Load ``days`` together; if that fails, halve them until only the failing days are left out."""
    if not days:
        return []
    try:
        pipe.load_raw_batch(feed.where(F.col("extraction_date").isin(days)))
        return days
    except Exception as error:
        if len(days) == 1:
            log.warning("load day %s failed: %s", days[0], error)
            return []
    half = len(days) // 2
    return _load_what_loads(pipe, feed, days[:half]) + _load_what_loads(pipe, feed, days[half:])


def backfill_summary(status: DataFrame) -> DataFrame:
    """Days loaded, days missing and the success rate of a backfill; failed days count as neither."""
    return status.agg(
        F.count_if(F.col("status") == "loaded").alias("loaded_days"),
        F.count_if(F.col("status") == "missing").alias("missing_days"),
        (F.count_if(F.col("status") == "loaded") * 100.0 / F.count(F.lit(1))).alias("success_rate_percent"),
    )


def raw_backfill_status_job(spark: SparkSession, base: str) -> DataFrame:
    feed = _feed(spark, base)
    bounds = feed.agg(F.min("extraction_date"), F.max("extraction_date")).first()
    ws = new_workspace(spark, "backfill")
    pipe = NewsPipeline(spark, ws)
    return backfill_status(pipe, feed, bounds[0], bounds[1], f"{ws}/load_log")


# --------------------------------------------------------------------------- top stories and summaries

TOP_STORY_COLUMNS = [
    "route", "news_date", "rank", "location_code", "country_code", "average_tone", "theme_count", "source_url", "summary",
]


def top_stories_for_route(raw: DataFrame, pages: DataFrame, route: str, codes: Sequence[str], n: int = 3) -> DataFrame:
    """One route's ``n`` usable negative articles per day with most scoring themes."""
    parsed = parse_articles(raw).where(
        F.col("location_code").isin(list(codes)) & broad_port_filter() & (F.col("average_tone") < 0)
    )
    usable = usable_pages(pages).select(F.col("url").alias("source_url"), "html")
    cands = parsed.join(usable, "source_url").withColumns({"theme_count": theme_count(), "route": F.lit(route)})
    w = Window.partitionBy("news_date").orderBy(
        F.col("theme_count").desc(), F.col("negative_score").desc_nulls_last(), F.col("source_url"), F.col("article_id")
    )
    return cands.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def top_story_report(raw: DataFrame, pages: DataFrame, model_factory=None, n: int = 3) -> DataFrame:
    """Both routes' top stories, unioned, each with a summary of its page text."""
    from quayside.operators.summarize import lead_sentences, summarize_articles

    stories = top_stories_for_route(raw, pages, "pacific", PACIFIC_CODES, n).unionByName(
        top_stories_for_route(raw, pages, "atlantic", ATLANTIC_CODES, n)
    )
    with_text = stories.withColumn("text", paragraph_text(paragraph_list(F.col("html")))).select(
        *[c for c in TOP_STORY_COLUMNS if c != "summary"], "text"
    )
    return summarize_articles(with_text, "text", model_factory or lead_sentences).select(*TOP_STORY_COLUMNS)


def top_story_report_job(spark: SparkSession, base: str) -> DataFrame:
    routes = F.col("location_code").isin(PACIFIC_CODES + ATLANTIC_CODES) & broad_port_filter() & (F.col("average_tone") < 0)
    report = top_story_report(latest_articles(_feed(spark, base), routes), _pages(spark, base))
    path = f"{new_workspace(spark, 'top-stories')}/top_story_report"
    report.hint("rebalance", "news_date").write.mode("overwrite").partitionBy("route").parquet(path)
    return spark.read.parquet(path).select(*TOP_STORY_COLUMNS)


def article_summaries_job(spark: SparkSession, base: str) -> DataFrame:
    """Summaries of the top stories' text slice, one row per (route, day, rank)."""
    return top_story_report_job(spark, base).select("route", "news_date", "rank", "source_url", "summary")

RAW_BACKFILL_STATUS_SQL = """
WITH r AS (SELECT min(extraction_date) AS lo, max(extraction_date) AS hi FROM news_feed),
days AS (SELECT CAST(unnest(generate_series(r.lo, r.hi, INTERVAL 1 DAY)) AS DATE) AS load_day FROM r),
c AS (SELECT extraction_date AS load_day, count(*) AS n FROM news_feed GROUP BY extraction_date)
SELECT d.load_day, CASE WHEN coalesce(c.n, 0) > 0 THEN 'loaded' ELSE 'missing' END AS status,
       CAST(coalesce(c.n, 0) AS BIGINT) AS rows_loaded
FROM days d LEFT JOIN c ON c.load_day = d.load_day"""

CLEAN_RANK_WITHOUT_PAGES_SQL = "WITH " + PARSED_ARTICLES_CTE + """
SELECT news_date, extraction_date, country_code, location_code, themes, average_tone, positive_score,
       negative_score, polarity, pacific, atlantic, cape, CAST(rank AS INTEGER) AS rank, source_url
FROM cleaned"""

TOP_STORIES_WITHOUT_SUMMARY_SQL = "WITH " + PARSED_ARTICLES_CTE + """,
latest AS (
    SELECT url, html, fetch_error FROM news_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1
),
usable AS (
    SELECT url FROM latest
    WHERE html IS NOT NULL AND fetch_error IS NULL AND NOT contains(html, 'Client Error') AND NOT contains(html, 'OK XID')
),
cands AS (
    SELECT 'pacific' AS route, * FROM parsed
    WHERE location_code IN ('CA02','CA10','USCA','CH23','CH30','CH02','JA40','JA19','JA01')
    UNION ALL
    SELECT 'atlantic' AS route, * FROM parsed
    WHERE location_code IN ('UKF2','UKN5','GM04','GM03','SP51','SP60','USNY','USGA','USFL','CA10','CA07')
),
kept AS (
    SELECT c.* FROM cands c JOIN usable u ON u.url = c.source_url
    WHERE (contains(themes, 'PORT') OR contains(themes, 'SHIPPING') OR contains(themes, 'MARITIME'))
      AND NOT contains(themes, 'AIRPORT') AND average_tone < 0
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY route, news_date
                                 ORDER BY theme_count DESC, negative_score DESC NULLS LAST, source_url, article_id) AS rank
    FROM kept
)
SELECT route, news_date, CAST(rank AS INTEGER) AS rank, location_code, country_code, average_tone,
       CAST(theme_count AS INTEGER) AS theme_count, source_url
FROM ranked WHERE rank <= 3"""


QUARANTINE_COLUMNS = [
    "extraction_date", "reject_reason", "pub_date", "numarts", "counts", "themes", "locations", "persons",
    "organizations", "tone", "cameoeventids", "sources", "sourceurls",
]


def news_quarantine_job(spark: SparkSession, base: str) -> DataFrame:
    """Delivered rows the raw load rejected, with the reason, per load day."""
    pipe = run_pipeline(spark, base, RAW_NEWS)
    if not pipe.quarantine.exists():
        fields = {f.name: f for f in NEWS_FEED_SCHEMA.fields} | {"reject_reason": T.StructField("reject_reason", T.StringType())}
        return spark.createDataFrame([], T.StructType([fields[c] for c in QUARANTINE_COLUMNS]))
    return pipe.quarantine.read().select(*QUARANTINE_COLUMNS)


def backfill_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Loaded and missing days and the success rate of a backfill over all delivered days."""
    return backfill_summary(raw_backfill_status_job(spark, base))


NEWS_QUARANTINE_SQL = """
WITH conformed AS (
    SELECT extraction_date, pub_date, numarts,
           NULLIF(counts, 'nan') AS counts, NULLIF(themes, 'nan') AS themes, NULLIF(locations, 'nan') AS locations,
           NULLIF(persons, 'nan') AS persons, NULLIF(organizations, 'nan') AS organizations, NULLIF(tone, 'nan') AS tone,
           NULLIF(cameoeventids, 'nan') AS cameoeventids, NULLIF(sources, 'nan') AS sources,
           NULLIF(sourceurls, 'nan') AS sourceurls
    FROM news_feed
),
checked AS (
    SELECT *, CASE WHEN pub_date IS NULL THEN 'missing pub_date'
                   WHEN length(CAST(pub_date AS VARCHAR)) <> 8
                        OR try_strptime(CAST(pub_date AS VARCHAR), '%Y%m%d') IS NULL THEN 'pub_date is not a yyyyMMdd day'
                   WHEN extraction_date IS NULL THEN 'missing extraction_date' END AS reject_reason
    FROM conformed
),
conflicts AS (
    SELECT * FROM checked WHERE reject_reason IS NULL
    QUALIFY count(DISTINCT coalesce('v' || counts, '')) OVER (
        PARTITION BY pub_date, numarts, themes, locations, persons, organizations, tone, cameoeventids, sources,
                     sourceurls, extraction_date) > 1
)
SELECT extraction_date, reject_reason, pub_date, numarts, counts, themes, locations, persons, organizations, tone,
       cameoeventids, sources, sourceurls
FROM checked WHERE reject_reason IS NOT NULL
UNION ALL
SELECT extraction_date, 'conflicting rows for one key on one day', pub_date, numarts, counts, themes, locations, persons,
       organizations, tone, cameoeventids, sources, sourceurls
FROM conflicts"""
