"""How the press covered each coded event, by the event ids that articles list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.events import LATEST_EVENTS_CTE, latest_events
from quayside.plans.news import PARSED_ARTICLES_CTE, latest_articles, parse_articles
from quayside.sources.tables import read_table


def event_mentions(articles: DataFrame) -> DataFrame:
    """One row per article and event it lists (global_event_id, news_date, sources, average_tone).
    Parts of the list that are not whole numbers are left out; an id listed twice counts once."""
    parts = F.transform(F.split("cameoeventids", ","), lambda part: F.trim(part))
    whole = F.filter(parts, lambda part: part.rlike(r"^[+-]?[0-9]+\z"))
    ids = F.array_distinct(F.transform(whole, lambda part: part.try_cast("long")))
    listed = parse_articles(articles).select(F.explode(ids).alias("global_event_id"), "news_date", "sources", "average_tone")
    return listed.where(F.col("global_event_id").isNotNull())


def event_coverage(events: DataFrame, articles: DataFrame) -> DataFrame:
    """Per event: articles that list it, their distinct sources, mean tone, first and last day.

    Mentions are counted per id before the join, so a much-covered event costs one joined row.
    """
    covered = event_mentions(articles).groupBy("global_event_id").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_distinct("sources").alias("outlets"),
        F.avg("average_tone").alias("mean_tone"),
        F.min("news_date").alias("first_news"),
        F.max("news_date").alias("last_news"),
    )
    return events.select("global_event_id", "event_date").join(covered, "global_event_id", "left").select(
        "global_event_id", "event_date",
        F.coalesce("articles", F.lit(0)).cast("long").alias("articles"),
        F.coalesce("outlets", F.lit(0)).cast("long").alias("outlets"),
        "mean_tone", "first_news", "last_news",
    )


def event_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    """How widely, in what tone and when each event was reported."""
    listing = latest_articles(read_table(spark, base, "news_feed"), F.col("cameoeventids").isNotNull())
    return event_coverage(latest_events(read_table(spark, base, "geo_events")), listing)


EVENT_COVERAGE_SQL = "WITH " + PARSED_ARTICLES_CTE + """,
mentions AS (
    SELECT DISTINCT article_id, TRY_CAST(trim(part) AS BIGINT) AS global_event_id, news_date, sources, average_tone
    FROM (SELECT *, unnest(string_split(cameoeventids, ',')) AS part FROM parsed)
    WHERE regexp_full_match(trim(part), '[+-]?[0-9]+')
),
found AS (SELECT * FROM (WITH """ + LATEST_EVENTS_CTE + """ SELECT global_event_id, event_date FROM raw))
SELECT e.global_event_id, e.event_date, count(m.article_id) AS articles, count(DISTINCT m.sources) AS outlets,
       avg(m.average_tone) AS mean_tone, min(m.news_date) AS first_news, max(m.news_date) AS last_news
FROM found e LEFT JOIN mentions m USING (global_event_id)
GROUP BY e.global_event_id, e.event_date"""
