"""What port operators act on: the daily board of all ports, alternatives for ports in trouble, and
the chance of a disruption in the days ahead.

All three start from the status that port news gives a port on a day (``news.port_status``). A port
is a location code of a shipping route.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.columns import field, finite_double
from quayside.functions.geo import great_circle_km
from quayside.plans.events import LATEST_EVENTS_CTE, cosine_distance_sql, latest_events
from quayside.plans.news import (
    PACIFIC_CODES,
    PARSED_ARTICLES_CTE,
    clean_articles,
    has,
    latest_articles,
    not_charged,
    port_status,
    port_status_levels_job,
    route_articles_filter,
    strict_port_filter,
    theme_count,
    theme_weight,
)
from quayside.sources.tables import new_workspace, read_table

#: Themes that tell of each threat to a port.
THREATS = {
    "labor_news": ["LABOR_DISPUTE", "WAGE_TALKS"],
    "unrest_news": ["CIVIC_PROTEST"],
    "climate_news": ["WEATHER_STORM", "FLOOD_WARNING"],
}
TROUBLED = ["warning", "critical"]


# --------------------------------------------------------------------------- daily board


def daily_news(cleaned: DataFrame, threats: Mapping[str, Sequence[str]] = THREATS) -> DataFrame:
    """Per day and port with a reported article: its disruption score, the reported articles of each
    threat, and the URL of its most negative article."""
    reported = F.coalesce(not_charged() & strict_port_filter() & (F.col("average_tone") < 0), F.lit(False))

    def tells_of(themes: Sequence[str]) -> Column:
        found = F.lit(False)
        for theme in themes:
            found = found | has("themes", theme)
        return found

    counts = [F.count_if(reported & tells_of(themes)).alias(name) for name, themes in threats.items()]
    daily = cleaned.groupBy("news_date", "location_code").agg(
        F.sum(F.when(reported, theme_weight(theme_count()))).cast("long").alias("disruption_score"),
        *counts,
        F.max(F.when(F.col("rank") == 1, F.col("source_url"))).alias("top_story_url"),
    )
    return daily.where(F.col("disruption_score").isNotNull())


def port_board(cleaned: DataFrame, events: DataFrame, threats: Mapping[str, Sequence[str]] = THREATS) -> DataFrame:
    """One row per port and day with a status: score, risk, news of each threat, events at the port
    that day with their mean impact, and the leading story."""
    status = port_status(daily_news(cleaned, threats), keep=[*threats, "top_story_url"])
    impact = events.groupBy(F.col("event_date").alias("news_date"), F.col("action_geo_adm1_code").alias("location_code")).agg(
        F.count(F.lit(1)).alias("events"), F.avg(F.col("goldstein_scale").cast("double")).alias("mean_goldstein")
    )
    return status.join(impact, ["news_date", "location_code"], "left").select(
        "news_date", "location_code", "disruption_score", "risk_percent", "status", *threats,
        F.coalesce("events", F.lit(0)).cast("long").alias("events"), "mean_goldstein", "top_story_url",
    )


def port_daily_board_job(spark: SparkSession, base: str) -> DataFrame:
    """Build the dashboard's table, written by day so that one day is read without the others."""
    cleaned = clean_articles(latest_articles(read_table(spark, base, "news_feed"), route_articles_filter()))
    board = port_board(cleaned, latest_events(read_table(spark, base, "geo_events")))
    path = f"{new_workspace(spark, 'port-board')}/port_daily_board"
    board.repartitionByRange("news_date", "location_code").sortWithinPartitions("news_date", "location_code").write.parquet(path)
    return spark.read.schema(board.schema).parquet(path)


# --------------------------------------------------------------------------- diversions


def port_positions(articles: DataFrame) -> DataFrame:
    """(location_code, latitude, longitude): the place that most articles of a code give. Of equally
    frequent places the southernmost counts, then the westernmost."""
    first = F.substring_index("locations", ";", 1)
    places = articles.select(
        field(first, "#", 3).alias("location_code"),
        finite_double(field(first, "#", 4)).alias("latitude"),
        finite_double(field(first, "#", 5)).alias("longitude"),
    ).where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    counted = places.groupBy("location_code", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    best = counted.groupBy("location_code").agg(F.min(F.struct(-F.col("n"), "latitude", "longitude")).alias("place"))
    return best.select("location_code", "place.latitude", "place.longitude")


def port_diversions(status: DataFrame, positions: DataFrame, alternatives: int = 3) -> DataFrame:
    """For each port in trouble on a day, the nearest ports that are not in trouble that day.

    ``positions`` has one row per location code of the shipping routes, a fixed short list, so it is
    sent to every task and paired with itself. Ports that it lacks get and are no alternatives.
    """
    ports = positions.join(status.select("location_code").distinct(), "location_code", "left_semi")
    others = ports.select(F.col("location_code").alias("alternative"), F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"))
    ways = ports.join(F.broadcast(others), F.col("location_code") != F.col("alternative")).select(
        "location_code", "alternative", great_circle_km("latitude", "longitude", "lat2", "lon2").alias("distance_km")
    )
    troubled = status.where(F.col("status").isin(TROUBLED)).select("news_date", "location_code", "status")
    closed = troubled.select("news_date", F.col("location_code").alias("alternative"))
    open_ways = troubled.join(ways, "location_code").join(closed, ["news_date", "alternative"], "left_anti")
    nearest = Window.partitionBy("news_date", "location_code").orderBy("distance_km", "alternative")
    ranked = open_ways.withColumn("rank", F.row_number().over(nearest).cast("int")).where(F.col("rank") <= alternatives)
    return ranked.select("news_date", "location_code", "status", "rank", "alternative", "distance_km")


def port_diversions_job(spark: SparkSession, base: str) -> DataFrame:
    """Where ships can go instead, for every port and day in trouble."""
    at_ports = latest_articles(read_table(spark, base, "news_feed"), F.col("location_code").isin(PACIFIC_CODES))
    return port_diversions(port_status_levels_job(spark, base), port_positions(at_ports))


# --------------------------------------------------------------------------- forecast

AHEAD = (2, 7)
SIGNALS = ["risk", "troubled", "risk_7", "troubled_7", "risk_28", "troubled_28", "score_28"]


def with_signals(status: DataFrame) -> DataFrame:
    """Status rows with what was known of the port that day, and whether trouble followed.

    ``outcome`` looks from two to seven days ahead and is NULL where the table ends before.
    """
    bad = F.col("status").isin(TROUBLED).cast("double")
    days = Window.partitionBy("location_code").orderBy(F.unix_date("news_date"))
    past = lambda n: days.rangeBetween(-(n - 1), 0)
    risk = F.coalesce(F.col("risk_percent"), F.lit(0.0)) / 100
    last_day = status.agg(F.max("news_date").alias("last_day"))
    followed = F.coalesce(F.max(bad).over(days.rangeBetween(*AHEAD)), F.lit(0.0)) > 0
    signals = {
        "risk": risk,
        "troubled": bad,
        "risk_7": F.avg(risk).over(past(7)),
        "troubled_7": F.avg(bad).over(past(7)),
        "risk_28": F.avg(risk).over(past(28)),
        "troubled_28": F.avg(bad).over(past(28)),
        "score_28": F.log1p(F.avg("disruption_score").over(past(28))),
    }
    known = F.date_add("news_date", AHEAD[1]) <= F.col("last_day")
    rows = status.withColumns(signals | {"followed": followed}).join(F.broadcast(last_day))
    return rows.select("news_date", "location_code", *SIGNALS, F.when(known, F.col("followed")).alias("outcome"))


def disruption_forecast(status: DataFrame, cutoff: datetime.date = datetime.date(2024, 5, 1), penalty: float = 0.05) -> DataFrame:
    """How likely a port is in trouble two to seven days after each day from ``cutoff`` on.

    A logistic regression learns from the days whose outcome was known before the cutoff, so later
    news changes no earlier probability. Where those days all ended alike, or there are none, their
    share of trouble (a half without days) is the answer for every port.
    """
    rows = with_signals(status)
    learnt = rows.where(F.date_add("news_date", AHEAD[1]) < F.lit(cutoff)).withColumn("label", F.col("outcome").cast("double"))
    asked = rows.where(F.col("news_date") >= F.lit(cutoff))
    share = learnt.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        chance = F.lit(0.5 if share is None else share)
        return asked.select("news_date", "location_code", chance.alias("disruption_probability"), "outcome")
    vectors = VectorAssembler(inputCols=SIGNALS, outputCol="features")
    # One order of rows, so that sums of doubles and with them the model are the same in every run.
    ordered = vectors.transform(learnt).select("news_date", "location_code", "features", "label")
    ordered = ordered.where("label IS NOT NULL")
    model = LogisticRegression(regParam=penalty).fit(ordered.repartition(8, "location_code").sortWithinPartitions("location_code", "news_date"))
    chance = vector_to_array("probability")[1]
    scored = model.transform(vectors.transform(asked))
    return scored.select("news_date", "location_code", chance.alias("disruption_probability"), "outcome")


def port_disruption_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    """Forecast trouble at every port from May 2024 on."""
    return disruption_forecast(port_status_levels_job(spark, base))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

STATUS_CTE = PARSED_ARTICLES_CTE + """,
status AS (
    SELECT *, CASE WHEN risk_percent > 80 THEN 'critical' WHEN risk_percent > 50 THEN 'warning' ELSE 'normal' END AS status
    FROM (
        SELECT news_date, location_code, disruption_score,
               100.0 * disruption_score / nullif(max(disruption_score) OVER (
                   PARTITION BY location_code ORDER BY news_date ROWS UNBOUNDED PRECEDING), 0) AS risk_percent
        FROM scores
    )
)"""

PORT_DAILY_BOARD_SQL = "WITH " + STATUS_CTE + """,
reported AS (
    SELECT news_date, location_code,
           count(*) FILTER (WHERE contains(themes, 'LABOR_DISPUTE') OR contains(themes, 'WAGE_TALKS')) AS labor_news,
           count(*) FILTER (WHERE contains(themes, 'CIVIC_PROTEST')) AS unrest_news,
           count(*) FILTER (WHERE contains(themes, 'WEATHER_STORM') OR contains(themes, 'FLOOD_WARNING')) AS climate_news
    FROM cleaned
    WHERE NOT coalesce(average_tone BETWEEN -0.5 AND 0.5 AND polarity >= 9, false)
      AND contains(themes, 'PORT') AND contains(themes, 'TRANSPORT') AND average_tone < 0
    GROUP BY ALL
),
impact AS (
    SELECT * FROM (
        WITH """ + LATEST_EVENTS_CTE + """
        SELECT event_date AS news_date, action_geo_adm1_code AS location_code, count(*) AS events,
               avg(CAST(goldstein_scale AS DOUBLE)) AS mean_goldstein
        FROM raw GROUP BY ALL
    )
)
SELECT s.news_date, s.location_code, s.disruption_score, s.risk_percent, s.status, r.labor_news, r.unrest_news, r.climate_news,
       coalesce(i.events, 0) AS events, i.mean_goldstein, c.source_url AS top_story_url
FROM status s
JOIN reported r USING (news_date, location_code)
LEFT JOIN impact i USING (news_date, location_code)
JOIN cleaned c ON c.news_date = s.news_date AND c.location_code = s.location_code AND c.rank = 1"""

PORT_DIVERSIONS_SQL = "WITH " + STATUS_CTE + """,
places AS (
    SELECT location_code, TRY_CAST(string_split(split_part(locations, ';', 1), '#')[5] AS DOUBLE) AS lat,
           TRY_CAST(string_split(split_part(locations, ';', 1), '#')[6] AS DOUBLE) AS lon
    FROM parsed
),
positions AS (
    SELECT location_code, lat, lon FROM places
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND location_code IN (SELECT location_code FROM status)
    GROUP BY location_code, lat, lon
    QUALIFY row_number() OVER (PARTITION BY location_code ORDER BY count(*) DESC, lat, lon) = 1
),
ways AS (
    SELECT t.news_date, t.location_code, t.status, b.location_code AS alternative,
           """ + cosine_distance_sql("a.lat", "a.lon", "b.lat", "b.lon") + """ AS distance_km
    FROM status t JOIN positions a USING (location_code) JOIN positions b ON b.location_code <> t.location_code
    WHERE t.status <> 'normal' AND NOT EXISTS (
        SELECT 1 FROM status o WHERE o.news_date = t.news_date AND o.location_code = b.location_code AND o.status <> 'normal')
)
SELECT news_date, location_code, status,
       CAST(row_number() OVER (PARTITION BY news_date, location_code ORDER BY distance_km, alternative) AS INTEGER) AS rank,
       alternative, distance_km
FROM ways QUALIFY rank <= 3"""
