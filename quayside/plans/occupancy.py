"""Bed occupancy per care unit and day: how full a unit is, and how full it gets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.sources.tables import read_table

UNIT_DAY = ["first_careunit", "day"]


def bed_occupancy(stays: DataFrame, beds: Mapping[str, int] | None = None) -> DataFrame:
    """One row per care unit and calendar day, from the first to the last day with an occupied bed.

    ``stays`` counts the stays that touch the day, ``bed_days`` adds up their time within it, and
    ``peak`` is the most beds in use at one moment. A bed is free again at ``outtime``. Stays
    without a later ``outtime`` are left out. ``beds`` gives the beds of a unit; by default it has
    as many as its greatest peak.

    Each stay is cut at midnight, so the beds in use at the start of a day need no history, and a
    day of a unit is counted on its own.
    """
    times = [F.col(old).cast("timestamp_ntz").alias(new) for old, new in (("intime", "begin"), ("outtime", "end"))]
    valid = stays.select("first_careunit", *times).where("end > begin")
    valid = valid.withColumns({"first": F.expr("to_date(begin)"), "last": F.expr("to_date(end - INTERVAL '0.000001' SECOND)")})
    midnight, next_midnight = F.col("day").cast("timestamp_ntz"), F.date_add("day", 1).cast("timestamp_ntz")
    parts = valid.select("*", F.explode(F.sequence("first", "last")).alias("day")).select(
        *UNIT_DAY, F.greatest("begin", midnight).alias("begin"), F.least("end", next_midnight).alias("end")
    )
    micros = F.timestamp_diff("MICROSECOND", F.col("begin"), F.col("end"))
    totals = parts.groupBy(*UNIT_DAY).agg(F.count("*").alias("stays"), F.sum(micros).alias("micros"))

    move = lambda at, change: F.struct(F.col(at).alias("at"), F.lit(change).alias("change"))
    moves = parts.select(*UNIT_DAY, F.inline(F.array(move("begin", 1), move("end", -1))))
    moves = moves.groupBy(*UNIT_DAY, "at").agg(F.sum("change").alias("change"))
    in_use = F.sum("change").over(Window.partitionBy(*UNIT_DAY).orderBy("at"))
    peaks = moves.withColumn("in_use", in_use).groupBy(*UNIT_DAY).agg(F.max("in_use").alias("peak"))

    spans = valid.groupBy("first_careunit").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    every_day = spans.select("first_careunit", F.explode(F.sequence("first", "last")).alias("day"))
    rows = every_day.unionByName(totals, True).unionByName(peaks, True).groupBy(*UNIT_DAY).agg(
        F.coalesce(F.sum("stays"), F.lit(0)).alias("stays"),
        (F.coalesce(F.sum("micros"), F.lit(0)) / 86_400_000_000.0).alias("bed_days"),
        F.coalesce(F.max("peak"), F.lit(0)).alias("peak"),
    )
    capacity = F.max("peak").over(Window.partitionBy("first_careunit"))
    if beds:
        given = F.create_map(*[F.lit(x) for pair in beds.items() for x in pair])
        capacity = F.coalesce(F.try_element_at(given, F.col("first_careunit")).cast("long"), capacity)
    return rows.withColumn("occupancy_percent", 100.0 * F.col("bed_days") / capacity)


def icu_bed_occupancy_job(spark: SparkSession, base: str) -> DataFrame:
    """Daily occupancy of every intensive care unit."""
    return bed_occupancy(read_table(spark, base, "icustays"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

ICU_BED_OCCUPANCY_SQL = """
WITH s AS (SELECT first_careunit AS unit, intime AS b, outtime AS e FROM icustays WHERE outtime > intime),
span AS (SELECT unit, date_trunc('day', min(b)) AS lo, date_trunc('day', max(e - INTERVAL 1 MICROSECOND)) AS hi FROM s GROUP BY unit),
days AS (SELECT unit, unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY)) AS d FROM span),
here AS (
    SELECT days.unit, d, greatest(b, d) AS b, least(e, d + INTERVAL 1 DAY) AS e
    FROM days JOIN s ON s.unit IS NOT DISTINCT FROM days.unit AND b < d + INTERVAL 1 DAY AND e > d
),
moments AS (SELECT DISTINCT unit, d, b AS at FROM here),
used AS (
    SELECT m.unit, m.d, m.at, count(*) AS n
    FROM moments m JOIN here h ON h.unit IS NOT DISTINCT FROM m.unit AND h.d = m.d AND h.b <= m.at AND h.e > m.at
    GROUP BY ALL
),
daily AS (
    SELECT days.unit, days.d,
        (SELECT count(*) FROM here h WHERE h.unit IS NOT DISTINCT FROM days.unit AND h.d = days.d) AS stays,
        (SELECT coalesce(sum(date_diff('microsecond', h.b, h.e)), 0) / 86400000000.0
         FROM here h WHERE h.unit IS NOT DISTINCT FROM days.unit AND h.d = days.d) AS bed_days,
        (SELECT coalesce(max(n), 0) FROM used u WHERE u.unit IS NOT DISTINCT FROM days.unit AND u.d = days.d) AS peak
    FROM days
)
SELECT unit AS first_careunit, d::DATE AS day, stays, bed_days, peak,
    100.0 * bed_days / max(peak) OVER (PARTITION BY unit) AS occupancy_percent
FROM daily
"""
