"""Click attribution: each conversion credited to the campaign of the click behind it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import to_cents
from quayside.plans.marketing import STAGED_CTE, staged_views

#: Of different rows with one click id, the one with the least of these stands, nulls last.
CLICK_ORDER = ["click_date", "campaign_id", "customer_id", "device", "cost_usd"]
COUNTS = ["clicks", "converted_clicks", "conversions", "moved", "revenue", "cost"]


def cents(amount: str) -> Column:
    return to_cents(F.when(~F.isnan(amount), F.col(amount)))


def click_attribution(campaigns: DataFrame, clicks: DataFrame, conversions: DataFrame) -> DataFrame:
    """One row per campaign, and one of a null campaign for clicks and conversions that lead to none.

    A conversion counts for the campaign of its click, whatever campaign it names itself; ``moved``
    counts those that name another. Money is added up in whole cents. Conversions are added up by
    click before the join, so that neither a busy click nor a missing click id gathers rows.
    """
    known = campaigns.where("campaign_id IS NOT NULL").select("campaign_id").distinct()
    order = F.struct(*[part for c in CLICK_ORDER for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    single = clicks.groupBy("click_id").agg(F.min(order).alias("click")).select("click_id", "click.campaign_id", "click.cost_usd")
    single = single.join(known.withColumn("is_known", F.lit(True)), "campaign_id", "left").select(
        "click_id", F.when(F.col("is_known"), F.col("campaign_id")).alias("campaign_id"), "cost_usd"
    )

    made = conversions.groupBy("click_id", F.col("campaign_id").alias("named")).agg(
        F.count("*").alias("conversions"), F.sum(cents("revenue_usd")).alias("revenue")
    )
    credited = made.join(single.select("click_id", "campaign_id", F.lit(1).alias("converted")), "click_id", "left")
    moved = F.col("campaign_id").isNotNull() & ~F.col("named").eqNullSafe(F.col("campaign_id"))
    by_click = credited.groupBy("campaign_id", "click_id").agg(
        F.max("converted").alias("converted_clicks"),
        F.sum("conversions").alias("conversions"),
        F.sum(F.when(moved, F.col("conversions"))).alias("moved"),
        F.sum("revenue").alias("revenue"),
    )
    clicked = single.groupBy("campaign_id").agg(F.count("*").alias("clicks"), F.sum(cents("cost_usd")).alias("cost"))
    without = campaigns.sparkSession.range(1).select(F.lit(None).cast("long").alias("campaign_id"))
    rows = known.union(without).unionByName(clicked, True).unionByName(by_click.drop("click_id"), True)
    total = rows.groupBy("campaign_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS])
    return total.select(
        "campaign_id", "clicks", "converted_clicks", "conversions", "moved",
        (F.col("revenue") / 100.0).alias("revenue"),
        (F.col("cost") / 100.0).alias("cost"),
        F.when(F.col("clicks") > 0, 100.0 * F.col("converted_clicks") / F.col("clicks")).alias("conversion_rate_percent"),
        F.when(F.col("cost") > 0, F.col("revenue") / F.col("cost")).alias("return_on_ad_spend"),
    )


def click_attribution_job(spark: SparkSession, base: str) -> DataFrame:
    """Clicks, credited conversions and return on ad spend of every campaign."""
    staged = staged_views(spark, base)
    return click_attribution(staged["campaigns"], staged["ad_clicks"], staged["conversions"])


# --------------------------------------------------------------------------- reference SQL (DuckDB)

CLICK_ATTRIBUTION_SQL = "WITH " + STAGED_CTE + """
, one AS (
    SELECT * FROM stg_ad_clicks QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY click_date NULLS LAST,
        campaign_id NULLS LAST, customer_id NULLS LAST, device NULLS LAST, cost_usd NULLS LAST) = 1
),
k AS (
    SELECT click_id, cost_usd, CASE WHEN campaign_id IN (SELECT campaign_id FROM stg_campaigns WHERE campaign_id IS NOT NULL)
        THEN campaign_id END AS campaign_id FROM one
),
v AS (
    SELECT c.click_id, c.campaign_id AS named, c.revenue_usd, k.campaign_id, k.click_id AS hit
    FROM stg_conversions c LEFT JOIN k ON k.click_id = c.click_id
),
ids AS (SELECT DISTINCT campaign_id FROM stg_campaigns WHERE campaign_id IS NOT NULL UNION ALL SELECT NULL),
a AS (
    SELECT campaign_id, count(*) AS clicks, sum(cost_usd) FILTER (NOT isnan(cost_usd)) AS cost FROM k GROUP BY campaign_id
),
b AS (
    SELECT campaign_id, count(DISTINCT hit) AS converted, count(*) AS conversions,
        count(*) FILTER (campaign_id IS NOT NULL AND named IS DISTINCT FROM campaign_id) AS moved,
        sum(revenue_usd) FILTER (NOT isnan(revenue_usd)) AS revenue
    FROM v GROUP BY campaign_id
)
SELECT ids.campaign_id, coalesce(clicks, 0) AS clicks, coalesce(converted, 0) AS converted_clicks,
    coalesce(conversions, 0) AS conversions, coalesce(moved, 0) AS moved, coalesce(revenue, 0)::DOUBLE AS revenue,
    coalesce(cost, 0)::DOUBLE AS cost, CASE WHEN clicks > 0 THEN 100.0 * coalesce(converted, 0) / clicks END AS conversion_rate_percent,
    CASE WHEN cost > 0 THEN coalesce(revenue, 0) / cost END AS return_on_ad_spend
FROM ids LEFT JOIN a ON a.campaign_id IS NOT DISTINCT FROM ids.campaign_id
LEFT JOIN b ON b.campaign_id IS NOT DISTINCT FROM ids.campaign_id
"""
