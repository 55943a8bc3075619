"""Marketing: staging views, the campaign performance mart and its data tests.

Staging cleans each raw table in one projection; the mart aggregates clicks and conversions
per campaign before joining, so a hot campaign never multiplies rows; the data tests report
offending row counts per test, an empty count meaning a pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import cents_ratio, clean_email, proper_case, round_cents, to_cents
from quayside.operators.quality import check_unique, model_checks, run_checks
from quayside.sources.files import publish_view
from quayside.sources.tables import new_workspace, read_table

# Accepted values of the categorical columns.
CHANNELS = ["paid_search", "paid_social", "email", "organic", "display"]
STATUSES = ["active", "paused", "completed"]
CONVERSION_TYPES = ["purchase", "signup", "lead", "download"]
DEVICES = ["mobile", "desktop", "tablet"]

MART_COLUMNS = [
    "campaign_id", "campaign_name", "channel", "start_date", "budget_usd", "status", "end_date",
    "q_clicks", "q_clicked_users", "avg_cost_per_click", "q_converted_users", "avg_cost_per_conversion",
    "total_revenue_generated",
]


def stage_customers(customers: DataFrame) -> DataFrame:
    first, last = proper_case("first_name"), proper_case("last_name")
    return customers.select(
        "customer_id",
        first.alias("first_name"),
        last.alias("last_name"),
        F.concat(first, F.lit(" "), last).alias("full_name"),
        clean_email("email").alias("email"),
        proper_case("country").alias("country"),
        F.col("signup_date").cast("date").alias("signup_date"),
    )


def stage_campaigns(campaigns: DataFrame) -> DataFrame:
    return campaigns.select(
        "campaign_id", "campaign_name", "channel",
        F.col("start_date").cast("date").alias("start_date"),
        round_cents("budget_usd").alias("budget_usd"),
        "status",
        F.col("end_date").cast("date").alias("end_date"),
    )


def stage_ad_clicks(clicks: DataFrame) -> DataFrame:
    return clicks.select(
        "click_id", "campaign_id", "customer_id",
        F.col("click_date").cast("date").alias("click_date"),
        F.lower("device").alias("device"),
        round_cents("cost_usd").alias("cost_usd"),
    )


def stage_conversions(conversions: DataFrame) -> DataFrame:
    return conversions.select(
        "conversion_id", "click_id", "customer_id", "campaign_id",
        F.col("conversion_date").cast("date").alias("conversion_date"),
        round_cents("revenue_usd").alias("revenue_usd"),
        F.lower("conversion_type").alias("conversion_type"),
    )


def campaign_performance(campaigns: DataFrame, clicks: DataFrame, conversions: DataFrame) -> DataFrame:
    """Every staged campaign with its click and conversion figures.

    Money averages are taken in whole cents with exact integer rounding (half away from
    zero); a campaign without activity keeps NULLs rather than zeros.
    """
    click_stats = clicks.groupBy("campaign_id").agg(
        F.count_distinct("click_id").alias("q_clicks"),
        F.count_distinct("customer_id").alias("q_clicked_users"),
        cents_ratio(F.sum(to_cents("cost_usd")), F.count("cost_usd")).alias("avg_cost_per_click"),
    )
    conversion_stats = conversions.groupBy("campaign_id").agg(
        F.count_distinct("customer_id").alias("q_converted_users"),
        (F.sum(to_cents("revenue_usd")) / F.lit(100.0)).alias("total_revenue_generated"),
    )
    mart = campaigns.join(click_stats, "campaign_id", "left").join(conversion_stats, "campaign_id", "left")
    mart = mart.withColumn(
        "avg_cost_per_conversion", cents_ratio(to_cents("budget_usd"), F.col("q_converted_users"))
    )
    return mart.select(*MART_COLUMNS).orderBy("campaign_id")


def marketing_checks(raw: dict[str, DataFrame], staged: dict[str, DataFrame], mart: DataFrame) -> DataFrame:
    """The marketing data tests; one row per test with its failure count.

    Row-level checks of each table run in one aggregation pass over it; each uniqueness
    check is one grouped aggregate on its key.
    """
    ids = {"customers": "customer_id", "campaigns": "campaign_id", "ad_clicks": "click_id", "conversions": "conversion_id"}
    specs: dict[str, list] = {f"{p}_{n}": [(k, "not_null")] for n, k in ids.items() for p in ("raw", "stg")}
    specs["mart"] = [("campaign_id", "not_null"), ("start_date", "not_null"), ("status", "accepted", STATUSES),
                     ("avg_cost_per_conversion", "negative"), ("q_converted_users", "negative")]
    specs["stg_customers"] += [("signup_date", "not_null")]
    specs["stg_conversions"] += [(c, "not_null") for c in ("click_id", "customer_id", "campaign_id", "conversion_date")]
    specs["stg_conversions"] += [("conversion_type", "accepted", CONVERSION_TYPES)]
    specs["stg_ad_clicks"] += [(c, "not_null") for c in ("campaign_id", "customer_id", "click_date")]
    specs["stg_ad_clicks"] += [("device", "accepted", DEVICES), ("cost_usd", "negative")]
    specs["stg_campaigns"] += [("channel", "accepted", CHANNELS), ("status", "accepted", STATUSES)]
    frames = {f"raw_{n}": raw[n] for n in ids} | {f"stg_{n}": staged[n] for n in ids} | {"mart": mart}
    checks = [model_checks(frames[m], m, s) for m, s in specs.items()]
    for name, key in ids.items():
        for prefix, source in (("raw", raw), ("stg", staged)):
            checks.append(check_unique(source[name], key, f"{prefix}_{name}.{key}.unique"))
    checks.append(check_unique(mart, "campaign_id", "mart.campaign_id.unique"))
    return run_checks(checks)


# --------------------------------------------------------------------------- jobs over a table folder

RAW_TABLES = {"customers": "mkt_customers", "campaigns": "campaigns", "ad_clicks": "ad_clicks", "conversions": "conversions"}
STAGERS = {
    "customers": stage_customers,
    "campaigns": stage_campaigns,
    "ad_clicks": stage_ad_clicks,
    "conversions": stage_conversions,
}


def raw_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {k: read_table(spark, base, v) for k, v in RAW_TABLES.items()}


def staged_views(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The four staging views, published as stg_customers, stg_campaigns, ..."""
    raw = raw_tables(spark, base)
    return {k: publish_view(STAGERS[k](raw[k]), f"stg_{k}") for k in raw}


def build_mart(spark: SparkSession, base: str) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """Stage, build the mart as a stored table, and run the data tests after the build."""
    staged = staged_views(spark, base)
    mart = campaign_performance(staged["campaigns"], staged["ad_clicks"], staged["conversions"])
    path = f"{new_workspace(spark, 'marketing')}/mrt_campaign_performance"
    mart.coalesce(1).write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    tests = marketing_checks(raw_tables(spark, base), staged, stored)
    return stored, staged, tests


def stage_customers_job(spark: SparkSession, base: str) -> DataFrame:
    return staged_views(spark, base)["customers"]


def stage_campaigns_job(spark: SparkSession, base: str) -> DataFrame:
    return staged_views(spark, base)["campaigns"]


def stage_ad_clicks_job(spark: SparkSession, base: str) -> DataFrame:
    return staged_views(spark, base)["ad_clicks"]


def stage_conversions_job(spark: SparkSession, base: str) -> DataFrame:
    return staged_views(spark, base)["conversions"]


def campaign_performance_job(spark: SparkSession, base: str) -> DataFrame:
    mart, _, tests = build_mart(spark, base)
    tests.collect()
    return mart.orderBy("campaign_id")


def marketing_data_tests_job(spark: SparkSession, base: str) -> DataFrame:
    return build_mart(spark, base)[2]


# --------------------------------------------------------------------------- reference SQL (DuckDB)

STAGED_CTE = """
stg_customers AS (
    SELECT customer_id,
           upper(substring(first_name, 1, 1)) || lower(substring(first_name, 2)) AS first_name,
           upper(substring(last_name, 1, 1)) || lower(substring(last_name, 2)) AS last_name,
           upper(substring(first_name, 1, 1)) || lower(substring(first_name, 2)) || ' '
               || upper(substring(last_name, 1, 1)) || lower(substring(last_name, 2)) AS full_name,
           CASE WHEN email LIKE '%@%.%' THEN lower(trim(email)) END AS email,
           upper(substring(country, 1, 1)) || lower(substring(country, 2)) AS country,
           CAST(signup_date AS DATE) AS signup_date
    FROM mkt_customers
),
stg_campaigns AS (
    SELECT campaign_id, campaign_name, channel, CAST(start_date AS DATE) AS start_date,
           CAST(round(CAST(budget_usd AS DECIMAL(20, 4)), 2) AS DOUBLE) AS budget_usd,
           status, CAST(end_date AS DATE) AS end_date
    FROM campaigns
),
stg_ad_clicks AS (
    SELECT click_id, campaign_id, customer_id, CAST(click_date AS DATE) AS click_date, lower(device) AS device,
           CAST(round(CAST(cost_usd AS DECIMAL(20, 4)), 2) AS DOUBLE) AS cost_usd
    FROM ad_clicks
),
stg_conversions AS (
    SELECT conversion_id, click_id, customer_id, campaign_id, CAST(conversion_date AS DATE) AS conversion_date,
           CAST(round(CAST(revenue_usd AS DECIMAL(20, 4)), 2) AS DOUBLE) AS revenue_usd,
           lower(conversion_type) AS conversion_type
    FROM conversions
),
click_stats AS (
    SELECT campaign_id, count(DISTINCT click_id) AS q_clicks, count(DISTINCT customer_id) AS q_clicked_users,
           CASE WHEN count(cost_usd) > 0 THEN
               sign(sum(CAST(CAST(cost_usd AS DECIMAL(20, 2)) * 100 AS BIGINT)))
               * ((2 * abs(sum(CAST(CAST(cost_usd AS DECIMAL(20, 2)) * 100 AS BIGINT))) + count(cost_usd))
                  // (2 * count(cost_usd))) / 100.0 END AS avg_cost_per_click
    FROM stg_ad_clicks GROUP BY campaign_id
),
conversion_stats AS (
    SELECT campaign_id, count(DISTINCT customer_id) AS q_converted_users,
           CAST(sum(CAST(revenue_usd AS DECIMAL(20, 2))) AS DOUBLE) AS total_revenue_generated
    FROM stg_conversions GROUP BY campaign_id
),
mart AS (
    SELECT c.*, k.q_clicks, k.q_clicked_users, k.avg_cost_per_click, v.q_converted_users,
           CASE WHEN v.q_converted_users > 0
                THEN sign(c.budget_usd) * ((2 * CAST(abs(CAST(c.budget_usd AS DECIMAL(20, 2))) * 100 AS BIGINT)
                      + v.q_converted_users) // (2 * v.q_converted_users)) / 100.0 END
               AS avg_cost_per_conversion,
           v.total_revenue_generated
    FROM stg_campaigns c
    LEFT JOIN click_stats k ON k.campaign_id = c.campaign_id
    LEFT JOIN conversion_stats v ON v.campaign_id = c.campaign_id
)"""

STAGE_CUSTOMERS_SQL = "WITH " + STAGED_CTE + "\nSELECT * FROM stg_customers"
STAGE_CAMPAIGNS_SQL = "WITH " + STAGED_CTE + "\nSELECT * FROM stg_campaigns"
STAGE_AD_CLICKS_SQL = "WITH " + STAGED_CTE + "\nSELECT * FROM stg_ad_clicks"
STAGE_CONVERSIONS_SQL = "WITH " + STAGED_CTE + "\nSELECT * FROM stg_conversions"
CAMPAIGN_PERFORMANCE_SQL = "WITH " + STAGED_CTE + """
SELECT campaign_id, campaign_name, channel, start_date, budget_usd, status, end_date, q_clicks, q_clicked_users,
       avg_cost_per_click, q_converted_users, avg_cost_per_conversion, total_revenue_generated
FROM mart ORDER BY campaign_id"""


def _unique_sql(model: str, col: str) -> str:
    return (
        f"SELECT '{model}.{col}.unique' AS test, (SELECT count(*) FROM (SELECT {col} FROM {model} "
        f"WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1)) AS failures"
    )


def _where_sql(model: str, col: str, kind: str, cond: str) -> str:
    return f"SELECT '{model}.{col}.{kind}' AS test, (SELECT count(*) FROM {model} WHERE {cond}) AS failures"


def _tests_sql() -> str:
    parts = []
    ids = [("customers", "customer_id"), ("campaigns", "campaign_id"), ("ad_clicks", "click_id"), ("conversions", "conversion_id")]
    for name, key in ids:
        for model in (f"raw_{name}", f"stg_{name}"):
            parts.append(_unique_sql(model, key))
            parts.append(_where_sql(model, key, "not_null", f"{key} IS NULL"))
    parts.append(_unique_sql("mart", "campaign_id"))
    parts.append(_where_sql("mart", "campaign_id", "not_null", "campaign_id IS NULL"))
    for model, cols in (
        ("stg_customers", ["signup_date"]),
        ("stg_conversions", ["click_id", "customer_id", "campaign_id", "conversion_date"]),
        ("stg_ad_clicks", ["campaign_id", "customer_id", "click_date"]),
        ("mart", ["start_date"]),
    ):
        for c in cols:
            parts.append(_where_sql(model, c, "not_null", f"{c} IS NULL"))
    for model, col, allowed in (
        ("stg_campaigns", "channel", CHANNELS),
        ("stg_campaigns", "status", STATUSES),
        ("mart", "status", STATUSES),
        ("stg_conversions", "conversion_type", CONVERSION_TYPES),
        ("stg_ad_clicks", "device", DEVICES),
    ):
        values = ", ".join(f"'{v}'" for v in allowed)
        parts.append(_where_sql(model, col, "accepted", f"{col} IS NOT NULL AND {col} NOT IN ({values})"))
    for model, col in (("stg_ad_clicks", "cost_usd"), ("mart", "avg_cost_per_conversion"), ("mart", "q_converted_users")):
        parts.append(_where_sql(model, col, "negative", f"{col} < 0"))
    raw = (
        "raw_customers AS (SELECT * FROM mkt_customers), raw_campaigns AS (SELECT * FROM campaigns), "
        "raw_ad_clicks AS (SELECT * FROM ad_clicks), raw_conversions AS (SELECT * FROM conversions),"
    )
    body = "\nUNION ALL\n".join(parts)
    return f"WITH {raw}{STAGED_CTE},\ntests AS (\n{body}\n)\nSELECT test, failures, failures = 0 AS passed FROM tests"


MARKETING_DATA_TESTS_SQL = _tests_sql()
