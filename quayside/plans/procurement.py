"""Procurement screening over a purchases table.

Input columns: buyer, vendor, item, day (date), amount, quantity, unit_price (NULL when the
quantity is missing or not positive). Repeated rows are separate purchases. Every screen is
an aggregate, a window over pre-aggregated daily rows, or per-item statistics joined back,
so a hot item or buyer-vendor pair never pulls its raw rows into one task.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPLIT_LIMIT = 50_000.0
JUST_BELOW = 45_000.0
SPLIT_DAYS = 30


def _day_no(c: str = "day") -> Column:
    return F.unix_date(F.col(c))


def _split_windows(purchases: DataFrame, limit: float, days: int, just_below: float = JUST_BELOW) -> DataFrame:
    """Per buyer, vendor and day: the under-limit purchases of the day (``_n``) and of the trailing
    ``days`` days, and whether these are ``_reported`` as split.

    Purchases are first summed per pair and day, so the window runs over at most one row per
    calendar day of each pair, however many purchases a day holds.
    """
    under = purchases.where(F.col("amount") < limit)
    daily = under.groupBy("buyer", "vendor", "day").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("amount").alias("_total"),
        F.count_if(F.col("amount") >= just_below).alias("_jb"),
    )
    w = Window.partitionBy("buyer", "vendor").orderBy(_day_no()).rangeBetween(-(days - 1), 0)
    windows = daily.select(
        "buyer", "vendor", "day", "_n",
        F.sum("_n").over(w).cast("long").alias("purchases"),
        F.sum("_total").over(w).alias("window_total"),
        F.sum("_jb").over(w).cast("long").alias("just_below"),
    )
    return windows.withColumn("_reported", (F.col("purchases") >= 2) & (F.col("window_total") >= limit))


def split_purchases(
    purchases: DataFrame, limit: float = SPLIT_LIMIT, days: int = SPLIT_DAYS, just_below: float = JUST_BELOW
) -> DataFrame:
    """(buyer, vendor, day) whose trailing ``days``-day window of under-limit purchases has
    at least two purchases totalling the limit or more."""
    return _split_windows(purchases, limit, days, just_below).where("_reported").drop("_n", "_reported")


def item_stats(
    purchases: DataFrame, cutoff: datetime.date = datetime.date(1997, 1, 1)
) -> DataFrame:
    """Per item: earlier baseline price, and mean and sample deviation of unit prices."""
    priced = purchases.where(F.col("unit_price").isNotNull())
    return priced.groupBy("item").agg(
        F.avg(F.when(F.col("day") < F.lit(cutoff), F.col("unit_price"))).alias("baseline"),
        F.count(F.lit(1)).alias("n"),
        F.avg("unit_price").alias("mean"),
        F.stddev_samp("unit_price").alias("std"),
    )


def price_inflation(
    purchases: DataFrame, cutoff: datetime.date = datetime.date(1997, 1, 1), factor: float = 2.0
) -> DataFrame:
    """Per item with an earlier baseline: later purchases, how many cost over ``factor``
    times the baseline, and the spend above the baseline on those."""
    stats = item_stats(purchases, cutoff).where(F.col("baseline").isNotNull()).select("item", "baseline")
    later = purchases.where((F.col("day") >= F.lit(cutoff)) & F.col("unit_price").isNotNull())
    joined = later.join(stats, "item")
    inflated = F.col("unit_price") > F.lit(factor) * F.col("baseline")
    per_item = joined.groupBy("item").agg(
        F.count(F.lit(1)).alias("later_purchases"),
        F.count_if(inflated).alias("inflated"),
        F.sum(F.when(inflated, (F.col("unit_price") - F.col("baseline")) * F.col("quantity"))).alias("excess_spend"),
    )
    return stats.join(per_item, "item", "left").select(
        "item", "baseline",
        F.coalesce("later_purchases", F.lit(0)).cast("long").alias("later_purchases"),
        F.coalesce("inflated", F.lit(0)).cast("long").alias("inflated"),
        F.coalesce("excess_spend", F.lit(0.0)).alias("excess_spend"),
    )


def peer_benchmark(purchases: DataFrame) -> DataFrame:
    """Each buyer's mean unit price for an item against all other buyers' (leave-one-out)."""
    per = purchases.where(F.col("unit_price").isNotNull()).groupBy("item", "buyer").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("unit_price").alias("_sum")
    )
    w = Window.partitionBy("item")
    others_n = F.sum("purchases").over(w) - F.col("purchases")
    others_sum = F.sum("_sum").over(w) - F.col("_sum")
    out = per.select(
        "item", "buyer", "purchases",
        (F.col("_sum") / F.col("purchases")).alias("buyer_mean"),
        F.when(others_n > 0, others_sum / others_n).alias("peer_mean"),
    )
    return out.withColumn(
        "ratio", F.when(F.col("peer_mean") != 0, F.col("buyer_mean") / F.col("peer_mean"))
    )


def _outlier_flag(z: float) -> Column:
    return (F.col("std") > 0) & (F.abs(F.col("unit_price") - F.col("mean")) / F.col("std") > z)


def zscore_outliers(purchases: DataFrame, z: float = 3.0) -> DataFrame:
    """Per item: n, mean, sample deviation and purchases more than ``z`` deviations out."""
    stats = item_stats(purchases).select("item", "n", "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"))
    priced = purchases.where(F.col("unit_price").isNotNull()).select("item", "unit_price")
    flagged = priced.join(stats, "item").groupBy("item").agg(F.count_if(_outlier_flag(z)).alias("outliers"))
    return stats.join(flagged, "item", "left").select(
        "item", F.col("n").cast("long").alias("n"), "mean", "std", F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers")
    )


def expected_price_range(purchases: DataFrame, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """Per item: tenth and ninetieth percentile and the median of unit prices (exact)."""
    q = F.percentile(F.col("unit_price"), F.array(F.lit(low), F.lit(0.5), F.lit(high)))
    out = purchases.where(F.col("unit_price").isNotNull()).groupBy("item").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return out.select("item", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("p90"))


def spend_trend(purchases: DataFrame) -> DataFrame:
    """Monthly spend per buyer, its least-squares line and next month's projection."""
    month_no = (F.year("day") * 12 + F.month("day") - 1).cast("int")
    monthly = purchases.groupBy("buyer", month_no.alias("month_no")).agg(F.sum("amount").alias("spend"))
    x = F.col("month_no").cast("double")
    per = monthly.groupBy("buyer").agg(
        F.count(F.lit(1)).alias("months"),
        F.regr_slope("spend", x).alias("slope"),
        F.regr_intercept("spend", x).alias("intercept"),
        F.max("month_no").alias("last_month_no"),
    )
    enough = F.col("months") >= 2
    return per.select(
        "buyer", "months",
        F.when(enough, F.col("slope")).alias("slope"),
        F.when(enough, F.col("intercept")).alias("intercept"),
        "last_month_no",
        F.when(enough, F.col("intercept") + F.col("slope") * (F.col("last_month_no") + 1)).alias("projected"),
    )


def vendor_risk(
    purchases: DataFrame,
    weights: Sequence[float] = (1 / 3, 1 / 3, 1 / 3),
    edges: Sequence[float] = (20.0, 50.0),
    cutoff: datetime.date = datetime.date(1997, 1, 1),
    factor: float = 2.0,
    z: float = 3.0,
    limit: float = SPLIT_LIMIT,
    days: int = SPLIT_DAYS,
) -> DataFrame:
    """Weighted share of inflated, outlier and split purchases per vendor, and its level. The
    split share is one of the vendor's purchases under the limit, 0 if it has none.

    Item statistics join back to the purchases once. Purchases in reported split windows are counted
    on the pair's daily rows, whose window looks ``days`` ahead, and never joined back.
    """
    stats = item_stats(purchases, cutoff).select(
        "item", "baseline", "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std")
    )
    w = Window.partitionBy("buyer", "vendor").orderBy(_day_no()).rangeBetween(0, days - 1)
    known = F.col("buyer").isNotNull() & F.col("vendor").isNotNull() & F.col("day").isNotNull()
    daily = _split_windows(purchases, limit, days).select("vendor", "_n", (F.max("_reported").over(w) & known).alias("_covered"))
    splits = daily.groupBy(F.col("vendor").alias("_vendor")).agg(
        F.sum(F.when(F.col("_covered"), F.col("_n")).otherwise(0)).alias("_split"), F.sum("_n").alias("_under")
    )
    rows = purchases.select("vendor", "item", "day", "unit_price").join(stats, "item", "left")
    inflated = (F.col("day") >= F.lit(cutoff)) & (F.col("unit_price") > F.lit(factor) * F.col("baseline"))
    per = rows.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce(inflated, F.lit(False))).alias("_inf"),
        F.count_if(F.coalesce(_outlier_flag(z), F.lit(False))).alias("_out"),
    )
    per = per.join(splits, F.col("vendor").eqNullSafe(F.col("_vendor")), "left")
    shares = per.select(
        "vendor", "n",
        (F.col("_inf") / F.col("n")).alias("inflated_share"),
        (F.col("_out") / F.col("n")).alias("outlier_share"),
        F.coalesce(F.try_divide("_split", "_under"), F.lit(0.0)).alias("split_share"),
    )
    w1, w2, w3 = weights
    score = F.lit(100.0) * (
        F.lit(w1) * F.col("inflated_share") + F.lit(w2) * F.col("outlier_share") + F.lit(w3) * F.col("split_share")
    )
    level = F.when(score < edges[0], "green").when(score < edges[1], "yellow").otherwise("red")
    return shares.withColumn("score", score).withColumn("level", level)


def purchase_recommendations(purchases: DataFrame, risk: DataFrame, tie: float = 1e-9) -> DataFrame:
    """Per buyer and item: what was bought, the cheapest vendor of the item that is not at red risk,
    and what the same quantity would have cost there.

    A vendor's price is its mean unit price for the item over all buyers. Prices within ``tie`` of
    the least are equal and go to the least vendor, so all buyers of an item get one answer, NULL if
    every vendor is at red risk. ``risk`` is the result of ``vendor_risk``.
    """
    priced = purchases.where(F.col("unit_price").isNotNull())
    offers = priced.groupBy("item", "vendor").agg(F.avg("unit_price").alias("price"))
    offers = offers.join(risk.where(F.col("level") == "red").select("vendor"), "vendor", "left_anti")
    offers = offers.withColumn("least", F.min("price").over(Window.partitionBy("item")))
    cheapest = offers.where(F.col("price") - F.col("least") <= F.abs("least") * tie)
    best = cheapest.groupBy("item").agg(F.min(F.struct("vendor", "price")).alias("best"))
    bought = priced.groupBy("buyer", "item").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("quantity").alias("quantity"), F.sum("amount").alias("spent")
    )
    return bought.join(best, "item", "left").select(
        "buyer", "item", "purchases", "quantity", "spent",
        F.col("best.vendor").alias("recommended_vendor"),
        F.col("best.price").alias("recommended_price"),
        (F.col("best.price") * F.col("quantity")).alias("expected_cost"),
    )


def standardise_name(c: str | Column) -> Column:
    """Vendor or category name in one form: lower case, punctuation read as a space, single
    spaces, no outer spaces."""
    x = F.col(c) if isinstance(c, str) else c
    no_punct = F.regexp_replace(F.lower(x), r"[^\p{L}\p{N}]", " ")
    return F.trim(F.regexp_replace(no_punct, r"\s+", " "))


def consolidate_purchases(
    sources: dict[str, DataFrame], vendor_col: str = "vendor_name", category_col: str = "category"
) -> DataFrame:
    """Stack purchases from several source systems, tagging each row with its system and
    standardising vendor and category names so that the same party matches across systems."""
    parts = [df.withColumn("source_system", F.lit(name)) for name, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.withColumns(
        {
            "vendor_key": standardise_name(vendor_col),
            "category_key": standardise_name(category_col),
        }
    )
