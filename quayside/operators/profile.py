"""Table profiling and descriptive statistics as partial + final aggregates.

Exact quantiles use Spark's ``percentile`` (linear interpolation at p * (n - 1), like
pandas), which keeps each group's distinct values; ``approx_quartiles`` bounds memory for
groups too large for that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unpivot_columns(df: DataFrame, cols: Sequence[str], key_name: str = "column", value_name: str = "value") -> DataFrame:
    """One row per (input row, column) holding the column's name and its value as text."""
    pairs = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v")) for c in cols])
    return df.select(F.explode(pairs).alias("_p")).select(F.col("_p.k").alias(key_name), F.col("_p.v").alias(value_name))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Missing (NULL) count and percent per column, one aggregate pass over the table."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    one = df.agg(*aggs)
    rows = one.select(
        F.lit(table_name).alias("table_name"),
        F.col("_rows"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in df.columns])).alias("_c"),
    )
    # Percent to 2 places, half up, in integer arithmetic so that it is exact.
    pct = F.floor((F.col("_c.missing") * 20000 + F.col("_rows")) / (F.col("_rows") * 2)) / 100.0
    return rows.select(
        "table_name",
        F.col("_c.column_name").alias("column_name"),
        F.col("_c.missing").cast("long").alias("missing"),
        pct.cast("double").alias("missing_percent"),
    ).where(F.col("missing") > 0)


def value_counts(df: DataFrame, cols: Sequence[str | Column], source_names: Sequence[str]) -> DataFrame:
    """Frequency and percent of each non-NULL value, per source column."""
    pairs = F.array(*[F.struct(F.lit(n).alias("k"), (F.col(c) if isinstance(c, str) else c).cast("string").alias("v"))
                      for c, n in zip(cols, source_names)])
    long = df.select(F.explode(pairs).alias("_p")).where(F.col("_p.v").isNotNull())
    counts = long.groupBy(F.col("_p.k").alias("source"), F.col("_p.v").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("source"))
    return counts.withColumn("percent", F.col("n") * 100.0 / total)


def describe(df: DataFrame, value: str, by: str | None = None, all_label: str = "ALL") -> DataFrame:
    """n, mean, sample deviation, min, exact quartiles and max; per group and overall."""
    x = F.col(value)
    stats = [
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.max(x).alias("max"),
    ]
    if by is None:
        out = df.agg(*stats)
        keys: list[Column] = []
    else:
        out = df.rollup(by).agg(*stats, F.grouping(by).alias("_g"))
        label = F.when(F.col("_g") == 1, F.lit(all_label)).otherwise(F.col(by))
        keys = [label.alias(by)]
    return out.select(
        *keys,
        F.col("n").cast("long").alias("n"),
        "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        F.col("min").cast("double").alias("min"),
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q75"),
        F.col("max").cast("double").alias("max"),
    )


def approx_quartiles(df: DataFrame, value: str, by: str, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quartiles per group, in memory bounded by ``accuracy``."""
    q = F.percentile_approx(F.col(value), [0.25, 0.5, 0.75], accuracy)
    return df.where(F.col(value).isNotNull()).groupBy(by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        by, "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75")
    )


def histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Counts in equal-width bins from min to max; the last bin is closed; empty bins stay.

    The range is two scalars read back first; every bin row comes from a sequence, and the
    counts join to it on the bin number.
    """
    data = df.where(F.col(value).isNotNull())
    lo, hi = data.agg(F.min(value), F.max(value)).first()
    spark = df.sparkSession
    if lo is None:
        return spark.range(1, bins + 1).select(
            F.col("id").cast("int").alias("bin"), F.lit(None).cast("double").alias("lower"),
            F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("n"),
        )
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col(value) - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins))
    else:
        b = F.lit(1)
    counts = data.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return frame.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).cast("double").alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).cast("double").alias("upper"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and the outlier count."""
    q = df.where(F.col(value).isNotNull()).groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
    )
    q = q.select(by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    # One statistics row per group; AQE broadcasts it when its measured size is small.
    joined = df.where(F.col(value).isNotNull()).join(q, by)
    x = F.col(value).cast("double")
    whiskers = joined.groupBy(by).agg(
        F.min(F.when(x >= F.col("q1") - 1.5 * F.col("iqr"), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.col("q3") + 1.5 * F.col("iqr"), x)).alias("upper_whisker"),
    )
    with_w = joined.join(whiskers, by)
    outliers = with_w.groupBy(by).agg(
        F.count_if((x < F.col("lower_whisker")) | (x > F.col("upper_whisker"))).alias("outliers")
    )
    return q.join(whiskers, by).join(outliers, by).select(
        by, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", F.col("outliers").cast("long")
    )


def rows_per_key(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def outcome_rate(df: DataFrame, flag: str, by: str | None = None) -> DataFrame:
    """Events, cases and percent of a 0/1 flag, overall or per group."""
    aggs = [F.sum(flag).cast("long").alias("deaths"), F.count(F.lit(1)).alias("cases")]
    out = df.agg(*aggs) if by is None else df.groupBy(by).agg(*aggs)
    return out.withColumn("death_rate_percent", F.col("deaths") * 100.0 / F.col("cases"))


def bucketize(value: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bands (edges[i], edges[i+1]] with their labels; outside gives NULL."""
    x = F.col(value) if isinstance(value, str) else value
    out = F.lit(None).cast("string")
    for lo, hi, label in reversed(list(zip(edges[:-1], edges[1:], labels))):
        out = F.when((x > lo) & (x <= hi), F.lit(label)).otherwise(out)
    return out


def trim_tails(df: DataFrame, item: str, value: str, top: int = 6, lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """For the ``top`` most frequent items: untrimmed n and mean beside the share of values
    within [p_lo, p_hi] and their mean. Quantiles are exact and linearly interpolated."""
    rows = df.where(F.col(item).isNotNull())
    counts = rows.groupBy(item).agg(F.count(F.lit(1)).alias("_rows"))
    kept_items = counts.orderBy(F.col("_rows").desc(), F.col(item)).limit(top).select(item)
    # Both broadcasts hold at most ``top`` rows.
    vals = rows.join(F.broadcast(kept_items), item, "left_semi").where(
        F.col(value).isNotNull() & ~F.isnan(F.col(value))
    ).select(item, F.col(value).cast("double").alias("_v"))
    stats = vals.groupBy(item).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_v").alias("mean"),
        F.percentile("_v", F.array(F.lit(lo), F.lit(hi))).alias("_q"),
    ).select(item, "n", "mean", F.col("_q")[0].alias("p1"), F.col("_q")[1].alias("p99"))
    inside = vals.join(F.broadcast(stats.select(item, "p1", "p99")), item).where(F.col("_v").between(F.col("p1"), F.col("p99")))
    trimmed = inside.groupBy(item).agg(F.count(F.lit(1)).alias("kept"), F.avg("_v").alias("trimmed_mean"))
    return stats.join(trimmed, item, "left").select(
        item, "n", "mean", "p1", "p99", F.coalesce("kept", F.lit(0)).cast("long").alias("kept"), "trimmed_mean"
    )


def crosstab_share(df: DataFrame, row: str, col: str) -> DataFrame:
    """Percent of each ``col`` value within each ``row`` value, zero cells included, so each
    row value's shares sum to 100. Rows with a NULL in either column are left out.

    The column values present are read back first (a category list, bounded by design) and
    each row value is expanded to all of them, so zero cells need no Cartesian join.
    """
    rows = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = rows.groupBy(row, col).agg(F.count(F.lit(1)).alias("_n"))
    values = sorted(r[0] for r in counts.select(col).distinct().collect())
    totals = counts.groupBy(row).agg(F.sum("_n").alias("_total"))
    if not values:
        return totals.select(row, F.lit(None).cast("string").alias(col), F.lit(None).cast("double").alias("share_percent"))
    grid = totals.withColumn(col, F.explode(F.array(*[F.lit(v) for v in values])))
    return grid.join(counts, [row, col], "left").select(
        row, col, (F.coalesce("_n", F.lit(0)) * 100.0 / F.col("_total")).alias("share_percent")
    )
