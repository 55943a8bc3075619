"""Archive fetching and reading, join helpers, filters and raw field counts."""

from __future__ import annotations

import datetime
import io
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from quayside.operators import joins
from quayside.operators.filters import drop_missing, filter_codes, filter_dates, stamp_load
from quayside.sources.tables import scan_table


def _zip_bytes(text: str) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("day.CSV", text)
    return buf.getvalue()


def test_join_helpers_keep_fact_rows(spark):
    fact = spark.createDataFrame([(1, 10), (2, 20), (2, 21), (3, 30)], "k long, v long")
    cohort = spark.createDataFrame([(2,), (2,), (3,)], "k long")
    dim = spark.createDataFrame([(1, "one"), (2, "two")], "k long, name string")
    assert joins.restrict_to(fact, cohort, "k").count() == 3
    assert [r.k for r in joins.exclude(fact, cohort, "k").collect()] == [1]
    flagged = joins.flag_membership(fact, cohort, "k", "member")
    assert flagged.count() == 4 and flagged.where("member").count() == 3
    enriched = joins.enrich(fact, dim, "k", ["name"])
    assert enriched.count() == 4 and enriched.where("name IS NULL").count() == 1
    decoded = joins.decode(fact, dim, ["k"], "name")
    assert decoded.where("name = 'two'").count() == 2


def test_filters_and_stamp(spark):
    df = spark.createDataFrame(
        [(datetime.date(2024, 1, d), c, t) for d, c, t in [(1, "CA", "x"), (2, "US", "nan"), (3, "CA", None)]],
        "d date, c string, t string",
    )
    assert filter_dates(df, "d", datetime.date(2024, 1, 1), datetime.date(2024, 1, 3), "left").count() == 2
    assert filter_dates(df, "d", end=datetime.date(2024, 1, 2)).count() == 2
    assert filter_codes(df, "c", ["CA"]).count() == 2
    assert drop_missing(df, ["t"]).count() == 1
    stamped = stamp_load(df, datetime.date(2024, 2, 1)).select("extraction_date").distinct().collect()
    assert stamped[0][0] == datetime.date(2024, 2, 1)


def test_scan_table_binds_parameters(spark):
    df = spark.createDataFrame([(1,), (5,)], "x long")
    df.createOrReplaceTempView("quayside_scan_test")
    assert scan_table(spark, "quayside_scan_test", "x >= :lo", lo=3).count() == 1
