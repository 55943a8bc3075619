"""Marketing staging, mart and data tests against independently written DuckDB SQL."""

from __future__ import annotations

import pytest

from quayside.plans import marketing
from tests.compare import assert_same_rows

CASES = [
    (marketing.stage_customers_job, marketing.STAGE_CUSTOMERS_SQL),
    (marketing.stage_campaigns_job, marketing.STAGE_CAMPAIGNS_SQL),
    (marketing.stage_ad_clicks_job, marketing.STAGE_AD_CLICKS_SQL),
    (marketing.stage_conversions_job, marketing.STAGE_CONVERSIONS_SQL),
    (marketing.campaign_performance_job, marketing.CAMPAIGN_PERFORMANCE_SQL),
    (marketing.marketing_data_tests_job, marketing.MARKETING_DATA_TESTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), tables, sql)


def test_proper_case_and_email(spark):
    from quayside.functions.columns import clean_email, proper_case

    df = spark.createDataFrame([("united STATES", " A@B.Co "), (" maria", "a@b"), (None, None)], "c string, e string")
    got = df.select(proper_case("c").alias("c"), clean_email("e").alias("e")).collect()
    assert [tuple(r) for r in got] == [("United states", "a@b.co"), (" maria", None), (None, None)]


def test_cents_rounding_is_exact(spark):
    from pyspark.sql import functions as F

    from quayside.functions.columns import cents_ratio, round_cents

    df = spark.createDataFrame([(1.005, 201, 2), (-1.005, -201, 2), (2.675, 100, 3)], "x double, s long, n long")
    got = df.select(round_cents("x").alias("r"), cents_ratio(F.col("s"), F.col("n")).alias("q")).collect()
    assert [tuple(r) for r in got] == [(1.01, 1.01), (-1.01, -1.01), (2.68, 0.33)]
