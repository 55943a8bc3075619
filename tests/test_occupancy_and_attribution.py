"""Bed occupancy and click attribution against independently written SQL, and by their laws."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from quayside.plans import attribution, occupancy
from quayside.sources.tables import read_table
from tests.compare import assert_same_rows

CASES = [
    (occupancy.icu_bed_occupancy_job, occupancy.ICU_BED_OCCUPANCY_SQL),
    (attribution.click_attribution_job, attribution.CLICK_ATTRIBUTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), tables, sql)


def test_bed_days_and_peaks(spark):
    """Made-up stays: one leaves as another comes, one ends at midnight, and a day stands empty."""
    at = lambda day, hour: datetime.datetime(2024, 1, day, hour)
    rows = [("A", at(1, 12), at(2, 6)), ("A", at(2, 6), at(3, 0)), ("A", at(2, 5), at(2, 7)), ("A", at(5, 0), at(5, 12)),
            ("A", at(4, 1), at(4, 1)), ("A", at(4, 1), None), (None, at(1, 0), at(2, 0))]
    stays = spark.createDataFrame(rows, "first_careunit string, intime timestamp, outtime timestamp")
    got = {(r.first_careunit, r.day.day): tuple(r)[2:] for r in occupancy.bed_occupancy(stays, {"A": 4}).collect()}
    assert got == {
        ("A", 1): (1, 0.5, 1, 12.5), ("A", 2): (3, 1 + 2 / 24, 2, 25 * (1 + 2 / 24)), ("A", 3): (0, 0.0, 0, 0.0),
        ("A", 4): (0, 0.0, 0, 0.0), ("A", 5): (1, 0.5, 1, 12.5), (None, 1): (1, 1.0, 1, 100.0),
    }
    assert occupancy.bed_occupancy(stays.limit(0)).count() == 0


def test_every_conversion_is_credited_once(spark, odd):
    total = attribution.click_attribution_job(spark, odd).agg(F.sum("conversions")).first()[0]
    assert total == read_table(spark, odd, "conversions").count()
