"""Port board, diversions and event coverage against independently written SQL; the forecast by its laws."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from quayside.plans import coverage, news, ports
from tests.compare import assert_same_rows

CASES = [
    (ports.port_daily_board_job, ports.PORT_DAILY_BOARD_SQL),
    (ports.port_diversions_job, ports.PORT_DIVERSIONS_SQL),
    (coverage.event_coverage_job, coverage.EVENT_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), tables, sql)


def test_forecast_sees_only_the_past(spark, sf001):
    status = news.port_status_levels_job(spark, sf001).cache()
    chances = lambda rows: {(r[0], r[1]): r[2] for r in rows.collect()}
    cutoff, day = datetime.date(2024, 5, 1), datetime.date(2024, 5, 20)
    forecast = ports.disruption_forecast(status).cache()
    whole, early = chances(forecast), chances(ports.disruption_forecast(status.where(F.col("news_date") <= day)))
    assert whole.keys() == {(r[0], r[1]) for r in status.where(F.col("news_date") >= cutoff).collect()}
    assert early and all(math.isclose(p, whole[k], abs_tol=1e-6) for k, p in early.items())

    past = ports.with_signals(status).where(F.date_add("news_date", 7) < cutoff)
    share = past.agg(F.avg(F.col("outcome").cast("double"))).first()[0]
    known = [(r.disruption_probability, float(r.outcome)) for r in forecast.where("outcome IS NOT NULL").collect()]
    error = lambda guess: sum((guess(p) - y) ** 2 for p, y in known) / len(known)
    assert error(lambda p: p) <= error(lambda p: share) + 0.02


def test_forecast_outcomes_and_plain_shares(spark):
    day = lambda n: datetime.date(2024, 4, n)
    rows = [(day(1), "A", 9, 10.0, "normal"), (day(2), "A", 9, 90.0, "critical"), (day(8), "A", 9, 60.0, "warning"),
            (day(9), "A", 9, None, "normal"), (day(30), "B", 0, None, "normal")]
    status = spark.createDataFrame(rows, "news_date date, location_code string, disruption_score long, risk_percent double, status string")
    got = {(r[0].day, r[1]): r.outcome for r in ports.with_signals(status).collect()}
    assert got == {(1, "A"): True, (2, "A"): True, (8, "A"): False, (9, "A"): False, (30, "B"): None}
    untrained = ports.disruption_forecast(status, day(1)).collect()
    assert len(untrained) == 5 and {r.disruption_probability for r in untrained} == {0.5}
    assert ports.disruption_forecast(status.limit(0)).count() == 0
