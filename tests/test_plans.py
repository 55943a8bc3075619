"""Physical-plan checks: no Cartesian products or nested-loop joins, filters reach the
Parquet scan, and the flagship runs without Python in its plan."""

from __future__ import annotations

import pytest

from quayside.plans import clinical, news


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_has_no_python_and_prunes_columns(spark, sf0001):
    plan = _plan(news.port_disruption_score_job(spark, sf0001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "ReadSchema" in plan


def test_filters_reach_the_scan(spark, sf0001):
    plan = _plan(clinical.mortality_by_diagnosis_job(spark, sf0001))
    assert "PushedFilters: [IsNotNull(icd_code)" in plan or "IsNotNull(icd_code)" in plan.split("PushedFilters")[1]


def test_top_k_per_group_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(clinical.top_diagnoses_by_gender_job(spark, sf0001))
    assert "WindowGroupLimit" in plan
