"""Properties of jobs whose output is not fixed: embeddings, the chunk table, priority tiers."""

from __future__ import annotations

import math
from quayside.plans import clinical


def test_priority_tiers_follow_rules(spark, sf001):
    t = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in clinical.HOSPITAL_TABLES}
    icu = clinical.icu_rows(t["icustays"], t["admissions"], t["patients"])
    tiers = clinical.icu_priority_tiers(icu, t["diagnoses_icd"], t["admissions"]).collect()
    assert len(tiers) == icu.count()
    for r in tiers:
        dx = r.worst_dx_rate or 0.0
        los = r.icu_los_days
        critical = (r.anchor_age >= 80 and los is not None and los > 7) or dx >= 50
        high = r.anchor_age >= 65 or (los is not None and los > 7) or dx >= 25
        assert r.tier == ("critical" if critical else "high" if high else "standard")
