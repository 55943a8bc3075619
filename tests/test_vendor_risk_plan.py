"""How often vendor risk reads the purchases."""

from __future__ import annotations

from quayside.plans.procurement import vendor_risk


def test_purchases_are_read_three_times(spark):
    rows = spark.range(9).selectExpr(
        "1 AS buyer", "id AS vendor", "id AS item", "DATE '1997-03-01' AS day", "10D AS amount", "1D AS quantity", "10D AS unit_price"
    )
    plan = vendor_risk(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Range (") == 3
