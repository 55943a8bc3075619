"""Purchase recommendations on small made-up purchases."""

from __future__ import annotations

from quayside.plans.procurement import purchase_recommendations


def test_cheapest_vendor_not_at_red_risk(spark):
    rows = [
        (1, 10, 7, 40.0, 4.0, 10.0), (1, 10, 7, 40.0, 4.0, 10.0), (2, 11, 7, 24.0, 3.0, 8.0), (2, 12, 7, 8.0, 1.0, 8.0 + 1e-12),
        (2, 13, 7, 1.0, 1.0, 1.0),  # the cheapest, but at red risk
        (1, 13, 8, 5.0, 1.0, 5.0),  # an item that only a vendor at red risk sells
        (1, 11, 9, 6.0, None, None),  # without a price
    ]
    purchases = spark.createDataFrame(rows, "buyer int, vendor long, item long, amount double, quantity double, unit_price double")
    risk = spark.createDataFrame([(10, "green"), (11, "yellow"), (12, "green"), (13, "red")], "vendor long, level string")
    got = {(r.buyer, r.item): tuple(r)[2:] for r in purchase_recommendations(purchases, risk).collect()}
    assert got == {
        (1, 7): (2, 8.0, 80.0, 11, 8.0, 64.0),
        (2, 7): (3, 5.0, 33.0, 11, 8.0, 40.0),
        (1, 8): (1, 1.0, 5.0, None, None, None),
    }


def test_offers_are_not_joined_with_themselves(spark):
    """The only joins are those with the vendors at red risk and with the best offers."""
    purchases = spark.createDataFrame([], "buyer int, vendor long, item long, amount double, quantity double, unit_price double")
    risk = spark.createDataFrame([], "vendor long, level string")
    plan = purchase_recommendations(purchases, risk)._jdf.queryExecution().analyzed().toString()
    assert plan.count("Join ") == 2
