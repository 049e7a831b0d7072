"""Rule-sheet eligibility, urgency, cost, risk and rounding on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from procura.functions.rounding import percent, round_half_even
from procura.plans import purchasing, scoping
from procura.schemas import SCHEMAS

AS_OF = dt.date(2025, 5, 10)


def items(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["item_lines"])


def vendors(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["vendor_profiles"])


def test_cost_and_risk_bands(spark):
    scope = spark.createDataFrame(
        [(1, "USA – East", 30, 0.4), (2, "South Asia", 31, 0.401), (3, "Japan", 60, 0.7), (4, "TBD", 61, 0.701),
         (5, "Malaysia", None, None)],
        "line_id long, vendor_region string, lead_time_days int, similarity_score double")
    cost = {r.line_id: str(r.estimated_cost_usd) for r in scoping.estimate_cost(scope).collect()}
    # Keys are plain substrings: "malaysia" does not contain "asia".
    assert cost == {1: "1200.00", 2: "900.00", 3: "1000.00", 4: "1000.00", 5: "1000.00"}
    risk = {r.line_id: (r.time_risk, r.vendor_risk, r.overall_risk) for r in scoping.assess_risk(scope).collect()}
    assert risk == {1: ("Low", "High", "High"), 2: ("Medium", "Medium", "Medium"), 3: ("Medium", "Medium", "Medium"),
                    4: ("High", "Low", "High"), 5: ("Low", "High", "High")}


def test_rounding_is_half_to_even(spark):
    r = spark.range(1).select(round_half_even(F.lit(6.25), 1).alias("a"), round_half_even(F.lit(0.665), 2).alias("b"),
                              percent(F.lit(1), F.lit(16)).alias("c"), percent(F.lit(2), F.lit(3)).alias("d")).first()
    assert (r.a, r.b, r.c, r.d) == (6.2, 0.66, 6.2, 66.7)


def test_purchase_orders_hold_at_most_fifteen_lines(spark):
    rows = [(i, 1) for i in range(15)] + [(100 + i, 2) for i in range(16)] + [(200 + i, 3) for i in range(31)]
    assigned = spark.createDataFrame(rows, "bom_line_id long, supplier_id long")
    out = purchasing.batch_purchase_orders(assigned).collect()
    pos = {}
    for r in out:
        pos.setdefault(r.supplier_id, set()).add(r.po_number)
    assert {k: len(v) for k, v in pos.items()} == {1: 1, 2: 2, 3: 3}
    counts = {}
    for r in out:
        counts[r.po_number] = counts.get(r.po_number, 0) + 1
    assert max(counts.values()) == 15 and counts["PO10003_3"] == 1
