"""Allocation, RFQ texts, shortlists and reports, value by value on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from procura.plans import analytics, exports, purchasing, quality, rfq, scoping
from procura.schemas import SCHEMAS, schema_of
from tests.conftest import data_dir


def table(spark, name, rows):
    """Rows given as dicts, with nulls in the table's other columns."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema_of(name)) for r in rows], SCHEMAS[name])


def test_items_go_to_every_vendor_chosen_for_their_name(spark):
    items = table(spark, "item_lines", [
        dict(line_id=1, project_code="P1", item_name="Pump", specification="cast", quantity=2, unit_of_measure="EA",
             delivery_date=dt.date(2025, 6, 1), drawing_ref="D-1"),
        dict(line_id=2, project_code="P1", item_name="Pump", quantity=1, unit_of_measure="EA"),
        dict(line_id=3, project_code="P2", item_name="Valve"), dict(line_id=4, project_code="P1")])
    chosen = spark.createDataFrame([(1, "Acme"), (2, "Bolt"), (3, "Acme"), (4, "Acme")], "line_id long, vendor_name string")
    allocated = rfq.allocate_items(items, chosen)
    assert {(r.vendor_name, r.line_id) for r in allocated.collect()} == {
        ("Acme", 1), ("Acme", 2), ("Acme", 3), ("Bolt", 1), ("Bolt", 2)}
    assert sorted(map(tuple, rfq.items_by_vendor(items, chosen).collect())) == [("Acme", "Pump, Valve", 2), ("Bolt", "Pump", 1)]

    projects = table(spark, "projects", [dict(project_code="P1", project_name="Yard", location="Doha", engineering_lead="Kim"),
                                         dict(project_code="P2")])
    packets = {(r.project_code, r.vendor_name): r for r in rfq.rfq_packets(allocated, items, projects).collect()}
    assert {k: r.item_count for k, r in packets.items()} == {("P1", "Acme"): 2, ("P1", "Bolt"): 2, ("P2", "Acme"): 1}
    assert packets["P1", "Bolt"].packet_text == """Dear Bolt,

Project: Yard, located in Doha.
Buyer contact: Kim.
Items requested:
- Pump: cast | Qty: 2 EA | Delivery by: 2025-06-01 | Ref: D-1
- Pump:  | Qty: 1 EA | Delivery by:  | Ref: 

Please submit your quotation by 2025-05-17."""


def test_shortlist_ranks_by_punctuality_then_capacity(spark):
    suppliers = table(spark, "suppliers", [
        dict(supplier_id=k, material_codes=["S"], capacity_tpy=c, updated_at=dt.date(2025, 1, 1))
        for k, c in ((1, 10), (2, 20), (3, 5), (4, 99))])
    card = spark.createDataFrame([(1, 90.0), (2, 90.0), (3, 95.0)], "supplier_id long, otif_percent double")
    lines = table(spark, "bom_lines", [dict(bom_line_id=7, material_code="S"), dict(bom_line_id=8, material_code="X")])
    got = purchasing.shortlist_suppliers(lines, suppliers, card).orderBy("rank").collect()
    assert [(r.bom_line_id, r.rank, r.supplier_id) for r in got] == [(7, 1, 3), (7, 2, 2), (7, 3, 1)]


def test_heavy_hitters_hold_five_percent_of_a_month(spark):
    materials = ["STEEL"] * 19 + ["BRASS"]
    lines = table(spark, "po_lines", [dict(po_number="A", line_number=k, material_id=m) for k, m in enumerate(materials)]
                  + [dict(po_number="B", line_number=k, material_id="STEEL" if k else "ZINC") for k in range(25)])
    headers = table(spark, "po_headers", [dict(po_number="A", po_date=dt.date(2025, 1, 9)),
                                          dict(po_number="B", po_date=dt.date(2025, 2, 9))])
    got = {(r.month.month, r.material.upper(), round(r.share_percent, 6))
           for r in analytics.heavy_hitter_materials(lines, headers).collect()}
    assert got == {(1, "STEEL", 95.0), (1, "BRASS", 5.0), (2, "STEEL", 96.0)}


def test_validation_names_missing_columns_and_tables(spark, scratch_dir):
    for name in "ac":
        spark.range(3).select(F.col("id").alias("x")).write.parquet(f"{scratch_dir}/{name}.parquet")
    got = quality.table_validation_report(spark, scratch_dir, {"a": ["x", "z"], "b": ["x"], "c": ["x"]}).collect()
    assert list(map(tuple, got)) == [("a", False, ["z"], None), ("b", False, ["x"], None), ("c", True, [], 3)]


def test_summary_and_exports_agree_with_the_scope(spark):
    folder = data_dir("sf0.001")
    scope = scoping.assemble_scope_job(spark, folder).collect()
    summary = {r.stage: r.row_count for r in scoping.workflow_summary_job(spark, folder).collect()}
    matched = sum(r.recommended_vendor != scoping.NO_MATCH_VENDOR for r in scope)
    assert summary["items"] == summary["specs"] == summary["scope"] == len(scope) and summary["mappings"] == matched > 0
    assert {r.format: r.row_count for r in exports.scope_export_job(spark, folder).collect()} == dict.fromkeys(
        ("csv", "json", "parquet"), len(scope))
