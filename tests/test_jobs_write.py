"""Jobs that write tables: what they write, and how they fail."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from procura.plans import purchasing, scoping
from procura.tables import Tables
from tests.conftest import data_dir

RUN_TS = dt.datetime(2025, 5, 10, 12, 0, 0)


def test_scope_generation_writes_every_stage_and_reruns_identically(spark, scratch_dir):
    t = Tables(spark, data_dir("sf0.001"))
    out = os.path.join(scratch_dir, "scope")
    first = sorted(scoping.scope_generation(spark, t.item_lines, t.vendor_profiles, out, RUN_TS).collect())
    for name in ("vendor_mapping", "spec_recommendations", "scope", "run_summary"):
        assert os.path.isdir(os.path.join(out, name))
    summary = {r.stage: r.row_count for r in spark.read.parquet(os.path.join(out, "run_summary")).collect()}
    assert summary["scope"] == len(first) == summary["items"]
    again = sorted(scoping.scope_generation(spark, t.item_lines, t.vendor_profiles, out, RUN_TS).collect())
    assert first == again


def test_scope_generation_fails_on_missing_column_before_writing(spark, scratch_dir):
    t = Tables(spark, data_dir("sf0.001"))
    out = os.path.join(scratch_dir, "scope")
    with pytest.raises(ValueError, match="contact_email"):
        scoping.scope_generation(spark, t.item_lines, t.vendor_profiles.drop("contact_email"), out, RUN_TS)
    assert not os.path.exists(out)


def test_purchase_orders_write_headers_lines_and_quarantine(spark, scratch_dir):
    t = Tables(spark, data_dir("odd"))
    out = os.path.join(scratch_dir, "po")
    lines = purchasing.purchase_order_generation(spark, t.bom_lines, t.suppliers, out)
    headers = spark.read.parquet(os.path.join(out, "po_headers"))
    quarantine = spark.read.parquet(os.path.join(out, "po_quarantine"))
    assigned = purchasing.assign_suppliers(t.bom_lines, t.suppliers)
    assert lines.count() + quarantine.count() == assigned.count()
    assert headers.count() == lines.select("po_number").distinct().count()
    assert lines.groupBy("po_number").count().agg(F.max("count")).first()[0] <= 15
    assert quarantine.where(F.col("reason") != "no capable supplier").count() == 0
    spec = t.bom_lines.dropDuplicates().select("bom_line_id", "spec_code")
    due = lines.join(spec, F.col("line_number") == F.col("bom_line_id")).select(
        F.datediff("delivery_date", "po_date").alias("d"),
        (F.col("spec_code") == "ASME_B31.3").alias("asme")).distinct().collect()
    assert all(r.d == (25 if r.asme else 35) for r in due)
