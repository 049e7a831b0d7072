"""Numbering of many rows, clusters linked in long chains, and streams over folder tables."""

import os

from pyspark.sql import functions as F

from procura.operators.ranking import number_rows
from procura.plans import rfq, streams, suppliers
from procura.schemas import schema_of
from tests.conftest import data_dir


def test_numbers_have_no_gaps_or_repeats_with_other_columns(spark):
    rows = spark.range(120_000).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 20).alias("a"), "id")
    out = number_rows(rows, ["k"]).cache()
    assert out.agg(F.min("row_num"), F.max("row_num"), F.count_distinct("row_num"), F.count("a")).first() == (
        1, 120_000, 120_000, 120_000)


def test_long_chains_end_in_one_cluster(spark):
    """Made-up suppliers 0..249, each sharing a number with the one before and a name with the one after."""
    rows = [dict(supplier_id=k, company_name=f"name {(k + 1) // 2}", company_number=f"no {k // 2}") for k in range(250)]
    frame = spark.createDataFrame(rows).select(*[
        (F.col(f.name) if f.name in rows[0] else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema_of("suppliers")])
    got = suppliers.supplier_name_resolution(frame).collect()
    assert {(r.cluster_id, r.cluster_size) for r in got} == {(0, 250)} and len(got) == 250

    vendors = [dict(vendor_seq=k, vendor_name=f"name {(k + 1) // 2}", contact_email=f"{k // 2}@x.example") for k in range(250)]
    got = suppliers.vendor_profile_resolution(spark.createDataFrame(vendors)).collect()
    assert {(r.cluster_id, r.cluster_size) for r in got} == {(0, 250)} and len(got) == 250


def test_streams_read_folder_tables_and_resume(spark, scratch_dir):
    source = data_dir("sf0.001")
    want = {tuple(r) for r in streams.otif_running_stream_job(spark, source).collect()}
    spark.read.parquet(f"{source}/shipments.parquet").repartition(3).write.parquet(f"{scratch_dir}/in/shipments.parquet")
    out = os.path.join(scratch_dir, "out")
    for _ in range(2):
        got = streams.otif_running_stream_job(spark, f"{scratch_dir}/in", static_folder=source, out_dir=out)
        assert {tuple(r) for r in got.collect()} == want
    assert want


def test_item_codes_follow_what_is_recorded(spark):
    """Made-up lines: two past cable trays in metres, one current tray and one current item never bought."""
    names = [f.name for f in schema_of("item_lines")]
    rows = [(1, "history", "Cable Trays", "M", "DM-ELEC-001"), (2, "history", "cable tray", "M", "DM-ELEC-002"),
            (3, "current", "cable tray", None, None), (9, "current", "new thing", None, None)]
    frame = spark.createDataFrame(rows, "line_id long, list_kind string, item_name string, unit_of_measure string, drawing_ref string")
    frame = frame.select(*[F.col(n) if n in frame.columns else F.lit(None).alias(n) for n in names])
    got = [(r.line_id, r.unit, r.drawing_ref) for r in rfq.code_items(frame).orderBy("line_id").collect()]
    assert got == [(3, "M", "DM-ELEC-001"), (9, "EA", "DM-GEN-002")]
