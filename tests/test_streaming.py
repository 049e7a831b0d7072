"""Streaming jobs: split input, a restart midway, and the batch answer to compare with."""

import datetime as dt
import os

from pyspark.sql import functions as F

from procura.operators.versions import current_shipments
from procura.plans import scorecard
from procura.schemas import schema_of
from procura.streaming import tracking
from procura.tables import load
from tests.conftest import data_dir


def split_table(spark, folder, table, out, parts, only=None):
    df = load(spark, folder, table)
    for i in (only if only is not None else range(parts)):
        df.where(F.abs(F.hash(*df.columns)) % parts == i).coalesce(1).write.parquet(
            os.path.join(out, f"{table}-part{i:02d}.parquet"))


def stream_parts(spark, out, table, files_per_batch):
    return (spark.readStream.schema(schema_of(table)).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(out))


def test_latest_state_survives_restart(spark, scratch_dir):
    folder = data_dir("odd")
    src = os.path.join(scratch_dir, "src")
    state, ckpt = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ckpt")
    # The first run sees two parts; the rest arrive after a stop and the
    # restarted query resumes from its checkpoint.  A third run adds nothing.
    split_table(spark, folder, "shipments", src, 4, only=[0, 1])
    tracking.track_latest_shipments(stream_parts(spark, src, "shipments", 1), state, ckpt)
    split_table(spark, folder, "shipments", src, 4, only=[2, 3])
    tracking.track_latest_shipments(stream_parts(spark, src, "shipments", 1), state, ckpt)
    tracking.track_latest_shipments(stream_parts(spark, src, "shipments", 1), state, ckpt)
    got = tracking.latest_shipment_state(spark, state)
    want = current_shipments(load(spark, folder, "shipments"))
    assert got.count() == want.select("shipment_id").distinct().count()
    assert got.join(want.select("shipment_id", "recorded_at"), ["shipment_id", "recorded_at"]).count() == got.count()


def test_running_otif_equals_batch_answer(spark, scratch_dir):
    folder = data_dir("odd")
    src = os.path.join(scratch_dir, "src")
    split_table(spark, folder, "shipments", src, 3, only=[0])
    promises = tracking.po_promises(load(spark, folder, "po_lines"), load(spark, folder, "po_headers"))
    result, ckpt = os.path.join(scratch_dir, "result"), os.path.join(scratch_dir, "ckpt")
    tracking.run_otif_stream(stream_parts(spark, src, "shipments", 1), promises, result, ckpt)
    split_table(spark, folder, "shipments", src, 3, only=[1, 2])
    tracking.run_otif_stream(stream_parts(spark, src, "shipments", 1), promises, result, ckpt)
    got = {r.supplier_id: (r.shipments, r.on_time, r.otif_percent) for r in tracking.otif_result(spark, result).collect()}
    p = scorecard.Purchasing(spark, folder)
    batch = scorecard.shipment_on_time(p.shipments, p.lines, p.headers).groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("on_time").alias("o"))
    want = {r.supplier_id: (r.n, r.o) for r in batch.collect()}
    assert {k: v[:2] for k, v in got.items()} == want


def test_running_otif_takes_back_what_newer_records_replace(spark, scratch_dir):
    promises = spark.createDataFrame([("A", 1, dt.date(2025, 1, 10)), ("B", 2, dt.date(2025, 1, 10)), ("C", None, None)],
                                     "po_number string, supplier_id long, last_delivery date")
    src, result, ckpt = (os.path.join(scratch_dir, x) for x in ("src", "result", "ckpt"))
    # Shipment s is late, then on time, then moves to another order; an older record comes last.
    batches = [[("s", "A", 11, 1), ("t", "A", 9, 1), ("u", "C", 9, 1)], [("s", "A", 10, 3)], [("s", "B", 12, 4), ("t", "A", None, 2)],
               [("s", "A", 9, 2)]]
    wanted = [{1: (2, 1)}, {1: (2, 2)}, {2: (1, 0)}, {2: (1, 0)}]
    for k, (batch, want) in enumerate(zip(batches, wanted)):
        rows = [(s, po, None, day and dt.date(2025, 1, day), None, None, None, dt.datetime(2025, 2, at)) for s, po, day, at in batch]
        spark.createDataFrame(rows, schema_of("shipments")).coalesce(1).write.parquet(f"{src}/{k}")
        tracking.run_otif_stream(stream_parts(spark, src, "shipments", 1), promises, result, ckpt)
        assert {r.supplier_id: (r.shipments, r.on_time) for r in tracking.otif_result(spark, result).collect()} == want
    # Nothing is held in the memory of executors between batches.
    assert not os.path.exists(f"{ckpt}/state")


def test_inspection_alerts_equal_batch_answer(spark, scratch_dir):
    folder = data_dir("sf0.01")
    src = os.path.join(scratch_dir, "src")
    split_table(spark, folder, "inspections", src, 3)
    attribution = tracking.inspection_suppliers(load(spark, folder, "shipments"), load(spark, folder, "po_headers"))
    result, ckpt = os.path.join(scratch_dir, "result"), os.path.join(scratch_dir, "ckpt")
    tracking.run_inspection_alerts(stream_parts(spark, src, "inspections", 1), attribution, result, ckpt)
    got = sorted(tuple(r) for r in tracking.inspection_alerts(spark, result).collect())
    insp = load(spark, folder, "inspections").dropDuplicates(["inspection_id"]).join(attribution, "shipment_id")
    weekly = insp.groupBy("supplier_id", F.date_trunc("week", "inspection_date").cast("date").alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("pass_fail")).alias("f")).where("f >= 3")
    want = sorted(tuple(r) for r in weekly.collect())
    assert got == want and len(want) > 0
