"""Streaming jobs over the shipment tracking feed and inspections.

Records may arrive weeks late and out of order, so no watermark drops
anything: what is known of each key is kept in Spark's checkpointed state
store or in a log, and a restarted query resumes from its last committed batch.  Sinks write one
numbered snapshot or log partition per batch id, so a replayed batch
replaces its own output and never doubles rows.

* ``track_latest_shipments``: latest record per shipment_id (streaming
  ``max_by`` aggregation, update mode).
* ``run_otif_stream``: running on-time rate per supplier; each shipment's
  previous contribution is kept in a log and retracted when a newer record
  supersedes it.
* ``run_inspection_alerts``: weekly failed-inspection counts per supplier,
  alerting at three or more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.functions.rounding import percent
from procura.operators.ranking import latest_per_key
from procura.operators.versions import current_shipments, distinct_rows
from procura.schemas import columns_of, schema_of
from procura.sources.snapshots import latest_snapshot, read_snapshot, write_snapshot

ALERT_MIN_FAILURES = 3


def read_stream(spark: SparkSession, folder: str, table: str, glob: str = "*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """Stream ``table`` from the Parquet files, or folders of such files, that match ``glob`` in ``folder``."""
    reader = spark.readStream.schema(schema_of(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{glob}")


def _run(query_writer, checkpoint: str):
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


# ----------------------------------------------------------- latest state

def track_latest_shipments(stream: DataFrame, state_dir: str, checkpoint: str) -> None:
    """Upsert the latest record of each shipment_id seen so far into ``state_dir``."""
    cols = columns_of("shipments")
    latest = (stream.groupBy("shipment_id")
              .agg(F.max_by(F.struct(*cols), F.col("recorded_at")).alias("r"))
              .select("r.*"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/log/batch_id={batch_id}")

    _run(latest.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def latest_shipment_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The state table: per shipment_id the latest record written by any batch."""
    log = spark.read.schema(schema_of("shipments")).parquet(f"{state_dir}/log")
    return latest_per_key(log, ["shipment_id"], "recorded_at").select(*columns_of("shipments"))


# ------------------------------------------------------------ running OTIF

def po_promises(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Per PO: its supplier and the latest non-null promised line date."""
    last = lines.groupBy("po_number").agg(F.max("delivery_date").alias("last_delivery"))
    sup = distinct_rows(headers, "po_headers").select("po_number", "supplier_id")
    return sup.join(last, "po_number", "full")


def run_otif_stream(stream: DataFrame, promises: DataFrame, result_dir: str, checkpoint: str) -> None:
    """Keep ``result_dir`` holding shipments and on-time counts per supplier, batch by batch.

    What each batch's shipments count for is kept in ``result_dir/log``.
    """
    spark = stream.sparkSession
    log = f"{result_dir}/log"
    supplier = F.when(F.col("arrival_date").isNotNull(), F.col("supplier_id"))
    on_time = F.coalesce(F.col("arrival_date") <= F.col("last_delivery"), F.lit(False)).cast("long")

    def newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("shipment_id").agg(F.max("recorded_at").alias("recorded_at"), *[
            F.max_by(c, "recorded_at").alias(c) for c in ("supplier_id", "on_time")])

    def sink(batch: DataFrame, batch_id: int) -> None:
        counted = batch.join(promises, "po_number", "left").select(
            "shipment_id", "recorded_at", supplier.alias("supplier_id"), on_time.alias("on_time"))
        latest = newest(counted)
        path = f"{log}/batch_id={batch_id}"
        latest.write.mode("overwrite").parquet(path)
        changes = spark.read.schema(latest.schema).parquet(path).withColumn("n", F.lit(1))
        prev_n = latest_snapshot(spark, result_dir, before=batch_id)
        if prev_n is not None:
            earlier = (spark.read.schema(latest.schema).parquet(log).where(F.col("batch_id") < batch_id)
                       .join(changes.select("shipment_id"), "shipment_id", "left_semi"))
            old = newest(earlier).withColumn("n", F.lit(-1))
            # A newer record takes back what the shipment counted for; an older one changes nothing.
            both = changes.join(old.select("shipment_id", F.col("recorded_at").alias("known_at"), F.struct("supplier_id", "on_time", "n").alias("old")),
                                "shipment_id", "left").where("known_at IS NULL OR recorded_at > known_at")
            changes = both.select(F.inline(F.array_compact(F.array(F.struct("supplier_id", "on_time", "n"), "old"))))
        merged = changes.where("supplier_id IS NOT NULL").select(
            "supplier_id", F.col("n").cast("long").alias("shipments"), (F.col("n") * F.col("on_time")).alias("on_time"))
        if prev_n is not None:
            merged = read_snapshot(spark, result_dir, prev_n).unionByName(merged)
        merged = merged.groupBy("supplier_id").agg(F.sum("shipments").alias("shipments"), F.sum("on_time").alias("on_time"))
        write_snapshot(merged.where(F.col("shipments") > 0), result_dir, batch_id)

    _run(stream.select("shipment_id", "po_number", "arrival_date", "recorded_at").writeStream.foreachBatch(sink), checkpoint)


def otif_result(spark: SparkSession, result_dir: str) -> DataFrame:
    n = latest_snapshot(spark, result_dir)
    if n is None:
        return spark.createDataFrame([], "supplier_id long, shipments long, on_time long, otif_percent double")
    snap = read_snapshot(spark, result_dir, n)
    return snap.select("supplier_id", F.col("shipments").cast("long"), F.col("on_time").cast("long"),
                       percent(F.col("on_time"), F.col("shipments")).alias("otif_percent"))


# -------------------------------------------------------- failure alerts

def inspection_suppliers(shipments: DataFrame, headers: DataFrame) -> DataFrame:
    """shipment_id -> supplier_id through the current shipment record and its PO."""
    cur = current_shipments(shipments).select("shipment_id", "po_number")
    sup = distinct_rows(headers, "po_headers").select("po_number", "supplier_id").where(F.col("supplier_id").isNotNull())
    return cur.join(sup, "po_number").select("shipment_id", "supplier_id")


def run_inspection_alerts(stream: DataFrame, attribution: DataFrame, result_dir: str, checkpoint: str) -> None:
    """Weekly inspection and failure counts per supplier, kept in ``result_dir``."""
    weekly = (stream.dropDuplicates(["inspection_id"])
              .join(attribution, "shipment_id")
              .groupBy("supplier_id", F.date_trunc("week", "inspection_date").cast("date").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("inspections"), F.count_if(~F.col("pass_fail")).alias("failed")))
    spark = stream.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        prev_n = latest_snapshot(spark, result_dir, before=batch_id)
        if prev_n is None:
            merged = batch
        else:
            prev = read_snapshot(spark, result_dir, prev_n)
            merged = prev.join(batch.select("supplier_id", "week_start"), ["supplier_id", "week_start"],
                               "left_anti").unionByName(batch)
        write_snapshot(merged, result_dir, batch_id)

    _run(weekly.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def inspection_alerts(spark: SparkSession, result_dir: str, min_failures: int = ALERT_MIN_FAILURES) -> DataFrame:
    n = latest_snapshot(spark, result_dir)
    if n is None:
        return spark.createDataFrame([], "supplier_id long, week_start date, inspections long, failed long")
    return read_snapshot(spark, result_dir, n).where(F.col("failed") >= min_failures).select(
        "supplier_id", "week_start", "inspections", "failed")
