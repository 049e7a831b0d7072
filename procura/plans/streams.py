"""Streaming jobs run to completion over the tables found in a folder.

Given an ``out_dir``, a job keeps its results and its progress there: the next call
goes on where the last one ended and reads only new files.  Without one, each call
starts afresh in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procura.session import fresh_dir
from procura.streaming import tracking
from procura.tables import load


def shipment_tracking_stream_job(spark: SparkSession, folder: str, files_per_batch: int | None = None,
                                 glob: str = "shipments*.parquet", out_dir: str | None = None) -> DataFrame:
    base = out_dir or fresh_dir(spark, "shipment-tracking")
    stream = tracking.read_stream(spark, folder, "shipments", glob, files_per_batch)
    tracking.track_latest_shipments(stream, f"{base}/state", f"{base}/checkpoint")
    return tracking.latest_shipment_state(spark, f"{base}/state")


def otif_running_stream_job(spark: SparkSession, folder: str, files_per_batch: int | None = None,
                            glob: str = "shipments*.parquet", static_folder: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    base = out_dir or fresh_dir(spark, "otif-stream")
    static = static_folder or folder
    promises = tracking.po_promises(load(spark, static, "po_lines"), load(spark, static, "po_headers"))
    stream = tracking.read_stream(spark, folder, "shipments", glob, files_per_batch)
    tracking.run_otif_stream(stream, promises, f"{base}/result", f"{base}/checkpoint")
    return tracking.otif_result(spark, f"{base}/result")


def inspection_failure_alerts_stream_job(spark: SparkSession, folder: str, files_per_batch: int | None = None,
                                         glob: str = "inspections*.parquet",
                                         static_folder: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    base = out_dir or fresh_dir(spark, "inspection-alerts")
    static = static_folder or folder
    attribution = tracking.inspection_suppliers(load(spark, static, "shipments"), load(spark, static, "po_headers"))
    stream = tracking.read_stream(spark, folder, "inspections", glob, files_per_batch)
    tracking.run_inspection_alerts(stream, attribution, f"{base}/result", f"{base}/checkpoint")
    return tracking.inspection_alerts(spark, f"{base}/result")
