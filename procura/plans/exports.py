"""Exports: the scope in several formats, and CSV copies of tables that must read back unchanged."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from procura.plans.scoping import scope_for
from procura.session import fresh_dir
from procura.sources.delimited import read_table_csv, write_table_csv
from procura.sources.export import export_table
from procura.tables import Tables


def scope_export(spark: SparkSession, item_lines: DataFrame, vendors: DataFrame, out_dir: str,
                 base: str = "scope", run_ts: dt.datetime = dt.datetime(2025, 5, 10, 12, 0, 0)) -> DataFrame:
    scope = scope_for(item_lines, vendors).persist()
    try:
        return export_table(spark, scope, out_dir, base, run_ts)
    finally:
        scope.unpersist()


def scope_export_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return scope_export(spark, t.item_lines, t.vendor_profiles, fresh_dir(spark, "scope-export"))


def csv_export(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table as a headed CSV folder named by the table and compare what reads back."""
    rows = []
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_table_csv(df, path)
        back = read_table_csv(spark, path, df.schema)
        written, read = df.count(), back.count()
        same = (written == read and df.exceptAll(back).limit(1).count() == 0
                and back.exceptAll(df).limit(1).count() == 0)
        rows.append((name, written, read, same))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_read bigint, same boolean")


def csv_export_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return csv_export(spark, {"projects": t.projects, "vendor_profiles": t.vendor_profiles},
                      fresh_dir(spark, "csv-export"))
