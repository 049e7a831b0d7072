"""Writing one result in several formats under a time-stamped name."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from procura.sources.delimited import read_table_csv, write_table_csv


def export_table(spark: SparkSession, df: DataFrame, out_dir: str, base: str, run_ts: dt.datetime,
                 formats: tuple[str, ...] = ("csv", "json", "parquet")) -> DataFrame:
    """Write ``df`` as ``<base>_<yyyyMMdd_HHmmss>.<format>`` folders, replacing older ones.

    Returns one row per format: the format, the path written and the rows
    read back from it.
    """
    stamp = run_ts.strftime("%Y%m%d_%H%M%S")
    rows = []
    for fmt in formats:
        path = f"{out_dir.rstrip('/')}/{base}_{stamp}.{fmt}"
        if fmt == "csv":
            write_table_csv(df, path)
            back = read_table_csv(spark, path, df.schema)
        elif fmt == "json":
            df.write.mode("overwrite").json(path)
            back = spark.read.schema(df.schema).json(path)
        elif fmt == "parquet":
            df.write.mode("overwrite").parquet(path)
            back = spark.read.parquet(path)
        else:
            raise ValueError(f"unknown format {fmt}")
        rows.append((fmt, path, back.count()))
    return spark.createDataFrame(rows, "format string, path string, row_count bigint")
