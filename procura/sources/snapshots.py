"""Tables kept as numbered snapshots, for merges and streams without a table format.

A table at ``base`` is a set of folders ``snapshot=<n>``; the current table
is the highest complete snapshot (one holding ``_SUCCESS``).  Writing
snapshot ``n`` again replaces it, so a replayed stream batch or a rerun
merge lands on the same folder and never doubles rows.  File listing goes
through the Hadoop file system of the path, so any cluster store works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PREFIX = "snapshot="


def _fs(spark: SparkSession, base: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def snapshot_numbers(spark: SparkSession, base: str) -> list[int]:
    fs, path, jvm = _fs(spark, base)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[len(PREFIX):]))
    return sorted(out)


def latest_snapshot(spark: SparkSession, base: str, before: int | None = None) -> int | None:
    nums = [n for n in snapshot_numbers(spark, base) if before is None or n < before]
    return nums[-1] if nums else None


def snapshot_path(base: str, n: int) -> str:
    return f"{base.rstrip('/')}/{PREFIX}{n:012d}"


def read_snapshot(spark: SparkSession, base: str, n: int) -> DataFrame:
    return spark.read.parquet(snapshot_path(base, n))


def write_snapshot(df: DataFrame, base: str, n: int) -> str:
    path = snapshot_path(base, n)
    df.write.mode("overwrite").parquet(path)
    return path
