"""Top-k per key and gap-free row numbering.

``best_per_key`` keeps the first ``k`` rows per key under an ordering that
must end in a unique column, so ties are settled the same way on every run.
Spark plans ``row_number() <= k`` as a window group limit that also runs
before the shuffle, so a hot key sends at most ``k`` rows per map task.

``number_rows`` numbers rows 1, 2, ... (optionally restarting per group)
without gathering a group in one task: rows are range-partitioned on the
full ordering, numbered inside each partition, and shifted by the sizes of
the earlier partitions, which form a table of at most one row per partition
and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.session import saved


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def best_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str],
                 k: int = 1, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each key by ``order_by``; adds ``rank_col`` if given."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order_by))
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """For each key, its row with the greatest ``version_col`` (one of them on exact repeats)."""
    return best_per_key(df, keys, [F.col(version_col).desc_nulls_last()])


def number_rows(df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = (),
                name: str = "row_num", start: int = 1,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... in ``order_by`` order, restarting per ``group_by``.

    ``group_by + order_by`` must identify a row uniquely.  Columns are plain
    names; order is ascending with nulls first, as in ``orderBy``.
    """
    spark = df.sparkSession
    # Boundaries of a range partitioning are sampled anew for each plan that reads it, so the
    # tagged rows are written once and both branches below read the same ones.
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(group_by) + list(order_by)
    tagged = saved(df.repartitionByRange(n, *keys)
                   .sortWithinPartitions(*keys)
                   .withColumn("_pid", F.spark_partition_id())
                   .withColumn("_pos", F.monotonically_increasing_id()
                               - F.shiftleft(F.spark_partition_id().cast("long"), 33)), "numbered-rows")
    part_keys = ["_pid"] + list(group_by)
    sizes = tagged.groupBy(*part_keys).agg(F.min("_pos").alias("_first"),
                                           F.count(F.lit(1)).alias("_size"))
    w = Window.partitionBy(*group_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_size").over(w), F.lit(0)))
    if not group_by:
        offsets = F.broadcast(offsets)
    joined = tagged.join(offsets.select(*part_keys, "_first", "_before"), part_keys)
    return (joined.withColumn(name, F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(start))
            .drop("_pid", "_pos", "_first", "_before"))
