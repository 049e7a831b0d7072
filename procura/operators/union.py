"""Appending tables by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_sources(*tables: DataFrame, source_col: str = "source_seq") -> DataFrame:
    """Append tables by column name, keeping duplicates; missing columns become null.

    ``source_col`` numbers the inputs from 1 in argument order, so callers can
    keep source order when they sort.
    """
    if not tables:
        raise ValueError("union_sources needs at least one table")
    out = None
    for i, df in enumerate(tables, start=1):
        tagged = df.withColumn(source_col, F.lit(i))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
