"""Approximate and heavy-hitter reports over past purchase order lines.

Quantiles and distinct counts use Spark's mergeable sketches
(``percentile_approx``, HyperLogLog++), which are built per partition and
merged, so the material holding a tenth of all lines costs no more than
others.  Heavy hitters are counted exactly with a partial aggregate, which is
within any approximation bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.plans.scorecard import Purchasing, material_key

QUANTILE_ACCURACY = 10000
DISTINCT_RSD = 0.01


def lead_time_quantiles_approx(lines: DataFrame, headers: DataFrame) -> DataFrame:
    lead = F.datediff("delivery_date", "po_date")
    joined = (lines.join(headers.select("po_number", "po_date"), "po_number")
              .select(material_key().alias("material"), lead.alias("lead")).where(F.col("lead").isNotNull()))
    return joined.groupBy("material").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lead", 0.5, QUANTILE_ACCURACY).cast("int").alias("p50"),
        F.percentile_approx("lead", 0.9, QUANTILE_ACCURACY).cast("int").alias("p90"))


def lead_time_quantiles_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    p = Purchasing(spark, folder)
    return lead_time_quantiles_approx(p.lines, p.headers)


def distinct_orders_per_material_approx(lines: DataFrame) -> DataFrame:
    return lines.groupBy(material_key().alias("material")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("po_number", DISTINCT_RSD).alias("approx_orders"))


def distinct_orders_per_material_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_orders_per_material_approx(Purchasing(spark, folder).lines)


def heavy_hitter_materials(lines: DataFrame, headers: DataFrame, min_share: float = 5.0) -> DataFrame:
    """Per order month, materials with at least ``min_share`` percent of the month's lines."""
    joined = (lines.join(headers.select("po_number", "po_date"), "po_number")
              .where(F.col("po_date").isNotNull())
              .select(F.trunc("po_date", "month").alias("month"), material_key().alias("material")))
    counts = joined.groupBy("month", "material").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("month").agg(F.sum("n").alias("total"))
    share = (counts.join(totals, "month")
             .withColumn("share_percent", F.col("n") * 100.0 / F.col("total")))
    return share.where(F.col("share_percent") >= min_share).select("month", "material", "share_percent")


def heavy_hitter_materials_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    p = Purchasing(spark, folder)
    return heavy_hitter_materials(p.lines, p.headers)
