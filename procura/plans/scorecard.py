"""Supplier scorecards: delivery lateness, on-time rates and defect rates.

Cleaning is shared by every report: exact repeated rows of ``po_headers``,
``po_lines`` and ``inspections`` count once, and of ``shipments`` only each
shipment_id's latest record (by ``recorded_at``) counts.

All joins are on ``po_number`` or ``shipment_id``, which are evenly spread;
the per-supplier aggregates run as partial (map-side) plus final
aggregates, so the hot supplier costs no more than its share of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.functions.rounding import percent
from procura.functions.text import collapse_ws
from procura.operators.versions import current_shipments, distinct_rows
from procura.session import shared_dir
from procura.sources.snapshots import latest_snapshot, write_snapshot
from procura.tables import Tables, load


class Purchasing:
    """Cleaned purchasing tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        t = Tables(spark, folder)
        self._t = t

    @property
    def headers(self) -> DataFrame:
        return distinct_rows(self._t.po_headers, "po_headers")

    @property
    def lines(self) -> DataFrame:
        return distinct_rows(self._t.po_lines, "po_lines")

    @property
    def shipments(self) -> DataFrame:
        return current_shipments(self._t.shipments)

    @property
    def inspections(self) -> DataFrame:
        return distinct_rows(self._t.inspections, "inspections")


def shipment_lateness(shipments: DataFrame, lines: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per shipment and line of its PO, with days late and the PO's supplier."""
    s = shipments.select("shipment_id", "po_number", "arrival_date")
    ln = lines.select("po_number", "line_number", "delivery_date")
    h = headers.select("po_number", "supplier_id")
    days = F.datediff(F.col("arrival_date"), F.col("delivery_date"))
    return (s.join(ln, "po_number", "left").join(h, "po_number", "left")
            .select("shipment_id", "po_number", "line_number", "supplier_id", "arrival_date",
                    "delivery_date", days.alias("days_late"),
                    F.coalesce(days <= 0, F.lit(False)).alias("on_time")))


def shipment_lateness_job(spark: SparkSession, folder: str) -> DataFrame:
    p = Purchasing(spark, folder)
    return shipment_lateness(p.shipments, p.lines, p.headers)


def supplier_otif(lateness: DataFrame) -> DataFrame:
    """On-time count and percentage per supplier over shipment-line pairs."""
    return (lateness.where(F.col("supplier_id").isNotNull())
            .groupBy("supplier_id")
            .agg(F.count(F.lit(1)).alias("total_shipments"),
                 F.count_if(F.col("on_time")).alias("on_time_shipments"))
            .withColumn("otif_percent", percent(F.col("on_time_shipments"), F.col("total_shipments"))))


def supplier_otif_job(spark: SparkSession, folder: str) -> DataFrame:
    return supplier_otif(shipment_lateness_job(spark, folder))


def attribute_inspections(inspections: DataFrame, shipments: DataFrame, headers: DataFrame) -> DataFrame:
    """Each inspection traced through its shipment and PO to a supplier."""
    s = shipments.select("shipment_id", "po_number")
    h = headers.select("po_number", "supplier_id")
    return (inspections.join(s, "shipment_id", "left").join(h, "po_number", "left")
            .select("inspection_id", "shipment_id", "po_number", "supplier_id", "inspection_date",
                    "pass_fail"))


def attribute_inspections_job(spark: SparkSession, folder: str) -> DataFrame:
    p = Purchasing(spark, folder)
    return attribute_inspections(p.inspections, p.shipments, p.headers)


def supplier_defect_rate(attributed: DataFrame) -> DataFrame:
    return (attributed.where(F.col("supplier_id").isNotNull())
            .groupBy("supplier_id")
            .agg(F.count(F.lit(1)).alias("total_inspections"),
                 F.count_if(~F.col("pass_fail")).alias("failed_inspections"))
            .withColumn("defect_rate", percent(F.col("failed_inspections"), F.col("total_inspections"))))


def supplier_defect_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return supplier_defect_rate(attribute_inspections_job(spark, folder))


def supplier_scorecard(otif: DataFrame, defects: DataFrame) -> DataFrame:
    """Suppliers present in both reports, with both rates."""
    return otif.join(defects.select("supplier_id", "defect_rate"), "supplier_id", "inner").select(
        "supplier_id", "total_shipments", "on_time_shipments", "otif_percent", "defect_rate")


def scorecard_from(p: Purchasing) -> DataFrame:
    return supplier_scorecard(supplier_otif(shipment_lateness(p.shipments, p.lines, p.headers)),
                              supplier_defect_rate(attribute_inspections(p.inspections, p.shipments,
                                                                         p.headers)))


def supplier_scorecard_run(spark: SparkSession, folder: str, base: str) -> DataFrame:
    """Read the four tables with their declared types, build the scorecard and write it.

    It becomes the latest snapshot of the table at ``base``, in place of the one before; its rows are returned.
    """
    for name in ("shipments", "po_lines", "po_headers", "inspections"):
        load(spark, folder, name)
    number = (latest_snapshot(spark, base) or 0) + 1
    return spark.read.parquet(write_snapshot(scorecard_from(Purchasing(spark, folder)), base, number))


def supplier_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    return supplier_scorecard_run(spark, folder, f"{shared_dir(spark)}/supplier-scorecard")


def _latest_promise(lines: DataFrame) -> DataFrame:
    """Latest non-null promised line date per PO."""
    return lines.groupBy("po_number").agg(F.max("delivery_date").alias("last_delivery"))


def supplier_otif_strict(shipments: DataFrame, lines: DataFrame, headers: DataFrame,
                         inspections: DataFrame) -> DataFrame:
    """Share of distinct shipments that arrived by every line's date and passed inspection."""
    line_ok = (lines.groupBy("po_number")
               .agg(F.count(F.lit(1)).alias("n_lines"),
                    F.min("delivery_date").alias("first_delivery"),
                    F.count_if(F.col("delivery_date").isNull()).alias("undated")))
    insp = (inspections.groupBy("shipment_id")
            .agg(F.count(F.lit(1)).alias("n_insp"),
                 F.bool_and(F.coalesce(F.col("pass_fail"), F.lit(False))).alias("all_pass")))
    s = (shipments.select("shipment_id", "po_number", "arrival_date")
         .join(headers.select("po_number", "supplier_id"), "po_number")
         .where(F.col("supplier_id").isNotNull())
         .join(line_ok, "po_number", "left")
         .join(insp, "shipment_id", "left"))
    good = (F.col("arrival_date").isNotNull() & (F.coalesce(F.col("n_lines"), F.lit(0)) > 0)
            & (F.col("undated") == 0) & (F.col("first_delivery") >= F.col("arrival_date"))
            & (F.coalesce(F.col("n_insp"), F.lit(0)) > 0) & F.coalesce(F.col("all_pass"), F.lit(False)))
    return (s.groupBy("supplier_id")
            .agg(F.count(F.lit(1)).alias("shipments"),
                 F.count_if(F.coalesce(good, F.lit(False))).alias("good_shipments"))
            .withColumn("strict_otif_percent", percent(F.col("good_shipments"), F.col("shipments"))))


def supplier_otif_strict_job(spark: SparkSession, folder: str) -> DataFrame:
    p = Purchasing(spark, folder)
    return supplier_otif_strict(p.shipments, p.lines, p.headers, p.inspections)


def shipment_status(shipments: DataFrame, lines: DataFrame, headers: DataFrame) -> DataFrame:
    """'Delivered' when a shipment arrives by its PO's latest promised date, else 'Delayed'."""
    promise = (headers.select("po_number", "po_date")
               .join(_latest_promise(lines), "po_number", "full")
               .groupBy("po_number")
               .agg(F.max(F.greatest("po_date", "last_delivery")).alias("promised_date")))
    s = shipments.join(promise, "po_number", "left")
    delivered = F.coalesce(F.col("arrival_date") <= F.col("promised_date"), F.lit(False))
    return s.select("shipment_id", "po_number", "promised_date", "arrival_date",
                    F.when(delivered, "Delivered").otherwise("Delayed").alias("derived_status"),
                    F.col("status").alias("recorded_status"))


def shipment_status_job(spark: SparkSession, folder: str) -> DataFrame:
    p = Purchasing(spark, folder)
    return shipment_status(p.shipments, p.lines, p.headers)


def shipment_on_time(shipments: DataFrame, lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Arrived shipments, once each, with ``on_time`` against the PO's last promised line date.

    With ``headers`` the PO's supplier is attached and shipments without one
    are left out.
    """
    s = shipments.where(F.col("arrival_date").isNotNull())
    if headers is not None:
        s = (s.join(headers.select("po_number", "supplier_id"), "po_number")
             .where(F.col("supplier_id").isNotNull()))
    s = s.join(_latest_promise(lines), "po_number", "left")
    return s.withColumn("on_time", F.coalesce(F.col("arrival_date") <= F.col("last_delivery"),
                                              F.lit(False)))


def supplier_monthly_otif(shipments: DataFrame, lines: DataFrame, headers: DataFrame) -> DataFrame:
    s = shipment_on_time(shipments, lines, headers)
    return (s.groupBy("supplier_id", F.trunc("arrival_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("shipments"), F.count_if("on_time").alias("on_time"))
            .withColumn("otif_percent", percent(F.col("on_time"), F.col("shipments"))))


def supplier_monthly_otif_job(spark: SparkSession, folder: str) -> DataFrame:
    p = Purchasing(spark, folder)
    return supplier_monthly_otif(p.shipments, p.lines, p.headers)


def material_key(c: str = "material_id") -> F.Column:
    """Material code with case and padding removed."""
    return F.upper(F.trim(F.col(c)))


def lateness_by_material(shipments: DataFrame, lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Per material, how late shipment-line pairs run.

    The hot material is aggregated map-side like any other, so its tenth of
    the lines never lands in one task.
    """
    s = shipments.select("shipment_id", "po_number", "arrival_date")
    ln = lines.select("po_number", "material_id", "delivery_date")
    pairs = (s.join(ln, "po_number")
             .withColumn("days_late", F.datediff("arrival_date", "delivery_date"))
             .where(F.col("days_late").isNotNull()))
    return (pairs.groupBy(material_key().alias("material"))
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.count_if(F.col("days_late") > 0).alias("late_pairs"),
                 F.avg("days_late").alias("avg_days_late"),
                 F.max("days_late").alias("max_days_late")))


def lateness_by_material_job(spark: SparkSession, folder: str) -> DataFrame:
    p = Purchasing(spark, folder)
    return lateness_by_material(p.shipments, p.lines, p.headers)


def carrier_key(c: str = "carrier") -> F.Column:
    return F.lower(collapse_ws(F.col(c)))


def carrier_performance(shipments: DataFrame, lines: DataFrame) -> DataFrame:
    s = shipment_on_time(shipments, lines)
    transit = F.datediff("arrival_date", "shipped_date")
    return (s.groupBy(carrier_key().alias("carrier"))
            .agg(F.count(F.lit(1)).alias("shipments"), F.count_if("on_time").alias("on_time"),
                 F.avg(transit).alias("avg_transit_days"))
            .withColumn("otif_percent", percent(F.col("on_time"), F.col("shipments")))
            .select("carrier", "shipments", "on_time", "otif_percent", "avg_transit_days"))


def carrier_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    p = Purchasing(spark, folder)
    return carrier_performance(p.shipments, p.lines)


# Reference SQL (DuckDB) for the scorecard reports, over the tables as views.
CLEAN_PURCHASING_SQL = """
headers AS (SELECT DISTINCT * FROM po_headers),
lines AS (SELECT DISTINCT * FROM po_lines),
insp AS (SELECT DISTINCT * FROM inspections),
cur_ship AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY recorded_at DESC) AS rn FROM shipments)
  WHERE rn = 1)
"""

SHIPMENT_LATENESS_SQL = "WITH " + CLEAN_PURCHASING_SQL + """
SELECT s.shipment_id, s.po_number, l.line_number, h.supplier_id, s.arrival_date, l.delivery_date,
       CAST(s.arrival_date - l.delivery_date AS INTEGER) AS days_late,
       coalesce(s.arrival_date - l.delivery_date <= 0, false) AS on_time
FROM cur_ship s LEFT JOIN lines l ON s.po_number = l.po_number
LEFT JOIN headers h ON s.po_number = h.po_number
"""

SUPPLIER_OTIF_SQL = """
SELECT supplier_id, count(*) AS total_shipments, count(*) FILTER (WHERE on_time) AS on_time_shipments,
       round_even(count(*) FILTER (WHERE on_time) / count(*) * 100 * 10, 0) / 10 AS otif_percent
FROM (""" + SHIPMENT_LATENESS_SQL + """) WHERE supplier_id IS NOT NULL GROUP BY supplier_id
"""

ATTRIBUTE_INSPECTIONS_SQL = "WITH " + CLEAN_PURCHASING_SQL + """
SELECT i.inspection_id, i.shipment_id, s.po_number, h.supplier_id, i.inspection_date, i.pass_fail
FROM insp i LEFT JOIN cur_ship s ON i.shipment_id = s.shipment_id
LEFT JOIN headers h ON s.po_number = h.po_number
"""

SUPPLIER_DEFECT_RATE_SQL = """
SELECT supplier_id, count(*) AS total_inspections, count(*) FILTER (WHERE NOT pass_fail) AS failed_inspections,
       round_even(count(*) FILTER (WHERE NOT pass_fail) / count(*) * 100 * 10, 0) / 10 AS defect_rate
FROM (""" + ATTRIBUTE_INSPECTIONS_SQL + """) WHERE supplier_id IS NOT NULL GROUP BY supplier_id
"""

SUPPLIER_SCORECARD_SQL = """
SELECT o.supplier_id, o.total_shipments, o.on_time_shipments, o.otif_percent, d.defect_rate
FROM (""" + SUPPLIER_OTIF_SQL + """) o JOIN (""" + SUPPLIER_DEFECT_RATE_SQL + """) d USING (supplier_id)
"""

SUPPLIER_OTIF_STRICT_SQL = "WITH " + CLEAN_PURCHASING_SQL + """,
s AS (
  SELECT s.shipment_id, s.arrival_date, h.supplier_id, s.po_number
  FROM cur_ship s JOIN headers h ON s.po_number = h.po_number WHERE h.supplier_id IS NOT NULL),
good AS (
  SELECT s.*, (
    s.arrival_date IS NOT NULL
    AND EXISTS (SELECT 1 FROM lines l WHERE l.po_number = s.po_number)
    AND NOT EXISTS (SELECT 1 FROM lines l WHERE l.po_number = s.po_number
                    AND (l.delivery_date IS NULL OR l.delivery_date < s.arrival_date))
    AND EXISTS (SELECT 1 FROM insp i WHERE i.shipment_id = s.shipment_id)
    AND NOT EXISTS (SELECT 1 FROM insp i WHERE i.shipment_id = s.shipment_id
                    AND (i.pass_fail IS NULL OR NOT i.pass_fail))) AS ok
  FROM s)
SELECT supplier_id, count(*) AS shipments, count(*) FILTER (WHERE ok) AS good_shipments,
       round_even(count(*) FILTER (WHERE ok) / count(*) * 100 * 10, 0) / 10 AS strict_otif_percent
FROM good GROUP BY supplier_id
"""

SHIPMENT_STATUS_SQL = "WITH " + CLEAN_PURCHASING_SQL + """,
promise AS (
  SELECT po_number, max(d) AS promised_date FROM (
    SELECT po_number, po_date AS d FROM headers UNION ALL SELECT po_number, delivery_date FROM lines)
  GROUP BY po_number)
SELECT s.shipment_id, s.po_number, p.promised_date, s.arrival_date,
       CASE WHEN s.arrival_date <= p.promised_date THEN 'Delivered' ELSE 'Delayed' END AS derived_status,
       s.status AS recorded_status
FROM cur_ship s LEFT JOIN promise p ON s.po_number = p.po_number
"""

SUPPLIER_MONTHLY_OTIF_SQL = "WITH " + CLEAN_PURCHASING_SQL + """,
last AS (SELECT po_number, max(delivery_date) AS ld FROM lines GROUP BY po_number),
s AS (
  SELECT h.supplier_id, date_trunc('month', s.arrival_date)::DATE AS month,
         coalesce(s.arrival_date <= l.ld, false) AS on_time
  FROM cur_ship s JOIN headers h ON s.po_number = h.po_number LEFT JOIN last l ON s.po_number = l.po_number
  WHERE s.arrival_date IS NOT NULL AND h.supplier_id IS NOT NULL)
SELECT supplier_id, month, count(*) AS shipments, count(*) FILTER (WHERE on_time) AS on_time,
       round_even(count(*) FILTER (WHERE on_time) / count(*) * 100 * 10, 0) / 10 AS otif_percent
FROM s GROUP BY supplier_id, month
"""

LATENESS_BY_MATERIAL_SQL = "WITH " + CLEAN_PURCHASING_SQL + """,
pairs AS (
  SELECT upper(trim(l.material_id)) AS material, CAST(s.arrival_date - l.delivery_date AS INTEGER) AS days_late
  FROM cur_ship s JOIN lines l ON s.po_number = l.po_number)
SELECT material, count(*) AS pairs, count(*) FILTER (WHERE days_late > 0) AS late_pairs,
       avg(days_late) AS avg_days_late, max(days_late) AS max_days_late
FROM pairs WHERE days_late IS NOT NULL GROUP BY material
"""

CARRIER_PERFORMANCE_SQL = "WITH " + CLEAN_PURCHASING_SQL + """,
last AS (SELECT po_number, max(delivery_date) AS ld FROM lines GROUP BY po_number),
s AS (
  SELECT lower(trim(regexp_replace(s.carrier, '\\s+', ' ', 'g'))) AS carrier,
         coalesce(s.arrival_date <= l.ld, false) AS on_time,
         s.arrival_date - s.shipped_date AS transit
  FROM cur_ship s LEFT JOIN last l ON s.po_number = l.po_number WHERE s.arrival_date IS NOT NULL)
SELECT carrier, count(*) AS shipments, count(*) FILTER (WHERE on_time) AS on_time,
       round_even(count(*) FILTER (WHERE on_time) / count(*) * 100 * 10, 0) / 10 AS otif_percent,
       avg(transit) AS avg_transit_days
FROM s GROUP BY carrier
"""
