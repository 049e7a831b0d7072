"""Watching what is ordered: prices, supplier capacity, open orders and orders that could be merged.

Repeated rows of ``po_headers`` and ``po_lines`` count once, and lines join their order
by ``po_number``, which is evenly spread.  Everything after that join is an aggregate
with a map-side part, so a supplier or material with a large share of all lines costs
no task more than its share.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.operators.ranking import number_rows
from procura.operators.versions import current_suppliers
from procura.plans.purchasing import DEFAULT_AS_OF, PO_SIZE
from procura.plans.scorecard import Purchasing, material_key
from procura.session import fresh_dir, saved
from procura.tables import Tables

PRICE_GROUP = ["material", "unit", "currency_code", "month"]


def unit_key() -> F.Column:
    return F.lower(F.trim("uom"))


# ------------------------------------------------------------------ prices

def priced_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Order lines with a price, keyed by what makes prices comparable."""
    orders = (headers.where(F.col("po_date").isNotNull() & F.col("currency_code").isNotNull())
              .select("po_number", "supplier_id", "currency_code", F.trunc("po_date", "month").alias("month")))
    return (lines.where(F.col("uom").isNotNull() & F.col("unit_price").isNotNull())
            .select("po_number", "line_number", material_key().alias("material"), unit_key().alias("unit"), "unit_price")
            .join(orders, "po_number"))


def median_prices(priced: DataFrame) -> DataFrame:
    """The middle price of each group, the lower one of two.

    Equal prices are counted before they are ordered, so a group costs as many rows as
    it has different prices.
    """
    counts = priced.groupBy(*PRICE_GROUP, "unit_price").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*PRICE_GROUP)
    upto = F.sum("n").over(group.orderBy("unit_price"))
    return (counts.withColumn("upto", upto).withColumn("all", F.sum("n").over(group))
            .where(F.col("upto") * 2 >= F.col("all"))
            .groupBy(*PRICE_GROUP).agg(F.min("unit_price").alias("median_price")))


def price_variance_by_material(spark: SparkSession, lines: DataFrame, headers: DataFrame, out_dir: str,
                               far: int = 50) -> DataFrame:
    """Spread of unit prices per material, unit, currency and order month.

    Lines priced more than ``far`` percent away from the median are counted, and written
    to ``far_priced_lines`` for a buyer to look at.
    """
    priced = saved(priced_lines(lines, headers), "priced-lines")
    compared = priced.join(median_prices(priced), PRICE_GROUP)
    is_far = F.abs(F.col("unit_price") - F.col("median_price")) * 100 > F.col("median_price") * far
    (compared.where(is_far).select("po_number", "line_number", "supplier_id", "unit_price", "median_price")
     .write.mode("overwrite").parquet(f"{out_dir}/far_priced_lines"))
    return compared.groupBy(*PRICE_GROUP).agg(
        F.count_distinct("supplier_id").alias("suppliers"), F.count(F.lit(1)).alias("lines"),
        F.min("unit_price").alias("min_price"), F.min("median_price").alias("median_price"),
        F.max("unit_price").alias("max_price"), F.count_if(is_far).alias("far_lines"))


def price_variance_by_material_job(spark: SparkSession, folder: str) -> DataFrame:
    p = Purchasing(spark, folder)
    return price_variance_by_material(spark, p.lines, p.headers, fresh_dir(spark, "price-variance"))


# ---------------------------------------------------------------- capacity

def supplier_capacity_utilisation(lines: DataFrame, headers: DataFrame, suppliers: DataFrame,
                                  unit_weights: DataFrame) -> DataFrame:
    """Tonnes ordered per supplier and year, against what the supplier can make in a year.

    Lines without a quantity, or of a material and unit with no known weight, weigh
    nothing and are counted.
    """
    orders = (headers.where(F.col("supplier_id").isNotNull() & F.col("po_date").isNotNull())
              .select("po_number", "supplier_id", F.year("po_date").alias("year")))
    weights = unit_weights.select(F.col("material_code").alias("material"), F.col("uom").alias("unit"), "kg_per_unit")
    kg = F.col("quantity_order") * F.col("kg_per_unit")
    ordered = (lines.select("po_number", material_key().alias("material"), unit_key().alias("unit"), "quantity_order")
               .join(orders, "po_number").join(weights, ["material", "unit"], "left")
               .groupBy("supplier_id", "year")
               .agg((F.coalesce(F.sum(kg), F.lit(0.0)) / 1000).alias("ordered_tonnes"),
                    F.count_if(kg.isNull()).alias("unweighed_lines")))
    capacity = current_suppliers(suppliers).select("supplier_id", "capacity_tpy")
    return ordered.join(capacity, "supplier_id", "left").select(
        "supplier_id", "year", "ordered_tonnes", "unweighed_lines", "capacity_tpy",
        F.when(F.col("capacity_tpy") != 0, F.col("ordered_tonnes") / F.col("capacity_tpy") * 100)
        .alias("utilisation_percent"),
        F.coalesce(F.col("ordered_tonnes") > F.col("capacity_tpy"), F.lit(False)).alias("over_capacity"))


def supplier_capacity_utilisation_job(spark: SparkSession, folder: str) -> DataFrame:
    p, t = Purchasing(spark, folder), Tables(spark, folder)
    return supplier_capacity_utilisation(p.lines, p.headers, t.suppliers, t.unit_weights)


# ------------------------------------------------------------- open orders

def open_order_exposure(lines: DataFrame, headers: DataFrame, shipments: DataFrame,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Value of lines ordered but not delivered by ``as_of``, per supplier, currency and promised month.

    Shipments name an order, not a line: an order is delivered once all its shipments
    have arrived.  ``shipments`` holds each shipment's latest record only.
    """
    day = F.lit(as_of).cast("date")
    arrived = F.coalesce(F.col("arrival_date") <= day, F.lit(False))
    delivered = shipments.groupBy("po_number").agg(F.bool_and(arrived).alias("done")).where("done").select("po_number")
    orders = (headers.where(F.col("supplier_id").isNotNull() & (F.col("po_date").isNull() | (F.col("po_date") <= day)))
              .select("po_number", "supplier_id", "currency_code").join(delivered, "po_number", "left_anti"))
    value = F.coalesce(F.col("line_total"), F.col("unit_price") * F.col("quantity_order"))
    return (lines.join(orders, "po_number")
            .groupBy("supplier_id", "currency_code", F.trunc("delivery_date", "month").alias("promised_month"))
            .agg(F.count(F.lit(1)).alias("open_lines"), F.sum(value).cast("decimal(38,2)").alias("exposure")))


def open_order_exposure_job(spark: SparkSession, folder: str) -> DataFrame:
    p = Purchasing(spark, folder)
    return open_order_exposure(p.lines, p.headers, p.shipments)


# ------------------------------------------------------------ consolidation

def order_consolidation(headers: DataFrame, lines: DataFrame, size: int = PO_SIZE) -> DataFrame:
    """Weeks in which a supplier got several orders, and how many orders of ``size`` lines had sufficed."""
    sizes = lines.groupBy("po_number").agg(F.count(F.lit(1)).alias("n"))
    orders = (headers.where(F.col("supplier_id").isNotNull() & F.col("po_date").isNotNull())
              .select("po_number", "supplier_id", F.trunc("po_date", "week").alias("week_start"), "currency_code"))
    needed = F.greatest(F.lit(1), F.ceil(F.col("lines") / size)).cast("long")
    return (orders.join(sizes, "po_number", "left").groupBy("supplier_id", "week_start", "currency_code")
            .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("n"), F.lit(0)).alias("lines"))
            .where("orders >= 2")
            .withColumn("orders_needed", needed)
            .withColumn("orders_saved", F.greatest(F.lit(0), F.col("orders") - F.col("orders_needed")).cast("long")))


def order_consolidation_job(spark: SparkSession, folder: str) -> DataFrame:
    p = Purchasing(spark, folder)
    return order_consolidation(p.headers, p.lines)


# ------------------------------------------------------- dependence on suppliers

def ordered_value(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """``supplier_id, material, currency_code, spend``: order values of lines with an order and a supplier."""
    orders = headers.where(F.col("supplier_id").isNotNull()).select("po_number", "supplier_id", "currency_code")
    return (lines.select("po_number", "line_number", material_key().alias("material"), "line_total").join(orders, "po_number")
            .groupBy("supplier_id", "material", "currency_code").agg(F.sum("line_total").alias("spend")))


def reach_exposure(lines: DataFrame, headers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Spend per material with suppliers that do not comply with REACH, and how many compliant ones could replace them."""
    current = current_suppliers(suppliers).select("supplier_id", "reach_compliant", "material_codes")
    able = (current.where("reach_compliant").select("supplier_id", F.explode("material_codes").alias("code"))
            .select("supplier_id", material_key("code").alias("material")).distinct()
            .groupBy("material").agg(F.count(F.lit(1)).alias("compliant_alternatives")))

    def spent(where: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(where, F.col("spend"))), F.lit(0)).cast("decimal(38,2)")

    breaks = F.coalesce(~F.col("reach_compliant"), F.lit(False))
    value = ordered_value(lines, headers).join(current.drop("material_codes"), "supplier_id", "left")
    # One row per supplier, material and currency is left here, so rows can be counted as suppliers.
    per_material = value.groupBy("material", "currency_code").agg(
        spent(F.lit(True)).alias("spend"), spent(breaks).alias("noncompliant_spend"),
        spent(F.col("reach_compliant").isNull()).alias("unknown_spend"), F.count_if(breaks).alias("noncompliant_suppliers"))
    return per_material.join(able, "material", "left").withColumn(
        "compliant_alternatives", F.coalesce("compliant_alternatives", F.lit(0)).cast("bigint"))


def reach_exposure_job(spark: SparkSession, folder: str) -> DataFrame:
    p = Purchasing(spark, folder)
    return reach_exposure(p.lines, p.headers, Tables(spark, folder).suppliers)


# Shares of a currency's spend up to which suppliers are in class A and B, and suppliers whose sums are added up together.
CLASS_A, CLASS_B = 80, 95
RANKS_TOGETHER = 10_000


def supplier_spend_classes(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Suppliers of each currency by falling spend, with running totals and the class that follows from them.

    Running totals are added up per ten thousand ranks and then shifted by the sums of the ranks before,
    so no task holds all suppliers of a currency.
    """
    spend = F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(38,2)").alias("spend")
    per_supplier = ordered_value(lines, headers).where(F.col("currency_code").isNotNull()).groupBy("currency_code", "supplier_id").agg(spend)
    ranked = number_rows(per_supplier.withColumn("falling", -F.col("spend")), ["falling", "supplier_id"], ["currency_code"], name="rank")
    ranked = ranked.withColumn("block", F.floor(F.col("rank") / RANKS_TOGETHER))
    blocks = ranked.groupBy("currency_code", "block").agg(F.sum("spend").alias("block_spend"))
    by_block = Window.partitionBy("currency_code").orderBy("block")
    blocks = blocks.select("currency_code", "block", (F.sum("block_spend").over(by_block) - F.col("block_spend")).alias("earlier"),
                           F.sum("block_spend").over(Window.partitionBy("currency_code")).alias("total"))
    inside = Window.partitionBy("currency_code", "block").orderBy("rank")
    running = ranked.withColumn("inside", F.sum("spend").over(inside)).join(blocks, ["currency_code", "block"])
    through = (F.col("earlier") + F.col("inside")).cast("decimal(38,2)")
    before = 100 * (through - F.col("spend"))
    spend_class = F.when(before < CLASS_A * F.col("total"), "A").when(before < CLASS_B * F.col("total"), "B").otherwise("C")
    return running.select("currency_code", "supplier_id", "spend", F.col("rank").cast("bigint").alias("rank"),
                          through.alias("cumulative_spend"), spend_class.alias("spend_class"))


def supplier_spend_classes_job(spark: SparkSession, folder: str) -> DataFrame:
    p = Purchasing(spark, folder)
    return supplier_spend_classes(p.lines, p.headers)


# Reference SQL (DuckDB) for these reports, over the tables as views.
ORDERS_AND_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM po_lines), h AS (SELECT DISTINCT * FROM po_headers)
"""

PRICE_VARIANCE_BY_MATERIAL_SQL = ORDERS_AND_LINES_SQL + """,
p AS (SELECT upper(trim(material_id)) AS material, lower(trim(uom)) AS unit, currency_code,
             CAST(date_trunc('month', po_date) AS DATE) AS month, supplier_id, unit_price
      FROM l JOIN h USING (po_number)
      WHERE po_date IS NOT NULL AND currency_code IS NOT NULL AND uom IS NOT NULL AND unit_price IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY material, unit, currency_code, month ORDER BY unit_price) AS k,
             count(*) OVER (PARTITION BY material, unit, currency_code, month) AS n FROM p),
m AS (SELECT material, unit, currency_code, month, unit_price AS median_price FROM r WHERE k = (n + 1) // 2)
SELECT material, unit, currency_code, month, count(DISTINCT supplier_id) AS suppliers, count(*) AS lines,
       min(unit_price) AS min_price, any_value(median_price) AS median_price, max(unit_price) AS max_price,
       count(*) FILTER (abs(unit_price - median_price) * 2 > median_price) AS far_lines
FROM p JOIN m USING (material, unit, currency_code, month) GROUP BY ALL
"""

SUPPLIER_CAPACITY_UTILISATION_SQL = ORDERS_AND_LINES_SQL + """,
cur AS (SELECT supplier_id, arg_max(struct_pack(c := capacity_tpy), updated_at).c AS capacity_tpy
        FROM suppliers GROUP BY supplier_id),
o AS (SELECT h.supplier_id, CAST(year(po_date) AS INTEGER) AS year,
             coalesce(sum(quantity_order * kg_per_unit), 0) / 1000 AS ordered_tonnes,
             count(*) FILTER (quantity_order IS NULL OR kg_per_unit IS NULL) AS unweighed_lines
      FROM l JOIN h USING (po_number)
      LEFT JOIN unit_weights w ON w.material_code = upper(trim(l.material_id)) AND w.uom = lower(trim(l.uom))
      WHERE h.supplier_id IS NOT NULL AND po_date IS NOT NULL GROUP BY ALL)
SELECT o.*, capacity_tpy, ordered_tonnes / nullif(capacity_tpy, 0) * 100 AS utilisation_percent,
       coalesce(ordered_tonnes > capacity_tpy, false) AS over_capacity
FROM o LEFT JOIN cur USING (supplier_id)
"""

OPEN_ORDER_EXPOSURE_SQL = ORDERS_AND_LINES_SQL + """,
s AS (SELECT * FROM shipments QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY recorded_at DESC) = 1)
SELECT supplier_id, currency_code, CAST(date_trunc('month', delivery_date) AS DATE) AS promised_month,
       count(*) AS open_lines,
       CAST(sum(coalesce(line_total, unit_price * quantity_order)) AS DECIMAL(38,2)) AS exposure
FROM l JOIN h USING (po_number)
WHERE supplier_id IS NOT NULL AND (po_date IS NULL OR po_date <= DATE '2025-05-10')
  AND (NOT EXISTS (FROM s WHERE s.po_number = h.po_number)
       OR EXISTS (FROM s WHERE s.po_number = h.po_number
                  AND (arrival_date IS NULL OR arrival_date > DATE '2025-05-10')))
GROUP BY ALL
"""

ORDER_CONSOLIDATION_SQL = ORDERS_AND_LINES_SQL + """,
g AS (SELECT supplier_id, CAST(date_trunc('week', po_date) AS DATE) AS week_start, currency_code,
             count(DISTINCT h.po_number) AS orders, count(l.po_number) AS lines
      FROM h LEFT JOIN l USING (po_number)
      WHERE supplier_id IS NOT NULL AND po_date IS NOT NULL GROUP BY ALL HAVING count(DISTINCT h.po_number) > 1)
SELECT *, greatest(1, (lines + 14) // 15) AS orders_needed,
       greatest(0, orders - greatest(1, (lines + 14) // 15)) AS orders_saved
FROM g
"""

_LINE_VALUES = """
SELECT h.supplier_id, upper(trim(l.material_id)) AS material, h.currency_code, l.line_total
FROM (SELECT DISTINCT * FROM po_lines) l JOIN (SELECT DISTINCT * FROM po_headers) h USING (po_number) WHERE h.supplier_id IS NOT NULL
"""

REACH_EXPOSURE_SQL = """
WITH v AS (""" + _LINE_VALUES + """),
s AS (SELECT DISTINCT ON (supplier_id) supplier_id, reach_compliant AS ok, material_codes FROM suppliers ORDER BY supplier_id, updated_at DESC),
a AS (SELECT upper(trim(m)) AS material, count(DISTINCT supplier_id) AS n FROM (SELECT supplier_id, unnest(material_codes) AS m FROM s WHERE ok)
      GROUP BY ALL)
SELECT v.material, currency_code, CAST(coalesce(sum(line_total), 0) AS DECIMAL(38,2)) AS spend,
       CAST(coalesce(sum(line_total) FILTER (NOT ok), 0) AS DECIMAL(38,2)) AS noncompliant_spend,
       CAST(coalesce(sum(line_total) FILTER (ok IS NULL), 0) AS DECIMAL(38,2)) AS unknown_spend,
       count(DISTINCT v.supplier_id) FILTER (NOT ok) AS noncompliant_suppliers, coalesce(any_value(a.n), 0) AS compliant_alternatives
FROM v LEFT JOIN s USING (supplier_id) LEFT JOIN a ON a.material = v.material GROUP BY v.material, currency_code
"""

SUPPLIER_SPEND_CLASSES_SQL = """
WITH g AS (SELECT currency_code, supplier_id, CAST(coalesce(sum(line_total), 0) AS DECIMAL(38,2)) AS spend
           FROM (""" + _LINE_VALUES + """) WHERE currency_code IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER w AS rank, CAST(sum(spend) OVER w AS DECIMAL(38,2)) AS cumulative_spend,
             sum(spend) OVER (PARTITION BY currency_code) AS total FROM g
      WINDOW w AS (PARTITION BY currency_code ORDER BY spend DESC, supplier_id ROWS UNBOUNDED PRECEDING))
SELECT currency_code, supplier_id, spend, rank, cumulative_spend,
       CASE WHEN 100 * (cumulative_spend - spend) < 80 * total THEN 'A' WHEN 100 * (cumulative_spend - spend) < 95 * total THEN 'B'
            ELSE 'C' END AS spend_class
FROM r
"""
