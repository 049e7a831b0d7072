"""Order lines seen as a whole: the order book, and orders outside any contract.

* ``order_book``: past and new order lines in one table, with missing prices
  filled from the last price paid before, and a line total.
* ``off_contract_orders``: lines bought on a day on which the supplier had no
  valid contract for the material.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.operators.union import union_sources
from procura.operators.versions import distinct_rows
from procura.plans.purchasing import purchase_orders
from procura.plans.scorecard import material_key
from procura.session import saved
from procura.tables import Tables

VALID_BEFORE, VALID_AFTER = 30, 365
PRICE_KEYS = ["_material", "_uom", "currency_code"]


def last_price_before(lines: DataFrame) -> DataFrame:
    """``PRICE_KEYS, po_date, earlier_price``: the last price paid before each day on which a line was ordered.

    Prices are first reduced to one a day, the last by order and line number.  What is put in order
    for a material is then a list of days, however many lines it has.
    """
    last = F.max(F.when(F.col("unit_price").isNotNull() & (F.col("source") == "past"),
                        F.struct("po_number", "line_number", "unit_price"))).alias("last")
    known = lines.where(" AND ".join(f"{c} IS NOT NULL" for c in (*PRICE_KEYS, "po_date")))
    days = known.groupBy(*PRICE_KEYS, "po_date").agg(last)
    before = Window.partitionBy(*PRICE_KEYS).orderBy("po_date").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(*PRICE_KEYS, "po_date", F.last("last.unit_price", ignorenulls=True).over(before).alias("earlier_price"))


def order_book(po_lines: DataFrame, po_headers: DataFrame, new_lines: DataFrame) -> DataFrame:
    """One row per past and new order line, each with a price where one is known, and its total.

    ``new_lines`` are lines as ``purchase_orders`` makes them, still without prices.  A missing price is
    taken from the last earlier day on which the same material was bought in the same unit and currency.
    """
    orders = distinct_rows(po_headers, "po_headers").select("po_number", "supplier_id", "po_date", "currency_code")
    past = distinct_rows(po_lines, "po_lines").join(orders, "po_number", "left")
    both = (union_sources(past, new_lines).withColumn("source", F.when(F.col("source_seq") == 1, "past").otherwise("new"))
            .withColumn("_material", material_key("material_id")).withColumn("_uom", F.lower(F.trim("uom"))))
    priced = both.join(last_price_before(both), [*PRICE_KEYS, "po_date"], "left")
    filled = F.col("unit_price").isNull() & F.col("earlier_price").isNotNull()
    price = F.coalesce("unit_price", "earlier_price")
    total = F.coalesce(F.col("line_total").cast("decimal(38,2)"), (price * F.col("quantity_order")).cast("decimal(38,2)"))
    return priced.select("source", "po_number", "line_number", "supplier_id", "material_id", "quantity_order", "uom", "po_date",
                         "delivery_date", "currency_code", price.alias("unit_price"), filled.alias("price_filled"),
                         total.alias("line_total"))


def order_book_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order book of past lines and of the orders that the BOM needs now, and return it."""
    t = Tables(spark, folder)
    new_lines, _, _ = purchase_orders(t.bom_lines, t.suppliers)
    return saved(order_book(t.po_lines, t.po_headers, new_lines), "order-book")


def contract_periods(suppliers: DataFrame) -> DataFrame:
    """``supplier_id, material, periods``: when a supplier had a contract for a material, as sorted first and last days.

    Every version of a supplier's record stands for a contract per material it lists.
    """
    first, last = F.date_sub("updated_at", VALID_BEFORE), F.date_add("updated_at", VALID_AFTER)
    return (suppliers.select("supplier_id", F.struct(first.alias("first"), last.alias("last")).alias("period"),
                             F.explode("material_codes").alias("code"))
            .groupBy("supplier_id", material_key("code").alias("material"))
            .agg(F.array_sort(F.collect_set("period")).alias("periods")))


def off_contract_orders(po_lines: DataFrame, po_headers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Order lines whose supplier had no contract for the material on the order date.

    Each line meets one row, the list of its supplier's periods for its material, so a supplier with
    many lines adds no more work per line than any other.
    """
    orders = (distinct_rows(po_headers, "po_headers").where("supplier_id IS NOT NULL AND po_date IS NOT NULL")
              .select("po_number", "supplier_id", "po_date"))
    lines = distinct_rows(po_lines, "po_lines").select("po_number", "line_number", material_key("material_id").alias("material"),
                                                       "line_total")
    joined = lines.join(orders, "po_number").join(contract_periods(suppliers), ["supplier_id", "material"], "left")
    day = F.col("po_date")
    covered = F.exists("periods", lambda p: day.between(p["first"], p["last"]))
    ended = F.array_max(F.transform(F.filter("periods", lambda p: p["last"] < day), lambda p: p["last"]))
    begins = F.array_min(F.transform(F.filter("periods", lambda p: p["first"] > day), lambda p: p["first"]))
    return joined.where(~F.coalesce(covered, F.lit(False))).select(
        "po_number", "line_number", "supplier_id", "material", "po_date", ended.alias("last_valid_to"),
        begins.alias("next_valid_from"), "line_total")


def off_contract_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return off_contract_orders(t.po_lines, t.po_headers, t.suppliers)


# Reference SQL (DuckDB), over the tables as views.
OFF_CONTRACT_ORDERS_SQL = """
WITH c AS (SELECT DISTINCT supplier_id, upper(trim(m)) AS material, updated_at::DATE - 30 AS f, updated_at::DATE + 365 AS t
           FROM (SELECT supplier_id, updated_at, unnest(material_codes) AS m FROM suppliers)),
l AS (SELECT DISTINCT l.po_number, l.line_number, h.supplier_id, upper(trim(l.material_id)) AS material, h.po_date, l.line_total
      FROM (SELECT DISTINCT * FROM po_lines) l JOIN (SELECT DISTINCT * FROM po_headers) h USING (po_number)
      WHERE h.supplier_id IS NOT NULL AND h.po_date IS NOT NULL)
SELECT l.*, (SELECT max(t)::DATE FROM c WHERE c.supplier_id = l.supplier_id AND c.material = l.material AND t < l.po_date) AS last_valid_to,
       (SELECT min(f)::DATE FROM c WHERE c.supplier_id = l.supplier_id AND c.material = l.material AND f > l.po_date) AS next_valid_from
FROM l WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.supplier_id = l.supplier_id AND c.material = l.material AND l.po_date BETWEEN f AND t)
"""

# The past lines of the order book; new lines have prices from the same rule.
ORDER_BOOK_PAST_SQL = """
WITH l AS (SELECT l.*, h.supplier_id, h.po_date, h.currency_code, upper(trim(material_id)) AS m, lower(trim(uom)) AS u
           FROM (SELECT DISTINCT * FROM po_lines) l LEFT JOIN (SELECT DISTINCT * FROM po_headers) h USING (po_number)),
p AS (SELECT a.po_number, a.line_number, arg_max(b.unit_price, (b.po_date, b.po_number, b.line_number)) AS price
      FROM l a JOIN l b ON a.m = b.m AND a.u = b.u AND a.currency_code = b.currency_code AND b.po_date < a.po_date
      WHERE a.unit_price IS NULL AND b.unit_price IS NOT NULL GROUP BY ALL)
SELECT 'past' AS source, po_number, line_number, supplier_id, material_id, quantity_order, uom, po_date, delivery_date, currency_code,
       coalesce(unit_price, price) AS unit_price, unit_price IS NULL AND price IS NOT NULL AS price_filled,
       CAST(coalesce(line_total, coalesce(unit_price, price) * quantity_order) AS DECIMAL(38,2)) AS line_total
FROM l LEFT JOIN p USING (po_number, line_number)
"""
