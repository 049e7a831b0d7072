"""Purchasing: supplier assignment, purchase orders, contracts, documents and lookups.

Supplier rows form a change feed; the *current* supplier is each
supplier_id's row with the greatest ``updated_at``.  BOM lines repeated
exactly count once.  Numbering (supplier slots per material, lines per
supplier, contract and document ids) uses ``number_rows``, which never
gathers one group in a single task, so a supplier holding a third of the
lines is split across tasks like any other range of keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.functions.text import split_list
from procura.operators.ranking import best_per_key, number_rows
from procura.operators.versions import current_suppliers, distinct_rows
from procura.plans.scorecard import Purchasing, material_key, scorecard_from
from procura.session import fresh_dir, saved
from procura.sources.delimited import write_table_csv
from procura.tables import Tables

DEFAULT_AS_OF = dt.date(2025, 5, 10)
PO_SIZE = 15


def supplier_materials(suppliers: DataFrame) -> DataFrame:
    """(supplier_id, material_code) for each current supplier and distinct code in its list."""
    return current_suppliers(suppliers).select(
        "supplier_id", F.explode(F.array_distinct("material_codes")).alias("material_code"))


def assign_suppliers(bom_lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Each distinct BOM line gets capable supplier number ``bom_line_id mod n`` of its material."""
    lines = distinct_rows(bom_lines, "bom_lines").select("bom_line_id", "material_code")
    capable = supplier_materials(suppliers)
    slots = number_rows(capable, ["supplier_id"], ["material_code"], name="slot", start=0)
    counts = capable.groupBy("material_code").agg(F.count(F.lit(1)).alias("capable_suppliers"))
    with_n = (lines.join(counts, "material_code", "left")
              .withColumn("capable_suppliers", F.coalesce(F.col("capable_suppliers"), F.lit(0)).cast("long"))
              .withColumn("slot", F.when(F.col("capable_suppliers") > 0,
                                         F.pmod(F.col("bom_line_id"), F.col("capable_suppliers")))))
    return (with_n.join(slots, ["material_code", "slot"], "left")
            .select("bom_line_id", "material_code", "supplier_id", "capable_suppliers"))


def assign_suppliers_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return assign_suppliers(t.bom_lines, t.suppliers)


def batch_purchase_orders(assigned: DataFrame, size: int = PO_SIZE) -> DataFrame:
    """Cut each supplier's lines, in bom_line_id order, into POs of at most ``size`` lines."""
    lines = assigned.where(F.col("supplier_id").isNotNull()).select("bom_line_id", "supplier_id")
    k = number_rows(lines, ["bom_line_id"], ["supplier_id"], name="k", start=0)
    batch = (F.col("k") / size).cast("long") + 1
    return k.select(
        "bom_line_id", "supplier_id",
        F.concat(F.lit("PO"), (F.col("supplier_id") + 10000).cast("string"), F.lit("_"),
                 batch.cast("string")).alias("po_number"),
        (F.col("k") % size + 1).cast("int").alias("position"))


def batch_purchase_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return batch_purchase_orders(assign_suppliers(t.bom_lines, t.suppliers))


def purchase_orders(bom_lines: DataFrame, suppliers: DataFrame, po_date: dt.date = DEFAULT_AS_OF
                    ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(lines, headers, quarantine) of the purchasing run.

    Lines are priced by rule: unit 'ft' for sized (pipe) lines, else 'pcs';
    delivery 25 days after the PO date for ASME_B31.3 lines, 35 otherwise.
    """
    assigned = assign_suppliers(bom_lines, suppliers)
    batches = batch_purchase_orders(assigned)
    bom = distinct_rows(bom_lines, "bom_lines").select("bom_line_id", "nps", "spec_code", "quantity")
    terms = current_suppliers(suppliers).select("supplier_id", "payment_terms")
    day = F.lit(po_date).cast("date")
    lead = F.when(F.col("spec_code") == "ASME_B31.3", 25).otherwise(35)
    lines = (batches.join(assigned.select("bom_line_id", "material_code"), "bom_line_id")
             .join(bom, "bom_line_id")
             .join(terms, "supplier_id", "left")
             .select("po_number", F.col("bom_line_id").alias("line_number"), "supplier_id",
                     F.col("material_code").alias("material_id"),
                     F.col("quantity").alias("quantity_order"),
                     F.when(F.col("nps").isNotNull(), "ft").otherwise("pcs").alias("uom"),
                     day.alias("po_date"), F.date_add(day, lead).alias("delivery_date"),
                     "payment_terms", F.lit("USD").alias("currency_code")))
    headers = (batches.select("po_number", "supplier_id").distinct()
               .join(terms, "supplier_id", "left")
               .select("po_number", "supplier_id", day.alias("po_date"), F.lit("USD").alias("currency_code"),
                       "payment_terms"))
    quarantine = assigned.where(F.col("supplier_id").isNull()).select(
        "bom_line_id", F.lit("no capable supplier").alias("reason"))
    return lines, headers, quarantine


def purchase_order_generation(spark: SparkSession, bom_lines: DataFrame, suppliers: DataFrame,
                              out_dir: str, po_date: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write PO headers, PO lines and the quarantine of unassignable lines; return the lines."""
    lines, headers, quarantine = purchase_orders(bom_lines, suppliers, po_date)
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/po_quarantine")
    headers.write.mode("overwrite").parquet(f"{out_dir}/po_headers")
    lines.write.mode("overwrite").parquet(f"{out_dir}/po_lines")
    return spark.read.parquet(f"{out_dir}/po_lines")


def purchase_order_generation_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return purchase_order_generation(spark, t.bom_lines, t.suppliers, fresh_dir(spark, "purchase-orders"))


def contract_register(suppliers: DataFrame, materials: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One contract per current supplier and catalogued material it can deliver."""
    cur = current_suppliers(suppliers)
    codes = cur.select("supplier_id", F.coalesce(F.col("weld_spec.certified"), F.lit(False)).alias("certified"),
                       F.explode(F.array_distinct("material_codes")).alias("material_code"))
    # The catalogue is a fixed lookup of a few dozen rows.
    pairs = codes.join(F.broadcast(materials.select("material_code", "material_id")), "material_code")
    numbered = number_rows(pairs, ["supplier_id", "material_id"], name="contract_id")
    day = F.lit(as_of).cast("date")
    return numbered.select(
        F.col("contract_id").cast("long"), "supplier_id", "material_id",
        F.date_sub(day, 30).alias("valid_from"), F.date_add(day, 365).alias("valid_to"),
        F.concat(F.lit("contract_"), F.col("contract_id").cast("string"), F.lit(".pdf")).alias("file_ref"),
        "certified", F.lit("USD").alias("currency_code"))


def contract_register_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return contract_register(t.suppliers, t.materials)


def document_register(suppliers: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """An RFQ archive row per current supplier, then a weld certificate row if certified."""
    cur = current_suppliers(suppliers)
    rfq = cur.select("supplier_id", F.lit(0).alias("kind"), F.lit("RFQ").alias("doc_type"),
                     F.lit("RFQ_Archive").alias("doc_subtype"),
                     F.concat(F.lit("rfq_archive_"), F.col("supplier_id").cast("string"), F.lit(".docx"))
                     .alias("file_ref"), F.lit(as_of).cast("date").alias("uploaded_at"))
    cert = cur.where(F.col("weld_spec.certified") == F.lit(True)).select(
        "supplier_id", F.lit(1).alias("kind"), F.lit("WPS_Cert").alias("doc_type"),
        F.lit("Cert").alias("doc_subtype"),
        F.concat(F.lit("wps_cert_"), F.col("supplier_id").cast("string"), F.lit(".pdf")).alias("file_ref"),
        F.col("weld_spec.assessed_at").alias("uploaded_at"))
    numbered = number_rows(rfq.unionByName(cert), ["supplier_id", "kind"], name="doc_id")
    return numbered.select(F.col("doc_id").cast("long"), "supplier_id", "doc_type", "doc_subtype",
                           "file_ref", "uploaded_at")


def document_register_job(spark: SparkSession, folder: str) -> DataFrame:
    return document_register(Tables(spark, folder).suppliers)


def ranked_suppliers(suppliers: DataFrame, scorecard: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` capable suppliers per material by on-time rate, then capacity, then id."""
    cur = current_suppliers(suppliers).select("supplier_id", "capacity_tpy")
    capable = (supplier_materials(suppliers).join(cur, "supplier_id")
               .join(scorecard.select("supplier_id", "otif_percent"), "supplier_id", "left"))
    return best_per_key(capable, ["material_code"],
                        [F.col("otif_percent").desc_nulls_last(), F.col("capacity_tpy").desc_nulls_last(),
                         F.col("supplier_id").asc()], k=k, rank_col="rank")


def shortlist_suppliers(bom_lines: DataFrame, suppliers: DataFrame, scorecard: DataFrame, k: int = 3
                        ) -> DataFrame:
    """Top ``k`` capable suppliers per BOM line, ranked once per material and joined to the lines."""
    top = ranked_suppliers(suppliers, scorecard, k)
    lines = distinct_rows(bom_lines, "bom_lines").select("bom_line_id", "material_code")
    return lines.join(top, "material_code").select(
        "bom_line_id", F.col("rank").cast("int"), "supplier_id", "otif_percent", "capacity_tpy")


def shortlist_suppliers_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return shortlist_suppliers(t.bom_lines, t.suppliers, scorecard_from(Purchasing(spark, folder)))


def bom_rfq_panels(spark: SparkSession, bom_lines: DataFrame, suppliers: DataFrame, scorecard: DataFrame,
                   out_dir: str, as_of: dt.date = DEFAULT_AS_OF, k: int = 3, days_to_quote: int = 7) -> DataFrame:
    """Ask the ``k`` best suppliers of every distinct BOM item to quote its total quantity.

    Writes the panels, one request per supplier (a headed CSV file in the supplier's own
    folder, listing its items) and, under ``unquoted``, the BOM lines nobody can supply.
    Returns the panels, one row per item and supplier.
    """
    item = ["material_code", "nps", "schedule", "spec_code", "test_temp_c"]
    lines = distinct_rows(bom_lines, "bom_lines")
    ranked = saved(ranked_suppliers(suppliers, scorecard, k), "ranked-suppliers")
    (lines.join(ranked.select("material_code").distinct(), "material_code", "left_anti")
     .write.mode("overwrite").parquet(f"{out_dir}/unquoted"))
    items = lines.groupBy(*item).agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"))
    panels = items.join(ranked, "material_code").select(
        "supplier_id", *item, F.col("rank").cast("int"), "lines", "quantity",
        F.date_add(F.lit(as_of).cast("date"), days_to_quote).alias("quote_deadline"))
    panels.write.mode("overwrite").parquet(f"{out_dir}/rfq_panels")
    written = spark.read.parquet(f"{out_dir}/rfq_panels")
    (written.drop("rank").repartition("supplier_id").write.mode("overwrite").partitionBy("supplier_id")
     .option("header", "true").csv(f"{out_dir}/requests"))
    return written


def bom_rfq_panels_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return bom_rfq_panels(spark, t.bom_lines, t.suppliers, scorecard_from(Purchasing(spark, folder)),
                          fresh_dir(spark, "bom-rfq"))


def weld_qualification_gaps(bom_lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """For each material and test temperature of the BOM, the suppliers that can deliver and that may weld it.

    A certified procedure tested at some temperature covers that one and all warmer ones;
    lines without a test temperature need the certificate only.  Needs and tested
    procedures are put in one order, the coldest first and those without a temperature
    last, where a running count of certified suppliers answers every need.
    """
    needs = (distinct_rows(bom_lines, "bom_lines").groupBy("material_code", "test_temp_c")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity")))
    held = (current_suppliers(suppliers)
            .select(F.explode(F.array_distinct("material_codes")).alias("material_code"),
                    F.col("weld_spec.impact_test_temp_c").alias("test_temp_c"), F.col("weld_spec.certified").alias("ok"))
            .groupBy("material_code", "test_temp_c")
            .agg(F.count(F.lit(1)).alias("capable"), F.count_if("ok").alias("certified")))
    material = Window.partitionBy("material_code")
    colder = (material.orderBy(F.col("test_temp_c").asc_nulls_last())
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (needs.unionByName(held, allowMissingColumns=True)
            .withColumn("capable_suppliers", F.coalesce(F.sum("capable").over(material), F.lit(0)))
            .withColumn("qualified_suppliers", F.coalesce(F.sum("certified").over(colder), F.lit(0)))
            .where(F.col("lines").isNotNull()).drop("capable", "certified"))


def weld_qualification_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return weld_qualification_gaps(t.bom_lines, t.suppliers)


def with_catalogue(lines: DataFrame, materials: DataFrame) -> DataFrame:
    """``lines`` with the part code and approved vendors of their material."""
    cat = materials.select("material_code", "part_code",
                           F.when(F.col("vendor_list").isNotNull(),
                                  F.array_join(split_list("vendor_list", ";"), ", ")).alias("vendors"))
    # The catalogue is a fixed lookup of a few dozen rows.
    return lines.join(F.broadcast(cat), "material_code", "left")


def enrich_bom(bom_lines: DataFrame, materials: DataFrame) -> DataFrame:
    """Part code and approved vendor list of each distinct BOM line's material."""
    lines = distinct_rows(bom_lines, "bom_lines").select("bom_line_id", "material_code")
    return with_catalogue(lines, materials).select("bom_line_id", "material_code", "part_code", "vendors")


def enrich_bom_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return enrich_bom(t.bom_lines, t.materials)


def with_pipe_dimensions(lines: DataFrame, pipe_dims: DataFrame) -> DataFrame:
    """``lines`` with their outside diameter by size and wall thickness by size and schedule."""
    sched = F.upper(F.regexp_replace(F.col("schedule"), r"(?U)\s", ""))
    # The dimension table is a fixed lookup of a dozen sizes.
    return (lines.join(F.broadcast(pipe_dims), "nps", "left")
            .withColumn("wall_thickness_mm", F.when(sched == "SCH40", F.col("sch40_thk_mm"))
                        .when(sched == "SCH80", F.col("sch80_thk_mm")))
            .drop("sch40_thk_mm", "sch80_thk_mm"))


def attach_pipe_dimensions(bom_lines: DataFrame, pipe_dims: DataFrame) -> DataFrame:
    """Outside diameter and wall thickness of each distinct BOM line."""
    lines = distinct_rows(bom_lines, "bom_lines").select("bom_line_id", "nps", "schedule")
    return with_pipe_dimensions(lines, pipe_dims).select("bom_line_id", "nps", "schedule", "od_mm", "wall_thickness_mm")


def attach_pipe_dimensions_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return attach_pipe_dimensions(t.bom_lines, t.pipe_dims)


def last_prices(lines: DataFrame, headers: DataFrame, as_of: dt.date, currency: str = "USD") -> DataFrame:
    """The price of each material and unit in the latest order up to ``as_of``."""
    orders = (headers.where((F.col("currency_code") == currency) & (F.col("po_date") <= F.lit(as_of).cast("date")))
              .select("po_number", "po_date"))
    return (lines.where(F.col("unit_price").isNotNull())
            .select("po_number", "line_number", material_key().alias("material"),
                    F.lower(F.trim("uom")).alias("unit"), "unit_price")
            .join(orders, "po_number").groupBy("material", "unit")
            .agg(F.max_by("unit_price", F.struct("po_date", "po_number", "line_number")).alias("last_unit_price")))


def bom_scope_build(spark: SparkSession, bom_lines: DataFrame, materials: DataFrame, pipe_dims: DataFrame,
                    lines: DataFrame, headers: DataFrame, out_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every BOM line with dimensions, part code, approved vendors and a cost from the last price paid.

    The scope is written as a table and as headed CSV for people to read.
    """
    bom = (distinct_rows(bom_lines, "bom_lines")
           .select("bom_line_id", "material_code", "nps", "schedule", "quantity",
                   F.when(F.col("nps").isNotNull(), "ft").otherwise("pcs").alias("unit"),
                   material_key("material_code").alias("material")))
    scope = (with_pipe_dimensions(with_catalogue(bom, materials), pipe_dims)
             .join(last_prices(lines, headers, as_of), ["material", "unit"], "left")
             .select("bom_line_id", "material_code", "quantity", "unit", "od_mm", "wall_thickness_mm", "part_code",
                     "vendors", "last_unit_price",
                     (F.col("quantity") * F.col("last_unit_price")).cast("decimal(38,2)").alias("estimated_cost")))
    scope.write.mode("overwrite").parquet(f"{out_dir}/bom_scope")
    written = spark.read.parquet(f"{out_dir}/bom_scope")
    write_table_csv(written, f"{out_dir}/bom_scope_csv")
    return written


def bom_scope_build_job(spark: SparkSession, folder: str) -> DataFrame:
    t, p = Tables(spark, folder), Purchasing(spark, folder)
    return bom_scope_build(spark, t.bom_lines, t.materials, t.pipe_dims, p.lines, p.headers, fresh_dir(spark, "bom-scope"))


def conform_pipe_dimensions(pipe_dims: DataFrame, sizes: list[str] | None = None) -> DataFrame:
    """Conformed names for the three dimension columns, for the listed sizes only."""
    df = pipe_dims if sizes is None else pipe_dims.where(F.col("nps").isin(list(sizes)))
    return df.select(F.col("nps").alias("nominal_size"), F.col("od_mm").alias("outside_diameter_mm"),
                     F.col("sch40_thk_mm").alias("wall_thickness_mm"))


def conform_pipe_dimensions_job(spark: SparkSession, folder: str) -> DataFrame:
    return conform_pipe_dimensions(Tables(spark, folder).pipe_dims)


def spend_by_supplier_material(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Committed spend, quantity and order dates per supplier and material."""
    h = headers.where(F.col("supplier_id").isNotNull()).select("po_number", "supplier_id", "po_date")
    joined = lines.join(h, "po_number")
    return (joined.groupBy("supplier_id", material_key().alias("material"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(F.col("quantity_order").cast("long")).alias("quantity"),
                 F.sum("line_total").cast("decimal(38,2)").alias("spend"),
                 F.min("po_date").alias("first_po_date"), F.max("po_date").alias("last_po_date")))


def spend_by_supplier_material_job(spark: SparkSession, folder: str) -> DataFrame:
    p = Purchasing(spark, folder)
    return spend_by_supplier_material(p.lines, p.headers)


def top_suppliers_by_material_spend(spend: DataFrame, k: int = 3) -> DataFrame:
    top = best_per_key(spend, ["material"], [F.col("spend").desc_nulls_last(), F.col("lines").desc(),
                                             F.col("supplier_id").asc()], k=k, rank_col="rank")
    return top.select("material", F.col("rank").cast("int"), "supplier_id", "spend", "lines")


def top_suppliers_by_material_spend_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_suppliers_by_material_spend(spend_by_supplier_material_job(spark, folder))


# Reference SQL (DuckDB) for the purchasing reports, over the tables as views.
CURRENT_SUPPLIERS_SQL = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY updated_at DESC) AS rn FROM suppliers)
  WHERE rn = 1),
cap AS (SELECT DISTINCT supplier_id, unnest(material_codes) AS material_code FROM cur),
bom AS (SELECT DISTINCT * FROM bom_lines)
"""

ASSIGN_SUPPLIERS_SQL = "WITH " + CURRENT_SUPPLIERS_SQL + """,
slots AS (SELECT material_code, supplier_id,
                 row_number() OVER (PARTITION BY material_code ORDER BY supplier_id) - 1 AS slot FROM cap),
n AS (SELECT material_code, count(*) AS n FROM cap GROUP BY material_code)
SELECT b.bom_line_id, b.material_code, s.supplier_id, coalesce(n.n, 0) AS capable_suppliers
FROM bom b LEFT JOIN n ON b.material_code = n.material_code
LEFT JOIN slots s ON s.material_code = b.material_code AND s.slot = ((b.bom_line_id % n.n) + n.n) % n.n
"""

BATCH_PURCHASE_ORDERS_SQL = """
WITH a AS (""" + ASSIGN_SUPPLIERS_SQL + """),
k AS (SELECT bom_line_id, supplier_id,
             row_number() OVER (PARTITION BY supplier_id ORDER BY bom_line_id) - 1 AS k
      FROM a WHERE supplier_id IS NOT NULL)
SELECT bom_line_id, supplier_id, 'PO' || CAST(10000 + supplier_id AS VARCHAR) || '_' || CAST(k // 15 + 1 AS VARCHAR)
       AS po_number, CAST(k % 15 + 1 AS INTEGER) AS position
FROM k
"""

CONTRACT_REGISTER_SQL = "WITH " + CURRENT_SUPPLIERS_SQL + """,
pairs AS (SELECT c.supplier_id, m.material_id, coalesce(s.weld_spec.certified, false) AS certified
          FROM cap c JOIN materials m ON c.material_code = m.material_code JOIN cur s ON s.supplier_id = c.supplier_id),
numbered AS (SELECT *, row_number() OVER (ORDER BY supplier_id, material_id) AS contract_id FROM pairs)
SELECT contract_id, supplier_id, material_id, DATE '2025-05-10' - 30 AS valid_from, DATE '2025-05-10' + 365 AS valid_to,
       'contract_' || CAST(contract_id AS VARCHAR) || '.pdf' AS file_ref, certified, 'USD' AS currency_code
FROM numbered
"""

DOCUMENT_REGISTER_SQL = "WITH " + CURRENT_SUPPLIERS_SQL + """,
docs AS (
  SELECT supplier_id, 0 AS kind, 'RFQ' AS doc_type, 'RFQ_Archive' AS doc_subtype,
         'rfq_archive_' || CAST(supplier_id AS VARCHAR) || '.docx' AS file_ref, DATE '2025-05-10' AS uploaded_at
  FROM cur
  UNION ALL
  SELECT supplier_id, 1, 'WPS_Cert', 'Cert', 'wps_cert_' || CAST(supplier_id AS VARCHAR) || '.pdf',
         weld_spec.assessed_at
  FROM cur WHERE weld_spec.certified)
SELECT row_number() OVER (ORDER BY supplier_id, kind) AS doc_id, supplier_id, doc_type, doc_subtype, file_ref,
       uploaded_at
FROM docs
"""

ENRICH_BOM_SQL = "WITH " + CURRENT_SUPPLIERS_SQL + """
SELECT b.bom_line_id, b.material_code, m.part_code,
       CASE WHEN m.vendor_list IS NOT NULL THEN array_to_string(list_filter(
         list_transform(string_split(m.vendor_list, ';'), lambda x: trim(x)), lambda x: x <> ''), ', ') END AS vendors
FROM bom b LEFT JOIN materials m ON b.material_code = m.material_code
"""

ATTACH_PIPE_DIMENSIONS_SQL = "WITH " + CURRENT_SUPPLIERS_SQL + """
SELECT b.bom_line_id, b.nps, b.schedule, d.od_mm,
       CASE upper(regexp_replace(b.schedule, '\\s', '', 'g'))
         WHEN 'SCH40' THEN d.sch40_thk_mm WHEN 'SCH80' THEN d.sch80_thk_mm END AS wall_thickness_mm
FROM bom b LEFT JOIN pipe_dims d ON b.nps = d.nps
"""

CONFORM_PIPE_DIMENSIONS_SQL = """
SELECT nps AS nominal_size, od_mm AS outside_diameter_mm, sch40_thk_mm AS wall_thickness_mm FROM pipe_dims
"""

WELD_QUALIFICATION_GAPS_SQL = "WITH " + CURRENT_SUPPLIERS_SQL + """,
need AS (SELECT material_code, test_temp_c, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity
         FROM bom GROUP BY ALL),
able AS (SELECT cap.material_code, weld_spec.certified AS ok, weld_spec.impact_test_temp_c AS t
         FROM cap JOIN cur USING (supplier_id))
SELECT n.material_code, test_temp_c, lines, quantity, count(a.material_code) AS capable_suppliers,
       count(*) FILTER (ok AND (test_temp_c IS NULL OR t <= test_temp_c)) AS qualified_suppliers
FROM need n LEFT JOIN able a ON a.material_code = n.material_code GROUP BY ALL
"""

BOM_SCOPE_BUILD_SQL = "WITH " + CURRENT_SUPPLIERS_SQL + """,
e AS (""" + ENRICH_BOM_SQL + """), d AS (""" + ATTACH_PIPE_DIMENSIONS_SQL + """),
paid AS (SELECT upper(trim(material_id)) AS material, lower(trim(uom)) AS unit, unit_price
         FROM (SELECT DISTINCT * FROM po_lines) l JOIN (SELECT DISTINCT * FROM po_headers) h USING (po_number)
         WHERE unit_price IS NOT NULL AND currency_code = 'USD' AND po_date <= DATE '2025-05-10'
         QUALIFY row_number() OVER (PARTITION BY material, unit
                                    ORDER BY po_date DESC, po_number DESC, line_number DESC) = 1)
SELECT bom_line_id, b.material_code, b.quantity, CASE WHEN b.nps IS NULL THEN 'pcs' ELSE 'ft' END AS unit, od_mm,
       wall_thickness_mm, part_code, vendors, unit_price AS last_unit_price,
       CAST(b.quantity * unit_price AS DECIMAL(38,2)) AS estimated_cost
FROM bom b JOIN e USING (bom_line_id) JOIN d USING (bom_line_id)
LEFT JOIN paid ON paid.material = upper(trim(b.material_code))
              AND paid.unit = CASE WHEN b.nps IS NULL THEN 'pcs' ELSE 'ft' END
"""

SPEND_BY_SUPPLIER_MATERIAL_SQL = """
WITH lines AS (SELECT DISTINCT * FROM po_lines), headers AS (SELECT DISTINCT * FROM po_headers)
SELECT h.supplier_id, upper(trim(l.material_id)) AS material, count(*) AS lines,
       sum(l.quantity_order) AS quantity, CAST(sum(l.line_total) AS DECIMAL(38,2)) AS spend,
       min(h.po_date) AS first_po_date, max(h.po_date) AS last_po_date
FROM lines l JOIN headers h ON l.po_number = h.po_number
WHERE h.supplier_id IS NOT NULL GROUP BY ALL
"""

TOP_SUPPLIERS_BY_MATERIAL_SPEND_SQL = """
SELECT material, CAST(rank AS INTEGER) AS rank, supplier_id, spend, lines FROM (
  SELECT *, row_number() OVER (PARTITION BY material ORDER BY spend DESC NULLS LAST, lines DESC, supplier_id) AS rank
  FROM (""" + SPEND_BY_SUPPLIER_MATERIAL_SQL + """))
WHERE rank <= 3
"""
