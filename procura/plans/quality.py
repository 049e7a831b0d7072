"""Data quality: validated ingest, reference integrity and table checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.operators.versions import distinct_rows
from procura.schemas import SCHEMAS, columns_of
from procura.session import fresh_dir
from procura.tables import Tables, load, table_path

REQUIRED_LINE_FIELDS = ["po_number", "line_number", "material_id", "quantity_order", "delivery_date",
                        "unit_price"]


def classify_po_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Adds ``reason``: the first rule a line fails, or null for a clean line.

    Rules in order: a required field is null; quantity is not positive; the
    PO has no header; the stated total differs from price times quantity.
    """
    known = headers.select("po_number").distinct().withColumn("_known", F.lit(True))
    missing = None
    for c in REQUIRED_LINE_FIELDS:
        cond = F.col(c).isNull()
        missing = cond if missing is None else (missing | cond)
    total = F.col("unit_price") * F.col("quantity_order")
    reason = (F.when(missing, "missing_field")
              .when(F.col("quantity_order") <= 0, "bad_quantity")
              .when(F.col("_known").isNull(), "unknown_po")
              .when(F.col("line_total").isNotNull() & (F.col("line_total") != total), "total_mismatch"))
    return lines.join(known, "po_number", "left").withColumn("reason", reason).drop("_known")


def po_lines_ingest(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Read PO lines with their declared schema, quarantine bad rows, keep one copy of each good row.

    Both outputs are written whole with overwrite, so a rerun or a resumed
    run after a stop replaces partial output instead of adding to it.
    """
    lines = load(spark, folder, "po_lines")
    headers = load(spark, folder, "po_headers")
    classified = classify_po_lines(lines, headers).persist()
    cols = columns_of("po_lines")
    classified.where(F.col("reason").isNotNull()).select(*cols, "reason") \
        .write.mode("overwrite").parquet(f"{out_dir}/po_lines_quarantine")
    distinct_rows(classified.where(F.col("reason").isNull()).select(*cols)) \
        .write.mode("overwrite").parquet(f"{out_dir}/po_lines_clean")
    classified.unpersist()
    return spark.read.parquet(f"{out_dir}/po_lines_clean")


def po_lines_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    return po_lines_ingest(spark, folder, fresh_dir(spark, "po-lines-ingest"))


def orphan_counts(name: str, refs: DataFrame, ref_col: str, target: DataFrame, target_col: str) -> DataFrame:
    """refs, orphans and distinct orphans of one reference column, compared exactly."""
    values = refs.select(F.col(ref_col).alias("v")).where(F.col("v").isNotNull())
    targets = target.select(F.col(target_col).alias("v")).where(F.col("v").isNotNull()).distinct() \
        .withColumn("_hit", F.lit(True))
    marked = values.join(targets, "v", "left")
    return marked.agg(
        F.count(F.lit(1)).alias("refs"),
        F.count_if(F.col("_hit").isNull()).alias("orphans"),
        F.count_distinct(F.when(F.col("_hit").isNull(), F.col("v"))).alias("distinct_orphans"),
    ).select(F.lit(name).alias("reference"), "refs", "orphans", "distinct_orphans")


def orphan_reference_report(t: Tables) -> DataFrame:
    checks = [
        ("po_lines.po_number", t.po_lines, "po_number", t.po_headers, "po_number"),
        ("shipments.po_number", t.shipments, "po_number", t.po_headers, "po_number"),
        ("inspections.shipment_id", t.inspections, "shipment_id", t.shipments, "shipment_id"),
        ("po_headers.supplier_id", t.po_headers, "supplier_id", t.suppliers, "supplier_id"),
        ("bom_lines.material_code", t.bom_lines, "material_code", t.materials, "material_code"),
        ("po_lines.material_id", t.po_lines, "material_id", t.materials, "material_code"),
        ("item_lines.project_code", t.item_lines, "project_code", t.projects, "project_code"),
    ]
    out = None
    for check in checks:
        row = orphan_counts(*check)
        out = row if out is None else out.unionByName(row)
    return out


def orphan_reference_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_reference_report(Tables(spark, folder))


# Listings beside the procurement data, checked only when asked for.
LOOKUPS = ("unit_weights", "drawing_files")


def table_validation_report(spark: SparkSession, folder: str,
                            required: dict[str, list[str]] | None = None) -> DataFrame:
    """Per table: the required columns it lacks, ok, and its row count when ok."""
    required = required or {name: columns_of(name) for name in SCHEMAS if name not in LOOKUPS}
    rows = []
    for name, cols in required.items():
        try:
            df = spark.read.parquet(table_path(folder, name))
        except Exception:
            rows.append((name, False, list(cols), None))
            continue
        have = set(df.columns)
        missing = [c for c in cols if c not in have]
        count = df.count() if not missing else None
        rows.append((name, not missing, missing, count))
    return spark.createDataFrame(rows, "table_name string, ok boolean, missing array<string>, row_count bigint")


def table_validation_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return table_validation_report(spark, folder)


# Reference SQL (DuckDB) for the quality reports, over the tables as views.
def _orphans_sql(name: str, table: str, col: str, target: str, target_col: str) -> str:
    return f"""
SELECT '{name}' AS reference, count(*) AS refs, count(*) FILTER (WHERE t.v IS NULL) AS orphans,
       count(DISTINCT CASE WHEN t.v IS NULL THEN s.{col} END) AS distinct_orphans
FROM {table} s LEFT JOIN (SELECT DISTINCT {target_col} AS v FROM {target}) t ON s.{col} = t.v
WHERE s.{col} IS NOT NULL"""


ORPHAN_REFERENCE_REPORT_SQL = " UNION ALL ".join([
    _orphans_sql("po_lines.po_number", "po_lines", "po_number", "po_headers", "po_number"),
    _orphans_sql("shipments.po_number", "shipments", "po_number", "po_headers", "po_number"),
    _orphans_sql("inspections.shipment_id", "inspections", "shipment_id", "shipments", "shipment_id"),
    _orphans_sql("po_headers.supplier_id", "po_headers", "supplier_id", "suppliers", "supplier_id"),
    _orphans_sql("bom_lines.material_code", "bom_lines", "material_code", "materials", "material_code"),
    _orphans_sql("po_lines.material_id", "po_lines", "material_id", "materials", "material_code"),
    _orphans_sql("item_lines.project_code", "item_lines", "project_code", "projects", "project_code"),
])

PO_LINES_INGEST_SQL = """
SELECT DISTINCT l.* FROM po_lines l
WHERE l.po_number IS NOT NULL AND l.line_number IS NOT NULL AND l.material_id IS NOT NULL
  AND l.quantity_order IS NOT NULL AND l.delivery_date IS NOT NULL AND l.unit_price IS NOT NULL
  AND l.quantity_order > 0
  AND EXISTS (SELECT 1 FROM po_headers h WHERE h.po_number = l.po_number)
  AND (l.line_total IS NULL OR l.line_total = l.unit_price * l.quantity_order)
"""
