"""Supplier master data: the change feed, its history, filters and entity resolution.

The ``suppliers`` export is a change feed: a supplier appears again with a
later ``updated_at`` when its capacity or terms change.  The current
supplier is its latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.functions.text import collapse_ws
from procura.functions.unicode import fold_name
from procura.operators.components import connected_components, with_cluster_size
from procura.operators.ranking import latest_per_key
from procura.operators.versions import current_suppliers, distinct_rows
from procura.schemas import columns_of
from procura.session import fresh_dir, saved
from procura.sources.snapshots import latest_snapshot, read_snapshot, write_snapshot
from procura.tables import Tables

# Capability tagging by name keyword.
CRYOGENIC_KEYWORD = "cryogenic"
CRYOGENIC_MATERIALS = "304L SS, 9% Ni"
STANDARD_MATERIALS = "304L SS"
STANDARD_CERTIFICATION = "ASME B31.3"


def supplier_keyword_filter(suppliers: DataFrame, keyword: str = "pipe") -> DataFrame:
    """Current suppliers whose name holds ``keyword``, ignoring case (literal, no accent folding)."""
    cur = current_suppliers(suppliers)
    return cur.where(F.lower("company_name").contains(keyword.lower())).select("supplier_id", "company_name")


def supplier_keyword_filter_job(spark: SparkSession, folder: str, keyword: str = "pipe") -> DataFrame:
    return supplier_keyword_filter(Tables(spark, folder).suppliers, keyword)


def tag_capabilities(suppliers: DataFrame) -> DataFrame:
    cur = current_suppliers(suppliers)
    cryo = F.coalesce(F.lower("company_name").contains(CRYOGENIC_KEYWORD), F.lit(False))
    return cur.select("supplier_id", "company_name",
                      F.when(cryo, CRYOGENIC_MATERIALS).otherwise(STANDARD_MATERIALS).alias("materials_supported"),
                      F.lit(STANDARD_CERTIFICATION).alias("certifications"))


def tag_capabilities_job(spark: SparkSession, folder: str) -> DataFrame:
    return tag_capabilities(Tables(spark, folder).suppliers)


# ----------------------------------------------------------- master merge

def merge_latest(master: DataFrame | None, feed: DataFrame) -> DataFrame:
    """Master rows updated only by newer versions; a feed row older than the master never wins.

    Rows equal in supplier_id and updated_at are identical, so which of them
    is kept does not matter.  Merging is idempotent and order-independent.
    """
    cols = columns_of("suppliers")
    rows = feed.select(*cols) if master is None else master.select(*cols).unionByName(feed.select(*cols))
    return latest_per_key(rows, ["supplier_id"], "updated_at")


def upsert_supplier_master(spark: SparkSession, master_path: str, feed: DataFrame) -> DataFrame:
    """Merge ``feed`` into the master table at ``master_path``; returns the new master."""
    last = latest_snapshot(spark, master_path)
    current = None if last is None else read_snapshot(spark, master_path, last)
    merged = merge_latest(current, feed)
    n = 1 if last is None else last + 1
    write_snapshot(merged, master_path, n)
    return read_snapshot(spark, master_path, n)


def supplier_master_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    return upsert_supplier_master(spark, fresh_dir(spark, "supplier-master"), Tables(spark, folder).suppliers)


def supplier_history(versions: DataFrame) -> DataFrame:
    """Versioned history with validity ranges; versions per supplier are few, so the window is small."""
    v = distinct_rows(versions.select("supplier_id", "updated_at", "payment_terms", "capacity_tpy"))
    v = latest_per_key(v, ["supplier_id", "updated_at"], "updated_at")
    w = Window.partitionBy("supplier_id").orderBy("updated_at")
    nxt = F.lead("updated_at").over(w)
    return v.select("supplier_id", F.row_number().over(w).cast("int").alias("version"),
                    F.col("updated_at").alias("valid_from"), nxt.alias("valid_to"),
                    nxt.isNull().alias("is_current"), "payment_terms", "capacity_tpy")


def merge_supplier_history(spark: SparkSession, history_path: str, feed: DataFrame) -> DataFrame:
    """Add the feed's versions to the history at ``history_path`` and close superseded ones."""
    last = latest_snapshot(spark, history_path)
    rows = feed.select("supplier_id", "updated_at", "payment_terms", "capacity_tpy")
    if last is not None:
        old = read_snapshot(spark, history_path, last).select(
            "supplier_id", F.col("valid_from").alias("updated_at"), "payment_terms", "capacity_tpy")
        rows = old.unionByName(rows)
    n = 1 if last is None else last + 1
    write_snapshot(supplier_history(rows), history_path, n)
    return read_snapshot(spark, history_path, n)


def supplier_history_scd_job(spark: SparkSession, folder: str) -> DataFrame:
    return merge_supplier_history(spark, fresh_dir(spark, "supplier-history"), Tables(spark, folder).suppliers)


# ------------------------------------------------------ entity resolution

def supplier_name_resolution(suppliers: DataFrame) -> DataFrame:
    """Clusters of current suppliers sharing a folded name or a company number, transitively."""
    cur = current_suppliers(suppliers).select("supplier_id", "company_name", "company_number")
    edges = (cur.select(F.col("supplier_id").alias("node"),
                        F.concat(F.lit("n:"), fold_name("company_name")).alias("key"))
             .unionByName(cur.select(F.col("supplier_id").alias("node"),
                                     F.concat(F.lit("c:"), F.col("company_number")).alias("key"))))
    comps = connected_components(cur.select(F.col("supplier_id").alias("node")), edges)
    return with_cluster_size(comps).select(F.col("node").alias("supplier_id"),
                                           F.col("component").alias("cluster_id"), "cluster_size")


def supplier_name_resolution_job(spark: SparkSession, folder: str) -> DataFrame:
    return supplier_name_resolution(Tables(spark, folder).suppliers)


def vendor_profile_resolution(vendors: DataFrame) -> DataFrame:
    """Clusters of vendor rows sharing a normalised name or contact e-mail, transitively."""
    v = vendors.select("vendor_seq", "vendor_name", "contact_email")
    edges = (v.select(F.col("vendor_seq").alias("node"),
                      F.concat(F.lit("n:"), F.lower(collapse_ws("vendor_name"))).alias("key"))
             .unionByName(v.select(F.col("vendor_seq").alias("node"),
                                   F.concat(F.lit("e:"), F.lower(F.trim("contact_email"))).alias("key"))))
    comps = connected_components(v.select(F.col("vendor_seq").alias("node")), edges)
    return with_cluster_size(comps).select(F.col("node").alias("vendor_seq"),
                                           F.col("component").alias("cluster_id"), "cluster_size")


def vendor_profile_resolution_job(spark: SparkSession, folder: str) -> DataFrame:
    return vendor_profile_resolution(Tables(spark, folder).vendor_profiles)


# ------------------------------------------------------ company directory

# Last words of a company name that do not tell companies apart.
COMPANY_SUFFIXES = ["llc", "inc", "co", "ltd", "sa", "gmbh", "group", "holdings", "industries", "sons", "&"]


def company_key(name: str) -> F.Column:
    """A company's name without accents, case, '.', ',' and trailing legal or general words."""
    plain = F.trim(F.regexp_replace(F.regexp_replace(fold_name(name), "[.,]", ""), " +", " "))
    return F.regexp_replace(plain, f"( ({'|'.join(COMPANY_SUFFIXES)}))+$", "")


def company_directory(suppliers: DataFrame, vendors: DataFrame, sheets: DataFrame, materials: DataFrame) -> DataFrame:
    """Every company named in the four tables, and how often each table names it.

    Names are counted per table before they are normalised, so each distinct spelling is
    normalised once.
    """
    def named(df: DataFrame, column: str, count: str) -> DataFrame:
        return df.groupBy(F.col(column).alias("name")).agg(F.count(F.lit(1)).alias(count))

    approved = materials.select("material_id", F.explode(F.split("vendor_list", ";")).alias("name")).distinct()
    names = named(current_suppliers(suppliers), "company_name", "suppliers")
    for part in (named(vendors, "vendor_name", "vendor_profiles"), named(sheets, "supplier", "bom_rows"), approved):
        names = names.unionByName(part, allowMissingColumns=True)
    counts = ["suppliers", "vendor_profiles", "bom_rows", "approved_materials"]
    found = (names.where(F.col("name").isNotNull()).withColumn("company_key", company_key("name"))
             .where("company_key != ''").groupBy("company_key")
             .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts[:3]],
                  F.count_distinct("material_id").alias(counts[3])))
    return found.withColumn("sources", sum(((F.col(c) > 0).cast("int") for c in counts), F.lit(0)))


def company_directory_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return saved(company_directory(t.suppliers, t.vendor_profiles, t.bom_sheets, t.materials), "company-directory")


# Reference SQL (DuckDB) for the supplier queries, over the tables as views.
CURRENT_SUPPLIER_ROWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY updated_at DESC) AS rn FROM suppliers)
WHERE rn = 1
"""

SUPPLIER_KEYWORD_FILTER_SQL = """
SELECT supplier_id, company_name FROM (""" + CURRENT_SUPPLIER_ROWS_SQL + """)
WHERE contains(lower(company_name), 'pipe')
"""

TAG_CAPABILITIES_SQL = """
SELECT supplier_id, company_name,
       CASE WHEN contains(lower(company_name), 'cryogenic') THEN '304L SS, 9% Ni' ELSE '304L SS' END
         AS materials_supported,
       'ASME B31.3' AS certifications
FROM (""" + CURRENT_SUPPLIER_ROWS_SQL + """)
"""

SUPPLIER_MASTER_UPSERT_SQL = CURRENT_SUPPLIER_ROWS_SQL

SUPPLIER_HISTORY_SCD_SQL = """
WITH v AS (SELECT DISTINCT supplier_id, updated_at, payment_terms, capacity_tpy FROM suppliers)
SELECT supplier_id, CAST(row_number() OVER w AS INTEGER) AS version, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current, payment_terms, capacity_tpy
FROM v WINDOW w AS (PARTITION BY supplier_id ORDER BY updated_at)
"""
