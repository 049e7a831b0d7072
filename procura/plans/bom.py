"""Bills of materials: stacking sheets, drawings, and linking new rows to past rows.

``bom_sheets`` holds rows of BOM spreadsheets stacked with their file:
``new/...`` files are BOMs to buy for, ``historical/...`` files past BOMs
with the supplier that delivered each row.

* ``bom_sheet_stack``: the rows of one folder, optionally by file-name prefix.
* ``drawing_manifest`` / ``link_drawings``: drawing file names and labels per
  new row, and each row's first drawing whose name contains its item ID.
* ``match_bom_sequence`` / ``match_bom_tokens``: the best past row for each new
  row under two string measures (see ``procura.operators.fuzzy_match``).
* ``bom_recommendation``: suggested supplier, spec, score and drawing per new row.
* ``bom_item_id_collisions``: item IDs used by more than one row.
* ``similar_bom_descriptions``: new/past description pairs with high
  character-trigram Jaccard similarity, by prefix-filtered self-join.
* ``bom_category_classifier``: material category learnt from past rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.functions.similarity import lcs_ratio, sequence_ratio
from procura.functions.text import file_name, file_stem, sorted_words
from procura.operators.containment import containment_pairs
from procura.operators.fuzzy_match import best_matches
from procura.session import fresh_dir
from procura.tables import Tables

NEW_FOLDER = "new"
PAST_FOLDER = "historical"
DRAWING_FOLDER = "drawings/"


def new_rows(sheets: DataFrame) -> DataFrame:
    return sheets.where(F.col("source_file").startswith(NEW_FOLDER + "/"))


def past_rows(sheets: DataFrame) -> DataFrame:
    return sheets.where(F.col("source_file").startswith(PAST_FOLDER + "/"))


def bom_sheet_stack(sheets: DataFrame, folder: str, prefix: str = "") -> DataFrame:
    """Rows of ``folder`` whose file name starts with ``prefix``, tagged with their BOM name.

    The BOM name keeps its extension for new BOMs and drops it for past ones.
    """
    rows = sheets.where(F.col("source_file").startswith(f"{folder}/{prefix}"))
    bom = file_stem("source_file") if folder == PAST_FOLDER else file_name("source_file")
    return rows.select("source_file", "row_no", bom.alias("source_bom"), "item_id", "description", "quantity",
                       "unit_of_measure", "specification", "material_category", "drawing_reference",
                       "required_delivery_date", "supplier")


def bom_sheet_stack_job(spark: SparkSession, folder: str, which: str = NEW_FOLDER, prefix: str = "") -> DataFrame:
    return bom_sheet_stack(Tables(spark, folder).bom_sheets, which, prefix)


def _na(c) -> F.Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("N/A"))


def drawing_manifest(sheets: DataFrame) -> DataFrame:
    """The drawing file name and four labels of each new row; nothing is drawn."""
    rows = new_rows(sheets)
    return rows.select(
        "source_file", "row_no",
        F.concat(file_stem("source_file"), F.lit("_"), _na("item_id"), F.lit(".dxf")).alias("file_name"),
        _na("item_id").alias("label_id"), _na("description").alias("label_description"),
        F.concat(F.lit("Spec: "), _na("specification")).alias("label_spec"),
        F.concat(F.lit("Qty: "), _na("quantity")).alias("label_qty"))


def drawing_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    return drawing_manifest(Tables(spark, folder).bom_sheets)


def link_drawings(sheets: DataFrame, drawing_files: DataFrame | None = None) -> DataFrame:
    """Each new row's first drawing file, by code point, whose name contains its item ID.

    ``drawing_files`` lists file names (column ``file_name``); by default the
    distinct names of the drawing manifest stand for the drawing folder.
    """
    rows = new_rows(sheets).select("source_file", "row_no", "item_id")
    files = (drawing_files if drawing_files is not None else drawing_manifest(sheets)).select("file_name")
    pairs = containment_pairs(rows, "item_id", files, "file_name")
    first = pairs.groupBy("item_id").agg(F.min("file_name").alias("first_file"))
    return rows.join(first, "item_id", "left").select(
        "source_file", "row_no", "item_id",
        F.when(F.col("first_file").isNotNull(), F.concat(F.lit(DRAWING_FOLDER), F.col("first_file")))
        .alias("dxf_file_path"))


def link_drawings_job(spark: SparkSession, folder: str) -> DataFrame:
    return link_drawings(Tables(spark, folder).bom_sheets)


def drawing_folder_audit(sheets: DataFrame, drawing_files: DataFrame) -> DataFrame:
    """Drawings that the new BOMs expect against those in the folder: present, missing or stray.

    ``drawing_files`` lists the folder as ``procura.sources.drawings.list_drawings`` does;
    empty files and files of other types are no drawings.
    """
    expected = drawing_manifest(sheets).groupBy("file_name").agg(F.count(F.lit(1)).alias("bom_rows"))
    found = (drawing_files.where(F.col("path").endswith(".dxf") & (F.col("size_bytes") > 0))
             .groupBy(file_name("path").alias("file_name"))
             .agg(F.count(F.lit(1)).alias("files"), F.max("modified_at").alias("last_modified")))
    status = F.when(F.col("files").isNull(), "missing").when(F.col("bom_rows").isNull(), "stray").otherwise("present")
    return expected.join(found, "file_name", "full").select(
        "file_name", F.coalesce("bom_rows", F.lit(0)).alias("bom_rows"), F.coalesce("files", F.lit(0)).alias("files"),
        "last_modified", status.alias("status"))


def drawing_folder_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return drawing_folder_audit(t.bom_sheets, t.drawing_files)


# --------------------------------------------------------------- matching

METHODS = {
    # description form, spec form, kernel
    "sequence": (lambda c: F.lower(F.col(c)), lambda c: F.lower(F.col(c)), sequence_ratio),
    "token": (lambda c: sorted_words(F.col(c)), lambda c: F.col(c), lcs_ratio),
}


def match_bom(sheets: DataFrame, method: str) -> DataFrame:
    """Best past row for each new row; null match columns when the best score is 0."""
    desc_form, spec_form, kernel = METHODS[method]
    new = new_rows(sheets).select(
        "source_file", "row_no", "item_id", desc_form("description").alias("x"),
        spec_form("specification").alias("s"), F.col("material_category").alias("c"),
        F.col("unit_of_measure").alias("u"))
    past = past_rows(sheets).select(
        desc_form("description").alias("y"), spec_form("specification").alias("t"),
        F.col("material_category").alias("c"), F.col("unit_of_measure").alias("u"),
        F.struct("source_file", "row_no", "item_id", "supplier", "specification").alias("key"))
    best = best_matches(new, past, kernel)
    out = new.withColumn("nk", F.struct("x", "s", "c", "u")).join(best, "nk", "left")
    return out.select(
        "source_file", "row_no", "item_id",
        F.col("key.source_file").alias("matched_file"), F.col("key.row_no").alias("matched_row_no"),
        F.col("key.item_id").alias("matched_item_id"), F.col("key.supplier").alias("suggested_supplier"),
        F.col("key.specification").alias("suggested_spec"),
        (F.rint(F.coalesce(F.col("score"), F.lit(0.0)) * 100.0) / 100.0).alias("match_score"))


def match_bom_sequence(sheets: DataFrame) -> DataFrame:
    return match_bom(sheets, "sequence")


def match_bom_tokens(sheets: DataFrame) -> DataFrame:
    return match_bom(sheets, "token")


def match_bom_sequence_job(spark: SparkSession, folder: str) -> DataFrame:
    return match_bom_sequence(Tables(spark, folder).bom_sheets)


def match_bom_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    return match_bom_tokens(Tables(spark, folder).bom_sheets)


def bom_recommendation(sheets: DataFrame, method: str) -> DataFrame:
    """Suggested supplier, spec, score, matched row and drawing for every new row."""
    rows = new_rows(sheets).select("source_file", "row_no", "item_id", "description")
    matches = match_bom(sheets, method).drop("item_id")
    drawings = link_drawings(sheets).select("source_file", "row_no", "dxf_file_path")
    return (rows.join(matches, ["source_file", "row_no"], "left")
            .join(drawings, ["source_file", "row_no"], "left")
            .select(file_name("source_file").alias("source_new_bom"), "row_no", "item_id", "description",
                    "suggested_supplier", "suggested_spec",
                    F.coalesce(F.col("match_score"), F.lit(0.0)).alias("match_score"), "matched_item_id",
                    file_stem("matched_file").alias("source_historical_bom"), "dxf_file_path"))


def bom_recommendation_run(spark: SparkSession, sheets: DataFrame, method: str, out_dir: str) -> DataFrame:
    """Stack new and past sheets, recommend, and write the recommendation table."""
    stacked = (bom_sheet_stack(sheets, NEW_FOLDER).drop("source_bom")
               .unionByName(bom_sheet_stack(sheets, PAST_FOLDER).drop("source_bom")))
    bom_recommendation(stacked, method).write.mode("overwrite").parquet(f"{out_dir}/bom_recommendations")
    return spark.read.parquet(f"{out_dir}/bom_recommendations")


def bom_recommendation_sequence_job(spark: SparkSession, folder: str) -> DataFrame:
    return bom_recommendation_run(spark, Tables(spark, folder).bom_sheets, "sequence",
                                  fresh_dir(spark, "bom-sequence"))


def bom_recommendation_token_job(spark: SparkSession, folder: str) -> DataFrame:
    return bom_recommendation_run(spark, Tables(spark, folder).bom_sheets, "token",
                                  fresh_dir(spark, "bom-token"))


def bom_item_id_collisions(sheets: DataFrame) -> DataFrame:
    return (sheets.groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("source_file").alias("file_count"),
                 F.count_if(F.col("source_file").startswith(NEW_FOLDER + "/")).alias("new_rows"),
                 F.min("source_file").alias("first_file"))
            .where(F.col("row_count") > 1))


def bom_item_id_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    return bom_item_id_collisions(Tables(spark, folder).bom_sheets)


# ------------------------------------------------- similar descriptions

def trigrams(c: F.Column) -> F.Column:
    """Distinct character 3-grams; a text shorter than 3 characters is one gram."""
    n = F.length(c)
    grams = F.transform(F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1))), lambda i: F.substring(c, i, 3))
    return F.when(n < 3, F.array(c)).otherwise(F.array_distinct(grams))


def similar_bom_descriptions(sheets: DataFrame, threshold: float = 0.5) -> DataFrame:
    """All new/past description pairs with trigram Jaccard >= ``threshold``, exactly.

    Prefix filtering: with grams ordered rarest first, two sets with Jaccard
    >= t share a gram among the first ``|X| - ceil(t |X|) + 1`` grams of each.
    Candidate pairs come from that equi-join and are verified exactly.
    """
    def descs(rows: DataFrame) -> DataFrame:
        return (rows.select(F.lower(F.trim(F.col("description"))).alias("d"))
                .where(F.col("d").isNotNull()).distinct().withColumn("g", trigrams(F.col("d"))))

    new = descs(new_rows(sheets))
    past = descs(past_rows(sheets))
    freq = (new.select(F.explode("g").alias("gram")).unionByName(past.select(F.explode("g").alias("gram")))
            .groupBy("gram").agg(F.count(F.lit(1)).alias("n")))

    def prefix(df: DataFrame) -> DataFrame:
        size = F.size("g")
        keep = size - F.ceil(F.lit(threshold) * size - F.lit(1e-9)) + 1
        exploded = df.select("d", "g", F.explode("g").alias("gram"), keep.alias("keep")).join(freq, "gram")
        from pyspark.sql import Window
        w = Window.partitionBy("d").orderBy("n", "gram")
        return exploded.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= F.col("keep")) \
            .select("d", "g", "gram")

    pn = prefix(new).select(F.col("d").alias("new_description"), F.col("g").alias("gn"), "gram")
    pp = prefix(past).select(F.col("d").alias("past_description"), F.col("g").alias("gp"), "gram")
    cand = pn.join(pp, "gram").select("new_description", "gn", "past_description", "gp") \
        .dropDuplicates(["new_description", "past_description"])
    inter = F.size(F.array_intersect("gn", "gp"))
    union = F.size(F.array_union("gn", "gp"))
    return (cand.withColumn("jaccard", inter / union)
            .where(F.col("jaccard") >= threshold)
            .select("new_description", "past_description", "jaccard"))


def similar_bom_descriptions_job(spark: SparkSession, folder: str) -> DataFrame:
    return similar_bom_descriptions(Tables(spark, folder).bom_sheets)


# Reference SQL (DuckDB) for the BOM queries, over the tables as views.
BOM_SHEET_STACK_SQL = """
SELECT source_file, row_no, regexp_extract(source_file, '([^/]*)$', 1) AS source_bom, item_id, description, quantity,
       unit_of_measure, specification, material_category, drawing_reference, required_delivery_date, supplier
FROM bom_sheets WHERE starts_with(source_file, 'new/')
"""

DRAWING_MANIFEST_SQL = """
SELECT source_file, row_no,
       regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\\.[^.]*$', '') || '_' || coalesce(item_id, 'N/A')
         || '.dxf' AS file_name,
       coalesce(item_id, 'N/A') AS label_id, coalesce(description, 'N/A') AS label_description,
       'Spec: ' || coalesce(specification, 'N/A') AS label_spec,
       'Qty: ' || coalesce(CAST(quantity AS VARCHAR), 'N/A') AS label_qty
FROM bom_sheets WHERE starts_with(source_file, 'new/')
"""

DRAWING_FOLDER_AUDIT_SQL = """
WITH e AS (SELECT file_name, count(*) AS b FROM (""" + DRAWING_MANIFEST_SQL + """) GROUP BY ALL),
f AS (SELECT string_split(path, '/')[-1] AS file_name, count(*) AS n, max(modified_at) AS last_modified
      FROM drawing_files WHERE suffix(path, '.dxf') AND size_bytes > 0 GROUP BY ALL)
SELECT file_name, coalesce(b, 0) AS bom_rows, coalesce(n, 0) AS files, last_modified,
       CASE WHEN n IS NULL THEN 'missing' WHEN b IS NULL THEN 'stray' ELSE 'present' END AS status
FROM e FULL JOIN f USING (file_name)
"""

LINK_DRAWINGS_SQL = """
WITH m AS (""" + DRAWING_MANIFEST_SQL + """),
files AS (SELECT DISTINCT file_name FROM m),
rows AS (SELECT source_file, row_no, item_id FROM bom_sheets WHERE starts_with(source_file, 'new/'))
SELECT r.source_file, r.row_no, r.item_id,
       (SELECT 'drawings/' || min(f.file_name) FROM files f WHERE contains(f.file_name, r.item_id)) AS dxf_file_path
FROM rows r
"""

BOM_ITEM_ID_COLLISIONS_SQL = """
SELECT item_id, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
       count(*) FILTER (WHERE starts_with(source_file, 'new/')) AS new_rows, min(source_file) AS first_file
FROM bom_sheets GROUP BY item_id HAVING count(*) > 1
"""
