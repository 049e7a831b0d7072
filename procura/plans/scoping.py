"""Scoping: which vendor should supply each current item, and to which specification.

``item_lines`` holds two lists: ``current`` items to source now and
``history`` rows of past purchases.  Vendors come from ``vendor_profiles``.

* ``match_vendors``: best vendor per item by TF-IDF cosine similarity of the
  item text (name and specification) and the vendor text (expertise and
  certifications), with placeholders below a threshold.
* ``match_history`` / ``recommend_specs``: history rows whose name contains
  the item name, ignoring case, and the most frequent past specification.
* ``assemble_scope``: one scope row per item combining both.
* ``estimate_cost``, ``assess_risk``, ``workflow_summary``: derived reports.
* ``scope_generation``: the whole job, writing every stage as a table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from procura.functions.rounding import round_half_even
from procura.functions.text import has_visible_char
from procura.operators.containment import anchored_pairs, containment_pairs, in_order
from procura.operators.ranking import best_per_key
from procura.operators.tfidf import text_weights
from procura.session import fresh_dir, saved
from procura.tables import Tables

NO_MATCH_VENDOR = "No optimal match found"
TBD = "TBD"
MANUAL_REVIEW = "Manual review required"
WORKFLOW_THRESHOLD = 0.1
# Tasks that share the vendors of one term.
TERM_SHARES = 16

ITEM_REQUIRED = ["item_name", "specification"]
VENDOR_REQUIRED = ["vendor_name", "region", "contact_name", "contact_email", "certifications",
                   "expertise", "avg_lead_time_days"]


def current_items(item_lines: DataFrame) -> DataFrame:
    return item_lines.where(F.col("list_kind") == "current")


def history_items(item_lines: DataFrame) -> DataFrame:
    return item_lines.where(F.col("list_kind") == "history")


# ---------------------------------------------------------------- TF-IDF

def _item_text() -> F.Column:
    return F.lower(F.concat_ws(" ", F.col("item_name"), F.col("specification")))


def _vendor_text() -> F.Column:
    return F.lower(F.concat_ws(" ", F.col("expertise"), F.col("certifications")))


def _corpus(items: DataFrame, vendors: DataFrame) -> tuple[DataFrame, int]:
    docs = (items.select(_item_text().alias("text"))
            .unionByName(vendors.select(_vendor_text().alias("text"))))
    n_docs = items.count() + vendors.count()
    return docs.groupBy("text").agg(F.count(F.lit(1)).alias("m")), n_docs


def tfidf_weights(items: DataFrame, vendors: DataFrame, stop_words: Iterable[str] = ()) -> DataFrame:
    """Unit-length weights of every current item and vendor document, fitted on both."""
    texts, n_docs = _corpus(items, vendors)
    weights = text_weights(texts, n_docs, stop_words)
    docs = (items.select(F.lit("item").alias("side"), F.col("line_id").alias("doc_id"),
                         _item_text().alias("text"))
            .unionByName(vendors.select(F.lit("vendor").alias("side"), F.col("vendor_seq").alias("doc_id"),
                                        _vendor_text().alias("text"))))
    return docs.join(weights, "text").select("side", "doc_id", "term", "weight")


def tfidf_weights_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return tfidf_weights(current_items(t.item_lines), t.vendor_profiles)


# ---------------------------------------------------------- vendor match

def best_vendor_per_text(items: DataFrame, vendors: DataFrame,
                         stop_words: Iterable[str] = ()) -> DataFrame:
    """``item_text, vendor_seq, score``: the best vendor for each distinct item text.

    A shared term adds at most the item's weight times the highest weight any vendor has for it.  The
    largest of these products is a score that some vendor reaches.  Starting with the terms that most
    vendors have, those that cannot reach it even together bring no vendor into question; they only
    complete the scores of vendors that share a rarer term.  Vendors with the same text score alike and
    the lowest vendor_seq among them stands for all.  Items sharing no term are absent.
    """
    texts, n_docs = _corpus(items, vendors)
    # Several steps below read the weights, so they are worked out once.
    weights = saved(text_weights(texts, n_docs, stop_words), "term-weights")
    item_texts = items.select(_item_text().alias("text")).distinct()
    vendor_texts = vendors.groupBy(_vendor_text().alias("text")).agg(F.min("vendor_seq").alias("vendor_seq"))
    of_items = weights.join(item_texts, "text")
    # Terms that no item has add nothing to a score.
    vw = (weights.join(of_items.select("term").distinct(), "term").join(vendor_texts, "text")
          .select("vendor_seq", "term", F.col("weight").alias("wv")))
    of_vendor = saved(vw.groupBy("vendor_seq").agg(F.map_from_entries(F.collect_list(F.struct("term", "wv"))).alias("weights")),
                      "vendor-weights")
    has = of_vendor.select("vendor_seq", "weights", F.explode("weights").alias("term", "wv"))
    ceilings = has.groupBy("term").agg(F.max("wv").alias("top"), F.count(F.lit(1)).alias("vendors"))
    iw = (of_items.join(ceilings, "term")
          .select(F.col("text").alias("item_text"), "term", F.col("weight").alias("wi"), "vendors", (F.col("weight") * F.col("top")).alias("most")))
    own = Window.partitionBy("item_text")
    common_first = own.orderBy(F.col("vendors").desc(), "term").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    telling = F.when(F.col("reached") >= F.col("best") - 1e-8, F.col("term"))
    of_item = (iw.withColumn("reached", F.sum("most").over(common_first)).withColumn("best", F.max("most").over(own))
               .groupBy("item_text").agg(F.array_sort(F.collect_list(F.struct("term", "wi"))).alias("terms"),
                                         F.collect_list(telling).alias("telling")))
    # Items meet vendors at their telling terms and are scored there, so no pair is ever sent.  The vendors
    # of a term are dealt to several tasks, each with all items of the term.
    share = F.pmod(F.hash("vendor_seq"), F.lit(TERM_SHARES)).alias("share")
    pairs = (has.select("vendor_seq", "weights", "term", share)
             .join(of_item.withColumn("term", F.explode("telling"))
                   .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(TERM_SHARES - 1)))), ["term", "share"])
             # A pair with several such terms is scored at the first.
             .where(F.col("term") == F.get(F.filter("telling", lambda t: F.map_contains_key("weights", t)), F.lit(0))))
    score = F.aggregate("terms", F.lit(0.0), lambda s, t: s + t["wi"] * F.coalesce(F.try_element_at("weights", t["term"]), F.lit(0.0)))
    # One number that orders by the score at nine places, then by the lower vendor_seq: tasks keep one row per item.
    nine = F.round(F.round("score", 9) * 1e9).cast("decimal(10,0)")
    order = nine * F.lit("1" + "0" * 20).cast("decimal(21,0)") - F.col("vendor_seq").cast("decimal(19,0)")
    return (pairs.select("item_text", "vendor_seq", score.alias("score")).withColumn("order", order)
            .groupBy("item_text").agg(F.max_by("vendor_seq", "order").alias("vendor_seq"), F.max_by("score", "order").alias("score")))


def match_vendors(items: DataFrame, vendors: DataFrame, threshold: float = 0.5,
                  stop_words: Iterable[str] = ()) -> DataFrame:
    """One row per item line with its best vendor, or placeholders below ``threshold``."""
    best = best_vendor_per_text(items, vendors, stop_words)
    if threshold <= 0:
        # With a zero threshold an item sharing no term still takes the first vendor.
        first = vendors.agg(F.min("vendor_seq")).first()[0]
        fallback = F.lit(first).cast("long")
    else:
        fallback = F.lit(None).cast("long")
    scored = (items.withColumn("item_text", _item_text())
              .join(best, "item_text", "left")
              .withColumn("score", F.coalesce(F.col("score"), F.lit(0.0)))
              .withColumn("vendor_seq", F.coalesce(F.col("vendor_seq"), fallback)))
    v = vendors.select("vendor_seq", "vendor_name", F.col("region").alias("v_region"),
                       "contact_name", "contact_email", "avg_lead_time_days", "expertise",
                       F.col("certifications").alias("v_certs"))
    joined = scored.join(v, "vendor_seq", "left")
    ok = (F.round(F.col("score"), 9) >= F.lit(threshold)) & F.col("vendor_seq").isNotNull()

    def pick(value: str, placeholder):
        return F.when(ok, F.col(value)).otherwise(F.lit(placeholder))

    return joined.select(
        "line_id", "item_name",
        F.col("specification").alias("item_specification"),
        pick("vendor_name", NO_MATCH_VENDOR).alias("recommended_vendor"),
        pick("v_region", TBD).alias("vendor_region"),
        pick("contact_name", TBD).alias("vendor_contact"),
        pick("contact_email", TBD).alias("vendor_email"),
        pick("avg_lead_time_days", 0).cast("int").alias("vendor_lead_time"),
        round_half_even(F.col("score"), 3).alias("similarity_score"),
        pick("expertise", MANUAL_REVIEW).alias("vendor_expertise"),
        pick("v_certs", MANUAL_REVIEW).alias("vendor_certifications"),
    )


def match_vendors_job(spark: SparkSession, folder: str, threshold: float = 0.5,
                      stop_words: Iterable[str] = ()) -> DataFrame:
    """``stop_words`` do not count as shared terms; ``StopWordsRemover.loadDefaultStopWords("english")`` lists some."""
    t = Tables(spark, folder)
    return match_vendors(current_items(t.item_lines), t.vendor_profiles, threshold, stop_words)


# --------------------------------------------------------- history match

def _name_pairs(items: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct (lower item name, lower history name) where the second contains the first."""
    return containment_pairs(items.select(F.lower("item_name").alias("lc")), "lc",
                             history.select(F.lower("item_name").alias("lh")), "lh")


def match_history(items: DataFrame, history: DataFrame) -> DataFrame:
    """Each distinct item name with every history row whose name contains it, ignoring case."""
    names = items.where(F.col("item_name").isNotNull()).select("item_name").distinct() \
        .withColumn("lc", F.lower("item_name"))
    pairs = _name_pairs(items, history)
    hist = history.where(F.col("item_name").isNotNull()).select(
        F.col("line_id").alias("history_line_id"), F.col("item_name").alias("history_item_name"),
        F.col("specification").alias("history_specification"),
        F.lower("item_name").alias("lh"))
    linked = pairs.join(hist, "lh").drop("lh")
    return names.join(linked, "lc", "left").select(
        "item_name", "history_line_id", "history_item_name", "history_specification")


def match_history_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return match_history(current_items(t.item_lines), history_items(t.item_lines))


def history_pattern_search(items: DataFrame, history: DataFrame) -> DataFrame:
    """Past items whose name has the words of a current item name in order, with anything between them.

    One row per distinct pattern and matching history row; a pattern without a match has one row with
    null history columns.  Case and white space do not matter, and words may be parts of longer ones.
    """
    words = F.filter(F.split(F.lower("item_name"), r"(?U)\s+"), lambda w: w != "")
    patterns = items.select(words.alias("parts")).where(F.size("parts") > 0).distinct()
    hist = history.where(F.col("item_name").isNotNull()).select(
        F.lower("item_name").alias("name"), F.col("line_id").alias("history_line_id"),
        F.col("item_name").alias("history_item_name"), F.col("specification").alias("history_specification"))
    found = anchored_pairs(patterns, "parts", hist.select("name").distinct(), "name", in_order).join(hist, "name").drop("name")
    return patterns.join(found, "parts", "left").select(
        F.array_join("parts", " ").alias("words"), "history_line_id", "history_item_name", "history_specification")


def history_pattern_search_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return history_pattern_search(current_items(t.item_lines), history_items(t.item_lines))


def recommend_specs(items: DataFrame, history: DataFrame) -> DataFrame:
    """Most frequent past specification per item line, its share and the match count.

    History is first counted per (lower name, specification), so the
    containment join and the per-name totals work on small pre-aggregates.
    """
    pairs = _name_pairs(items, history)
    hist_counts = (history.where(F.col("item_name").isNotNull())
                   .groupBy(F.lower("item_name").alias("lh"), "specification")
                   .agg(F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first_line")))
    per_spec = (pairs.join(hist_counts, "lh")
                .groupBy("lc", "specification")
                .agg(F.sum("n").alias("n"), F.min("first_line").alias("first_line")))
    totals = per_spec.groupBy("lc").agg(F.sum("n").alias("historical_matches"))
    best = best_per_key(per_spec.where(F.col("specification").isNotNull()), ["lc"],
                        [F.col("n").desc(), F.col("first_line").asc()]).select(
        "lc", F.col("specification").alias("best_spec"), F.col("n").alias("best_n"))
    out = (items.withColumn("lc", F.lower("item_name"))
           .join(totals, "lc", "left").join(best, "lc", "left"))
    matches = F.coalesce(F.col("historical_matches"), F.lit(0)).cast("long")
    return out.select(
        "line_id", "item_name",
        F.col("specification").alias("current_specification"),
        F.when(F.col("best_spec").isNotNull(), F.col("best_spec"))
        .otherwise(F.col("specification")).alias("recommended_specification"),
        F.when(F.col("best_spec").isNotNull(),
               round_half_even(F.col("best_n") / F.col("historical_matches"), 3))
        .when(matches > 0, F.lit(0.5)).otherwise(F.lit(0.3)).alias("confidence_score"),
        matches.alias("historical_matches"),
    )


def recommend_specs_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return recommend_specs(current_items(t.item_lines), history_items(t.item_lines))


# ------------------------------------------------------------ the scope

def assemble_scope(mappings: DataFrame, specs: DataFrame) -> DataFrame:
    """One scope row per item line; same-named lines share the first line's specification."""
    first_spec = (specs.where(F.col("item_name").isNotNull())
                  .groupBy("item_name")
                  .agg(F.min_by("recommended_specification", "line_id").alias("shared_spec")))
    s = specs.select("line_id", "item_name", "current_specification").join(first_spec, "item_name", "left")
    m = mappings.select("line_id", "recommended_vendor", "vendor_region", "vendor_contact", "vendor_email",
                        F.col("vendor_lead_time").alias("lead_time_days"), "vendor_certifications",
                        "similarity_score")
    return s.join(m, "line_id").select(
        "line_id", "item_name",
        F.coalesce(F.col("shared_spec"), F.col("current_specification")).alias("final_specification"),
        "recommended_vendor", "vendor_region", "vendor_contact", "vendor_email", "lead_time_days",
        "vendor_certifications", "similarity_score")


def scope_for(item_lines: DataFrame, vendors: DataFrame,
              threshold: float = WORKFLOW_THRESHOLD) -> DataFrame:
    items = current_items(item_lines)
    return assemble_scope(match_vendors(items, vendors, threshold),
                          recommend_specs(items, history_items(item_lines)))


def assemble_scope_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return scope_for(t.item_lines, t.vendor_profiles)


def _vendor_scope(spark: SparkSession, folder: str) -> DataFrame:
    """The vendor columns of the scope, without its specifications."""
    t = Tables(spark, folder)
    return (match_vendors(current_items(t.item_lines), t.vendor_profiles, WORKFLOW_THRESHOLD)
            .withColumnRenamed("vendor_lead_time", "lead_time_days"))


# Region keys tried in this order; the first one found in the lower-cased
# region sets the cost multiplier, otherwise 1.0.
REGION_MULTIPLIERS = [("usa", "1.2"), ("europe", "1.1"), ("asia", "0.9"), ("middle east", "1.0")]


def estimate_cost(scope: DataFrame, base: float = 1000.0,
                  multipliers: list[tuple[str, str]] = REGION_MULTIPLIERS) -> DataFrame:
    region = F.lower(F.col("vendor_region"))
    mult = F.lit(1).cast("decimal(10,4)")
    for key, value in reversed(multipliers):
        mult = F.when(region.contains(key), F.lit(value).cast("decimal(10,4)")).otherwise(mult)
    cost = (F.lit(str(base)).cast("decimal(18,2)") * mult).cast("decimal(18,2)")
    return scope.select("line_id", "vendor_region", cost.alias("estimated_cost_usd"))


def estimate_cost_job(spark: SparkSession, folder: str, base: float = 1000.0) -> DataFrame:
    return estimate_cost(_vendor_scope(spark, folder), base)


def assess_risk(scope: DataFrame) -> DataFrame:
    lead = F.col("lead_time_days")
    score = F.col("similarity_score")
    time_risk = F.when(lead > 60, "High").when(lead > 30, "Medium").otherwise("Low")
    vendor_risk = F.when(score > 0.7, "Low").when(score > 0.4, "Medium").otherwise("High")
    level = {"Low": 0, "Medium": 1, "High": 2}

    def rank(c):
        return F.when(c == "High", level["High"]).when(c == "Medium", level["Medium"]).otherwise(level["Low"])

    worst = F.greatest(rank(F.col("time_risk")), rank(F.col("vendor_risk")))
    return (scope.select("line_id", "lead_time_days", "similarity_score",
                         time_risk.alias("time_risk"), vendor_risk.alias("vendor_risk"))
            .withColumn("overall_risk", F.when(worst == 2, "High").when(worst == 1, "Medium")
                        .otherwise("Low")))


def assess_risk_job(spark: SparkSession, folder: str) -> DataFrame:
    return assess_risk(_vendor_scope(spark, folder))


# -------------------------------------------------------- summary, checks

def _written(df: DataFrame, path: str, counted: F.Column | None = None) -> tuple[DataFrame, int]:
    """``df`` written as Parquet and read back, and how many of its rows are ``counted``, noted while they were written."""
    seen = Observation()
    rows = F.count(F.lit(1)) if counted is None else F.count_if(counted)
    df.observe(seen, rows.alias("row_count")).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path), seen.get["row_count"]


def write_scope(item_lines: DataFrame, vendors: DataFrame, out_dir: str) -> tuple[DataFrame, list[tuple[str, int]]]:
    """Match, recommend and assemble, writing each stage below ``out_dir``; returns the scope and all row counts.

    Stages are counted while they are written, so none is read only to be counted.
    """
    items = current_items(item_lines)
    listed = item_lines.agg(F.count_if(F.col("list_kind") == "current"), F.count_if(F.col("list_kind") == "history")).first()
    matched = F.col("recommended_vendor") != NO_MATCH_VENDOR
    mappings, n_mappings = _written(match_vendors(items, vendors, WORKFLOW_THRESHOLD), f"{out_dir}/vendor_mapping", matched)
    specs, n_specs = _written(recommend_specs(items, history_items(item_lines)), f"{out_dir}/spec_recommendations")
    scope, n_scope = _written(assemble_scope(mappings, specs), f"{out_dir}/scope")
    return scope, [("items", listed[0]), ("history", listed[1]), ("vendors", vendors.count()), ("mappings", n_mappings),
                   ("specs", n_specs), ("scope", n_scope)]


def workflow_summary(spark: SparkSession, counts: list[tuple[str, int]], run_ts: dt.datetime) -> DataFrame:
    """Row counts of the inputs and of each stage, one row per stage, stamped with the run's time."""
    return spark.createDataFrame(counts, "stage string, row_count bigint").withColumn("run_ts", F.lit(run_ts).cast("timestamp"))


def workflow_summary_job(spark: SparkSession, folder: str,
                         run_ts: dt.datetime = dt.datetime(2025, 5, 10, 12, 0, 0)) -> DataFrame:
    t = Tables(spark, folder)
    _, counts = write_scope(t.item_lines, t.vendor_profiles, fresh_dir(spark, "scope"))
    return workflow_summary(spark, counts, run_ts)


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    have = set(df.columns)
    return [c for c in required if c not in have]


def validate_inputs(items: DataFrame, vendors: DataFrame) -> None:
    """Fail, naming the columns, when an input lacks a required column."""
    problems = []
    for label, df, req in (("items", items, ITEM_REQUIRED), ("vendors", vendors, VENDOR_REQUIRED)):
        miss = missing_columns(df, req)
        if miss:
            problems.append(f"{label} lacks required columns: {', '.join(miss)}")
    if problems:
        raise ValueError("; ".join(problems))


def scope_generation(spark: SparkSession, item_lines: DataFrame, vendors: DataFrame, out_dir: str,
                     run_ts: dt.datetime) -> DataFrame:
    """Validate, match, recommend, assemble and write; returns the written scope.

    Writes ``vendor_mapping``, ``spec_recommendations``, ``scope`` and
    ``run_summary`` under ``out_dir`` as Parquet, replacing earlier runs.
    """
    validate_inputs(item_lines, vendors)
    scope, counts = write_scope(item_lines, vendors, out_dir)
    workflow_summary(spark, counts, run_ts).write.mode("overwrite").parquet(f"{out_dir}/run_summary")
    return scope


def scope_generation_job(spark: SparkSession, folder: str,
                         run_ts: dt.datetime = dt.datetime(2025, 5, 10, 12, 0, 0)) -> DataFrame:
    t = Tables(spark, folder)
    return scope_generation(spark, t.item_lines, t.vendor_profiles, fresh_dir(spark, "scope"), run_ts)


def nonblank_item_names(items: DataFrame) -> DataFrame:
    """Item lines whose name has a visible character; names kept exactly as stored."""
    return items.where(has_visible_char("item_name")).select("line_id", "item_name")


def nonblank_item_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return nonblank_item_names(current_items(Tables(spark, folder).item_lines))


# Reference SQL (DuckDB) for the scoping queries, over the tables as views.
TFIDF_WEIGHTS_SQL = """
WITH items AS (SELECT * FROM item_lines WHERE list_kind = 'current'),
docs AS (
  SELECT 'item' AS side, line_id AS doc_id, lower(concat_ws(' ', item_name, specification)) AS text FROM items
  UNION ALL
  SELECT 'vendor', vendor_seq, lower(concat_ws(' ', expertise, certifications)) FROM vendor_profiles),
n AS (SELECT count(*) AS n FROM docs),
toks AS (SELECT side, doc_id, regexp_extract_all(text, '[\\p{L}\\p{N}_]{2,}') AS t FROM docs),
terms AS (SELECT side, doc_id, unnest(t || [t[i] || ' ' || t[i + 1] FOR i IN range(1, len(t))]) AS term FROM toks),
tf AS (SELECT side, doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
dfq AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
raw AS (SELECT side, doc_id, term, tf * (ln((1 + n.n) / (1 + df)) + 1) AS w FROM tf JOIN dfq USING (term), n)
SELECT side, doc_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY side, doc_id)) AS weight FROM raw
"""


def match_vendors_sql(threshold: float) -> str:
    """Reference SQL for match_vendors at ``threshold``."""
    return """
WITH w AS (""" + TFIDF_WEIGHTS_SQL + """),
scores AS (SELECT i.doc_id AS line_id, v.doc_id AS vendor_seq, sum(i.weight * v.weight) AS score
           FROM w i JOIN w v ON i.term = v.term AND i.side = 'item' AND v.side = 'vendor' GROUP BY ALL),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY round(score, 9) DESC, vendor_seq)
                        AS rn FROM scores) WHERE rn = 1),
j AS (SELECT i.line_id, i.item_name, i.specification, coalesce(b.score, 0.0) AS score, v.*,
             (round(coalesce(b.score, 0.0), 9) >= """ + repr(float(threshold)) + """ AND v.vendor_seq IS NOT NULL) AS ok
      FROM item_lines i LEFT JOIN best b ON i.line_id = b.line_id
      LEFT JOIN vendor_profiles v ON v.vendor_seq = b.vendor_seq
      WHERE i.list_kind = 'current')
SELECT line_id, item_name, specification AS item_specification,
       CASE WHEN ok THEN vendor_name ELSE 'No optimal match found' END AS recommended_vendor,
       CASE WHEN ok THEN region ELSE 'TBD' END AS vendor_region,
       CASE WHEN ok THEN contact_name ELSE 'TBD' END AS vendor_contact,
       CASE WHEN ok THEN contact_email ELSE 'TBD' END AS vendor_email,
       CASE WHEN ok THEN avg_lead_time_days ELSE 0 END AS vendor_lead_time,
       round_even(score * 1000, 0) / 1000 AS similarity_score,
       CASE WHEN ok THEN expertise ELSE 'Manual review required' END AS vendor_expertise,
       CASE WHEN ok THEN certifications ELSE 'Manual review required' END AS vendor_certifications
FROM j
"""


MATCH_VENDORS_SQL = match_vendors_sql(0.5)

MATCH_HISTORY_SQL = """
WITH names AS (SELECT DISTINCT item_name FROM item_lines WHERE list_kind = 'current' AND item_name IS NOT NULL),
hist AS (SELECT * FROM item_lines WHERE list_kind = 'history' AND item_name IS NOT NULL)
SELECT n.item_name, h.line_id AS history_line_id, h.item_name AS history_item_name,
       h.specification AS history_specification
FROM names n LEFT JOIN hist h ON contains(lower(h.item_name), lower(n.item_name))
"""

HISTORY_PATTERN_SEARCH_SQL = """
WITH w AS (SELECT DISTINCT list_filter(regexp_split_to_array(lower(item_name), '[\\s\\pZ\\x{0B}\\x{85}]+'), lambda x: x <> '') AS parts
           FROM item_lines WHERE list_kind = 'current'),
p AS (SELECT array_to_string(parts, ' ') AS words,
             '(?s)' || array_to_string(list_transform(parts, lambda x: regexp_escape(x)), '.*') AS pattern FROM w WHERE len(parts) > 0),
hist AS (SELECT * FROM item_lines WHERE list_kind = 'history' AND item_name IS NOT NULL)
SELECT p.words, h.line_id AS history_line_id, h.item_name AS history_item_name, h.specification AS history_specification
FROM p LEFT JOIN hist h ON regexp_matches(lower(h.item_name), p.pattern)
"""

RECOMMEND_SPECS_SQL = """
WITH items AS (SELECT * FROM item_lines WHERE list_kind = 'current'),
hist AS (SELECT * FROM item_lines WHERE list_kind = 'history' AND item_name IS NOT NULL),
m AS (SELECT i.line_id, h.line_id AS hid, h.specification AS spec
      FROM items i JOIN hist h ON i.item_name IS NOT NULL AND contains(lower(h.item_name), lower(i.item_name))),
tot AS (SELECT line_id, count(*) AS n FROM m GROUP BY line_id),
per AS (SELECT line_id, spec, count(*) AS c, min(hid) AS first FROM m WHERE spec IS NOT NULL GROUP BY ALL),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY c DESC, first) AS rn FROM per)
         WHERE rn = 1)
SELECT i.line_id, i.item_name, i.specification AS current_specification,
       coalesce(b.spec, i.specification) AS recommended_specification,
       CASE WHEN b.spec IS NOT NULL THEN round_even(b.c / t.n * 1000, 0) / 1000
            WHEN t.n > 0 THEN 0.5 ELSE 0.3 END AS confidence_score,
       coalesce(t.n, 0) AS historical_matches
FROM items i LEFT JOIN tot t ON i.line_id = t.line_id LEFT JOIN best b ON i.line_id = b.line_id
"""

ASSEMBLE_SCOPE_SQL = """
WITH mv AS (""" + match_vendors_sql(WORKFLOW_THRESHOLD) + """),
rs AS (""" + RECOMMEND_SPECS_SQL + """),
firsts AS (SELECT item_name, arg_min(recommended_specification, line_id) AS shared
           FROM rs WHERE item_name IS NOT NULL GROUP BY item_name)
SELECT rs.line_id, rs.item_name, coalesce(f.shared, rs.current_specification) AS final_specification,
       mv.recommended_vendor, mv.vendor_region, mv.vendor_contact, mv.vendor_email,
       mv.vendor_lead_time AS lead_time_days, mv.vendor_certifications, mv.similarity_score
FROM rs JOIN mv ON rs.line_id = mv.line_id LEFT JOIN firsts f ON rs.item_name = f.item_name
"""

ESTIMATE_COST_SQL = """
SELECT line_id, vendor_region, CAST(1000 * CASE
    WHEN contains(lower(vendor_region), 'usa') THEN 1.2
    WHEN contains(lower(vendor_region), 'europe') THEN 1.1
    WHEN contains(lower(vendor_region), 'asia') THEN 0.9
    WHEN contains(lower(vendor_region), 'middle east') THEN 1.0
    ELSE 1.0 END AS DECIMAL(18,2)) AS estimated_cost_usd
FROM (""" + ASSEMBLE_SCOPE_SQL + """)
"""

ASSESS_RISK_SQL = """
WITH r AS (
  SELECT line_id, lead_time_days, similarity_score,
         CASE WHEN lead_time_days > 60 THEN 'High' WHEN lead_time_days > 30 THEN 'Medium' ELSE 'Low' END AS time_risk,
         CASE WHEN similarity_score > 0.7 THEN 'Low' WHEN similarity_score > 0.4 THEN 'Medium' ELSE 'High' END
           AS vendor_risk
  FROM (""" + ASSEMBLE_SCOPE_SQL + """))
SELECT *, CASE WHEN time_risk = 'High' OR vendor_risk = 'High' THEN 'High'
               WHEN time_risk = 'Medium' OR vendor_risk = 'Medium' THEN 'Medium' ELSE 'Low' END AS overall_risk
FROM r
"""

NONBLANK_ITEM_NAMES_SQL = """
SELECT line_id, item_name FROM item_lines
WHERE list_kind = 'current' AND regexp_matches(item_name, '[^\\s\\pZ\\x{0B}\\x{85}]')
"""
