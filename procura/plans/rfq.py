"""Requests for quotation and vendor-facing text.

* ``allocate_items``: for each vendor, the current item lines whose name it
  was selected for (same-named lines chosen for another vendor included).
* ``items_by_vendor``: the selected vendors with their item names listed.
* ``rfq_packets``: one RFQ text per project and vendor, items in line order.
* ``rfq_generation``: the whole job, writing a table and one text file per packet.
* ``describe_vendors``: a one-sentence profile per vendor.
* ``code_items``: a unit and a drawing reference per current item.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.functions.text import normalize_phrase, or_empty
from procura.operators.ranking import best_per_key, number_rows
from procura.plans.rules import DEFAULT_AS_OF, PREFERRED_REGIONS, select_vendor
from procura.plans.scoping import current_items
from procura.session import fresh_dir
from procura.sources.documents import write_text_documents
from procura.tables import Tables

QUOTE_DAYS = 7


def allocate_items(items: DataFrame, selection: DataFrame) -> DataFrame:
    """``selection(line_id, vendor_name)`` -> one row per vendor and item line it names."""
    names = (selection.join(items.select("line_id", "item_name"), "line_id")
             .where(F.col("item_name").isNotNull())
             .select("vendor_name", "item_name").distinct())
    return names.join(items.select("line_id", "item_name"), "item_name").select(
        "vendor_name", "line_id", "item_name")


def allocate_items_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    items = current_items(t.item_lines)
    return allocate_items(items, select_vendor(items, t.vendor_profiles))


def items_by_vendor(items: DataFrame, selection: DataFrame) -> DataFrame:
    names = selection.join(items.select("line_id", "item_name"), "line_id")
    return (names.groupBy("vendor_name")
            .agg(F.array_sort(F.collect_set("item_name")).alias("names"))
            .select("vendor_name", F.array_join("names", ", ").alias("item_names"),
                    F.size("names").cast("long").alias("item_count")))


def items_by_vendor_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    items = current_items(t.item_lines)
    return items_by_vendor(items, select_vendor(items, t.vendor_profiles))


def rfq_packets(allocated: DataFrame, items: DataFrame, projects: DataFrame,
                as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One RFQ text per project and vendor from the allocated item lines."""
    deadline = F.date_add(F.lit(as_of).cast("date"), QUOTE_DAYS)
    line_text = F.concat(
        F.lit("- "), or_empty("item_name"), F.lit(": "), or_empty("specification"),
        F.lit(" | Qty: "), or_empty("quantity"), F.lit(" "), or_empty("unit_of_measure"),
        F.lit(" | Delivery by: "), or_empty(F.date_format("delivery_date", "yyyy-MM-dd")),
        F.lit(" | Ref: "), or_empty("drawing_ref"))
    it = items.select("line_id", "project_code", "specification", "quantity", "unit_of_measure",
                      "delivery_date", "drawing_ref")
    rows = (allocated.join(it, "line_id")
            .join(projects.select("project_code", "project_name", "location", "engineering_lead"),
                  "project_code")
            .withColumn("line", F.struct(F.col("line_id"), line_text.alias("text"))))
    grouped = (rows.groupBy("project_code", "vendor_name")
               .agg(F.array_sort(F.collect_list("line")).alias("lines"),
                    F.first("project_name").alias("project_name"), F.first("location").alias("location"),
                    F.first("engineering_lead").alias("engineering_lead")))
    text = F.concat_ws(
        "\n",
        F.concat(F.lit("Dear "), or_empty("vendor_name"), F.lit(",")),
        F.lit(""),
        F.concat(F.lit("Project: "), or_empty("project_name"), F.lit(", located in "), or_empty("location"),
                 F.lit(".")),
        F.concat(F.lit("Buyer contact: "), or_empty("engineering_lead"), F.lit(".")),
        F.lit("Items requested:"),
        F.array_join(F.transform("lines", lambda x: x["text"]), "\n"),
        F.lit(""),
        F.concat(F.lit("Please submit your quotation by "), F.date_format(deadline, "yyyy-MM-dd"), F.lit(".")))
    return grouped.select("project_code", "vendor_name", F.size("lines").cast("long").alias("item_count"),
                          deadline.alias("quote_deadline"), text.alias("packet_text"))


def rfq_packets_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    items = current_items(t.item_lines)
    allocated = allocate_items(items, select_vendor(items, t.vendor_profiles))
    return rfq_packets(allocated, items, t.projects)


def rfq_generation(spark: SparkSession, item_lines: DataFrame, vendors: DataFrame, projects: DataFrame,
                   out_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                   preferred_regions: Iterable[str] = PREFERRED_REGIONS) -> DataFrame:
    """Select vendors by rule, allocate items, compose and write the RFQs.

    Writes the ``rfq_packets`` table and, under ``rfq_documents``, one text
    file ``<project_code>/<vendor_name>.txt`` per packet.
    Vendors without items get no packet.
    """
    items = current_items(item_lines)
    allocated = allocate_items(items, select_vendor(items, vendors, as_of, preferred_regions))
    packets = rfq_packets(allocated, items, projects, as_of)
    packets.write.mode("overwrite").parquet(f"{out_dir}/rfq_packets")
    written = spark.read.parquet(f"{out_dir}/rfq_packets")
    write_text_documents(written.select(F.col("project_code").alias("folder"), F.col("vendor_name").alias("name"),
                                        F.col("packet_text").alias("text")), f"{out_dir}/rfq_documents")
    return written


def rfq_generation_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rfq_generation(spark, t.item_lines, t.vendor_profiles, t.projects, fresh_dir(spark, "rfq"))


def describe_vendors(vendors: DataFrame) -> DataFrame:
    first_cert = F.substring_index(F.col("certifications"), ",", 1)
    profile = F.concat(
        or_empty("vendor_name"), F.lit(", based in "), or_empty("region"),
        F.lit(", has a proven track record delivering "), or_empty(F.lower("expertise")),
        F.lit(" with certifications such as "), or_empty(first_cert),
        F.lit(" and more. Their average lead time is "), or_empty("avg_lead_time_days"), F.lit(" days."))
    return vendors.select("vendor_seq", profile.alias("profile"))


def describe_vendors_job(spark: SparkSession, folder: str) -> DataFrame:
    return describe_vendors(Tables(spark, folder).vendor_profiles)


def _mode_per_type(df: DataFrame, value: F.Column, name: str) -> DataFrame:
    counts = (df.select("item_type", value.alias(name)).where(F.col(name).isNotNull() & (F.col(name) != ""))
              .groupBy("item_type", name).agg(F.count(F.lit(1)).alias("n")))
    return best_per_key(counts, ["item_type"], [F.col("n").desc(), F.col(name).asc()]).drop("n")


def code_items(item_lines: DataFrame) -> DataFrame:
    """A unit and a drawing reference ``DM-<prefix>-<nnn>`` for each current item.

    The item type is the normalised item name.  It takes the unit and the drawing
    prefix recorded most often for that type across all item lines, or ``EA`` and
    ``GEN`` if none is recorded.  The number is the item's position among current
    items by line_id.
    """
    typed = item_lines.withColumn("item_type", normalize_phrase("item_name"))
    units = _mode_per_type(typed, F.col("unit_of_measure"), "seen_unit")
    prefixes = _mode_per_type(typed, F.regexp_extract("drawing_ref", r"^[^-]+-([^-]+)-", 1), "seen_prefix")
    items = number_rows(current_items(typed).select("line_id", "item_name", "item_type"), ["line_id"],
                        name="position")
    out = items.join(units, "item_type", "left").join(prefixes, "item_type", "left")
    return out.select("line_id", "item_name", "item_type", F.coalesce("seen_unit", F.lit("EA")).alias("unit"),
                      F.format_string("DM-%s-%03d", F.coalesce("seen_prefix", F.lit("GEN")),
                                      F.col("position")).alias("drawing_ref"))


def code_items_job(spark: SparkSession, folder: str) -> DataFrame:
    return code_items(Tables(spark, folder).item_lines)


# Reference SQL (DuckDB) for vendor profiles, over the tables as views.
DESCRIBE_VENDORS_SQL = """
SELECT vendor_seq,
       coalesce(vendor_name, '') || ', based in ' || coalesce(region, '')
       || ', has a proven track record delivering ' || coalesce(lower(expertise), '')
       || ' with certifications such as ' || coalesce(split_part(certifications, ',', 1), '')
       || ' and more. Their average lead time is ' || coalesce(CAST(avg_lead_time_days AS VARCHAR), '')
       || ' days.' AS profile
FROM vendor_profiles
"""
