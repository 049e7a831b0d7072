"""Stored company-registry search responses, flattened to one row per company."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPANY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("jurisdiction_code", T.StringType()),
    T.StructField("company_number", T.StringType()),
    T.StructField("registry_url", T.StringType()),
    T.StructField("registered_address_in_full", T.StringType()),
])
RESPONSE = T.StructType([T.StructField("results", T.StructType([
    T.StructField("companies", T.ArrayType(T.StructType([T.StructField("company", COMPANY)])))]))])


def flatten_company_registry(responses: DataFrame, keyword: str | None = "pipe") -> DataFrame:
    """``responses(page, body)`` -> one row per company whose lower-cased name holds ``keyword``.

    Missing nested fields give nulls; a malformed body gives no companies.
    """
    parsed = responses.select("page", F.from_json("body", RESPONSE).alias("r"))
    rows = parsed.select("page", F.posexplode_outer("r.results.companies").alias("pos", "entry")) \
        .where(F.col("entry").isNotNull())
    out = rows.select(
        F.col("page").cast("int"), (F.col("pos") + 1).cast("int").alias("position"),
        F.col("entry.company.name").alias("legal_name"),
        F.col("entry.company.jurisdiction_code").alias("jurisdiction"),
        F.col("entry.company.company_number").alias("company_number"),
        F.col("entry.company.registry_url").alias("registry_url"),
        F.col("entry.company.registered_address_in_full").alias("registered_address"))
    if keyword:
        out = out.where(F.lower("legal_name").contains(keyword.lower()))
    return out
