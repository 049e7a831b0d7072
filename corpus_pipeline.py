"""From raw documents to token ids: clean, deduplicate, decontaminate, tokenise.

``STAGES`` names the stages in their order.  Each takes the documents that the one
before it kept and returns those it keeps, with the same columns; the last returns
their token ids.  ``run`` applies them to the ``documents`` of a folder and writes
each stage's result to the shared folder, so a stage never repeats the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm import benchmark_overlap, jobs, line_quality, line_spread, piece_encoding, simhash
from procura.session import saved


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of prose, without their other lines."""
    return line_quality.clean_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that many sites share."""
    return line_spread.without_shared_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    return simhash.one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the folder's benchmark items."""
    return benchmark_overlap.without_test_passages(docs, jobs.read(spark, folder, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, n_tokens, ids, lossless``: the piece ids, and whether they decode to the document's text."""
    encode, decode = piece_encoding.piece_columns(spark, jobs.piece_model())
    encoded = docs.select("doc_id", "text", encode("text").alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                          (decode("ids") == F.coalesce("text", F.lit(""))).alias("lossless"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of all documents of ``folder`` that pass every stage."""
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
