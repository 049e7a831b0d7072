"""The corpus operators applied to the tables of a folder: ``documents``, ``pages``, ``benchmark`` and ``labels``.

Each job reads its whole tables and adds to its operator's result only the columns
that a report needs: lengths, digests, and which rows a model did not learn from.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm import (alignment, benchmark_overlap, compression_quality, katz, licences, line_quality, line_spread, main_text,
                         mixture, phrases, piece_encoding, repeated_passages, simhash)
from procura.tables import table_path

# One document in ten is kept from the language model, one in four from the quality classifier.
LANGUAGE_PARTS, LANGUAGE_HELD_OUT = 10, 0
QUALITY_PARTS, QUALITY_HELD_OUT = 4, 2
GOOD_FROM = 0.7
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part set aside, by the CRC-32 of its id as text; rows without an id do not."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page, and its length in characters."""
    pages = read(spark, folder, "pages")
    found = main_text.with_main_text(pages, main_text.train(pages))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id of its group of near duplicates."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def line_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules and the verdict on every document."""
    return line_quality.judged(read(spark, folder, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, and where."""
    return benchmark_overlap.overlaps(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def shared_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sites share, and how many those were."""
    return line_spread.marked(read(spark, folder, "documents")).select(
        "row.doc_id", "n_lines", "n_shared", "n_removed", F.col("clean_text").alias("text"))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of at least fifty words that more than one document holds."""
    return repeated_passages.repeated_passages(read(spark, folder, "documents"))


def language_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a bigram model of the documents not held out."""
    out = held_out("doc_id", LANGUAGE_PARTS, LANGUAGE_HELD_OUT)
    scored = katz.score_texts(read(spark, folder, "documents"), ~out)
    return scored.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def licences_job(spark: SparkSession, folder: str) -> DataFrame:
    """The licences every document names or contains, with the best coefficient of each match."""
    found = licences.with_licences(read(spark, folder, "documents"))
    return found.select("row.doc_id", F.array_sort(F.array_distinct(F.transform(
        "licences", lambda x: x["licence"]))).alias("licence_ids"), "licences")


def quality_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is of good quality, learned from the labelled documents not held out."""
    docs = read(spark, folder, "documents")
    out = held_out("doc_id", QUALITY_PARTS, QUALITY_HELD_OUT)
    labels = read(spark, folder, "labels").where(~out).select("doc_id", F.col("quality").alias("good"))
    model = compression_quality.train(docs, labels)
    scored = docs.select("doc_id", out.alias("held_out"), compression_quality.quality_column(docs, model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def pieces_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    encode, decode = piece_encoding.piece_columns(spark, piece_model(tokenizer_dir))
    ids = read(spark, folder, "documents").select("doc_id", encode("text").alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2(decode("ids"), 256).alias("decoded_sha256"))


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    return phrases.collocations(read(spark, folder, "documents"))


def mixture_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mixture takes that weighs the sources 1, 2, 3, 1, ... in the order of their names."""
    docs = read(spark, folder, "documents")
    names = sorted((r.source for r in docs.select("source").distinct().collect()), key=lambda x: (x is None, x))
    mixed = mixture.mix(docs, {name: k % 3 + 1 for k, name in enumerate(names)})
    return mixture.taken_words(mixed).withColumnRenamed("id", "doc_id")


def alignment_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the byte-level tokens and the pieces of every document line up, and how usual their links are in all documents."""
    ranks, model = (Path(vocabulary(name, tokenizer_dir)).read_bytes() for name in (BYTE_RANKS, PIECE_MODEL))
    rows = alignment.aligned(read(spark, folder, "documents"), ranks, model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    links = rows.select("doc_id", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), digest, "links")
    return alignment.with_support(links, alignment.vocabulary_size(model)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def vocabulary(name: str, tokenizer_dir: str | None = None) -> str:
    """A vocabulary file in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def piece_model(tokenizer_dir: str | None = None) -> str:
    """The file of the SentencePiece vocabulary."""
    return vocabulary(PIECE_MODEL, tokenizer_dir)
