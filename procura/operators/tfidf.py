"""TF-IDF weights of unigrams and bigrams, fitted on a corpus of texts.

Each document's text is lower-cased and cut into word tokens (runs of two
or more letters, digits or underscores); stop words are dropped before
bigrams are formed, so a bigram may span a comma.  With ``N`` documents and
``df(t)`` documents holding term ``t``, a term's weight is its count times
``ln((1 + N) / (1 + df(t))) + 1``, scaled so each document's weights have
unit length.

The work is done once per distinct text: repeated texts (common for
certification and expertise lists) are tokenised once and only counted
``m`` times in ``N`` and ``df``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.functions.text import WORD_TOKEN


def tokens_of(text_col: str, stop_words: Iterable[str] = ()) -> F.Column:
    """Array of the word tokens of a lower-cased text column, stop words removed."""
    tokens = F.regexp_extract_all(F.col(text_col), F.lit(WORD_TOKEN), 0)
    stops = sorted(set(stop_words))
    if stops:
        stop_arr = F.array(*[F.lit(s) for s in stops])
        tokens = F.filter(tokens, lambda t: ~F.array_contains(stop_arr, t))
    return tokens


def terms_of(tokens_col: str) -> F.Column:
    """Unigrams and the bigrams of adjacent tokens, from an array column of tokens."""
    tokens = F.col(tokens_col)
    bigrams = F.filter(
        F.transform(tokens, lambda t, i: F.when(i + 1 < F.size(tokens),
                                                F.concat(t, F.lit(" "), F.element_at(tokens, i + 2)))),
        lambda b: b.isNotNull())
    return F.concat(tokens, bigrams)


def text_weights(texts: DataFrame, n_docs: int, stop_words: Iterable[str] = ()) -> DataFrame:
    """Weights per distinct text.

    ``texts`` has columns ``text`` (lower-cased, distinct) and ``m`` (how many
    documents carry it).  Returns ``text, term, weight``; texts without terms
    have no rows.
    """
    # Terms are counted within their text's own row; one exchange then brings the weights of a text together.
    terms = texts.select("text", "m", tokens_of("text", list(stop_words)).alias("_tokens")).select(
        "text", "m", terms_of("_tokens").alias("_terms"))
    counted = F.transform(F.array_distinct("_terms"), lambda t: F.struct(
        t.alias("term"), F.size(F.filter("_terms", lambda other: other == t)).alias("tf")))
    tf = terms.select("text", "m", F.inline(counted))
    doc_freq = tf.groupBy("term").agg(F.sum("m").alias("df"))
    raw = F.col("tf") * (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0))
    whole = (tf.join(doc_freq, "term").select("text", F.struct("term", raw.alias("raw")).alias("_t"))
             .groupBy("text").agg(F.collect_list("_t").alias("_all")))
    norm = F.sqrt(F.aggregate("_all", F.lit(0.0), lambda total, t: total + t["raw"] * t["raw"]))
    return whole.withColumn("norm", norm).select("text", "norm", F.inline("_all")).select(
        "text", "term", (F.col("raw") / F.col("norm")).alias("weight"))


def tfidf_weights(docs: DataFrame, stop_words: Iterable[str] = ()) -> DataFrame:
    """``docs(side, doc_id, text)`` -> ``side, doc_id, term, weight``.

    ``text`` is lower-cased here; a null text is a document without terms.
    """
    docs = docs.select("side", "doc_id", F.lower(F.coalesce(F.col("text"), F.lit(""))).alias("text"))
    n_docs = docs.count()
    texts = docs.groupBy("text").agg(F.count(F.lit(1)).alias("m"))
    weights = text_weights(texts, n_docs, stop_words)
    return docs.join(weights, "text").select("side", "doc_id", "term", "weight")
