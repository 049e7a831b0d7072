"""Removing lines that many sites share.

A line that turns up on many different sites is boilerplate, however often each
site repeats it.  Every line's sites are counted with a HyperLogLog sketch; sketches
merge before and after the shuffle, so a line found in a third of all documents
costs no task more than any other.  Where a sketch's estimate is too close to the
threshold to tell, the line's distinct sites are counted exactly.

A document that would lose most of its text is not a carrier of boilerplate but a
copy found on many sites.  It stays whole, for document deduplication to judge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.line_quality import with_clean_text
from procura.llm.texts import SPACE
from procura.session import saved

# Size of a sketch (2 ** SKETCH registers once full) and its relative standard error.
SKETCH = 8
ERROR = 1.04 / 2 ** (SKETCH / 2)


def _lines(text):
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_hash(line):
    """A 64-bit hash of a line without outer white space."""
    return F.xxhash64(F.regexp_replace(line, rf"^{SPACE}|{SPACE}$", ""))


def shared_lines(df: DataFrame, text_col: str = "text", site_col: str = "source", min_sites: int = 5,
                 min_chars: int = 1) -> DataFrame:
    """``line``: the hashes of lines found on at least ``min_sites`` distinct sites.  Null sites count for nothing."""
    lines = (df.where(F.col(site_col).isNotNull())
             .select(F.col(site_col).alias("site"), F.explode(F.array_distinct(_lines(F.col(text_col)))).alias("line"))
             .where(F.length(F.regexp_replace("line", SPACE, "")) >= min_chars)
             .select("site", line_hash(F.col("line")).alias("line")))
    spread = saved(lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH))).alias("sites"))
                   .where(F.col("sites") >= min_sites * (1 - 4 * ERROR)), "line-spread")
    sure = spread.where(F.col("sites") > min_sites * (1 + 4 * ERROR)).select("line")
    near = spread.where(F.col("sites") <= min_sites * (1 + 4 * ERROR)).select("line")
    exact = (lines.join(near, "line", "left_semi").distinct().groupBy("line").count()
             .where(F.col("count") >= min_sites).select("line"))
    return sure.unionByName(exact)


def marked(df: DataFrame, text_col: str = "text", site_col: str = "source", min_sites: int = 5,
           max_lost: float = 0.5) -> DataFrame:
    """``row`` (the whole input row), ``clean_text``, ``n_lines``, ``n_shared`` and ``n_removed`` for every row of ``df``.

    ``n_shared`` counts a document's lines that are found on at least ``min_sites``
    sites, ``n_removed`` those taken out: all of them, or none if more than
    ``max_lost`` of the characters would go.  Null texts have no lines and stay null.
    """
    shared = saved(shared_lines(df, text_col, site_col, min_sites), "shared-lines")
    rows = df.select(F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"), F.struct("*").alias("row"))
    found = (rows.select("text_key", F.explode(F.array_distinct(F.transform(_lines(F.col("text")), line_hash))).alias("line"))
             .join(shared, "line", "left_semi").groupBy("text_key").agg(F.collect_set("line").alias("shared")))
    none = F.array().cast("array<bigint>")
    lines = rows.join(found, "text_key", "left").select(
        "row", "text", F.transform(_lines(F.col("text")), lambda x: F.struct(
            x.alias("line"), F.array_contains(F.coalesce("shared", none), line_hash(x)).alias("shared"))).alias("lines"))
    own = F.filter("lines", lambda x: ~x["shared"])
    rest = F.array_join(F.transform(own, lambda x: x["line"]), "\n")
    n_shared = F.size("lines") - F.size(own)
    cut = (n_shared > 0) & (F.length(rest) >= (1 - max_lost) * F.length("text"))
    return lines.select("row", F.when(cut, rest).otherwise(F.col("text")).alias("clean_text"),
                        F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).cast("long").alias("n_lines"),
                        n_shared.cast("long").alias("n_shared"),
                        F.when(cut, n_shared).otherwise(0).cast("long").alias("n_removed"))


def without_shared_lines(df: DataFrame, text_col: str = "text", site_col: str = "source",
                         length_col: str | None = "n_chars", **limits) -> DataFrame:
    """All rows of ``df`` without the lines that many sites share; ``length_col`` is brought up to date."""
    return with_clean_text(marked(df, text_col, site_col, **limits), df, text_col, length_col)
