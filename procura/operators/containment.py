"""Substring joins, planned as equi-joins on one character group per needle.

A text can only contain a needle if it contains every group of three
characters of it.  So each needle is looked up by the group of its own that
the fewest texts have, and the pairs found are checked in full.  Texts are cut
into their groups once, whatever the lengths of the needles, and a common group
such as a frequent word ending brings no pairs unless a needle has no other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP = 3


def _groups(c: Column, size: Column) -> Column:
    """The distinct runs of ``size`` characters of a text that is at least as long."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(c) - size + 1), lambda i: F.substring(c, i, size)))


def anchored_pairs(needles: DataFrame, parts: str, hay: DataFrame, text: str,
                   holds: Callable[[Column, Column], Column]) -> DataFrame:
    """Pairs of the rows of ``needles`` and ``hay`` for which ``holds(parts, text)``.

    ``parts`` is a column of literal texts that all must occur in ``text``.  Both tables should be
    distinct.  A needle without parts, or with empty ones only, meets every text.
    """
    solid = F.filter(F.col(parts), lambda p: F.length(p) > 0)
    keyed = needles.withColumn("_groups", F.array_distinct(F.flatten(F.transform(
        solid, lambda p: _groups(p, F.least(F.length(p), F.lit(GROUP)))))))
    keyed = keyed.withColumn("_group", F.explode(F.when(F.size("_groups") == 0, F.array(F.lit(""))).otherwise(F.col("_groups"))))
    # At most four lengths: a needle shorter than a group is looked up whole.
    sizes = [r.n for r in keyed.select(F.length("_group").alias("n")).distinct().collect()]
    own = [F.when(F.length(text) >= n, _groups(F.col(text), F.lit(n))).otherwise(F.array().cast("array<string>")) if n
           else F.array(F.lit("")) for n in sizes] or [F.array().cast("array<string>")]
    index = hay.withColumn("_group", F.explode(F.concat(*own)))
    texts_with = index.groupBy("_group").agg(F.count(F.lit(1)).alias("_n"))
    names = [F.col(c) for c in needles.columns]
    # A group that no text has rules its needle out, so it counts as the rarest.
    rarest = (keyed.join(texts_with, "_group", "left").groupBy(*names)
              .agg(F.min(F.struct(F.coalesce("_n", F.lit(0)).alias("n"), "_group")).alias("_rarest"))
              .where(F.col("_rarest.n") > 0).select(*names, F.col("_rarest._group").alias("_group")))
    return rarest.join(index, "_group").where(holds(F.col(parts), F.col(text))).drop("_group")


def containment_pairs(needles: DataFrame, needle_col: str, haystacks: DataFrame,
                      hay_col: str) -> DataFrame:
    """Distinct (needle, haystack) value pairs where the haystack contains the needle.

    Values are compared as given (case-sensitive, literal); nulls never match.
    """
    ndl = needles.select(F.array(needle_col).alias("_needle")).where(F.col("_needle")[0].isNotNull()).distinct()
    hay = haystacks.select(F.col(hay_col).alias("_hay")).where(F.col("_hay").isNotNull()).distinct()
    found = anchored_pairs(ndl, "_needle", hay, "_hay", lambda parts, text: F.contains(text, parts[0]))
    return found.select(F.col("_needle")[0].alias(needle_col), F.col("_hay").alias(hay_col))


def in_order(words: Column, text: Column) -> Column:
    """Whether the words occur in the text one after another, with anything or nothing between them.

    Taking each word at its first place after the one before finds them whenever they can be found.
    """
    def after(at: Column, word: Column) -> Column:
        place = F.call_function("locate", word, text, at)
        return F.when((at == 0) | (place == 0), 0).otherwise(place + F.length(word))

    return F.aggregate(words, F.lit(1), after) > 0
