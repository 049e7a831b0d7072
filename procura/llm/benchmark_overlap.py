"""Test passages in training documents, found with spaced seeds.

A seed is a window of words of which a fixed mask ignores some positions, so two
windows hash alike even if the words there were replaced.  A window is six pairs of
words, and each mask of ``MASKS`` compares another three of them, so windows hit
wherever up to three words are replaced.  A passage of which four fifths agree always
has such a window.  Hashes of documents and test items are joined; around each hit,
the two texts are laid side by side and the stretch is widened as long as at least
``min_share`` of its words agree.  A stretch of ``min_words`` words, or a whole
shorter item, is an overlap.

Document windows pass a fixed-size filter of the test hashes before the shuffle,
so only hits travel.  Items shorter than a window are hashed whole and must occur word
for word; those of a few words occur in any prose and count only as a line of their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.llm.key_filter import key_filter, may_hold
from procura.llm.texts import mixed, slices, word_hashes, word_lines
from procura.session import saved

SPAN = 12
# Pairs of words compared by each mask.
MASKS = tuple(combinations(range(SPAN // 2), 3))
# Words kept on either side of a window to widen a hit.
AROUND = 24


def seed_hashes(words: np.ndarray) -> Iterator[np.ndarray]:
    """For each mask, the hash of every window of ``SPAN`` word hashes."""
    n = max(0, len(words) - SPAN + 1)
    pairs = words[:-1] * np.uint64(0xD6E8FEB86659FD93) + words[1:]
    placed = [pairs[2 * k:2 * k + n] * np.uint64((k + 1) * 0x9E3779B97F4A7C15 % (1 << 64) | 1) for k in range(SPAN // 2)]
    for a, b, c in MASKS:
        yield placed[a] + placed[b] + placed[c]


def whole_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` word hashes."""
    n = max(0, len(words) - length + 1)
    out = np.full(n, length, np.uint64)
    for k in range(length):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[k:k + n]
    return mixed(out)


def _whole_lines(lines: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` words from each word on are all words of one line."""
    n = max(0, len(lines) - length + 1)
    first, last = np.ones(len(lines), bool), np.ones(len(lines), bool)
    first[1:] = last[:-1] = lines[1:] != lines[:-1]
    return first[:n] & last[length - 1:] & (lines[:n] == lines[length - 1:])


def _seeds(texts: DataFrame, cells=None, lengths: Iterable[int] = range(1, SPAN), alone_below: int = 0) -> DataFrame:
    """``id, start, seed, words`` for windows of ``texts(id, text)``: all, or those that the filter lets pass.

    Without a filter, a text shorter than a window has one seed, the hash of all its words.
    With one, runs of each of the ``lengths`` are looked up among those; runs of fewer than
    ``alone_below`` words only where they are a line of their own.

    ``words`` holds 32 bits of each word's hash from ``AROUND`` words before the
    window to as many after it, with 0 beyond the text.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words, offsets = word_hashes(part.column("text"))
            row = np.repeat(np.arange(part.num_rows), np.diff(offsets))
            size = np.diff(offsets)[row]
            starts, seeds = [], []

            def keep(seed, length, wanted):
                inside = (row[:len(seed)] == row[length - 1:]) & wanted[:len(seed)]
                at = np.flatnonzero(inside & may_hold(cells.value, seed) if cells else inside)
                starts.append(at)
                seeds.append(seed[at])

            for seed in seed_hashes(words):
                keep(seed, SPAN, size >= SPAN)
            lines = word_lines(part.column("text")) if cells and min(lengths, default=SPAN) < alone_below else None
            for length in lengths:
                wanted = size >= length if cells else size == length
                if lines is not None and length < alone_below and len(words) >= length:
                    wanted = wanted[:len(words) - length + 1] & _whole_lines(lines, length)
                keep(whole_hashes(words, length), length, wanted)
            at, seed = np.concatenate(starts), np.concatenate(seeds)
            short = (words & np.uint64(0x7FFFFFFF)).astype(np.int32) | 1
            for k in range(0, len(at), 1 << 14):
                here = at[k:k + (1 << 14)]
                near = here[:, None] + np.arange(-AROUND, SPAN + AROUND)
                own = (near >= offsets[row[here]][:, None]) & (near < offsets[row[here] + 1][:, None])
                near = np.where(own, short[np.clip(near, 0, len(words) - 1)], 0)
                yield pa.record_batch([
                    part.column("id").take(pa.array(row[here])), pa.array(here - offsets[row[here]]),
                    pa.array(seed[k:k + (1 << 14)].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, near.size + 1, near.shape[1], dtype=np.int32)),
                                             pa.array(near.ravel()))], ["id", "start", "seed", "words"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, start bigint, seed bigint, words array<int>")


def widened(a: np.ndarray, b: np.ndarray, min_share: float) -> tuple[np.ndarray, np.ndarray]:
    """First and last place (exclusive) of the stretch around the middle window in which words agree.

    ``a`` and ``b`` hold one pair of texts a row, side by side.  From the window
    outwards, each agreeing word counts for the stretch and each other one against
    it, so heavily that ``min_share`` must agree; the best end wins.
    """
    value = np.where((a == b) & (a != 0), 1.0, -min_share / (1 - min_share))
    value[(a == 0) | (b == 0)] = -np.inf
    after = np.cumsum(value[:, AROUND + SPAN:], axis=1)
    before = np.cumsum(value[:, :AROUND][:, ::-1], axis=1)
    ends = [np.where(side.max(axis=1) > 0, side.argmax(axis=1) + 1, 0) for side in (before, after)]
    return AROUND - ends[0], AROUND + SPAN + ends[1]


def _stretches(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", min_words: int = 13,
               min_share: float = 0.8, alone_below: int = 5) -> DataFrame:
    """``id, item, shift, first_word, n_words, missed``: what is found around each hit.

    ``shift`` is how much later a word comes in the document than in the item, and
    ``missed`` lists the document's words that differ.
    """
    tests = saved(_seeds(items.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")))
                  .select(F.col("id").alias("item"), F.col("start").alias("item_start"), "seed",
                          F.col("words").alias("item_words")), "test-seeds")
    cells = docs.sparkSession.sparkContext.broadcast(key_filter(tests.select("seed")))
    size = F.size(F.filter("item_words", lambda w: w != 0))
    lengths = [r.n for r in tests.select(size.alias("n")).where(F.col("n") < SPAN).distinct().collect()]
    hits = _seeds(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), cells, lengths, alone_below) \
        .join(tests, "seed")

    def verify(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for hit in frames:
            if not len(hit):
                continue
            a, b = np.stack(hit["words"].to_list()), np.stack(hit["item_words"].to_list())
            first, end = widened(a, b, min_share)
            size = (b != 0).sum(axis=1)
            first, end = np.where(size < SPAN, AROUND, first), np.where(size < SPAN, AROUND + size, end)
            place = np.arange(a.shape[1])
            equal = ((a == b) & (place >= first[:, None]) & (place < end[:, None])).sum(axis=1)
            item_ends = size == end - first
            found = ((end - first >= min_words) | item_ends) & (equal >= min_share * (end - first))
            start = hit["start"].to_numpy() - AROUND
            missed = (a != b) & (place >= first[:, None]) & (place < end[:, None]) & found[:, None]
            at, words = np.nonzero(missed)
            lists = np.split(start[at] + words, np.cumsum(missed.sum(axis=1))[:-1])
            yield pd.DataFrame({"id": hit["id"], "item": hit["item"], "shift": hit["start"] - hit["item_start"],
                                "first_word": start + first, "n_words": end - first, "missed": lists})[found]

    kinds = f"id {docs.schema[id_col].dataType.simpleString()}, item {items.schema[item_col].dataType.simpleString()}"
    return (hits.select("id", "start", "words", "item", "item_start", "item_words")
            .mapInPandas(verify, f"{kinds}, shift bigint, first_word bigint, n_words bigint, missed array<bigint>"))


def overlaps(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", **options) -> DataFrame:
    """``id_col, item_col, first_word, n_words, n_equal`` for every document and test item that overlap.

    The longest overlap of a pair counts, from the document's word ``first_word``
    (counted from 0); stretches that meet are one.  An item shorter than ``min_words``
    must agree over its whole length, and one of fewer than ``alone_below`` words must
    be a line of its own.  Null, empty and short texts overlap with nothing, repeated
    rows count once, and an empty table of either kind gives no rows.
    """
    place = ["id", "item", "shift"]
    order = Window.partitionBy(*place).orderBy("first_word", "n_words")
    end = F.col("first_word") + F.col("n_words")
    reached = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    found = (_stretches(docs, items, id_col=id_col, item_col=item_col, **options)
             .groupBy(*place, "first_word", "n_words").agg(F.first("missed").alias("missed"))
             .withColumn("opens", F.coalesce(F.col("first_word") > reached, F.lit(True)).cast("int"))
             .withColumn("part", F.sum("opens").over(order))
             .groupBy(*place, "part").agg(F.min("first_word").alias("first_word"), F.max(end).alias("end"),
                                          F.size(F.array_distinct(F.flatten(F.collect_list("missed")))).alias("n_missed"))
             .withColumn("n_words", F.col("end") - F.col("first_word")))
    best = F.max(F.struct((F.col("n_words") - F.col("n_missed")).alias("n_equal"), "n_words",
                          (-F.col("first_word")).alias("back"))).alias("best")
    return found.groupBy("id", "item").agg(best).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), (-F.col("best.back")).alias("first_word"),
        "best.n_words", "best.n_equal")


def without_test_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs``, all columns, that overlap with no test item (texts are told apart by a 64-bit hash)."""
    rows = docs.select(F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"), F.struct("*").alias("row"))
    tainted = (_stretches(rows.select("text_key", "text"), items, id_col="text_key", **options)
               .select(F.col("id").alias("text_key")).distinct())
    return rows.select("text_key", "row").join(tainted, "text_key", "left_anti").select("row.*")
