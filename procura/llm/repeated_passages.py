"""Passages that repeat, exactly or nearly, across documents.

A passage is a run of at least ``min_words`` words, compared by its five-word
shingles.  It is looked up by a signature of its two ends: the smallest hash among
its first few shingles and the smallest among its last few.  One signature stands
for all passages that begin and end around the same places, so only every other
place of a text needs one.

1. Each document is linked to the first one that has the same signature, and to the first one
   that has the same text around it, too.
2. Where a signature has three texts or more, the first may differ from two others that are alike.
   There each text is also linked to one that is equal but for a few neighbouring words.
3. The whole texts of linked documents are compared: a passage must have a Jaccard
   similarity of at least ``min_similarity`` with its counterpart.

The ends of a signature lie so far apart that a quotation of much fewer than
``min_words`` words never holds both, and longer quotations are told apart by their text.
However many documents quote a part of a passage, they do not come between two documents
that have all of it.  Words may differ, be missing or be added between the ends.

Equal texts met several times among the documents of a task are linked there, and go on
once, so a passage that very many documents have does not burden a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from procura.llm.key_filter import key_filter, may_hold
from procura.llm.texts import mixed, slices, word_hashes
from procura.session import saved

SHINGLE = 5
# How many shingles at either end of a passage the smallest is taken from.
END = 3
FACTOR = np.uint64(0xD6E8FEB86659FD93)
# Shingles that one changed word takes part in, and seven neighbouring ones.
GAPS = (SHINGLE, SHINGLE + 6)


def shingles(words: np.ndarray) -> np.ndarray:
    """The hash of every run of ``SHINGLE`` word hashes."""
    n = max(0, len(words) - SHINGLE + 1)
    out = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        out = out * FACTOR + words[k:k + n]
    return mixed(out)


def text_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shingle hashes of all texts end to end, the text of each, and the offsets that part the texts."""
    words, ends = word_hashes(column)
    counts = np.maximum(np.diff(ends) - SHINGLE + 1, 0)
    offsets = np.append(0, np.cumsum(counts))
    row = np.repeat(np.arange(len(counts)), counts)
    return shingles(words)[np.arange(len(row)) + (ends[:-1] - offsets[:-1])[row]], row, offsets


def signatures(hashes: np.ndarray, row: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``at, key``: the signatures of all runs of ``width`` hashes, and the place of the first hash of each.

    ``row`` tells which text a hash belongs to; runs stay within one.  Equal runs
    have a signature in common, and none spans fewer than ``width - 2 * END + 2`` hashes.
    """
    n = len(hashes) - width + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    ends = np.lib.stride_tricks.sliding_window_view(hashes, END)
    at = np.flatnonzero(row[:n] == row[width - 1:])
    at = np.unique(at + ends[at].argmin(axis=1))
    return at, mixed(hashes[at] * FACTOR + ends[at + width - 2 * END + 1].min(axis=1))


def _near(key: np.ndarray, around: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``new, pairs``: where a text begins in sorted rows, and each document with the first one of its text and of its key."""
    other_key = np.append(True, key[1:] != key[:-1])[:len(key)]
    new = other_key | np.append(True, around[1:] != around[:-1])[:len(key)]
    if not len(doc):
        return new, np.zeros((2, 0), np.int64)
    firsts = [np.minimum.reduceat(doc, np.flatnonzero(x))[np.cumsum(x) - 1] for x in (new, other_key)]
    pairs = np.stack([np.tile(doc, 2), np.concatenate(firsts)])
    return new, np.unique(pairs[:, pairs[0] != pairs[1]], axis=1)


def _signed(docs: DataFrame, width: int) -> DataFrame:
    """``key, around, doc``: documents with a key in common may share a passage, with ``around`` in common they do.

    ``around`` stands for all runs of ``width`` shingles that have the signature.  Of the texts
    read together, only the first with a signature and ``around`` has them; each other one has
    keys in common with that text and with the first of the signature alone.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            base, row, offsets = text_shingles(part.column("text"))
            at, key = signatures(base, row, width)
            sums = np.append(np.uint64(0), np.cumsum(base))
            around = (sums[np.minimum(at + width, offsets[row[at] + 1])] - sums[np.maximum(at - END + 1, offsets[row[at]])])
            doc = part.column("doc").to_numpy()[row[at]]
            order = np.lexsort((doc, around, key))
            key, around, doc = key[order], around[order], doc[order]
            new, near = _near(key, around, doc)
            own = mixed(mixed(near[0].view(np.uint64)) * FACTOR + near[1].view(np.uint64))
            yield pa.record_batch([pa.array(np.concatenate([key[new], own, own]).view(np.int64)),
                                   pa.array(np.concatenate([around[new], own, own]).view(np.int64)),
                                   pa.array(np.concatenate([doc[new], *near]))], ["key", "around", "doc"])

    return docs.select("doc", "text").mapInArrow(run, "key bigint, around bigint, doc bigint")


def _whole_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of batches sorted by ``key``, cut only where the key changes."""
    held = []
    for batch in batches:
        key = batch.column("key").to_numpy()
        cut = int(np.searchsorted(key, key[-1])) if len(key) else 0
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _linked(signed: DataFrame) -> DataFrame:
    """``doc, kin, key``: linked documents, and with a null ``kin`` those whose ``key`` stands for three texts or more."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_keys(batches):
            key, around, doc = (part.column(c).to_numpy() for c in ("key", "around", "doc"))
            order = np.lexsort((doc, around, key))
            key, around, doc = key[order], around[order], doc[order]
            new, pairs = _near(key, around, doc)
            start = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
            texts = np.add.reduceat(new.astype(np.int64), start) if len(start) else start
            several = new & np.repeat(texts > 2, np.diff(np.append(start, len(key))))
            yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1]), pa.nulls(pairs.shape[1], pa.int64())], ["doc", "kin", "key"])
            yield pa.record_batch([pa.array(doc[several]), pa.nulls(int(several.sum()), pa.int64()), pa.array(key[several])],
                                  ["doc", "kin", "key"])

    return (signed.repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, "doc bigint, kin bigint, key bigint"))


def _surroundings(docs: DataFrame, signed: DataFrame, width: int) -> DataFrame:
    """``key, doc, around``: the shingles around each signature in ``signed`` (``doc, key``), in two bytes each."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            base, row, offsets = text_shingles(part.column("text"))
            at, key = signatures(base, row, width)
            keys = part.column("keys")
            owner = np.repeat(np.arange(len(keys)), keys.value_lengths().to_numpy()).astype(np.uint64)
            wanted = mixed(keys.flatten().to_numpy().view(np.uint64) + owner * FACTOR)
            chosen = np.isin(mixed(key + row[at].astype(np.uint64) * FACTOR), wanted)
            at, key = at[chosen], key[chosen]
            doc = part.column("doc").to_numpy()[row[at]]
            place = at[:, None] + np.arange(1 - END, width + 1)
            inside = (place >= offsets[row[at]][:, None]) & (place < offsets[row[at] + 1][:, None])
            # Beyond its ends a text equals no other.
            beyond = mixed(mixed(doc.view(np.uint64))[:, None] + place.astype(np.uint64))
            around = np.where(inside, base[np.clip(place, 0, max(len(base) - 1, 0))], beyond).astype(np.uint16)
            size = 2 * around.shape[1]
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), len(at), [None, pa.py_buffer(around.tobytes())])
            yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(doc), packed.cast(pa.binary())], ["key", "doc", "around"])

    keys = signed.groupBy("doc").agg(F.collect_set("key").alias("keys"))
    return (_among(docs.select("doc", "text"), signed.select("doc")).join(keys, "doc").select("doc", "text", "keys")
            .mapInArrow(run, "key bigint, doc bigint, around binary"))


def partners(code: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each row the first row with the same ``code`` and another ``doc``, or else the last; without any, ``len(doc)``.

    Rows are in the order of ``doc``.
    """
    group, names = pd.factorize(code)
    rows = np.arange(len(doc))
    first, last = np.empty((2, len(names)), np.int64)
    first[group[::-1]] = rows[::-1]
    last[group] = rows
    found = np.where(doc[first[group]] != doc, first[group], last[group])
    return np.where(doc[found] != doc, found, len(doc))


def alike(key: np.ndarray, doc: np.ndarray, around: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of documents with the same key and ``width`` shingles that are equal but for one gap.

    Every document that has such a counterpart is in a pair.  A gap holds a word that differs, is missing
    or was added, or up to seven neighbouring words that differ.  Rows are in the order of ``doc``.
    """
    sums = np.zeros((around.shape[1] + 1, len(doc)), np.uint64)
    np.cumsum(mixed(around.T.astype(np.uint64) + np.uint64(1)), axis=0, out=sums[1:])
    seed = mixed(key.view(np.uint64))

    def code(start: int, gap: int, after: int, stop: int) -> np.ndarray:
        return mixed(sums[gap] - sums[start] + seed) * FACTOR + sums[stop] - sums[after]

    twice = np.repeat(doc, 2)
    for start in range(END):
        stop = start + width
        for size in GAPS:
            found = np.full(len(doc), len(doc))
            for gap in range(start + 1, stop - size):
                found = np.minimum(found, partners(code(start, gap, gap + size, stop), doc))
            yield doc[found < len(doc)], doc[found[found < len(doc)]]
        found = np.full(len(twice), len(twice))
        for gap in range(start + 1, stop - SHINGLE):
            both = np.stack([code(start, gap, gap + SHINGLE - 1, stop), code(start, gap, gap + SHINGLE, stop + 1)], axis=1)
            found = np.minimum(found, partners(both.ravel(), twice))
        yield twice[found < len(twice)], twice[found[found < len(twice)]]


def _alike(surroundings: DataFrame, width: int) -> DataFrame:
    """``doc, kin``: documents whose texts around a signature are ``alike``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_keys(batches):
            part = part.sort_by("doc")
            around = np.frombuffer(b"".join(part.column("around").to_pylist()), np.uint16).reshape(part.num_rows, -1)
            if part.num_rows:
                found = alike(part.column("key").to_numpy(), part.column("doc").to_numpy(), around, width)
                pairs = np.unique(np.sort(np.concatenate([np.stack(p) for p in found], axis=1), axis=0), axis=1)
                yield pa.record_batch([pa.array(pairs[1]), pa.array(pairs[0])], ["doc", "kin"])

    return surroundings.repartition("key").sortWithinPartitions("key").mapInArrow(run, "doc bigint, kin bigint")


def _among(docs: DataFrame, numbers: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc`` is in the one column of ``numbers``, and a few others at most.

    Texts without a partner are thus left out before they are sent anywhere.
    """
    cells = docs.sparkSession.sparkContext.broadcast(key_filter(numbers))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(cells.value, batch.column("doc").to_numpy().view(np.uint64))))

    return docs.mapInArrow(run, docs.schema)


def shared_passages(a: np.ndarray, b: np.ndarray, width: int,
                    min_similarity: float) -> Iterator[tuple[int, int, int, int, float]]:
    """``first, last, first_b, last_b, similarity`` of the passages that two shingle lists share.

    Starts from all shingles of ``a`` that ``b`` has too and parts them at the widest
    gap until each run is similar enough to its counterpart or too short.
    """
    # Small numbers stand for the shingles, so that a set of them is an array of marks.
    names, codes = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = codes[:len(a)], codes[len(a):]

    def marks(chosen: np.ndarray) -> np.ndarray:
        out = np.zeros(len(names), bool)
        out[chosen] = True
        return out

    todo = [np.flatnonzero(marks(b)[a])]
    while todo:
        run = todo.pop()
        if not len(run) or run[-1] - run[0] + 1 < width:
            continue
        first, last = int(run[0]), int(run[-1])
        if len(run) >= min_similarity * (last - first + 1):
            x = marks(a[first:last + 1])
            other = np.flatnonzero(x[b])
            cuts = np.flatnonzero(np.diff(other) > 2 * SHINGLE) + 1
            other = max(np.split(other, cuts), key=len) if len(cuts) else other
            y = marks(b[other[0]:other[-1] + 1])
            similarity = int(np.count_nonzero(x & y)) / int(np.count_nonzero(x | y))
            if similarity >= min_similarity and other[-1] - other[0] + 1 >= min_similarity * width:
                yield first, last, int(other[0]), int(other[-1]), similarity
                continue
        gaps = np.diff(run)
        if gaps.max() > 1:
            cut = int(np.argmax(gaps)) + 1
            todo += [run[:cut], run[cut:]]


def repeated_passages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50,
                      min_similarity: float = 0.8) -> DataFrame:
    """``id_col, first_word, n_words, found_in, similarity``: passages of a document that another document has too.

    ``found_in`` is the smallest id of a document the passage was compared with;
    words count from 0.  Every document holding a repeated passage has a row, the
    first one included.  Rows with the same id count as one document, so repeated
    rows add nothing.  Passages repeated within one document only, null and short
    texts, rows without an id and empty tables give no rows.
    """
    width = min_words - SHINGLE + 1
    number = F.col("id").cast("long") if isinstance(df.schema[id_col].dataType, IntegralType) else F.xxhash64("id")
    docs = (df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL AND text != ''")
            .withColumn("doc", number))
    linked = saved(_linked(_signed(docs, width)), "passage-links")
    others = _alike(_surroundings(docs, linked.where("kin IS NULL").select("doc", "key"), width), width)
    pairs = saved(linked.where("kin IS NOT NULL").select("doc", "kin").unionByName(others).distinct(), "passage-pairs")
    kin = _among(docs, pairs.select("kin")).toDF("kin_id", "kin_text", "kin")
    texts = pairs.join(_among(docs, pairs.select("doc")), "doc").join(kin, "kin")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            (a, _, ends), (b, _, kin_ends) = (text_shingles(part.column(c)) for c in ("text", "kin_text"))
            own, found = [], []
            for k in range(part.num_rows):
                for passage in shared_passages(a[ends[k]:ends[k + 1]], b[kin_ends[k]:kin_ends[k + 1]], width, min_similarity):
                    own.append(k)
                    found.append(passage)
            at = pa.array(own, pa.int64())
            ids, kin_ids = part.column("id").take(at), part.column("kin_id").take(at)
            first, last, kin_first, kin_last, similarity = np.array(found, float).reshape(-1, 5).T
            for one, other, start, end in ((ids, kin_ids, first, last), (kin_ids, ids, kin_first, kin_last)):
                yield pa.record_batch([one, pa.array(start.astype(np.int64)), pa.array((end - start).astype(np.int64) + SHINGLE),
                                       other, pa.array(similarity)], ["id", "first_word", "n_words", "kin", "similarity"])

    kind = docs.schema["id"].dataType.simpleString()
    return (texts.select("id", "kin_id", "text", "kin_text")
            .mapInArrow(compare, f"id {kind}, first_word bigint, n_words bigint, kin {kind}, similarity double")
            .groupBy("id", "first_word", "n_words").agg(F.min("kin").alias("found_in"), F.max("similarity").alias("similarity"))
            .withColumnRenamed("id", id_col))
