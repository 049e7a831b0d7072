"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint holds 64 majority votes over the hashes of its word
shingles, so that similar texts get fingerprints differing in few bits.  All
pairs of fingerprints within a Hamming distance are then linked, exactly:

1. A vantage-point tree, grown from a bounded sample of the fingerprints, parts
   the 64-bit space into shards: at each node, fingerprints closer to the
   vantage point than its radius go one way, the rest the other.
2. By the triangle inequality, two fingerprints within ``max_distance`` of each
   other can only be parted at a node if one of them lies that close to its
   boundary.  Such fingerprints also visit the other side, so every close pair
   meets in some shard.  The tree only decides where pairs meet; whatever the
   sample was, no pair is missed.
3. Each shard goes on splitting in the same way until groups are small enough
   to compare, and reports one link per fingerprint to the smallest member of
   its group, never all pairs.
4. The links of all shards join into components.

Equal fingerprints are one fingerprint throughout, so thousands of exact copies
cost no more than one text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.llm.texts import slices
from procura.operators.components import components_of_links
from procura.session import saved

SEED = 42
# Fingerprints that grow the tree, fingerprints a shard should hold, and fingerprints compared directly.
SAMPLE = 20_000
SHARD = 60_000
LEAF = 256


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64 bits; each is 1 if set in over half of the hashes of the text's word shingles (0 without words)."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), np.uint64)
    votes = np.zeros(64, np.int64)
    for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * votes > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view(np.uint64)[0])


def with_fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle: int = 3) -> DataFrame:
    """``id, row_key, fp`` for every row: a hash of id and text, and the fingerprint as a signed 64-bit number."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            prints = np.array([fingerprint(t, shingle) for t in part.column("text").to_pylist()], np.uint64)
            yield pa.record_batch([part.column("id"), part.column("row_key"), pa.array(prints.view(np.int64))],
                                  ["id", "row_key", "fp"])

    docs = df.select(F.col(id_col).alias("id"), row_key(id_col, text_col), F.col(text_col).alias("text"))
    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, row_key bigint, fp bigint")


def row_key(id_col: str, text_col: str) -> Column:
    """A hash of a row's id and text, which tells rows apart that share an id."""
    return F.xxhash64(id_col, text_col).alias("row_key")


def _distance(a: np.ndarray, b) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _split(prints: np.ndarray) -> tuple[np.uint64, int]:
    """A vantage point among distinct fingerprints and a radius with fingerprints on both sides."""
    point = prints[len(prints) // 2]
    return point, int(np.partition(_distance(prints, point), len(prints) // 2)[len(prints) // 2])


def grow(prints: np.ndarray, leaves: int) -> tuple | None:
    """A tree of ``(point, radius, inner, outer)`` with up to ``leaves`` leaves (None)."""
    if leaves < 2 or len(prints) < 2:
        return None
    point, radius = _split(prints)
    near = _distance(prints, point) < radius
    return point, radius, grow(prints[near], leaves // 2), grow(prints[~near], leaves // 2)


def _sides(prints, visiting, point, radius, reach):
    """Who goes to the inner and the outer side, and who does so as a visitor.

    A fingerprint at home goes to its own side; from the inner side, those within
    ``reach`` of the boundary also visit the outer one, which is enough for every
    pair to meet.  Visitors go wherever they may find a partner.
    """
    d = _distance(prints, point).astype(np.int64)
    inner = np.where(visiting, d < radius + reach, d < radius)
    outer = d >= radius - reach
    return (inner, visiting[inner]), (outer, visiting[outer] | (d[outer] < radius))


def route(tree: tuple | None, prints: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(shard, fingerprints, visiting)`` for every leaf of the tree that gets any."""
    todo = [(tree, 1, prints, np.zeros(len(prints), bool))]
    while todo:
        node, name, prints, visiting = todo.pop()
        if node is None or not len(prints):
            if len(prints):
                yield name, prints, visiting
            continue
        point, radius, *below = node
        for k, (side, guests) in enumerate(_sides(prints, visiting, point, radius, reach)):
            todo.append((below[k], 2 * name + k, prints[side], guests))


class _Groups:
    """Disjoint groups of 0..n-1, each named by its smallest member."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def of(self, x: np.ndarray) -> np.ndarray:
        while not np.array_equal(up := self.parent[x], x):
            x = up
        return x

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.of(a), self.of(b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))


def link_shard(prints: np.ndarray, visiting: np.ndarray, reach: int) -> np.ndarray:
    """For each fingerprint of a shard, the smallest one of its group.

    Links every pair within ``reach`` of which at least one is at home.
    """
    order = np.argsort(prints, kind="stable")
    prints, visiting = prints[order], visiting[order]
    groups = _Groups(len(prints))
    todo = [(np.arange(len(prints)), visiting)]
    while todo:
        at, guests = todo.pop()
        home = at[~guests]
        if not len(home):
            continue
        if len(home) <= LEAF:
            for rows in np.split(at, range(4096, len(at), 4096)):
                a, b = np.nonzero(_distance(prints[rows][:, None], prints[home][None, :]) <= reach)
                groups.link(rows[a], home[b])
            continue
        point, radius = _split(prints[home])
        for side, visitors in _sides(prints[at], guests, point, radius, reach):
            todo.append((at[side], visitors))
    out = np.empty_like(prints)
    out[order] = prints[groups.of(np.arange(len(prints)))]
    return out


def links_within(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints ``fp`` that connect all pairs within ``max_distance``."""
    spark = prints.sparkSession
    n = prints.count()
    sample = prints.orderBy(F.xxhash64("fp"), "fp").limit(SAMPLE).toPandas()["fp"].to_numpy(np.int64).view(np.uint64)
    leaves = 16
    while leaves * SHARD < n:
        leaves *= 2
    tree = spark.sparkContext.broadcast(grow(sample, leaves))

    def shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for name, there, visiting in route(tree.value, own, max_distance):
                yield pa.record_batch([pa.array(np.full(len(there), name)), pa.array(there.view(np.int64)),
                                       pa.array(visiting)], ["shard", "fp", "visiting"])

    def link(group: pd.DataFrame) -> pd.DataFrame:
        own = group["fp"].to_numpy(np.int64)
        low = link_shard(own.view(np.uint64), group["visiting"].to_numpy(bool), max_distance).view(np.int64)
        return pd.DataFrame({"a": own, "b": low})[own != low]

    return (prints.select("fp").mapInArrow(shard, "shard bigint, fp bigint, visiting boolean")
            .groupBy("shard").applyInPandas(link, "a bigint, b bigint"))


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_distance: int = 3) -> DataFrame:
    """``id_col, fp, component_id, is_first`` for every row of ``df``.

    ``component_id`` is the smallest id reachable over links between fingerprints
    that differ in at most ``max_distance`` bits, and ``is_first`` marks the row
    that stands for the component (with all exact repeats of that row).  Null,
    empty and blank texts have fingerprint 0 and are linked like any others.  Rows
    without an id belong to a component too, but name it only if it has no other.
    """
    return _marked(df, id_col, text_col, shingle, max_distance).select(
        F.col("id").alias(id_col), "fp", F.col("first.id").alias("component_id"),
        (F.col("row_key") == F.col("first.row_key")).alias("is_first"))


def _marked(df: DataFrame, id_col: str, text_col: str, shingle: int, max_distance: int) -> DataFrame:
    docs = saved(with_fingerprints(df, id_col, text_col, shingle), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row_key")).alias("first")
    prints = saved(docs.groupBy("fp").agg(first), "distinct-fingerprints")
    groups = components_of_links(links_within(prints, max_distance)).select(F.col("node").alias("fp"), "component")
    grouped = prints.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("first"))
    return docs.join(grouped.select("fp", "component").join(firsts, "component"), "fp")


def one_per_group(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                  max_distance: int = 3) -> DataFrame:
    """The rows of ``df``, all columns, without near duplicates: one row of each group stays, that of the smallest id."""
    marks = _marked(df, id_col, text_col, shingle, max_distance)
    keep = marks.where(F.col("row_key") == F.col("first.row_key")).select("row_key").distinct()
    rows = df.select(row_key(id_col, text_col), F.struct("*").alias("row"))
    return rows.join(keep, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
