"""A training mixture: every source in the share that its weight asks for, in shuffled blocks.

1. The words of each source are packed end to end into blocks of a fixed length.
2. A source's weight gives its target, the number of words to take from it.  Targets above
   ``max_repeats`` times a source are cut there, and the rest is shared out anew.
3. Every output shard draws from a multinomial distribution how many of its slots each source
   fills, in proportion to what the sources still owe, so that all of them end at their targets.
4. The slots of a source lead through a pseudorandom permutation of its blocks, another one for
   each repetition, so no block is taken twice before all are taken once.
5. Slots and blocks are joined by source and block number.

Everything follows from a seed and the rows' contents, so a rerun gives the same mixture.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.llm.texts import mixed, words_of
from procura.session import saved

# Words in a block, output shards, and rows whose places in a source are worked out together.
BLOCK = 64
SHARDS = 1024
PACKED_ROWS = 10_000


@dataclass
class Mixture:
    """What is taken from where.

    ``rows``: ``row_key, id, source, source_no, size, start``, one per document; ``start`` is the place of
    its first word among those of its source.
    ``taken``: ``shard, slot, source_no, start, first_word, n_words``, the stretch of a document in a slot.
    ``sources``: ``source_no, source_size, target``.
    """

    rows: DataFrame
    taken: DataFrame
    sources: DataFrame


def targets(sizes: list[int], weights: list[float], max_repeats: int = 3) -> list[float]:
    """Words to take from each source: all words shared by weight, at most ``max_repeats`` times a source's own."""
    out = [0.0] * len(sizes)
    free, left = [k for k in range(len(sizes)) if weights[k] > 0], sum(sizes)
    while free:
        share = sum(weights[k] for k in free)
        for k in free:
            out[k] = left * weights[k] / share
        above = [k for k in free if out[k] > max_repeats * sizes[k]]
        if not above:
            break
        for k in above:
            out[k] = float(max_repeats * sizes[k])
            left -= max_repeats * sizes[k]
        free = [k for k in free if k not in above]
    return out


def slot_numbers(size: int, target: float, block: int) -> int:
    """Slots that bring a source's taken words to its target: whole repetitions, then single blocks."""
    if not size:
        return 0
    repeats = int(target // size)
    return repeats * -(-size // block) + round((target - repeats * size) / block)


def drawn(slots: list[int], shards: int, seed: int) -> np.ndarray:
    """How many slots each source fills in each shard, one row a shard; the columns add up to ``slots``."""
    rng = np.random.default_rng(seed)
    left = np.array(slots, np.int64)
    out = np.zeros((shards, len(left)), np.int64)
    for k in range(shards - 1):
        room = int(left.sum()) // (shards - k)
        while room:
            take = np.minimum(rng.multinomial(room, left / left.sum()), left)
            out[k] += take
            left -= take
            room -= int(take.sum())
    out[-1] = left
    return out


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where each index goes in the permutation of 0 to ``size - 1`` that ``key`` names.

    A Feistel network shuffles the next power of four; a number outside goes through it again.
    """
    half = (np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2)
    low = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        x, h, m = out[todo], half[todo], low[todo]
        left, right = x >> h, x & m
        for turn in range(4):
            left, right = right, left ^ (mixed(right + mixed(key[todo] + np.uint64(turn))) & m)
        out[todo] = left << h | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _slots(spark, counts: np.ndarray, blocks: list[int], seed: int) -> DataFrame:
    """``shard, slot, source_no, block`` for every slot of the output."""
    shard, source = np.nonzero(counts)
    n = counts[shard, source]
    before = (np.cumsum(counts, axis=0) - counts)[shard, source]
    slot = (np.cumsum(counts, axis=1) - counts)[shard, source]
    runs = pa.table({"shard": shard, "source_no": source, "slot": slot, "before": before, "n": n,
                     "blocks": np.array(blocks, np.int64)[source]})

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, source, slot, turn, size = (x.to_numpy() for x in batch.columns)
            key = mixed(np.uint64(seed) + mixed(source.astype(np.uint64) + (turn // size).astype(np.uint64) * np.uint64(1 << 32)))
            yield pa.record_batch([batch.column(0), batch.column(2), batch.column(1), pa.array(permuted(turn % size, size, key))],
                                  ["shard", "slot", "source_no", "block"])

    k = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)).alias("k")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    single = (spark.createDataFrame(runs).repartition(partitions, "shard", "source_no").select("*", k)
              .select("shard", "source_no", F.col("slot") + F.col("k"), F.col("before") + F.col("k"), "blocks"))
    return single.mapInArrow(place, "shard bigint, slot bigint, source_no bigint, block bigint")


def row_key(id_col: str, text_col: str):
    """A hash of a row's id and text, which orders the documents of a source."""
    return F.xxhash64(id_col, text_col).alias("row_key")


def _packed(df: DataFrame, id_col: str, text_col: str, source_col: str) -> tuple[DataFrame, list[tuple[str | None, int]]]:
    """The rows with their place among the words of their source, and each source's size, null last."""
    size = F.greatest(F.coalesce(F.size(words_of(F.col(text_col))), F.lit(0)), F.lit(0)).cast("bigint")
    sizes = saved(df.select(row_key(id_col, text_col), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                            size.alias("size")), "document-sizes")
    # Sources are what a mixture is configured by, so there are few of them, whatever the number of documents.
    found = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    sources = sorted(((r.source, r.size) for r in found), key=lambda x: (x[0] is None, x[0]))
    parts = 1 + sum(r.n for r in found) // PACKED_ROWS
    numbers = df.sparkSession.createDataFrame([(k, s) for k, (s, _) in enumerate(sources)], f"source_no bigint, name {sizes.schema['source'].dataType.simpleString()}")
    rows = sizes.join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("name"))).drop("name") \
        .withColumn("part", F.pmod("row_key", F.lit(parts)))
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("source_no", "part").agg(F.sum("size").alias("part_size")).select(
        "source_no", "part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source_no", "part").orderBy("row_key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(offsets, ["source_no", "part"])
    return saved(placed.select("row_key", "id", "source", "source_no", "size",
                               (F.col("offset") + F.col("inside")).alias("start")), "packed-documents"), sources


def mix(df: DataFrame, weights: dict[str | None, float], id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", max_repeats: int = 3, block: int = BLOCK, shards: int = SHARDS, seed: int = 7) -> Mixture:
    """Mix the words of all texts by the ``weights`` of their sources; sources without a weight are left out.

    The mixture has as many words as ``df``, unless ``max_repeats`` forbids it.  A source misses its
    target by one block at most.  Rows without a source form one of their own, named None.  Null and
    empty texts have no words.  Repeated rows count each time.
    """
    rows, sources = _packed(df, id_col, text_col, source_col)
    sizes = [size for _, size in sources]
    wanted = targets(sizes, [weights.get(name, 0) for name, _ in sources], max_repeats)
    counts = drawn([slot_numbers(n, t, block) for n, t in zip(sizes, wanted)], shards, seed)
    slots = _slots(df.sparkSession, counts, [-(-n // block) for n in sizes], seed)

    first, end = F.col("start"), F.col("start") + F.col("size")
    own = F.explode(F.sequence(F.floor(first / block), F.floor((end - 1) / block))).alias("block")
    stretches = rows.where("size > 0").select("source_no", "start", "size", own)
    begin, stop = F.greatest(first, F.col("block") * block), F.least(end, (F.col("block") + 1) * block)
    # Both sides unfold into far more rows than Spark expects from the tables behind them, so neither may be broadcast.
    taken = stretches.join(slots.hint("merge"), ["source_no", "block"]).select(
        "shard", "slot", "source_no", "start", (begin - first).alias("first_word"), (stop - begin).alias("n_words"))
    table = df.sparkSession.createDataFrame([(k, n, t) for k, (n, t) in enumerate(zip(sizes, wanted))],
                                            "source_no bigint, source_size bigint, target double")
    return Mixture(rows, taken, table)


def taken_words(mixture: Mixture) -> DataFrame:
    """``id, size, source_size, target, taken`` per document: its words, its source's, and how many the mixture takes."""
    taken = mixture.taken.groupBy("source_no", "start").agg(F.sum("n_words").alias("taken"))
    # Documents without words start where the next one does, so they take no part in the join.
    start = F.when(F.col("size") > 0, F.col("start")).alias("start")
    return (mixture.rows.select("id", "source_no", "size", start).join(taken, ["source_no", "start"], "left")
            .join(F.broadcast(mixture.sources), "source_no")
            .select("id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")))


def mixed_texts(df: DataFrame, mixture: Mixture, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``shard, slot, text``: the words of every slot of the output, joined by spaces."""
    texts = df.select(row_key(id_col, text_col), words_of(F.col(text_col)).alias("words")).dropDuplicates(["row_key"])
    stretches = mixture.taken.join(mixture.rows.where("size > 0").select("row_key", "source_no", "start"), ["source_no", "start"])
    words = stretches.join(texts, "row_key").select(
        "shard", "slot", F.struct("start", F.expr("slice(words, cast(first_word + 1 as int), cast(n_words as int))").alias("words")).alias("part"))
    ordered = F.array_sort(F.collect_list("part"))
    return words.groupBy("shard", "slot").agg(ordered.alias("parts")).select(
        "shard", "slot", F.array_join(F.flatten(F.transform("parts", lambda p: p["words"])), " ").alias("text"))
