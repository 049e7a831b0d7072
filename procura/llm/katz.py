"""A word bigram model with Katz back-off, counted over the whole corpus.

Tokens are the words of a text with A-Z in lower case, then one end.  Counts seen up
to ``SMALL`` times are discounted by Good and Turing's estimate, and what a context
saves that way goes to the words never seen after it, in proportion to their own
probability.  The back-off weight divides the saved mass by exactly the probability
of those words, so each context's distribution sums to one.

Every word has bigrams of its own, as context and as next word, however rare it is;
all unknown words together have the mass saved on single words.  How often something
occurs only decides where it is looked up.  Tasks hold the words more frequent than
one token in a million and the bigrams of such words more frequent than one in five
million: at most a million and five million, however large the corpus.  All others
are looked up by a join with the count tables, where no key is frequent enough to
skew it.

A count table holds, for each key, what knowing it adds to a score; a text's score is
the sum over its tokens as if nothing were known, plus what the join finds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.llm.texts import mixed, slices, word_hashes, words_of
from procura.session import saved

SMALL = 5
FREQUENT_WORD = 1e-6
FREQUENT_PAIR = 2e-7
ADDED = 0.1
# Marks the ids of words that tasks do not hold.
RARE = np.uint64(1 << 63)


def discounts(seen: dict[int, int]) -> np.ndarray:
    """Katz's discount factor of the counts 0..SMALL, from how many things were seen 1..SMALL+1 times.

    Where the numbers are too few or too uneven for a factor between 0 and 1, larger
    counts are not discounted and single ones keep half.
    """
    n = [seen.get(r, 0) for r in range(SMALL + 2)]
    out = np.ones(SMALL + 1)
    if all(n[1:]):
        r = np.arange(1, SMALL + 1)
        top = (SMALL + 1) * n[SMALL + 1] / n[1]
        out[1:] = ((r + 1) * np.array(n[2:]) / (r * np.array(n[1:-1])) - top) / (1 - top) if top != 1 else 0
    if not all(n[1:]) or not ((out[1:] > 0) & (out[1:] <= 1)).all():
        out[1:] = 1
        out[1] = 0.5
    return out


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= SMALL, factors[np.minimum(counts, SMALL)], 1.0)


@dataclass
class Words:
    """Frequent words by sorted hash with their counts, and what scoring needs of all others.

    Ids: k + 1 for the k-th frequent word, then the end, then the start (only ever a
    context).  All other words have negative ids made of their hashes.  In arrays by
    id they share place 0, which holds what is true of unknown words.
    """

    hashes: np.ndarray
    counts: np.ndarray
    ends: int
    total: int
    distinct: int
    factors: np.ndarray
    unknown: float

    @property
    def end(self) -> int:
        return len(self.hashes) + 1

    def ids(self, words: np.ndarray) -> np.ndarray:
        rare = (words | RARE).view(np.int64)
        if not len(self.hashes):
            return rare
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, at + 1, rare)

    def share(self, counts: np.ndarray) -> np.ndarray:
        """Probability of a single word by its count, before any context."""
        return discounted(counts, self.factors) / self.total * (1 - self.unknown) / self._known

    def finish(self, known: float) -> "Words":
        """``known`` is the sum of all discounted counts over the total."""
        self._known = known
        inner = self.share(np.append(self.counts, self.ends))
        self.probability = np.concatenate([[self.unknown], inner])
        return self

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + ADDED) / (self.total + ADDED * (self.distinct + 1)))


def _pairs(part: pa.RecordBatch, words: Words):
    """Word hashes, word ids with an end after each text, contexts, and each token's row."""
    hashes, offsets = word_hashes(part.column("text"))
    lengths = np.diff(offsets)
    stops = offsets[1:] + np.arange(len(lengths))
    ids = np.full(len(hashes) + len(lengths), words.end, np.int64)
    plain = np.ones(len(ids), bool)
    plain[stops] = False
    ids[plain] = words.ids(hashes)
    before = np.append(words.end + 1, ids[:-1])
    before[stops - lengths] = words.end + 1
    return hashes, ids, before, np.repeat(np.arange(len(lengths)), lengths + 1), plain


def _keys(before: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return mixed(mixed(before.astype(np.uint64) + np.uint64(0x632BE59BD9B4E019)) + ids.astype(np.uint64))


def _place(ids: np.ndarray) -> np.ndarray:
    """Where arrays by id hold a word: all rare ones share place 0."""
    return np.maximum(ids, 0)


def _counted(docs: DataFrame, make, columns: str) -> DataFrame:
    """Sums of ``n`` by the other columns, from arrays that ``make`` draws from each slice of texts."""
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.record_batch([pa.array(x) for x in make(part)], [*names, "n"])

    return docs.mapInArrow(run, f"{columns}, n bigint").groupBy(*names).agg(F.sum("n").alias("n"))


def _seen(counts: DataFrame) -> dict[int, int]:
    return {r.n: r["count"] for r in counts.where(F.col("n") <= SMALL + 1).groupBy("n").count().collect()}


def count_words(texts: DataFrame) -> tuple[Words, DataFrame]:
    """The ``Words`` of ``texts(text)`` and the table ``word, n`` of all words."""
    def make(part):
        word, n = np.unique(word_hashes(part.column("text"))[0], return_counts=True)
        return word.view(np.int64), n

    table = saved(_counted(texts, make, "word bigint"), "word-counts")
    ends = texts.count()
    all_, distinct = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    total, distinct, seen = all_ + ends, distinct + (ends > 0), _seen(table)
    frequent = table.where(F.col("n") >= FREQUENT_WORD * total).toArrow()
    hashes = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    factors = discounts(seen)
    saving = sum(seen.get(r, 0) * r * (1 - factors[r]) for r in range(1, SMALL + 1))
    known = (total - saving) / total if total else 1.0
    if ends <= SMALL and ends:
        known -= ends * (1 - factors[ends]) / total
    words = Words(hashes[order], frequent["n"].to_numpy()[order], ends, max(total, 1), distinct, factors,
                  max(1 - known, 1 / (total + 1)))
    return words.finish(known), table


@dataclass
class Contexts:
    """By word id of the context: what a count is divided by, the weight of unseen words, and whether small counts are discounted."""

    total: np.ndarray
    weight: np.ndarray
    discounted: np.ndarray


def _context_sums(pairs: DataFrame, words: Words, factors: np.ndarray) -> DataFrame:
    """``before, n, saved, seen``: the count of each context, what discounting saves of it, and the probability of the words seen after it.

    ``pairs`` has the columns ``before, id, n``, and ``share``, the probability of the next word, where that may be rare.
    """
    shared = pairs.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, id_, n = (batch.column(c).to_numpy() for c in ("before", "id", "n"))
            share = shared.value.probability[_place(id_)]
            if "share" in batch.schema.names:
                share = np.where(id_ < 0, batch.column("share").to_numpy(), share)
            own, at = np.unique(before, return_inverse=True)
            sums = [np.bincount(at, x, len(own)) for x in (n, n - discounted(n, factors), share)]
            yield pa.record_batch([pa.array(own.astype(np.int64)), *map(pa.array, sums)], ["before", "n", "saved", "seen"])

    return (pairs.mapInArrow(run, "before bigint, n double, saved double, seen double").groupBy("before")
            .agg(*[F.sum(c).alias(c) for c in ("n", "saved", "seen")]))


def _backed_off(n: np.ndarray, spared: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``total, weight, discounted`` of ``Contexts`` from the sums of each context."""
    rest = 1 - seen
    full, stuck = rest < 1e-9, (spared < 1e-9) & (rest >= 1e-9)
    return n + stuck, np.where(full, 1, np.where(stuck, 1, spared) / (n + stuck) / np.where(full, 1, rest)), ~full


def weigh_contexts(pairs: DataFrame, words: Words, factors: np.ndarray) -> Contexts:
    """Exactly normalised back-off weights of frequent words from the table ``before, id, n``."""
    rows = _context_sums(pairs, words, factors).toArrow()
    at, *sums = (rows[c].to_numpy() for c in ("before", "n", "saved", "seen"))
    out = Contexts(np.ones(words.end + 2), np.ones(words.end + 2), np.ones(words.end + 2, bool))
    out.total[at], out.weight[at], out.discounted[at] = _backed_off(*sums)
    return out


def _rare_contexts(pairs: DataFrame, words: Words, factors: np.ndarray) -> DataFrame:
    """``before, total, weight, discounted``: the same for contexts that tasks do not hold."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _backed_off(*(batch.column(c).to_numpy() for c in ("n", "saved", "seen")))
            yield pa.record_batch([batch.column("before"), *map(pa.array, found)], ["before", "total", "weight", "discounted"])

    return _context_sums(pairs, words, factors).mapInArrow(run, "before bigint, total double, weight double, discounted boolean")


def _gain(n, factors: np.ndarray, total, weight, is_discounted, share):
    return np.log10(np.where(is_discounted, discounted(n, factors), n) / total) - np.log10(weight * share)


def gain(words: Words, contexts: Contexts, factors: np.ndarray, before, ids, n) -> np.ndarray:
    """What having seen a pair of frequent words ``n`` times adds to the logarithm of backing off."""
    return _gain(n, factors, contexts.total[before], contexts.weight[before], contexts.discounted[before], words.probability[ids])


def score_texts(df: DataFrame, trained_on: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``df``.

    The model learns from the rows for which ``trained_on`` holds.  ``score`` is its
    log10 probability of the text; ``base_score`` is that of single words whose
    counts are raised by 0.1, where ``n_known`` tokens occur in the training texts.
    Null texts count as empty: they have one token, the end.  Rows repeated with the
    same id and text are scored once and returned as often as they came.  Without any
    training text, all tokens are one and the same unknown token, so both scores are 0.
    """
    spark = df.sparkSession
    docs = df.select(F.xxhash64(id_col, text_col).alias("row_key"), F.col(id_col).alias("id"),
                     F.col(text_col).alias("text"), F.coalesce(trained_on, F.lit(False)).alias("train"))
    train = docs.where("train").select("text")
    words, word_counts = count_words(train)
    if not words.ends:
        size = F.greatest(F.coalesce(F.size(words_of(F.col("text"))), F.lit(0)), F.lit(0)) + 1
        nothing = [F.lit(0).cast(kind).alias(name) for name, kind in (
            ("n_known", "long"), ("train_tokens", "long"), ("base_score", "double"), ("score", "double"))]
        return docs.select(F.col("id").alias(id_col), size.cast("long").alias("n_tokens"), *nothing)
    known_words = spark.sparkContext.broadcast(words)

    def make(part):
        _, ids, before, _, _ = _pairs(part, known_words.value)
        _, one, n = np.unique(_keys(before, ids), return_index=True, return_counts=True)
        return before[one], ids[one], n

    def shares(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = known_words.value
        for batch in batches:
            word, n = (batch.column(c).to_numpy() for c in ("word", "n"))
            yield pa.record_batch([pa.array((word.view(np.uint64) | RARE).view(np.int64)), batch.column("word"), batch.column("n"),
                                   pa.array(words.share(n))], ["id", "word", "n", "share"])

    counted = saved(_counted(train, make, "before bigint, id bigint"), "pair-counts")
    factors = discounts(_seen(counted))
    rare_words = word_counts.where(F.col("n") < FREQUENT_WORD * words.total).mapInArrow(
        shares, "id bigint, word bigint, n bigint, share double")
    to_rare = saved(counted.where("id < 0").join(rare_words.select("id", "share"), "id"), "rare-pairs")
    pairs = counted.where("id >= 0").withColumn("share", F.lit(0.0)).unionByName(to_rare)
    contexts = weigh_contexts(pairs.where("before >= 0"), words, factors)
    rare_contexts = saved(_rare_contexts(pairs.where("before < 0"), words, factors), "rare-contexts")
    held = (F.col("n") >= max(SMALL + 1, FREQUENT_PAIR * words.total)) & (F.col("before") >= 0) & (F.col("id") >= 0)
    frequent = counted.where(held).toArrow()
    before, ids, n = (frequent[c].to_numpy() for c in ("before", "id", "n"))

    keys, gains = _keys(before, ids), gain(words, contexts, factors, before, ids, n)
    order = np.argsort(keys)
    model = spark.sparkContext.broadcast((words, contexts, factors, keys[order], gains[order]))

    def tokens(part):
        words, contexts, _, keys, gains = model.value
        hashes, ids, before, row, plain = _pairs(part, words)
        pair = _keys(before, ids)
        at = np.minimum(np.searchsorted(keys, pair), max(len(keys) - 1, 0))
        known = keys[at] == pair if len(keys) else np.zeros(len(pair), bool)
        return words, contexts, hashes, ids, before, row, plain, pair, known, gains[at] if len(keys) else np.zeros(len(pair))

    def local(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words, contexts, _, ids, before, row, _, _, known, gains = tokens(part)
            score = np.log10(contexts.weight[_place(before)] * words.probability[_place(ids)]) + np.where(known, gains, 0)
            counts = np.concatenate([[0], words.counts, [words.ends]])[_place(ids)]
            n = part.num_rows
            yield pa.record_batch(
                [part.column("row_key"), part.column("id"), pa.array(np.bincount(row, minlength=n)),
                 pa.array(np.bincount(row, counts > 0, n).astype(np.int64)),
                 pa.array(np.bincount(row, words.base(counts), n)), pa.array(np.bincount(row, score, n))],
                ["row_key", "id", "n_tokens", "n_known", "base_score", "score"])

    def lookups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            _, _, hashes, ids, _, row, plain, pair, known, _ = tokens(part)
            rare = ids[plain] < 0
            key = np.concatenate([pair[~known], hashes[rare]]).view(np.int64)
            own = np.concatenate([row[~known], row[plain][rare]])
            yield pa.record_batch([part.column("row_key").take(pa.array(own)), pa.array(key)], ["row_key", "key"])

    def pair_gains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, contexts, factors = model.value[:3]
        for batch in batches:
            before, ids, n, share, *own = (batch.column(c).to_numpy(zero_copy_only=False) for c in (
                "before", "id", "n", "share", "total", "weight", "discounted"))
            at = _place(before)
            context = [np.where(before < 0, x, y[at]) for x, y in zip(own, (contexts.total, contexts.weight, contexts.discounted))]
            gains = _gain(n, factors, *context, np.where(ids < 0, share, words.probability[_place(ids)]))
            yield pa.record_batch([pa.array(_keys(before, ids).view(np.int64)), pa.array(np.zeros(len(n), np.int32)),
                                   pa.array(gains.astype(np.float32))], ["key", "n", "gain"])

    kind = docs.schema["id"].dataType.simpleString()
    others = pairs.where(~held)
    after_frequent = others.where("before >= 0").select("*", F.lit(1.0).alias("total"), F.lit(1.0).alias("weight"), F.lit(True).alias("discounted"))
    # A rare word is also the context of the token after it, so its row brings the weight of backing off from it.
    word_gains = rare_words.join(rare_contexts.withColumnRenamed("before", "id"), "id").select(
        F.col("word").alias("key"), F.col("n").cast("int").alias("n"),
        F.log10(F.col("share") / float(words.unknown) * F.col("weight")).cast("float").alias("gain"))
    table = (after_frequent.unionByName(others.where("before < 0").join(rare_contexts, "before"))
             .mapInArrow(pair_gains, "key bigint, n int, gain float").unionByName(word_gains))
    is_word = F.col("n") > 0
    base = F.log10((F.col("n") + ADDED) / ADDED)
    found = (docs.mapInArrow(lookups, "row_key bigint, key bigint").join(table, "key").groupBy("row_key")
             .agg(F.sum(is_word.cast("long")).alias("more_known"), F.sum(F.when(is_word, base)).alias("more_base"),
                  F.sum(F.col("gain").cast("double")).alias("more_score")))
    rows = docs.mapInArrow(local, f"row_key bigint, id {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
    alike = rows.groupBy(*rows.columns).count()

    def total(column: str, more: str) -> Column:
        return (F.col(column) + F.coalesce(F.col(more) / F.col("count"), F.lit(0))).alias(column)

    return (alike.join(found, "row_key", "left")
            .select(F.explode(F.sequence(F.lit(1), F.col("count"))), F.col("id").alias(id_col), "n_tokens",
                    total("n_known", "more_known").cast("long").alias("n_known"),
                    F.lit(words.total if words.ends else 0).cast("long").alias("train_tokens"),
                    total("base_score", "more_base"), total("score", "more_score")).drop("col"))


