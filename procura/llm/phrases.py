"""Phrases of two and three words that stand together more often than their parts suggest.

A phrase can only be frequent if every part of it is, so the corpus is searched level by level:

1. Pairs of neighbouring words are counted over the whole corpus, each word standing as 32 bits of
   its hash and all languages together.  Such a sum can only be too high, so no frequent pair is lost.
2. Triples are looked for only where both of their pairs may be frequent, and summed the same way.
3. The words, pairs and triples left are the candidates.  They are dealt by their first word into
   double-array tries of a bounded size, each built by the task that uses it.  One more reading of
   the texts sends every trie the phrases that begin with its words, summed up beforehand.  A task
   moves the states of all of them through its trie at once, a word at a time, and counts the
   accepting states per language.  These counts are exact.

Scores, absorbed phrases and ranks then follow from joins of the counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.llm.key_filter import key_filter, may_hold
from procura.llm.texts import flat_bytes, mixed, slices
from procura.session import saved

# Phrases in one trie, and words that a task gathers before it counts them.
TRIE_PHRASES = 1 << 17
GATHERED = 1 << 22
# Phrases that a row lists at most.
LISTED = 1 << 14

_INSIDE, _BLANK, _BREAK = range(3)
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = _BLANK
_KIND[[10, 11, 12, 13, *b".,;:!?"]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BASE = 0x9E3779B97F4A7C15
_LOW = np.uint64(0xFFFFFFFF)


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Words:
    """The words of a batch of texts, A-Z lower-cased, as arrays.

    ``hashes`` holds 64 bits per word, ``row`` the row each comes from, and ``next`` whether the
    following word belongs to the same piece of text, with no mark or line end between them.
    """

    def __init__(self, column: pa.Array):
        self.data, offsets = flat_bytes(column)
        kind = _KIND[self.data]
        edge = np.zeros(len(kind) + 1, bool)
        edge[offsets] = True
        inside = kind == _INSIDE
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | edge[1:-1]
        last[:-1] &= ~inside[1:] | edge[1:-1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.hashes = self._hashes()
        self.row = np.searchsorted(offsets, self.starts, side="right") - 1
        piece = np.cumsum(kind == _BREAK, dtype=np.int64)[self.starts] if len(kind) else self.starts
        self.next = np.zeros(len(self.starts), bool)
        self.next[:-1] = (piece[1:] == piece[:-1]) & (self.row[1:] == self.row[:-1])

    def _hashes(self) -> np.ndarray:
        """A polynomial in each word's bytes, taken from running sums, then scattered."""
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((_LOWER[self.data] + np.uint64(1)) * powers(_BASE, n), out=sums[1:])
        return mixed((sums[self.ends] - sums[self.starts]) * powers(pow(_BASE, -1, 1 << 64), n)[self.starts])

    def text(self, k: int) -> str:
        """Word ``k`` as text."""
        return self.data[self.starts[k]:self.ends[k]].tobytes().lower().decode()

    def pairs(self) -> np.ndarray:
        """For each word but the last, 32 bits of its hash and 32 bits of the next one's."""
        low = self.hashes & _LOW
        return (low[:-1] << np.uint64(32)) | low[1:]


def _slot(pairs: np.ndarray) -> np.ndarray:
    """What the filter of pairs looks at: bits of both words."""
    return pairs ^ (pairs >> np.uint64(37))


def _pair_sums(texts: DataFrame) -> DataFrame:
    """``pair, n`` for neighbouring words, to be summed."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in slices(batches):
            words = Words(part.column("text"))
            held.append(words.pairs()[words.next[:-1]])
            size += len(held[-1])
            if size > GATHERED:
                yield _summed(held)
                held, size = [], 0
        if held:
            yield _summed(held)

    return texts.mapInArrow(run, "pair bigint, n bigint")


def _summed(held: list[np.ndarray]) -> pa.RecordBatch:
    pairs, n = np.unique(np.concatenate(held), return_counts=True)
    return pa.record_batch([pa.array(pairs.view(np.int64)), pa.array(n)], ["pair", "n"])


def _triples_and_words(texts: DataFrame, cells) -> DataFrame:
    """Triples that consist of two possibly frequent pairs, and the words of such pairs.

    A triple is a row ``pair, third, n``; a word is a row with its ``word`` and, as ``pair``, its hash.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for part in slices(batches):
            words = Words(part.column("text"))
            if len(words.hashes) < 2:
                continue
            pairs = words.pairs()
            may = words.next[:-1] & may_hold(cells.value, _slot(pairs))
            at = np.flatnonzero(may[:-1] & may[1:])
            third = words.hashes[at + 2] & _LOW
            _, one, n = np.unique(mixed(pairs[at]) + third * np.uint64(_BASE), return_index=True, return_counts=True)
            yield _found(pairs[at][one], third[one], n, [None] * len(one))
            used = np.zeros(len(words.hashes), bool)
            used[:-1] = may
            used[1:] |= may
            own, one = np.unique(words.hashes[used], return_index=True)
            new = ~np.isin(own, seen)
            seen = np.union1d(seen, own) if len(seen) < GATHERED else own
            place = np.flatnonzero(used)[one[new]]
            yield _found(own[new], np.zeros(len(place), np.uint64), np.zeros(len(place), np.int64),
                         [words.text(k) for k in place])

    return texts.mapInArrow(run, "pair bigint, third bigint, n bigint, word string")


def _found(pair: np.ndarray, third: np.ndarray, n: np.ndarray, word: list) -> pa.RecordBatch:
    return pa.record_batch([pa.array(pair.view(np.int64)), pa.array(third.view(np.int64)), pa.array(n),
                            pa.array(word, pa.string())], ["pair", "third", "n", "word"])


def _number(*hashes: str) -> Column:
    """The number of a phrase, from the hashes of its words."""
    return F.xxhash64(*hashes)


def candidates(texts: DataFrame, min_count: int) -> DataFrame:
    """``phrase, a, b, c, text, size``: all phrases that may occur ``min_count`` times, and their words.

    ``phrase`` numbers a phrase, ``a, b, c`` are the hashes of its words (null beyond its size).
    """
    pairs = saved(_pair_sums(texts).groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count),
                  "word-pairs")
    slot = F.col("pair").bitwiseXOR(F.shiftright("pair", 37)).alias("slot")
    cells = texts.sparkSession.sparkContext.broadcast(key_filter(pairs.select(slot)))
    found = saved(_triples_and_words(texts, cells), "word-triples")
    words = saved(found.where(F.col("word").isNotNull()).groupBy(F.col("pair").alias("hash")).agg(F.min("word").alias("word"))
                  .withColumn("low", F.col("hash").bitwiseAND(0xFFFFFFFF)), "phrase-words")
    triples = (found.where(F.col("word").isNull()).groupBy("pair", "third").agg(F.sum("n").alias("n"))
               .where(F.col("n") >= min_count))

    def word(name: str) -> DataFrame:
        return words.select(F.col("hash").alias(name), F.col("word").alias(f"{name}_word"), F.col("low").alias(f"{name}_low"))

    first = F.shiftrightunsigned("pair", 32).alias("a_low")
    second = F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b_low")
    of_two = pairs.select(first, second).join(word("a"), "a_low").join(word("b"), "b_low")
    of_three = (triples.select(first, second, F.col("third").alias("c_low"))
                .join(word("a"), "a_low").join(word("b"), "b_low").join(word("c"), "c_low"))

    def phrases(df: DataFrame, *names: str) -> DataFrame:
        hashes = [F.col(x) if x in names else F.lit(None).cast("bigint").alias(x) for x in "abc"]
        return df.select(_number(*names).alias("phrase"), *hashes, F.concat_ws(" ", *[f"{x}_word" for x in names]).alias("text"),
                         F.lit(len(names)).alias("size"))

    return saved(phrases(word("a"), "a").unionByName(phrases(of_two, "a", "b"))
                 .unionByName(phrases(of_three, "a", "b", "c")), "phrases")


class Trie:
    """A double-array trie over words: the child of state ``s`` by digit ``d`` is ``base[s] + d`` if ``check`` there is ``s``.

    A word is looked up among the sorted hashes of the trie's words; its place there, in digits of
    eight bits, leads from state to state.  State 0 leads nowhere, and word ``k`` alone is state ``k + 1``.
    """

    def __init__(self, phrase: np.ndarray, words: np.ndarray):
        """``words`` holds the word hashes of each ``phrase`` in three columns, with ``valid`` ones masked in."""
        valid = ~np.ma.getmaskarray(words)
        self.phrase = phrase
        self.vocabulary = np.unique(np.asarray(words)[valid])
        place = np.searchsorted(self.vocabulary, np.asarray(words))
        n_words = len(self.vocabulary)
        self.width = max(1, (max(n_words - 1, 0).bit_length() + 7) // 8)
        node, n_nodes = place[:, 0], n_words
        ends, parents, digits = [(node[~valid[:, 1]], np.flatnonzero(~valid[:, 1]))], [], []
        at = np.flatnonzero(valid[:, 1])
        node = node[at]
        for level in (1, 2):
            for k in range(self.width):
                edges, node = np.unique(node * 256 + self._digit(place[at, level], k), return_inverse=True)
                parents.append(edges // 256)
                digits.append(edges % 256)
                node += n_nodes
                n_nodes += len(edges)
            more = valid[at, level + 1] if level < 2 else np.zeros(len(at), bool)
            ends.append((node[~more], at[~more]))
            at, node = at[more], node[more]
        self._pack(n_words, n_nodes, np.concatenate(parents), np.concatenate(digits), ends)

    def _digit(self, word: np.ndarray, k: int) -> np.ndarray:
        return word >> (8 * (self.width - 1 - k)) & 255

    def _pack(self, n_words: int, n_nodes: int, parents: np.ndarray, digits: np.ndarray, ends: list) -> None:
        """Find a base for every node; nodes are numbered in the order of the edges that lead to them."""
        order = np.argsort(parents, kind="stable")
        first = np.searchsorted(parents[order], np.arange(n_nodes + 1))
        start = max(n_words + 1, 256)
        base, size = bases(first, digits[order], start)
        state = np.zeros(n_nodes, np.int64)
        state[:n_words] = np.arange(1, n_words + 1)
        state[n_words:] = base[parents] + digits
        self.base, self.check, self.accepts = (np.full(size, x, np.int32) for x in (0, -1, -1))
        self.base[state] = base
        self.check[state[n_words:]] = state[parents]
        for node, number in ends:
            self.accepts[state[node]] = number

    def words(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word among the trie's, or -1."""
        if not len(self.vocabulary):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)

    def advance(self, state: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The states reached by one more word, 0 where there is none."""
        for k in range(self.width):
            to = self.base[state] + self._digit(word, k)
            state = np.where(self.check[to] == state, to, 0)
        return state

    def accepted(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(places, phrases)``: all phrases of one word, then of two, then of three, by where they begin."""
        word = self.words(words.hashes)
        at = np.flatnonzero(word >= 0)
        state = word[at] + 1
        for length in (1, 2, 3):
            found = self.accepts[state]
            yield at[found >= 0], found[found >= 0]
            on = words.next[at + length - 1] if length < 3 else np.zeros(len(at), bool)
            at, state = at[on], state[on]
            known = word[at + length] >= 0 if len(at) else on[:0]
            at, state = at[known], state[known]
            state = self.advance(state, word[at + length]) if len(at) else state
            at, state = at[state > 0], state[state > 0]


def bases(first: np.ndarray, digits: np.ndarray, start: int) -> tuple[np.ndarray, int]:
    """A base for each node, so that no two children share a slot, and the number of slots.

    Node ``k`` has the children ``digits[first[k]:first[k + 1]]``; slots below ``start`` are taken.
    Nodes with many children look for room one by one, the others all at once, again and again.
    """
    rng = np.random.default_rng(1)
    sizes = np.diff(first)
    base = np.zeros(len(sizes), np.int64)
    used = np.zeros(start + 2 * len(digits) + 1024, bool)
    used[:start] = True
    many = np.flatnonzero(sizes > 16)
    for node in many[np.argsort(-sizes[many], kind="stable")]:
        own, tries = digits[first[node]:first[node + 1]], 0
        while used[(at := int(rng.integers(start, len(used) - 256))) + own].any():
            tries += 1
            if tries % 32 == 0:
                used = np.concatenate([used, np.zeros(len(used) // 4 + 1024, bool)])
        base[node] = at
        used[at + own] = True
    left = np.flatnonzero((sizes > 0) & (sizes <= 16))
    while len(left):
        at, n = rng.integers(start, len(used) - 256, len(left)), sizes[left]
        begin = np.cumsum(n) - n
        child = np.arange(n.sum()) - np.repeat(begin - first[left], n)
        slot, own = np.repeat(at, n) + digits[child], np.repeat(np.arange(len(left)), n)
        holder = np.zeros(len(used), np.int32)
        holder[slot] = own
        fits = np.logical_and.reduceat(~used[slot] & (holder[slot] == own), begin)
        base[left[fits]] = at[fits]
        used[slot[fits[own]]] = True
        if 3 * fits.sum() < len(left):
            used = np.concatenate([used, np.zeros(len(used) // 4 + 1024, bool)])
        left = left[~fits]
    return base, len(used)


def _slots(a, b, c):
    """What the filter of phrases looks at, from the hashes of a phrase's words (0 beyond its end)."""
    return a ^ (b >> np.uint64(5)) ^ (c >> np.uint64(11))


def _occurrences(texts: DataFrame, cells, tries: int) -> DataFrame:
    """``lang, part, a, b, c, n``: how often the longest phrase begins at a word, by the hashes of its words, to be summed.

    Every word of the texts counts once.  Shorter phrases lead to longer ones, so they are not listed
    apart; words that no phrase begins with count together, as 0.  A row lists many phrases of one
    part, as a row for each would take longer to sort than to count.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for part in slices(batches):
            words = Words(part.column("text"))
            if not len(words.hashes):
                continue
            a, none = words.hashes, np.zeros(2, np.uint64)
            b = np.where(words.next, np.append(a[1:], none[:1]), none[0])
            c = np.where(words.next & np.append(words.next[1:], False), np.append(a[2:], none)[:len(a)], none[0])
            b = np.where(may_hold(cells.value, _slots(a, b, none[0])), b, none[0])
            c = np.where((b > 0) & may_hold(cells.value, _slots(a, b, c)), c, none[0])
            a = np.where((b > 0) | may_hold(cells.value, a), a, none[0])
            code = part.column("lang").dictionary_encode()
            lang = np.asarray(code.indices)[words.row]
            for k in np.unique(lang):
                own = lang == k
                found = _grouped(np.stack([a[own], b[own], c[own]]), np.ones(np.count_nonzero(own), np.int64))
                held.setdefault(code.dictionary[int(k)].as_py(), []).append(found)
                size += len(found[1])
            if size > GATHERED // 4:
                yield from _gathered(held, tries)
                held, size = {}, 0
        yield from _gathered(held, tries)

    return texts.mapInArrow(run, "lang string, part bigint, a array<bigint>, b array<bigint>, c array<bigint>, n array<bigint>")


def _grouped(words: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns of ``words``, and the sum of ``n`` for each."""
    key = mixed(mixed(words[0]) + words[1]) + words[2] * np.uint64(_BASE)
    order = np.argsort(key)
    first = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
    return words[:, order[first]], np.add.reduceat(n[order], first)


def _gathered(held: dict[str, list], tries: int) -> Iterator[pa.RecordBatch]:
    for lang, found in held.items():
        words, n = _grouped(np.concatenate([w for w, _ in found], axis=1), np.concatenate([n for _, n in found]))
        part = (words[0].view(np.int64) >> 32) % tries
        order = np.argsort(part, kind="stable")
        part, words, n = part[order], words[:, order].view(np.int64), n[order]
        cuts = np.union1d(np.flatnonzero(np.append(True, np.diff(part) != 0)), np.arange(0, len(n), LISTED))
        offsets = pa.array(np.append(cuts, len(n)).astype(np.int32))
        yield pa.record_batch([pa.array([lang] * len(cuts)), pa.array(part[cuts]),
                               *[pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (*words, n)]],
                              ["lang", "part", "a", "b", "c", "n"])


class Found:
    """Occurrences as a text of three words each, for a trie to read."""

    def __init__(self, words: np.ndarray):
        self.hashes = words.T.ravel()
        self.next = np.stack([words[1] > 0, words[2] > 0, np.zeros(words.shape[1], bool)]).T.ravel()


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, phrase, n`` from rows sorted by ``part, lang``.

    The phrases of a part come first, without a language, and with their numbers as ``n``.
    """
    part, lang, listed, trie, sums, total = None, None, [], None, None, 0

    def finished() -> Iterator[pa.RecordBatch]:
        if lang is not None:
            some = np.flatnonzero(sums)
            yield pa.record_batch([pa.array([lang] * (len(some) + 1)), pa.array([*trie.phrase[some].tolist(), None], pa.int64()),
                                   pa.array(np.append(sums[some], total))], ["lang", "phrase", "n"])

    for batch in batches:
        code = batch.column("lang").dictionary_encode()
        names = code.dictionary.to_pylist()
        lang_code = code.indices.fill_null(-1).to_numpy(zero_copy_only=False)
        parts = batch.column("part").to_numpy()
        cuts = np.flatnonzero((np.diff(parts) != 0) | (np.diff(lang_code) != 0)) + 1
        for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
            if start == stop:
                continue
            rows = batch.slice(start, stop - start)
            words = np.stack([rows.column(x).flatten().to_numpy() for x in "abc"]).view(np.uint64)
            n = rows.column("n").flatten().to_numpy()
            own = names[lang_code[start]] if lang_code[start] >= 0 else None
            if parts[start] != part or own != lang:
                yield from finished()
                if parts[start] != part:
                    part, listed, trie = parts[start], [], None
                lang, total = own, 0
                sums = None
            if own is None:
                listed.append((n, words))
                continue
            if trie is None:
                phrase = np.concatenate([np.zeros(0, np.int64), *(x for x, _ in listed)])
                known = np.concatenate([np.zeros((3, 0), np.uint64), *(w for _, w in listed)], axis=1).T
                trie, listed = Trie(phrase, np.ma.array(known, mask=known == 0)), []
            if sums is None:
                sums = np.zeros(len(trie.phrase), np.int64)
            total += int(n.sum())
            for at, found in trie.accepted(Found(words)):
                # Phrases begin with the first of each three words.
                begins = at % 3 == 0
                np.add.at(sums, found[begins], n[at[begins] // 3])
    yield from finished()


def phrase_counts(texts: DataFrame, phrases: DataFrame, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """``lang, phrase, n``: how often each candidate occurs per language; rows without a phrase add up to all words.

    Phrases and their occurrences are dealt by their first word into as many tries as hold them at
    ``trie_phrases`` each on average.  The texts are read once, however many tries there are.
    """
    spark = texts.sparkSession
    tries = max(-(-phrases.count() // trie_phrases), int(spark.conf.get("spark.sql.shuffle.partitions")))
    listed = phrases.select("phrase", *[F.coalesce(x, F.lit(0)).alias(x) for x in "abc"])
    slot = F.col("a").bitwiseXOR(F.shiftrightunsigned("b", 5)).bitwiseXOR(F.shiftrightunsigned("c", 11))
    cells = spark.sparkContext.broadcast(key_filter(listed.select(slot.alias("slot"))))
    part = F.pmod(F.shiftright("a", 32), F.lit(tries))
    known = listed.select(F.lit(None).cast("string").alias("lang"), part.alias("part"), *[F.array(x).alias(x) for x in "abc"],
                          F.array("phrase").alias("n"))
    return saved(_occurrences(texts, cells, tries).unionByName(known)
                 .repartition(tries, "part").sortWithinPartitions("part", F.col("lang").asc_nulls_first())
                 .mapInArrow(_counted, "lang string, phrase bigint, n bigint"), "phrase-counts")


def collocations(df: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 10,
                 absorbed_from: int = 50, first: int = 2000, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``first`` phrases of each language by score.

    A phrase is two or three neighbouring words without a mark or line end between them, A-Z
    lower-cased, that occurs ``a >= min_count`` times in its language.  Cut in two, with parts that
    occur ``l`` and ``r`` times, it scores ``floor(1000000 * a * a / (l * r))``; the cut with the
    lowest score counts, the first of equal ones.  A phrase is left out if a longer one that holds
    it occurs at least ``absorbed_from`` percent as often.  ``n`` is the number of all words of the
    language.  Phrases with equal scores are ranked by ``a``, then by their text.

    Repeated rows count each time.  Null and empty texts have no words; rows without a language
    are counted as ``und``.
    """
    texts = df.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    phrases = candidates(texts, min_count)
    counts = phrase_counts(texts, phrases, trie_phrases)
    long = counts.where(F.col("n") >= min_count).join(phrases.where("size > 1"), "phrase")

    def cut(k: int, left: list[str], right: list[str]) -> Column:
        return F.struct(F.lit(k).alias("k"), _number(*left).alias("left"), _number(*right).alias("right"))

    cuts = F.when(F.col("size") == 2, F.array(cut(1, ["a"], ["b"]))) \
        .otherwise(F.array(cut(1, ["a"], ["b", "c"]), cut(2, ["a", "b"], ["c"])))
    parts = long.select("lang", "phrase", F.col("n").alias("a"), F.inline(cuts))
    for side, name in (("left", "l"), ("right", "r")):
        parts = parts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    big = {x: F.col(x).cast("decimal(19,0)") for x in "alr"}
    # Integral division of decimals is exact, where doubles and 64-bit products are not.
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (big["a"] * big["a"]), big["l"] * big["r"])
    lowest = parts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    held = long.where("size = 3").select("lang", "n", F.explode(F.array(_number("a", "b"), _number("b", "c"))).alias("phrase"))
    holders = held.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = (long.select("lang", "phrase", "text", F.col("n").alias("a")).join(holders, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < absorbed_from * F.col("a"), F.lit(True)))
            .join(lowest, ["lang", "phrase"]))
    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "text")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= first)
    return ranked.join(counts.where(F.col("phrase").isNull()).groupBy("lang").agg(F.sum("n").alias("n")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
