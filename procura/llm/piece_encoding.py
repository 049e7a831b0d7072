"""Encoding and decoding with a SentencePiece BPE vocabulary, in merge rounds over flat arrays.

A text becomes symbols, one per character, after a leading space and with every
space written as U+2581.  No piece spans a change from another character to
U+2581, so texts fall apart into words that are encoded on their own, each
distinct word once.  All new words of a slice lie end to end in one array.  Each
round looks up the rank of every neighbouring pair, takes the smallest rank of
each word, merges that pair everywhere in the word from the left at once, and
closes the gaps.  Words without a pair left are done.  Characters outside the
vocabulary become their UTF-8 bytes.

The sentencepiece library only reads the vocabulary file.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from procura.llm.texts import SLICE_BYTES, flat_bytes

SPACE_MARK = "▁"
WORDS = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+")
# Distinct words remembered per task before starting afresh.
REMEMBERED = 1 << 20
NO_RANK = np.iinfo(np.int32).max
N_CHARS = 0x110000

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all ranges, end to end."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Vocabulary:
    """Lookup arrays of a SentencePiece BPE model with byte fallback.

    A symbol is a piece id, or the number of pieces plus the code point for a
    character that is no piece.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.n = model.vocab_size()
        names = [model.id_to_piece(i) for i in range(self.n)]
        plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
                 for i in range(self.n)]
        ids = {name: i for i, name in enumerate(names) if plain[i]}
        if model.normalize("a  ﬁ") != " a  ﬁ".replace(" ", SPACE_MARK) or not model.is_byte(
                model.piece_to_id("<0x00>")):
            raise ValueError("the model must leave texts as they are, after one leading space, and fall back to bytes")

        self.of_char = np.arange(self.n, self.n + N_CHARS, dtype=np.int64)
        for name, i in ids.items():
            if len(name) == 1:
                self.of_char[ord(name)] = i
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)

        score = np.array([model.get_score(i) for i in range(self.n)])
        rank = np.empty(self.n, np.int32)
        rank[np.argsort(-score, kind="stable")] = np.arange(self.n)
        pairs, inside = {}, set()
        for name, i in ids.items():
            inside.update(zip(name, name[1:]))
            for cut in range(1, len(name)):
                sides = [ids.get(x, self.of_char[ord(x)] if len(x) == 1 else None) for x in (name[:cut], name[cut:])]
                if None not in sides:
                    pairs[int(sides[0]) * (self.n + N_CHARS) + int(sides[1])] = i
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ids = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int32)
        self.pair_ranks = rank[self.pair_ids]
        self.neighbours = np.array(sorted(ord(a) * N_CHARS + ord(b) for a, b in inside), np.int64)

        surfaces = [name.replace(SPACE_MARK, " ").encode() if plain[i] else
                    bytes([int(name[3:5], 16)]) if model.is_byte(i) else
                    " ⁇ ".encode() if model.is_unknown(i) else b"" for i, name in enumerate(names)]
        self.surface = np.frombuffer(b"".join(surfaces), np.uint8)
        self.surface_lengths = np.array([len(s) for s in surfaces])
        self.surface_starts = np.cumsum(self.surface_lengths) - self.surface_lengths
        self.opens_with_space = np.array([plain[i] and name[0] == SPACE_MARK for i, name in enumerate(names)])

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair among the mergeable pairs, or -1."""
        keys = left * (self.n + N_CHARS) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, at, -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words end to end, and the number of ids of each word."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        # Two characters that stand side by side in no piece also part what can merge.
        cut = np.ones(len(chars), bool)
        side_by_side = chars[:-1] * N_CHARS + chars[1:]
        at = np.minimum(np.searchsorted(self.neighbours, side_by_side), len(self.neighbours) - 1)
        cut[1:] = (word[1:] != word[:-1]) | (self.neighbours[at] != side_by_side)
        symbols, group = self.of_char[chars], np.cumsum(cut)
        place = np.arange(len(chars))
        done = []
        pair = np.append(self._find(symbols[:-1], symbols[1:]), -1)
        pair[:-1][cut[1:]] = -1
        while len(symbols):
            rank = np.where(pair >= 0, self.pair_ranks[pair], NO_RANK)
            first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            least = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(group))))
            open_ = least != NO_RANK
            if not open_.all():
                done.append((place[~open_], symbols[~open_]))
                symbols, group, place, pair, rank, least = (x[open_] for x in (symbols, group, place, pair, rank, least))
                if not len(symbols):
                    break
            hit = rank == least
            # In a run of overlapping pairs (a a a), merge the first, third, fifth ...
            spots = np.flatnonzero(hit)
            run = np.cumsum(np.append(True, np.diff(spots) != 1))
            spots = spots[(np.arange(len(spots)) - np.flatnonzero(np.append(True, np.diff(run) != 0))[run - 1]) % 2 == 0]
            symbols[spots] = self.pair_ids[pair[spots]]
            keep = np.ones(len(symbols), bool)
            keep[spots + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[spots] = True
            symbols, group, place, pair, changed = (x[keep] for x in (symbols, group, place, pair, changed))
            changed[:-1] |= changed[1:]
            look = np.flatnonzero(changed)
            right = np.minimum(look + 1, len(symbols) - 1)
            joined = (right > look) & (group[right] == group[look])
            pair[look] = np.where(joined, self._find(symbols[look], symbols[right]), -1)
        if not done:
            return np.zeros(0, np.int32), np.zeros(len(words), np.int64)
        place, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(place)
        place, symbols = place[order], symbols[order]
        return self._with_bytes(symbols, word[place], len(words))

    def _with_bytes(self, symbols: np.ndarray, word: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        strange = symbols >= self.n
        lengths = np.ones(len(symbols), np.int64)
        raw = [chr(c).encode() for c in (symbols[strange] - self.n).tolist()]
        lengths[strange] = [len(r) for r in raw]
        ids = np.repeat(symbols, lengths).astype(np.int32)
        ids[np.repeat(strange, lengths)] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        return ids, np.bincount(word, weights=lengths, minlength=n_words).astype(np.int64)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts of id lists that lie end to end, parted by ``offsets``."""
        lengths = self.surface_lengths[ids]
        data = self.surface[_ranges(self.surface_starts[ids], lengths)].tobytes()
        ends = np.append(0, np.cumsum(lengths))[offsets]
        starts = ends[:-1].copy()
        filled = np.flatnonzero(np.diff(offsets))
        starts[filled] += self.opens_with_space[ids[offsets[:-1][filled]]]
        return [data[a:b].decode("utf-8", "each_byte") for a, b in zip(starts.tolist(), ends[1:].tolist())]


class Encoder:
    """Encodes texts, remembering the words it has met (a bounded number of them)."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts end to end, and the offsets that part them."""
        if len(self.numbers) > REMEMBERED:
            self._forget()
        numbers, known = self.numbers, len(self.numbers)
        words, counts = [], []
        for text in texts:
            found = WORDS.findall((" " + text).replace(" ", SPACE_MARK)) if text else []
            words += [numbers.setdefault(w, len(numbers)) for w in found]
            counts.append(len(found))
        if len(numbers) > known:
            ids, lengths = self.vocabulary.encode_words(list(numbers)[known:])
            starts = len(self.ids) + np.cumsum(lengths) - lengths
            self.ids, self.starts, self.lengths = (
                np.concatenate(x) for x in ((self.ids, ids), (self.starts, starts), (self.lengths, lengths)))
        at = np.array(words, np.int64)
        lengths = self.lengths[at]
        ids = self.ids[_ranges(self.starts[at], lengths)]
        return ids, np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts, dtype=np.int64))]


def piece_columns(spark: SparkSession, model_file: str):
    """Two column functions for a model: ``encode(text) -> array<int>`` and ``decode(ids) -> string``.

    Null and empty texts have no ids; null and empty id lists give an empty text.
    Decoding an encoded text gives it back, save that U+2581 comes back as a space.
    """
    vocabulary = spark.sparkContext.broadcast(Vocabulary(model_file))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary.value)
        for texts in batches:
            yield pa.concat_arrays([_list_array(*encoder.encode(part.to_pylist())) for part in _parts(texts)]
                                   or [pa.array([], pa.list_(pa.int32()))])

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            out = []
            for start in range(0, len(lists), 256):
                part = lists[start:start + 256].fill_null([])
                out += vocabulary.value.decode(part.flatten().to_numpy(), np.append(
                    0, np.cumsum(part.value_lengths().to_numpy())).astype(np.int64))
            yield pa.array(out, pa.string())

    return encode, decode


def _parts(texts: pa.Array):
    """Runs of whole rows with a bounded number of bytes."""
    ends, start = flat_bytes(texts)[1][1:], 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield texts[start:stop]
        start = stop


def _list_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))

