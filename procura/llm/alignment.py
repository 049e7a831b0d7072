"""Where the tokens of two tokenizers cover the same bytes of a text.

Both tokenizers cut a text into tokens that end at certain byte offsets.  Offsets where a token of
each ends cut the tokens into groups; within a group, tokens whose bytes overlap are linked.

Most words are a token in both vocabularies, so long stretches of the two lists of ends agree when
one is shifted against the other.  ``aligned_ends`` probes such a stretch with lengths that double
as long as all ends agree, then halve, and jumps over it.  The irregular group after it is walked
token by token, which gives the shift for the next stretch.

How often two tokens are linked is counted over all documents.  The counts are held in parts of a
bounded size, against which the links of every document are looked up.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.texts import slices
from procura.session import saved

# Pairs of tokens whose counts are looked up at a time.
TABLE_PAIRS = 1 << 23
# Links of a batch of documents that are worked on at a time, and bytes of text encoded at a time.
HELD_LINKS = 1 << 20
ENCODED_BYTES = 1 << 19
# How the byte-level tokenizer parts a text before it merges bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def inner_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int], list[int], list[int]]:
    """``(inner_a, over_a, inner_b, over_b)`` of two rising lists of ends with the same last end.

    ``inner_a`` holds the places of ends in ``a`` that are not in ``b``, ``over_a`` the place of the token
    of ``b`` that covers each; ``inner_b`` and ``over_b`` hold the same the other way round.  All other
    tokens end a group.
    """
    inner_a, over_a, inner_b, over_b = [], [], [], []
    i, shift, n = 0, 0, len(a)
    while i < n:
        step = 8
        while i < n and a[i:i + step] == b[i + shift:i + shift + step]:
            i, step = i + step, 2 * step
        while step > 1 and i < n:
            step //= 2
            if a[i:i + step] == b[i + shift:i + shift + step]:
                i += step
        if i < n:
            j = i + shift
            while (x := a[i]) != (y := b[j]):
                if x < y:
                    inner_a.append(i)
                    over_a.append(j)
                    i += 1
                else:
                    inner_b.append(j)
                    over_b.append(i)
                    j += 1
            i += 1
            shift = j + 1 - i
    return inner_a, over_a, inner_b, over_b


class ByteTokens:
    """Byte-level BPE from a file of base64 tokens and ranks; a space is put before each text."""

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.bytes = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.bytes[rank] = token
        self._encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=table, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._encoding.encode_to_numpy(" " + text, disallowed_special=()) for text in texts]


class PieceTokens:
    """SentencePiece pieces; the model puts a space before each text itself."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = self._model.get_piece_size()
        self.bytes = [bytes([int(piece[3:5], 16)]) if self._model.is_byte(k) else piece.replace("▁", " ").encode()
                      for k, piece in enumerate(self._model.id_to_piece(list(range(n))))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


class Aligner:
    """Two tokenizers side by side."""

    def __init__(self, first, second):
        self.sides = (first, second)
        self.tokens = [np.array(side.bytes, object) for side in self.sides]
        self.lengths = [np.array([len(x) for x in side.bytes], np.int64) for side in self.sides]
        # Ids as text: of the first tokenizer within a group and at its end, then of the second.
        self.names = np.array([f"{k}{mark}" for side, marks in zip(self.sides, (",|", ",;"))
                               for mark in marks for k in range(len(side.bytes))], object)

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """``(n_a, n_b, n_groups, groups, links)`` for each text; nothing where a tokenizer loses bytes of it."""
        for text, *ids in zip(texts, *(side.encode(texts) for side in self.sides)):
            a, b = (np.array(x, np.int64) for x in ids)
            # Byte-level tokens always give the text back; pieces may not.
            if not text or b"".join(self.tokens[1][b].tolist()) != b" " + text.encode():
                yield 0, 0, 0, "", np.zeros(0, np.int32)
                continue
            ends = [np.cumsum(length[x]).tolist() for length, x in zip(self.lengths, (a, b))]
            inner_a, over_a, inner_b, over_b = inner_ends(*ends)
            last_a, last_b = np.ones(len(a), bool), np.ones(len(b), bool)
            last_a[inner_a] = last_b[inner_b] = False
            cuts_a, cuts_b = np.flatnonzero(last_a), np.flatnonzero(last_b)
            # Each token is linked to the one that covers its end; where both end, that is one link.
            first = np.concatenate([a[cuts_a], a[inner_a], a[over_b]])
            second = np.concatenate([b[cuts_b], b[over_a], b[inner_b]])
            yield (len(a), len(b), len(cuts_a), self._groups(a, b, cuts_a, cuts_b),
                   (first * len(self.tokens[1]) + second).astype(np.int32))

    def _groups(self, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> str:
        """All ids in order, as ``a1,a2|b1;a3|b2,b3``; the cuts are the places of the groups' last tokens."""
        names = np.empty(len(a) + len(b), np.int64)
        of_b = np.zeros(len(names), bool)
        # The tokens of b in a group stand behind its last token of a.
        sizes_b = np.diff(cuts_b, prepend=-1)
        of_b[np.arange(len(b)) + np.repeat(cuts_a + 1, sizes_b)] = True
        a, b = a.copy(), b + 2 * len(self.tokens[0])
        a[cuts_a] += len(self.tokens[0])
        b[cuts_b] += len(self.tokens[1])
        names[of_b], names[~of_b] = b, a
        return "".join(self.names[names].tolist())[:-1]


@cache
def _aligner(ranks: bytes, model: bytes) -> Aligner:
    """One aligner per worker process, kept for its later tasks."""
    return Aligner(ByteTokens(ranks), PieceTokens(model))


def aligned(df: DataFrame, ranks: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_a, n_b, n_groups, groups, links`` for every row of ``df``.

    ``ranks`` is the byte-level vocabulary, ``model`` the SentencePiece one.  ``groups`` lists the ids of
    all groups as ``a1,a2|b1;a3|b2,b3``; ``links`` numbers every linked pair of tokens as ``a * size of
    b's vocabulary + b``.  Null and empty texts, and texts that a tokenizer does not give back byte for
    byte, have no tokens.
    """
    files = df.sparkSession.sparkContext.broadcast((ranks, model))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_bytes=ENCODED_BYTES):
            texts = [t or "" for t in part.column("text").to_pylist()]
            n_a, n_b, n_groups, groups, links = zip(*_aligner(*files.value).align(texts))
            offsets = np.cumsum([0, *map(len, links)]).astype(np.int32)
            yield pa.record_batch(
                [part.column("id"), *(pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups)), pa.array(groups, pa.string()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(links)))],
                ["id", "n_a", "n_b", "n_groups", "groups", "links"])

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_a bigint, n_b bigint, n_groups bigint, groups string, links array<int>") \
        .withColumnRenamed("id", id_col)


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The values of all lists end to end, the row each comes from, and the offsets of the rows."""
    sizes = column.value_lengths().fill_null(0).to_numpy()
    return (column.flatten().to_numpy(), np.repeat(np.arange(len(column)), sizes), np.concatenate([[0], np.cumsum(sizes)]))


def link_runs(batch: pa.RecordBatch, column: int, held: int = HELD_LINKS) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with at most ``held`` values in the lists of ``column``, or one longer row."""
    ends = np.cumsum(batch.column(column).value_lengths().fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + held, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def link_counts(links: DataFrame, second_size: int) -> DataFrame:
    """``link, n, best``: in how many rows of ``links`` each link occurs, and whether no other of its first token occurs in more."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            once = [np.zeros(0, np.int32)]
            for part in link_runs(batch, 0):
                link, row, _ = _flat(part.column(0))
                once.append((np.unique(row << 32 | link) & 0xFFFFFFFF).astype(np.int32))
            own, n = np.unique(np.concatenate(once), return_counts=True)
            yield pa.record_batch([pa.array(own), pa.array(n)], ["link", "n"])

    counts = saved(links.select("links").mapInArrow(run, "link int, n bigint").groupBy("link").agg(F.sum("n").alias("n")), "link-counts")
    first = F.floor(F.col("link") / second_size).alias("first")
    most = counts.groupBy(first).agg(F.max("n").alias("most"))
    return counts.select("link", "n", first).join(most, "first").select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def with_support(links: DataFrame, second_size: int, table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """``links``, a table with a column of that name as ``aligned`` gives it, with ``n_best`` and ``count_sum`` instead.

    A link's count is the number of rows that hold it.  ``count_sum`` adds up the counts of a row's
    links, ``n_best`` says how many of them have the highest count of their first token.
    """
    rows = saved(links.select("*", F.lit(0).cast("bigint").alias("n_best"), F.lit(0).cast("bigint").alias("count_sum")), "token-links")
    counts = saved(link_counts(rows, second_size), "link-support")
    tables = max(1, -(-counts.count() // table_pairs))
    for k in range(tables):
        part = counts.where(F.pmod("link", F.lit(tables)) == k).toArrow().sort_by("link")
        table = links.sparkSession.sparkContext.broadcast(tuple(part.column(x).to_numpy() for x in ("link", "n", "best")))
        rows = rows.mapInArrow(_adding(table), rows.schema)
        # Only a vocabulary of very many pairs needs more than one table; each is then looked up by itself.
        rows = saved(rows, "token-links") if k + 1 < tables else rows
    return rows.drop("links")


def _adding(table):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, n, best = table.value
        for batch in (part for whole in batches for part in link_runs(whole, whole.schema.get_field_index("links"))):
            names = batch.schema.names
            own, _, offsets = _flat(batch.column(names.index("links")))
            at = np.minimum(np.searchsorted(links, own), max(len(links) - 1, 0))
            known = links[at] == own if len(links) else np.zeros(len(own), bool)
            columns = dict(zip(names, batch.columns))
            for name, value in (("n_best", best), ("count_sum", n)):
                sums = np.concatenate([[0], np.cumsum(np.where(known, value[at], 0) if len(links) else own * 0)])
                columns[name] = pa.array(columns[name].to_numpy() + sums[offsets[1:]] - sums[offsets[:-1]], pa.int64())
            yield pa.record_batch(list(columns.values()), names)

    return run


def vocabulary_size(model: bytes) -> int:
    """The number of pieces of a SentencePiece model."""
    return len(PieceTokens(model).bytes)
