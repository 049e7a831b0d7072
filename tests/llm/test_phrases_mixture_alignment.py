"""Phrase mining, mixtures and token alignment against brute force, on rows the tests make up."""

import os
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken

from procura.llm import alignment, jobs, mixture, phrases
from tests.llm.test_corpus_operators import ODD, empty, prose

WORDS = "red Green BLUE café über new york city of the the in on a a".split()


def table(spark, rows):
    """Made-up documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, lang, source, 7, 1.0) for k, (t, lang, source) in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string, size long, phrase double")


def chatter(seed, n):
    r = random.Random(seed)
    return "".join(r.choice(WORDS) + r.choice([" ", " ", " ", "\t", "  ", ", ", ". ", "\n"]) for _ in range(n))


def brute_phrases(rows, min_count, absorbed_from, first):
    counts, total = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        text, lang = re.sub("[A-Z]", lambda m: m[0].lower(), text or ""), lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(zip(*(words[i:] for i in range(k))))
    out = []
    for lang, n in counts.items():
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= min_count}
        ranked = []
        longer = Counter()
        for p, a in frequent.items():
            if len(p) == 3:
                for q in (p[:2], p[1:]):
                    longer[q] = max(longer[q], a)
        for p, a in frequent.items():
            if p in longer and 100 * longer[p] >= absorbed_from * a:
                continue
            score, k = min((1_000_000 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out += [(lang, r, p.decode(), -a, left, right, total[lang], -s)
                for r, (s, a, p, left, right) in enumerate(sorted(ranked)[:first], 1)]
    return sorted(out)


@pytest.mark.parametrize("trie_phrases", [1 << 20, 40])
def test_phrases_match_brute_force(spark, trie_phrases):
    rows = [(chatter(k, 60), ["en", "fr", None][k % 3], "s") for k in range(60)] + [(t, "en", "s") for t in ODD] * 2
    got = phrases.collocations(table(spark, rows), min_count=4, first=50, trie_phrases=trie_phrases)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute_phrases(rows, 4, 50, 50)
    assert phrases.collocations(empty(table(spark, rows))).count() == 0


def test_trie_accepts_its_phrases_only():
    rng = np.random.default_rng(5)
    vocabulary = rng.integers(1, 1 << 63, 3000).astype(np.uint64)
    words = np.unique(np.concatenate([vocabulary[rng.integers(0, 40, (4000, 3))], vocabulary[rng.integers(0, 3000, (4000, 3))]]), axis=0)
    size = rng.integers(1, 4, len(words))
    table = {tuple(w[:n]): 0 for w, n in zip(words.tolist(), size)}
    keys = sorted(table)
    padded = np.ma.array([[*k, 0, 0][:3] for k in keys], np.uint64, mask=[[i >= len(k) for i in range(3)] for k in keys])
    trie = phrases.Trie(np.arange(len(keys)), padded)

    class Text:
        hashes = np.concatenate([np.array(k, np.uint64) for k in keys] + [vocabulary[rng.integers(0, 3000, 5000)], [np.uint64(9)]])
        next = np.arange(len(hashes)) < len(hashes) - 1

    found = {(int(a), keys[p]) for at, ps in trie.accepted(Text) for a, p in zip(at, ps)}
    text = Text.hashes.tolist()
    assert found == {(i, tuple(text[i:i + n])) for i in range(len(text)) for n in (1, 2, 3)
                     if i + n <= len(text) and tuple(text[i:i + n]) in table}


def test_scores_beyond_64_bits_are_exact(spark):
    row = spark.range(1).selectExpr("div(cast(1000000 as decimal(7,0)) * (cast(3000000001 as decimal(19,0)) * cast(3000000001 as decimal(19,0))), "
                                    "cast(3000000002 as decimal(19,0)) * cast(3000000003 as decimal(19,0))) AS s").first()
    assert row.s == 1_000_000 * 3000000001**2 // (3000000002 * 3000000003)


def test_targets_share_all_words():
    assert mixture.targets([100, 100, 100], [1, 2, 3]) == [50.0, 100.0, 150.0]
    sizes, weights = [10, 1000, 500, 1, 0], [5, 1, 1, 3, 2]
    got = mixture.targets(sizes, weights)
    free = [k for k in range(5) if got[k] < 3 * sizes[k]]
    left = sum(sizes) - sum(3 * sizes[k] for k in range(5) if k not in free)
    assert free == [1, 2] and all(got[k] == float(Fraction(left * weights[k], 2)) for k in free)
    assert mixture.targets([], []) == [] and mixture.targets([5, 5], [0, 1]) == [0.0, 10.0]


def test_permutations_reach_every_block_once():
    for size in (1, 2, 3, 17, 1000, 4097):
        index, key = np.arange(size), np.full(size, 99, np.uint64)
        places = mixture.permuted(index, np.full(size, size), key)
        assert sorted(places) == list(range(size))
        assert size < 1000 or not np.array_equal(places, mixture.permuted(index, np.full(size, size), key + np.uint64(1)))


def test_mixture_reaches_its_targets(spark):
    rows = [(prose(k, 40 + 13 * k % 300), "en", ["big", "big", "mid", None][k % 4]) for k in range(200)]
    rows += [(t, "en", "odd") for t in ODD] + [("tiny text", "en", "tiny")] + rows[:9]
    df = table(spark, rows)
    weights = {"big": 1, "mid": 3, None: 1, "odd": 0.1, "tiny": 2}
    got = mixture.mix(df, weights, block=16, shards=5)
    taken = mixture.taken_words(got).collect()
    assert sorted((r.id, r["size"]) for r in taken) == sorted((k, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for k, (t, _, _) in enumerate(rows))
    assert all(0 <= r.taken <= 3 * r["size"] for r in taken)
    per_source = defaultdict(lambda: [0, 0])
    for r in taken:
        per_source[rows[r.id][2]][0] += r.taken
        per_source[rows[r.id][2]][1] = r.target
    assert all(abs(words - target) <= 16 for words, target in per_source.values())
    assert per_source["tiny"] == [6, 6.0]
    again = mixture.taken_words(mixture.mix(df.repartition(7), weights, block=16, shards=5)).collect()
    assert sorted(taken) == sorted(again)

    texts = mixture.mixed_texts(df, got).collect()
    assert {r.shard for r in texts} == set(range(5))
    assert sum(len(r.text.split(" ")) for r in texts) == sum(r.taken for r in taken)
    own = Counter(w for r in texts for w in r.text.split(" "))
    want = Counter()
    for r in mixture.mix(df, weights, block=16, shards=5).taken.join(got.rows.where("size > 0"), ["source_no", "start"]).collect():
        want.update(re.findall(r"[^\x20\x09-\x0D]+", rows[r.id][0])[r.first_word:r.first_word + r.n_words])
    assert own == want
    assert mixture.taken_words(mixture.mix(empty(df), weights)).count() == 0


def test_mixture_broadcasts_no_blocks(spark):
    """Blocks are unfolded from small tables but grow with the corpus, so no machine may have to hold all of them."""
    df = table(spark, [(chatter(k, 50), None, f"s{k % 3}") for k in range(30)])
    taken = mixture.mix(df, {"s0": 1, "s1": 2, "s2": 3}, block=16, shards=5).taken
    assert "Broadcast" not in taken._jdf.queryExecution().executedPlan().toString()


def test_inner_ends_match_sets_of_ends():
    r = random.Random(4)
    for _ in range(300):
        n = r.randint(1, 90)
        a, b = (sorted({n, *r.sample(range(1, n + 1), int(n * share))}) for share in (r.random(), r.choice([0, 0.5, 1])))
        inner_a, over_a, inner_b, over_b = alignment.inner_ends(a, b)
        assert [a[i] for i in inner_a] == sorted(set(a) - set(b)) and [b[j] for j in inner_b] == sorted(set(b) - set(a))
        assert all(b[j] > a[i] >= (b[j - 1] if j else 0) for i, j in zip(inner_a, over_a))
        assert all(a[i] > b[j] >= (a[i - 1] if i else 0) for j, i in zip(inner_b, over_b))


@pytest.mark.parametrize("table_pairs", [1 << 20, 100])
def test_alignment_matches_brute_force(spark, table_pairs):
    ranks, model = (Path(jobs.vocabulary(name)).read_bytes() for name in (jobs.BYTE_RANKS, jobs.PIECE_MODEL))
    texts = [prose(k, 30) for k in range(12)] + ["The quick café — 東京 <|endoftext|> <s> 123456", "  two  spaces\n\n\tend "] + ODD
    df = table(spark, [(t, "en", "s") for t in texts])
    found = alignment.aligned(df, ranks, model)
    size = alignment.vocabulary_size(model)
    got = {r.doc_id: r for r in alignment.with_support(found, size, table_pairs).collect()}
    first = alignment.ByteTokens(ranks)
    second = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = alignment.PieceTokens(model).bytes
    links, rest = {}, {}
    for k, text in enumerate(texts):
        a, b = first.encode([text or ""])[0].tolist(), second.encode(text or "")
        whole = (" " + (text or "")).encode()
        assert b"".join(first.bytes[x] for x in a) == whole
        if not text or b"".join(pieces[x] for x in b) != whole:
            links[k], rest[k] = [], (0, 0, 0, "")
            continue
        ends_a, ends_b = (np.cumsum([len(names[x]) for x in ids]) for names, ids in ((first.bytes, a), (pieces, b)))
        cuts, groups, links[k], i, j = sorted({*ends_a.tolist()} & {*ends_b.tolist()}), [], [], 0, 0
        for end in cuts:
            last_i, last_j = np.searchsorted(ends_a, end) + 1, np.searchsorted(ends_b, end) + 1
            groups.append(",".join(map(str, a[i:last_i])) + "|" + ",".join(map(str, b[j:last_j])))
            links[k] += [(a[x], b[y]) for x in range(i, last_i) for y in range(j, last_j)
                         if ends_a[x] - len(first.bytes[a[x]]) < ends_b[y] and ends_b[y] - len(pieces[b[y]]) < ends_a[x]]
            i, j = last_i, last_j
        rest[k] = (len(a), len(b), len(cuts), ";".join(groups))
    counts = Counter(x for own in links.values() for x in set(own))
    most = Counter()
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    for k, r in got.items():
        assert (r.n_a, r.n_b, r.n_groups, r.groups) == rest[k]
        assert (r.count_sum, r.n_best) == (sum(counts[x] for x in links[k]), sum(counts[x] == most[x[0]] for x in links[k]))
    assert len(got) == len(texts) and [k for k, x in rest.items() if not x[0]] == [len(texts) - 6, len(texts) - 5, len(texts) - 2]
    assert alignment.with_support(alignment.aligned(empty(df), ranks, model), size).count() == 0


def test_byte_level_pattern_parts_texts_without_loss():
    text = "it's 12 o'clock,\n\n  isn't it?  "
    plain = tiktoken.Encoding("bytes", pat_str=alignment.BYTE_LEVEL_PATTERN, mergeable_ranks={bytes([k]): k for k in range(256)}, special_tokens={})
    assert plain.decode(plain.encode_ordinary(text)) == text and os.environ["TOKENIZER_DIR"]


def test_links_are_worked_on_in_runs_of_bounded_size():
    lists = [[1] * n if n is not None else None for n in (3, 0, 4, None, 25, 1, 6, 3, 1)]
    batch = pa.record_batch([pa.array(range(len(lists))), pa.array(lists, pa.list_(pa.int32()))], ["doc_id", "links"])
    runs = list(alignment.link_runs(batch, 1, held=10))
    assert pa.Table.from_batches(runs).to_pylist() == batch.to_pylist()
    assert [sum(len(x or []) for x in run["links"].to_pylist()) for run in runs] == [7, 25, 10, 1]


def test_texts_are_read_equally_often_for_any_number_of_tries(spark, monkeypatch):
    rows, readings = table(spark, [(chatter(k, 60), "en", "s") for k in range(60)]), []
    read = phrases.slices
    counted = spark.sparkContext.accumulator(0)

    def slices(batches):
        for part in read(batches):
            counted.add(part.num_rows)
            yield part

    monkeypatch.setattr(phrases, "slices", slices)
    for trie_phrases in (1 << 20, 40):
        before = counted.value
        phrases.collocations(rows, min_count=4, trie_phrases=trie_phrases)
        readings.append(counted.value - before)
    assert readings == [180, 180]
