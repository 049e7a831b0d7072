"""The corpus operators against brute force, round trips and held-out rows, on rows the tests make up."""

import collections
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from procura.llm import (benchmark_overlap, compression_quality, jobs, katz, licences, line_quality, line_spread, main_text,
                         repeated_passages, simhash)
from procura.llm.piece_encoding import piece_columns
from tests.conftest import data_dir

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo xu ya zen tor mil pra".split()
# Texts every operator must cope with: null, empty, blank, one word, odd characters, one very long line.
ODD = [None, "", " \n\t ", "one", "ﬁ ① 🎉 \x00 ▁▁ x", "word " * 30_000]


def prose(seed: int, n: int) -> str:
    """Made-up sentences of ``n`` words."""
    r = random.Random(seed)
    words = ["".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(n)]
    return " ".join(w + ("." if k % 9 == 8 or k == n - 1 else "") for k, w in enumerate(words))


def documents(spark, texts, sites=None):
    """A table with repeated rows and columns whose names operators might use themselves."""
    rows = [(k, t, (sites or {}).get(k, f"site{k % 3}"), len(t or ""), "x", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, row string, words int")


def empty(df):
    return df.where("false")


def test_simhash_groups_match_brute_force(spark):
    texts = [prose(k, 120) for k in range(60)]
    near = [t.replace(t.split()[40], "changed", 1) for t in texts[:20]]
    df = documents(spark, texts + near + texts[:5] + ODD)
    rows = simhash.near_duplicates(df).collect()
    assert len(rows) == df.count()
    prints = {r.doc_id: np.uint64(r.fp % (1 << 64)) for r in rows}

    def voted(text):
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    some = df.where("doc_id < 90 AND doc_id != 90").limit(90).collect()
    assert all(int(prints[r.doc_id]) == voted(r.text) for r in some)
    group = {i: i for i in prints}
    for _ in range(len(group)):
        new = {i: min(group[j] for j in group if np.bitwise_count(prints[i] ^ prints[j]) <= 3) for i in group}
        if new == group:
            break
        group = new
    assert {r.doc_id: r.component_id for r in rows} == group
    kept = simhash.one_per_group(df.unionByName(df.limit(3)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values())) and kept.columns == df.columns
    assert simhash.near_duplicates(empty(df)).count() == 0


def test_shards_lose_no_close_pair():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 3000, dtype=np.int64).astype(np.uint64)
    near = base[:800] ^ (np.uint64(1) << rng.integers(0, 64, 800).astype(np.uint64)) ^ np.uint64(5)
    prints = np.unique(np.concatenate([base, near]))
    met = set()
    for _, there, visiting in simhash.route(simhash.grow(prints[::3], 16), prints, 3):
        low = simhash.link_shard(there, visiting, 3)
        met |= {(int(a), int(b)) for a, b in zip(there, low) if a != b}
    linked = simhash._Groups(len(prints))
    place = {int(p): k for k, p in enumerate(prints)}
    linked.link(*(np.array([place[x[k]] for x in met]) for k in (0, 1)))
    for k, p in enumerate(prints):
        for j in np.flatnonzero(np.bitwise_count(prints ^ p) <= 3):
            assert linked.of(np.array([k]))[0] == linked.of(np.array([j]))[0]


def test_quality_counts_match_brute_force(spark):
    texts = [prose(k, 60) for k in range(10)] + [prose(1, 12) + "\n" + (prose(2, 9) + "\n") * 5, "a b c d " * 40] + ODD
    df = documents(spark, texts)
    for r in line_quality.judged(df).select("row.doc_id", "row.text", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                            "n_repeat_words", "base_failed").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        at = collections.defaultdict(list)
        for k in range(len(words) - 7):
            at[tuple(words[k:k + 8])].append(k)
        repeated = len({j for v in at.values() if len(v) > 1 for k in v for j in range(k, k + 8)})
        lines = [x for x in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert tuple(r)[2:] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.text or "")),
                                len(lines) - len(set(lines)), repeated,
                                len(words) < 20 or 100 * repeated > 30 * len(words))


def test_lines_that_are_no_prose_go(spark):
    good = prose(5, 80)
    menu, shout, cookies = "Home | News | Shop | Login | Help", "BUY!! NOW!! CHEAP!! STUFF!!", "We use cookies on this site."
    df = documents(spark, [f"{menu}\n{good}\n{cookies}", f"{menu}\n{shout}\n" * 3 + prose(6, 12), good])
    kept = line_quality.clean_documents(df)
    assert [(r.doc_id, r.text, r.n_chars) for r in kept.orderBy("doc_id").collect()] == [(k, good, len(good)) for k in (0, 2)]
    assert kept.columns == df.columns and line_quality.clean_documents(empty(df)).count() == 0


def test_lines_shared_by_many_sites_go_but_copies_stay(spark):
    notice, local = prose(100, 8), prose(101, 8)
    texts = [f"{notice}\n{prose(k, 40)}\n{local if k < 4 else ''}" for k in range(8)] + [prose(50, 40)] * 8 + ODD
    df = documents(spark, texts, {k: f"site{k % 8}" for k in range(16)})
    rows = {r.doc_id: r for r in line_spread.marked(df).select("row.*", "clean_text", "n_removed").collect()}
    assert all(rows[k].clean_text == texts[k].split("\n", 1)[1] and rows[k].n_removed == 1 for k in range(8))
    assert all(rows[k].clean_text == texts[k] for k in range(8, len(texts)))
    assert line_spread.without_shared_lines(empty(df)).count() == 0


def test_test_passages_are_found_despite_replaced_words(spark):
    item, short = prose(200, 40), prose(201, 14)
    changed = item.split()
    changed[20] = "other"
    texts = [f"{prose(1, 50)} {item} {prose(2, 50)}", f"{prose(3, 30)} {' '.join(changed)}", f"{short} {prose(4, 30)}",
             " ".join(item.split()[:8]) + prose(5, 40), prose(6, 60)] + ODD
    df, items = documents(spark, texts), spark.createDataFrame([(0, item), (1, short), (2, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.first_word, r.n_words, r.n_equal) for r in benchmark_overlap.overlaps(df, items).collect()}
    assert got == {(0, 0): (50, 40, 40), (1, 0): (30, 40, 39), (2, 1): (0, 14, 14)}
    left = benchmark_overlap.without_test_passages(df, items)
    assert sorted(r.doc_id for r in left.collect()) == list(range(3, len(texts)))
    assert benchmark_overlap.without_test_passages(df, empty(items)).count() == len(texts)


def test_test_passages_are_found_wherever_words_are_replaced(spark):
    item, short = prose(210, 60), prose(211, 7)
    texts = []
    for n, places in ((13, (3, 9)), (15, (4, 7, 10)), (20, (2, 7, 12, 17)), (60, range(2, 60, 5))):
        words = item.split()[:n]
        for k in places:
            words[k] = "other"
        texts.append(f"{prose(n, 30)} {' '.join(words)} {prose(n + 1, 30)}")
    texts += [f"{prose(8, 30)} {short} {prose(9, 30)}", short, " ".join(short.split()[:6]) + " " + prose(10, 30)]
    items = spark.createDataFrame([(0, item), (1, short)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.n_words for r in benchmark_overlap.overlaps(documents(spark, texts), items).collect()}
    assert set(got) == {(0, 0), (1, 0), (2, 0), (3, 0), (4, 1), (5, 1)} and got[4, 1] == got[5, 1] == 7


def test_long_test_passages_are_reported_whole(spark):
    words = prose(220, 200).split()
    changed = [("other" if k in (50, 120) else w) for k, w in enumerate(words)]
    texts = [f"{prose(1, 30)} {' '.join(words)} {prose(2, 30)}", f"{' '.join(changed)} {prose(3, 30)}"]
    items = spark.createDataFrame([(0, " ".join(words))], "item_id long, text string")
    got = [tuple(r) for r in benchmark_overlap.overlaps(documents(spark, texts), items).orderBy("doc_id").collect()]
    assert got == [(0, 0, 30, 200, 200), (1, 0, 0, 200, 198)]


def test_items_of_a_few_words_must_be_a_line(spark):
    texts = [prose(1, 30) + " the end " + prose(2, 30), "one\n The  end \n" + prose(3, 9), "the", "the end", "the\nend", "the end of it"] + ODD
    items = spark.createDataFrame([(0, "the"), (1, "the end")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.first_word, r.n_words) for r in benchmark_overlap.overlaps(documents(spark, texts), items).collect()}
    assert got == {(1, 1, 1, 2), (2, 0, 0, 1), (3, 1, 0, 2), (4, 0, 0, 1)}
    assert benchmark_overlap.overlaps(empty(documents(spark, texts)), items).count() == 0


def test_repeated_passages_are_found(spark):
    passage = prose(300, 60)
    texts = [f"{prose(k, 70)} {passage} {prose(k + 20, 40)}" for k in range(4)] + [prose(50 + k, 150) for k in range(5)] + ODD
    got = repeated_passages.repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id for r in got} == {0, 1, 2, 3}
    assert all(abs(r.first_word - 70) <= 1 and 58 <= r.n_words <= 62 for r in got)


def test_earlier_quotations_hide_no_repeated_passage(spark):
    texts, whole = [], {}
    for k in range(12):
        words = prose(400 + k, 50).split()
        for j in range(10):
            texts.append(f"{prose(1000 + 20 * k + j, 60)} {' '.join(words[j:j + 36])} {prose(2000 + 20 * k + j, 60)}")
        for j in range(2):
            whole[len(texts)] = 60 + j
            texts.append(f"{prose(3000 + 2 * k + j, 60 + j)} {' '.join(words)} {prose(4000 + 2 * k + j, 60)}")
    got = repeated_passages.repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id for r in got} == set(whole)
    assert all(abs(r.first_word - whole[r.doc_id]) <= 1 and 49 <= r.n_words <= 52 for r in got)


def test_earlier_quotations_hide_no_nearly_repeated_passage(spark):
    texts, whole = [], set()
    for k in range(30):
        words = prose(5000 + k, 60).split()
        for j in range(10):
            start = random.Random(100 * k + j).randrange(16)
            texts.append(f"{prose(6000 + 20 * k + j, 30)} {' '.join(words[start:start + 45])} {prose(7000 + 20 * k + j, 30)}")
        for j, middle in enumerate((words[30], "changed")):
            whole.add(len(texts))
            texts.append(f"{prose(8000 + 2 * k + j, 40)} {' '.join(words[:30] + [middle] + words[31:])} {prose(9000 + 2 * k + j, 40)}")
    got = {r.doc_id for r in repeated_passages.repeated_passages(documents(spark, texts)).collect()}
    assert got <= whole and len(got) >= 0.9 * len(whole)


def test_other_middles_hide_no_repeated_passage(spark):
    texts, whole = [], set()
    for k in range(12):
        words = prose(11_000 + k, 50).split()

        def add(middle, own, inner=words):
            texts.append(f"{prose(20_000 + len(texts), 30)} {' '.join(inner[:own] + middle + inner[50 - own:])} {prose(30_000 + len(texts), 30)}")

        # Three earlier documents have the same beginning and end, each with a text of its own between them.
        for j in range(3):
            add(prose(12_000 + 3 * k + j, 50 - 2 * (10 + j)).split(), 10 + j)
        # Equal passages in one half of the cases, one changed word in the other.
        for word in (words[24], words[24] if k % 2 else "changed"):
            whole.add(len(texts))
            add([*words[20:24], word, *words[25:30]], 20)
    got = {r.doc_id for r in repeated_passages.repeated_passages(documents(spark, texts)).collect()}
    assert got == whole


def test_repeated_passages_match_brute_force(spark):
    r = random.Random(8)
    texts = [prose(k, 130).split() for k in range(80)]
    for k in range(1, 80):
        size, other = r.randint(42, 58), texts[r.randrange(k)]
        start, at = r.randrange(len(other) - size), r.randrange(130 - size)
        texts[k][at:at + size] = other[start:start + size]
    seen = collections.defaultdict(set)
    for k, words in enumerate(texts):
        for i in range(len(words) - 49):
            seen[tuple(words[i:i + 50])].add(k)
    want = {k for docs in seen.values() if len(docs) > 1 for k in docs}
    df = documents(spark, [" ".join(words) for words in texts] + ODD)
    named = df.withColumn("doc_id", F.format_string("d%03d", "doc_id"))
    assert {r.doc_id for r in repeated_passages.repeated_passages(df.unionByName(df)).collect()} == want
    assert {r.doc_id for r in repeated_passages.repeated_passages(named).collect()} == {f"d{k:03}" for k in want}
    assert repeated_passages.repeated_passages(empty(df)).count() == 0


def test_language_model_sums_to_one_and_knows_its_corpus(spark):
    texts = [" ".join(random.Random(k).choices(SYLLABLES, k=50)) for k in range(60)] + ODD[:5]
    df = documents(spark, texts)
    rows = {r.doc_id: r for r in katz.score_texts(df.unionByName(df.limit(1)), F.col("doc_id") % 5 != 0).collect()}
    held = [rows[k] for k in range(0, 60, 5)]
    assert len(rows) == len(texts) and rows[60].n_tokens == 1
    assert all(np.isfinite(r.score) and r.score < 0 for r in rows.values())
    assert sum(r.score for r in held) > 1.2 * sum(r.base_score for r in held)

    words, _ = katz.count_words(df.select("text"))
    assert words.probability.sum() == pytest.approx(1)
    pairs = spark.createDataFrame([(1, 2, 1), (1, 3, 4), (2, 1, 9)], "before int, id int, n long")
    factors = katz.discounts({1: 10, 2: 5, 3: 3, 4: 2, 5: 2, 6: 1})
    contexts = katz.weigh_contexts(pairs, words, factors)
    for before, seen in ((1, {2: 1, 3: 4}), (2, {1: 9})):
        p = contexts.weight[before] * words.probability
        for id_, n in seen.items():
            p[id_] *= 10 ** katz.gain(words, contexts, factors, np.array([before]), np.array([id_]), np.array([n]))[0]
        assert p.sum() == pytest.approx(1)


def test_language_scores_do_not_depend_on_where_counts_are_held(spark, monkeypatch):
    df = documents(spark, [prose(k % 50, 60) + " " + prose(k, 20) for k in range(70)] + ODD[:5])

    def scores():
        return {r.doc_id: r[1:] for r in katz.score_texts(df, F.col("doc_id") % 5 != 0).collect()}

    want = scores()
    # In a corpus of many million words, most words are this rare.
    monkeypatch.setattr(katz, "FREQUENT_WORD", 2e-3)
    monkeypatch.setattr(katz, "FREQUENT_PAIR", 1e-3)
    got = scores()
    assert len(got) == 75 and all(got[k] == pytest.approx(want[k], rel=1e-5) for k in want)


def test_licences_are_recognised(spark):
    mit = dict(licences.TEMPLATES[::-1])["MIT"]
    wrapped = next(t for n, t in licences.TEMPLATES if n == "MIT" and len(t) > 100).replace(", ", ",\n")
    df = documents(spark, [f"Some text.\nReleased under the MIT licence.\n{mit}", wrapped, prose(1, 50)] + ODD)
    got = [{x["licence"] for x in r.licences} for r in licences.with_licences(df).orderBy("row.doc_id").collect()]
    assert got == [{"MIT"}, {"MIT"}] + [set()] * (1 + len(ODD))


def test_common_licences_are_told_apart(spark):
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
           "Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    conditions = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                  "the following conditions are met:\n1. Redistributions of source code must retain the above copyright notice, "
                  "this list of conditions and the following disclaimer.\n2. Redistributions in binary form must reproduce the "
                  "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
                  "other materials provided with the distribution.")
    names = ("\n3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
             "products derived from this software without specific prior written permission.")
    want = [("GPL-2.0-or-later", gnu.format("program", "General Public License", "2")),
            ("GPL-3.0-or-later", gnu.format("program", "General Public License", "3")),
            ("LGPL-2.1-or-later", gnu.format("library", "Lesser General Public License", "2.1")),
            ("AGPL-3.0-or-later", gnu.format("program", "Affero General Public License", "3")),
            ("BSD-2-Clause", conditions), ("BSD-3-Clause", conditions + names),
            ("Unlicense", "This is free and unencumbered software released into the public domain."),
            ("CC0-1.0", "Licensed under CC0 1.0.")]
    rows = licences.with_licences(documents(spark, [t for _, t in want])).orderBy("row.doc_id").collect()
    assert [{x["licence"] for x in r.licences} for r in rows] == [{name} for name, _ in want]


def test_licences_are_named_right_inside_longer_lines(spark):
    work = "This work is licensed under "
    want = [("CC-BY-ND-4.0", work + "a Creative Commons Attribution-NoDerivatives 4.0 International License."),
            ("AGPL-3.0", work + "the GNU Affero General Public License, version 3."),
            ("CC-BY-4.0", "Copyright 2023 Jane Doe. Licensed under CC BY 4.0."),
            ("CC-BY-NC-SA-3.0", "Licensed under CC BY-NC-SA 3.0."),
            ("MIT", "Released under the MIT License."),
            ("Apache-2.0", "Licensed under the Apache License, Version 2.0.")]
    texts = [t for _, t in want] + [f"{prose(k, 30)} {t} {prose(k + 50, 30)}" for k, (_, t) in enumerate(want)]
    df = documents(spark, texts + ["The licence of the driver was valid, and anyone had permission to enter."])
    got = [{x["licence"] for x in r.licences} for r in licences.with_licences(df).orderBy("row.doc_id").collect()]
    assert got == [{name} for name, _ in want] * 2 + [set()]
    assert licences.with_licences(empty(df)).count() == 0


def test_quality_scores_hold_on_unseen_texts(spark):
    good = [(prose(k, 80), 1) for k in range(300)]
    bad = [(" ".join(w + "$$$" for w in prose(k, 80).split()), 0) for k in range(1000, 1100)]
    df = documents(spark, [t for t, _ in good[:200] + bad[:60]] + [good[0][0]] * 50 + ODD)
    labels = spark.createDataFrame([(k, g) for k, (_, g) in enumerate(good[:200] + bad[:60])] + [(9999, 1), (261, None)], "doc_id long, good int")
    model = compression_quality.train(df, labels)
    assert np.mean(model.score([t for t, _ in good[200:]]) >= 0.7) > 0.95
    assert np.mean(model.score([t for t, _ in bad[60:]]) < 0.7) > 0.95
    assert all(0 <= s <= 1 for s in model.score(ODD))
    scores = df.select("text", compression_quality.quality_column(df, model)("text").alias("s")).collect()
    assert np.allclose([r.s for r in scores], model.score([r.text for r in scores]))
    one_sided = compression_quality.train(df, labels.where("good = 1 AND doc_id < 8"))
    assert np.allclose(one_sided.score(["a b", None]), 0.9)
    assert np.allclose(compression_quality.train(empty(df), labels).score(["a b"]), 0.5)


def test_pieces_equal_the_library(spark):
    path = jobs.piece_model()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    r = random.Random(4)
    letters = [model.id_to_piece(k).replace("▁", " ") for k in range(259, model.vocab_size(), 7)]
    texts = ODD + [prose(k, 50) for k in range(20)] + ["".join(r.choices(letters, k=40)) for _ in range(300)]
    encode, decode = piece_columns(spark, path)
    df = documents(spark, texts).select("text", encode("text").alias("ids"))
    for row in df.select("*", decode("ids").alias("back")).collect():
        assert row.ids == model.encode(row.text or "") and row.back == model.decode(row.ids)


def test_main_text_leaves_out_everything_else(spark):
    """Made-up pages whose parts are named, and one whose parts have other names."""
    def page(k, article, menu, foot):
        body = "".join(f"<p>{prose(100 * k + j, 20)}</p>" for j in range(3))
        return f"<html><title>t</title><body><{menu}><a href=x>Home</a></{menu}><{article}><h1>A&amp;B {k}</h1>{body}</{article}><{foot}>Imprint</{foot}>"
    pages = [page(k, "article", "nav", "footer") for k in range(80)]
    df = spark.createDataFrame(list(enumerate(pages + [page(900, "main", "header", "aside"), None, "", "<p"])), "page_id long, html string")
    model = main_text.train(df.where("page_id < 80"))
    got = {r.page_id: r.text for r in main_text.with_main_text(df, model).select("row.*", "text").collect()}
    for k, n in [*enumerate(range(80)), (80, 900)]:
        assert got[k] == "\n\n".join([f"A&B {n}", *(prose(100 * n + j, 20) for j in range(3))])
    assert got[81] == got[82] == ""


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pipeline_keeps_clean_documents(spark, scale):
    folder = data_dir(scale)
    out = corpus_pipeline.run(spark, folder).select("doc_id", "n_tokens", "lossless").collect()
    docs = jobs.read(spark, folder, "documents")
    tainted = {r.doc_id for r in benchmark_overlap.overlaps(docs, jobs.read(spark, folder, "benchmark")).collect()}
    kept = {r.doc_id for r in out}
    assert len(kept) > 0.6 * docs.count() and not kept & tainted and all(r.lossless for r in out)
    assert os.environ["TOKENIZER_DIR"]


def test_nothing_to_learn_from_gives_defined_results(spark):
    df = documents(spark, ["a b", None, "", "c"])
    rows = katz.score_texts(df, F.lit(False)).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(k, n, 0, 0, 0.0, 0.0) for k, n in enumerate((3, 1, 1, 2))]
    long = "".join(f"<p>{k} x</p>" for k in range(20_000))
    pages = spark.createDataFrame([(0, "<p>one</p><p>two  words</p>"), (1, None), (2, long)], "page_id long, html string")
    model = main_text.train(pages)
    texts = {r.page_id: r.text for r in main_text.with_main_text(pages, model).select("row.page_id", "text").collect()}
    assert texts[0] == "one\n\ntwo words" and texts[1] == "" and texts[2].count("\n\n") == 19_999
    assert main_text.with_main_text(empty(pages), main_text.train(empty(pages))).count() == 0
