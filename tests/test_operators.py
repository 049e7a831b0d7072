"""Generic operators against direct computations on small rows."""

import math
import random

from pyspark.sql import functions as F

from procura.operators.components import connected_components
from procura.operators.containment import containment_pairs
from procura.operators.ranking import best_per_key, number_rows
from procura.operators.tfidf import tfidf_weights


def test_number_rows_splits_a_hot_group_and_stays_gap_free(spark):
    random.seed(7)
    # One group holds a third of the rows.
    rows = [(1 if i % 3 == 0 else random.randint(2, 40), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, k long").repartition(7)
    out = number_rows(df, ["k"], ["g"], name="n", num_partitions=6).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((r.k, r.n))
    for g, pairs in by_group.items():
        pairs.sort()
        assert [n for _, n in pairs] == list(range(1, len(pairs) + 1)), g
    glob = number_rows(df, ["g", "k"], name="n", start=0).orderBy("n").collect()
    assert [r.n for r in glob] == list(range(len(rows)))
    assert [(r.g, r.k) for r in glob] == sorted(rows)


def test_best_per_key_breaks_ties_by_the_last_ordering_column(spark):
    df = spark.createDataFrame([("a", 1.0, 3), ("a", 1.0, 2), ("a", 0.5, 1), ("b", None, 9)],
                               "k string, s double, id int")
    got = {r.k: r.id for r in best_per_key(df, ["k"], [F.col("s").desc_nulls_last(), F.col("id")]).collect()}
    assert got == {"a": 2, "b": 9}


def test_containment_pairs_match_python_substring_test(spark):
    needles = ["", "ab", "b", "é", "a.b", "xyz", None, "AB"]
    hay = ["abc", "a.b c", "café", "", "zzz", None, "ab"]
    got = set(map(tuple, containment_pairs(
        spark.createDataFrame([(n,) for n in needles], "n string"), "n",
        spark.createDataFrame([(h,) for h in hay], "h string"), "h").collect()))
    want = {(n, h) for n in needles for h in hay if n is not None and h is not None and n in h}
    assert got == want


def test_tfidf_documents_have_unit_length(spark):
    docs = spark.createDataFrame(
        [("item", 1, "Gate Valve, PN16"), ("item", 2, "gate valve"), ("vendor", 3, "Valves, ISO 9001"),
         ("vendor", 4, None), ("item", 5, "a b c")], "side string, doc_id long, text string")
    w = tfidf_weights(docs).groupBy("side", "doc_id").agg(F.sum(F.col("weight") ** 2).alias("s")).collect()
    assert {(r.side, r.doc_id) for r in w} == {("item", 1), ("item", 2), ("vendor", 3)}
    assert all(math.isclose(r.s, 1.0, rel_tol=1e-12) for r in w)
    terms = {r.term for r in tfidf_weights(docs).where("doc_id = 1").collect()}
    assert terms == {"gate", "valve", "pn16", "gate valve", "valve pn16"}


def test_connected_components_match_union_find(spark):
    random.seed(3)
    edges = [(i, f"k{random.randint(0, 60)}") for i in range(200)] + [(i, f"m{i % 17}") for i in range(0, 200, 9)]
    parent = list(range(200))

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    by_key = {}
    for n, k in edges:
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in range(200):
        comp.setdefault(find(n), []).append(n)
    want = {n: min(c) for c in comp.values() for n in c}
    nodes = spark.createDataFrame([(i,) for i in range(200)], "node long")
    got = {r.node: r.component for r in connected_components(
        nodes, spark.createDataFrame(edges, "node long, key string")).collect()}
    assert got == want


def test_union_sources_keeps_duplicates_and_fills_missing(spark):
    from procura.operators.union import union_sources
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id int, a string")
    b = spark.createDataFrame([(2, 3.5)], "id int, b double")
    rows = sorted(tuple(r) for r in union_sources(a, b).select("id", "a", "b", "source_seq").collect())
    assert rows == [(1, "x", None, 1), (1, "x", None, 1), (2, None, 3.5, 2)]


def test_list_drawings_names_files_without_reading_them(spark, scratch_dir):
    import os
    from procura.sources.drawings import list_drawings
    os.makedirs(os.path.join(scratch_dir, "sub"))
    for name in ["sub/BOM_1_ITM-1.dxf", "BOM_2_ITM-2.dxf", "notes.txt"]:
        with open(os.path.join(scratch_dir, name), "w") as fh:
            fh.write("0\nSECTION\n")
    got = sorted(r.file_name for r in list_drawings(spark, scratch_dir).collect())
    assert got == ["BOM_1_ITM-1.dxf", "BOM_2_ITM-2.dxf"]
