"""Supplier master merges and history: idempotent, order-independent, never regressing."""

from procura.plans import suppliers
from procura.tables import load
from tests.conftest import data_dir


def test_master_merge_laws(spark, scratch_dir):
    feed = load(spark, data_dir("odd"), "suppliers")
    a, b = feed.randomSplit([0.5, 0.5], seed=11)
    once = suppliers.upsert_supplier_master(spark, f"{scratch_dir}/m1", feed)
    twice = suppliers.upsert_supplier_master(spark, f"{scratch_dir}/m1", feed)
    suppliers.upsert_supplier_master(spark, f"{scratch_dir}/m2", b)
    split = suppliers.upsert_supplier_master(spark, f"{scratch_dir}/m2", a)
    key = ["supplier_id", "updated_at"]
    assert once.count() == once.select("supplier_id").distinct().count()
    assert sorted(once.select(*key).collect()) == sorted(twice.select(*key).collect())
    assert sorted(once.select(*key).collect()) == sorted(split.select(*key).collect())
    latest = feed.groupBy("supplier_id").agg({"updated_at": "max"}).collect()
    assert sorted(tuple(r) for r in latest) == sorted(tuple(r) for r in once.select(*key).collect())


def test_history_closes_superseded_versions_and_rerun_adds_nothing(spark, scratch_dir):
    feed = load(spark, data_dir("odd"), "suppliers")
    h1 = suppliers.merge_supplier_history(spark, f"{scratch_dir}/h", feed)
    h2 = suppliers.merge_supplier_history(spark, f"{scratch_dir}/h", feed)
    assert sorted(h1.collect()) == sorted(h2.collect())
    rows = h1.collect()
    by = {}
    for r in rows:
        by.setdefault(r.supplier_id, []).append(r)
    for versions in by.values():
        versions.sort(key=lambda r: r.version)
        assert [v.version for v in versions] == list(range(1, len(versions) + 1))
        assert [v.is_current for v in versions] == [False] * (len(versions) - 1) + [True]
        for prev, nxt in zip(versions, versions[1:]):
            assert prev.valid_to == nxt.valid_from
