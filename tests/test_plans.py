"""Physical plans: text joins never fall back to Cartesian products or nested loops."""

import re

import pytest

from procura.plans import bom, scoping
from procura.tables import Tables
from tests.conftest import data_dir


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pairs_of_items_and_vendors_are_scored_where_they_meet(spark):
    t = Tables(spark, data_dir("sf0.001"))
    plan = physical_plan(scoping.best_vendor_per_text(scoping.current_items(t.item_lines), t.vendor_profiles))
    sent = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert any("item_text" in keys for keys in sent)
    assert not any("vendor_seq" in keys for keys in sent)


def test_scans_read_only_needed_columns(spark):
    t = Tables(spark, data_dir("sf0.001"))
    df = scoping.nonblank_item_names(scoping.current_items(t.item_lines))
    plan = physical_plan(df)
    assert "EqualTo(list_kind,current)" in plan.split("PushedFilters:")[1]
    assert "ReadSchema: struct<line_id:bigint,list_kind:string,item_name:string>" in plan


def test_similar_descriptions_find_every_pair_above_threshold(spark):
    import duckdb
    path = f"{data_dir('sf0.001')}/bom_sheets.parquet"
    rows = duckdb.sql(f"SELECT source_file, description FROM '{path}' WHERE description IS NOT NULL").fetchall()

    def grams(d):
        return {d} if len(d) < 3 else {d[i:i + 3] for i in range(len(d) - 2)}

    new = {d.strip().lower() for f, d in rows if f.startswith("new/")}
    past = {d.strip().lower() for f, d in rows if f.startswith("historical/")}
    want = {}
    for a in new:
        for b in past:
            ga, gb = grams(a), grams(b)
            j = len(ga & gb) / len(ga | gb)
            if j >= 0.5:
                want[(a, b)] = j
    got = {(r.new_description, r.past_description): r.jaccard
           for r in bom.similar_bom_descriptions(spark.read.parquet(path)).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
