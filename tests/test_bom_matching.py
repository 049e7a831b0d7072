"""Best-match join of new BOM rows against past rows, checked against scoring every pair."""

import datetime as dt

import duckdb
import pytest

from procura.functions.similarity import lcs_ratio_value, sequence_ratio_value
from procura.plans import bom
from procura.schemas import SCHEMAS
from tests.conftest import data_dir


def brute_force(rows, method):
    def sw(s):
        return None if s is None else " ".join(sorted(s.split()))

    def lo(s):
        return None if s is None else s.lower()

    desc, spec, kernel = {"sequence": (lo, lo, sequence_ratio_value),
                          "token": (sw, lambda s: s, lcs_ratio_value)}[method]
    new = [r for r in rows if r[0].startswith("new/")]
    past = sorted((r for r in rows if r[0].startswith("historical/")), key=lambda r: (r[0], r[1]))
    out = {}
    for n in new:
        best, best_row = 0.0, None
        for p in past:
            score = ((0.4 * kernel(desc(n[3]), desc(p[3])) + 0.3 * kernel(spec(n[6]), spec(p[6])))
                     + 0.2 * (n[7] is not None and n[7] == p[7])) + 0.1 * (n[5] is not None and n[5] == p[5])
            if round(score, 9) > round(best, 9):
                best, best_row = score, p
        out[(n[0], n[1])] = ((best_row[0], best_row[1]) if best_row else None,
                             round(best, 2) if best_row else 0.0)
    return out


def check(spark, sheets, rows, method):
    want = brute_force(rows, method)
    got = {(r.source_file, r.row_no): ((r.matched_file, r.matched_row_no) if r.matched_file else None, r.match_score)
           for r in bom.match_bom(sheets, method).collect()}
    assert set(got) == set(want)
    for k, (row, score) in want.items():
        assert got[k][0] == row, k
        assert abs(got[k][1] - score) <= 0.0100001, k


@pytest.mark.parametrize("method", ["sequence", "token"])
def test_matches_every_pair_on_small_scale(spark, method):
    path = f"{data_dir('sf0.001')}/bom_sheets.parquet"
    rows = duckdb.sql(f"SELECT * FROM '{path}'").fetchall()
    check(spark, spark.read.parquet(path), rows, method)


# Rows made up for the test: swapped words, case and padding variants, nulls,
# empty strings and ties on identical past rows.
ODD_ROWS = [
    ("new/A.xlsx", 1, "ITM-1", "Gate Valve DN50", 5, "pcs", "PN16", "Piping", "D1", dt.date(2025, 1, 1), None),
    ("new/A.xlsx", 2, "ITM-2", "DN50 Valve Gate", 5, "pcs", "PN16", "Piping", "D2", None, None),
    ("new/A.xlsx", 3, "ITM-3", None, None, None, None, None, "D3", None, None),
    ("new/A.xlsx", 4, "ITM-4", "", 1, "m", "", "HVAC", "D4", None, None),
    ("new/A.xlsx", 5, "ITM-5", "  gate valve dn50 ", 2, "pcs", "pn16", "Piping", "D5", None, None),
    ("new/A.xlsx", 6, "ITM-6", "zzz", 1, "xx", "qq", "Other", "D6", None, None),
    ("historical/H1.xlsx", 1, "ITM-9", "Gate Valve DN50", 3, "pcs", "PN16", "Piping", "D7", None, "Acme"),
    ("historical/H0.xlsx", 2, "ITM-8", "Gate Valve DN50", 3, "pcs", "PN16", "Piping", "D8", None, "Bolt"),
    ("historical/H0.xlsx", 3, "ITM-7", "Ball Valve", 3, "m", "PN40", "Piping", "D9", None, None),
    ("historical/H0.xlsx", 4, "ITM-6", None, 3, None, None, "HVAC", "D10", None, None),
    ("historical/H0.xlsx", 5, "ITM-5", "", 3, "m", "", "HVAC", "D11", None, "Cato"),
]


@pytest.mark.parametrize("method", ["sequence", "token"])
def test_matches_every_pair_on_odd_rows(spark, method):
    sheets = spark.createDataFrame(ODD_ROWS, SCHEMAS["bom_sheets"])
    check(spark, sheets, ODD_ROWS, method)


def test_swapped_words_score_one_with_tokens_only(spark):
    sheets = spark.createDataFrame(ODD_ROWS, SCHEMAS["bom_sheets"])
    tok = {r.row_no: r for r in bom.match_bom_tokens(sheets).collect()}
    seq = {r.row_no: r for r in bom.match_bom_sequence(sheets).collect()}
    assert tok[2].match_score == 1.0
    assert seq[2].match_score < 1.0
    # Identical past rows tie; the smallest (source_file, row_no) wins.
    assert tok[1].matched_file == "historical/H0.xlsx" and tok[1].matched_row_no == 2


def test_empty_history_gives_null_matches(spark):
    new_only = [r for r in ODD_ROWS if r[0].startswith("new/")]
    sheets = spark.createDataFrame(new_only, SCHEMAS["bom_sheets"])
    for r in bom.match_bom_sequence(sheets).collect():
        assert r.matched_file is None and r.match_score == 0.0
