"""Order book, contract cover and pattern search, against reference SQL and on rows made up for the edges."""

import datetime as dt

import pytest

from procura.operators.containment import containment_pairs
from procura.plans import orders, scoping
from tests.conftest import data_dir
from tests.oracle import assert_same

D = dt.date


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_queries_match_reference_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(orders.off_contract_orders_job(spark, folder), folder, orders.OFF_CONTRACT_ORDERS_SQL)
    assert_same(scoping.history_pattern_search_job(spark, folder), folder, scoping.HISTORY_PATTERN_SEARCH_SQL)
    book = orders.order_book_job(spark, folder)
    assert_same(book.where("source = 'past'"), folder, orders.ORDER_BOOK_PAST_SQL)
    new = book.where("source = 'new'")
    assert new.where("unit_price IS NOT NULL AND NOT price_filled").count() == 0 < new.where("price_filled").count()


def test_prices_come_from_earlier_days_only(spark):
    heads = spark.createDataFrame([("A", 1, D(2024, 1, 1)), ("B", 1, D(2024, 1, 5)), ("C", 1, D(2024, 1, 5)), ("D", 1, D(2024, 1, 9)),
                                   ("E", 1, None)], "po_number string, supplier_id long, po_date date") \
        .selectExpr("*", "'' AS vendor_ref", "'USD' AS currency_code", "'' AS payment_terms")
    rows = [("A", 1, "pipe ", "FT", "2.00"), ("B", 1, "PIPE", "ft", "3.00"), ("B", 2, "PIPE", "ft", "4.00"), ("C", 1, "PIPE", "ft", None),
            ("D", 1, "PIPE", "ft ", None), ("D", 2, "PIPE", "m", None), ("E", 1, "PIPE", "ft", None), ("Z", 1, "PIPE", "ft", None)]
    # A material with very many lines on one day is a single price.
    rows += [("A", k, "PIPE", "ft", "1.00") for k in range(-500, 0)]
    lines = spark.createDataFrame(rows, "po_number string, line_number long, material_id string, uom string, p string").selectExpr(
        "po_number", "line_number", "material_id", "3 AS quantity_order", "uom", "CAST(NULL AS date) AS delivery_date",
        "CAST(p AS decimal(18,2)) AS unit_price", "CAST(NULL AS decimal(18,2)) AS line_total")
    new = spark.createDataFrame([("N", 1, 9, "PIPE", 2, "ft", D(2025, 1, 1), "USD")], "po_number string, line_number long, "
                                "supplier_id long, material_id string, quantity_order int, uom string, po_date date, currency_code string")
    got = {(r.po_number, r.line_number): (r.unit_price and float(r.unit_price), r.price_filled, r.line_total and float(r.line_total))
           for r in orders.order_book(lines, heads, new).collect()}
    assert len(got) == len(rows) + 1
    assert got["C", 1] == (2.0, True, 6.0)  # the prices of the same day do not count
    assert got["D", 1] == (4.0, True, 12.0) and got["N", 1] == (4.0, True, 8.0)
    assert got["D", 2] == got["E", 1] == got["Z", 1] == (None, False, None)
    assert got["B", 1] == (3.0, False, 9.0)


def test_contract_covers_its_first_and_last_day(spark):
    days = [D(2024, 1, 30), D(2024, 1, 31), D(2025, 3, 1), D(2025, 3, 2)]
    heads = spark.createDataFrame([(str(k), 7, d) for k, d in enumerate(days)], "po_number string, supplier_id long, po_date date")
    lines = spark.createDataFrame([(str(k), 1, " steel") for k in range(4)], "po_number string, line_number long, material_id string") \
        .selectExpr("*", "CAST(5 AS decimal(18,2)) AS line_total")
    supplier = spark.createDataFrame([(7, D(2024, 3, 1), ["STEEL", "steel", None])], "supplier_id long, updated_at date, material_codes array<string>")
    got = sorted((r.po_date, r.last_valid_to, r.next_valid_from) for r in orders.off_contract_orders(lines, heads, supplier).collect())
    assert got == [(days[0], None, days[1]), (days[3], days[2], None)]
    assert orders.off_contract_orders(lines, heads, supplier.where("false")).count() == 4


def test_patterns_and_substrings_match_brute_force(spark):
    names = ["Cable Tray", "cable  tray ", "tray", "a.b", "x", "", " ", None, "aa a", "TRAY\tCABLE"]
    past = ["CABLE TRAYS", "Cable and Pipe Tray", "Tray Cable", "axb", "a.b", "aaa", "aa", "", None, "line\nbreak cable\ntray", "é x"]
    items = spark.createDataFrame([(k, n, None) for k, n in enumerate(names)], "line_id long, item_name string, specification string")
    history = spark.createDataFrame([(k, n, None) for k, n in enumerate(past)], "line_id long, item_name string, specification string")

    def follows(words, text):
        at = 0
        for w in words:
            at = text.find(w, at)
            if at < 0:
                return False
            at += len(w)
        return True

    want = set()
    for words in {tuple(n.lower().split()) for n in names if n and n.split()}:
        found = [k for k, p in enumerate(past) if p is not None and follows(words, p.lower())]
        want |= {(" ".join(words), k) for k in found or [None]}
    result = scoping.history_pattern_search(items, history)
    assert {(r.words, r.history_line_id) for r in result.collect()} == want
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    got = {tuple(r) for r in containment_pairs(items, "item_name", history.withColumnRenamed("item_name", "past"), "past").collect()}
    assert got == {(n, p) for n in names for p in past if n is not None and p is not None and n in p}
