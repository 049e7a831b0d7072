"""Company directory, quotation panels and far-off prices, on rows made up for the tests."""

import datetime as dt
import decimal
import os

from procura.operators.versions import distinct_rows
from procura.plans import purchasing, spending, suppliers
from procura.schemas import SCHEMAS
from procura.tables import Tables
from tests.conftest import data_dir


def _table(spark, name, columns, rows):
    """Rows that give ``columns`` only; the others are null."""
    given = [dict(zip(columns, row)) for row in rows]
    names = [c.name for c in spark.createDataFrame([], SCHEMAS[name]).schema]
    return spark.createDataFrame([tuple(g.get(n) for n in names) for g in given], SCHEMAS[name])


def test_company_directory_joins_spellings_of_one_company(spark):
    day = dt.date(2024, 1, 1)
    master = _table(spark, "suppliers", ["supplier_id", "company_name", "updated_at"],
                    [(1, "Lone Oak Steel Industries, Inc.", day), (2, "Group Holdings", day),
                     (3, "An Old Name", day), (3, "Müller & Sons GmbH", day + dt.timedelta(1))])
    vendors = _table(spark, "vendor_profiles", ["vendor_seq", "vendor_name"], [(1, "LONE  OAK STEEL"), (2, " ., ")])
    sheets = _table(spark, "bom_sheets", ["source_file", "row_no", "supplier"],
                    [("historical/a.xlsx", 1, "Muller"), ("historical/a.xlsx", 2, "Muller"), ("new/b.xlsx", 1, None)])
    materials = _table(spark, "materials", ["material_id", "vendor_list"],
                       [(1, "Lone Oak Steel; lone oak steel Ltd."), (2, "Lone Oak Steel Co;"), (3, None)])
    got = {tuple(r) for r in suppliers.company_directory(master, vendors, sheets, materials).collect()}
    assert got == {("lone oak steel", 1, 1, 0, 2, 3), ("group", 1, 0, 0, 0, 1), ("muller", 1, 0, 2, 0, 2)}


def test_every_bom_line_is_quoted_once_under_rank_one_or_unquoted(spark, scratch_dir):
    for scale in ("sf0.001", "odd"):
        t, out = Tables(spark, data_dir(scale)), os.path.join(scratch_dir, scale)
        card = purchasing.scorecard_from(purchasing.Purchasing(spark, data_dir(scale)))
        panels = purchasing.bom_rfq_panels(spark, t.bom_lines, t.suppliers, card, out).collect()
        lines = {r.bom_line_id: r for r in distinct_rows(t.bom_lines).collect()}
        unquoted = spark.read.parquet(f"{out}/unquoted").count()
        assert sum(r.lines for r in panels if r["rank"] == 1) + unquoted == len(lines)
        item = lambda r: (r.material_code, r.nps, r.schedule, r.spec_code, r.test_temp_c)
        short = purchasing.shortlist_suppliers(t.bom_lines, t.suppliers, card).collect()
        assert {(*item(lines[s.bom_line_id]), s["rank"], s.supplier_id) for s in short} == {
            (*item(p), p["rank"], p.supplier_id) for p in panels}
        folders = {d for d in os.listdir(f"{out}/requests") if d.startswith("supplier_id=")}
        assert folders == {f"supplier_id={p.supplier_id}" for p in panels}


def test_far_prices_are_written_with_the_median(spark, scratch_dir):
    headers = _table(spark, "po_headers", ["po_number", "supplier_id", "po_date", "currency_code"],
                     [("a", 1, dt.date(2025, 1, 5), "USD"), ("b", None, dt.date(2025, 1, 9), "USD"),
                      ("c", 2, None, "USD")])
    price = decimal.Decimal
    lines = _table(spark, "po_lines", ["po_number", "line_number", "material_id", "uom", "unit_price"],
                   [("a", 1, "X ", "M", price(100)), ("a", 2, "x", "m", price(100)), ("b", 1, "x", " m", price(150)),
                    ("b", 2, "x", "m", price(151)), ("b", 3, "x", None, price(9)), ("c", 1, "x", "m", price(9))])
    rows = spending.price_variance_by_material(spark, lines, headers, scratch_dir).collect()
    assert [tuple(r) for r in rows] == [("X", "m", "USD", dt.date(2025, 1, 1), 1, 4, 100, 100, 151, 1)]
    far = spark.read.parquet(f"{scratch_dir}/far_priced_lines").collect()
    assert [tuple(r) for r in far] == [("b", 2, None, 151, 100)]
