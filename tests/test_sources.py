"""Sources and sinks: exact round trips through files written in a fresh folder."""

import datetime as dt
import json
import os

from procura.plans import exports
from procura.schemas import SCHEMAS, schema_of
from procura.sources.delimited import read_table_csv, write_table_csv
from procura.sources.html_tables import extract_html_tables, first_table_rows
from procura.sources.records import SEPARATOR, read_json_records
from procura.sources.registry import flatten_company_registry

# Vendor rows made up for the test, with commas, doubled quotes, line breaks,
# non-ASCII dashes, padding, empty text and nulls.
VENDORS = [
    (1, 'Acme, "Pipes" Ltd', "USA – East", " padded ", "a@x.example", "ISO 9001, CE", "Gate Valves", 12,
     "line one\nline two, with comma"),
    (2, "", None, None, "", None, "", None, "only\r\nCRLF"),
    (3, "Zoë Østergaard", "Qatar", "x", None, "UL Listed", "Pumps", 0, '"quoted"'),
]


def test_csv_round_trip_keeps_every_value(spark, scratch_dir):
    df = spark.createDataFrame(VENDORS, SCHEMAS["vendor_profiles"])
    path = os.path.join(scratch_dir, "vendors")
    order = ["history", "vendor_seq", "contact_email", "region", "vendor_name", "certifications", "expertise",
             "avg_lead_time_days", "contact_name"]
    write_table_csv(df.select(*order), path, {c: " ".join(w.title() for w in c.split("_")) for c in order})
    back = read_table_csv(spark, path, schema_of("vendor_profiles"))
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_quotes_what_needs_it_and_leaves_nulls_bare(spark, scratch_dir):
    path = os.path.join(scratch_dir, "values")
    df = spark.createDataFrame([(1, " padded ", None), (2, "", "a,b"), (3, 'say "x"', "plain")], "n int, a string, b string")
    write_table_csv(df.coalesce(1), path, {"a": "First, second"})
    lines = spark.read.text(path).collect()
    assert [r.value for r in lines] == ['n,"First, second",b', '1," padded ",', '2,"","a,b"', '3,"say ""x""",plain']


def test_csv_export_reads_lists_back(spark, scratch_dir):
    projects = spark.createDataFrame(
        [("P1", "n", "l", "c", "e", None, dt.date(2025, 1, 2), ["a", "a", "b, c"], "English", None, "Net 30", [],
          None)], SCHEMAS["projects"])
    out = exports.csv_export(spark, {"projects": projects}, scratch_dir).collect()
    assert [(r.table_name, r.rows_written, r.rows_read, r.same) for r in out] == [("projects", 1, 1, True)]


def test_json_records_map_title_case_keys(spark, scratch_dir):
    docs = [{"Project Code": "P1", "Project Name": "Ünïcode", "Expected Completion": "2026-01-31",
             "Scope Area": ["x", "x", "y"], "Certifications Needed": None, "Budget Holder": None},
            {"Project Code": "P2", "Scope Area": [], "Expected Completion": None}]
    for i, d in enumerate(docs):
        with open(os.path.join(scratch_dir, f"{i}.json"), "w", encoding="utf-8") as fh:
            json.dump(d, fh, indent=2, ensure_ascii=bool(i))
    rows = {r.project_code: r for r in read_json_records(spark, scratch_dir, schema_of("projects")).collect()}
    assert rows["P1"].scope_area == ["x", "x", "y"] and rows["P1"].expected_completion == dt.date(2026, 1, 31)
    assert rows["P1"].project_name == "Ünïcode" and rows["P1"].certifications_needed is None
    assert rows["P2"].scope_area == [] and rows["P2"].client is None


def test_json_records_share_a_file(spark, scratch_dir):
    docs = [json.dumps({"Project Code": f"P{k}", "Scope Area": ["x", "}\n{"]}, indent=2) for k in range(300)]
    with open(os.path.join(scratch_dir, "all.json"), "w", encoding="utf-8") as fh:
        fh.write(SEPARATOR.join(docs))
    rows = read_json_records(spark, scratch_dir, schema_of("projects")).collect()
    assert sorted(r.project_code for r in rows) == sorted(f"P{k}" for k in range(300))
    assert all(r.scope_area == ["x", "}\n{"] for r in rows)


def test_registry_flatten_tolerates_missing_fields(spark):
    body = json.dumps({"results": {"companies": [
        {"company": {"name": "Blue PIPE Co", "jurisdiction_code": "us_tx"}},
        {"company": {"name": "Other"}},
        {"company": {"name": "pipeworks", "company_number": "007", "registry_url": "u",
                     "registered_address_in_full": "addr"}}]}})
    pages = spark.createDataFrame([(1, body), (2, "{}"), (3, "not json")], "page int, body string")
    got = [tuple(r) for r in flatten_company_registry(pages).orderBy("page", "position").collect()]
    assert got == [(1, 1, "Blue PIPE Co", "us_tx", None, None, None), (1, 3, "pipeworks", None, "007", "u", "addr")]


def test_html_cells_and_rows_may_lack_closing_tags():
    page = "<table><tr><th>nps<th>od<tr><td>1/2<td>21.5<tr><td>3/4</td><td>26.9</table>"
    want = [{"nps": "1/2", "od": "21.5"}, {"nps": "3/4", "od": "26.9"}]
    assert first_table_rows(page) == first_table_rows(page.removesuffix("</table>")) == want


def test_html_first_table_only(spark):
    page = ("<html><table><tr><th>nps</th><th>od &amp; mm</th></tr><tr><td> 1/2 </td><td>21.5</td></tr>"
            "<tr><td>3/4</td><td></td></tr></table><table><tr><th>x</th></tr><tr><td>no</td></tr></table></html>")
    rows = extract_html_tables(spark.createDataFrame([("p", page)], "page_id string, html string")).collect()
    assert [(r.row_index, dict(r.cells)) for r in rows] == [(1, {"nps": "1/2", "od & mm": "21.5"}),
                                                           (2, {"nps": "3/4", "od & mm": ""})]
