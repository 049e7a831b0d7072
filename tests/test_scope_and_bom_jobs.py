"""The jobs that combine several steps: rule-based scope, BOM recommendations and the scorecard table."""

import pytest
from pyspark.sql import functions as F

from procura.plans import bom, scorecard
from procura.sources.snapshots import snapshot_numbers
from procura.tables import Tables
from tests.conftest import data_dir


@pytest.mark.parametrize("job,method", [(bom.bom_recommendation_sequence_job, "sequence"), (bom.bom_recommendation_token_job, "token")])
def test_recommendations_name_what_the_matched_row_had(spark, job, method):
    folder = data_dir("sf0.001")
    sheets = Tables(spark, folder).bom_sheets
    past = {(r.source_file, r.row_no): r for r in bom.past_rows(sheets).collect()}
    matches = {(r.source_file.split("/")[-1], r.row_no): r for r in bom.match_bom(sheets, method).collect()}
    got = job(spark, folder).collect()
    assert {(r.source_new_bom, r.row_no) for r in got} == set(matches) and len(got) == len(matches)
    for r in got:
        match = matches[r.source_new_bom, r.row_no]
        row = past[match.matched_file, match.matched_row_no]
        assert (r.suggested_supplier, r.suggested_spec, r.matched_item_id) == (row.supplier, row.specification, row.item_id)
        assert r.match_score == match.match_score > 0 and r.item_id in r.dxf_file_path


def test_a_new_scorecard_replaces_the_one_before(spark, scratch_dir):
    folder = data_dir("sf0.001")
    first = scorecard.supplier_scorecard_run(spark, folder, scratch_dir).agg(F.count("*"), F.sum("total_shipments")).first()
    again = scorecard.supplier_scorecard_run(spark, folder, scratch_dir).agg(F.count("*"), F.sum("total_shipments")).first()
    assert first == again and snapshot_numbers(spark, scratch_dir) == [1, 2]
