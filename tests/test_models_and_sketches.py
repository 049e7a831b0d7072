"""Learnt scores on held-out rows, and approximate reports within their error bounds."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from procura.plans import analytics, models, scorecard
from procura.tables import Tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_late_shipment_model_ranks_held_out_shipments(spark, folder):
    p = scorecard.Purchasing(spark, folder)
    scored = models.late_shipment_model_job(spark, folder)
    last = p.lines.groupBy("po_number").agg(F.max("delivery_date").alias("ld"))
    label = p.shipments.join(last, "po_number", "left").select(
        "shipment_id", F.coalesce(F.col("arrival_date") > F.col("ld"), F.lit(True)).cast("double").alias("y"))
    j = scored.join(label, "shipment_id")
    assert scored.where("p_late < 0 or p_late > 1 or p_late is null").count() == 0
    assert BinaryClassificationEvaluator(rawPredictionCol="p_late", labelCol="y").evaluate(j) >= 0.58


def test_inspection_failure_model_ranks_held_out_inspections(spark, folder):
    p = scorecard.Purchasing(spark, folder)
    scored = models.inspection_failure_model_job(spark, folder)
    label = p.inspections.dropDuplicates(["inspection_id"]).select(
        "inspection_id", (~F.col("pass_fail")).cast("double").alias("y"))
    j = scored.join(label, "inspection_id")
    assert BinaryClassificationEvaluator(rawPredictionCol="p_fail", labelCol="y").evaluate(j) >= 0.65


def test_category_classifier_held_out_accuracy(spark, folder):
    sheets = Tables(spark, folder).bom_sheets
    pred = models.bom_category_classifier_job(spark, folder)
    assert pred.where("predicted_category is null").count() == 0
    j = pred.where("is_holdout").join(sheets.select("source_file", "row_no", "material_category"),
                                      ["source_file", "row_no"]).where("material_category is not null")
    assert j.agg(F.avg((F.col("predicted_category") == F.col("material_category")).cast("double"))).first()[0] >= 0.75


def test_lead_time_quantiles_within_rank_error(spark, folder):
    p = scorecard.Purchasing(spark, folder)
    got = {r.material: r for r in analytics.lead_time_quantiles_approx(p.lines, p.headers).collect()}
    leads = (p.lines.join(p.headers.select("po_number", "po_date"), "po_number")
             .select(analytics.material_key().alias("m"), F.datediff("delivery_date", "po_date").alias("lead"))
             .where("lead is not null").groupBy("m").agg(F.collect_list("lead").alias("l")).collect())
    for r in leads:
        vals, g = r.l, got[r.m]
        assert g.n == len(vals)
        for q, v in ((0.5, g.p50), (0.9, g.p90)):
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            assert below <= (q + 0.01) * len(vals) and at_or_below >= (q - 0.01) * len(vals)


def test_distinct_orders_within_five_percent(spark, folder):
    lines = scorecard.Purchasing(spark, folder).lines
    got = {r.material: r for r in analytics.distinct_orders_per_material_approx(lines).collect()}
    exact = lines.groupBy(analytics.material_key().alias("m")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("po_number").alias("d")).collect()
    for r in exact:
        assert got[r.m].lines == r.n
        assert abs(got[r.m].approx_orders - r.d) <= 0.05 * r.d


@pytest.mark.parametrize("job", [models.late_shipment_model_job, models.inspection_failure_model_job])
def test_scores_are_worked_out_from_features_put_together_once(spark, job):
    assert all("-features-" in path for path in job(spark, data_dir("sf0.001")).inputFiles())
