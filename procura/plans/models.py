"""Learnt scores: late shipments, failed inspections and BOM material categories.

Models are trained with Spark MLlib, so fitting runs on the executors over
the whole training set.  Features are built with joins and grouped
aggregates from the purchasing tables; per-supplier and per-carrier rates
are computed on the training period only and smoothed toward the overall
rate, so scored rows never see their own labels.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.plans.bom import new_rows, past_rows
from procura.plans.scorecard import Purchasing, carrier_key
from procura.operators.versions import current_suppliers
from procura.session import saved
from procura.tables import Tables

SPLIT_DATE = dt.date(2025, 1, 1)
PRIOR_WEIGHT = 20.0


def smoothed_rate(train: DataFrame, key: str, label: str, name: str) -> DataFrame:
    """Per-key label rate on the training rows, shrunk toward the overall rate."""
    overall = train.agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.0
    return (train.groupBy(key)
            .agg(F.sum(F.col(label).cast("double")).alias("_pos"), F.count(F.lit(1)).alias("_n"))
            .select(key, ((F.col("_pos") + F.lit(PRIOR_WEIGHT * overall)) / (F.col("_n") + F.lit(PRIOR_WEIGHT)))
                    .alias(name)))


def _po_features(p: Purchasing) -> DataFrame:
    lines = p.lines
    per_po = lines.groupBy("po_number").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max("delivery_date").alias("last_delivery"),
        F.min("delivery_date").alias("first_delivery"),
        F.sum(F.coalesce(F.col("line_total"), F.lit(0)).cast("double")).alias("po_value"),
        F.sum(F.coalesce(F.col("quantity_order"), F.lit(0))).alias("po_qty"))
    return p.headers.select("po_number", "supplier_id", "po_date").join(per_po, "po_number", "left")


def _fit_score(train: DataFrame, score: DataFrame, features: list[str], label: str, out: str) -> DataFrame:
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="_y", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[assembler, lr]).fit(train.withColumn("_y", F.col(label).cast("double")))
    scored = model.transform(score)
    return scored.withColumn(out, vector_to_array("probability")[1])


def late_shipment_model(p: Purchasing, suppliers: DataFrame, split: dt.date = SPLIT_DATE) -> DataFrame:
    """p_late for each shipment of a PO dated on or after ``split``, learnt from earlier POs."""
    po = _po_features(p)
    cap = current_suppliers(suppliers).select("supplier_id", "capacity_tpy")
    s = (p.shipments.where(F.col("arrival_date").isNotNull())
         .join(po, "po_number")
         .where(F.col("supplier_id").isNotNull() & F.col("po_date").isNotNull())
         .join(cap, "supplier_id", "left")
         .withColumn("late", F.coalesce(F.col("arrival_date") > F.col("last_delivery"), F.lit(True)))
         .withColumn("carrier_n", carrier_key())
         .withColumn("slack", F.coalesce(F.datediff("last_delivery", "shipped_date").cast("double"), F.lit(0.0)))
         .withColumn("promised_lead", F.coalesce(F.datediff("last_delivery", "po_date").cast("double"), F.lit(0.0)))
         .withColumn("ship_lag", F.coalesce(F.datediff("shipped_date", "po_date").cast("double"), F.lit(0.0)))
         .withColumn("spread", F.coalesce(F.datediff("last_delivery", "first_delivery").cast("double"), F.lit(0.0)))
         .withColumn("log_value", F.log1p(F.coalesce("po_value", F.lit(0.0))))
         .withColumn("n_lines_d", F.coalesce(F.col("n_lines").cast("double"), F.lit(0.0)))
         .withColumn("cap", F.coalesce(F.col("capacity_tpy").cast("double"), F.lit(0.0)))
         .withColumn("no_promise", F.col("last_delivery").isNull().cast("double")))
    feats = ["slack", "promised_lead", "ship_lag", "spread", "log_value", "n_lines_d", "cap", "no_promise"]
    # Rates, training and scoring all read these rows, so they are put together once.
    s = saved(s.select("shipment_id", "supplier_id", "carrier_n", "po_date", "late", *feats), "shipment-features")
    train = s.where(F.col("po_date") < F.lit(split))
    test = s.where(F.col("po_date") >= F.lit(split))
    sup_rate = smoothed_rate(train, "supplier_id", "late", "sup_rate")
    car_rate = smoothed_rate(train, "carrier_n", "late", "car_rate")

    def enrich(df: DataFrame) -> DataFrame:
        return (df.join(sup_rate, "supplier_id", "left").join(car_rate, "carrier_n", "left")
                .fillna({"sup_rate": 0.5, "car_rate": 0.5}))

    scored = _fit_score(enrich(train), enrich(test), [*feats, "sup_rate", "car_rate"], "late", "p_late")
    return scored.select("shipment_id", "p_late")


def late_shipment_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_shipment_model(Purchasing(spark, folder), Tables(spark, folder).suppliers)


def inspection_failure_model(p: Purchasing, suppliers: DataFrame, split: dt.date = SPLIT_DATE) -> DataFrame:
    """p_fail for each inspection dated on or after ``split``, learnt from earlier inspections."""
    insp = p.inspections
    po = _po_features(p)
    cap = current_suppliers(suppliers).select("supplier_id", "capacity_tpy", "reach_compliant",
                                              F.col("weld_spec.certified").alias("certified"))
    s = (insp.where(F.col("pass_fail").isNotNull())
         .join(p.shipments.select("shipment_id", "po_number", "carrier", "shipped_date", "arrival_date"),
               "shipment_id")
         .join(po, "po_number")
         .where(F.col("supplier_id").isNotNull())
         .join(cap, "supplier_id", "left")
         .withColumn("failed", ~F.col("pass_fail"))
         .withColumn("carrier_n", carrier_key())
         .withColumn("days_late", F.coalesce(F.datediff("arrival_date", "last_delivery").cast("double"), F.lit(0.0)))
         .withColumn("transit", F.coalesce(F.datediff("arrival_date", "shipped_date").cast("double"), F.lit(0.0)))
         .withColumn("insp_lag", F.coalesce(F.datediff("inspection_date", "arrival_date").cast("double"), F.lit(0.0)))
         .withColumn("log_value", F.log1p(F.coalesce("po_value", F.lit(0.0))))
         .withColumn("n_lines_d", F.coalesce(F.col("n_lines").cast("double"), F.lit(0.0)))
         .withColumn("cap", F.coalesce(F.col("capacity_tpy").cast("double"), F.lit(0.0)))
         .withColumn("cert", F.coalesce(F.col("certified").cast("double"), F.lit(0.0)))
         .withColumn("reach", F.coalesce(F.col("reach_compliant").cast("double"), F.lit(0.5))))
    feats = ["days_late", "transit", "insp_lag", "log_value", "n_lines_d", "cap", "cert", "reach"]
    s = saved(s.select("inspection_id", "supplier_id", "carrier_n", "inspection_date", "failed", *feats), "inspection-features")
    train = s.where(F.col("inspection_date") < F.lit(split))
    test = s.where(F.col("inspection_date") >= F.lit(split))
    sup_rate = smoothed_rate(train, "supplier_id", "failed", "sup_rate")
    car_rate = smoothed_rate(train, "carrier_n", "failed", "car_rate")

    def enrich(df: DataFrame) -> DataFrame:
        return (df.join(sup_rate, "supplier_id", "left").join(car_rate, "carrier_n", "left")
                .fillna({"sup_rate": 0.1, "car_rate": 0.1}))

    scored = _fit_score(enrich(train), enrich(test), ["sup_rate", "car_rate", *feats], "failed", "p_fail")
    return scored.select("inspection_id", "p_fail")


def inspection_failure_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return inspection_failure_model(Purchasing(spark, folder), Tables(spark, folder).suppliers)


def bom_category_classifier(sheets: DataFrame, holdout_every: int = 5) -> DataFrame:
    """Predict material_category from description words, spec and unit.

    Past rows with a label train a multinomial naive Bayes model over hashed
    word unigrams and bigrams; past rows whose row_no is divisible by
    ``holdout_every`` are held out.  Predictions cover new rows and held-out
    past rows, and are always one of the training labels.
    """
    past = past_rows(sheets).withColumn("is_holdout", (F.col("row_no") % holdout_every) == 0)
    train = past.where(~F.col("is_holdout") & F.col("material_category").isNotNull())
    score = (new_rows(sheets).withColumn("is_holdout", F.lit(False))
             .unionByName(past.where(F.col("is_holdout"))))

    def text(df: DataFrame) -> DataFrame:
        return df.withColumn("text", F.lower(F.concat_ws(" ", F.col("description"),
                                                         F.concat(F.lit("spec_"), F.coalesce("specification", F.lit(""))),
                                                         F.concat(F.lit("uom_"), F.coalesce("unit_of_measure", F.lit(""))))))

    tokenizer = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}_\"-]+", minTokenLength=1)
    bigrams = NGram(n=2, inputCol="words", outputCol="bigrams")
    tf_words = HashingTF(inputCol="words", outputCol="tf_words", numFeatures=1 << 16)
    tf_bi = HashingTF(inputCol="bigrams", outputCol="tf_bi", numFeatures=1 << 16)
    assembler = VectorAssembler(inputCols=["tf_words", "tf_bi"], outputCol="features")
    indexer = StringIndexer(inputCol="material_category", outputCol="label")
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.5, modelType="multinomial")
    model = Pipeline(stages=[tokenizer, bigrams, tf_words, tf_bi, assembler, indexer, nb]).fit(text(train))
    labels = model.stages[5].labels
    scored = model.stages[4].transform(model.stages[3].transform(model.stages[2].transform(
        model.stages[1].transform(model.stages[0].transform(text(score))))))
    predicted = model.stages[6].transform(scored)
    lookup = F.array(*[F.lit(x) for x in labels])
    return predicted.select("source_file", "row_no",
                            F.element_at(lookup, F.col("prediction").cast("int") + 1).alias("predicted_category"),
                            "is_holdout")


def bom_category_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    return bom_category_classifier(Tables(spark, folder).bom_sheets)
