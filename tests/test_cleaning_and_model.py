"""Cleaning invariants, the stratified split and the forest on the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.operators.ml import stratified_split
from tessera.operators.stats import roc_auc
from tessera.plans import churn, sales


def test_cleaning_invariants(spark, data_root):
    for folder in ("sf0.001", "odd"):
        d = os.path.join(data_root, folder)
        if not os.path.isdir(d):
            d = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
        raw = spark.read.parquet(os.path.join(d, "sales_feed.parquet"))
        c = sales.clean_sales(spark, raw)
        assert c.count() == raw.count()
        assert c.where(F.col("region").isNull()).count() == 0
        assert c.where(F.col("unit_price") < 0).count() == 0


def test_stratified_split_quota_and_determinism(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    c = spark.read.parquet(os.path.join(d, "churn_customers.parquet"))
    a = stratified_split(c, "churn")
    b = stratified_split(c.repartition(7), "churn", num_ranges=3)
    for r in a.groupBy("churn").agg(F.count(F.lit(1)).alias("n"),
                                    F.count_if(F.col("split") == "test").alias("t")).collect():
        assert abs(r["t"] - 0.2 * r["n"]) <= 1
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_forest_quality_and_round_trip(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    scored = churn.churn_forest_model(spark, d)
    auc = roc_auc(scored, F.col("churn"), F.col("proba")).first()["auc"]
    assert auc > 0.6
    rt = churn.churn_model_roundtrip(spark, d)
    assert rt.where(F.col("proba_before") != F.col("proba_after")).count() == 0
    ev = {(r["metric"], r["label"]): r["value"] for r in churn.churn_model_evaluation(spark, d).collect()}
    assert ev[("roc_auc", "all")] > 0.6 and 0 <= ev[("accuracy", "all")] <= 1
