"""Test statistics against hand computations and p-values against known values."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tessera.functions.tails import chi2_upper_p, t_two_sided_p
from tessera.operators.stats import (chi2_goodness_of_fit, chi2_independence, classification_report,
                                     roc_auc, welch_ttest)
from tessera.plans.events import type_summary


def test_tail_probabilities(spark):
    df = spark.createDataFrame([(2.0, 10.0, 3.841458820694124, 1), (40.0, 5000.0, 330.0, 2)],
                               "t double, df double, c double, k int")
    rows = df.select(t_two_sided_p(F.col("t"), F.col("df")).alias("p"),
                     chi2_upper_p(F.col("c"), F.col("k")).alias("q")).collect()
    assert abs(rows[0]["p"] - 0.07338803477074) < 1e-9
    assert abs(rows[0]["q"] - 0.05) < 1e-9
    # tiny tails keep relative precision: Q(1, 165) = exp(-165)
    assert rows[1]["p"] > 0 and abs(rows[1]["q"] / math.exp(-165.0) - 1) < 1e-9


def test_welch_matches_formula(spark):
    a = [1.0, 2.0, 3.0, 4.0, 9.0]
    b = [2.0, 2.5, 3.5, 10.0, 11.0, 12.0]
    df = spark.createDataFrame([(1, x) for x in a] + [(0, x) for x in b], "g int, x double")
    r = welch_ttest(df, F.col("g") == 1, F.col("g") == 0, F.col("x")).first()

    def var(v):
        m = sum(v) / len(v)
        return sum((y - m) ** 2 for y in v) / (len(v) - 1)
    va, vb = var(a) / len(a), var(b) / len(b)
    t = (sum(a) / len(a) - sum(b) / len(b)) / math.sqrt(va + vb)
    dof = (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1))
    assert abs(r["t"] - t) < 1e-12 and abs(r["df"] - dof) < 1e-9 and 0 < r["p_value"] < 1


def test_chi2_independence_with_yates(spark):
    grid = spark.createDataFrame([("a", 0, 10), ("a", 1, 20), ("b", 0, 30), ("b", 1, 40)],
                                 "r string, c int, n long")
    r = chi2_independence(grid, "r", "c", "n").first()
    obs = [[10, 20], [30, 40]]
    n = 100
    rt, ct = [30, 70], [40, 60]
    chi2 = sum((max(abs(obs[i][j] - rt[i] * ct[j] / n) - 0.5, 0)) ** 2 / (rt[i] * ct[j] / n)
               for i in range(2) for j in range(2))
    assert r["dof"] == 1 and abs(r["chi2"] - chi2) < 1e-12


def test_goodness_of_fit(spark):
    obs = spark.createDataFrame([(i, c) for i, c in enumerate([20, 20, 20, 20, 20, 20, 0])],
                                "wd int, n long")
    r = chi2_goodness_of_fit(obs, "n").first()
    e = 120 / 7
    assert abs(r["chi2"] - (6 * (20 - e) ** 2 / e + e)) < 1e-9 and r["dof"] == 6
    # chi2 = 20 on 6 degrees of freedom: p is about 0.0028
    assert abs(r["p_value"] - 0.0027693957155115775) < 1e-9 and r["significant"]


def test_roc_auc_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 1), float(rnd.randint(0, 20))) for _ in range(400)]
    df = spark.createDataFrame(rows, "y int, s double")
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    expect = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
    for ranges in (None, 3):
        got = roc_auc(df, F.col("y"), F.col("s"), num_ranges=ranges).first()
        assert got["positives"] == len(pos) and abs(got["auc"] - expect) < 1e-12


def test_classification_report(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0), (0, 1)], "y int, p int")
    got = {(r["metric"], r["label"]): r["value"] for r in classification_report(df, "y", "p").collect()}
    assert got[("precision", "1")] == 0.5 and got[("recall", "0")] == 2 / 3
    assert got[("accuracy", "all")] == 0.6 and got[("support", "0")] == 3
    assert abs(got[("f1", "macro")] - (0.5 + 2 / 3) / 2) < 1e-12


def test_sorted_value_list_orders_like_spark(spark):
    from tessera.operators.stats import sorted_value_list

    df = spark.createDataFrame([("b",), (None,), ("a",), ("é",), ("b",), ("Z",)], "c string")
    want = [r[0] for r in df.select("c").distinct().orderBy("c").collect()]
    assert sorted_value_list(df, "c") == want == [None, "Z", "a", "b", "é"]
    nums = spark.createDataFrame([(2.0,), (float("nan"),), (None,), (-1.0,)], "x double")
    got = sorted_value_list(nums, "x")
    assert got[0] is None and got[1:3] == [-1.0, 2.0] and got[3] != got[3]


def test_statistics_without_variance_are_null(spark):
    same = spark.createDataFrame([(g, 2.0) for g in "aabb"], "g string, v double")
    row = welch_ttest(same, F.col("g") == "a", F.col("g") == "b", F.col("v")).first()
    assert (row["n1"], row["t"], row["p_value"]) == (2, None, None)
    none = spark.createDataFrame([("a", 0), ("b", 0)], "g string, n long")
    assert chi2_goodness_of_fit(none, "n").first()["chi2"] is None


def test_mean_of_extreme_amounts(spark):
    made = spark.createDataFrame([("x", float("inf")), ("x", 1.0), ("y", 1e30), ("y", 1e30)], "event_type string, amount double")
    assert {r["event_type"]: r["avg_amount"] for r in type_summary(made).collect()} == {"x": float("inf"), "y": 1e30}
