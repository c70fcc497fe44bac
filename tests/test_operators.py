"""Operators on small hand-built frames: tree walks with cycles and missing parents, unique
lookups, check semantics, reconciliation, grids, approximate quantile error, profiles."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.compare import key_set_diff, reconcile
from tessera.operators.hierarchy import tree_paths
from tessera.operators.integrity import (cascade_delete, check_violations, duplicate_keys,
                                         missing_references, unique_violations, with_identity)
from tessera.operators.profile import approx_quantiles, box_stats, null_profile
from tessera.operators.relational import broadcast_if_small, unique_lookup
from tessera.operators.stats import full_grid_counts


def test_tree_paths_skips_orphans_and_cycles(spark):
    rows = [(1, None, "root"), (2, 1, "a"), (3, 2, "b"), (4, 3, "c"), (5, 99, "orphan"),
            (6, 5, "under orphan"), (7, 8, "x"), (8, 7, "y"), (9, None, "second root")]
    df = spark.createDataFrame(rows, "id long, parent long, name string")
    got = {r["id"]: (r["depth"], r["path"]) for r in tree_paths(df, "id", "parent", "name").collect()}
    assert got == {1: (0, "root"), 2: (1, "root > a"), 3: (2, "root > a > b"),
                   4: (3, "root > a > b > c"), 9: (0, "second root")}


def test_unique_lookup_fails_on_several_matches(spark):
    left = spark.createDataFrame([(1, "A"), (2, "B"), (3, "Z")], "id int, code string")
    ok = spark.createDataFrame([("A", "alpha"), ("B", "beta")], "code2 string, title string")
    out = unique_lookup(left, ok, "code", "code2", "title", "t").orderBy("id").collect()
    assert [r["t"] for r in out] == ["alpha", "beta", None]
    dup = spark.createDataFrame([("A", "alpha"), ("A", "again")], "code2 string, title string")
    with pytest.raises(Exception):
        unique_lookup(left, dup, "code", "code2", "title", "t").collect()
    # a duplicated key that nothing looks up does not fail the job
    other = spark.createDataFrame([("Q", "q1"), ("Q", "q2"), ("B", "beta")], "code2 string, title string")
    assert unique_lookup(left.where("id = 2"), other, "code", "code2", "title", "t").first()["t"] == "beta"


def test_checks_pass_on_null_and_unique_ignores_null(spark):
    df = spark.createDataFrame([(1, None, "a@x"), (2, 5, "a@x"), (3, 0, None), (4, 2, None)],
                               "id int, grade int, email string")
    got = {r["rule"]: r["violations"] for r in check_violations(
        df, {"grade": F.col("grade").between(1, 4), "id": F.col("id").isNotNull()}).collect()}
    assert got == {"grade": 2, "id": 0}
    assert unique_violations(df, "email").first()["violations"] == 2
    assert duplicate_keys(df, ["email"]).count() == 2  # 'a@x' and the NULL group
    assert missing_references(spark.createDataFrame([(1,), (None,), (7,)], "k int"), df, "k", "id").count() == 1


def test_cascade_and_identity(spark):
    parent = spark.createDataFrame([(1,), (2,), (3,)], "pid int")
    child = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (9, "orphan")], "pid int, v string")
    p, c = cascade_delete(parent, child, "pid", "pid", spark.createDataFrame([(2,)], "pid int"))
    assert sorted(r[0] for r in p.collect()) == [1, 3]
    assert sorted(r["v"] for r in c.collect()) == ["a", "orphan"]
    ids = with_identity(spark.createDataFrame([("b", 2), ("a", 9), ("a", 1)], "k string, n int"),
                        "key", [F.col("k"), F.col("n")], num_ranges=2)
    assert [(r["k"], r["n"], r["key"]) for r in ids.orderBy("key").collect()] == [
        ("a", 1, 1), ("a", 9, 2), ("b", 2, 3)]


def test_reconcile_statuses_and_key_diff(spark):
    left = spark.createDataFrame([("a", 2, 1.0), ("b", 1, 5.0), ("c", 3, 2.0), (None, 1, 1.0)],
                                 "k string, n long, v double")
    right = spark.createDataFrame([("a", 2, 1.0000000001), ("b", 2, 5.0), ("d", 1, 1.0), (None, 1, 1.0)],
                                  "k string, n long, v double")
    got = {r["k"]: r["status"] for r in reconcile(left, right, ["k"], "n", "v").collect()}
    assert got == {"a": "match", "b": "differs", "c": "left_only", "d": "right_only", None: "match"}
    diff = {(r["k"], r["side"]) for r in key_set_diff(left, right, "k").collect()}
    assert diff == {("c", "a_only"), ("d", "b_only")}


def test_full_grid_has_zero_cells(spark):
    df = spark.createDataFrame([("x", 0), ("x", 0), ("y", 1)], "r string, c int")
    got = {(r["r"], r["c"]): r["n"] for r in full_grid_counts(df, "r", "c", "n").collect()}
    assert got == {("x", 0): 2, ("x", 1): 0, ("y", 0): 0, ("y", 1): 1}


def test_approx_quantiles_rank_error(spark):
    rnd = random.Random(5)
    vals = [float(rnd.randint(0, 10_000)) for _ in range(20_000)]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, v double")
    probs = {"p25": 0.25, "p50": 0.5, "p99": 0.99}
    r = approx_quantiles(df, ["g"], "v", probs).first()
    n = len(vals)
    assert r["n"] == n
    for name, q in probs.items():
        v = r[name]
        assert v in set(vals)
        below = sum(1 for x in vals if x <= v)
        assert abs(below - q * n) <= 0.01 * n + 1


def test_box_stats_and_profile(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4, 100]] + [("a", None), ("b", None)],
                               "g string, v double")
    r = box_stats(df, ["g"], "v").collect()
    assert len(r) == 1
    a = r[0]
    assert (a["n"], a["q1"], a["median"], a["q3"]) == (5, 2.0, 3.0, 4.0)
    assert (a["lower_whisker"], a["upper_whisker"], a["outliers"]) == (1.0, 4.0, 1)
    prof = {x["column_name"]: (x["data_type"], x["null_count"], x["row_count"]) for x in null_profile(df).collect()}
    assert prof == {"g": ("string", 0, 7), "v": ("double", 2, 7)}


def test_broadcast_only_after_size_check(spark):
    small = spark.range(10)
    big = spark.range(100)
    assert "broadcast" in broadcast_if_small(small, 50)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in broadcast_if_small(big, 50)._jdf.queryExecution().logical().toString().lower()


def test_grids_take_any_text(spark):
    # made up for the test: values with a backtick, and equal to a column's name
    df = spark.createDataFrame([("a", "x`y"), ("r", "r"), (None, "r"), ("a", None)], "r string, c string")
    got = {(x["r"], x["c"]): x["n"] for x in full_grid_counts(df, "r", "c", "n").collect()}
    assert got == {("a", "x`y"): 1, ("a", "r"): 0, ("r", "x`y"): 0, ("r", "r"): 1, (None, "x`y"): 0, (None, "r"): 1}
