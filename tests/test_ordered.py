"""The range-partitioned helpers against plain windows and brute force, with several ranges
forced so the cross-range offsets are exercised, on inputs with NULL keys, ties and one key
holding most rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.ordered import exact_quantiles, ordered_positions
from tessera.operators.running import running_total, trailing_frame


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # key 1 holds about 60% of rows; some keys and values are NULL; values repeat
        k = 1 if rnd.random() < 0.6 else rnd.choice([2, 3, None])
        v = None if rnd.random() < 0.05 else float(rnd.randint(0, 50))
        rows.append((i, k, v))
    return rows


def test_positions_match_plain_window(spark):
    df = spark.createDataFrame(_rows(), "id long, k long, v double")
    for parts in ([], ["k"]):
        for ranges in (1, 5):
            out = ordered_positions(df, parts, [F.col("v"), F.col("id")],
                                    {"s": F.col("v").cast("decimal(20,2)")}, num_ranges=ranges)
            w = (Window.partitionBy(*parts) if parts else Window.partitionBy()).orderBy(
                F.col("v").asc_nulls_first(), "id")
            ref = df.select("id", F.row_number().over(w).alias("p"),
                            F.sum(F.col("v").cast("decimal(20,2)")).over(
                                w.rowsBetween(Window.unboundedPreceding, 0)).alias("r"),
                            F.count(F.lit(1)).over(
                                Window.partitionBy(*parts) if parts else Window.partitionBy()).alias("c"))
            mine = out.select("id", F.col("_pos").alias("p"), F.col("_run_s").alias("r"),
                              F.col("_count").alias("c"))
            assert mine.exceptAll(ref).count() == 0 and ref.exceptAll(mine).count() == 0


def test_exact_quantiles_both_paths(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k long, v double")
    probs = {"q1": 0.25, "med": 0.5, "q3": 0.75, "p99": 0.99}
    for ranges in (None, 4):
        got = {r["k"]: r for r in exact_quantiles(df, ["k"], "v", probs, num_ranges=ranges).collect()}
        for key in (1, 2, 3, None):
            vals = np.array([v for _, k, v in rows if k == key and v is not None])
            for name, q in probs.items():
                assert abs(got[key][name] - float(np.quantile(vals, q))) < 1e-9
            assert got[key]["n"] == len(vals)


def test_running_total_and_trailing_frame(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(1, 501)], "id long, v double")
    r = running_total(df, [], [F.col("id")], "v", pos_name="pos", run_name="run", num_ranges=6)
    got = {row["id"]: row["run"] for row in r.collect()}
    acc = 0.0
    for i in range(1, 501):
        acc += i % 7
        assert got[i] == acc
    by = {row["pos"]: row for row in trailing_frame(r, [], "pos", 3, ["id"], ["v"], rows_per_bucket=10).collect()}
    assert len(by) == 500 and all(by[i]["v_lag2"] == (i - 2) % 7 for i in range(3, 501))
    assert by[1]["v_lag1"] is None and by[2]["v_lag2"] is None
    assert by[10]["v_lag0"] == 10 % 7 and by[10]["v_lag2"] == 8 % 7


def test_copies_spread_over_ranges_with_row_origin(spark):
    import tempfile

    from tessera.operators.ordered import store_in_order
    from tessera.sources.tables import read_table_with_origin

    root = tempfile.mkdtemp(prefix="tessera-copies-")
    # made up for the test: one row copied 4,000 times plus a few distinct rows
    rows = [(1, 5.0)] * 4000 + [(i, float(i)) for i in range(2, 50)]
    spark.createDataFrame(rows, "k long, v double").coalesce(2).write.parquet(f"{root}/t.parquet")
    df = read_table_with_origin(spark, root, "t")
    keys = [F.col("k"), F.col("v"), F.col("_origin_file"), F.col("_origin_row")]
    ranges = store_in_order(df, ["k", "v", "_origin_file", "_origin_row"], num_ranges=4)
    sizes = sorted(r["count"] for r in ranges.groupBy("_range").count().collect())
    assert len(sizes) >= 3 and sizes[-1] < 3000
    pos = ordered_positions(df, [], keys, num_ranges=4)
    assert sorted(r["_pos"] for r in pos.select("_pos").collect()) == list(range(1, len(rows) + 1))


def test_size_hint_only_picks_the_route(spark):
    # a caller's size hint must not change values: the one-aggregate route (small=True) and the
    # counted, stored route agree on quantiles to the last digit, and on positions
    df = spark.createDataFrame(_rows(), "id long, k long, v double").withColumn("v", F.col("v") / 7)
    probs = {"med": 0.5, "p90": 0.9, "p1": 0.01}
    one = {r["k"]: r.asDict() for r in exact_quantiles(df, ["k"], "v", probs, small=True).collect()}
    counted = {r["k"]: r.asDict() for r in exact_quantiles(df, ["k"], "v", probs, num_ranges=5).collect()}
    assert one.keys() == counted.keys()
    for k, row in one.items():
        assert row == counted[k]
    a = ordered_positions(df, ["k"], [F.col("v"), F.col("id")], small=True)
    b = ordered_positions(df, ["k"], [F.col("v"), F.col("id")], num_ranges=5)
    pick = ["id", "_pos", "_count"]
    assert sorted(map(tuple, a.select(pick).collect())) == sorted(map(tuple, b.select(pick).collect()))
