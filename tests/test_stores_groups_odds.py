"""Event and log stores that are loaded again, groups linked by keys, and odds of an event, on rows made up for the
tests, against plain calculations."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.groups import linked_groups
from tessera.operators.recommend import recommend_related
from tessera.operators.survival import driver_odds, survival_curves
from tessera.plans import arrivals
from tessera.session import fresh_dir


def test_groups_follow_chains_and_hubs(spark):
    pick = random.Random(3)
    order = pick.sample(range(300), 300)
    links = [(a, f"chain {i + k}") for i, a in enumerate(order[:120]) for k in (0, 1)]  # each shares a key with the next
    links += [(a, "hub") for a in order[120:200]] + [(a, f"own {a}") for a in range(300)]
    links += [(pick.randrange(200, 290) + 1000, f"pair {pick.randrange(60)}") for _ in range(90)] * 2
    links += [(None, "hub"), (5000, None)]
    group = {a: a for a, _ in links if a is not None}
    first = {}
    for a, key in links:
        if a is not None and key is not None:
            low, high = sorted((group[a], group[first.setdefault(key, a)]))
            group = {m: low if g == high else g for m, g in group.items()}
    sizes = {g: list(group.values()).count(g) for g in set(group.values())}
    got = linked_groups(spark.createDataFrame(links, "id long, key string").repartition(5), "id", "key").collect()
    assert sorted(map(tuple, got)) == sorted((m, g) for m, g in group.items() if sizes[g] > 1)
    assert linked_groups(spark.createDataFrame([], "id long, key string"), "id", "key").isEmpty()


def test_single_loads_add_up_to_one_for_all_days(spark):
    start, pick, rows = dt.datetime(2025, 1, 1), random.Random(4), []
    for i in range(300):
        ts = start + dt.timedelta(hours=i)
        received = ts + dt.timedelta(hours=pick.choice([0, 0, 0, 30, 70]))
        rows += [(i, "view", ts, received)] * pick.choice([1, 1, 2])
        if i % 50 == 0:
            rows.append((i, "view", ts, received + dt.timedelta(days=2)))  # delivered again later
    events = spark.createDataFrame(rows, "event_id long, event_type string, ts timestamp_ntz, received_at timestamp_ntz")
    whole, daily = fresh_dir(spark, "test_store"), fresh_dir(spark, "test_store")
    arrivals.load_all(events, whole)
    days = sorted({r[3].date() for r in rows})
    added = [arrivals.load_day(events, daily, day) for day in days]
    assert sum(added) == 300 and [arrivals.load_day(events, daily, day) for day in days[::4]] == [0] * len(days[::4])
    like = arrivals.arrivals(events)
    one, other = (sorted(map(tuple, arrivals.read_store(spark, store, like).select("event_id", "load_day", "event_day").collect()))
                  for store in (whole, daily))
    assert one == other
    progress = arrivals.load_progress(arrivals.read_store(spark, daily, like)).collect()
    assert sum(r.new_events for r in progress) == 300
    assert {r.event_day for r in progress if r.completeness == 1} == {r[2].date() for r in rows}


def test_recommendations_leave_out_what_is_known(spark):
    chosen = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c"), (3, "z"), (None, "a"), (4, None)], "who long, what string")
    related = spark.createDataFrame([("a", "b", 0.9), ("a", "c", 0.2), ("b", "c", 0.2), ("b", "d", 0.4), ("b", "e", 0.1), ("c", "a", 0.2)],
                                    "what string, other string, similarity double")
    got = recommend_related(chosen, related, "who", "what", top=2).collect()
    assert sorted(map(tuple, got)) == [(1, 1, "c", 0.4, "a"), (1, 2, "d", 0.4, "b"), (2, 1, "a", 0.2, "c")]


def test_survival_counts_those_still_there(spark):
    made = [("a", 1, 1), ("a", 1, 0), ("a", 2, 0), ("a", 3, 1), ("a", 5, 1), ("b", 4, 0), ("c", 2, 1), ("c", None, 1)]
    got = survival_curves(spark.createDataFrame(made, "kind string, months int, left int"), "kind", "months", "left").collect()
    assert sorted(map(tuple, got)) == [("a", 1, 5, 1, pytest.approx(0.8)), ("a", 3, 2, 1, pytest.approx(0.4)), ("a", 5, 1, 1, 0.0), ("c", 2, 1, 1, 0.0)]


def test_odds_match_newtons_method(spark):
    random_ = np.random.default_rng(5)
    n = 800
    size, kind = random_.normal(50, 20, n), random_.choice(["a", "b", "é"], n)
    y = (random_.random(n) < 1 / (1 + np.exp(-(0.04 * (size - 50) + (kind == "b") - 0.5)))).astype(int)
    rows = [(float(s) if i % 40 else None, str(k) if i % 30 else None, int(label)) for i, (s, k, label) in enumerate(zip(size, kind, y))]
    table = spark.createDataFrame(rows, "size double, kind string, left int")

    filled = np.array([np.median([r[0] for r in rows if r[0] is not None]) if r[0] is None else r[0] for r in rows])
    x = np.c_[(filled - filled.mean()) / filled.std(), [[r[1] == "b", r[1] == "é"] for r in rows], np.ones(n)].astype(float)
    beta = np.zeros(4)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        information = (x * (p * (1 - p))[:, None]).T @ x
        beta += np.linalg.solve(information, x.T @ (y - p))
    error = 1.959964 * np.sqrt(np.diag(np.linalg.inv(information)))
    want = {term: tuple(np.exp([b, b - e, b + e])) for term, b, e in zip([("size", None), ("kind", "b"), ("kind", "é")], beta, error)}
    got = {(r.feature, r.value): (r.odds_ratio, r.ci_low, r.ci_high) for r in driver_odds(table, ["size"], ["kind"], "left").collect()}
    assert got.keys() == want.keys()
    for term in want:
        assert got[term] == pytest.approx(want[term], rel=1e-5)

    same = table.withColumn("twice", F.col("size") * 2)
    for undetermined in (driver_odds(same, ["size", "twice"], ["kind"], "left"), driver_odds(table.where("left = 1"), ["size"], ["kind"], "left")):
        assert undetermined.where("odds_ratio IS NOT NULL").isEmpty() and undetermined.count() >= 3
