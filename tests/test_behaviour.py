"""Sessions, funnels, retention, overlaps, versions, scores, the hourly stream and the report backfill on rows
made up for the tests, against plain calculations. One client, user or member holds a third of the rows or more."""

from __future__ import annotations

import datetime as dt
import os
import random
from itertools import groupby

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import _close
from tessera.operators.funnel import funnel_depth
from tessera.operators.overlap import most_overlapping
from tessera.plans import sales_backfill
from tessera.plans.shoppers import FUNNEL, funnel_report, score_buyers, weekly_retention
from tessera.plans.users import profile_versions

START = dt.datetime(2025, 3, 1)


def same(got, want):
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def depth(events):
    reached, last = 0, dt.datetime.min
    for at, same_time in groupby(sorted(events), key=lambda e: e[0]):
        if reached < 4 and any(step == reached + 1 for _, step in same_time) and at > last:
            reached, last = reached + 1, at
    return reached


@pytest.mark.parametrize("slice_unit", ["MINUTE", "HOUR", "YEAR"])
def test_funnel_depth_needs_rising_times(spark, slice_unit):
    pick = random.Random(2)
    rows = [(0 if i % 3 == 0 else pick.randrange(150), START + dt.timedelta(seconds=pick.randrange(0, 20_000, 40)), pick.choice([1, 1, 2, 3, 4, None]))
            for i in range(1200)]
    events = spark.createDataFrame([*rows, *rows[:50], (None, START, 1)], "user long, at timestamp_ntz, step int").repartition(3)
    users = {user for user, _, step in rows if step}
    want = [(user, depth([(at, step) for u, at, step in rows if u == user and step])) for user in users]
    got = funnel_depth(events, "user", "at", F.col("step"), 4, slice_unit=slice_unit).collect()
    same(got, want)
    assert {d for _, d in want} == {0, 1, 2, 3, 4}


def test_funnel_without_shoppers_has_four_rows(spark):
    events = spark.createDataFrame([(1, START, "View")], "user_id long, ts timestamp_ntz, event_type string")
    same(funnel_report(events).collect(), [(i, name, 0, None, None) for i, name in enumerate(FUNNEL, 1)])


def test_retention_has_weeks_without_activity(spark):
    monday = dt.datetime(2025, 1, 6)
    rows = [(1, monday), (1, monday), (1, monday + dt.timedelta(days=21)), (2, monday + dt.timedelta(days=6, hours=23)),
            (3, monday + dt.timedelta(days=14)), (None, monday + dt.timedelta(days=28))]
    got = weekly_retention(spark.createDataFrame(rows, "user_id long, ts timestamp_ntz")).collect()
    first, third = dt.date(2025, 1, 6), dt.date(2025, 1, 20)
    same(got, [(first, 0, 2, 2, 1.0), (first, 1, 2, 0, 0.0), (first, 2, 2, 0, 0.0), (first, 3, 2, 1, 0.5), (first, 4, 2, 0, 0.0),
               (third, 0, 1, 1, 1.0), (third, 1, 1, 0, 0.0), (third, 2, 1, 0, 0.0)])


@pytest.mark.parametrize("ways", [{"small": True}, {"num_ranges": 5}])
def test_equal_buyers_score_alike(spark, ways):
    pick = random.Random(3)
    rows = [(0 if i % 3 == 0 else pick.randrange(40), START + dt.timedelta(days=pick.randrange(9)), pick.choice([None, 5.0, 5.0, 7.5])) for i in range(300)]
    buyers = {}
    for user, at, amount in rows:
        last, n, total = buyers.get(user, (at, 0, 0.0))
        buyers[user] = (max(last, at), n + 1, total + (amount or 0.0))
    newest = max(last for last, _, _ in buyers.values())
    measured = {user: ((newest - last).days, n, total) for user, (last, n, total) in buyers.items()}

    def score(worse):
        return 1 + 5 * sum(map(worse, measured.values())) // len(measured)

    want = [(user, days, n, total, score(lambda m: m[0] > days), score(lambda m: m[1] < n), score(lambda m: m[2] < total))
            for user, (days, n, total) in measured.items()]
    same(score_buyers(spark.createDataFrame(rows, "user_id long, ts timestamp_ntz, amount double"), **ways).collect(), want)


@pytest.mark.parametrize("wide_sets,wide_members", [(2000, 8), (25, 3), (8, 6)])
def test_overlaps_with_members_of_nearly_everything(spark, wide_sets, wide_members):
    pick = random.Random(4)
    rows = [(member, f"s{item:02}") for member in range(3) for item in range(60) if pick.random() < 0.9]
    rows += [(pick.randrange(3, 40), f"s{pick.randrange(60) // 2:02}") for _ in range(250)]
    frame = spark.createDataFrame([*rows, *rows[:30], (None, "s01"), (4, None)], "member long, item string").repartition(3)
    got = most_overlapping(frame, "member", "item", top=4, wide_sets=wide_sets, wide_members=wide_members).collect()

    members = {item: {m for m, i in rows if i == item} for _, item in rows}
    want = []
    for item, own in members.items():
        others = [(-len(own & theirs) / len(own | theirs), -len(own & theirs), other) for other, theirs in members.items()
                  if other != item and len(own & theirs) >= 2]
        want += [(item, rank, other, -common, -similarity) for rank, (similarity, common, other) in enumerate(sorted(others)[:4], 1)]
    same(got, want)


@pytest.mark.parametrize("ways", [{"small": True}, {"num_ranges": 6}])
def test_profile_versions_follow_changes(spark, ways):
    pick = random.Random(5)
    rows = [(page, place, START + dt.timedelta(hours=pick.randrange(60)), 0 if place % 3 == 0 else pick.randrange(12), pick.choice(["KR", "US"]),
             pick.choice(["gold", "gold", "free"])) for page in range(40) for place in range(8)]
    rows.append((99, 0, None, 0, "KR", "gold"))
    latest = {}
    for page, place, at, user, country, tier in rows:
        if at:
            latest[user, at] = max(latest.get((user, at), ((-1, -1), "", "")), ((page, place), country, tier))
    want = []
    for user in {user for user, _ in latest}:
        versions = []
        for (_, at), (_, country, tier) in sorted((key, value) for key, value in latest.items() if key[0] == user):
            if not versions or versions[-1][:2] != (country, tier):
                versions.append((country, tier, at))
        ends = [at for *_, at in versions[1:]] + [None]
        want += [(user, i, *version, end, end is None) for i, (version, end) in enumerate(zip(versions, ends), 1)]
    records = spark.createDataFrame(rows, "page_id long, record_index int, fetched_at timestamp_ntz, id long, country string, tier string")
    same(profile_versions(records.repartition(4), **ways).collect(), want)


def test_backfill_without_dates_has_no_runs(spark):
    feed = spark.createDataFrame([("1", "?", None, "c", "1", "2", "0")],
                                 "order_id string, order_date string, region string, category string, quantity string, unit_price string, discount string")
    assert sales_backfill.month_end_reports(feed).collect() == []
