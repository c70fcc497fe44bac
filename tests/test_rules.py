"""Semantic rules where the obvious Spark call gives a different answer: rounding modes, NULL
clipping, Unicode trimming, coercion without errors, two-digit years, weekday numbering, show
keys and episode markers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.functions.dates import parse_iso_or_us_short, parse_short_year_pivot, weekday_monday0
from tessera.functions.numbers import clip, round_half_even, round_half_up
from tessera.functions.text import decimal_text_to_double, email_shape_ok, unicode_trim
from tessera.plans.academic import gpa_tier, grade_label, score_band
from tessera.plans.viewing import has_episode_marker, show_key


def _one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("y")).first()[0]


def test_rounding_modes(spark):
    assert _one(spark, lambda c: round_half_even(c, 2), 1.015, "x double") == 1.01
    assert _one(spark, lambda c: round_half_even(c, 0), 2.5, "x double") == 2.0
    assert _one(spark, lambda c: round_half_even(c, 0), 3.5, "x double") == 4.0
    assert str(_one(spark, lambda c: round_half_up(c, 1), Decimal("2.25"), "x decimal(5,2)")) == "2.3"


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(None,), (5.0,), (-5.0,), (50.0,)], "x double")
    got = [r[0] for r in df.select(clip(F.col("x"), F.lit(0.0), F.lit(10.0))).collect()]
    assert got == [None, 5.0, 0.0, 10.0]


def test_unicode_trim_and_show_key(spark):
    # ideographic and no-break spaces are white space too
    assert _one(spark, unicode_trim, "　 Harbor ", "x string") == "Harbor"
    cases = {"Harbor: Season 2: Fog": "Harbor", "Orbit: The Return": "Orbit",
             "3:15 Express": "3:15 Express", " : 7화": "", "바다 12화": "바다 12화"}
    for title, key in cases.items():
        assert _one(spark, show_key, title, "x string") == key


def test_episode_markers(spark):
    yes = ["Harbor: Season 2: Fog", "바다 12화", "Show 3회", "Show: 시즌 2", "Show: 파트　2",
           "Show 2기: Dawn", "Show 2기：Dawn", "Show: Episode", "Show: Class 3", "Show 2021-05-04"]
    no = ["Orbit: The Return", "3:15 Express", "Season finale", "Show 12화 special", "episode 3"]
    for t in yes:
        assert _one(spark, has_episode_marker, t, "x string"), t
    for t in no:
        assert not _one(spark, has_episode_marker, t, "x string"), t


def test_coercion_never_raises(spark):
    vals = ["12", " 3.0 ", "-5", ".5", "abc", "N/A", "", None, "1e5", "1,000"]
    df = spark.createDataFrame([(v,) for v in vals], "x string")
    got = [r[0] for r in df.select(decimal_text_to_double(F.col("x"))).collect()]
    assert got == [12.0, 3.0, -5.0, 0.5, None, None, None, None, None, None]


def test_dates(spark):
    df = spark.createDataFrame([("2024-03-05",), ("03/05/24",), ("2024-02-30",), ("3/5/24",), ("",)],
                               "x string")
    got = [r[0] for r in df.select(parse_iso_or_us_short(F.col("x"))).collect()]
    assert got == [dt.date(2024, 3, 5), dt.date(2024, 3, 5), None, None, None]
    df = spark.createDataFrame([("12/31/69",), ("1/1/68",), ("7/4/99",)], "x string")
    got = [r[0] for r in df.select(parse_short_year_pivot(F.col("x"))).collect()]
    assert got == [dt.date(1969, 12, 31), dt.date(2068, 1, 1), dt.date(1999, 7, 4)]


def test_short_year_rejects_impossible_and_other_shapes(spark):
    rows = [("2/29/00",), ("2/29/72",), ("2/29/01",), ("13/1/20",), ("1/1/2020",), ("1-1-20",), (None,)]
    df = spark.createDataFrame(rows, "x string")
    got = [r[0] for r in df.select(parse_short_year_pivot(F.col("x"))).collect()]
    assert got == [dt.date(2000, 2, 29), dt.date(1972, 2, 29), None, None, None, None, None]
    # 2025-06-30 was a Monday
    assert _one(spark, weekday_monday0, dt.date(2025, 6, 30), "x date") == 0
    assert _one(spark, weekday_monday0, dt.date(2025, 7, 6), "x date") == 6


def test_labels_and_fall_through(spark):
    assert [_one(spark, grade_label, g, "x int") for g in (1, 2, 4, 0, 5)] == [
        "freshman", "2-year", "senior", "0-year", "5-year"]
    assert [_one(spark, score_band, s, "x double") for s in (None, 90.0, 89.99, 60.0, 59.0)] == [
        "no score", "A", "B", "D", "F"]
    # a NULL GPA falls through to the top tier
    assert _one(spark, gpa_tier, None, "x double") == "above 3.5"
    assert _one(spark, gpa_tier, 3.5, "x double") == "3.0 to 3.5"


def test_email_shape(spark):
    got = {e: _one(spark, email_shape_ok, e, "x string") for e in ("a@b.", "a@b", "ab.c", "a@x@b.c")}
    assert got == {"a@b.": True, "a@b": False, "ab.c": False, "a@x@b.c": True}
