"""User-record validation against a plain Python reading of the same rules, on the stored
pages and on hand-written records with every kind of defect."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from tessera.operators.validate import validate_records
from tessera.plans.users import USER_SPEC, user_validation_errors
from tessera.sources.pages import page_records

INT_TEXT = re.compile(r"^[+-]?[0-9]+$")
DEC_TEXT = re.compile(r"^[ \t\n\x0b\f\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[ \t\n\x0b\f\r]*$")
WORDS = {"true", "false", "yes", "no", "on", "off", "1", "0", "t", "f", "y", "n"}
MISSING = object()


def _kind_integer(v, rule=None):
    if v is MISSING:
        return "missing"
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "type"
    if isinstance(v, int):
        n = v
    elif isinstance(v, float) and v.is_integer():
        n = int(v)
    elif isinstance(v, str) and INT_TEXT.match(v):
        n = int(v)
    else:
        return "type"
    return "rule" if rule and not rule(n) else None


def _kind_text(v, rule=None):
    if v is MISSING:
        return "missing"
    if v is None:
        return "null"
    if not isinstance(v, str):
        return "type"
    return "rule" if rule and not rule(v) else None


def _kind_number(v, rule=None):
    if v is MISSING:
        return "missing"
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "type"
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str) and DEC_TEXT.match(v):
        x = float(v)
    else:
        return "type"
    return "rule" if rule and not rule(x) else None


def _kind_bool(v):
    if v is MISSING:
        return "missing"
    if v is None:
        return "null"
    if isinstance(v, bool) or (isinstance(v, str) and v.lower() in WORDS):
        return None
    return "type"


def _kind_date(v):
    if v is MISSING:
        return "missing"
    if v is None:
        return "null"
    if isinstance(v, str) and re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", v):
        try:
            dt.date.fromisoformat(v)
            return None
        except ValueError:
            pass
    return "type"


def _email_ok(s):
    return "@" in s and "." in s.rsplit("@", 1)[1]


def python_errors(rec) -> list[tuple[str, str]]:
    get = (lambda k: rec.get(k, MISSING)) if isinstance(rec, dict) else (lambda k: MISSING)
    out = []
    for name, kind in (("id", _kind_integer(get("id"))), ("username", _kind_text(get("username"))),
                       ("email", _kind_text(get("email"), _email_ok)),
                       ("age", _kind_integer(get("age"), lambda a: a >= 0)),
                       ("is_active", _kind_bool(get("is_active"))),
                       ("signup_date", _kind_date(get("signup_date")))):
        if kind:
            out.append((name, kind))
    p = get("profile")
    if p is MISSING:
        out.append(("profile", "missing"))
    elif p is None:
        out.append(("profile", "null"))
    elif not isinstance(p, dict):
        out.append(("profile", "type"))
    else:
        for m, kind in (("country", _kind_text(p.get("country", MISSING))),
                        ("tier", _kind_text(p.get("tier", MISSING))),
                        ("score", _kind_number(p.get("score", MISSING), lambda s: 0 <= s <= 100))):
            if kind:
                out.append((f"profile.{m}", kind))
    t = get("tags")
    if t is None:
        out.append(("tags", "null"))
    elif t is not MISSING and not (isinstance(t, list) and all(isinstance(x, str) for x in t)):
        out.append(("tags", "type"))
    return out


def python_records(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return []
    if isinstance(doc, dict) and isinstance(doc.get("results"), list):
        return doc["results"]
    return doc if isinstance(doc, list) else []


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_errors_match_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} data")
    pages = spark.read.parquet(os.path.join(data_dir, "api_users.parquet")).collect()
    expect = set()
    for p in pages:
        for i, rec in enumerate(python_records(p["body"])):
            for f, k in python_errors(rec):
                expect.add((p["page_id"], i, f, k))
    got = {tuple(r) for r in user_validation_errors(spark, data_dir).collect()}
    assert got == expect


def test_hand_written_records(spark):
    # made up for the test: one record per defect
    recs = [
        {"id": 1, "username": "a", "email": "a@x.io", "age": 30, "is_active": True,
         "signup_date": "2020-01-02", "profile": {"country": "KR", "tier": "free", "score": 10},
         "tags": ["x"], "extra": 1},
        {"id": "7", "username": 5, "email": "no-at", "age": -5, "is_active": "YES",
         "signup_date": "2024-02-30", "profile": None, "tags": None},
        {"id": 3.5, "email": None, "age": "3.0", "is_active": 2, "signup_date": 20240101,
         "profile": {"country": "KR", "score": "150"}, "tags": ["a", 1]},
        {"id": 4.0, "username": "d", "email": "d@e.", "age": 1, "is_active": "off",
         "signup_date": "2024-01-01", "profile": [1], "tags": "x"},
        "not an object",
    ]
    body = json.dumps({"status": "ok", "count": len(recs), "results": recs})
    pages = spark.createDataFrame([(1, body), (2, "{broken"), (3, json.dumps(recs[:1]))],
                                  "page_id long, body string")
    records, bad = page_records(pages, "body", ["page_id"])
    assert [r[0] for r in bad.select("page_id").collect()] == [2]
    checked = validate_records(records, "record", USER_SPEC, ["page_id", "record_index"])
    got = {(r["page_id"], r["record_index"]): [tuple(e) for e in r["errors"]]
           for r in checked.collect()}
    for i, rec in enumerate(recs):
        assert got[(1, i)] == python_errors(rec), i
    assert got[(3, 0)] == []
    typed = checked.where("page_id = 3").select("typed.*").first()
    assert typed["id"] == 1 and typed["signup_date"] == dt.date(2020, 1, 2)
    assert typed["profile"]["score"] == 10.0 and typed["tags"] == ["x"]
    assert checked.where("page_id = 1 AND record_index = 3").select("typed.id").first()[0] == 4


def test_split_conserves_rows(spark, data_root):
    from tessera.plans.users import user_records_validation
    out = user_records_validation(spark, os.path.join(data_root, "sf0.001"))
    n = out.count()
    assert n == out.where("valid").count() + out.where("NOT valid").count()
    assert out.where(F.col("valid") != (F.col("error_count") == 0)).count() == 0


def test_valid_profile_summary_counts_users_and_records(spark, data_root):
    import os
    from collections import defaultdict

    from tessera.plans.users import user_valid_profile_summary, validated_users

    data_dir = os.path.join(data_root, "sf0.001")
    groups = defaultdict(list)
    for row in validated_users(spark, data_dir).select("typed", "valid").collect():
        if row["valid"]:
            profile = row["typed"]["profile"]
            groups[profile["country"], profile["tier"]].append((row["typed"]["id"], float(profile["score"])))
    found = {(r["country"], r["tier"]): r for r in user_valid_profile_summary(spark, data_dir).collect()}
    assert found.keys() == groups.keys() and groups
    for key, records in groups.items():
        assert (found[key]["users"], found[key]["records"]) == (len({i for i, _ in records}), len(records))
        assert abs(found[key]["mean_score"] - sum(s for _, s in records) / len(records)) < 1e-9
