"""The churn and viewing studies: prepared features against a plain calculation, and whole reports."""

from __future__ import annotations

import statistics

import pytest

from tessera.plans import churn, viewing
from tessera.sources.tables import read_table


def test_features_are_scaled_and_encoded_from_training_rows(spark, sf0001):
    raw = {r["customer_id"]: r.asDict() for r in read_table(spark, sf0001, "churn_customers").collect()}
    scaled = churn.churn_impute_scale(spark, sf0001).collect()
    train = [raw[r["customer_id"]] for r in scaled if r["split"] == "train"]
    assert len(scaled) == len(raw)
    for name in churn.NUMERIC:
        middle = statistics.median(r[name] for r in train if r[name] is not None)
        filled = [middle if r[name] is None else r[name] for r in train]
        mean, spread = statistics.fmean(filled), statistics.pstdev(filled)
        for r in scaled:
            value = raw[r["customer_id"]][name]
            assert r[f"z_{name}"] == pytest.approx(((middle if value is None else value) - mean) / spread, abs=1e-9)

    positions = {f: {v: i for i, v in enumerate(sorted({str(r[f]) for r in train if r[f] is not None}))} for f in churn.CATEGORICAL}
    encoded = churn.churn_one_hot_encode(spark, sf0001).collect()
    assert len(encoded) == len(raw) * len(churn.CATEGORICAL)
    for r in encoded:
        assert r["position"] == positions[r["feature"]].get(r["value"])


def test_churn_study_has_every_part(spark, sf0001):
    rows = churn.churn_study(spark, sf0001).collect()
    assert {r["section"] for r in rows} == {"profile", "class_balance", "group_means", "welch_ttest", "chi2", "model"}
    found = {(r["metric"], r["label"]): r["value"] for r in rows if r["section"] == "profile"}
    tenures = [r["tenure_months"] for r in read_table(spark, sf0001, "churn_customers").collect()]
    assert found["null_count", "tenure_months"] == tenures.count(None)
    assert found["p50", "tenure_months"] == statistics.median(t for t in tenures if t is not None)


def test_viewing_report_has_every_part(spark, sf0001):
    rows = viewing.viewing_history_report(spark, sf0001).collect()
    found = {(r["section"], r["metric"]): r["value"] for r in rows}
    assert {s for s, _ in found} == {"classes", "kpi", "top_shows", "weekday_views", "weekend_ttest", "weekday_chi2"}
    total = read_table(spark, sf0001, "view_history").count()
    assert sum(v for (s, _), v in found.items() if s == "weekday_views") == found["kpi", "rows"] == total
