"""The statistical jobs over stored tables against plain calculations, and the reports' use of one cleaned table."""

from __future__ import annotations

import math
import os
import shutil

import duckdb
import numpy as np
import pytest

from helpers import assert_same_rows
from tessera.plans import churn, events, products, sales, viewing


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} data")
    return path


def rows(data_dir, table, sql):
    return duckdb.sql(sql.format(f"'{data_dir}/{table}.parquet'")).fetchall()


def t_tail(t, df):
    """Two-sided p-value by summing Student's density, with x = |t| + s / (1 - s)."""
    s = (np.arange(2_000_000) + 0.5) / 2_000_000
    x = abs(t) + s / (1 - s)
    log_density = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi) - (df + 1) / 2 * np.log1p(x * x / df)
    return 2 * float(np.mean(np.exp(log_density) / (1 - s) ** 2))


def welch(one, two):
    a, b = (np.var(g, ddof=1) / len(g) for g in (one, two))
    t = (np.mean(one) - np.mean(two)) / math.sqrt(a + b)
    df = (a + b) ** 2 / (a * a / (len(one) - 1) + b * b / (len(two) - 1))
    return len(one), len(two), np.mean(one), np.mean(two), t, df, t_tail(t, df)


def even_chi2_tail(x, dof):
    """Upper tail for an even number of degrees of freedom."""
    return math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(dof // 2))


def test_churn_charges(spark, data_dir):
    got = churn.churn_charges_welch_ttest(spark, data_dir).first()
    charges = rows(data_dir, "churn_customers", "SELECT churn, monthly_charges FROM {} WHERE monthly_charges IS NOT NULL")
    assert tuple(got) == pytest.approx(welch(*[[c for label, c in charges if label == want] for want in (1, 0)]), rel=1e-5)


def test_weekend_views(spark, data_dir):
    got = viewing.viewing_weekend_ttest(spark, data_dir).first()
    days = rows(data_dir, "view_history", "SELECT isodow(strptime(watched, '%m/%d/%y')) > 5, count(*) FROM {} WHERE watched IS NOT NULL GROUP BY strptime(watched, '%m/%d/%y')")
    assert tuple(got) == pytest.approx(welch(*[[n for weekend, n in days if weekend == want] for want in (True, False)]), rel=1e-5)


def test_churn_by_contract(spark, data_dir):
    got = churn.churn_contract_chi2(spark, data_dir).first()
    cells = dict(((c, l), n) for c, l, n in rows(data_dir, "churn_customers", "SELECT contract, churn, count(*) FROM {} WHERE churn IS NOT NULL GROUP BY ALL"))
    contracts, labels = {c for c, _ in cells}, {l for _, l in cells}
    total, chi2 = sum(cells.values()), 0.0
    for c in contracts:
        for l in labels:
            expected = sum(cells.get((c, x), 0) for x in labels) * sum(cells.get((x, l), 0) for x in contracts) / total
            chi2 += (cells.get((c, l), 0) - expected) ** 2 / expected
    dof = (len(contracts) - 1) * (len(labels) - 1)
    assert (got.chi2, got.dof) == (pytest.approx(chi2), dof)
    if dof % 2 == 0:
        assert got.p_value == pytest.approx(even_chi2_tail(chi2, dof))


def test_views_by_weekday(spark, data_dir):
    got = viewing.viewing_weekday_chi2(spark, data_dir).first()
    counts = [n for n, in rows(data_dir, "view_history", "SELECT count(*) FROM {} WHERE watched IS NOT NULL GROUP BY isodow(strptime(watched, '%m/%d/%y'))")]
    mean = sum(counts) / 7
    chi2 = sum((n - mean) ** 2 for n in counts) / mean + (7 - len(counts)) * mean
    p = even_chi2_tail(chi2, 6)
    assert tuple(got) == (pytest.approx(chi2), 6, pytest.approx(p), p < 0.05)


def test_customer_split(spark, data_dir):
    got = churn.churn_stratified_split(spark, data_dir).collect()
    stored = rows(data_dir, "churn_customers", "SELECT customer_id, churn FROM {}")
    assert sorted(map(repr, ((r.customer_id, r.churn) for r in got))) == sorted(map(repr, stored))
    for label in {r.churn for r in got}:
        parts = [r.split for r in got if r.churn == label]
        assert set(parts) <= {"train", "test"} and abs(parts.count("test") - 0.2 * len(parts)) <= 1


def test_approximate_amounts(spark, data_dir):
    amounts = {}
    for kind, amount in rows(data_dir, "shop_events", "SELECT event_type, amount FROM {} WHERE amount IS NOT NULL"):
        amounts.setdefault(kind, []).append(amount)
    got = {r.event_type: r for r in events.event_amount_quantiles_approx(spark, data_dir).collect()}
    assert set(got) == set(amounts)
    for kind, own in amounts.items():
        assert got[kind].n == len(own)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)):
            assert got[kind][name] in own
            # equal amounts share a rank, so the range of ranks must meet the allowed one
            below, upto = sum(x < got[kind][name] for x in own), sum(x <= got[kind][name] for x in own)
            assert below <= q * len(own) + 0.01 * len(own) + 1 and upto >= q * len(own) - 0.01 * len(own) - 1


def test_fetch_results_carry_payloads(spark, data_dir):
    got = {r.product_id: r for r in products.product_fetch_results(spark, data_dir).collect()}
    want = {}
    for product, attempt, status, error, payload in rows(data_dir, "product_fetches", "SELECT DISTINCT product_id, attempt, status_code, error, payload FROM {} ORDER BY attempt"):
        done = status == 200 and payload is not None
        want[product] = (done or want.get(product, (False,))[0], payload if done else want.get(product, (0, None))[1], error)
    assert set(got) == set(want)
    assert all((r.ok, r.payload, r.reason) == (ok, payload, None if ok else error) for r, (ok, payload, error) in ((got[k], want[k]) for k in want))


def test_reports_share_one_cleaned_table(spark, data_root, tmp_path, monkeypatch):
    shutil.copyfile(os.path.join(data_root, "sf0.001", "sales_feed.parquet"), tmp_path / "sales_feed.parquet")
    cleanings, clean = [], sales.clean_sales
    monkeypatch.setattr(sales, "clean_sales", lambda *a, **kw: cleanings.append(1) or clean(*a, **kw))
    for _ in range(2):
        assert_same_rows(sales.sales_category_summary(spark, str(tmp_path)), sales.SALES_CATEGORY_SUMMARY_SQL, str(tmp_path), abs_=1e-6)
        assert_same_rows(sales.sales_kpi_report(spark, str(tmp_path)), sales.SALES_KPI_REPORT_SQL, str(tmp_path), abs_=1e-6)
    assert len(cleanings) == 1
    given = sales.cleaned_sales(spark, str(tmp_path)).where("category IS NOT NULL").limit(0)
    assert sales.sales_category_summary(spark, str(tmp_path), given).collect() == []

    # a changed feed is cleaned again
    half = spark.read.parquet(os.path.join(data_root, "sf0.001", "sales_feed.parquet")).where("category != 'x' AND discount = '0'").coalesce(1)
    half.write.parquet(str(tmp_path / "half"))
    shutil.copyfile(next((tmp_path / "half").glob("*.parquet")), tmp_path / "sales_feed.parquet")
    assert_same_rows(sales.sales_kpi_report(spark, str(tmp_path)), sales.SALES_KPI_REPORT_SQL, str(tmp_path), abs_=1e-6)
    assert len(cleanings) == 2
