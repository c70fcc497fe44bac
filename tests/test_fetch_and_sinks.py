"""The retrying fetcher against a made-up flaky service, and the file sinks and snapshot store."""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import functions as F

from tessera.sources.fetch import FetchError, fetch_with_retry
from tessera.sources.files import read_csv_text, write_csv, write_json_if_any


def test_fetch_with_retry(spark):
    def flaky_service(request, attempt, timeout_s):
        """Made up for the test: deterministic failures by id."""
        i = request["id"]
        if i == 7:
            raise FetchError("HTTP 404 not found", retry=False)
        if i == 13 and attempt < 3:
            raise FetchError("timeout after 3s", timeout=True)
        if i == 21:
            raise ValueError("connection reset")
        if i % 10 == 0 and attempt == 1:
            raise FetchError("HTTP 503 service unavailable")
        return f'{{"id": {i}}}'

    ids = spark.range(60).select(F.col("id"))
    out = {r["key"]: r for r in fetch_with_retry(ids, "id", flaky_service, backoff_s=0.0,
                                                   partitions=4).collect()}
    assert len(out) == 60
    assert (out[7]["ok"], out[7]["attempts"], out[7]["reason"]) == (False, 1, "HTTP 404 not found")
    assert (out[13]["ok"], out[13]["attempts"]) == (True, 3)
    assert (out[21]["ok"], out[21]["attempts"]) == (False, 3) and "connection reset" in out[21]["reason"]
    assert (out[20]["ok"], out[20]["attempts"], out[20]["payload"]) == (True, 2, '{"id": 20}')
    assert sum(1 for r in out.values() if r["ok"]) == 58


def test_csv_round_trip_keeps_text(spark):
    root = tempfile.mkdtemp(prefix="tessera-csv-")
    # made up for the test: leading spaces, quotes, commas and an empty value
    df = spark.createDataFrame([(" view", 'say "hi", ok', None), ("a", "", "x")],
                               "a string, b string, c string")
    write_csv(df, f"{root}/out")
    back = read_csv_text(spark, f"{root}/out")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        [(" view", 'say "hi", ok', None), ("a", None, "x")], key=str)


def test_json_written_only_when_rows(spark):
    root = tempfile.mkdtemp(prefix="tessera-json-")
    empty = spark.createDataFrame([], "a int")
    assert not write_json_if_any(empty, f"{root}/none") and not os.path.exists(f"{root}/none")
    assert write_json_if_any(spark.createDataFrame([(1,)], "a int"), f"{root}/some")


def test_read_table_reuses_schema_and_lists_files_afresh(spark):
    from tessera.sources.tables import forget_schemas, read_table

    root = tempfile.mkdtemp(prefix="tessera-tables-")
    first = spark.createDataFrame([(1, "a"), (2, None)], "id long, name string")
    first.write.parquet(f"{root}/people.parquet")
    assert read_table(spark, root, "people").count() == 2
    spark.createDataFrame([(3, "c")], "id long, name string").write.mode("append").parquet(
        f"{root}/people.parquet")
    again = read_table(spark, root, "people")
    assert [(f.name, f.dataType) for f in again.schema] == [(f.name, f.dataType) for f in first.schema]
    assert sorted(r["id"] for r in again.collect()) == [1, 2, 3]
    forget_schemas()
    assert read_table(spark, root, "people").count() == 3


def test_write_and_reopen_returns_the_written_rows(spark):
    import datetime as dt
    from decimal import Decimal

    from tessera.sources.files import write_and_reopen

    schema = ("k string, amount decimal(12,2), at timestamp, "
              "info struct<tags:array<string>, n:int>")
    rows = [("a", Decimal("1.50"), dt.datetime(2024, 1, 2, 3, 4, 5), (["x", None], 1)),
            (None, None, None, None), ("a", Decimal("1.50"), dt.datetime(2024, 1, 2, 3, 4, 5), (["x", None], 1))]
    df = spark.createDataFrame(rows, schema)
    back = write_and_reopen(df, tempfile.mkdtemp(prefix="tessera-reopen-") + "/t")
    assert [f.dataType for f in back.schema.fields] == [f.dataType for f in df.schema.fields]
    assert back.exceptAll(df).isEmpty() and df.exceptAll(back).isEmpty()


def test_a_client_that_ignores_its_timeout_fails_alone(spark):
    def hanging_service(request, attempt, timeout_s):
        """Made up for the test: two ids never answer in time."""
        if request["id"] in (3, 4):
            time.sleep(60)
        return "{}"

    started = time.monotonic()
    out = fetch_with_retry(spark.range(8), "id", hanging_service, attempts=2, timeout_s=0.3, max_concurrent=2, partitions=1)
    rows = {r["key"]: (r["ok"], r["attempts"], r["reason"]) for r in out.collect()}
    assert time.monotonic() - started < 30
    assert rows == {i: (False, 2, "timeout after 0.3s") if i in (3, 4) else (True, 1, None) for i in range(8)}


def test_report_runs_share_one_store(spark, sf0001):
    from tessera.plans.sales import REPORT_SCHEMA, report_store, sales_report_snapshots

    first = sales_report_snapshots(spark, sf0001, "20250101_000000").collect()
    sales_report_snapshots(spark, sf0001, "20250102_000000")
    again = sales_report_snapshots(spark, sf0001, "20250102_000000").collect()
    stored = report_store(spark, sf0001).read(REPORT_SCHEMA).groupBy("run_id").count().collect()
    assert first and {r["run_id"]: r["count"] for r in stored} == {
        "20250101_000000": len(first), "20250102_000000": len(again)}
