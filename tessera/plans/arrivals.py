"""An event store kept by event day and filled by date of arrival, and how complete each day was after every load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import fresh_dir
from tessera.sources.tables import read_table


def arrivals(events: DataFrame, load_day: dt.date | None = None) -> DataFrame:
    """Each event once, from its first delivery, with its ``load_day`` and ``event_day``; of all dates or of one."""
    rows = events.where("event_id IS NOT NULL AND received_at IS NOT NULL").withColumns(
        {"load_day": F.to_date("received_at"), "event_day": F.to_date("ts")})
    if load_day is not None:
        rows = rows.where(F.col("load_day") == F.lit(load_day))
    rest = [c for c in rows.columns if c not in ("event_id", "received_at")]
    first = F.min(F.struct("received_at", *rest)).alias("_first")
    return rows.groupBy("event_id").agg(first).select("event_id", "_first.*")


def _append(rows: DataFrame, store: str) -> None:
    """Add ``rows`` to their days' folders. A day with very many events is written by several tasks."""
    rows.hint("rebalance", "event_day").write.mode("append").partitionBy("event_day").parquet(store)


def load_all(events: DataFrame, store: str) -> None:
    """Fill a new store with the events of all dates of arrival at once."""
    _append(arrivals(events), store)


def load_day(events: DataFrame, store: str, day: dt.date) -> int:
    """Add the events that arrived on ``day`` and aren't stored yet; returns their number.

    Only the days of these events are read and written, so a repeated load finds everything in place and adds nothing.
    """
    spark = events.sparkSession
    new = arrivals(events, day)
    days = [r[0] for r in new.select("event_day").distinct().collect()]
    stored = read_store(spark, store, new).where(F.col("event_day").isin(days)).select("event_id")
    missing = new.join(stored, "event_id", "left_anti")
    n = missing.count()
    if n:
        _append(missing, store)
    return n


def read_store(spark: SparkSession, store: str, like: DataFrame) -> DataFrame:
    """The stored events, with the columns of ``like``; none if nothing has been loaded yet."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(store)
    if not path.getFileSystem(context._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).parquet(store)


def load_progress(stored: DataFrame) -> DataFrame:
    """Per load and event day: events added, events of that day so far, and their share of all that ever came."""
    new = stored.groupBy("load_day", "event_day").agg(F.count(F.lit(1)).alias("new_events"))
    day = Window.partitionBy("event_day")  # one row per load
    so_far = F.sum("new_events").over(day.orderBy("load_day"))
    return new.select("load_day", "event_day", "new_events", so_far.alias("stored_events"),
                      (so_far / F.sum("new_events").over(day)).alias("completeness"))


def shop_event_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all shop events by event day and show how complete every day was after each date of arrival."""
    events = read_table(spark, data_dir, "shop_events")
    store = fresh_dir(spark, "shop_event_store")
    load_all(events, store)
    return load_progress(read_store(spark, store, arrivals(events)))


SHOP_EVENT_DAILY_LOAD_SQL = """
WITH e AS (SELECT event_id, min(received_at)::DATE AS load_day, arg_min(ts, received_at)::DATE AS event_day FROM shop_events GROUP BY event_id),
n AS (SELECT load_day, event_day, count(*) AS new_events FROM e GROUP BY ALL)
SELECT load_day, event_day, new_events::BIGINT AS new_events,
       sum(new_events) OVER (PARTITION BY event_day ORDER BY load_day)::BIGINT AS stored_events,
       sum(new_events) OVER (PARTITION BY event_day ORDER BY load_day) / sum(new_events) OVER (PARTITION BY event_day) AS completeness
FROM n
"""
