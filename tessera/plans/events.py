"""Storefront event jobs over ``shop_events``: per-type summaries, profiles, calendars,
purchase totals and running totals in global time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.dates import weekday_monday0
from tessera.operators.compare import reconcile
from tessera.operators.ordered import exact_quantiles
from tessera.operators.profile import approx_quantiles, box_stats, describe_by
from tessera.operators.running import exact_sum, running_total, trailing_frame
from tessera.session import fresh_dir
from tessera.sources.tables import read_table, read_table_with_origin

SHOP_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("received_at", T.TimestampNTZType()),
])


def type_summary(events: DataFrame) -> DataFrame:
    """Count and mean amount per exact event type over rows with a positive amount, busiest
    first. Partial aggregation runs before the shuffle, so a hot type costs one row per task."""
    return (events.where(F.col("amount") > 0)
            .groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("cnt"),
                 F.avg("amount").alias("avg_amount"))
            .orderBy(F.col("cnt").desc(), F.col("event_type").asc()))


def event_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship summary: reads only ``event_type`` and ``amount`` (the filter is pushed to the
    Parquet scan)."""
    return type_summary(read_table(spark, data_dir, "shop_events").select("event_type", "amount"))


EVENT_TYPE_SUMMARY_SQL = """
SELECT event_type, count(*)::BIGINT AS cnt, avg(amount) AS avg_amount
FROM shop_events WHERE amount > 0
GROUP BY event_type ORDER BY cnt DESC, event_type
"""


def event_summary_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-type summary over raw events against the same over deduplicated events.

    Repeated deliveries share ``event_id`` and are exact copies, so one copy per id is kept
    (a hash aggregate on the id, not a full-row comparison). Only rows with an amount count, and
    copies agree in it, so the others are left out before anything is shuffled."""
    ev = (read_table(spark, data_dir, "shop_events").select("event_id", "event_type", "amount")
          .where(F.col("amount") > 0))
    left = type_summary(ev)
    right = type_summary(ev.dropDuplicates(["event_id"]))
    return reconcile(left, right, ["event_type"], "cnt", "avg_amount")


EVENT_SUMMARY_RECONCILE_SQL = """
WITH l AS (SELECT event_type, count(*)::BIGINT c, avg(amount) a FROM shop_events
           WHERE amount > 0 GROUP BY event_type),
     d AS (SELECT DISTINCT * FROM shop_events),
     r AS (SELECT event_type, count(*)::BIGINT c, avg(amount) a FROM d
           WHERE amount > 0 GROUP BY event_type)
SELECT coalesce(l.event_type, r.event_type) AS event_type, l.c AS left_cnt, r.c AS right_cnt,
       l.a AS left_avg, r.a AS right_avg,
       CASE WHEN r.event_type IS NULL THEN 'left_only' WHEN l.event_type IS NULL THEN 'right_only'
            WHEN l.c = r.c AND abs(l.a - r.a) <= 1e-6 + 1e-5 * abs(r.a) THEN 'match'
            ELSE 'differs' END AS status
FROM l FULL OUTER JOIN r ON l.event_type IS NOT DISTINCT FROM r.event_type
"""


def event_summary_sql_on_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the events as one headered CSV data set, then run the flagship summary as SQL
    over that file with a declared schema (no inference pass), plus the row count of the raw file."""
    from tessera.sources.files import read_csv_text, read_csv_typed, write_csv

    path = fresh_dir(spark, "events_csv")
    write_csv(read_table(spark, data_dir, "shop_events"), path, mode="errorifexists")
    view = f"shop_events_csv_{abs(hash(path)) % 10**9}"
    read_csv_typed(spark, path, SHOP_EVENTS_SCHEMA).createOrReplaceTempView(view)
    read_csv_text(spark, path).createOrReplaceTempView(f"{view}_raw")
    return spark.sql(f"""
        SELECT event_type, count(*) AS cnt, avg(amount) AS avg_amount,
               (SELECT count(*) FROM {view}_raw) AS file_rows
        FROM {view} WHERE amount > 0
        GROUP BY event_type""")


EVENT_SUMMARY_SQL_ON_CSV_SQL = """
SELECT event_type, count(*)::BIGINT AS cnt, avg(amount) AS avg_amount,
       (SELECT count(*) FROM shop_events)::BIGINT AS file_rows
FROM shop_events WHERE amount > 0 GROUP BY event_type
"""


def event_amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = read_table(spark, data_dir, "shop_events").select("event_type", "amount")
    return box_stats(ev, ["event_type"], "amount")


EVENT_AMOUNT_BOX_STATS_SQL = """
WITH q AS (SELECT event_type, count(*)::BIGINT n,
                  quantile_cont(amount, 0.25) q1, quantile_cont(amount, 0.5) median,
                  quantile_cont(amount, 0.75) q3
           FROM shop_events WHERE amount IS NOT NULL GROUP BY event_type)
SELECT q.event_type, n, q1, median, q3,
       min(amount) FILTER (WHERE amount >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(amount) FILTER (WHERE amount <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE amount < q1 - 1.5 * (q3 - q1) OR amount > q3 + 1.5 * (q3 - q1))::BIGINT
           AS outliers
FROM q JOIN shop_events e ON e.event_type IS NOT DISTINCT FROM q.event_type AND e.amount IS NOT NULL
GROUP BY q.event_type, n, q1, median, q3
"""


def event_amount_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = read_table(spark, data_dir, "shop_events").select("event_type", "amount")
    return describe_by(ev, ["event_type"], "amount")


EVENT_AMOUNT_DESCRIBE_SQL = """
SELECT event_type, count(amount)::BIGINT AS count, avg(amount) AS mean, stddev_samp(amount) AS std,
       min(amount) AS min, quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50,
       quantile_cont(amount, 0.75) AS p75, max(amount) AS max
FROM shop_events GROUP BY event_type
"""


def event_amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = read_table(spark, data_dir, "shop_events").select("event_type", "amount")
    return approx_quantiles(ev, ["event_type"], "amount",
                            {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99})


def weekday_counts(df: DataFrame, ts_col: str, name: str = "events") -> DataFrame:
    """Rows per weekday (Monday 0), all seven weekdays present (0 when none)."""
    spark = df.sparkSession
    counts = df.groupBy(weekday_monday0(F.col(ts_col)).alias("weekday")).agg(
        F.count(F.lit(1)).alias(name))
    spine = spark.range(7).select(F.col("id").cast("int").alias("weekday"))
    return (spine.join(F.broadcast(counts), "weekday", "left")
            .select("weekday", F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)))


def event_weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_counts(read_table(spark, data_dir, "shop_events").select("ts"), "ts")


EVENT_WEEKDAY_COUNTS_SQL = """
SELECT w.weekday::INTEGER AS weekday, coalesce(c.events, 0)::BIGINT AS events
FROM range(7) w(weekday)
LEFT JOIN (SELECT (isodow(ts) - 1) AS wd, count(*) AS events FROM shop_events GROUP BY 1) c
  ON c.wd = w.weekday
"""


def event_calendar_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts over every date from the first to the last event day; the calendar is
    generated from the one-row date range, so it is as long as the span, not the data."""
    ev = read_table(spark, data_dir, "shop_events").select("ts", "event_type")
    daily = ev.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"))
    bounds = ev.agg(F.min(F.to_date("ts")).alias("lo"), F.max(F.to_date("ts")).alias("hi"))
    spine = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    return (spine.join(daily, "day", "left")
            .select("day", F.coalesce("events", F.lit(0)).cast("long").alias("events"),
                    F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases")))


EVENT_CALENDAR_SPINE_SQL = """
WITH b AS (SELECT min(ts)::DATE lo, max(ts)::DATE hi FROM shop_events),
     s AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM b),
     d AS (SELECT ts::DATE AS day, count(*) e, count(*) FILTER (WHERE event_type = 'purchase') p
           FROM shop_events GROUP BY 1)
SELECT s.day, coalesce(d.e, 0)::BIGINT AS events, coalesce(d.p, 0)::BIGINT AS purchases
FROM s LEFT JOIN d USING (day)
"""


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return (read_table(spark, data_dir, "shop_events")
            .where(F.col("event_type") == "purchase")
            .select("event_id", "user_id", "ts", "amount"))


# Purchases in (ts, event_id) order; repeated deliveries are interchangeable, and the stored row
# position breaks their ties so that copies can be spread over ranges.
def purchase_order() -> list:
    return [F.col("ts"), F.col("event_id"), F.col("_origin_file"), F.col("_origin_row")]


def _ordered_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return (read_table_with_origin(spark, data_dir, "shop_events")
            .where((F.col("event_type") == "purchase") & F.col("amount").isNotNull())
            .select("event_id", "user_id", "ts", "amount", "_origin_file", "_origin_row"))


def purchase_totals(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("user_id").agg(F.count(F.lit(1)).alias("purchases"),
                                            exact_sum(F.col("amount")).alias("total_amount"))


def user_purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_totals(_purchases(spark, data_dir))


USER_PURCHASE_TOTALS_SQL = """
SELECT user_id, count(*)::BIGINT AS purchases, sum(amount) AS total_amount
FROM shop_events WHERE event_type = 'purchase' GROUP BY user_id
"""


def top_spenders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` users by purchase total; the ordered limit keeps only ``k`` rows per task."""
    top = (purchase_totals(_purchases(spark, data_dir))
           .where(F.col("total_amount").isNotNull())
           .orderBy(F.col("total_amount").desc(), F.col("user_id").asc()).limit(k))
    w = Window.orderBy(F.col("total_amount").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "user_id", "total_amount")


TOP_SPENDERS_SQL = """
SELECT row_number() OVER (ORDER BY total_amount DESC, user_id)::INTEGER AS rank, user_id, total_amount
FROM (SELECT user_id, sum(amount) AS total_amount FROM shop_events
      WHERE event_type = 'purchase' GROUP BY user_id HAVING sum(amount) IS NOT NULL)
ORDER BY rank LIMIT 10
"""


def _purchase_running(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    p = _ordered_purchases(spark, data_dir)
    return running_total(p, [], purchase_order(), "amount",
                         pos_name="row_no", run_name="running_total", total_name="total", **kw)


def purchase_running_total(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Running total over all purchases in (ts, event_id) order, computed range by range."""
    r = _purchase_running(spark, data_dir, **kw)
    return r.select("row_no", "event_id", "ts", "amount", "running_total")


PURCHASE_RUNNING_TOTAL_SQL = """
SELECT row_number() OVER w AS row_no, event_id, ts, amount,
       sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM shop_events WHERE event_type = 'purchase' AND amount IS NOT NULL
WINDOW w AS (ORDER BY ts, event_id)
"""


def purchase_moving_average(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Mean of the current and up to two earlier purchases in global order, 2 decimals, half
    away from zero."""
    p = _ordered_purchases(spark, data_dir)
    pos = running_total(p, [], purchase_order(), "amount", pos_name="row_no", run_name="_run", **kw)
    f = trailing_frame(pos, [], "row_no", 3, ["event_id", "amount"], ["amount"])
    lags = [F.col(f"amount_lag{i}") for i in range(3)]
    total = lags[0] + F.coalesce(lags[1], F.lit(0.0)) + F.coalesce(lags[2], F.lit(0.0))
    n = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in lags[1:]), F.lit(1))
    return f.select(F.col("row_no").cast("long").alias("row_no"), "event_id", "amount",
                    F.round(total / n, 2).alias("moving_avg"))


PURCHASE_MOVING_AVERAGE_SQL = """
SELECT row_number() OVER w AS row_no, event_id, amount,
       round(avg(amount) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 2) AS moving_avg
FROM shop_events WHERE event_type = 'purchase' AND amount IS NOT NULL
WINDOW w AS (ORDER BY ts, event_id)
"""


def purchase_running_total_by_user(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Running total per user; a user with a large share of rows still spans many tasks."""
    p = _ordered_purchases(spark, data_dir)
    r = running_total(p, ["user_id"], purchase_order(), "amount",
                      pos_name="seq", run_name="user_running_total", **kw)
    return r.select("user_id", "seq", "event_id", "ts", "amount", "user_running_total")


PURCHASE_RUNNING_TOTAL_BY_USER_SQL = """
SELECT user_id, row_number() OVER w AS seq, event_id, ts, amount,
       sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS user_running_total
FROM shop_events WHERE event_type = 'purchase' AND amount IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
"""


def purchase_half_revenue_point(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """First purchase whose running total is strictly above half of all purchase revenue."""
    r = _purchase_running(spark, data_dir, **kw)
    return (r.where(F.col("running_total") > F.col("total") / 2)
            .orderBy("row_no").limit(1)
            .select("row_no", "event_id", "ts", "running_total", "total"))


PURCHASE_HALF_REVENUE_POINT_SQL = """
WITH r AS (SELECT row_number() OVER w AS row_no, event_id, ts,
                  sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
                  sum(amount) OVER () AS total
           FROM shop_events WHERE event_type = 'purchase' AND amount IS NOT NULL
           WINDOW w AS (ORDER BY ts, event_id))
SELECT * FROM r WHERE running_total > total / 2 ORDER BY row_no LIMIT 1
"""


def event_arrival_delay_profile(spark: SparkSession, data_dir: str, late_after: float = 600) -> DataFrame:
    """Per event day, how many events arrived over ``late_after`` seconds late, and the exact delay
    quantiles in seconds: what a streaming watermark has to cover. Events without a time have no day;
    those without an arrival time are counted, but have no delay."""
    waited = F.expr("CAST(received_at - ts AS INTERVAL SECOND)").cast("decimal(18,6)").cast("double")
    ev = read_table(spark, data_dir, "shop_events").where(F.col("ts").isNotNull()).select(
        F.to_date("ts").alias("day"), waited.alias("delay"))
    counts = ev.groupBy("day").agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("delay") > late_after).alias("late_events"),
                                   F.max("delay").alias("max_delay"))
    delays = exact_quantiles(ev, ["day"], "delay", {"p50_delay": 0.5, "p95_delay": 0.95, "p99_delay": 0.99})
    return counts.join(delays, "day", "left").select(
        "day", "events", "late_events", "p50_delay", "p95_delay", "p99_delay", "max_delay")


EVENT_ARRIVAL_DELAY_PROFILE_SQL = """
SELECT ts::DATE AS day, count(*)::BIGINT AS events, count(*) FILTER (WHERE delay > 600)::BIGINT AS late_events,
       quantile_cont(delay, 0.5) AS p50_delay, quantile_cont(delay, 0.95) AS p95_delay,
       quantile_cont(delay, 0.99) AS p99_delay, max(delay) AS max_delay
FROM (SELECT ts, date_diff('microsecond', ts, received_at) / 1e6 AS delay FROM shop_events WHERE ts IS NOT NULL)
GROUP BY 1
"""
