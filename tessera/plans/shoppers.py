"""Shopper behaviour over ``shop_events``: the purchase funnel, weekly retention and buyer scores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.funnel import funnel_depth
from tessera.operators.ordered import ordered_positions
from tessera.operators.running import exact_sum
from tessera.session import fresh_dir
from tessera.sources.files import write_and_reopen
from tessera.sources.tables import read_table

#: What a shopper does on the way to a purchase, in order.
FUNNEL = ("view", "click", "add_to_cart", "purchase")
SCORES = 5


def funnel_report(events: DataFrame, steps: tuple[str, ...] = FUNNEL, **kw) -> DataFrame:
    """Users per step of ``steps``, and their share of the step before and of the first."""
    place = F.array_position(F.lit(list(steps)), F.col("event_type")).cast("int")
    wanted = events.where(F.col("event_type").isin(*steps)).select("user_id", "ts", "event_type")
    depths = funnel_depth(wanted, "user_id", "ts", place, len(steps), **kw)
    counts = depths.agg(*[F.count_if(F.col("depth") >= k).alias(f"_n{k}") for k in range(1, len(steps) + 1)])
    rows = [F.struct(F.lit(k).alias("step"), F.lit(name).alias("event_type"), F.col(f"_n{k}").alias("users"),
                     (F.try_divide(F.col(f"_n{k}"), F.col(f"_n{k - 1}")) if k > 1 else F.lit(None).cast("double")).alias("from_previous"),
                     F.try_divide(F.col(f"_n{k}"), F.col("_n1")).alias("from_first")) for k, name in enumerate(steps, 1)]
    return counts.select(F.inline(F.array(*rows)))


def shop_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many shoppers get from a view through click and cart to a purchase, and where they drop out."""
    return funnel_report(read_table(spark, data_dir, "shop_events"))


SHOP_FUNNEL_REPORT_SQL = """
WITH e AS (SELECT user_id, event_type, ts FROM shop_events WHERE user_id IS NOT NULL),
s1 AS (SELECT user_id, min(ts) AS t FROM e WHERE event_type = 'view' GROUP BY ALL),
s2 AS (SELECT e.user_id, min(e.ts) AS t FROM e JOIN s1 USING (user_id) WHERE event_type = 'click' AND e.ts > s1.t GROUP BY ALL),
s3 AS (SELECT e.user_id, min(e.ts) AS t FROM e JOIN s2 USING (user_id) WHERE event_type = 'add_to_cart' AND e.ts > s2.t GROUP BY ALL),
s4 AS (SELECT e.user_id, min(e.ts) AS t FROM e JOIN s3 USING (user_id) WHERE event_type = 'purchase' AND e.ts > s3.t GROUP BY ALL),
n AS (SELECT 1 AS step, 'view' AS event_type, (SELECT count(*) FROM s1) AS users UNION ALL SELECT 2, 'click', (SELECT count(*) FROM s2)
      UNION ALL SELECT 3, 'add_to_cart', (SELECT count(*) FROM s3) UNION ALL SELECT 4, 'purchase', (SELECT count(*) FROM s4))
SELECT step, event_type, users::BIGINT AS users, users / nullif(lag(users) OVER (ORDER BY step), 0) AS from_previous,
       users / nullif(first_value(users) OVER (ORDER BY step), 0) AS from_first FROM n
"""


def weekly_retention(events: DataFrame) -> DataFrame:
    """Per week in which users were first active and per week since: how many of them were active again.

    Every user's weeks are gathered once (a user has few of them, however many events), so no join of users
    with their events is needed.
    """
    week = F.trunc("ts", "week").alias("week")
    users = events.select("user_id", week).groupBy("user_id").agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks"))
    active = users.select((F.col("user_id").isNotNull()).cast("int").alias("known"), "cohort_week", F.explode("weeks").alias("week"))
    active = write_and_reopen(active.groupBy("cohort_week", "week").agg(F.sum("known").alias("active_users")),
                              fresh_dir(events.sparkSession, "retention"))  # one row per pair of weeks
    cohorts = active.where("week = cohort_week AND active_users > 0").select("cohort_week", F.col("active_users").alias("cohort_users"))
    last = active.agg(F.max("week").alias("last_week"))
    weeks = cohorts.crossJoin(F.broadcast(last)).withColumn(  # one row
        "week", F.explode(F.sequence("cohort_week", "last_week", F.expr("interval 7 days"))))
    found = F.coalesce("active_users", F.lit(0))
    return weeks.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", F.expr("datediff(week, cohort_week) DIV 7").cast("int").alias("week_no"), "cohort_users",
        found.alias("active_users"), (found / F.col("cohort_users")).alias("retention"))


def shop_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention of shoppers by the week of their first event."""
    return weekly_retention(read_table(spark, data_dir, "shop_events"))


SHOP_USER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, date_trunc('week', ts)::DATE AS week FROM shop_events),
c AS (SELECT user_id, min(week) AS cohort_week FROM a WHERE user_id IS NOT NULL GROUP BY user_id),
n AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY ALL),
w AS (SELECT cohort_week, cohort_users, unnest(generate_series(0, date_diff('day', cohort_week, (SELECT max(week) FROM a)) // 7)) AS week_no FROM n),
f AS (SELECT cohort_week, date_diff('day', cohort_week, week) // 7 AS week_no, count(*) AS active_users FROM a JOIN c USING (user_id) GROUP BY ALL)
SELECT w.cohort_week, w.week_no::INTEGER AS week_no, cohort_users::BIGINT AS cohort_users, coalesce(active_users, 0)::BIGINT AS active_users,
       coalesce(active_users, 0) / cohort_users AS retention
FROM w LEFT JOIN f ON f.cohort_week = w.cohort_week AND f.week_no = w.week_no
"""


def score_buyers(purchases: DataFrame, scores: int = SCORES, **kw) -> DataFrame:
    """Score every buyer from 1 to ``scores`` on recency, frequency and spend; equal values score alike.

    A score is 1 plus the share of buyers who are strictly worse, in steps of one in ``scores``. Scores
    so change at a few values per measure. These are read off the three measures' counted values, which
    takes one ordered pass, and buyers are compared with them without being sorted or joined.
    """
    buyers = purchases.groupBy("user_id").agg(
        F.max("ts").cast("date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
        F.coalesce(exact_sum(F.col("amount")), F.lit(0.0)).alias("monetary"))
    buyers = write_and_reopen(buyers, fresh_dir(purchases.sparkSession, "buyers"))
    newest = buyers.agg(F.max("_last").alias("_newest"))
    buyers = buyers.crossJoin(F.broadcast(newest)).withColumn("recency_days", F.datediff("_newest", "_last"))  # one row
    measures = {"r_score": -F.col("recency_days"), "f_score": F.col("frequency"), "m_score": F.col("monetary")}

    values = buyers.select(F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value"))
                                              for name, value in measures.items()])))
    counts = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = ordered_positions(counts, ["measure"], [F.col("value")], {"n": F.col("n")}, **kw)
    worse = F.col("_run_n") - F.col("n")
    cuts = placed.agg(*[F.min(F.when((F.col("measure") == name) & (scores * worse >= k * F.col("_total_n")), F.col("value"))).alias(f"_{name}{k}")
                        for name in measures for k in range(1, scores)])
    scored = buyers.crossJoin(F.broadcast(cuts))  # one row

    def score(name: str):
        passed = [F.when(measures[name] >= F.col(f"_{name}{k}"), 1).otherwise(0) for k in range(1, scores)]
        return reduce(lambda a, b: a + b, passed, F.lit(1)).alias(name)

    return scored.select("user_id", "recency_days", "frequency", "monetary", *map(score, measures))


def purchase_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend scores of every buyer; purchases delivered twice count once."""
    purchases = read_table(spark, data_dir, "shop_events").where(F.col("event_type") == "purchase").select(
        "event_id", "user_id", "ts", "amount")
    return score_buyers(purchases.dropDuplicates(["event_id"]))


PURCHASE_RFM_SCORES_SQL = """
WITH p AS (SELECT DISTINCT ON (event_id) event_id, user_id, ts, amount FROM shop_events WHERE event_type = 'purchase'),
b AS (SELECT user_id, date_diff('day', max(ts)::DATE, (SELECT max(ts)::DATE FROM p))::INTEGER AS recency_days,
             count(*)::BIGINT AS frequency, coalesce(sum(amount), 0.0) AS monetary FROM p GROUP BY user_id)
SELECT *, (1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()))::INTEGER AS r_score,
       (1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / count(*) OVER ()))::INTEGER AS f_score,
       (1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / count(*) OVER ()))::INTEGER AS m_score
FROM b
"""
