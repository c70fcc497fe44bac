"""Viewing-history jobs over ``view_history``: show keys and series/film classes, binge days,
per-profile KPIs and top titles, calendar grids, weekday tests and a ranking comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import is_weekend, parse_short_year_pivot, weekday_monday0
from tessera.functions.text import prefix_before, unicode_trim
from tessera.operators.compare import key_set_diff
from tessera.operators.overlap import most_overlapping
from tessera.operators.recommend import recommend_related
from tessera.operators.stats import chi2_goodness_of_fit, sorted_value_list, welch_ttest
from tessera.plans.events import weekday_counts
from tessera.session import fresh_dir
from tessera.sources.files import write_and_reopen, write_parquet
from tessera.sources.tables import read_table

# Episode markers (searched anywhere in the title, digits and spaces in the Unicode sense):
# trailing "<n>화" or "<n>회", 시즌/파트/Season/Class followed by a number, "Episode",
# "<n>기" followed by a colon (ASCII or full width), or an ISO date.
EPISODE_MARKER = (r"\d+화$|\d+회$|시즌\s*\d+|파트\s*\d+|\d+기[:：]|Season\s*\d+|Episode|Class\s*\d+|"
                  r"\d{4}-\d{2}-\d{2}")


def show_key(title: Column) -> Column:
    """Text before the first ': ' (colon and space), trimmed; the whole title when absent."""
    return unicode_trim(prefix_before(title, ": "))


def has_episode_marker(title: Column, pattern: str = EPISODE_MARKER) -> Column:
    return title.rlike("(?U)" + pattern)


def parsed_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with ``watched_date`` parsed strictly as M/d/yy; the job fails on any other text."""
    v = read_table(spark, data_dir, "view_history")
    d = parse_short_year_pivot(F.col("watched"))
    # coalesce names the parsed date once, so it is parsed once per row
    checked = F.coalesce(d, F.raise_error(F.concat(F.lit("unparseable watched date: "),
                                                   F.coalesce(F.col("watched"), F.lit("NULL"))))
                         .cast("date"))
    return v.withColumn("watched_date", checked)


def classify_titles(views: DataFrame) -> DataFrame:
    """Show key and class per row, first match wins: empty key is 'unknown'; a key the profile
    watched twice or more is 'series'; an episode marker is 'series'; otherwise 'film'.

    Per-(profile, key) counts are aggregated and joined back rather than windowed, so a hot key
    is combined map-side and the join can be split by adaptive skew handling.
    """
    t = views.withColumn("title", F.coalesce(F.col("title"), F.lit(""))).withColumn(
        "show_key", show_key(F.col("title")))
    counts = t.groupBy(F.col("profile_id").alias("_p"), F.col("show_key").alias("_k")).agg(
        F.count(F.lit(1)).alias("_n"))
    j = t.join(counts, (F.col("profile_id") == F.col("_p")) & (F.col("show_key") == F.col("_k")),
               "inner")
    category = (F.when(F.col("show_key") == "", "unknown").when(F.col("_n") >= 2, "series")
                .when(has_episode_marker(F.col("title")), "series").otherwise("film"))
    return j.select("profile_id", "title", "watched_date", "show_key", category.alias("category"))


def viewing_title_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_titles(parsed_views(spark, data_dir))


VIEWING_CLASSES_CTE = r"""
v AS (SELECT profile_id, coalesce(title, '') AS title, strptime(watched, '%m/%d/%y')::DATE AS watched_date
      FROM view_history),
k AS (SELECT *, regexp_replace(CASE WHEN strpos(title, ': ') > 0 THEN title[1:strpos(title, ': ') - 1] ELSE title END,
                               '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS show_key FROM v),
n AS (SELECT profile_id, show_key, count(*) AS c FROM k GROUP BY ALL),
classes AS (
  SELECT k.profile_id, k.title, k.watched_date, k.show_key,
         CASE WHEN k.show_key = '' THEN 'unknown' WHEN n.c >= 2 THEN 'series'
              WHEN regexp_matches(k.title, '[\p{Nd}]+화$|[\p{Nd}]+회$|시즌[\s\p{Z}]*[\p{Nd}]+|파트[\s\p{Z}]*[\p{Nd}]+|[\p{Nd}]+기[:：]|Season[\s\p{Z}]*[\p{Nd}]+|Episode|Class[\s\p{Z}]*[\p{Nd}]+|[\p{Nd}]{4}-[\p{Nd}]{2}-[\p{Nd}]{2}')
                THEN 'series' ELSE 'film' END AS category
  FROM k JOIN n ON k.profile_id = n.profile_id AND k.show_key = n.show_key)
"""

VIEWING_TITLE_CLASSES_SQL = "WITH " + VIEWING_CLASSES_CTE + " SELECT * FROM classes"


def binge_days(classes: DataFrame, min_rows: int = 3) -> DataFrame:
    return (classes.where(F.col("category") == "series")
            .groupBy("profile_id", "show_key", "watched_date")
            .agg(F.count(F.lit(1)).alias("episodes"))
            .where(F.col("episodes") >= min_rows))


def viewing_binge_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return binge_days(viewing_title_classes(spark, data_dir)).orderBy(
        F.col("episodes").desc(), "profile_id", "show_key", "watched_date")


VIEWING_BINGE_DAYS_SQL = "WITH " + VIEWING_CLASSES_CTE + """
SELECT profile_id, show_key, watched_date, count(*)::BIGINT AS episodes FROM classes
WHERE category = 'series' GROUP BY ALL HAVING count(*) >= 3
ORDER BY episodes DESC, profile_id, show_key, watched_date
"""


def viewing_kpis(spark: SparkSession, data_dir: str, min_binge_rows: int = 3) -> DataFrame:
    """Per profile: rows, first and last date, span, binge days and distinct shows, from the
    classified rows counted per (profile, show, date, class), then rolled up per (profile,
    show) and per profile. The per-show level makes distinct shows a plain count, with no
    distinct aggregate (which would expand every row)."""
    cells = viewing_title_classes(spark, data_dir).groupBy(
        "profile_id", "show_key", "watched_date", "category").agg(F.count(F.lit(1)).alias("_n"))
    per_show = cells.groupBy("profile_id", "show_key").agg(
        F.sum("_n").alias("_views"), F.min("watched_date").alias("_first"),
        F.max("watched_date").alias("_last"),
        F.count_if((F.col("category") == "series") & (F.col("_n") >= min_binge_rows)).alias("_binge"))
    per = per_show.groupBy("profile_id").agg(
        F.sum("_views").alias("views"), F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"), F.sum("_binge").alias("binge_days"),
        F.count_if(F.col("show_key") != "").alias("distinct_keys"))
    return per.select("profile_id", "views", "first_date", "last_date",
                      F.datediff("last_date", "first_date").alias("span_days"),
                      "binge_days", "distinct_keys")


VIEWING_KPIS_SQL = "WITH " + VIEWING_CLASSES_CTE + """,
b AS (SELECT profile_id, count(*) AS bd FROM (
        SELECT profile_id, show_key, watched_date FROM classes WHERE category = 'series'
        GROUP BY ALL HAVING count(*) >= 3) GROUP BY profile_id)
SELECT c.profile_id, count(*)::BIGINT AS views, min(watched_date) AS first_date, max(watched_date) AS last_date,
       date_diff('day', min(watched_date), max(watched_date))::INTEGER AS span_days,
       coalesce(any_value(b.bd), 0)::BIGINT AS binge_days,
       count(DISTINCT CASE WHEN show_key <> '' THEN show_key END)::BIGINT AS distinct_keys
FROM classes c LEFT JOIN b ON b.profile_id = c.profile_id GROUP BY c.profile_id
"""


def viewing_top_titles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each profile's ``k`` most watched (show, class) pairs. The row-number filter keeps at
    most ``k`` rows per profile in each task before the shuffle. Naming the date keeps its check in the
    plan, so that the job fails on a date that does not parse."""
    return top_titles(viewing_title_classes(spark, data_dir), k)


def top_titles(classes: DataFrame, k: int) -> DataFrame:
    c = classes.where(F.col("watched_date").isNotNull() & (F.col("category") != "unknown"))
    counts = c.groupBy("profile_id", "show_key", "category").agg(F.count(F.lit(1)).alias("views"))
    w = Window.partitionBy("profile_id").orderBy(F.col("views").desc(), "show_key", "category")
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("profile_id", "rank", "show_key", "category", "views"))


VIEWING_TOP_TITLES_SQL = "WITH " + VIEWING_CLASSES_CTE + """
SELECT profile_id, rank, show_key, category, views FROM (
  SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY views DESC, show_key, category)::INTEGER AS rank
  FROM (SELECT profile_id, show_key, category, count(*)::BIGINT AS views
        FROM classes WHERE category <> 'unknown' GROUP BY ALL)) WHERE rank <= 10
"""


def viewing_yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    v = parsed_views(spark, data_dir)
    return v.groupBy(F.year("watched_date").alias("year")).agg(F.count(F.lit(1)).alias("views"))


VIEWING_YEARLY_COUNTS_SQL = """
SELECT year(strptime(watched, '%m/%d/%y'))::INTEGER AS year, count(*)::BIGINT AS views
FROM view_history GROUP BY 1
"""


def viewing_weekday_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (weekday, month) for all 7 weekdays and every month that occurs, 0 when empty.
    The month list has at most 12 values, so the grid is a literal explode, not a join."""
    v = parsed_views(spark, data_dir).select(
        weekday_monday0(F.col("watched_date")).alias("weekday"),
        F.month("watched_date").alias("month"))
    counts = v.groupBy("weekday", "month").agg(F.count(F.lit(1)).alias("views"))
    months = sorted_value_list(v, "month")
    spine = spark.range(7).select(F.col("id").cast("int").alias("weekday"),
                                  F.explode(F.array(*[F.lit(m) for m in months]) if months
                                            else F.array().cast("array<int>")).alias("month"))
    return (spine.join(counts, ["weekday", "month"], "left")
            .select("weekday", "month", F.coalesce("views", F.lit(0)).cast("long").alias("views")))


VIEWING_WEEKDAY_MONTH_GRID_SQL = """
WITH v AS (SELECT isodow(strptime(watched, '%m/%d/%y')) - 1 AS wd, month(strptime(watched, '%m/%d/%y')) AS m
           FROM view_history),
     c AS (SELECT wd, m, count(*) AS n FROM v GROUP BY ALL)
SELECT w.wd::INTEGER AS weekday, mm.m::INTEGER AS month, coalesce(c.n, 0)::BIGINT AS views
FROM range(7) w(wd) CROSS JOIN (SELECT DISTINCT m FROM v) mm
LEFT JOIN c ON c.wd = w.wd AND c.m = mm.m
"""


def viewing_weekend_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch test of rows per date, weekend dates against weekdays (dates without rows are
    absent, not zeros)."""
    daily = parsed_views(spark, data_dir).groupBy("watched_date").agg(F.count(F.lit(1)).alias("_n"))
    wk = is_weekend(F.col("watched_date"))
    r = welch_ttest(daily, wk, ~wk, F.col("_n"))
    return r.select(F.col("n1").alias("weekend_days"), F.col("n2").alias("weekday_days"),
                    F.col("mean1").alias("mean_weekend"), F.col("mean2").alias("mean_weekday"),
                    "t", "df", "p_value")


def viewing_weekday_chi2(spark: SparkSession, data_dir: str) -> DataFrame:
    observed = weekday_counts(parsed_views(spark, data_dir).select("watched_date"), "watched_date",
                              "views")
    return chi2_goodness_of_fit(observed, "views")


def _top_keys(per_show: DataFrame, metric: str, k: int) -> DataFrame:
    return (per_show.orderBy(F.col(metric).desc(), F.col("show_key").asc()).limit(k)
            .select("show_key"))


def viewing_top_title_set_diff(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Shows in exactly one of two top-``k`` lists: by views and by distinct viewers.

    Views are counted per (show, profile) first and rolled up per show, so a show watched by
    very many profiles is spread over tasks by profile rather than gathered by a distinct
    aggregate keyed on the show alone."""
    c = viewing_title_classes(spark, data_dir).where(F.col("watched_date").isNotNull() & (F.col("show_key") != ""))
    pairs = c.groupBy("show_key", "profile_id").agg(F.count(F.lit(1)).alias("_n"))
    per_show = pairs.groupBy("show_key").agg(
        F.sum("_n").alias("views"),
        F.count_if(F.col("profile_id").isNotNull()).alias("profiles"))
    return key_set_diff(_top_keys(per_show, "views", k), _top_keys(per_show, "profiles", k),
                        "show_key")


VIEWING_TOP_TITLE_SET_DIFF_SQL = "WITH " + VIEWING_CLASSES_CTE + """,
a AS (SELECT show_key FROM classes WHERE show_key <> '' GROUP BY show_key ORDER BY count(*) DESC, show_key LIMIT 10),
b AS (SELECT show_key FROM classes WHERE show_key <> '' GROUP BY show_key
      ORDER BY count(DISTINCT profile_id) DESC, show_key LIMIT 10)
SELECT show_key, 'a_only' AS side FROM a WHERE show_key NOT IN (SELECT show_key FROM b)
UNION ALL SELECT show_key, 'b_only' FROM b WHERE show_key NOT IN (SELECT show_key FROM a)
"""


def viewing_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole study: classes are stored once; binge days, each profile's top titles and the ranking
    comparison are written as report tables; class counts, KPIs, the ten most watched shows, views per
    weekday (0 is Monday) and the weekday tests make one long table ``(section, metric, value)``."""
    root = fresh_dir(spark, "viewing_report")
    classes = write_and_reopen(viewing_title_classes(spark, data_dir), f"{root}/classes")
    binges = binge_days(classes)
    write_parquet(binges, f"{root}/binge_days")
    write_parquet(top_titles(classes, 10), f"{root}/top_titles")
    write_parquet(viewing_top_title_set_diff(spark, data_dir), f"{root}/top_set_diff")
    cls = classes.groupBy("category").agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("classes").alias("section"), F.col("category").alias("metric"), "value")
    overall = classes.agg(F.count(F.lit(1)).cast("double").alias("rows"),
                          F.datediff(F.max("watched_date"), F.min("watched_date")).cast("double").alias("span_days"),
                          F.countDistinct(F.when(F.col("show_key") != "", F.col("show_key"))).cast("double")
                          .alias("distinct_keys"))
    overall = overall.crossJoin(binges.agg(F.count(F.lit(1)).cast("double").alias("binge_days")))
    kpi = overall.select(F.lit("kpi").alias("section"), F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
        for m in ("rows", "span_days", "distinct_keys", "binge_days")])))
    tt = viewing_weekend_ttest(spark, data_dir).select(F.lit("weekend_ttest").alias("section"), F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in ("mean_weekend", "mean_weekday", "t", "df", "p_value")])))
    chi = viewing_weekday_chi2(spark, data_dir).select(F.lit("weekday_chi2").alias("section"), F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in ("chi2", "dof", "p_value")])))
    shows = (classes.where("show_key != ''").groupBy(F.col("show_key").alias("metric"))
             .agg(F.count(F.lit(1)).cast("double").alias("value"))
             .orderBy(F.desc("value"), "metric").limit(10).select(F.lit("top_shows").alias("section"), "metric", "value"))
    weekdays = weekday_counts(classes.select("watched_date"), "watched_date", "views").select(
        F.lit("weekday_views").alias("section"), F.col("weekday").cast("string").alias("metric"),
        F.col("views").cast("double").alias("value"))
    report = cls.unionByName(kpi).unionByName(shows).unionByName(weekdays).unionByName(tt).unionByName(chi)
    return write_and_reopen(report, f"{root}/summary")


def _shows_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    seen = read_table(spark, data_dir, "view_history").select("profile_id", show_key(F.coalesce("title", F.lit(""))).alias("show_key"))
    return seen.where("show_key != ''")


def viewing_related_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every show, the ten shows whose audience overlaps most with its own, to base recommendations on."""
    return most_overlapping(_shows_seen(spark, data_dir), "profile_id", "show_key",
                            names=("rank", "related_show", "common_viewers", "similarity"))


VIEWING_RELATED_CTE = VIEWING_CLASSES_CTE + """,
seen AS (SELECT DISTINCT profile_id, show_key FROM classes WHERE show_key <> ''),
sizes AS (SELECT show_key, count(*) AS viewers FROM seen GROUP BY ALL),
pairs AS (SELECT a.show_key, b.show_key AS related_show, count(*) AS common_viewers
      FROM seen a JOIN seen b ON a.profile_id = b.profile_id AND a.show_key <> b.show_key GROUP BY ALL HAVING count(*) >= 2),
rated AS (SELECT pairs.*, common_viewers / (a.viewers + b.viewers - common_viewers) AS similarity
      FROM pairs JOIN sizes a ON a.show_key = pairs.show_key JOIN sizes b ON b.show_key = pairs.related_show),
best AS (SELECT *, row_number() OVER (PARTITION BY show_key ORDER BY similarity DESC, common_viewers DESC, related_show) AS rank FROM rated),
related AS (SELECT show_key, rank::INTEGER AS rank, related_show, common_viewers::BIGINT AS common_viewers, similarity FROM best WHERE rank <= 10)
"""
VIEWING_RELATED_SHOWS_SQL = f"WITH {VIEWING_RELATED_CTE} SELECT * FROM related"


def viewing_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten shows for every profile that are most related to what it has watched, without those it knows."""
    related = write_and_reopen(viewing_related_shows(spark, data_dir), fresh_dir(spark, "related_shows"))
    return recommend_related(_shows_seen(spark, data_dir), related.withColumnRenamed("related_show", "other"), "profile_id", "show_key")


VIEWING_RECOMMENDATIONS_SQL = f"""
WITH {VIEWING_RELATED_CTE},
offers AS (SELECT profile_id, related_show, round(sum(similarity), 9) AS score, arg_min(seen.show_key, (-similarity, seen.show_key)) AS because_of
      FROM seen JOIN related USING (show_key) GROUP BY ALL),
unseen AS (SELECT offers.* FROM offers ANTI JOIN seen ON seen.profile_id = offers.profile_id AND seen.show_key = related_show),
ranked AS (SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY score DESC, related_show) AS place FROM unseen)
SELECT profile_id, place::INTEGER AS rank, related_show AS show_key, score, because_of FROM ranked WHERE place <= 10
"""
