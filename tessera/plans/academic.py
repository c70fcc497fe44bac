"""Campus jobs over ``students``, ``courses``, ``enrollments`` and ``staff``: filters and
labels, transcripts, joins of every kind, subquery-style comparisons, rollups, rankings,
integrity audits, cascading deletes and the staff hierarchy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import is_weekend, weekday_monday0
from tessera.functions.text import unicode_trim
from tessera.operators.groups import linked_groups
from tessera.operators.hierarchy import tree_paths
from tessera.operators.integrity import (cascade_delete, check_violations, duplicate_keys,
                                         missing_references, unique_violations, with_identity)
from tessera.operators.ordered import ordered_positions
from tessera.operators.relational import broadcast_if_small, unique_lookup
from tessera.operators.running import trailing_frame
from tessera.session import fresh_dir
from tessera.sources.files import write_and_reopen, write_parquet
from tessera.sources.tables import read_table, read_table_with_origin

DEFAULT_AS_OF = dt.date(2025, 6, 30)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------- filters, labels, dates

def student_filter_project(spark: SparkSession, data_dir: str, major: str = "CS",
                           min_grade: int = 3) -> DataFrame:
    s = _t(spark, data_dir, "students")
    return s.where((F.col("major") == major) & (F.col("grade") >= min_grade)).select(
        "student_no", "name", "grade")


STUDENT_FILTER_PROJECT_SQL = """
SELECT student_no, name, grade FROM students WHERE major = 'CS' AND grade >= 3
"""


def student_grade_between(spark: SparkSession, data_dir: str, lo: int = 3, hi: int = 4) -> DataFrame:
    s = _t(spark, data_dir, "students")
    return s.where(F.col("grade").between(lo, hi)).select("student_id", "name", "grade")


STUDENT_GRADE_BETWEEN_SQL = """
SELECT student_id, name, grade FROM students WHERE grade BETWEEN 3 AND 4
"""


def student_phone_fill(spark: SparkSession, data_dir: str, label: str = "no phone") -> DataFrame:
    s = _t(spark, data_dir, "students")
    return s.select("student_id", "name", F.coalesce("phone", F.lit(label)).alias("phone"))


STUDENT_PHONE_FILL_SQL = """
SELECT student_id, name, coalesce(phone, 'no phone') AS phone FROM students
"""


def grade_label(grade) -> F.Column:
    """'freshman' for 1, 'senior' for 4, otherwise the number followed by '-year'."""
    return (F.when(grade == 1, "freshman").when(grade == 4, "senior")
            .otherwise(F.concat(grade.cast("string"), F.lit("-year"))))


def student_grade_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _t(spark, data_dir, "students")
    return (s.select("student_no", "name", "grade", grade_label(F.col("grade")).alias("grade_label"))
            .orderBy("grade", "student_no"))


STUDENT_GRADE_LABELS_SQL = """
SELECT student_no, name, grade,
       CASE grade WHEN 1 THEN 'freshman' WHEN 4 THEN 'senior' ELSE grade::VARCHAR || '-year' END
         AS grade_label
FROM students ORDER BY grade, student_no
"""


def enrollment_date_parts(spark: SparkSession, data_dir: str,
                          as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    e = _t(spark, data_dir, "enrollments")
    d = F.col("enrolled_at")
    return e.select("student_id", "course_code", "enrolled_at",
                    F.year(d).alias("enrolled_year"),
                    F.date_format(d, "yyyy-MM-dd").alias("enrolled_text"),
                    weekday_monday0(d).alias("enrolled_weekday"),
                    is_weekend(d).alias("is_weekend"),
                    F.datediff(F.lit(as_of), d).alias("days_since"))


ENROLLMENT_DATE_PARTS_SQL = """
SELECT student_id, course_code, enrolled_at, year(enrolled_at)::INTEGER AS enrolled_year,
       strftime(enrolled_at, '%Y-%m-%d') AS enrolled_text,
       (isodow(enrolled_at) - 1)::INTEGER AS enrolled_weekday,
       isodow(enrolled_at) >= 6 AS is_weekend,
       date_diff('day', enrolled_at, DATE '2025-06-30')::INTEGER AS days_since
FROM enrollments
"""


def _transcript_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    e = _t(spark, data_dir, "enrollments").alias("e")
    s = _t(spark, data_dir, "students").alias("s")
    c = _t(spark, data_dir, "courses").alias("c")
    return (e.join(s, F.col("e.student_id") == F.col("s.student_id"), "inner")
            .join(c, F.col("e.course_code") == F.col("c.code"), "inner"))


def enrollment_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolments joined to students and courses (inner), missing values shown as labels."""
    j = _transcript_rows(spark, data_dir)
    return j.select(
        F.col("s.student_no"), F.col("s.name"),
        F.coalesce(F.col("s.major"), F.lit("undeclared")).alias("major"),
        F.col("c.title").alias("course_title"),
        F.coalesce(F.col("c.professor"), F.lit("TBA")).alias("professor"),
        F.col("e.enrolled_at"),
        F.coalesce(F.col("e.score").cast("string"), F.lit("no score")).alias("score_text"))


ENROLLMENT_TRANSCRIPT_SQL = """
SELECT s.student_no, s.name, coalesce(s.major, 'undeclared') AS major, c.title AS course_title,
       coalesce(c.professor, 'TBA') AS professor, e.enrolled_at,
       coalesce(e.score::VARCHAR, 'no score') AS score_text
FROM enrollments e JOIN students s ON e.student_id = s.student_id
JOIN courses c ON e.course_code = c.code
"""


def score_band(score, cuts=((90, "A"), (80, "B"), (70, "C"), (60, "D")), below: str = "F",
               missing: str = "no score") -> F.Column:
    """Letter band from an ordered list of cut points; NULL gets its own label."""
    expr = F.when(score.isNull(), missing)
    for cut, label in cuts:
        expr = expr.when(score >= cut, label)
    return expr.otherwise(below)


def enrollment_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    j = _transcript_rows(spark, data_dir)
    return j.select(F.col("e.student_id"), F.col("e.course_code"), F.col("e.score"),
                    score_band(F.col("e.score")).alias("band"))


ENROLLMENT_SCORE_BANDS_SQL = """
SELECT e.student_id, e.course_code, e.score,
       CASE WHEN e.score IS NULL THEN 'no score' WHEN e.score >= 90 THEN 'A'
            WHEN e.score >= 80 THEN 'B' WHEN e.score >= 70 THEN 'C' WHEN e.score >= 60 THEN 'D'
            ELSE 'F' END AS band
FROM enrollments e JOIN students s ON e.student_id = s.student_id
JOIN courses c ON e.course_code = c.code
"""


def enrollment_distinct_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "enrollments").select("course_code").distinct()


ENROLLMENT_DISTINCT_COURSES_SQL = "SELECT DISTINCT course_code FROM enrollments"


def course_credit_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per credit unit; ``sequence(1, 0)`` would count down, hence the guard."""
    c = _t(spark, data_dir, "courses")
    n = F.col("credits").cast("int")
    return c.select("code", F.explode(F.when(n > 0, F.sequence(F.lit(1), n))).alias("credit_no"))


COURSE_CREDIT_SERIES_SQL = """
SELECT code, unnest(generate_series(1, credits::INTEGER))::INTEGER AS credit_no
FROM courses WHERE credits > 0
"""


def top_students_by_gpa(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """First ``k`` students by GPA (NULL last), name, id. The ordered limit keeps ``k`` rows per
    task before the final merge."""
    order = [F.col("gpa").desc_nulls_last(), F.col("name").asc(), F.col("student_id").asc()]
    top = _t(spark, data_dir, "students").select("student_id", "name", "gpa").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "student_id", "name", "gpa")


TOP_STUDENTS_BY_GPA_SQL = """
SELECT row_number() OVER (ORDER BY gpa DESC NULLS LAST, name, student_id)::INTEGER AS rank,
       student_id, name, gpa
FROM students ORDER BY rank LIMIT 20
"""


# ---------------------------------------------------------------- comparisons with averages

def students_above_avg_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPA strictly above the overall mean, compared exactly as ``gpa * n > sum``."""
    s = _t(spark, data_dir, "students")
    stats = s.agg(F.sum("gpa").alias("_sum"), F.count("gpa").alias("_n"))
    return (s.crossJoin(F.broadcast(stats))  # one-row aggregate
            .where(F.col("gpa") * F.col("_n") > F.col("_sum"))
            .select("student_id", "name", "gpa"))


STUDENTS_ABOVE_AVG_GPA_SQL = """
SELECT student_id, name, gpa FROM students
WHERE gpa * (SELECT count(gpa) FROM students) > (SELECT sum(gpa) FROM students)
"""


def students_above_major_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students above the mean of their major. The few means are stored and sent to the students, who so
    are not shuffled by major."""
    s = _t(spark, data_dir, "students")
    per = (s.where(F.col("major").isNotNull()).groupBy(F.col("major").alias("_m"))
           .agg(F.sum("gpa").alias("_sum"), F.count("gpa").alias("_n")))
    means = broadcast_if_small(write_and_reopen(per, fresh_dir(spark, "major_means")))
    return (s.join(means, F.col("major") == F.col("_m"), "inner")
            .where(F.col("gpa") * F.col("_n") > F.col("_sum"))
            .select("student_id", "major", "gpa",
                    (F.col("_sum").cast("double") / F.col("_n")).alias("major_avg")))


STUDENTS_ABOVE_MAJOR_AVG_SQL = """
WITH m AS (SELECT major, sum(gpa) s, count(gpa) n FROM students WHERE major IS NOT NULL GROUP BY major)
SELECT st.student_id, st.major, st.gpa, m.s::DOUBLE / m.n AS major_avg
FROM students st JOIN m ON st.major = m.major WHERE st.gpa * m.n > m.s
"""


def major_gpa_diff_from_avg(spark: SparkSession, data_dir: str, major: str = "CS") -> DataFrame:
    """Students of one major against the mean of all students, both rounded half away from
    zero to 2 places; the difference uses the exact mean (``(gpa * n - sum) / n``)."""
    s = _t(spark, data_dir, "students")
    stats = s.agg(F.sum("gpa").cast("decimal(20,2)").alias("_sum"),
                  F.count("gpa").cast("decimal(20,0)").alias("_n"))
    exact_diff = (F.col("gpa") * F.col("_n") - F.col("_sum")) / F.col("_n")
    return (s.where((F.col("major") == major) & F.col("gpa").isNotNull())
            .crossJoin(F.broadcast(stats))  # one-row aggregate
            .select("student_id", "gpa",
                    F.round(F.col("_sum") / F.col("_n"), 2).cast("decimal(5,2)").alias("overall"),
                    F.round(exact_diff, 2).cast("decimal(5,2)").alias("diff")))


MAJOR_GPA_DIFF_FROM_AVG_SQL = """
WITH a AS (SELECT sum(gpa)::DECIMAL(20,2) s, count(gpa)::DECIMAL(20,0) n FROM students)
SELECT student_id, gpa, round(a.s / a.n, 2)::DECIMAL(5,2) AS overall,
       round((gpa * a.n - a.s) / a.n, 2)::DECIMAL(5,2) AS diff
FROM students, a WHERE major = 'CS' AND gpa IS NOT NULL
"""


def cs_or_db_students_union(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _t(spark, data_dir, "students")
    e = _t(spark, data_dir, "enrollments")
    cs = s.where(F.col("major") == "CS").select("student_id", "name")
    db = s.join(e.where(F.col("course_code") == "DB").select("student_id"), "student_id",
                "left_semi").select("student_id", "name")
    return cs.unionByName(db).distinct()


CS_OR_DB_STUDENTS_UNION_SQL = """
SELECT student_id, name FROM students WHERE major = 'CS'
UNION
SELECT student_id, name FROM students s
WHERE EXISTS (SELECT 1 FROM enrollments e WHERE e.student_id = s.student_id AND e.course_code = 'DB')
"""


def gpa_tier(gpa) -> F.Column:
    """Tiers below 3.0, 3.0 to 3.5, above 3.5; a NULL GPA falls through to the top tier."""
    return F.when(gpa < 3.0, "below 3.0").when(gpa <= 3.5, "3.0 to 3.5").otherwise("above 3.5")


def gpa_rollup_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _t(spark, data_dir, "students").select("major", gpa_tier(F.col("gpa")).alias("tier"))
    r = s.rollup("major", "tier").agg(F.count(F.lit(1)).alias("students"),
                                      F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return r.select(F.when(level == 2, F.lit("TOTAL")).otherwise(F.col("major")).alias("major"),
                    "tier", level.cast("int").alias("level"), "students")


GPA_ROLLUP_TIERS_SQL = """
WITH t AS (SELECT major, CASE WHEN gpa < 3.0 THEN 'below 3.0' WHEN gpa <= 3.5 THEN '3.0 to 3.5'
                              ELSE 'above 3.5' END AS tier FROM students)
SELECT CASE WHEN grouping(major) = 1 THEN 'TOTAL' ELSE major END AS major, tier,
       (grouping(major) + grouping(tier))::INTEGER AS level, count(*)::BIGINT AS students
FROM t GROUP BY ROLLUP (major, tier)
"""


# ---------------------------------------------------------------- rankings and windows

def _gpa_order(prefix: str = "") -> list[F.Column]:
    # GPA descending with NULL last, as ascending keys for the range-partitioned helper
    return [F.col("gpa").isNull(), -F.col("gpa")]


def gpa_window_ranks(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Row number, rank, dense rank and size per major, without a per-major window.

    Row numbers come from range-partitioned positions; rank is the first position of each
    (major, gpa) tie group and dense rank numbers those groups, both joined back by key.
    """
    s = _t(spark, data_dir, "students").select("student_id", "major", "gpa")
    s = s.withColumn("_gn", F.col("gpa").isNull()).withColumn("_gd", -F.col("gpa"))
    pos = ordered_positions(s, ["major"], [F.col("_gn"), F.col("_gd"), F.col("student_id")],
                            prefix="_w_", **kw)
    ties = pos.groupBy("major", "_gn", "_gd").agg(F.min("_w_pos").alias("rnk"))
    dense = ordered_positions(ties, ["major"], [F.col("_gn"), F.col("_gd")], prefix="_t_", **kw)
    dense = dense.select(F.col("major").alias("_m"), F.col("_gn").alias("_tn"),
                         F.col("_gd").alias("_td"), "rnk", F.col("_t_pos").alias("dense_rnk"))
    j = pos.join(dense, F.col("major").eqNullSafe(F.col("_m")) & (F.col("_gn") == F.col("_tn"))
                 & F.col("_gd").eqNullSafe(F.col("_td")), "inner")
    return j.select("student_id", "major", "gpa", F.col("_w_pos").cast("int").alias("rn"),
                    F.col("rnk").cast("int").alias("rnk"), F.col("dense_rnk").cast("int").alias("dense_rnk"),
                    F.col("_w_count").alias("major_size"))


GPA_WINDOW_RANKS_SQL = """
SELECT student_id, major, gpa,
       row_number() OVER (PARTITION BY major ORDER BY gpa DESC NULLS LAST, student_id)::INTEGER AS rn,
       rank() OVER (PARTITION BY major ORDER BY gpa DESC NULLS LAST)::INTEGER AS rnk,
       dense_rank() OVER (PARTITION BY major ORDER BY gpa DESC NULLS LAST)::INTEGER AS dense_rnk,
       count(*) OVER (PARTITION BY major)::BIGINT AS major_size
FROM students
"""


def top3_gpa_per_major(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top ``k`` per major. The row-number filter lets Spark keep only ``k`` rows per major in
    each task before the shuffle; group sizes come from a separate aggregate."""
    s = _t(spark, data_dir, "students").select("student_id", "major", "gpa")
    w = Window.partitionBy("major").orderBy(F.col("gpa").desc_nulls_last(), F.col("student_id"))
    top = s.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
    sizes = s.groupBy(F.col("major").alias("_m")).agg(F.count(F.lit(1)).alias("major_size"))
    return (top.join(sizes, F.col("major").eqNullSafe(F.col("_m")), "inner")
            .select("major", F.col("rn").cast("int").alias("rn"), "student_id", "gpa", "major_size"))


TOP3_GPA_PER_MAJOR_SQL = """
SELECT major, rn, student_id, gpa, major_size FROM (
  SELECT major, student_id, gpa,
         row_number() OVER (PARTITION BY major ORDER BY gpa DESC NULLS LAST, student_id)::INTEGER AS rn,
         count(*) OVER (PARTITION BY major)::BIGINT AS major_size
  FROM students) WHERE rn <= 3
"""


def score_lag_trend(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Previous score, change and trend per student in (course, date, score NULL first) order.

    Positions come from range-partitioned ordering and the previous row is fetched by position
    (one narrow shuffle), so a student with many rows is not a single task.
    """
    e = read_table_with_origin(spark, data_dir, "enrollments").select(
        "student_id", "course_code", "enrolled_at", "score", "_origin_file", "_origin_row")
    # the stored row position breaks ties between identical rows (they are interchangeable)
    pos = ordered_positions(e, ["student_id"], [F.col("course_code"), F.col("enrolled_at"),
                                                F.col("score").isNotNull(), F.col("score"),
                                                F.col("_origin_file"), F.col("_origin_row")],
                            prefix="_l_", **kw).drop("_l_count")
    f = trailing_frame(pos, ["student_id"], "_l_pos", 2, ["course_code", "enrolled_at", "score"],
                       ["score"])
    ranges = e.groupBy(F.col("student_id").alias("_sid")).agg(
        (F.max("score") - F.min("score")).alias("score_range"))
    prev = F.col("score_lag1")
    trend = (F.when(prev.isNull(), "first").when(F.col("score") > prev, "up")
             .when(F.col("score") == prev, "same").otherwise("down"))
    return (f.join(ranges, F.col("student_id") == F.col("_sid"), "inner")
            .select("student_id", "course_code", "enrolled_at", "score",
                    prev.alias("prev_score"), (F.col("score") - prev).alias("diff"),
                    trend.alias("trend"), F.col("score_range").cast("decimal(6,2)").alias("score_range")))


SCORE_LAG_TREND_SQL = """
SELECT student_id, course_code, enrolled_at, score, prev_score,
       (score - prev_score)::DECIMAL(6,2) AS diff,
       CASE WHEN prev_score IS NULL THEN 'first' WHEN score > prev_score THEN 'up'
            WHEN score = prev_score THEN 'same' ELSE 'down' END AS trend,
       score_range::DECIMAL(6,2) AS score_range
FROM (SELECT *, lag(score) OVER (PARTITION BY student_id ORDER BY course_code, enrolled_at,
                                 score NULLS FIRST) AS prev_score,
             max(score) OVER (PARTITION BY student_id) - min(score) OVER (PARTITION BY student_id)
               AS score_range
      FROM enrollments)
"""


# ---------------------------------------------------------------- integrity

def enrollment_fk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolments whose student or course is missing, one row per failed reference. The
    audited table is published only when no row fails."""
    e = _t(spark, data_dir, "enrollments").select("student_id", "course_code", "enrolled_at")
    no_student = missing_references(e, _t(spark, data_dir, "students"), "student_id", "student_id")
    no_course = missing_references(e, _t(spark, data_dir, "courses"), "course_code", "code")
    violations = (no_student.withColumn("violation", F.lit("student"))
                  .unionByName(no_course.withColumn("violation", F.lit("course"))))
    root = fresh_dir(spark, "enrollment_fk_audit")
    stored = write_and_reopen(violations, f"{root}/violations")
    if stored.isEmpty():
        write_parquet(_t(spark, data_dir, "enrollments"), f"{root}/enrollments_published")
    return stored


ENROLLMENT_FK_AUDIT_SQL = """
SELECT student_id, course_code, enrolled_at, 'student' AS violation FROM enrollments e
WHERE NOT EXISTS (SELECT 1 FROM students s WHERE s.student_id = e.student_id)
UNION ALL
SELECT student_id, course_code, enrolled_at, 'course' AS violation FROM enrollments e
WHERE NOT EXISTS (SELECT 1 FROM courses c WHERE c.code = e.course_code)
"""


def enrollment_unique_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    e = _t(spark, data_dir, "enrollments")
    return duplicate_keys(e, ["student_id", "course_code"], "rows")


ENROLLMENT_UNIQUE_AUDIT_SQL = """
SELECT student_id, course_code, count(*)::BIGINT AS rows FROM enrollments
GROUP BY student_id, course_code HAVING count(*) > 1
"""


def student_check_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the student table's declared constraints, one row per rule."""
    s = _t(spark, data_dir, "students")
    checks = check_violations(s, {
        "student_id_not_null": F.col("student_id").isNotNull(),
        "name_not_null": F.col("name").isNotNull(),
        "grade_between_1_and_4": F.col("grade").between(1, 4),
        "gpa_between_0_and_4.5": F.col("gpa").between(0, 4.5),
        "name_max_50": F.length("name") <= 50,
    })
    uniq = (unique_violations(s, "student_no").select(F.lit("student_no_unique").alias("rule"), "violations")
            .unionByName(unique_violations(s, "email").select(F.lit("email_unique").alias("rule"),
                                                              "violations")))
    return checks.unionByName(uniq)


STUDENT_CHECK_AUDIT_SQL = """
SELECT 'student_id_not_null' AS rule, count(*) FILTER (WHERE student_id IS NULL)::BIGINT AS violations FROM students
UNION ALL SELECT 'name_not_null', count(*) FILTER (WHERE name IS NULL) FROM students
UNION ALL SELECT 'grade_between_1_and_4', count(*) FILTER (WHERE NOT (grade BETWEEN 1 AND 4)) FROM students
UNION ALL SELECT 'gpa_between_0_and_4.5', count(*) FILTER (WHERE NOT (gpa BETWEEN 0 AND 4.5)) FROM students
UNION ALL SELECT 'name_max_50', count(*) FILTER (WHERE length(name) > 50) FROM students
UNION ALL SELECT 'student_no_unique', coalesce(sum(n), 0)::BIGINT FROM
  (SELECT count(*) n FROM students WHERE student_no IS NOT NULL GROUP BY student_no HAVING count(*) > 1)
UNION ALL SELECT 'email_unique', coalesce(sum(n), 0)::BIGINT FROM
  (SELECT count(*) n FROM students WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
"""


def student_cascade_delete(spark: SparkSession, data_dir: str,
                           student_ids: DataFrame | None = None) -> DataFrame:
    """Delete students (default: grade outside 1 to 4) and, in cascade, their enrolments.

    New versions of both tables are written, enrolments first, then students; the counts are
    read from the written versions.
    """
    s = _t(spark, data_dir, "students")
    e = _t(spark, data_dir, "enrollments")
    doomed = student_ids if student_ids is not None else s.where(
        ~F.coalesce(F.col("grade").between(1, 4), F.lit(True))).select("student_id")
    new_s, new_e = cascade_delete(s, e, "student_id", "student_id", doomed)
    root = fresh_dir(spark, "cascade_delete")
    ne = write_and_reopen(new_e, f"{root}/enrollments").agg(F.count(F.lit(1)).alias("enrollments_left"))
    ns = write_and_reopen(new_s, f"{root}/students").agg(F.count(F.lit(1)).alias("students_left"))
    os_ = s.agg(F.count(F.lit(1)).alias("_s0"))
    oe = e.agg(F.count(F.lit(1)).alias("_e0"))
    one = os_.crossJoin(oe).crossJoin(ns).crossJoin(ne)  # four one-row aggregates
    return one.select((F.col("_s0") - F.col("students_left")).alias("students_deleted"),
                      (F.col("_e0") - F.col("enrollments_left")).alias("enrollments_deleted"),
                      "students_left", "enrollments_left")


STUDENT_CASCADE_DELETE_SQL = """
WITH d AS (SELECT student_id FROM students WHERE NOT (grade BETWEEN 1 AND 4)),
     ns AS (SELECT * FROM students WHERE student_id NOT IN (SELECT student_id FROM d)),
     ne AS (SELECT * FROM enrollments WHERE student_id NOT IN (SELECT student_id FROM d))
SELECT ((SELECT count(*) FROM students) - (SELECT count(*) FROM ns))::BIGINT AS students_deleted,
       ((SELECT count(*) FROM enrollments) - (SELECT count(*) FROM ne))::BIGINT AS enrollments_deleted,
       (SELECT count(*) FROM ns)::BIGINT AS students_left,
       (SELECT count(*) FROM ne)::BIGINT AS enrollments_left
"""


def people_directory(spark: SparkSession, data_dir: str,
                     as_of: dt.datetime = dt.datetime(2025, 6, 30), **kw) -> DataFrame:
    """Students and staff in one directory with an identity key (kind, then source id) and a
    default creation time for rows that have none."""
    s = _t(spark, data_dir, "students").select(
        F.lit("student").alias("kind"), F.col("student_id").alias("source_id"), "name", "email",
        F.lit(None).cast("bigint").alias("manager_id"),
        F.col("created_at").cast("timestamp_ntz").alias("created_at"))
    st = _t(spark, data_dir, "staff").select(
        F.lit("staff").alias("kind"), F.col("emp_id").alias("source_id"), "name",
        F.lit(None).cast("string").alias("email"), "manager_id",
        F.lit(None).cast("timestamp_ntz").alias("created_at"))
    u = s.unionByName(st).withColumn(
        "created_at", F.coalesce(F.col("created_at"),
                                 F.expr(f"TIMESTAMP_NTZ '{as_of.isoformat(sep=' ')}'")))
    keyed = with_identity(u, "person_key", [F.col("kind"), F.col("source_id")], **kw)
    return keyed.select("person_key", "kind", "source_id", "name", "email", "manager_id", "created_at")


PEOPLE_DIRECTORY_SQL = """
WITH u AS (SELECT 'student' AS kind, student_id AS source_id, name, email, NULL::BIGINT AS manager_id,
                  created_at::TIMESTAMP AS created_at FROM students
           UNION ALL
           SELECT 'staff', emp_id, name, NULL, manager_id, TIMESTAMP '2025-06-30 00:00:00' FROM staff)
SELECT row_number() OVER (ORDER BY kind, source_id)::BIGINT AS person_key, * FROM u
"""

DATASET_TABLES = ("shop_events", "web_logs", "sales_feed", "region_managers", "api_users",
                  "product_fetches", "churn_customers", "view_history", "students", "courses",
                  "enrollments", "staff")


def dataset_row_counts(spark: SparkSession, data_dir: str,
                       tables: tuple[str, ...] = DATASET_TABLES) -> DataFrame:
    """Row count of every table, ordered by name: one job over the union of per-table counts."""
    parts = [read_table(spark, data_dir, t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in sorted(tables)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


DATASET_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}" for t in sorted(DATASET_TABLES))


# ---------------------------------------------------------------- staff hierarchy

def staff_with_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _t(spark, data_dir, "staff")
    m = st.select(F.col("emp_id").alias("_mid"), F.col("name").alias("manager_name"))
    return (st.join(m, F.col("manager_id") == F.col("_mid"), "left")
            .select("emp_id", "name", "manager_id", "manager_name"))


STAFF_WITH_MANAGER_SQL = """
SELECT e.emp_id, e.name, e.manager_id, m.name AS manager_name
FROM staff e LEFT JOIN staff m ON e.manager_id = m.emp_id
"""


def staff_hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _t(spark, data_dir, "staff").select("emp_id", "manager_id", "name")
    return tree_paths(st, "emp_id", "manager_id", "name")


STAFF_HIERARCHY_PATHS_SQL = """
WITH RECURSIVE t(emp_id, depth, path) AS (
  SELECT emp_id, 0, name FROM staff WHERE manager_id IS NULL
  UNION ALL
  SELECT s.emp_id, t.depth + 1, t.path || ' > ' || s.name FROM staff s JOIN t ON s.manager_id = t.emp_id)
SELECT emp_id, depth::INTEGER AS depth, path FROM t
"""


def staff_direct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _t(spark, data_dir, "staff")
    return (st.where(F.col("manager_id").isNotNull()).groupBy("manager_id")
            .agg(F.count(F.lit(1)).alias("reports")))


STAFF_DIRECT_REPORTS_SQL = """
SELECT manager_id, count(*)::BIGINT AS reports FROM staff WHERE manager_id IS NOT NULL GROUP BY manager_id
"""


# ---------------------------------------------------------------- joins

def enrollment_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _t(spark, data_dir, "students").select("student_id", "name")
    e = _t(spark, data_dir, "enrollments").select("student_id", "course_code", "enrolled_at")
    return s.join(e, "student_id", "inner").select("student_id", "name", "course_code", "enrolled_at")


ENROLLMENT_INNER_JOIN_SQL = """
SELECT s.student_id, s.name, e.course_code, e.enrolled_at
FROM students s JOIN enrollments e ON s.student_id = e.student_id
"""


def student_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _t(spark, data_dir, "students").select("student_id", "name")
    e = _t(spark, data_dir, "enrollments").select("student_id", "course_code", "enrolled_at")
    return s.join(e, "student_id", "left").select("student_id", "name", "course_code", "enrolled_at")


STUDENT_LEFT_JOIN_SQL = """
SELECT s.student_id, s.name, e.course_code, e.enrolled_at
FROM students s LEFT JOIN enrollments e ON s.student_id = e.student_id
"""


def enrollment_right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _t(spark, data_dir, "students").select(F.col("student_id").alias("student_key"), "name")
    e = _t(spark, data_dir, "enrollments").select(
        F.col("student_id").alias("enrolled_student_id"), "course_code")
    return (s.join(e, F.col("student_key") == F.col("enrolled_student_id"), "right")
            .select("student_key", "enrolled_student_id", "name", "course_code"))


ENROLLMENT_RIGHT_JOIN_SQL = """
SELECT s.student_id AS student_key, e.student_id AS enrolled_student_id, s.name, e.course_code
FROM students s RIGHT JOIN enrollments e ON s.student_id = e.student_id
"""


def student_enrollment_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _t(spark, data_dir, "students").select("student_id", "name")
    e = _t(spark, data_dir, "enrollments").select(
        F.col("student_id").alias("enrolled_student_id"), "course_code")
    j = s.join(e, F.col("student_id") == F.col("enrolled_student_id"), "full")
    return (j.select(F.coalesce("student_id", "enrolled_student_id").alias("any_student_id"),
                     "student_id", "name", "enrolled_student_id", "course_code")
            .orderBy("any_student_id"))


STUDENT_ENROLLMENT_FULL_JOIN_SQL = """
SELECT coalesce(s.student_id, e.student_id) AS any_student_id, s.student_id, s.name,
       e.student_id AS enrolled_student_id, e.course_code
FROM students s FULL OUTER JOIN enrollments e ON s.student_id = e.student_id
ORDER BY any_student_id
"""


def students_with_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _t(spark, data_dir, "students").select("student_id", "name")
    e = _t(spark, data_dir, "enrollments").select("student_id")
    return s.join(e, "student_id", "left_semi")


STUDENTS_WITH_ENROLLMENTS_SQL = """
SELECT student_id, name FROM students s
WHERE EXISTS (SELECT 1 FROM enrollments e WHERE e.student_id = s.student_id)
"""


def students_without_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _t(spark, data_dir, "students").select("student_id", "name")
    e = _t(spark, data_dir, "enrollments").select("student_id")
    return s.join(e, "student_id", "left_anti")


STUDENTS_WITHOUT_ENROLLMENTS_SQL = """
SELECT student_id, name FROM students s
WHERE NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.student_id = s.student_id)
"""


def students_never_took_db(spark: SparkSession, data_dir: str, course: str = "DB") -> DataFrame:
    s = _t(spark, data_dir, "students").select("student_id", "name")
    e = _t(spark, data_dir, "enrollments").where(F.col("course_code") == course).select("student_id")
    return s.join(e, "student_id", "left_anti")


STUDENTS_NEVER_TOOK_DB_SQL = """
SELECT student_id, name FROM students s
WHERE NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.student_id = s.student_id AND e.course_code = 'DB')
"""


def student_course_cross_preview(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """First ``k`` pairs of the student x course-code product in (student_id, code) order.

    Those pairs only involve the ``k`` smallest student ids and the ``k`` smallest codes, so
    the product is built from two ordered limits (at most ``k * k`` pairs), never in full.
    """
    students = _t(spark, data_dir, "students").select("student_id").orderBy("student_id").limit(k)
    codes = (_t(spark, data_dir, "courses").select("code").distinct().orderBy("code").limit(k)
             .agg(F.sort_array(F.collect_list("code")).alias("_codes")))  # at most k values
    pairs = students.crossJoin(F.broadcast(codes)).select(
        "student_id", F.explode("_codes").alias("code"))
    first = pairs.orderBy("student_id", "code").limit(k)
    return first.select(F.row_number().over(Window.orderBy("student_id", "code")).alias("pair_no"),
                        "student_id", "code")


STUDENT_COURSE_CROSS_PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY s.student_id, c.code)::INTEGER AS pair_no, s.student_id, c.code
FROM students s CROSS JOIN (SELECT DISTINCT code FROM courses) c
ORDER BY pair_no LIMIT 100
"""


def course_distinct_students(spark: SparkSession, data_dir: str, label: str = "no course") -> DataFrame:
    s = _t(spark, data_dir, "students").select("student_id")
    e = _t(spark, data_dir, "enrollments").select("student_id", "course_code")
    j = s.join(e, "student_id", "left")
    # distinct (course, student) pairs first, then a count per course: a course holding most
    # enrolments is spread over tasks by student instead of gathered by a distinct aggregate
    pairs = j.select("course_code", "student_id").distinct()
    g = pairs.groupBy("course_code").agg(F.count("student_id").alias("students"))
    return g.select(F.coalesce("course_code", F.lit(label)).alias("course_code"), "students")


COURSE_DISTINCT_STUDENTS_SQL = """
SELECT coalesce(e.course_code, 'no course') AS course_code, count(DISTINCT s.student_id)::BIGINT AS students
FROM students s LEFT JOIN enrollments e ON s.student_id = e.student_id
GROUP BY e.course_code
"""


def course_owner_assignment(spark: SparkSession, data_dir: str, max_heads: int = 10,
                            **kw) -> DataFrame:
    """Course codes (sorted) assigned round robin to the first ``max_heads`` division heads,
    with the enrolment count per course."""
    st = _t(spark, data_dir, "staff")
    e = _t(spark, data_dir, "enrollments").select("course_code")
    heads = (st.where(F.col("manager_id") == 1).select("emp_id", "name")
             .orderBy("emp_id").limit(max_heads))
    heads = heads.select(F.row_number().over(Window.orderBy("emp_id")).alias("_hpos"),
                         F.col("emp_id").alias("owner_emp_id"), F.col("name").alias("owner_name"))
    h = heads.agg(F.count(F.lit(1)).alias("_h"))
    counts = e.groupBy("course_code").agg(F.count(F.lit(1)).alias("enrollments"))
    numbered = ordered_positions(counts, [], [F.col("course_code")], prefix="_c_", **kw)
    with_pos = numbered.crossJoin(F.broadcast(h)).withColumn(  # one-row count
        "_hpos", F.when(F.col("_h") > 0, F.pmod(F.col("_c_pos") - 1, F.col("_h")) + 1))
    return (with_pos.join(F.broadcast(heads), "_hpos", "left")  # at most max_heads rows
            .select("course_code", "owner_emp_id", "owner_name", "enrollments"))


COURSE_OWNER_ASSIGNMENT_SQL = """
WITH h AS (SELECT row_number() OVER (ORDER BY emp_id) AS hp, emp_id, name
           FROM (SELECT * FROM staff WHERE manager_id = 1 ORDER BY emp_id LIMIT 10)),
     n AS (SELECT count(*) AS hn FROM h),
     c AS (SELECT course_code, count(*)::BIGINT AS enrollments,
                  row_number() OVER (ORDER BY course_code) AS r FROM enrollments GROUP BY course_code)
SELECT c.course_code, h.emp_id AS owner_emp_id, h.name AS owner_name, c.enrollments
FROM c CROSS JOIN n LEFT JOIN h ON n.hn > 0 AND h.hp = ((c.r - 1) % n.hn) + 1
"""


def enrollment_course_title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    e = _t(spark, data_dir, "enrollments").select("student_id", "course_code")
    c = _t(spark, data_dir, "courses").select("code", "title")
    return unique_lookup(e, c, "course_code", "code", "title", "course_title").select(
        "student_id", "course_code", "course_title")


ENROLLMENT_COURSE_TITLE_LOOKUP_SQL = """
SELECT e.student_id, e.course_code, c.title AS course_title
FROM enrollments e LEFT JOIN courses c ON c.code = e.course_code
"""


def student_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register entries that may be one person: they share an email or phone number, directly or through others."""
    email = F.lower(unicode_trim(F.col("email")))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    keys = F.array(F.when(email != "", F.concat(F.lit("email "), email)), F.when(digits != "", F.concat(F.lit("phone "), digits)))
    links = _t(spark, data_dir, "students").select("student_id", F.explode(keys).alias("key"))
    groups = linked_groups(links, "student_id", "key")
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group").select("student_id", F.col("group").alias("group_id"), "group_size")


STUDENT_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE k AS (
  SELECT student_id, 'e' || lower(regexp_replace(email, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) AS key FROM students
  UNION SELECT student_id, 'p' || regexp_replace(phone, '[^0-9]', '', 'g') FROM students),
e AS (SELECT DISTINCT a.student_id AS a, b.student_id AS b FROM k a JOIN k b ON a.key = b.key AND length(a.key) > 1 AND a.student_id <> b.student_id),
r AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a),
g AS (SELECT a AS student_id, min(b) AS group_id FROM r GROUP BY a)
SELECT student_id, group_id, count(*) OVER (PARTITION BY group_id)::BIGINT AS group_size FROM g
"""
