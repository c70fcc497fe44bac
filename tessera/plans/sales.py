"""Sales feed jobs: coercion, cleaning, validation, summaries, pivots, lookups, the KPI
report and its snapshots. Raw rows arrive as text in ``sales_feed``."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.dates import parse_iso_or_us_short
from tessera.functions.numbers import round_half_even, trunc_to_long
from tessera.functions.text import DECIMAL_TEXT, is_blank
from tessera.operators.clean import (coerce_decimal_columns, fill_constants, floor_at,
                                     impute_group_median, net_amount, winsorize_iqr)
from tessera.operators.ordered import (SMALL_ROWS, exact_quantiles, is_small,
                                       ordered_positions)
from tessera.operators.profile import null_profile
from tessera.operators.relational import broadcast_if_small
from tessera.operators.running import MONEY, exact_sum
from tessera.operators.stats import full_grid
from tessera.session import fresh_dir, shared_root
from tessera.sources.files import write_and_reopen, write_parquet
from tessera.sources.snapshots import SnapshotStore
from tessera.sources.tables import read_table, session_key, table_version

#: The stored cleaned feed and the version of the feed it was made from, per application and data folder.
_CLEANED: dict[tuple[str, str], tuple[str, DataFrame]] = {}
CLEAN_COLUMNS = ["order_id", "order_date", "region", "category", "quantity", "unit_price",
                 "discount", "amount"]
REPORT_SCHEMA = T.StructType([
    T.StructField("section", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
])


def coerce_sales(raw: DataFrame) -> DataFrame:
    """Text to types: dates from 'yyyy-MM-dd' or 'MM/dd/yy', numbers from decimal text."""
    out = coerce_decimal_columns(raw, ["quantity", "unit_price", "discount"])
    return out.withColumn("order_date", parse_iso_or_us_short(F.col("order_date")))


def clean_sales_frame(raw: DataFrame) -> DataFrame:
    """The cleaning chain, in order: coerce, impute price by category median, fill region,
    clip quantity and price to IQR fences of the filled columns, floor price at 0, derive the
    net amount. Every input row is kept.

    No step changes the row count, so the input is sized once, on the raw feed: the optimizer
    cannot size the frame after the median join and would count and sample it for nothing.
    The fences unpivot two columns, hence the halved bound."""
    small = is_small(raw, SMALL_ROWS // 2)
    return (raw.transform(coerce_sales)
            .transform(lambda d: impute_group_median(d, "unit_price", ["category"], small=small))
            .transform(lambda d: fill_constants(d, {"region": "Unknown"}))
            .transform(lambda d: winsorize_iqr(d, ["quantity", "unit_price"], small=small))
            .transform(lambda d: floor_at(d, "unit_price", 0.0))
            .transform(lambda d: net_amount(d, "quantity", "unit_price", "discount"))
            .select(*CLEAN_COLUMNS))


def clean_sales(spark: SparkSession, raw: DataFrame, job: str = "sales_clean") -> DataFrame:
    """Clean and persist: the cleaned table is written once and read back, so reports over it
    never recompute the medians and quartiles."""
    return write_and_reopen(clean_sales_frame(raw), fresh_dir(spark, job))


def sales_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the whole feed and store it. Reports over the same feed read this table."""
    version = table_version(spark, data_dir, "sales_feed")
    cleaned = clean_sales(spark, read_table(spark, data_dir, "sales_feed"))
    _CLEANED[session_key(spark, data_dir)] = version, cleaned
    return cleaned


def cleaned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored cleaned feed: cleaned on first use in an application, and again once the feed's files change."""
    version, cleaned = _CLEANED.get(session_key(spark, data_dir), ("", None))
    if cleaned is not None and version == table_version(spark, data_dir, "sales_feed"):
        return cleaned
    return sales_cleaning(spark, data_dir)


def _or_stored(cleaned: DataFrame | None, spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table that a report was given, or else the stored one."""
    return cleaned_sales(spark, data_dir) if cleaned is None else cleaned


# The cleaning chain stated in SQL, shared by the checks of every report over cleaned rows.
SALES_CLEANED_CTE = r"""
coerced AS (
  SELECT order_id,
         CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(order_date, '%Y-%m-%d')::DATE
              WHEN regexp_full_match(order_date, '\d{2}/\d{2}/\d{2}') THEN try_strptime(order_date, '%m/%d/%y')::DATE
         END AS order_date,
         region, category,
         CASE WHEN regexp_full_match(quantity, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') THEN TRY_CAST(quantity AS DOUBLE) END AS quantity,
         CASE WHEN regexp_full_match(unit_price, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') THEN TRY_CAST(unit_price AS DOUBLE) END AS unit_price,
         CASE WHEN regexp_full_match(discount, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') THEN TRY_CAST(discount AS DOUBLE) END AS discount
  FROM sales_feed),
med AS (SELECT category, quantile_cont(unit_price, 0.5) AS m FROM coerced GROUP BY category),
filled AS (
  SELECT c.order_id, c.order_date, coalesce(c.region, 'Unknown') AS region, c.category, c.quantity,
         coalesce(c.unit_price, med.m) AS unit_price, c.discount
  FROM coerced c LEFT JOIN med ON c.category IS NOT DISTINCT FROM med.category),
fences AS (
  SELECT quantile_cont(quantity, 0.25) - 1.5 * (quantile_cont(quantity, 0.75) - quantile_cont(quantity, 0.25)) AS qlo,
         quantile_cont(quantity, 0.75) + 1.5 * (quantile_cont(quantity, 0.75) - quantile_cont(quantity, 0.25)) AS qhi,
         quantile_cont(unit_price, 0.25) - 1.5 * (quantile_cont(unit_price, 0.75) - quantile_cont(unit_price, 0.25)) AS plo,
         quantile_cont(unit_price, 0.75) + 1.5 * (quantile_cont(unit_price, 0.75) - quantile_cont(unit_price, 0.25)) AS phi
  FROM filled),
clipped AS (
  SELECT order_id, order_date, region, category,
         CASE WHEN quantity IS NULL THEN NULL ELSE least(greatest(quantity, qlo), qhi) END AS quantity,
         CASE WHEN unit_price IS NULL THEN NULL ELSE least(greatest(unit_price, plo), phi) END AS unit_price,
         discount
  FROM filled, fences),
cleaned AS (
  SELECT order_id, order_date, region, category, quantity,
         CASE WHEN unit_price < 0 THEN 0.0 ELSE unit_price END AS unit_price, discount,
         round_even(quantity * (CASE WHEN unit_price < 0 THEN 0.0 ELSE unit_price END) * (1.0 - discount), 0) AS amount
  FROM clipped)
"""

SALES_CLEANING_SQL = "WITH " + SALES_CLEANED_CTE + " SELECT * FROM cleaned"


def sales_category_summary(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Count, mean, exact median and total amount per category (1 decimal, halves to even)."""
    c = _or_stored(cleaned, spark, data_dir).where(F.col("category").isNotNull())
    base = c.groupBy("category").agg(
        F.count("amount").alias("orders"),
        F.avg("amount").alias("_mean"),
        F.sum(F.col("amount").cast(MONEY)).cast("double").alias("_total"))
    med = exact_quantiles(c, ["category"], "amount", {"_median": 0.5}, count_name="_n").select(
        F.col("category").alias("_c"), "_median")
    j = base.join(med, F.col("category") == F.col("_c"), "left")
    return (j.select("category", "orders",
                     round_half_even(F.col("_mean"), 1).alias("mean_amount"),
                     round_half_even(F.col("_median"), 1).alias("median_amount"),
                     round_half_even(F.coalesce(F.col("_total"), F.lit(0.0)), 1).alias("total_amount"))
            .orderBy(F.col("total_amount").desc(), F.col("category").asc()))


SALES_CATEGORY_SUMMARY_SQL = "WITH " + SALES_CLEANED_CTE + """
SELECT category, count(amount)::BIGINT AS orders, round_even(avg(amount), 1) AS mean_amount,
       round_even(quantile_cont(amount, 0.5), 1) AS median_amount,
       round_even(coalesce(sum(amount), 0), 1) AS total_amount
FROM cleaned WHERE category IS NOT NULL GROUP BY category ORDER BY total_amount DESC, category
"""


def sales_region_pivot(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Region x category amount totals over the full grid, empty cells 0."""
    totals = _or_stored(cleaned, spark, data_dir).groupBy("region", "category").agg(
        exact_sum(F.col("amount")).alias("total_amount"))
    return full_grid(totals, "region", "category", "total_amount", F.lit(0.0))


SALES_REGION_PIVOT_SQL = "WITH " + SALES_CLEANED_CTE + """,
r AS (SELECT DISTINCT region FROM cleaned), k AS (SELECT DISTINCT category FROM cleaned),
s AS (SELECT region, category, sum(amount) AS t FROM cleaned GROUP BY region, category)
SELECT r.region, k.category, coalesce(s.t, 0.0) AS total_amount
FROM r CROSS JOIN k LEFT JOIN s ON s.region IS NOT DISTINCT FROM r.region AND s.category = k.category
"""


def sales_manager_enrichment(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Attach regional managers (exact region text) to cleaned rows and audit the join.

    The lookup is loaded as its own stored table and broadcast only after a size check; the
    enriched rows are written with the manager column and the audit counts read from them.
    """
    cleaned = _or_stored(cleaned, spark, data_dir)
    root = fresh_dir(spark, "sales_enriched")
    managers = write_and_reopen(
        read_table(spark, data_dir, "region_managers").select("region", "manager"),
        f"{root}/region_managers").select(
        F.col("region").alias("_mr"), "manager", F.lit(True).alias("_matched"))
    enriched = cleaned.join(broadcast_if_small(managers), F.col("region") == F.col("_mr"), "left")
    stored = write_and_reopen(enriched.drop("_mr"), f"{root}/enriched")
    after = stored.agg(F.count(F.lit(1)).alias("rows_after"),
                       F.count_if(F.col("_matched").isNull()).alias("unmatched_rows"))
    before = cleaned.agg(F.count(F.lit(1)).alias("rows_before"))
    return before.crossJoin(after).select("rows_before", "rows_after", "unmatched_rows")


SALES_MANAGER_ENRICHMENT_SQL = "WITH " + SALES_CLEANED_CTE + """,
e AS (SELECT c.*, m.manager, m.region IS NOT NULL AS matched FROM cleaned c
      LEFT JOIN region_managers m ON c.region = m.region)
SELECT (SELECT count(*) FROM cleaned)::BIGINT AS rows_before, count(*)::BIGINT AS rows_after,
       count(*) FILTER (WHERE NOT matched)::BIGINT AS unmatched_rows FROM e
"""


def _quality(df: DataFrame, stage: str) -> DataFrame:
    return df.agg(F.count_if(F.col("region").isNull()).alias("missing_region"),
                  F.count_if(F.col("unit_price").isNull()).alias("missing_price"),
                  F.max("unit_price").alias("max_price"),
                  F.max("quantity").alias("max_quantity")).select(
        F.lit(stage).alias("stage"), "missing_region", "missing_price", "max_price", "max_quantity")


def sales_cleaning_audit(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    raw = read_table(spark, data_dir, "sales_feed")
    return _quality(coerce_sales(raw), "before").unionByName(
        _quality(_or_stored(cleaned, spark, data_dir), "after"))


SALES_CLEANING_AUDIT_SQL = "WITH " + SALES_CLEANED_CTE + """
SELECT 'before' AS stage, count(*) FILTER (WHERE region IS NULL)::BIGINT AS missing_region,
       count(*) FILTER (WHERE unit_price IS NULL)::BIGINT AS missing_price,
       max(unit_price) AS max_price, max(quantity) AS max_quantity FROM coerced
UNION ALL
SELECT 'after', count(*) FILTER (WHERE region IS NULL), count(*) FILTER (WHERE unit_price IS NULL),
       max(unit_price), max(quantity) FROM cleaned
"""


def kpi_report(cleaned: DataFrame, top_n: int = 5) -> DataFrame:
    """KPIs, top categories and all regions by revenue, in long form, from one grouping-sets
    aggregation (one scan, one shuffle)."""
    g = cleaned.groupingSets([["category"], ["region"], []], "category", "region").agg(
        F.sum(F.col("amount").cast(MONEY)).alias("_sum"),
        F.count(F.lit(1)).alias("_rows"),
        F.avg("amount").alias("_avg"),
        F.grouping_id().alias("_gid"))
    return report_rows(g, [], top_n)


def report_rows(totals: DataFrame, runs: list[str], top_n: int = 5) -> DataFrame:
    """The report's rows for each value of the columns ``runs``, from ``_sum``, ``_rows`` and ``_avg`` per
    ``category`` (``_gid`` 1), per ``region`` (2) and over all (3)."""
    # grouping_id bits: category is the high bit, region the low bit
    total = totals.where(F.col("_gid") == 3)
    kpis = total.select(*runs, F.inline(F.array(
        F.struct(F.lit("total_revenue").alias("key"),
                 trunc_to_long(F.col("_sum")).cast("double").alias("value")),
        F.struct(F.lit("orders").alias("key"), F.col("_rows").cast("double").alias("value")),
        F.struct(F.lit("avg_amount").alias("key"), round_half_even(F.col("_avg"), 1).alias("value"))
    ))).select(*runs, F.lit("kpi").alias("section"), "key", "value", F.lit(None).cast("int").alias("rank"))
    by = (totals.where(F.col("_gid") != 3)
          .select(*runs, F.when(F.col("_gid") == 1, "category").otherwise("region").alias("section"),
                  F.when(F.col("_gid") == 1, F.col("category")).otherwise(F.col("region")).alias("key"),
                  F.col("_sum").cast("double").alias("value")))
    # one row per category or region; ranked range by range if there are ever many of them
    ranked = ordered_positions(by, [*runs, "section"], [F.col("value").isNull(), -F.col("value"),
                                                        F.col("key")], prefix="_r_")
    ranked = (ranked.withColumn("rank", F.col("_r_pos").cast("int")).drop("_r_pos", "_r_count")
              .where((F.col("section") == "region") | (F.col("rank") <= top_n)))
    return kpis.unionByName(ranked)


def sales_kpi_report(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    return kpi_report(_or_stored(cleaned, spark, data_dir))


SALES_KPI_REPORT_SQL = "WITH " + SALES_CLEANED_CTE + """,
k AS (SELECT sum(amount) s, count(*) n, avg(amount) a FROM cleaned),
c AS (SELECT 'category' AS section, category AS key, sum(amount) AS value FROM cleaned GROUP BY category),
r AS (SELECT 'region' AS section, region AS key, sum(amount) AS value FROM cleaned GROUP BY region),
cr AS (SELECT *, row_number() OVER (ORDER BY value DESC NULLS LAST, key)::INTEGER AS rank FROM c),
rr AS (SELECT *, row_number() OVER (ORDER BY value DESC NULLS LAST, key)::INTEGER AS rank FROM r)
SELECT 'kpi' AS section, 'total_revenue' AS key, trunc(s)::DOUBLE AS value, NULL::INTEGER AS rank FROM k
UNION ALL SELECT 'kpi', 'orders', n::DOUBLE, NULL FROM k
UNION ALL SELECT 'kpi', 'avg_amount', round_even(a, 1), NULL FROM k
UNION ALL SELECT * FROM cr WHERE rank <= 5
UNION ALL SELECT * FROM rr
"""


def run_stamp(now: dt.datetime | None = None) -> str:
    return (now or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%d_%H%M%S")


def report_store(spark: SparkSession, data_dir: str) -> SnapshotStore:
    """The store of all report runs over ``data_dir``; read it with ``REPORT_SCHEMA``."""
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return SnapshotStore(spark, f"{shared_root(spark)}/tessera/sales_reports/{name}")


def sales_report_snapshots(spark: SparkSession, data_dir: str, run_id: str | None = None,
                           store_root: str | None = None) -> DataFrame:
    """Store this run's KPI report under ``run_id`` and return the stored rows of that run.
    Earlier runs stay as they are; a repeated run replaces only itself. Without ``store_root``, all runs over one ``data_dir`` share a store
    below the shared folder (see :func:`report_store`)."""
    run_id = run_id or run_stamp()
    store = SnapshotStore(spark, store_root) if store_root else report_store(spark, data_dir)
    store.write(sales_kpi_report(spark, data_dir), run_id)
    return (store.read(REPORT_SCHEMA, since=run_id).where(F.col("run_id") == run_id)
            .select("run_id", "section", "key", "value", "rank"))


def validate_sales_records(raw: DataFrame) -> DataFrame:
    """Every failed record rule per row, in rule order: ``region_missing``,
    ``price_not_number``, ``price_not_positive``."""
    price_ok = F.col("unit_price").isNotNull() & F.col("unit_price").rlike(DECIMAL_TEXT)
    errors = F.array_compact(F.array(
        F.when(is_blank(F.col("region")), F.lit("region_missing")),
        F.when(~price_ok, F.lit("price_not_number")),
        F.when(price_ok & ~(F.col("unit_price").cast("double") > 0), F.lit("price_not_positive"))))
    return raw.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def sales_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule check of the raw feed; valid rows and rejects (with errors) are stored apart."""
    checked = validate_sales_records(read_table(spark, data_dir, "sales_feed"))
    root = fresh_dir(spark, "sales_validation")
    write_parquet(checked.where("valid").drop("valid", "errors"), f"{root}/valid")
    write_parquet(checked.where(~F.col("valid")).drop("valid"), f"{root}/rejected")
    return checked.select("order_id", "valid", "errors")


SALES_RECORD_VALIDATION_SQL = r"""
SELECT order_id, len(errs) = 0 AS valid, errs AS errors FROM (
  SELECT order_id, list_filter([
      CASE WHEN region IS NULL OR regexp_replace(region, '^\s+|\s+$', '', 'g') = '' THEN 'region_missing' END,
      CASE WHEN unit_price IS NULL OR NOT regexp_full_match(unit_price, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') THEN 'price_not_number' END,
      CASE WHEN unit_price IS NOT NULL AND regexp_full_match(unit_price, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
                AND NOT (TRY_CAST(unit_price AS DOUBLE) > 0) THEN 'price_not_positive' END], lambda x: x IS NOT NULL) AS errs
  FROM sales_feed)
"""


def sales_rejected_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per region (as stored) and failed rule, to watch the quality of the feed."""
    checked = validate_sales_records(read_table(spark, data_dir, "sales_feed"))
    return (checked.select("region", F.explode("errors").alias("rule")).groupBy("region", "rule")
            .agg(F.count(F.lit(1)).alias("rejected_rows")))


SALES_REJECTED_SUMMARY_SQL = r"""
WITH p AS (SELECT region, unit_price,
                  coalesce(regexp_full_match(unit_price, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*'), false) AS numeric_price FROM sales_feed)
SELECT region, 'region_missing' AS rule, count(*)::BIGINT AS rejected_rows FROM p
WHERE region IS NULL OR regexp_replace(region, '^\s+|\s+$', '', 'g') = '' GROUP BY region
UNION ALL SELECT region, 'price_not_number', count(*) FROM p WHERE NOT numeric_price GROUP BY region
UNION ALL SELECT region, 'price_not_positive', count(*) FROM p
WHERE numeric_price AND NOT TRY_CAST(unit_price AS DOUBLE) > 0 GROUP BY region
"""


def sales_high_value_flag(spark: SparkSession, data_dir: str, threshold: float = 1_000_000,
                          cleaned: DataFrame | None = None) -> DataFrame:
    """Flag cleaned sales above ``threshold`` and store the result as a new table version."""
    flagged = _or_stored(cleaned, spark, data_dir).select(
        "order_id", "amount",
        F.when(F.col("amount") > threshold, F.lit("high_value")).alias("flag"))
    return write_and_reopen(flagged, fresh_dir(spark, "sales_flagged"))


SALES_HIGH_VALUE_FLAG_SQL = "WITH " + SALES_CLEANED_CTE + """
SELECT order_id, amount, CASE WHEN amount > 1000000 THEN 'high_value' END AS flag FROM cleaned
"""


def sales_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile(read_table(spark, data_dir, "sales_feed"))


SALES_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, 'string' AS data_type, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS row_count "
    f"FROM sales_feed"
    for c in ["order_id", "order_date", "region", "category", "quantity", "unit_price", "discount"])
