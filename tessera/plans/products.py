"""Product fetch jobs over ``product_fetches`` (one row per request attempt): final outcome
per product, dead letters, and the end-to-end load of fetched payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import unicode_trim
from tessera.operators.validate import as_integer, as_number, as_text, split_valid, validate_records
from tessera.session import fresh_dir
from tessera.sources.files import write_and_reopen, write_csv, write_json_if_any, write_parquet
from tessera.sources.tables import read_table


def fetch_outcomes(log: DataFrame) -> DataFrame:
    """One row per product: ok, distinct attempts, last failure reason, last request time.
    Exact repeats of a log row (same ``fetch_id``) count once."""
    d = log.dropDuplicates(["fetch_id"])
    success = (F.col("status_code") == 200) & F.col("payload").isNotNull()
    g = d.groupBy("product_id").agg(
        F.countDistinct("attempt").cast("int").alias("attempts"),
        F.coalesce(F.max(success), F.lit(False)).alias("ok"),
        F.max_by("error", "attempt").alias("_last_error"),
        F.max("requested_at").alias("last_requested_at"),
        F.max_by(F.when(success, F.col("payload")), F.when(success, F.col("attempt"))).alias("payload"))
    return g.select("product_id", "ok", "attempts",
                    F.when(~F.col("ok"), F.col("_last_error")).alias("reason"),
                    "last_requested_at", "payload")


def product_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch_outcomes(read_table(spark, data_dir, "product_fetches")).drop("payload")


PRODUCT_FETCH_OUTCOMES_SQL = """
WITH d AS (SELECT DISTINCT * FROM product_fetches)
SELECT product_id, coalesce(bool_or(status_code = 200 AND payload IS NOT NULL), false) AS ok,
       count(DISTINCT attempt)::INTEGER AS attempts,
       CASE WHEN NOT coalesce(bool_or(status_code = 200 AND payload IS NOT NULL), false)
            THEN (list(error ORDER BY attempt DESC))[1] END AS reason,
       max(requested_at) AS last_requested_at
FROM d GROUP BY product_id
"""


def product_fetch_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the retrying fetcher got for every product, from its log: the payload of the attempt that
    succeeded, or else the reason of the last failure. One product's failures leave the others alone."""
    return fetch_outcomes(read_table(spark, data_dir, "product_fetches")).select(
        "product_id", "ok", "attempts", "reason", "payload")


def product_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that never fetched, with their last reason; written as JSON only when any. The log is
    aggregated once, into a stored list that the JSON and the result are read from."""
    dead = (fetch_outcomes(read_table(spark, data_dir, "product_fetches"))
            .where(~F.col("ok")).select("product_id", "attempts", "reason"))
    root = fresh_dir(spark, "product_dead_letters")
    stored = write_and_reopen(dead, f"{root}/listed")
    write_json_if_any(stored, f"{root}/json")
    return stored


PRODUCT_DEAD_LETTERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM product_fetches)
SELECT product_id, count(DISTINCT attempt)::INTEGER AS attempts, (list(error ORDER BY attempt DESC))[1] AS reason
FROM d GROUP BY product_id
HAVING NOT coalesce(bool_or(status_code = 200 AND payload IS NOT NULL), false)
"""


def _category(v, t):
    from tessera.operators.validate import Check

    chk = as_text(v, t, lambda s: F.lower(unicode_trim(s)) != "")
    return Check(chk.kind, F.lower(unicode_trim(chk.value)))


PRODUCT_SPEC = {
    "id": as_integer,
    "name": as_text,
    "category": _category,
    "price": lambda v, t: as_number(v, t, lambda p: p > 0),
}


def load_products(outcomes: DataFrame, root: str) -> DataFrame:
    """Validate fetched payloads, save valid products as Parquet and CSV and rejects with their
    errors, verify the Parquet read-back, and return the load counts as one row."""
    spark = outcomes.sparkSession
    fetched = outcomes.where(F.col("ok")).select(
        "product_id", F.try_parse_json(F.col("payload")).alias("record"))
    checked = validate_records(fetched, "record", PRODUCT_SPEC, ["product_id"])
    stored = write_and_reopen(checked.select("product_id", "record", "errors", "typed", "valid"),
                              f"{root}/checked")
    valid, rejected = split_valid(stored)
    products = valid.select("typed.id", "typed.name", "typed.category", "typed.price")
    write_parquet(products, f"{root}/products_parquet", mode="overwrite")
    write_csv(products, f"{root}/products_csv", mode="overwrite")
    write_parquet(rejected.select("product_id", F.to_json("record").alias("raw"), "errors"),
                  f"{root}/rejected")
    saved = spark.read.parquet(f"{root}/products_parquet")
    if saved.schema != products.schema or not saved.exceptAll(products).union(
            products.exceptAll(saved)).isEmpty():
        raise RuntimeError("Parquet read-back differs from the written products")
    counts = outcomes.agg(F.count(F.lit(1)).alias("total"),
                          F.count_if(~F.col("ok")).alias("fetch_failed"))
    split = stored.agg(F.count_if(F.col("valid")).alias("valid"),
                       F.count_if(~F.col("valid")).alias("invalid"))
    saved_n = saved.agg(F.count(F.lit(1)).alias("rows_saved"))
    return counts.crossJoin(split).crossJoin(saved_n)  # three one-row aggregates


def product_fetch_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "product_etl")
    outcomes = write_and_reopen(fetch_outcomes(read_table(spark, data_dir, "product_fetches")), f"{root}/outcomes")
    return load_products(outcomes, root).select(
        "total", "fetch_failed", "valid", "invalid", "rows_saved")


PRODUCT_FETCH_ETL_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM product_fetches),
o AS (SELECT product_id, coalesce(bool_or(status_code = 200 AND payload IS NOT NULL), false) AS ok,
             arg_max(payload, attempt) FILTER (WHERE status_code = 200 AND payload IS NOT NULL) AS payload
      FROM d GROUP BY product_id),
f AS (SELECT product_id, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM o WHERE ok),
t AS (SELECT j, json_type(j, '$.id') AS ti, json_type(j, '$.name') AS tn,
             json_type(j, '$.category') AS tc, json_type(j, '$.price') AS tp,
             json_extract_string(j, '$.id') AS si, json_extract_string(j, '$.category') AS sc,
             json_extract_string(j, '$.price') AS sp FROM f),
c AS (SELECT
        (ti IN ('BIGINT', 'UBIGINT') OR (ti = 'DOUBLE' AND TRY_CAST(si AS DOUBLE) = floor(TRY_CAST(si AS DOUBLE)))
         OR (ti = 'VARCHAR' AND regexp_full_match(si, '[+-]?[0-9]+')))
        AND coalesce(tn = 'VARCHAR', false)
        AND coalesce(tc = 'VARCHAR' AND lower(regexp_replace(sc, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) <> '', false)
        AND coalesce(CASE WHEN tp IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(sp AS DOUBLE) > 0
                          WHEN tp = 'VARCHAR' AND regexp_full_match(sp, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
                            THEN TRY_CAST(trim(sp) AS DOUBLE) > 0 END, false) AS valid
      FROM t)
SELECT (SELECT count(*) FROM o)::BIGINT AS total,
       (SELECT count(*) FILTER (WHERE NOT ok) FROM o)::BIGINT AS fetch_failed,
       count(*) FILTER (WHERE coalesce(valid, false))::BIGINT AS valid,
       count(*) FILTER (WHERE NOT coalesce(valid, false))::BIGINT AS invalid,
       count(*) FILTER (WHERE coalesce(valid, false))::BIGINT AS rows_saved
FROM c
"""
