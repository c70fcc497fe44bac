"""User API page jobs over ``api_users``: parse pages into variant records, validate every
nested record, split valid users from rejects, list every error, and take a census of the JSON
types that top-level fields carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import email_shape_ok
from tessera.operators.runs import merge_runs
from tessera.operators.validate import (ObjectSpec, as_boolean, as_integer, as_iso_date,
                                        as_number, as_text, as_text_list, split_valid,
                                        validate_records)
from tessera.session import fresh_dir
from tessera.sources.files import write_and_reopen, write_parquet
from tessera.sources.pages import page_records, top_level_types
from tessera.sources.tables import read_table

# The user record: required fields in order, with the rule each must pass.
USER_SPEC = {
    "id": as_integer,
    "username": as_text,
    "email": lambda v, t: as_text(v, t, email_shape_ok),
    "age": lambda v, t: as_integer(v, t, lambda a: a >= 0),
    "is_active": as_boolean,
    "signup_date": as_iso_date,
    "profile": ObjectSpec({
        "country": as_text,
        "tier": as_text,
        "score": lambda v, t: as_number(v, t, lambda s: (s >= 0) & (s <= 100)),
    }),
    "tags": as_text_list,
}


def user_records(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    pages = read_table(spark, data_dir, "api_users")
    return page_records(pages, "body", ["page_id"])


def validated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    records, _ = user_records(spark, data_dir)
    return validate_records(records, "record", USER_SPEC, ["page_id", "record_index"])


def user_records_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every record; valid users are stored typed, rejects with the raw record and all
    errors, and bodies that are not JSON are quarantined."""
    records, invalid_pages = user_records(spark, data_dir)
    checked = validate_records(records, "record", USER_SPEC, ["page_id", "record_index"])
    root = fresh_dir(spark, "user_validation")
    stored = write_and_reopen(checked.select("page_id", "record_index", "record", "errors", "typed",
                                             "error_count", "valid"), f"{root}/checked")
    valid, rejected = split_valid(stored)
    write_parquet(valid.select("page_id", "record_index", "typed.*"), f"{root}/valid_users")
    write_parquet(rejected.select("page_id", "record_index",
                                  F.to_json(F.col("record")).alias("raw"), "errors"),
                  f"{root}/rejected_users")
    write_parquet(invalid_pages, f"{root}/quarantined_pages")
    return stored.select("page_id", "record_index", F.col("typed.id").alias("id"), "valid",
                         "error_count")


def user_valid_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, records and mean score of the valid records per country and tier.

    Records are gathered per user first, so a large group is spread over tasks by its users.
    """
    checked = write_and_reopen(validated_users(spark, data_dir).select("typed", "valid"), fresh_dir(spark, "valid_users"))
    profile = F.col("typed.profile")
    per_user = checked.where("valid").groupBy(
        profile["country"].alias("country"), profile["tier"].alias("tier"), F.col("typed.id").alias("id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(profile["score"].cast("double")).alias("score"))
    return per_user.groupBy("country", "tier").agg(
        F.count(F.lit(1)).alias("users"), F.sum("n").alias("records"), (F.sum("score") / F.sum("n")).alias("mean_score"))


def profile_versions(records: DataFrame, **kw) -> DataFrame:
    """Dated versions of each user's country and tier from valid ``records`` (``page_id, record_index, fetched_at, id, country, tier``).

    A version begins with a user's first record and wherever country or tier differ from the record before.
    Of several records fetched at once, the one with the highest page and place counts. Records without a
    date can't be placed in time and are left out.
    """
    dated = records.where(F.col("fetched_at").isNotNull()).groupBy("id", F.col("fetched_at").alias("valid_from")).agg(
        F.max_by(F.struct("country", "tier"), F.struct("page_id", "record_index")).alias("profile"))
    spells = merge_runs(dated, ["id"], "valid_from", lambda before: ~before["profile"].eqNullSafe(F.col("profile")),
                        {"valid_from": F.min("valid_from"), "profile": F.any_value("profile")}, **kw)
    in_order = Window.partitionBy("id").orderBy("valid_from")
    valid_to = F.lead("valid_from").over(in_order)
    return spells.select("id", F.row_number().over(in_order).alias("version"), "profile.country", "profile.tier",
                         "valid_from", valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"))


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each user's country and tier over all fetched pages, from the valid records."""
    records, _ = page_records(read_table(spark, data_dir, "api_users"), "body", ["page_id", "fetched_at"])
    checked = validate_records(records, "record", USER_SPEC, ["page_id", "record_index", "fetched_at"])
    valid = checked.select("page_id", "record_index", "fetched_at", "typed", "valid")
    valid = write_and_reopen(valid, fresh_dir(spark, "user_history")).where("valid")
    return profile_versions(valid.select("page_id", "record_index", "fetched_at", "typed.id", "typed.profile.country", "typed.profile.tier"))


def user_validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = validated_users(spark, data_dir)
    # inline_outer plus a filter on its output: with plain inline the optimizer would push an
    # inferred "size(errors) > 0" filter below the staged projections and re-expand every rule
    errs = checked.select("page_id", "record_index", F.inline_outer("errors"))
    return errs.where(F.col("field").isNotNull())


def user_field_type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    records, _ = user_records(spark, data_dir)
    return (top_level_types(records).groupBy("field", "value_type")
            .agg(F.count(F.lit(1)).alias("records")))


USER_FIELD_TYPE_CENSUS_SQL = """
WITH docs AS (SELECT page_id, body::JSON AS j FROM api_users WHERE json_valid(body)),
     recs AS (SELECT page_id, unnest(CASE WHEN json_type(j) = 'ARRAY' THEN j::JSON[]
                                          WHEN json_type(j, '$.results') = 'ARRAY' THEN (j->'results')::JSON[]
                                          ELSE []::JSON[] END) AS r FROM docs),
     kv AS (SELECT unnest(json_keys(r)) AS field, r FROM recs WHERE json_type(r) = 'OBJECT')
SELECT field,
       CASE json_type(json_extract(r, '$."' || field || '"'))
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS value_type,
       count(*)::BIGINT AS records
FROM kv GROUP BY ALL
"""
