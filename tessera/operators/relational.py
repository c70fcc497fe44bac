"""Joins and lookups with explicit size and uniqueness guarantees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup that is broadcast after a size check; beyond it a shuffled join runs.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 64 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows and ``max_bytes``.

    Bytes are those of the values as text. The check reads at most ``max_rows + 1`` rows. Larger inputs
    are returned unchanged and joined by shuffle (adaptive execution may still choose a broadcast at run time).
    """
    width = sum((F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)).cast("long") for c in df.columns), F.lit(0))
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def unique_lookup(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str,
                  value: str, out: str) -> DataFrame:
    """Left lookup of ``value`` by key; the job fails if a matched key has several lookup rows.

    The lookup is reduced to one row per key with its multiplicity first, so the check costs
    an aggregate instead of a join fan-out.
    """
    per_key = lookup.groupBy(F.col(right_key).alias("_lk")).agg(
        F.count(F.lit(1)).alias("_ln"), F.any_value(F.col(value)).alias("_lv"))
    j = df.join(per_key, F.col(left_key) == F.col("_lk"), "left")
    checked = F.when(F.col("_ln") > 1,
                     F.raise_error(F.concat(F.lit(f"{right_key} is not unique in the lookup: "),
                                            F.col("_lk").cast("string"))).cast(
                         lookup.schema[value].dataType)
                     ).otherwise(F.col("_lv"))
    return j.withColumn(out, checked).drop("_lk", "_ln", "_lv")
