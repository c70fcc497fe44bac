"""Comparing two results: keyed reconciliation and key-set differences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(left: DataFrame, right: DataFrame, keys: Sequence[str], count_col: str,
              value_col: str, *, atol: float = 1e-6, rtol: float = 1e-5) -> DataFrame:
    """Full outer join of two keyed summaries, NULL keys matching each other.

    ``status`` is ``left_only``/``right_only`` when a side is missing, ``match`` when the counts
    are equal and ``|l - r| <= atol + rtol * |r|`` for the value column, else ``differs``.
    """
    l_ = left.select(*keys, F.col(count_col).alias("left_cnt"), F.col(value_col).alias("left_avg"),
                     F.lit(True).alias("_l"))
    r_ = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                      F.col(count_col).alias("right_cnt"), F.col(value_col).alias("right_avg"),
                      F.lit(True).alias("_r"))
    cond = [l_[k].eqNullSafe(r_[f"_r_{k}"]) for k in keys]
    j = l_.join(r_, on=cond, how="full")
    close = ((F.col("left_cnt") == F.col("right_cnt"))
             & (F.coalesce(F.abs(F.col("left_avg") - F.col("right_avg"))
                           <= F.lit(atol) + F.lit(rtol) * F.abs(F.col("right_avg")),
                           F.col("left_avg").isNull() & F.col("right_avg").isNull())))
    status = (F.when(F.col("_r").isNull(), "left_only")
              .when(F.col("_l").isNull(), "right_only")
              .when(close, "match").otherwise("differs"))
    return j.select(*[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys],
                    "left_cnt", "right_cnt", "left_avg", "right_avg", status.alias("status"))


def key_set_diff(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Keys found in exactly one of two key sets, tagged ``a_only`` or ``b_only``."""
    ka = a.select(key).distinct()
    kb = b.select(key).distinct()
    return (ka.subtract(kb).withColumn("side", F.lit("a_only"))
            .unionByName(kb.subtract(ka).withColumn("side", F.lit("b_only"))))
