"""Cleaning steps for raw tabular feeds: coercion that never raises, group-median imputation,
constant fills, IQR clipping and derived amounts. Each step is a DataFrame -> DataFrame
function so the chain reads as ``df.transform(a).transform(b)``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import clip, round_half_even
from tessera.functions.text import decimal_text_to_double
from tessera.operators.ordered import exact_quantiles
from tessera.operators.relational import broadcast_if_small
from tessera.session import fresh_dir
from tessera.sources.files import write_and_reopen


def coerce_decimal_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Decimal text to double; any other text becomes NULL (no ANSI cast errors)."""
    return df.withColumns({c: decimal_text_to_double(F.col(c)) for c in cols})


def impute_group_median(df: DataFrame, value: str, group_by: Sequence[str], *,
                        small: bool | None = None) -> DataFrame:
    """Replace NULL ``value`` with the exact interpolated median of its group's non-NULL values.

    The median table has one row per group. It is stored and, if its size allows, sent to the rows, so
    that they are not shuffled by a handful of groups. Rows whose group has no values stay NULL, and the
    row count never changes.
    """
    med = exact_quantiles(df, group_by, value, {"_median": 0.5}, count_name="_mn").drop("_mn")
    keys = [f"_mk{i}" for i in range(len(group_by))]
    med = med.select(*[F.col(g).alias(k) for g, k in zip(group_by, keys)], "_median")
    med = broadcast_if_small(write_and_reopen(med, fresh_dir(df.sparkSession, "group_medians")))
    cond = [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(group_by, keys)]
    out = df.join(med, on=cond, how="left")
    return out.withColumn(value, F.coalesce(F.col(value), F.col("_median"))).drop(*keys, "_median")


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def iqr_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5, *,
               small: bool | None = None) -> DataFrame:
    """One-row frame with ``{c}_lo`` and ``{c}_hi`` = Q1 - k*IQR and Q3 + k*IQR per column,
    quartiles exact and interpolated, all columns in one pass (unpivoted to (column, value)).
    ``small`` refers to the unpivoted rows (``len(cols)`` per input row), see
    :func:`exact_quantiles`."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("_c"), F.col(c).cast("double").alias("_v")) for c in cols])))
    q = exact_quantiles(long, ["_c"], "_v", {"q1": 0.25, "q3": 0.75}, small=small)
    iqr = F.col("q3") - F.col("q1")
    aggs = []
    for c in cols:
        aggs += [F.max(F.when(F.col("_c") == c, F.col("q1") - k * iqr)).alias(f"{c}_lo"),
                 F.max(F.when(F.col("_c") == c, F.col("q3") + k * iqr)).alias(f"{c}_hi")]
    return q.agg(*aggs)


def winsorize_iqr(df: DataFrame, cols: Sequence[str], k: float = 1.5, *,
                  small: bool | None = None) -> DataFrame:
    """Clip each column to its IQR fences; NULLs stay NULL and no row is dropped."""
    fences = iqr_fences(df, cols, k, small=small)
    out = df.crossJoin(F.broadcast(fences))  # one-row frame
    out = out.withColumns({c: clip(F.col(c), F.col(f"{c}_lo"), F.col(f"{c}_hi")) for c in cols})
    return out.drop(*[f"{c}_{s}" for c in cols for s in ("lo", "hi")])


def floor_at(df: DataFrame, col: str, floor: float = 0.0) -> DataFrame:
    c = F.col(col)
    return df.withColumn(col, F.when(c < floor, F.lit(floor)).otherwise(c))


def net_amount(df: DataFrame, quantity: str, price: str, discount: str,
               out: str = "amount") -> DataFrame:
    """``quantity * price * (1 - discount)`` rounded to a whole number, halves to even."""
    raw = F.col(quantity) * F.col(price) * (F.lit(1.0) - F.col(discount))
    return df.withColumn(out, round_half_even(raw, 0))
