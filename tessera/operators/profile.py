"""Profiles of tables and columns: missing counts, descriptive statistics, box-plot numbers and
approximate quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordered import exact_quantiles


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name, data_type, null_count, row_count`` from one scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col(f"_n{i}").alias("null_count"))
               for i, c in enumerate(df.columns)]
    return one.select(F.inline(F.array(*entries)), F.col("_rows").alias("row_count"))


def describe_by(df: DataFrame, group_by: Sequence[str], value: str,
                probs: Mapping[str, float] | None = None) -> DataFrame:
    """Per group: count of non-NULL values, mean, sample std (NULL below 2 values), min, exact
    interpolated quantiles and max. Groups whose values are all NULL keep a row of NULLs."""
    probs = probs or {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    v = F.col(value)
    base = df.groupBy(*group_by).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).cast("double").alias("min"),
        F.max(v).cast("double").alias("max"))
    q = exact_quantiles(df, group_by, value, probs, count_name="_qn").drop("_qn")
    gk = [f"_g{i}" for i in range(len(group_by))]
    q = q.select(*[F.col(g).alias(a) for g, a in zip(group_by, gk)], *probs)
    out = base.join(q, on=[F.col(g).eqNullSafe(F.col(a)) for g, a in zip(group_by, gk)] or None,
                    how="left")
    return out.select(*group_by, "count", "mean", "std", "min", *probs, "max")


def box_stats(df: DataFrame, group_by: Sequence[str], value: str, k: float = 1.5) -> DataFrame:
    """Numbers behind a box plot per group: n, quartiles, whisker ends (furthest values inside
    the ``k * IQR`` fences) and the count of values outside the fences.

    The fences join back onto per-(group, value) counts rather than onto raw rows.
    """
    q = exact_quantiles(df, group_by, value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*group_by, F.col(value).cast("double").alias("_bv"))
               .agg(F.count(F.lit(1)).alias("_bw")))
    iqr = F.col("q3") - F.col("q1")
    gk = [f"_g{i}" for i in range(len(group_by))]
    fences = q.select(*[F.col(g).alias(a) for g, a in zip(group_by, gk)], "n", "q1", "median",
                      "q3", (F.col("q1") - k * iqr).alias("_lo"),
                      (F.col("q3") + k * iqr).alias("_hi"))
    j = counted.join(fences, on=[F.col(g).eqNullSafe(F.col(a)) for g, a in zip(group_by, gk)]
                     or None, how="inner")
    inside = (F.col("_bv") >= F.col("_lo")) & (F.col("_bv") <= F.col("_hi"))
    return j.groupBy(*group_by).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(inside, F.col("_bv"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("_bv"))).alias("upper_whisker"),
        F.coalesce(F.sum(F.when(~inside, F.col("_bw"))), F.lit(0)).cast("long").alias("outliers"))


def approx_quantiles(df: DataFrame, group_by: Sequence[str], value: str,
                     probs: Mapping[str, float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group from mergeable sketches (bounded memory per group, so a
    hot group costs no more than a small one). Relative rank error is about ``1 / accuracy``;
    every returned value is one of the group's values. ``n`` is exact."""
    v = F.col(value).cast("double")
    qs = F.percentile_approx(v, list(probs.values()), accuracy)
    agg = (df.where(F.col(value).isNotNull())
           .groupBy(*group_by).agg(F.count(F.lit(1)).alias("n"), qs.alias("_qs")))
    return agg.select(*group_by, "n",
                      *[F.col("_qs")[i].alias(name) for i, name in enumerate(probs)])
