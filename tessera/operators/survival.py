"""Survival curves and the odds of an event, from records that may still be running."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ml import category_positions, fit_impute_scale

#: Half the width of a 95% interval, in standard errors.
_NORMAL_95 = 1.959964


def survival_curves(records: DataFrame, group: str, duration: str, ended: str) -> DataFrame:
    """Kaplan-Meier estimate per ``group``: a row for each ``duration`` at which a record ended.

    Records with ``ended`` other than 1 are known only to have lasted that long. Returns ``at_risk`` (records
    that lasted at least as long), ``ended`` (those that ended then) and ``survival``. Records are counted per
    group and duration first, so what is ordered has one row for each of these.
    """
    counts = records.where(F.col(duration).isNotNull()).groupBy(group, duration).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col(ended) == 1).alias("_ended"))
    order = Window.partitionBy(group)
    at_risk = F.sum("_n").over(order.orderBy(F.desc(duration)))
    stay = 1 - F.col("_ended") / F.col("at_risk")
    return (counts.withColumn("at_risk", at_risk).where("_ended > 0")
            .withColumn("survival", F.product(stay).over(order.orderBy(duration).rowsBetween(Window.unboundedPreceding, 0)))
            .select(group, duration, "at_risk", F.col("_ended").alias(ended), "survival"))


def driver_odds(records: DataFrame, numeric: Sequence[str], categorical: Sequence[str], label: str, *, small: bool | None = None) -> DataFrame:
    """Odds ratio of ``label`` = 1 for every term of a logistic regression without penalty, with its 95% interval.

    ``numeric`` columns are filled with their median and standardised. Each value of a ``categorical`` column is a term,
    except the smallest, against which the others are measured; a NULL sets none. Returns ``feature``, ``value`` (NULL for
    numeric columns), ``odds_ratio``, ``ci_low`` and ``ci_high``. The three figures are NULL if the records don't determine
    the model: only one kind of label, or terms that follow from each other.
    """
    spark = records.sparkSession
    schema = "feature string, value string, odds_ratio double, ci_low double, ci_high double"
    stats = fit_impute_scale(records, numeric, small=small)
    values = category_positions(records, categorical, small=small).where("position > 0").orderBy("feature", "position").collect()
    terms = [(name, None) for name in numeric] + [(r["feature"], r["value"]) for r in values]
    labels = {r[0] for r in records.select((F.col(label) == 1).cast("int")).distinct().collect()} - {None}
    if len(labels) < 2:
        return spark.createDataFrame([(*term, None, None, None) for term in terms], schema)

    def column(name: str, value: str | None):
        if value is not None:
            return F.coalesce((F.col(name).cast("string") == value).cast("double"), F.lit(0.0))
        median, mean, deviation = stats[name]
        if median is None:
            return F.lit(0.0)
        return (F.coalesce(F.col(name).cast("double"), F.lit(median)) - mean) / deviation

    rows = records.select((F.col(label) == 1).cast("double").alias("label"), array_to_vector(F.array(*[column(*t) for t in terms])).alias("features"))
    model = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="label", maxIter=100, tol=1e-10).fit(rows.where("label IS NOT NULL"))
    try:
        errors = model.summary.coefficientStandardErrors
    except PySparkException:  # the information matrix has no inverse
        return spark.createDataFrame([(*term, None, None, None) for term in terms], schema)
    fitted = spark.createDataFrame([(*term, float(b), float(e)) for term, b, e in zip(terms, model.coefficients, errors)],
                                   "feature string, value string, b double, e double")
    return fitted.select("feature", "value", F.exp("b").alias("odds_ratio"), F.exp(F.col("b") - _NORMAL_95 * F.col("e")).alias("ci_low"),
                         F.exp(F.col("b") + _NORMAL_95 * F.col("e")).alias("ci_high"))
