"""Model preparation and training on MLlib.

Splits are a deterministic function of each row's values and a seed. Imputation and scaling
statistics are exact (interpolated medians, population deviations), fitted on training rows
only and frozen into a ``SQLTransformer`` so preprocessing and model save and load together as
one ``PipelineModel``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordered import exact_quantiles, ordered_positions


def stratified_split(df: DataFrame, label: str, test_share: float = 0.2, seed: int = 42,
                     name: str = "split", **kw) -> DataFrame:
    """Add ``split`` ('train' or 'test'), stratified by ``label``.

    Rows are ordered within their class by a seeded hash of all their values; identical rows
    share a hash and always land together. A hash group goes to test when its midpoint in that
    order lies within the class's test quota, so with groups of at most two identical rows the
    test count is within 1 of ``test_share * n``. Positions come from range-partitioned prefix
    sums, so a class holding most rows is not one task.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    x = df.withColumn("_h", h)
    groups = x.groupBy(label, "_h").agg(F.count(F.lit(1)).alias("_w"))
    pos = ordered_positions(groups, [label], [F.col("_h")], {"w": F.col("_w")}, prefix="_s_", **kw)
    start = F.col("_s_run_w") - F.col("_w")
    quota = F.col("_s_total_w") * F.lit(float(test_share))
    tagged = pos.select(F.col(label).alias("_lab"), F.col("_h").alias("_hh"),
                        F.when(start + F.col("_w") / 2.0 < quota, "test").otherwise("train").alias(name))
    return (x.join(tagged, F.col(label).eqNullSafe(F.col("_lab")) & (F.col("_h") == F.col("_hh")),
                   "inner").drop("_h", "_lab", "_hh"))


def fit_impute_scale(train: DataFrame, features: Sequence[str], *,
                     small: bool | None = None) -> dict[str, tuple[float, float, float]]:
    """Exact training statistics per feature: (median, mean of filled values, population
    standard deviation of filled values, 1 when it is 0). Two small aggregation jobs.
    ``small`` refers to the unpivoted rows (one per row and feature), see
    :func:`~tessera.operators.ordered.exact_quantiles`."""
    long = train.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("_f"), F.col(f).cast("double").alias("_v")) for f in features])))
    med = {r["_f"]: r["m"] for r in exact_quantiles(long, ["_f"], "_v", {"m": 0.5},
                                                              small=small).collect()}
    mcase = F.lit(None).cast("double")
    for f in features:
        mcase = F.when(F.col("_f") == f, F.lit(med.get(f))).otherwise(mcase)
    filled = long.withColumn("_v", F.coalesce(F.col("_v"), mcase))
    moments = {r["_f"]: (r["mu"], r["sd"]) for r in filled.groupBy("_f").agg(
        F.avg("_v").alias("mu"), F.stddev_pop("_v").alias("sd")).collect()}
    out = {}
    for f in features:
        mu, sd = moments.get(f, (None, None))
        out[f] = (med.get(f), mu, 1.0 if not sd else sd)
    return out


def _num(v: float | None) -> str:
    return "CAST(NULL AS DOUBLE)" if v is None else f"CAST('{float(v)!r}' AS DOUBLE)"


def impute_scale_sql(stats: dict[str, tuple[float, float, float]], prefix: str = "z_") -> str:
    """A ``SQLTransformer`` statement that fills and standardizes with frozen statistics."""
    exprs = [f"(coalesce(CAST(`{f}` AS DOUBLE), {_num(m)}) - {_num(mu)}) / {_num(sd)} AS `{prefix}{f}`"
             for f, (m, mu, sd) in stats.items()]
    return "SELECT *, " + ", ".join(exprs) + " FROM __THIS__"


def category_positions(train: DataFrame, features: Sequence[str], *,
                       small: bool | None = None) -> DataFrame:
    """Distinct non-NULL training values per categorical feature (as text), numbered from 0 in
    ascending byte order: ``(feature, value, position)``. ``small`` is as for
    :func:`fit_impute_scale`."""
    long = train.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"))
        for f in features]))).where(F.col("value").isNotNull()).distinct()
    pos = ordered_positions(long, ["feature"], [F.col("value")], prefix="_c_", small=small)
    return pos.select("feature", "value", (F.col("_c_pos") - 1).cast("int").alias("position"))


def forest_pipeline(numeric_stats: dict[str, tuple[float, float, float]],
                    categorical: Sequence[str], label: str, *, num_trees: int = 200,
                    seed: int = 42, max_depth: int = 5) -> Pipeline:
    """Frozen impute/scale, one-hot encoding with unseen values as all zeros, assembler and a
    random forest. Categorical values are indexed as text in ascending order."""
    prep = SQLTransformer(statement=impute_scale_sql(numeric_stats).replace(
        " FROM __THIS__", ", " + ", ".join(f"CAST(`{c}` AS STRING) AS `{c}_txt`" for c in categorical)
        + " FROM __THIS__"))
    indexers = [StringIndexer(inputCol=f"{c}_txt", outputCol=f"{c}_idx", handleInvalid="keep",
                              stringOrderType="alphabetAsc") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical],
                            outputCols=[f"{c}_vec" for c in categorical], dropLast=True)
    assembler = VectorAssembler(inputCols=[f"z_{f}" for f in numeric_stats]
                                + [f"{c}_vec" for c in categorical], outputCol="features")
    forest = RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=num_trees,
                                    seed=seed, maxDepth=max_depth)
    return Pipeline(stages=[prep, *indexers, encoder, assembler, forest])


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str], proba: str = "proba") -> DataFrame:
    """Positive-class probability and the 0.5-threshold prediction."""
    out = model.transform(df)
    p = vector_to_array(F.col("probability"))[1]
    return out.select(*keep, p.alias(proba),
                      F.when(p >= 0.5, 1).otherwise(0).cast("int").alias("prediction"))
