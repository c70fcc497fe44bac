"""Churn study over ``churn_customers``: profile, class balance, group means, contingency,
Welch t-test, chi-square test, stratified split, exact training statistics, encodings, a
200-tree random forest on MLlib, its evaluation and a save/load round trip."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbers import round_half_even
from tessera.operators.ml import (category_positions, fit_impute_scale, forest_pipeline, score,
                                  stratified_split)
from tessera.operators.ordered import SMALL_ROWS, is_small
from tessera.operators.profile import describe_by, null_profile
from tessera.operators.relational import broadcast_if_small
from tessera.operators.stats import (chi2_independence, classification_report, full_grid_counts,
                                     roc_auc, welch_ttest)
from tessera.operators.survival import driver_odds, survival_curves
from tessera.session import fresh_dir
from tessera.sources.files import write_and_reopen
from tessera.sources.tables import read_table

NUMERIC = ["tenure_months", "monthly_charges", "total_charges", "num_services"]
CATEGORICAL = ["gender", "senior", "contract", "payment_method"]
LABEL = "churn"


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_customers")


def _customers_small(spark: SparkSession, data_dir: str) -> bool:
    """Whether the per-feature statistics and rankings fit one range, judged on the customer
    table itself. The split keeps every row exactly once and training and test rows are subsets,
    so this bound holds for every frame after the split, which the optimizer cannot size (it
    sizes the split's join as a product). Features are unpivoted, hence the division."""
    per_row = max(len(NUMERIC), len(CATEGORICAL))
    return is_small(_customers(spark, data_dir), SMALL_ROWS // per_row)


def churn_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile(_customers(spark, data_dir))


CHURN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS row_count "
    f"FROM churn_customers"
    for c, t in [("customer_id", "string"), ("gender", "string"), ("senior", "int"),
                 ("tenure_months", "int"), ("monthly_charges", "double"),
                 ("total_charges", "double"), ("contract", "string"),
                 ("payment_method", "string"), ("num_services", "int"), ("churn", "int")])


def churn_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _customers(spark, data_dir)
    g = c.groupBy(LABEL).agg(F.count(F.lit(1)).alias("customers"))
    total = c.agg(F.count(F.lit(1)).alias("_n"))
    return (g.crossJoin(F.broadcast(total))  # one-row aggregate
            .select(LABEL, "customers",
                    round_half_even(F.col("customers") / F.col("_n"), 3).alias("share")))


CHURN_CLASS_BALANCE_SQL = """
SELECT churn, count(*)::BIGINT AS customers,
       round_even(count(*) / (SELECT count(*) FROM churn_customers), 3) AS share
FROM churn_customers GROUP BY churn
"""


def churn_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _customers(spark, data_dir)
    return c.groupBy(LABEL).agg(
        round_half_even(F.avg("monthly_charges"), 2).alias("mean_monthly_charges"),
        round_half_even(F.avg("tenure_months"), 1).alias("mean_tenure_months"),
        F.count(F.lit(1)).alias("customers"))


CHURN_GROUP_MEANS_SQL = """
SELECT churn, round_even(avg(monthly_charges), 2) AS mean_monthly_charges,
       round_even(avg(tenure_months), 1) AS mean_tenure_months, count(*)::BIGINT AS customers
FROM churn_customers GROUP BY churn
"""


def churn_contract_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    return full_grid_counts(_customers(spark, data_dir), "contract", LABEL, "customers")


CHURN_CONTRACT_CONTINGENCY_SQL = """
SELECT k.contract, l.churn, count(c.churn)::BIGINT AS customers
FROM (SELECT DISTINCT contract FROM churn_customers) k
CROSS JOIN (SELECT DISTINCT churn FROM churn_customers WHERE churn IS NOT NULL) l
LEFT JOIN churn_customers c ON c.contract IS NOT DISTINCT FROM k.contract AND c.churn = l.churn
GROUP BY k.contract, l.churn
"""


def churn_charges_welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _customers(spark, data_dir)
    return welch_ttest(c, F.col(LABEL) == 1, F.col(LABEL) == 0, F.col("monthly_charges"))


def churn_contract_chi2(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = full_grid_counts(_customers(spark, data_dir), "contract", LABEL, "customers")
    return chi2_independence(grid, "contract", LABEL, "customers")


def churn_score_roc_auc(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    c = _customers(spark, data_dir)
    return roc_auc(c, F.col(LABEL), F.col("monthly_charges"), **kw)


CHURN_SCORE_ROC_AUC_SQL = """
WITH p AS (SELECT monthly_charges s FROM churn_customers WHERE churn = 1),
     n AS (SELECT monthly_charges s FROM churn_customers WHERE churn <> 1)
SELECT (SELECT count(*) FROM p)::BIGINT AS positives, (SELECT count(*) FROM n)::BIGINT AS negatives,
       (SELECT sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) FROM p, n)
         / ((SELECT count(*) FROM p) * (SELECT count(*) FROM n)) AS auc
"""


def split_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_split(_customers(spark, data_dir), LABEL, 0.2, 42)


def churn_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_customers(spark, data_dir).select("customer_id", LABEL, "split")


def churn_impute_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized numeric features with medians, means and deviations from training rows."""
    s = split_customers(spark, data_dir)
    stats = fit_impute_scale(s.where(F.col("split") == "train"), NUMERIC,
                             small=_customers_small(spark, data_dir))
    cols = []
    for f, (m, mu, sd) in stats.items():
        filled = F.coalesce(F.col(f).cast("double"), F.lit(m).cast("double"))
        cols.append(((filled - F.lit(mu)) / F.lit(sd)).alias(f"z_{f}"))
    return s.select("customer_id", "split", *cols)


def churn_one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form: per row and categorical feature, the value's position among training values
    (NULL for NULL or unseen values, which encode as all zeros)."""
    s = split_customers(spark, data_dir)
    cats = category_positions(s.where(F.col("split") == "train"), CATEGORICAL,
                              small=_customers_small(spark, data_dir))
    long = s.select("customer_id", "split", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"))
        for f in CATEGORICAL])))
    cats = cats.select(F.col("feature").alias("_f"), F.col("value").alias("_v"), "position")
    return (long.join(broadcast_if_small(cats),
                      (F.col("feature") == F.col("_f")) & (F.col("value") == F.col("_v")), "left")
            .select("customer_id", "split", "feature", "value", "position"))


def fitted_forest(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame]:
    """The fitted preprocessing + forest unit and the test rows. The split is stored once, as
    fitting reads it several times; every call fits anew, so changed data gives a new model."""
    s = write_and_reopen(split_customers(spark, data_dir), fresh_dir(spark, "churn_split"))
    train = s.where(F.col("split") == "train")
    stats = fit_impute_scale(train, NUMERIC, small=_customers_small(spark, data_dir))
    return forest_pipeline(stats, CATEGORICAL, LABEL).fit(train), s.where(F.col("split") == "test")


def churn_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    model, test = fitted_forest(spark, data_dir)
    return score(model, test, ["customer_id", LABEL])


def churn_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _evaluation(spark, data_dir, *fitted_forest(spark, data_dir))


def _evaluation(spark: SparkSession, data_dir: str, model: PipelineModel, test: DataFrame) -> DataFrame:
    scored = score(model, test, [LABEL])
    report = classification_report(scored, LABEL, "prediction")
    auc = roc_auc(scored, F.col(LABEL), F.col("proba"),
                  small=_customers_small(spark, data_dir)).select(
        F.lit("roc_auc").alias("metric"), F.lit("all").alias("label"), F.col("auc").alias("value"))
    return report.unionByName(auc)


def churn_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted unit, load it back and score the test rows with both, in one pass."""
    model, test = fitted_forest(spark, data_dir)
    path = fresh_dir(spark, "churn_model")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    before = score(model, test, test.columns, "proba_before").drop("prediction")
    after = score(loaded, before, ["customer_id", "proba_before"], "proba_after")
    return after.select("customer_id", "proba_before", "proba_after")


def churn_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole study as one long table ``(section, metric, label, value)``: missing values per column,
    a description of the numeric columns, class balance, group means, t-test, chi-square test and model
    evaluation; the model is saved as well."""
    nulls = churn_null_profile(spark, data_dir).select(
        F.lit("profile").alias("section"), F.lit("null_count").alias("metric"),
        F.col("column_name").alias("label"), F.col("null_count").cast("double").alias("value"))
    values = _customers(spark, data_dir).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("label"), F.col(c).cast("double").alias("_value")) for c in NUMERIC])))
    numbers = describe_by(values, ["label"], "_value").select(F.lit("profile").alias("section"), "label", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in ("count", "mean", "std", "min", "p25", "p50", "p75", "max")])))
    bal = churn_class_balance(spark, data_dir).select(
        F.lit("class_balance").alias("section"), F.lit("share").alias("metric"),
        F.col(LABEL).cast("string").alias("label"), F.col("share").alias("value"))
    means = churn_group_means(spark, data_dir)
    means = means.select(F.lit("group_means").alias("section"), F.inline(F.array(
        F.struct(F.lit("mean_monthly_charges").alias("metric"), F.col(LABEL).cast("string").alias("label"),
                 F.col("mean_monthly_charges").alias("value")),
        F.struct(F.lit("mean_tenure_months").alias("metric"), F.col(LABEL).cast("string").alias("label"),
                 F.col("mean_tenure_months").alias("value")))))
    tt = churn_charges_welch_ttest(spark, data_dir).select(F.lit("welch_ttest").alias("section"), F.inline(F.array(
        *[F.struct(F.lit(m).alias("metric"), F.lit("all").alias("label"), F.col(m).cast("double").alias("value"))
          for m in ("t", "df", "p_value")])))
    chi = churn_contract_chi2(spark, data_dir).select(F.lit("chi2").alias("section"), F.inline(F.array(
        *[F.struct(F.lit(m).alias("metric"), F.lit("all").alias("label"), F.col(m).cast("double").alias("value"))
          for m in ("chi2", "dof", "p_value")])))
    model, test = fitted_forest(spark, data_dir)
    model.write().save(fresh_dir(spark, "churn_study_model"))
    ev = _evaluation(spark, data_dir, model, test).select(F.lit("model").alias("section"), "metric", "label", "value")
    return nulls.unionByName(numbers).unionByName(bal).unionByName(means).unionByName(tt).unionByName(chi).unionByName(ev)


def churn_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of customers that stay beyond each month of tenure, per contract, allowing for those still there."""
    customers = _customers(spark, data_dir).dropDuplicates(["customer_id"])
    return survival_curves(customers, "contract", "tenure_months", LABEL).withColumnRenamed(LABEL, "churned")


CHURN_SURVIVAL_CURVES_SQL = """
WITH c AS (SELECT customer_id, any_value(contract) AS contract, any_value(tenure_months) AS tenure_months, any_value(churn) AS churn
           FROM churn_customers GROUP BY customer_id),
n AS (SELECT contract, tenure_months, count(*) AS n, count(*) FILTER (WHERE churn = 1) AS churned FROM c GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY contract ORDER BY tenure_months DESC) AS at_risk FROM n)
SELECT contract, tenure_months, at_risk::BIGINT AS at_risk, churned::BIGINT AS churned,
       product(1 - churned / at_risk) OVER (PARTITION BY contract ORDER BY tenure_months) AS survival
FROM r WHERE churned > 0
"""


def churn_driver_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each customer trait goes with churn when all others are held equal."""
    customers = write_and_reopen(_customers(spark, data_dir).dropDuplicates(["customer_id"]), fresh_dir(spark, "churn_odds"))
    return driver_odds(customers, NUMERIC, CATEGORICAL, LABEL, small=_customers_small(spark, data_dir))
