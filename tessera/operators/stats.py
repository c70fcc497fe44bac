"""Hypothesis tests and ranking metrics from sufficient statistics.

Spark computes counts, means and variances in one distributed pass; the test statistic and its
p-value are then a one-row projection (tail probabilities from ``tessera.functions.tails``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.tails import chi2_upper_p, t_two_sided_p
from tessera.operators.ordered import ordered_positions


def welch_from_moments(n1: Column, n2: Column, m1: Column, m2: Column, v1: Column,
                       v2: Column) -> tuple[Column, Column, Column]:
    """Welch's t, its degrees of freedom and the two-sided p-value from group moments
    (sample variances). All are NULL where the groups have no variance or too few rows."""
    a = F.try_divide(v1, n1)
    b = F.try_divide(v2, n2)
    t = F.try_divide(m1 - m2, F.sqrt(a + b))
    df = F.try_divide((a + b) * (a + b), F.try_divide(a * a, n1 - 1) + F.try_divide(b * b, n2 - 1))
    return t, df, t_two_sided_p(t, df)


def welch_ttest(df: DataFrame, in_group1: Column, in_group2: Column, value: Column) -> DataFrame:
    """One-row Welch two-sample t-test of ``value`` between two row groups, in one pass.
    Columns: ``n1, n2, mean1, mean2, t, df, p_value``."""
    g1 = F.when(in_group1, value)
    g2 = F.when(in_group2, value)
    m = df.agg(F.count(g1).alias("n1"), F.count(g2).alias("n2"),
               F.avg(g1).alias("mean1"), F.avg(g2).alias("mean2"),
               F.var_samp(g1).alias("_v1"), F.var_samp(g2).alias("_v2"))
    t, dof, p = welch_from_moments(F.col("n1"), F.col("n2"), F.col("mean1"), F.col("mean2"),
                                   F.col("_v1"), F.col("_v2"))
    return m.select("n1", "n2", "mean1", "mean2", t.alias("t"), dof.alias("df"), p.alias("p_value"))


def sorted_value_list(df: DataFrame, col: str) -> list:
    """Distinct values of ``col`` in ascending order (NULL first, NaN last, as Spark orders),
    for a pivot or a literal spine. Only for columns with a small, bounded set of values: Spark
    reduces the distinct set and the few values are sorted after collection, which spares the
    sampling job of a distributed sort."""
    def key(v):
        nan = isinstance(v, float) and math.isnan(v)
        return (v is not None, nan, 0 if v is None or nan else v)

    return sorted((r[0] for r in df.select(col).distinct().collect()), key=key)


def full_grid(cells: DataFrame, row: str, col: str, value: str, empty: Column) -> DataFrame:
    """Every pair of a row and a column value of the aggregated ``cells``, ``empty`` where none was.

    The grid is the result asked for, so the join of the distinct values makes no more rows than that.
    NULL is a row value like any other; cells with a NULL column value are left out.
    """
    cells = cells.select(F.col(row).alias("_r"), F.col(col).alias("_c"), F.col(value).alias("_v"))
    known = cells.where(F.col("_c").isNotNull()).select(F.col("_r").alias("_r2"), F.col("_c").alias("_c2"), "_v")
    grid = cells.select("_r").distinct().crossJoin(known.select(F.col("_c2").alias("_c")).distinct())
    return grid.join(known, F.col("_r").eqNullSafe(F.col("_r2")) & (F.col("_c") == F.col("_c2")), "left").select(
        F.col("_r").alias(row), F.col("_c").alias(col), F.coalesce("_v", empty).alias(value))


def full_grid_counts(df: DataFrame, row: str, col: str, name: str = "count") -> DataFrame:
    """Counts for every (row value, column value) pair of values that occur, 0 for empty cells."""
    cells = df.groupBy(F.col(row).alias("_row"), F.col(col).alias("_col")).agg(F.count(F.lit(1)).alias("_n"))
    return full_grid(cells, "_row", "_col", "_n", F.lit(0).cast("long")).toDF(row, col, name)


def chi2_independence(grid: DataFrame, row: str, col: str, count: str) -> DataFrame:
    """Chi-square test of independence over a full contingency grid (empty cells included).
    Yates' continuity correction applies when there is one degree of freedom. One row:
    ``chi2, dof, p_value``."""
    w_r = Window.partitionBy(row)
    w_c = Window.partitionBy(col)
    # the grid has (rows x columns) cells: small, so plain windows are fine here
    g = grid.select(row, col, F.col(count).cast("double").alias("_o"),
                    F.sum(count).over(w_r).alias("_rt"), F.sum(count).over(w_c).alias("_ct"))
    shape = grid.agg(F.countDistinct(row).alias("_nr"), F.countDistinct(col).alias("_nc"),
                     F.sum(count).alias("_n"))
    j = g.crossJoin(F.broadcast(shape))  # one-row aggregate
    dof = (F.col("_nr") - 1) * (F.col("_nc") - 1)
    e = F.col("_rt") * F.col("_ct") / F.col("_n")
    diff = F.abs(F.col("_o") - e)
    diff = F.when(dof == 1, F.greatest(diff - 0.5, F.lit(0.0))).otherwise(diff)
    out = j.groupBy("_nr", "_nc").agg(F.sum(diff * diff / e).alias("chi2"))
    dof2 = ((F.col("_nr") - 1) * (F.col("_nc") - 1)).cast("int")
    return out.select("chi2", dof2.alias("dof"), chi2_upper_p(F.col("chi2"), dof2).alias("p_value"))


def chi2_goodness_of_fit(observed: DataFrame, count: str, alpha: float = 0.05) -> DataFrame:
    """Chi-square goodness of fit of ``count`` against a uniform spread over the rows given
    (include zero-count categories). One row: ``chi2, dof, p_value, significant``; the statistic
    is NULL if all counts are 0."""
    s = observed.agg(F.sum(count).alias("_n"), F.count(F.lit(1)).alias("_k"))
    j = observed.crossJoin(F.broadcast(s))  # one-row aggregate
    e = F.col("_n") / F.col("_k")
    agg = j.groupBy("_k").agg(F.sum(F.try_divide((F.col(count) - e) * (F.col(count) - e), e)).alias("chi2"))
    dof = (F.col("_k") - 1).cast("int")
    p = chi2_upper_p(F.col("chi2"), dof)
    return agg.select("chi2", dof.alias("dof"), p.alias("p_value"), (p < alpha).alias("significant"))


def roc_auc(df: DataFrame, label: Column, score: Column, **kw) -> DataFrame:
    """Exact ROC AUC with ties counted half: P(score+ > score-) + 0.5 P(score+ = score-).

    Rows are first counted per distinct score (map-side combined); the negatives below each
    score come from a range-partitioned prefix sum, so no single task sees every score.
    One row: ``positives, negatives, auc`` (auc NULL when a class is empty).
    """
    per = (df.select(score.cast("double").alias("_s"), label.alias("_y"))
           .where(F.col("_s").isNotNull() & F.col("_y").isNotNull())
           .groupBy("_s").agg(F.count_if(F.col("_y") == 1).alias("_p"),
                              F.count_if(F.col("_y") != 1).alias("_n")))
    pos = ordered_positions(per, [], [F.col("_s")], {"neg": F.col("_n")}, prefix="_a_", **kw)
    below = F.col("_a_run_neg") - F.col("_n")
    contrib = F.col("_p").cast("double") * (below + 0.5 * F.col("_n"))
    agg = pos.agg(F.sum("_p").alias("positives"), F.sum("_n").alias("negatives"),
                  F.sum(contrib).alias("_num"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_num") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
                      F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
                      auc.alias("auc"))


def classification_report(df: DataFrame, label: str, prediction: str,
                          classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, and macro and weighted averages
    from one confusion-count aggregation. Zero denominators give 0. Long form
    ``(metric, label, value)``."""
    agg = [F.count(F.lit(1)).alias("_total"),
           F.count_if(F.col(label) == F.col(prediction)).alias("_correct")]
    for c in classes:
        agg += [F.count_if((F.col(label) == c) & (F.col(prediction) == c)).alias(f"_tp{c}"),
                F.count_if(F.col(prediction) == c).alias(f"_pp{c}"),
                F.count_if(F.col(label) == c).alias(f"_sup{c}")]
    one = df.agg(*agg)

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b > 0, a.cast("double") / b).otherwise(F.lit(0.0))

    cols, rows = {}, []
    for c in classes:
        p = ratio(F.col(f"_tp{c}"), F.col(f"_pp{c}"))
        r = ratio(F.col(f"_tp{c}"), F.col(f"_sup{c}"))
        cols[f"p{c}"], cols[f"r{c}"] = p, r
        cols[f"f{c}"] = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
        cols[f"s{c}"] = F.col(f"_sup{c}").cast("double")
    x = one.select("*", *[v.alias(k) for k, v in cols.items()])
    n = F.col("_total").cast("double")
    for c in classes:
        rows += [("precision", str(c), F.col(f"p{c}")), ("recall", str(c), F.col(f"r{c}")),
                 ("f1", str(c), F.col(f"f{c}")), ("support", str(c), F.col(f"s{c}"))]
    rows.append(("accuracy", "all", ratio(F.col("_correct"), F.col("_total"))))
    for m, k in (("precision", "p"), ("recall", "r"), ("f1", "f")):
        rows.append((m, "macro", sum((F.col(f"{k}{c}") for c in classes), F.lit(0.0)) / len(classes)))
        rows.append((m, "weighted", F.when(n > 0, sum((F.col(f"{k}{c}") * F.col(f"s{c}")
                                                        for c in classes), F.lit(0.0)) / n)
                     .otherwise(F.lit(0.0))))
    entries = [F.struct(F.lit(m).alias("metric"), F.lit(lab).alias("label"),
                        v.cast("double").alias("value")) for m, lab, v in rows]
    return x.select(F.inline(F.array(*entries)))
