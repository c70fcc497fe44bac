"""Integrity audits that replace database-enforced constraints with set-based checks, plus
cascading deletes and identity numbering for tables stored as Parquet."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordered import ordered_positions


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Key values held by more than one row (a UNIQUE / PRIMARY KEY check), with their count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def unique_violations(df: DataFrame, col: str) -> DataFrame:
    """One-row frame: rows whose non-NULL ``col`` value is shared with another row."""
    dup = (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > 1))
    return dup.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))


def missing_references(child: DataFrame, parent: DataFrame, child_key: str,
                       parent_key: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (a FOREIGN KEY check). NULL keys pass."""
    parent_keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
    return (child.where(F.col(child_key).isNotNull())
            .join(parent_keys, F.col(child_key) == F.col("_pk"), "left_anti"))


def check_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count rows failing each rule in one scan. A rule that evaluates to NULL passes, as in SQL
    CHECK constraints. Returns ``(rule, violations)``."""
    one = df.agg(*[F.count_if(~F.coalesce(r, F.lit(True))).alias(f"_r{i}")
                   for i, r in enumerate(rules.values())])
    entries = [F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").cast("long").alias("violations"))
               for i, name in enumerate(rules)]
    return one.select(F.inline(F.array(*entries)))


def cascade_delete(parent: DataFrame, child: DataFrame, parent_key: str, child_key: str,
                   doomed_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove parents whose key is in ``doomed_keys`` and, in cascade, their children.

    Returns ``(new_parent, new_child)``; children of other missing parents are kept. Publish the
    child first so no published child ever points at a removed parent.
    """
    doomed = doomed_keys.select(F.col(parent_key).alias("_dk")).distinct()
    new_parent = parent.join(doomed, F.col(parent_key) == F.col("_dk"), "left_anti")
    new_child = child.join(doomed, F.col(child_key) == F.col("_dk"), "left_anti")
    return new_parent, new_child


def with_identity(df: DataFrame, name: str, order_by: Sequence[Column], start: int = 1,
                  **kw) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ``order_by`` order without a single-task sort."""
    out = ordered_positions(df, [], order_by, prefix="_id_", **kw)
    return (out.withColumn(name, (F.col("_id_pos") + (start - 1)).cast("long"))
            .drop("_id_pos", "_id_count"))
