"""Recommendations from what a member has already chosen and a table of related items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import broadcast_if_small


def recommend_related(chosen: DataFrame, related: DataFrame, member: str, item: str, *, top: int = 10, digits: int = 9) -> DataFrame:
    """The ``top`` items per ``member`` that are most related to its own and not among them.

    ``chosen`` has a row per member and item (repeated rows count once); ``related`` has ``item``, ``other`` and a
    ``similarity`` from 0 to 1. An item's ``score`` is the sum of its similarities to the member's items, rounded to
    ``digits``; ``because_of`` is the one it resembles most. Ties go to the smaller item. Returns ``member``,
    ``rank``, ``item``, ``score`` and ``because_of``.
    """
    own = chosen.select(F.col(member).alias("_member"), F.col(item).alias("_item")).where(
        "_member IS NOT NULL AND _item IS NOT NULL").distinct()
    to = broadcast_if_small(related.select(F.col(item).alias("_item"), F.col("other").alias("_other"), F.col("similarity").alias("_similarity")))
    # decimals add up to the same sum in any order
    offers = own.join(to, "_item").groupBy("_member", "_other").agg(
        F.round(F.sum(F.col("_similarity").cast("decimal(20,18)")), digits).cast("double").alias("score"),
        F.min(F.struct((-F.col("_similarity")).alias("s"), F.col("_item").alias("item")))["item"].alias("because_of"))
    unseen = offers.join(own.select("_member", F.col("_item").alias("_other")), ["_member", "_other"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("_member").orderBy(F.desc("score"), "_other"))
    return unseen.withColumn("rank", rank).where(F.col("rank") <= top).select(
        F.col("_member").alias(member), "rank", F.col("_other").alias(item), "score", "because_of")
