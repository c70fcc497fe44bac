"""Groups of records that belong together because they share keys, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import fresh_dir
from tessera.sources.files import write_and_reopen


def linked_groups(links: DataFrame, member: str, key: str) -> DataFrame:
    """``member`` and its ``group`` for every member that shares a key with another one.

    ``links`` has a row per member (a long) and key that it carries; repeated rows count once and rows with a NULL
    don't count. A group holds all members that are linked directly or through any number of others and is
    named by the smallest of them.

    Every member starts as its own root. In each step a root passes to the lowest root that any of its members
    meets at a key, and members then follow their root, so that long chains fold up quickly. Each
    key is an aggregate of its members, so a key that very many share costs one row per task.
    """
    folder = fresh_dir(links.sparkSession, "linked_groups")
    pairs = links.select(F.col(member).alias("member"), F.col(key).alias("key")).where("member IS NOT NULL AND key IS NOT NULL").distinct()
    pairs = write_and_reopen(pairs, f"{folder}/pairs")
    shared = pairs.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    pairs = write_and_reopen(pairs.join(shared, "key", "left_semi"), f"{folder}/shared")
    roots = write_and_reopen(pairs.select("member").distinct().withColumn("root", F.col("member")), f"{folder}/roots_0")
    step, before = 0, None
    while (now := roots.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]) != before:
        step, before = step + 1, now
        lowest = pairs.join(roots, "member").groupBy("key").agg(F.min("root").alias("met"))
        met = pairs.join(lowest, "key").groupBy("member").agg(F.min("met").alias("met"))
        met = write_and_reopen(roots.join(met, "member"), f"{folder}/met_{step}")
        passed = met.groupBy(F.col("root").alias("passing")).agg(F.min("met").alias("to"))
        lower = met.join(passed, F.col("member") == F.col("passing"), "left").select("member", F.least("met", "to").alias("root"))
        lower = write_and_reopen(lower, f"{folder}/lower_{step}")
        next_root = lower.select(F.col("member").alias("root"), F.col("root").alias("next"))
        roots = write_and_reopen(lower.join(next_root, "root").select("member", F.col("next").alias("root")), f"{folder}/roots_{step}")
    return roots.select(F.col("member").alias(member), F.col("root").alias("group"))
