"""Mixing sources to target shares by weighted sampling without replacement.

Targets: sources share the total size by weight, none above a multiple of its own size; what the
capped sources leave is shared by weight among the others. Sampling follows Efraimidis and
Spirakis: every document draws an exponential key divided by its quality weight, and documents are
taken in key order until the source's budget is used. A target above the source's size takes whole
epochs first and samples only the remainder.

A source is never sorted in one task. Its keys fall into buckets of a few thousand documents;
bucket totals give the offsets, and only the rows inside a bucket are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.text import count_words, let, words
from tessera.operators.ordered import ordered_positions
from tessera.session import fresh_dir
from tessera.sources.files import write_and_reopen

#: Weights of the first, second and third source in code-point order; they repeat.
WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` (double) to a table of sources with ``source_size`` and ``weight``.

    A source is at its cap when filling every source to that cap's level per unit of weight takes
    no more than the total. The others share what is left by weight.
    """
    cap = F.col("source_size") * F.lit(max_epochs)
    level = cap / F.col("weight")
    x = ordered_positions(sources, [], [level], {"cap": cap, "weight": F.col("weight"), "size": F.col("source_size")},
                          prefix="_t_")
    rest = F.col("_t_total_weight") - F.col("_t_run_weight")
    capped = F.col("_t_run_cap") + level * rest <= F.col("_t_total_size")
    x = x.withColumn("_capped", capped)
    used = x.agg(F.coalesce(F.sum(F.when(F.col("_capped"), cap)), F.lit(0)).alias("_used"),
                 F.sum(F.when(~F.col("_capped"), F.col("weight"))).alias("_open"))
    share = (F.col("_t_total_size") - F.col("_used")) * F.col("weight") / F.col("_open")
    return x.crossJoin(F.broadcast(used)).select(
        *sources.columns, F.when(F.col("_capped"), cap).otherwise(share).cast("double").alias("target"))


def text_quality(text: Column) -> Column:
    """A sampling weight from 0.5 to 1: half for any text, half for the share of distinct words."""
    share = let(words(text), lambda w: F.size(F.array_distinct(w)) / F.greatest(F.size(w), F.lit(1)))
    return F.lit(0.5) + F.lit(0.5) * share


def mix_sources(docs: DataFrame, *, id_column: str = "doc_id", source: str = "source", text: str = "text",
                quality: Column | None = None, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
                seed: int = 11, rows_per_bucket: int = 5000) -> DataFrame:
    """How often the mix takes each document.

    Returns ``id_column``, ``size`` (words), ``source_size`` (long), ``target`` (double, of the
    document's source), ``copies`` and ``taken`` (long, copies times size). Documents are taken
    whole. The last one taken from a source is the one that brings its total closest to the target. ``quality`` must be positive;
    NULL counts as 1. A NULL source is a source of its own, last in order. Keys depend on ids and
    ``seed`` only, so reruns agree. NULL and empty texts have size 0.
    """
    spark = docs.sparkSession
    weight = F.coalesce(text_quality(F.col(text)) if quality is None else quality, F.lit(1.0)).cast("double")
    rows = write_and_reopen(docs.select(
        F.col(id_column).alias("id"), F.col(source).isNull().alias("s0"), F.coalesce(source, F.lit("")).alias("s1"),
        count_words(F.col(text)).alias("size"), weight.alias("quality")), fresh_dir(spark, "mixing_sizes"))
    key = ["s0", "s1"]
    totals = rows.groupBy(*key).agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"),
                                    F.avg("quality").alias("mean_quality"))
    ranked = ordered_positions(totals, [], [F.col(k) for k in key], prefix="_r_")
    cycle = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.pmod(F.col("_r_pos") - 1, F.lit(len(weights))) + 1).cast("int"))
    targets = write_and_reopen(
        source_targets(ranked.withColumn("weight", cycle).select(*totals.columns, "weight"), max_epochs),
        fresh_dir(spark, "mixing_targets"))

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) + 0.5) / F.lit(float(2 ** 53))
    drawn = (rows.join(targets, key).withColumn("draw", -F.log(uniform) / F.col("quality"))
             .withColumn("bucket", F.floor((1 - F.exp(-F.col("draw") * F.col("mean_quality")))
                                           * F.ceil(F.col("n") / rows_per_bucket))))
    before = Window.partitionBy(*key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (drawn.groupBy(*key, "bucket").agg(F.sum("size").alias("bucket_size"))
               .select(*key, "bucket", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)).alias("offset")))
    within = (Window.partitionBy(*key, "bucket").orderBy("draw", "id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    end = F.col("offset") + F.sum("size").over(within)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    picked = write_and_reopen(
        drawn.join(offsets, [*key, "bucket"]).withColumn("epochs", epochs).withColumn("rest", rest)
        .withColumn("fits", (F.col("size") > 0) & (end <= F.col("rest"))), fresh_dir(spark, "mixing_picks"))

    # the one further document per source that brings the total closest to the target
    gaps = picked.groupBy(*key).agg(F.first("rest").alias("rest"), F.sum(F.when(F.col("fits"), F.col("size")).otherwise(0)).alias("sum"))
    gap = F.col("rest") - F.col("sum")
    last = (picked.where(~F.col("fits") & (F.col("size") > 0)).drop("rest").join(gaps, key)
            .where(F.col("size") < 2 * gap).groupBy(*key)
            .agg(F.min(F.struct(F.abs(gap - F.col("size")).alias("miss"), "draw", "id")).alias("last"))
            .select(*key, F.col("last.id").alias("last_id")))
    picked = picked.join(last, key, "left")
    extra = F.col("fits") | F.coalesce(F.col("id") == F.col("last_id"), F.lit(False))
    copies = (F.col("epochs") + F.when(extra, 1).otherwise(0)).cast("long")
    return picked.select(F.col("id").alias(id_column), "size", "source_size", "target", copies.alias("copies"),
                         (copies * F.col("size")).alias("taken"))
