"""Removal of boilerplate lines, judged by how many distinct sites carry them.

Each line hash gets a HyperLogLog sketch of the sites it occurs on; sketches merge map-side, so a
line found on a third of all documents costs one small row per task. Sketches decide the clear
cases. Lines whose estimate lies near the threshold are counted exactly.

A long line is a passage that nobody writes twice by chance, so it counts as boilerplate as soon as a
second site has it.

The first occurrence of a boilerplate line (lowest document id, then position) stays, so a passage
is never lost from the corpus and the oldest of several copied documents remains whole.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import SPACE, count_words, has_word
from tessera.session import fresh_dir
from tessera.sources.files import write_and_reopen

#: Lines of at least so many words are passages.
PASSAGE_WORDS = 50


def line_table(docs: DataFrame, *, id_column: str, site: str, text: str) -> DataFrame:
    """One row per line with a word: document ``id``, position ``pos``, hash ``line``, ``site``, ``passage``.

    ``passage`` is true for lines of at least ``PASSAGE_WORDS`` words. Lines are compared without the white space around them. A NULL site counts as one site.
    """
    lines = docs.select(F.col(id_column).alias("id"), F.xxhash64(F.col(site)).alias("site"),
                        F.posexplode(F.split(text, "\n")).alias("pos", "value"))
    return lines.where(has_word(F.col("value"))).select(
        "id", "pos", F.xxhash64(F.btrim("value", F.lit(SPACE))).alias("line"), "site",
        (count_words(F.col("value")) >= PASSAGE_WORDS).alias("passage"))


def widespread_lines(lines: DataFrame, min_sites: int, min_passage_sites: int = 2, log2_registers: int = 10) -> DataFrame:
    """Hashes of the lines on at least ``min_sites`` distinct sites, and where each came first.

    ``lines`` is a stored :func:`line_table`; its passages need only ``min_passage_sites``. Returns ``line``,
    ``n_sites`` (estimated, exact near the threshold) and ``first`` (the struct ``id``, ``pos`` of the
    first occurrence).
    """
    least = F.when(F.col("passage"), min_passage_sites).otherwise(min_sites)
    margin = F.greatest(F.lit(1), F.ceil(4 * 1.04 / math.sqrt(2 ** log2_registers) * least))
    spread = lines.groupBy("line", "passage").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", log2_registers)).alias("n_sites"),
        F.min(F.struct("id", "pos")).alias("first"), F.count(F.lit(1)).alias("n"))
    spread = write_and_reopen(
        spread.where((F.col("n") >= least) & (F.col("n_sites") >= least - margin))
        .select("line", "n_sites", "first", least.alias("least"), (F.col("n_sites") < least + margin).alias("near")),
        fresh_dir(lines.sparkSession, "line_spread"))
    exact = (lines.join(spread.where("near").select("line", "least"), "line").select("line", "least", "site").distinct()
             .groupBy("line", "least").agg(F.count(F.lit(1)).alias("exact")).where("exact >= least").select("line", "exact"))
    return spread.where("NOT near").select("line", "n_sites", "first").unionByName(
        spread.join(exact, "line").select("line", F.col("exact").alias("n_sites"), "first"))


def remove_boilerplate_lines(docs: DataFrame, *, id_column: str = "doc_id", site: str = "source",
                             text: str = "text", min_sites: int = 5, min_passage_sites: int = 2,
                             copied_share: float = 1.0) -> DataFrame:
    """``docs`` with repeated occurrences of lines on ``min_sites``, or passages on ``min_passage_sites``, cut from ``text``.

    Adds ``n_lines_removed`` (long). All rows and other columns stay; a text that loses every line
    becomes empty, a NULL text stays NULL, and untouched texts keep every character. Rows that
    repeat an id are treated alike, so ids should be unique. Texts that would lose more than
    ``copied_share`` of their characters are copies rather than carriers of boilerplate and stay
    whole, for a search for near duplicates to decide on.
    """
    spark = docs.sparkSession
    lines = write_and_reopen(line_table(docs, id_column=id_column, site=site, text=text), fresh_dir(spark, "lines"))
    wide = widespread_lines(lines, min_sites, min_passage_sites).select("line", "first")
    removed = (lines.join(wide, "line").where(F.struct("id", "pos") != F.col("first"))
               .groupBy(F.col("id").alias("_removed_id")).agg(F.collect_set("pos").alias("_removed")))
    parts = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("_removed"))
    shorter = F.transform(F.array(F.struct(parts.alias("parts"), kept.alias("kept"))), lambda x: F.array_join(
        F.transform(x["kept"], lambda i: F.get(x["parts"], i)), "\n"))[0]
    joined = docs.join(removed, docs[id_column] == removed["_removed_id"], "left")
    if copied_share < 1:
        whole = F.char_length(shorter) < (1 - copied_share) * F.char_length(text)
        joined = joined.withColumn("_removed", F.when(~whole, F.col("_removed")))
    return joined.select(*[F.when(F.col("_removed").isNull(), F.col(c)).otherwise(shorter).alias(c)
                           if c == text else F.col(c) for c in docs.columns],
                         F.coalesce(F.size("_removed"), F.lit(0)).cast("long").alias("n_lines_removed"))
