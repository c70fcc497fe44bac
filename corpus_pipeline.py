"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is stored before the
next stage reads it. All but the last return the columns of ``documents``, whatever their names, and an
empty table where they get one. A document without text is dropped by the first stage. Lists of ids are
broadcast only behind a check of their size, which spares a shuffle of all texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.line_spread import remove_boilerplate_lines
from tessera.llm.mixing import mix_sources
from tessera.llm.near_duplicates import near_duplicate_groups
from tessera.llm.packing import pack_documents
from tessera.llm.quality_rules import good_documents
from tessera.llm.text import has_word
from tessera.operators.relational import broadcast_if_small
from tessera.session import fresh_dir
from tessera.sources.files import write_and_reopen
from tessera.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject, those without text among them."""
    return good_documents(docs, read_table(spark, data_dir, "labels"))


def cut_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut repeated lines that many sources carry; drop documents that had nothing else.

    A document that shares more than half of its text stays whole: the next stage decides whether it is a copy.
    """
    # a column of that name would clash with the count of removed lines
    renamed = docs.withColumnRenamed("n_lines_removed", "_n_lines_removed")
    cleaned = remove_boilerplate_lines(renamed, copied_share=0.5)
    left = cleaned.where((F.col("n_lines_removed") == 0) | has_word(F.col("text")))
    lengths = {"n_chars": F.when(F.col("n_lines_removed") == 0, F.col("n_chars"))
               .otherwise(F.char_length("text")).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return left.withColumns(lengths).select(*renamed.columns).withColumnRenamed("_n_lines_removed", "n_lines_removed")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that are near duplicates of each other, keep the one with the lowest id; of repeated rows, one."""
    groups = write_and_reopen(near_duplicate_groups(docs), fresh_dir(spark, "corpus/groups"))
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(*docs.columns)
    repeated = write_and_reopen(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), fresh_dir(spark, "corpus/repeated"))
    if repeated.isEmpty():
        return kept
    ids = broadcast_if_small(repeated)
    once = kept.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(ids, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take every document as often as the source targets ask, zero to three times."""
    mix = mix_sources(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").cast("int").alias("_copies"))
    mix = broadcast_if_small(write_and_reopen(mix, fresh_dir(spark, "corpus/copies")))
    return docs.join(mix, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_boilerplate),
    ("near-duplicate join", keep_one_of_each_group),
    ("source mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reopen(stage(spark, docs, data_dir), fresh_dir(spark, f"corpus/{name.replace(' ', '_')}"))
    return docs
