"""All stages of the corpus pipeline on documents made up for the test: near copies, repeated rows, NULLs,
columns with clashing names, and no documents at all."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, copies string, n_lines_removed int, _kept int"


def prose(seed, words=300):
    pick = random.Random(seed)
    made = ["".join(pick.choice("bdfklmnprst") + pick.choice("aeiou") for _ in range(pick.randrange(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(made[i:i + 60]) for i in range(0, words, 60))


def changed(text, place):
    words = text.split(" ")
    return " ".join([*words[:place], "changed", *words[place + 1:]])


@pytest.fixture
def data_dir(spark, tmp_path):
    texts = [prose(i) for i in range(40)] + [changed(prose(0), 130), prose(1), prose(2), None, "", " \n \n", "# $ % & | < > # $"]
    rows = [(i, text, "en", None if i % 3 else f"s{i % 4}", len(text or ""), "x", 7, 1) for i, text in enumerate(texts)]
    rows += rows[5:7]  # stored twice
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 40), 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage(spark, data_dir, tmp_path):
    docs = whole = spark.read.parquet(f"{data_dir}/documents.parquet")
    after = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        after[name] = docs
        if name != "packing":
            assert docs.columns == whole.columns and docs.dtypes == whole.dtypes
    assert {r.doc_id for r in after["quality rules"].collect()} == set(range(43))
    # near copies are still whole when they are compared, so nothing is left of them
    kept = sorted((r.doc_id, r.text, r.n_lines_removed) for r in after["near-duplicate join"].collect())
    assert kept == [(i, prose(i), 7) for i in range(40)]
    taken = after["source mixing"].groupBy("doc_id").count().collect()
    assert taken and max(r["count"] for r in taken) <= 3
    assert after["packing"].select("doc_id").distinct().count() == len(taken)


def test_no_documents(spark, data_dir, tmp_path):
    empty = spark.read.parquet(f"{data_dir}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, data_dir).isEmpty(), name


def test_good_documents_are_those_judged_so(spark, data_dir):
    from tessera.llm.quality_rules import good_documents, judge_quality

    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    docs = docs.withColumn("text", F.when(F.col("doc_id") % 4 == 0, F.regexp_replace("text", "a", "#")).otherwise(F.col("text")))
    labels = labels.withColumn("quality", (F.col("doc_id") % 4 != 0).cast("int"))
    judged = {r.doc_id for r in judge_quality(docs, labels).where("kept").collect()}
    good = {r.doc_id for r in good_documents(docs, labels).collect()}
    assert good == judged and 0 < len(good) < 43
