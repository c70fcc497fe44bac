"""Corpus operators applied to the stored tables, one function ``(spark, data_dir)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.centroids import cluster_vectors
from tessera.llm.fingerprints import fingerprint_edits
from tessera.llm.katz import score_documents
from tessera.llm.language_id import identify_language, train_language_model
from tessera.llm.line_spread import remove_boilerplate_lines
from tessera.llm.main_text import extract_main_text
from tessera.llm.manifest import prove_rows, row_digest
from tessera.llm.mixing import mix_sources
from tessera.llm.near_duplicates import near_duplicate_groups
from tessera.llm.packing import pack_documents
from tessera.llm.quality_rules import judge_quality
from tessera.llm.toxicity import learn_lexicon, score_toxicity
from tessera.llm.warc import archive_pages, read_archives
from tessera.sources.tables import read_table


def held_out(parts: int) -> Column:
    """True for about one in ``parts`` documents, which models must not learn from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == 0


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document under a backoff model of nine tenths of them."""
    return score_documents(read_table(spark, data_dir, "documents"), held_out(10))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"), keep=("url",))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~held_out(5)))
    return identify_language(docs, model, reject=False).select("doc_id", held_out(5).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a lexicon learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = learn_lexicon(docs, read_table(spark, data_dir, "labels").where(~held_out(5)))
    return score_toxicity(docs, lexicon).select("doc_id", held_out(5).alias("held_out"), "score", "predicted")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    return fingerprint_edits(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and the verdict of rules learned from the quality labels."""
    verdicts = judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the repeated lines that at least five sources carry."""
    cleaned = remove_boilerplate_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "n_lines_removed", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mix_sources(read_table(spark, data_dir, "documents")).drop("copies")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle manifest of all documents, and whether each still proves to be part of it.

    In half of the documents, the line breaks are taken away before the check, as a copying tool might do,
    so that those which had any fail.
    """
    docs = read_table(spark, data_dir, "documents")
    changed = F.when(held_out(2), F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    about = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    return prove_rows(docs, F.col("source"), "doc_id", row_digest([*about, F.col("text")]), row_digest([*about, changed]))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all pages as web archives, equal pages once, and list what reading the archives gives."""
    return read_archives(archive_pages(read_table(spark, data_dir, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every usable embedding vector."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
