"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its hashed byte n-grams, and a linear softmax layer reads
the language from it. Both are trained together by stochastic gradient descent. As averaging and the
layer are linear, a trained model folds into one table with a score per n-gram bucket and
language, so predicting costs a lookup per position and covers whole texts of any length.

Rows held back from training set a temperature, which makes the top probability an honest confidence,
and the confidence below which a prediction can be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import fresh_dir
from tessera.sources.files import write_and_reopen

UNKNOWN = "und"
_LENGTHS = (1, 3, 4)
_BITS = 14
_BUCKETS = 1 << _BITS
_CHUNK_BYTES = 1 << 19

#: Letters in lower case; digits, signs and white space as one word boundary.
_BYTES = np.full(256, 32, np.uint32)
_BYTES[97:123] = _BYTES[65:91] = np.arange(97, 123)
_BYTES[128:] = np.arange(128, 256)


def _chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """Runs of texts: the first one's number, their byte offsets, and a bucket per position and length.

    Positions whose n-gram would cross the end of a text have the bucket ``_BUCKETS``.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _CHUNK_BYTES, "right")) - 1)
        at = offsets[first:last + 1] - offsets[first]
        letters = np.r_[_BYTES[data[offsets[first]:offsets[last]]], np.zeros(4, np.uint32)]
        found = []
        for n in _LENGTHS:
            code = np.full(int(at[-1]), n, np.uint32)
            for k in range(n):
                code = code * np.uint32(0x01000193) ^ letters[k:k + len(code)]
            bucket = (code * np.uint32(0x9E3779B1) >> np.uint32(32 - _BITS)).astype(np.int32)
            for k in range(1, n):
                bucket[at[1:][at[1:] - at[:-1] >= k] - k] = _BUCKETS
            found.append(bucket)
        yield first, at, found
        first = last


@dataclass(frozen=True)
class LanguageModel:
    """``table`` holds a score per n-gram bucket and language (the last row is zero)."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    min_confidence: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """A row of language probabilities for every text."""
        out = np.zeros((len(texts), len(self.languages)))
        for first, at, buckets in _chunks(texts):
            total, count = np.zeros((len(at) - 1, len(self.languages))), np.zeros(len(at) - 1)
            for bucket in buckets:
                for k in range(len(self.languages)):
                    total[:, k] += np.diff(np.r_[0.0, np.cumsum(self.table[k][bucket], dtype=np.float64)][at])
                count += np.diff(np.r_[0, np.cumsum(bucket < _BUCKETS)][at])
            out[first:first + len(total)] = total / np.maximum(count, 1)[:, None]
        return _softmax((out + self.bias) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _bags(sample: DataFrame) -> DataFrame:
    """``lang`` with the distinct buckets of each text and their shares."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, shares = [], []
            for text in batch.column(0):
                counts = np.zeros(_BUCKETS + 1)
                for _, _, found in _chunks(pa.array([text.as_py()], pa.string())):
                    for bucket in found:
                        counts += np.bincount(bucket, minlength=_BUCKETS + 1)
                counts[-1] = 0
                present = np.flatnonzero(counts)
                buckets.append(present.astype(np.int16 if _BITS < 16 else np.int32))
                shares.append((counts[present] / max(counts.sum(), 1)).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets, pa.list_(pa.int16())), pa.array(shares, pa.list_(pa.float32())), batch.column(1)],
                ["buckets", "shares", "lang"])

    return sample.select("text", "lang").mapInArrow(run, "buckets array<smallint>, shares array<float>, lang string")


def train_language_model(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text", language: str = "lang",
                         rows_per_language: int = 500, max_rows: int = 100_000, dimensions: int = 16,
                         epochs: int = 12, rate: float = 4.0, accepted: float = 0.99, seed: int = 5) -> LanguageModel | None:
    """Train on ``rows_per_language`` documents of every language, fewer if all would exceed ``max_rows``.

    Each language keeps at least one row. Rows are chosen by id hash. A fifth is held back for calibration; ``accepted`` is the share of
    right predictions there that ``min_confidence`` lets pass. None if no row has a language.
    """
    known = docs.where(F.col(language).isNotNull() & F.col(text).rlike("\\p{L}"))
    n_languages = known.select(language).distinct().count()
    rows_per_language = min(rows_per_language, max(1, max_rows // max(1, n_languages)))
    order = Window.partitionBy("lang").orderBy("hash", "_id")
    chosen = (known.select(F.col(id_column).alias("_id"), F.col(language).alias("lang"), F.xxhash64(F.lit(seed), id_column).alias("hash"))
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rows_per_language))
    sample = docs.select(F.col(id_column).alias("_id"), F.col(text).alias("text")).join(
        F.broadcast(chosen.select("_id", "lang")), "_id").where("text is not null")
    stored = write_and_reopen(_bags(sample), fresh_dir(docs.sparkSession, "language_sample"))
    rows = stored.toArrow()
    if not rows.num_rows:
        return None
    languages = tuple(sorted(set(rows["lang"].to_pylist())))
    truth = np.array([languages.index(x) for x in rows["lang"].to_pylist()])
    ends = np.cumsum([0, *(len(x) for x in rows["buckets"])])
    buckets = rows["buckets"].combine_chunks().flatten().to_numpy().astype(np.int64)
    shares = rows["shares"].combine_chunks().flatten().to_numpy()

    random = np.random.default_rng(seed)
    order = np.lexsort((shares[np.minimum(ends[:-1], len(shares) - 1)], ends[1:] - ends[:-1], truth))  # whatever order rows came in
    order = random.permutation(order)
    held, used = order[:len(order) // 5], order[len(order) // 5:]

    def dense(picked: np.ndarray) -> np.ndarray:
        x = np.zeros((len(picked), _BUCKETS), np.float32)
        for k, i in enumerate(picked):
            x[k, buckets[ends[i]:ends[i + 1]]] = shares[ends[i]:ends[i + 1]]
        return x

    embedding = random.normal(0, 0.3, (_BUCKETS, dimensions)).astype(np.float32)
    layer, bias = np.zeros((dimensions, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step, used = rate * (1 - epoch / epochs), random.permutation(used)
        for k in range(0, len(used), 32):
            x = dense(picked := used[k:k + 32])
            mean = x @ embedding
            error = _softmax(mean @ layer + bias)
            error[np.arange(len(picked)), truth[picked]] -= 1
            error = (error / len(picked)).astype(np.float32)
            to_embedding = x.T @ (error @ layer.T)
            layer -= step * (mean.T @ error)
            bias -= 0.1 * step * error.sum(axis=0)
            embedding -= 50 * step * to_embedding

    temperature, confidence = 1.0, 0.0
    if len(held):
        scores = np.concatenate([dense(held[k:k + 64]) @ (embedding @ layer) + bias for k in range(0, len(held), 64)])
        right = np.arange(len(held)), truth[held]
        temperature = min((2.0 ** (k / 2) for k in range(-4, 7)),
                          key=lambda t: -np.log(_softmax(scores / t)[right] + 1e-9).mean())
        chance = _softmax(scores / temperature)
        confidence = float(np.quantile(np.r_[chance.max(axis=1)[chance.argmax(axis=1) == truth[held]], 1.0], 1 - accepted))
    table = np.zeros((len(languages), _BUCKETS + 1), np.float32)
    table[:, :-1] = (embedding @ layer).T
    return LanguageModel(languages, table, bias, temperature, confidence)


def identify_language(docs: DataFrame, model: LanguageModel | None, *, id_column: str = "doc_id", text: str = "text",
                      reject: bool = True) -> DataFrame:
    """``id_column``, ``lang_pred`` and ``score`` (the prediction's probability) for every row.

    Texts without a letter, NULL included, are ``und`` with score 0, and so is everything without a
    model. With ``reject``, predictions below the model's confidence threshold are ``und`` too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = np.array(batch.column(2).fill_null(False).to_pylist(), bool)
            names, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            if model is not None and batch.num_rows:
                chance = model.probabilities(batch.column(1))
                scores = np.where(lettered, chance.max(axis=1), 0.0)
                sure = lettered & (scores >= (model.min_confidence if reject else 0.0))
                names = np.where(sure, np.array(model.languages, object)[chance.argmax(axis=1)], UNKNOWN)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names.tolist(), pa.string()), pa.array(scores)],
                                             [id_column, "lang_pred", "score"])

    kind = dict(docs.dtypes)[id_column]
    return docs.select(id_column, text, F.col(text).rlike("\\p{L}").alias("_lettered")).mapInArrow(
        run, f"`{id_column}` {kind}, lang_pred string, score double")
