"""Document probabilities under a Katz backoff model learned from part of the corpus.

A text is its lower-cased words and one end token. The probability of a token after a context seen
with it is its Good-Turing discounted relative frequency. Otherwise the model backs off to the token's own
discounted frequency, times the weight that makes the context's probabilities sum to exactly one.
All words of the training texts have counts of their own; words that never occur there form one
class, which gets the mass that discounting sets free. All pairs of adjacent words are counted.

Pairs are counted in blocks: each task packs its pairs per block into sorted arrays, so that the
shuffle carries a few bytes per token. All pairs that end in the same word share a block, which thereby knows how often the
word occurs. Only the most frequent words, whose counts travel with the tasks, have their pairs spread over
all blocks. Every block yields partial sums per document and per context; the discounts, known only
when all pairs are counted, are applied to those sums.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import mix, portions, word_hashes
from tessera.session import fresh_dir
from tessera.sources.files import write_and_reopen

#: So many words have their pairs spread over all blocks. The scores do not depend on it.
VOCABULARY = 1 << 16
#: Counts above this are not discounted.
LARGEST_DISCOUNTED = 5
_END = np.uint64(0x5851F42D4C957F2D)
#: Pairs are counted apart up to one more, which the discounts need.
_LARGEST_CLASS = LARGEST_DISCOUNTED + 1
_CLASSES = [f"r{r}" for r in range(1, _LARGEST_CLASS + 1)]


def good_turing(seen: Mapping[int, int], largest: int = LARGEST_DISCOUNTED) -> list[float]:
    """Katz's discount factors for the counts 1 to ``largest``, from how many types have each count.

    Where the counts of counts give no valid factors (small or odd samples), half a count is taken off.
    """
    n = [seen.get(r, 0) for r in range(largest + 2)]
    if all(n[1:]):
        common = (largest + 1) * n[largest + 1] / n[1]
        found = [((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if common != 1 else 0 for r in range(1, largest + 1)]
        if all(0 < d < 1 for d in found):
            return found
    return [1 - 0.5 / r for r in range(1, largest + 1)]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed tokens of all texts, ends included, and the number of each text's row."""
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts + 1) - 1
    tokens = np.full(len(words) + len(counts), _END, np.uint64)
    inner = np.ones(len(tokens), bool)
    inner[ends] = False
    tokens[inner] = words
    return tokens, np.repeat(np.arange(len(counts)), counts + 1)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (hash) and its count ``n`` in ``docs.text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 4096):
            found, n = np.unique(_tokens(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class _Vocabulary:
    """Frequent words: sorted hashes with their counts. Number ``len(words)`` is the start of a text."""

    def __init__(self, rows: list):
        self.words = np.array([r["word"] for r in rows], np.int64).view(np.uint64)
        order = np.argsort(self.words)
        self.words, self.counts = self.words[order], np.array([r["n"] for r in rows], float)[order]

    def codes(self, tokens: np.ndarray) -> np.ndarray:
        """The number of each frequent word; for others their hash with the highest bit set."""
        rare = tokens | _RARE
        if not len(self.words):
            return rare
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, at.astype(np.uint64), rare)


_RARE = np.uint64(1 << 63)
_TEXTS_AT_ONCE = 1024
_LONG = np.uint64((1 << 16) - 1)


def _packed(codes: np.ndarray) -> bytes:
    """Small codes in two bytes each; the others follow in eight."""
    long = codes >= _LONG
    return np.where(long, _LONG, codes).astype("<u2").tobytes() + codes[long].astype("<u8").tobytes()


def _unpacked(packed: pa.Buffer, size: int) -> np.ndarray:
    """The ``size`` codes that were packed."""
    short = np.frombuffer(packed, "<u2", size)
    codes = short.astype(np.uint64)
    codes[short == _LONG] = np.frombuffer(packed[2 * size:], "<u8")
    return codes


def _types(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct value, and the number of the distinct value at every place."""
    order = np.argsort(values)
    values = values[order]
    new = np.r_[True, values[1:] != values[:-1]][:len(values)]
    where = np.empty(len(values), np.int32)
    where[order] = np.cumsum(new, dtype=np.int32) - 1
    return order[new], where


def _joint(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A hash of each pair of codes."""
    return mix(mix(before + np.uint64(1)) + word)


def _pair_blocks(docs: DataFrame, vocabulary: _Vocabulary, blocks: int) -> DataFrame:
    """All pairs with their documents, packed per block and thousand documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, _TEXTS_AT_ONCE):
            tokens, row = _tokens(batch.column(1))
            word = vocabulary.codes(tokens)
            before = np.roll(word, 1)
            before[np.flatnonzero(np.r_[True, row[1:] != row[:-1]])] = len(vocabulary.words)
            pair = _joint(before, word)
            block = (np.where(word < _RARE, pair, mix(word)) % np.uint64(blocks)).astype(np.int32)
            order = np.lexsort((pair, block))
            pair, block, row = pair[order], block[order], row[order]
            events = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1], True]) if len(pair) else np.zeros(1, int)
            first = events[:-1]
            before, word, counts, block = before[order[first]], word[order[first]], np.diff(events), block[first]
            cuts = np.flatnonzero(np.r_[True, block[1:] != block[:-1], True]) if len(block) else np.zeros(1, int)
            ids, train = batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            out = []
            for a, b in zip(cuts, cuts[1:]):
                there, at = np.unique(row[events[a]:events[b]], return_inverse=True)
                out.append((int(block[a]), _packed(before[a:b]), _packed(word[a:b]),
                            counts[a:b].astype("<u4").tobytes(), at.astype("<u2").tobytes(),
                            ids[there].astype("<i8").tobytes(), train[there].astype(bool).tobytes()))
            columns = list(zip(*out)) or [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *[pa.array(c, pa.binary()) for c in columns[1:]]], names)

    names = ["block", "before", "word", "counts", "at", "ids", "train"]
    return docs.select("id", "text", "train").mapInArrow(run, "block int, " + ", ".join(f"{n} binary" for n in names[1:]))


def _counted_pairs(blocks: DataFrame, vocabulary: _Vocabulary, chances: np.ndarray, size: float) -> DataFrame:
    """Partial sums from every block, told apart by ``kind``.

    ``document``: per document, its seen pairs by count (``r1`` and up), the sum of log10 of larger
    counts (``more``), its tokens, those known from training, and over all tokens the sums of log10 of
    the count plus 0.1 (``base``) and plus 0.5 (``rest``). A text's contexts are its tokens with the start for
    the end, and both are as frequent, so ``rest`` also sums over the contexts. ``context``: per context, its
    pairs by count, the sum of larger counts, and the single-word probability of all words seen after
    it (``rest``). ``unseen``: per document and context (``at``), the number of unseen pairs (``r1``) and the sum of
    log10 of their words' own probabilities (``rest``).
    ``chances`` has the probability of an unknown word and of words with the counts that are discounted;
    that of other words is their count divided by ``size``.
    """
    def rows(kind: str, key: np.ndarray, at: np.ndarray | None = None, **sums: np.ndarray) -> pa.Table:
        nothing = np.zeros(len(key))
        return pa.table([pa.array([kind] * len(key), pa.string()), pa.array(key.view(np.int64)),
                         pa.array(nothing.astype(np.int64) if at is None else at.view(np.int64)),
                         *[pa.array(np.asarray(sums.get(c, nothing), float)) for c in names[3:]]], names)

    def run(table: pa.Table) -> pa.Table:
        def parts(column: str, dtype: type | str) -> list[np.ndarray]:
            """The arrays packed in a column, without copying them."""
            return [np.frombuffer(packed.as_buffer(), dtype) for packed in table[column]]

        counts, at, train = parts("counts", "<u4"), parts("at", "<u2"), parts("train", bool)
        before, word = (np.concatenate([_unpacked(p.as_buffer(), len(n)) for p, n in zip(table[c], counts)]) for c in ("before", "word"))
        first, where = _types(_joint(before, word))
        before, word = before[first], word[first]
        learned = [np.add.reduceat(t[a].astype(np.int64), np.r_[0, np.cumsum(c[:-1], dtype=np.int64)]) for t, a, c in zip(train, at, counts)]
        r = np.bincount(where, np.concatenate(learned), len(first)).astype(np.int64)
        larger, seen, rare = r > _LARGEST_CLASS, r > 0, word >= _RARE

        n = np.zeros(len(word))
        n[~rare] = vocabulary.counts[word[~rare].astype(np.int64)]
        _, same = np.unique(word[rare], return_inverse=True)
        n[rare] = np.bincount(same, r[rare])[same]
        own = np.where(n < len(chances), chances[np.minimum(n, len(chances) - 1).astype(np.int64)], n / size)

        contexts, same = np.unique(before[seen], return_inverse=True)
        out = [rows("context", contexts, **{c: np.bincount(same, r[seen] == k, len(contexts)) for k, c in enumerate(_CLASSES, 1)},
                    more=np.bincount(same, (r * larger)[seen], len(contexts)), rest=np.bincount(same, own[seen], len(contexts)))]
        log_r, log_own = np.where(larger, np.log10(np.maximum(r, 1)), 0.0), np.log10(own)
        log_base, log_total, by_class = np.log10(n + 0.1), np.log10(n + 0.5), np.where(larger, 0, r)
        start = 0
        for ids, count, doc in zip(parts("ids", "<i8"), counts, at):  # every document is in one part
            type_, doc = np.repeat(where[start:start + len(count)], count), doc.astype(np.int64)
            start += len(count)

            def total(values: np.ndarray) -> np.ndarray:
                return np.bincount(doc, values[type_], len(ids))

            classes = np.bincount(doc * (_LARGEST_CLASS + 1) + by_class[type_], minlength=len(ids) * (_LARGEST_CLASS + 1))
            out.append(rows("document", ids, **dict(zip(_CLASSES, classes.reshape(len(ids), -1)[:, 1:].T)), more=total(log_r),
                            rest=total(log_total), tokens=np.bincount(doc, minlength=len(ids)), known=total(n > 0), base=total(log_base)))
            unseen = ~seen[type_]
            if unseen.any():
                type_, doc = type_[unseen], doc[unseen]
                places, place = np.unique(before[type_], return_inverse=True)
                pair, same = np.unique(doc * len(places) + place, return_inverse=True)
                out.append(rows("unseen", ids[pair // len(places)], places[pair % len(places)],
                                r1=np.bincount(same), rest=np.bincount(same, log_own[type_])))
        return pa.concat_tables(out)

    names = ["kind", "id", "at", *_CLASSES, "more", "rest", "tokens", "known", "base"]
    return blocks.groupBy("block").applyInArrow(run, "kind string, id long, at long, " + ", ".join(f"{c} double" for c in names[3:]))


def score_documents(docs: DataFrame, held_out: Column, *, id_column: str = "doc_id", text: str = "text",
                    vocabulary_size: int = VOCABULARY, rows_per_block: int = 5_000) -> DataFrame:
    """Score every document by a model of the documents where ``held_out`` is false.

    Returns ``id_column``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens`` (long), ``base_score`` (log10 probability under single-word counts plus 0.1) and
    ``score`` (log10 probability under the model). NULL and empty texts are an end token alone. Ids
    must be unique integers. Without training documents every word is unknown.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"), (~held_out).alias("train"))
    words = write_and_reopen(count_words(rows.where("train")), fresh_dir(spark, "word_counts"))
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("types"),
                      *[F.count_if(F.col("n") == r).alias(f"n{r}") for r in range(1, LARGEST_DISCOUNTED + 2)]).first()
    discount = good_turing({r: total[f"n{r}"] for r in range(1, LARGEST_DISCOUNTED + 2)})
    size = total["tokens"] + 0.5
    freed = 0.5 + sum((1 - d) * r * total[f"n{r}"] for r, d in enumerate(discount, 1))
    chances = np.array([freed, *[d * r for r, d in enumerate(discount, 1)]]) / size

    vocabulary = _Vocabulary(words.orderBy(F.desc("n"), "word").limit(vocabulary_size).collect())
    number = max(8, rows.count() // rows_per_block)
    # dealt over as many tasks as blocks, so that no task sorts many of them
    blocks = _pair_blocks(rows, vocabulary, number).repartition(number, "block")
    pairs = _counted_pairs(blocks, vocabulary, chances, size)
    path = fresh_dir(spark, "pair_counts")
    pairs.write.partitionBy("kind").parquet(path)
    pairs = spark.read.schema(pairs.schema).parquet(path)

    contexts = pairs.where("kind = 'context'")
    seen = contexts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in _CLASSES]).first()
    factor = [*good_turing({r: seen[c] for r, c in enumerate(_CLASSES, 1)}), 1.0]
    count = sum((F.col(c) * r for r, c in enumerate(_CLASSES, 1)), F.col("more"))
    kept = sum((F.col(c) * (r * d) for r, (c, d) in enumerate(zip(_CLASSES, factor), 1)), F.col("more"))
    size_of = F.sum("count") + 0.5
    # log10 of a context's backoff weight, times its count, which the documents' sums divide by
    weights = contexts.select(F.col("id").alias("at"), count.alias("count"), kept.alias("kept"), "rest").groupBy("at").agg(
        F.log10((size_of - F.sum("kept")) / (1 - F.sum("rest"))).alias("weight"))
    unseen = pairs.where("kind = 'unseen'").select("id", "at", "r1", "rest")
    frequent = unseen.where("at >= 0").join(F.broadcast(weights.where("at >= 0")), "at", "left")
    others = unseen.where("at < 0").join(weights.where("at < 0"), "at", "left")
    backed_off = frequent.unionByName(others).select(
        "id", *[F.lit(0.0).alias(c) for c in ("tokens", "known", "base")],
        (F.col("r1") * F.coalesce("weight", F.lit(float(np.log10(0.5)))) + F.col("rest")).alias("score"))
    logs = sum((F.col(c) * float(np.log10(d * r)) for r, (c, d) in enumerate(zip(_CLASSES, factor), 1)), F.col("more"))
    scored = (pairs.where("kind = 'document'").select("id", "tokens", "known", "base", (logs - F.col("rest")).alias("score"))
              .unionByName(backed_off).groupBy("id").agg(*[F.sum(c).alias(c) for c in ("tokens", "known", "base", "score")]))
    log_base = float(np.log10(total["tokens"] + 0.1 * (total["types"] + 1)))
    flags = docs.select(F.col(id_column).cast("long").alias("id"), held_out.alias("held_out"))
    return scored.join(flags, "id").select(
        F.col("id").alias(id_column), "held_out", F.col("tokens").cast("long").alias("n_tokens"), F.col("known").cast("long").alias("n_known"),
        F.lit(total["tokens"]).cast("long").alias("train_tokens"), (F.col("base") - F.col("tokens") * log_base).alias("base_score"), "score")
