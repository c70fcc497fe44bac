"""Toxicity scores from a weighted lexicon, learned from labelled documents.

Texts are folded first: look-alike letters of other scripts and digits that stand for letters become
the Latin letters they imitate. Lexicon entries are word beginnings, each with the log odds of its
occurring in toxic text. A longer entry overrides the shorter one that it extends, so harmless
words that begin like an insult are entries of their own, with a low or zero weight. So are exception
phrases: two or three words that hold an insult, yet are as usual in clean text.
One Aho-Corasick pass finds all entries. A logistic function of the weight found, absolutely and per
word, turns it into a score from 0 to 1.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import fresh_dir
from tessera.sources.files import write_and_reopen

#: Cyrillic and Greek letters, digits and signs, each above the Latin letter that it imitates.
_IMITATIONS = "аеорсухіјѕԁһкмтвнοαερτυικνχ013457@$"
_IMITATED = "aeopcyxijsdhkmtbhoaeptuiknxoieasTas".lower()
_FOLD = dict(zip(map(ord, _IMITATIONS), _IMITATED))
_FOLD |= {0xFF01 + i: chr(0x21 + i).lower() for i in range(94)}  # full-width forms
_FOLD |= {ord(c): " " for c in "\t\n\x0b\x0c\r.,;:!?\"()[]{}|*#%&"}
_PREFIX_LENGTHS = range(3, 13)
#: Words with nothing but single spaces between them; a phrase doesn't reach across punctuation.
_RUN = re.compile("[^ ]+(?: [^ ]+)*")


def fold(text: str) -> str:
    """``text`` in lower case with imitations undone, its words between single or more spaces."""
    return f" {text.lower().translate(_FOLD)} "


def _beginnings(text: str) -> Counter[str]:
    """How often each possible lexicon entry matches in ``text``: word beginnings and whole words."""
    found: Counter[str] = Counter()
    for word, n in Counter(fold(text).split()).items():
        for k in _PREFIX_LENGTHS:
            if k <= len(word):
                found[" " + word[:k]] += n
        found[f" {word} "] += n
    return found


#: Lower log ratios count as 0.
_LEAST_WEIGHT = 1.5


@dataclass(frozen=True)
class Lexicon:
    """Entry weights, and the logistic coefficients for (weight per 100 words, log weight, constant)."""

    weights: dict[str, float]
    coefficients: tuple[float, float, float]


def _matcher(weights: dict[str, float]):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for entry, weight in weights.items():
        automaton.add_word(entry, (len(entry), weight))
    automaton.make_automaton()
    return automaton


def _matches(folded: str, automaton) -> list[tuple[int, int, float]]:
    """The longest entry at each place where one begins: start, length and weight, in order."""
    by_start: dict[int, tuple[int, float]] = {}
    if len(automaton):
        for end, (length, value) in automaton.iter(folded):
            at = end - length + 1
            if length > by_start.get(at, (0, 0.0))[0]:
                by_start[at] = (length, value)
    return [(at, *by_start[at]) for at in sorted(by_start)]


def _found(text: str | None, automaton) -> tuple[float, int]:
    """The summed weight of the entries in ``text`` and its number of words.

    Each word counts by its longest entry, and not at all within an entry that began before it.
    """
    folded = fold(text or "")
    total, covered = 0.0, -1
    for start, length, weight in _matches(folded, automaton):
        if start > covered:
            total += weight
            covered = start + length - 2
    return total, len(folded.split())


def _phrases(text: str, automaton) -> Counter[str]:
    """How often each run of two or three words with a weighted word among them stands in ``text``."""
    folded = fold(text)
    heavy = {start for start, _, weight in _matches(folded, automaton) if weight > 0}
    found: Counter[str] = Counter()
    for run in _RUN.finditer(folded) if heavy else ():
        words, at = run.group().split(" "), run.start() - 1
        weighted = []
        for k, word in enumerate(words):
            if at in heavy:
                weighted.append(k)
            at += len(word) + 1
        spans = {(first, n) for k in weighted for n in (2, 3) for first in range(max(0, k - n + 1), min(k, len(words) - n) + 1)}
        found.update(f" {' '.join(words[first:first + n])} " for first, n in spans)
    return found


def _features(total: float, n_words: int) -> tuple[float, float, float]:
    return 100 * total / (n_words + 20), math.log1p(total), 1.0


def _entry_counts(sample: DataFrame, finder: Callable[[], Callable[[str], Counter[str]]]) -> DataFrame:
    """``entry``; how often it occurs in toxic and clean documents (``toxic``, ``clean``) and in how many (``*_docs``).

    ``finder`` is called once per task and returns the function that counts the entries of a text.
    """
    names = ["toxic", "clean", "toxic_docs", "clean_docs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder()
        for batch in batches:
            counts = {name: Counter() for name in names}
            for text, label in zip(batch.column(0), batch.column(1)):
                found, kind = find(text.as_py() or ""), "toxic" if label.as_py() else "clean"
                counts[kind].update(found)
                counts[f"{kind}_docs"].update(found.keys())
            entries = list(counts["toxic"] | counts["clean"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(entries, pa.string()), *[pa.array([counts[n][e] for e in entries], pa.int64()) for n in names]],
                ["entry", *names])

    rows = sample.select("text", "label").mapInArrow(run, "entry string, " + ", ".join(f"{n} long" for n in names))
    return rows.groupBy("entry").agg(*[F.sum(n).alias(n) for n in names])


def _log_ratio(row, toxic_words: int, clean_words: int) -> float:
    """How much more usual an entry is in toxic than in clean text."""
    return math.log((row["toxic"] + 0.5) / (toxic_words + 1)) - math.log((row["clean"] + 0.5) / (clean_words + 1))


def _chosen(counts: Sequence, toxic_words: int, clean_words: int) -> dict[str, float]:
    """Entries that say more than the shorter entry they extend, with their weights.

    A weight is the log ratio of the entry's rates in toxic and clean text; small ones count as 0.
    """
    weights: dict[str, float] = {}
    for row in sorted(counts, key=lambda r: (len(r["entry"]), r["entry"])):
        entry = row["entry"]
        own = _log_ratio(row, toxic_words, clean_words)
        own = own if own >= _LEAST_WEIGHT else 0.0
        parent = next((weights[entry[:k]] for k in range(len(entry) - 1, 3, -1) if entry[:k] in weights), 0.0)
        if abs(own - parent) >= 0.7:
            weights[entry] = own
    return weights


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 30, ridge: float = 0.05) -> np.ndarray:
    """Coefficients of a ridge logistic regression, by Newton's method."""
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta))
        beta += np.clip(np.linalg.solve(hessian, x.T @ (y - p) - ridge * beta), -2, 2)
    return beta


def learn_lexicon(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text: str = "text",
                  label: str = "toxic", max_rows: int = 12_000, max_entries: int = 20_000) -> Lexicon:
    """Learn entries and coefficients from at most ``max_rows`` labelled documents.

    The rows are those with the smallest id hashes, so the choice is random but repeatable. Two
    thirds of them give the entries (at most ``max_entries``, and as many exception phrases), the rest the coefficients. Without labels of both kinds, the
    lexicon is empty and scores everything 0.
    """
    known = (labels.where(F.col(id_column).isNotNull() & F.col(label).isin(0, 1))
             .select(F.col(id_column).alias("_id"), F.col(label).cast("int").alias("label"))
             .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    sample = docs.select(F.col(id_column).alias("_id"), F.col(text).alias("text")).join(F.broadcast(known), "_id")
    sample = write_and_reopen(sample.select("text", "label", (F.pmod(F.xxhash64(F.lit(3), "_id"), F.lit(3)) < 2).alias("first")),
                              fresh_dir(docs.sparkSession, "toxicity_sample"))
    words = F.size(F.split(F.coalesce("text", F.lit("")), "\\s+"))
    sizes = {r["label"]: r for r in sample.where("first").groupBy("label").agg(
        F.count(F.lit(1)).alias("docs"), F.sum(words).alias("words")).collect()}
    if len(sizes) < 2:
        return Lexicon({}, (0.0, 0.0, -30.0))
    toxic, clean = sizes[1], sizes[0]
    least = max(3, toxic["docs"] // 50)
    counts = write_and_reopen(
        _entry_counts(sample.where("first"), lambda: _beginnings).where(F.col("toxic_docs") + F.col("clean_docs") >= least),
        fresh_dir(docs.sparkSession, "toxicity_entries"))
    # whole words and longer beginnings matter only below a beginning that is more common in toxic text
    root = F.substring("entry", 1, 4)
    toxic_rate = F.col("toxic") * clean["words"] > 4 * F.col("clean") * toxic["words"]
    roots = counts.where((F.col("toxic_docs") >= least) & toxic_rate).select(root.alias("root")).distinct()
    rows = (counts.where((F.col("toxic_docs") >= least) | F.col("entry").endswith(" "))
            .join(roots, root == F.col("root"), "left_semi").orderBy(F.desc("toxic_docs"), "entry").limit(max_entries).collect())
    weights = _chosen(rows, toxic["words"], clean["words"])

    def phrase_finder() -> Callable[[str], Counter[str]]:
        automaton = _matcher(weights)
        return lambda value: _phrases(value, automaton)

    phrases = (_entry_counts(sample.where("first"), phrase_finder).where(F.col("clean_docs") >= least)
               .orderBy(F.desc("clean_docs"), "entry").limit(max_entries).collect())
    exceptions = {r["entry"]: 0.0 for r in phrases if _log_ratio(r, toxic["words"], clean["words"]) < _LEAST_WEIGHT}
    weights = weights | exceptions

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _matcher(weights)
        for batch in batches:
            found = [_found(t.as_py(), automaton) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.float64()),
                                              pa.array([n for _, n in found], pa.int64()), batch.column(1)],
                                             ["total", "n", "label"])

    rest = sample.where(~F.col("first")).select("text", "label").mapInArrow(run, "total double, n long, label int").collect()
    y = np.array([r["label"] for r in rest], float)
    if not weights or len(set(y)) < 2:
        return Lexicon({}, (0.0, 0.0, -30.0))
    x = np.array([_features(r["total"], r["n"]) for r in rest])
    return Lexicon(weights, tuple(_logistic(x, y).tolist()))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, *, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_column``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) for every row.

    NULL and empty texts have no entries and get the lowest score.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _matcher(lexicon.weights)
        for batch in batches:
            scores = []
            for value in batch.column(1):
                z = sum(a * b for a, b in zip(lexicon.coefficients, _features(*_found(value.as_py(), automaton))))
                scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, z)))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()),
                                              pa.array([int(s >= 0.5) for s in scores], pa.int32())],
                                             [id_column, "score", "predicted"])

    kind = dict(docs.dtypes)[id_column]
    return docs.select(id_column, text).mapInArrow(run, f"`{id_column}` {kind}, score double, predicted int")
