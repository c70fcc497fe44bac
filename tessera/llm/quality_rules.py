"""Document quality: text statistics, and a decision list learned from labelled documents.

The list is learned by sequential covering. A rule is a conjunction of threshold conditions on the
statistics. It grows one condition at a time on two thirds of the labelled rows, always by the
condition with the largest information gain, and is then pruned on the other third. Rows that a
finished rule covers are set aside and the next rule is learned from the rest. Rules are learned
for the rejected class only, so a document that no rule covers is kept.

Learning never collects rows: a growth step is one aggregate that counts labels per statistic
and quantile bin. The finished list is an ordered ``CASE WHEN`` expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import SPACE, count_characters, has_word, let, words
from tessera.operators.relational import broadcast_if_small
from tessera.session import fresh_dir
from tessera.sources.files import write_and_reopen

SYMBOLS = "#*$%&|<>"
#: Length in words of the windows whose repetition is counted.
REPEAT_WINDOW = 8
#: The statistics that rules may test, each a share or a mean, so that length alone decides nothing.
RULE_FEATURES = ("symbols_per_word", "exclamations_per_word", "chars_per_word", "upper_share",
                 "distinct_word_share", "repeat_word_share", "dup_line_share", "standalone_share")


def _repeated_words(tokens: Column) -> Column:
    """Words that lie in a window of ``REPEAT_WINDOW`` words occurring at least twice."""
    width = REPEAT_WINDOW

    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ranked, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda e, k: (F.get(s, k - 1)["h"] == e["h"]).eqNullSafe(F.lit(True))
                     | (F.get(s, k + 1)["h"] == e["h"]).eqNullSafe(F.lit(True))),
            lambda e: e["i"])))
        first = F.struct(F.lit(-width).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(starts, first, lambda acc, i: F.struct(
            i.alias("last"), (acc["total"] + F.least(F.lit(width), i - acc["last"])).alias("total")),
            lambda acc: acc["total"])

    windows = F.transform(F.sequence(F.lit(1), F.size(tokens) - (width - 1)),
                          lambda i: F.xxhash64(F.slice(tokens, i, width)))
    return F.when(F.size(tokens) <= width, 0).otherwise(let(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))).cast("long")


def text_statistics(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the statistics of ``text`` for every row.

    Counts (long): ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of
    ``SYMBOLS``), ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in repeated windows of eight). Shares (double): ``RULE_FEATURES``.
    NULL and empty texts have 0 throughout.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n"), has_word)
    stats = let(words(t), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.size(F.array_distinct(w)).alias("distinct"),
        F.size(F.filter(w, lambda x: (F.char_length(x) == 1) & x.rlike("[^\\p{L}\\p{N}]"))).alias("standalone"),
        _repeated_words(w).alias("n_repeat_words")))
    line_stats = let(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    raw = docs.select(*keep, stats.alias("_w"), line_stats.alias("_l"),
                      (F.char_length(t) - count_characters(t, SPACE)).cast("long").alias("word_chars"),
                      count_characters(t, SYMBOLS).alias("n_symbols"),
                      count_characters(t, "!").alias("_bangs"),
                      F.char_length(F.regexp_replace(t, "[^A-ZÀ-ÖØ-Þ]+", "")).alias("_upper"))
    w, n = F.col("_w"), F.greatest(F.col("_w.n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return raw.select(
        *keep, w["n_words"].alias("n_words"), "word_chars", "n_symbols",
        F.col("_l.n_dup_lines").alias("n_dup_lines"), w["n_repeat_words"].alias("n_repeat_words"),
        (F.col("n_symbols") / n).alias("symbols_per_word"), (F.col("_bangs") / n).alias("exclamations_per_word"),
        (F.col("word_chars") / n).alias("chars_per_word"), (F.col("_upper") / chars).alias("upper_share"),
        (w["distinct"] / n).alias("distinct_word_share"), (w["n_repeat_words"] / n).alias("repeat_word_share"),
        (F.col("_l.n_dup_lines") / F.greatest(F.col("_l.n_lines"), F.lit(1))).alias("dup_line_share"),
        (w["standalone"] / n).alias("standalone_share"))


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


def rule_column(rule: Sequence[Condition]) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def verdict(rules: Sequence[Sequence[Condition]]) -> Column:
    """The decision list as one ordered expression: false where a rule rejects, else true."""
    if not rules:
        return F.lit(True)
    out = F.when(rule_column(rules[0]), False)
    for rule in rules[1:]:
        out = out.when(rule_column(rule), False)
    return out.otherwise(True)


def _gain(bad: int, good: int, all_bad: int, all_good: int) -> float:
    """Information gain of narrowing a rule from (all_bad, all_good) to (bad, good) rows."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(all_bad / (all_bad + all_good)))


def _best_condition(rows: DataFrame, features: Sequence[str], cuts: dict[str, list[float]]) -> Condition | None:
    """The condition with the largest gain, from counts of labels per feature and quantile bin."""
    bins = F.array(*[F.lit(0) + sum((F.when(F.col(f) > c, 1).otherwise(0) for c in cuts[f]), F.lit(0))
                     for f in features])
    counts: dict[tuple[int, int], list[int]] = {}
    for r in (rows.select("_bad", F.posexplode(bins).alias("f", "b")).groupBy("f", "b")
              .agg(F.count_if("_bad").alias("bad"), F.count_if(~F.col("_bad")).alias("good")).collect()):
        counts[r["f"], r["b"]] = [r["bad"], r["good"]]
    best, found = 0.0, None
    for i, feature in enumerate(features):
        table = [counts.get((i, b), [0, 0]) for b in range(len(cuts[feature]) + 1)]
        bad, good = sum(x[0] for x in table), sum(x[1] for x in table)
        low_bad = low_good = 0
        for threshold, (b, g) in zip(cuts[feature], table):
            low_bad, low_good = low_bad + b, low_good + g
            for above, n, m in ((False, low_bad, low_good), (True, bad - low_bad, good - low_good)):
                if (gain := _gain(n, m, bad, good)) > best + 1e-9 and m < good:
                    best, found = gain, Condition(feature, above, threshold)
    return found


def _pruned(rule: list[Condition], rows: DataFrame) -> tuple[list[Condition], int, int]:
    """The prefix of ``rule`` with the best balance of right and wrong rejections on ``rows``."""
    counts = [F.count_if(rule_column(rule[:k]) & (F.col("_bad") == bad)).alias(f"c{k}_{int(bad)}")
              for k in range(1, len(rule) + 1) for bad in (True, False)]
    got = rows.agg(*counts).first()
    scored = [((b - g) / (b + g + 1), -k, b, g) for k in range(1, len(rule) + 1)
              for b, g in [(got[f"c{k}_1"], got[f"c{k}_0"])]]
    _, k, bad, good = max(scored)
    return rule[:-k], bad, good


def learn_rules(labelled: DataFrame, good: str, features: Sequence[str] = RULE_FEATURES, *,
                id_column: str = "doc_id", max_rules: int = 8, max_conditions: int = 3,
                min_precision: float = 0.9, quantiles: int = 32) -> list[list[Condition]]:
    """Learn an ordered list of rejection rules from rows labelled in ``good`` (1 keep, 0 reject).

    A rule is accepted while at least ``min_precision`` of the rows that it rejects among those
    held back for pruning are labelled 0. Rows without a label are left out. Too few labels, or
    labels of one class only, give an empty list, which keeps everything.
    """
    spark = labelled.sparkSession
    rows = labelled.where(F.col(good).isNotNull()).select(
        *features, (F.col(good) == 0).alias("_bad"), (F.pmod(F.xxhash64(id_column), F.lit(3)) < 2).alias("_grow"))
    rows = write_and_reopen(rows, fresh_dir(spark, "quality_labels"))
    levels = [(i + 0.5) / quantiles for i in range(quantiles)]
    row = rows.agg(*[F.percentile_approx(f, levels, 2000).alias(f) for f in features]).first()
    values = {f: sorted(set(row[f] or [])) for f in features}
    cuts = {f: [(a + b) / 2 for a, b in zip(v, v[1:])] for f, v in values.items()}
    rules: list[list[Condition]] = []
    while len(rules) < max_rules:
        rest = rows.where(verdict(rules))
        rule: list[Condition] = []
        while len(rule) < max_conditions:
            found = _best_condition(rest.where(F.col("_grow") & rule_column(rule)), features, cuts)
            if found is None:
                break
            rule.append(found)
        if not rule:
            break
        rule, bad, right = _pruned(rule, rest.where(~F.col("_grow")))
        if bad < 2 or bad < min_precision * (bad + right):
            break
        rules.append(rule)
    return rules


def _judged(stats: DataFrame, rules: Sequence[Sequence[Condition]]) -> DataFrame:
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return stats.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & verdict(rules))


def judge_quality(docs: DataFrame, labels: DataFrame, *, text: str = "text", id_column: str = "doc_id",
                  label: str = "quality", **learning) -> DataFrame:
    """Statistics and verdict for every document.

    Returns ``id_column``, the columns of :func:`text_statistics`, ``base_failed`` (under 20 words,
    or over 30 % of the words in repeated windows) and ``kept``. Columns of ``docs`` other than the
    id and text are ignored. An empty table gives an empty result.
    """
    stats = write_and_reopen(text_statistics(docs, text, [id_column]), fresh_dir(docs.sparkSession, "quality_stats"))
    known = labels.where(F.col(id_column).isNotNull()).select(id_column, F.col(label).alias("_label"))
    rules = learn_rules(stats.join(known, id_column), "_label", id_column=id_column, **learning)
    return _judged(stats, rules)


def good_documents(docs: DataFrame, labels: DataFrame, *, text: str = "text", id_column: str = "doc_id",
                   label: str = "quality", **learning) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` would keep, with all their columns.

    The rules are learned from the labelled documents alone. All documents are then judged and filtered
    in one scan, so their texts are never shuffled.
    """
    known = labels.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("_labelled"), F.col(label).alias("_label"))
    labelled = docs.select(F.col(id_column).alias("_id"), F.col(text).alias("_text")).join(
        broadcast_if_small(known), F.col("_id") == F.col("_labelled"))
    rules = learn_rules(text_statistics(labelled, "_text", ["_id", "_label"]), "_label", id_column="_id", **learning)
    rows = docs.select(F.struct("*").alias("_row"), F.col(text).alias("_text"))
    judged = _judged(text_statistics(rows, "_text", ["_row"]), rules)
    # as the output of a generator, the verdict is worked out once and not moved into the filter
    return judged.select("_row", F.explode(F.array("kept")).alias("_kept")).where("_kept").select("_row.*")
