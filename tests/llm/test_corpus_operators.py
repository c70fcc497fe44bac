"""Every corpus operator against a plain calculation, on small rows made up for the test.

``rows`` holds NULL, empty, blank, repeated, near-copied and very long texts, and columns whose names
clash with those that the operators use inside.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import (fingerprints, katz, language_id, line_spread, main_text, mixing, near_duplicates, packing,
                         quality_rules, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, id string, node int, size string, word int"
SHARED = "this notice stands on the pages of very many different sites"


def sentence(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["ka", "lo", "mi", "tu", "re"]) for _ in range(3)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    long = sentence(1, 30_000)
    texts = [None, "", " \n\t ", "one", "One", long, long + " end", sentence(2, 60), sentence(2, 60), sentence(2, 59) + " other",
             sentence(3, 8) + "\n" + sentence(3, 8), "é É ß   x", "a\n\nb\na"]
    texts += [f"{sentence(10 + i, 40)}\n{SHARED}\n{sentence(50 + i, 5)}" for i in range(8)]
    return [(i * 3, t, None if i % 5 == 0 else "en", None if i % 6 == 0 else f"s{i % 7}", 1, "x", 2, "y", 3) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def test_text_statistics(docs, rows):
    got = {r.doc_id: r for r in quality_rules.text_statistics(docs).collect()}
    for i, text, *_ in rows:
        found = words(text)
        lines = [line for line in (text or "").split("\n") if words(line)]
        windows = [tuple(found[k:k + 8]) for k in range(len(found) - 7)]
        counts = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(repeated))


def test_rules_are_learned_and_applied(spark):
    good = [(i, sentence(i, 50), 1) for i in range(150)]
    bad = [(1000 + i, " ".join(w + "%%%" for w in sentence(i, 50).split()), 0) for i in range(60)]
    made = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    got = quality_rules.judge_quality(made.drop("quality"), made.drop("text"))
    assert {r.doc_id for r in got.where("kept").collect()} == set(range(150))


def test_rules_without_labels_or_rows(docs, nothing):
    labels = nothing.select("doc_id", F.lit(1).alias("quality"))
    assert quality_rules.judge_quality(docs, labels).where("NOT base_failed AND NOT kept").isEmpty()
    assert quality_rules.judge_quality(nothing, labels).isEmpty()


def test_boilerplate_keeps_the_first_occurrence(docs, rows, nothing):
    got = {r.doc_id: r for r in line_spread.remove_boilerplate_lines(docs, min_sites=5).collect()}
    carriers = [i for i, text, *_ in rows if text and SHARED in text]
    for i, text, *_ in rows:
        removed = i in carriers[1:]
        copied = i == 24  # its only line is a passage of the row before
        assert got[i].n_lines_removed == int(removed or copied)
        assert got[i].text == ("" if copied else text.replace(f"\n{SHARED}", "") if removed else text)
    assert line_spread.remove_boilerplate_lines(nothing).isEmpty()


def test_passages_are_cut_from_the_second_site_on(spark):
    passage, local, short = sentence(1, 50), sentence(4, 50), sentence(2, 49)
    made = [(i, f"{sentence(10 + i, 9)}\n{passage}\n{short}", source) for i, source in enumerate(["a", "a", "b"])]
    made += [(i, f"{sentence(10 + i, 9)}\n{local}", "a") for i in (3, 4)]  # one site's own passage
    got = line_spread.remove_boilerplate_lines(spark.createDataFrame(made, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in got.collect()} == {
        i: text.replace(f"{passage}\n", "") if i in (1, 2) else text for i, text, _ in made}


def test_sites_near_the_threshold_are_counted_exactly(spark):
    cases = [(1, False, 4), (2, False, 5), (3, False, 6), (4, True, 1), (5, True, 2), (6, True, 9)]
    lines = spark.createDataFrame([(d, 0, line, passage, d % sites) for line, passage, sites in cases for d in range(20)],
                                  "id long, pos int, line long, passage boolean, site long")
    assert {r.line: r.n_sites for r in line_spread.widespread_lines(lines, 5).collect()} == {2: 5, 3: 6, 5: 2, 6: 9}


def test_mix_meets_targets(spark, nothing):
    made = spark.createDataFrame(
        [(i, sentence(i, 5 + i % 40), ["a", "b", "c", None][min(3, i % 10)]) for i in range(3000)] + [(9999, None, "d")],
        "doc_id long, text string, source string")
    got = mixing.mix_sources(made, rows_per_bucket=50)
    per = {r.source: r for r in got.join(made, "doc_id").groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("own")).collect()}
    total, weights = sum(r.own for r in per.values()), {"a": 1, "b": 2, "c": 3, "d": 1, None: 2}
    open_, left = set(weights), float(total)
    while over := {s for s in open_ if left * weights[s] / sum(weights[x] for x in open_) > 3 * per[s].own}:
        open_ -= over
        left -= sum(3 * per[s].own for s in over)
    for source, r in per.items():
        expected = left * weights[source] / sum(weights[x] for x in open_) if source in open_ else 3 * r.own
        assert r.target == pytest.approx(expected)
        assert abs(r.taken - r.target) <= 5
    assert got.where("taken > 3 * size").isEmpty()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, mixing.mix_sources(made.repartition(7), rows_per_bucket=50).collect()))
    assert mixing.mix_sources(nothing).isEmpty()


def similar_groups(rows):
    sets = {}
    for i, text, *_ in rows:
        w = [x.encode().lower() for x in words(text)]
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_match_all_pairs(spark, docs, rows, nothing):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == similar_groups(rows)
    base, made = sentence(7, 120).split(), []
    for i in range(150):  # copies of copies with more and more other words
        pick = random.Random(i)
        made.append((i, " ".join(pick.choice(["zz", "yy"]) + str(i) if pick.random() < i % 12 / 200 else w for w in base[:60 + i % 60])))
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(made, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == similar_groups(made)
    assert near_duplicates.near_duplicate_groups(nothing).isEmpty()


def test_unlike_large_sets_are_ruled_out_by_their_sketches(spark):
    made = [(0, sentence(1, 4000)), (1, sentence(2, 4000)), (2, sentence(1, 4000) + " more")]
    sets = near_duplicates._shingle_lists(spark.createDataFrame(made, "node long, text string"), 5).localCheckpoint()
    pairs = near_duplicates._bounded(spark.createDataFrame([(0, 1), (0, 2)], "a long, b long"), sets)
    assert [(r.a, r.b) for r in near_duplicates._close(pairs, sets, 80).collect()] == [(0, 2)]


def test_frequent_shingles_are_counted_over_all_documents(spark):
    often, seldom = "a b c d e", "v w x y z"
    text = F.when(F.col("id") % 400 == 0, often).when(F.col("id") % 1500 == 1, seldom).otherwise(F.col("id").cast("string"))
    docs = spark.range(0, 9000, 1, 3).select("id", text.alias("text"))
    expected = near_duplicates.shingles(near_duplicates.word_hashes(pa.array([often]))[0], 5)
    found = near_duplicates.frequent_shingles(near_duplicates.document_sets(docs, "id", "text", 5))
    assert found.tolist() == expected.tolist()


@pytest.mark.parametrize("rows_at_once", [10_000, 700])
def test_tasks_list_only_shingles_frequent_among_all_their_texts(spark, rows_at_once):
    """However a task gets its rows, those left over after full portions don't make their shingles frequent."""
    often = "a b c d e"
    docs = spark.range(0, 8400, 1, 2).select("id", F.when(F.col("id") % 400 == 0, often).otherwise(F.col("id").cast("string")).alias("text"))
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows_at_once)
    try:
        members = near_duplicates.document_sets(docs, "id", "text", 5).collect()
    finally:
        spark.conf.set(setting, before)
    expected = near_duplicates.shingles(near_duplicates.word_hashes(pa.array([often]))[0], 5).view(np.int64)[0]
    assert sorted(r.id for r in members) == list(range(8400))
    assert [(s, n) for r in members for s, n in zip(r.common, r.times)] == [(expected, 11), (expected, 10)]


def test_lists_of_small_tasks_are_added_up_before_the_shuffle(spark):
    often = F.when(F.col("id") % 400 == 0, "a b c d e").otherwise(F.col("id").cast("string"))
    members = near_duplicates.document_sets(spark.range(0, 9000, 1, 40).select("id", often.alias("text")), "id", "text", 5)
    assert [r.times for r in near_duplicates._listed_shingles(members, 9000).collect()] == [23]
    assert len(near_duplicates.frequent_shingles(members)) == 1


def test_a_task_with_few_rows_does_not_list_all_their_shingles(spark):
    often = F.when(F.col("id") % 400 == 0, "a b c d e").otherwise(F.col("id").cast("string"))
    rows = spark.range(0, 16_400, 1, 1).union(spark.range(16_400, 17_000, 1, 2)).select("id", often.alias("text"))
    members = near_duplicates.document_sets(rows, "id", "text", 5)
    assert [r.times for r in near_duplicates._listed_shingles(members, 17_000).collect()] == [41]
    assert len(near_duplicates.frequent_shingles(members)) == 1


@pytest.mark.parametrize("names, step", [
    (["text"], lambda docs: near_duplicates._set_blocks(docs, "text", 5, 80, np.empty(0, np.uint64))),
    (["node", "text"], lambda docs: near_duplicates._shingle_lists(docs, 5))])
def test_memory_of_a_task_does_not_grow_with_the_rows_that_come_at_once(spark, names, step):
    class Task:
        """Stands for a table whose rows all come to one task, in a single batch."""

        def __init__(self, texts):
            self.batch = pa.record_batch({"node": pa.array(range(len(texts))), "text": pa.array(texts)}).select(names)

        def select(self, *columns):
            return self

        def mapInArrow(self, run, schema):
            tracemalloc.start()
            self.rows = sum(found.num_rows for found in run(iter([self.batch])))
            self.peak = tracemalloc.get_traced_memory()[1]
            tracemalloc.stop()
            return self

    def peak(texts):
        task = Task(texts)
        step(task)
        assert task.rows == len(texts)
        return task.peak

    texts = [f"{i} " * 400 + " ".join(map(str, range(i, i + 400))) for i in range(6000)]
    peak(texts[:1])
    assert peak(texts) < 1.25 * peak(texts[:1000])


def test_packing_is_gapless_and_tight(docs, rows, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = packing.pack_documents(docs).collect()
    for i, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in got if r.doc_id == i)
        assert sum(p[2] for p in pieces) == len(ids) and all(p[2] == 2048 for p in pieces[1:])
        assert all(zlib.crc32(np.array(ids[a:a + n], "<u4").tobytes()) == crc for _, a, n, crc in pieces)
    sequences = collections.defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert packing.pack_documents(nothing).isEmpty()


def test_texts_with_an_id_of_their_own_stay_whole(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "x<|endoftext|>\n\n y", "<|endoftext"]  # made up for the test
    got = packing.token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.ids for r in got} == {
        i: [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for i, text in enumerate(texts)}


def test_local_search_empties_bins():
    lengths = [6, 6, 5, 5, 4, 4, 5, 5]  # fills four bins of ten only if the pairs are right
    assert len(packing.pack(lengths, 10)) == 4
    start = [[0, 2], [1, 3], [4, 5], [6, 7]]
    assert sum(map(len, packing._improve(start, [3, 3, 3, 3, 2, 2, 2, 2], 10))) == 8


def test_pair_blocks_are_small_and_dealt_over_tasks(spark, monkeypatch):
    """No task sorts a large share of the blocks, and a pair of frequent words takes few bytes."""
    taken = []
    monkeypatch.setattr(katz, "_counted_pairs", lambda blocks, *rest, count=katz._counted_pairs: taken.append(blocks) or count(blocks, *rest))
    docs = spark.range(64).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.transform(
        F.sequence(F.lit(1), F.lit(200)), lambda i: F.pmod(F.hash("id", i), F.lit(500)).cast("string"))).alias("text"))
    katz.score_documents(docs, F.col("doc_id") % 4 == 0, rows_per_block=1)
    rows = taken[0].withColumn("task", F.spark_partition_id()).collect()
    tasks = collections.defaultdict(set)
    for r in rows:
        tasks[r.task].add(r.block)
    assert len({r.block for r in rows}) == 64 and max(map(len, tasks.values())) <= 16
    assert sum(len(r.before) + len(r.word) for r in rows) < 5 * sum(len(r.counts) // 4 for r in rows)


@pytest.mark.parametrize("frequent", [katz.VOCABULARY, 4, 0])
def test_probabilities_match_a_plain_model(docs, rows, nothing, frequent):
    held = F.col("doc_id") % 2 == 0
    got = {r.doc_id: r for r in katz.score_documents(docs, held, vocabulary_size=frequent).collect()}
    tokens = {i: [w.encode().lower() for w in words(text)] + [0] for i, text, *_ in rows}
    train = [t for i, t in tokens.items() if i % 2]
    single = collections.Counter(w for t in train for w in t)
    pairs = collections.Counter(p for t in train for p in zip([1, *t], t))
    total, n = single | {1: len(train)}, sum(single.values())
    d1, d2 = (katz.good_turing(collections.Counter(c.values())) + [1.0] for c in (single, pairs))
    own = {w: d1[min(c, 6) - 1] * c / (n + 0.5) for w, c in single.items()}
    after = {p: d2[min(c, 6) - 1] * c / (total[p[0]] + 0.5) for p, c in pairs.items()}
    unknown = 1 - sum(own.values())

    def chance(a, b):
        if (a, b) in after:
            return after[a, b]
        seen = [p for p in after if p[0] == a]
        back = (1 - sum(after[p] for p in seen)) / (1 - sum(own[p[1]] for p in seen))
        return back * own.get(b, unknown)

    some = next(w for w in single if w != 0)
    assert sum(chance(some, w) for w in own) + chance(some, "never seen") == pytest.approx(1)
    for i in (0, 3, 6, 9, 12, 27, 36, 42):
        t = tokens[i]
        assert got[i].n_tokens == len(t) and got[i].n_known == sum(w in single for w in t) and got[i].train_tokens == n
        assert got[i].score == pytest.approx(sum(np.log10(chance(a, b)) for a, b in zip([1, *t], t)))
        assert got[i].base_score == pytest.approx(sum(np.log10((single[w] + 0.1) / (n + 0.1 * (len(single) + 1))) for w in t))
    assert katz.score_documents(nothing, held).isEmpty()


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("plain &lt;text&gt;", "plain <text>"),
    ("<body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>First\n line<br>goes on.<p>Second.</article><footer>(c)</footer>",
     "A & B\nFirst line goes on.\nSecond."),
    ('<div class="menu"><a>x</a></div><div class="c"><h1>Title</h1><div><p>Some text, long enough.</p><p>More of it.</p></div>'
     '<div class="comments"><p>I object to all of this, at length.</p></div></div>', "Title\nSome text, long enough.\nMore of it."),
    ("<div>" * 3000 + "deep", "deep"),
])
def test_main_text(page, text):
    assert main_text.main_text(page) == text


@pytest.mark.parametrize("title", ["<h1>Title</h1>", ""])
@pytest.mark.parametrize("tag", ["div", "section"])
def test_main_text_spans_sections(title, tag):
    first, second = ([f"Sentence {i} of the {part} part goes on for a while." for i in range(n)] for part, n in (("first", 5), ("second", 4)))
    sections = [f"<{tag}>{head}{''.join(f'<p>{line}</p>' for line in lines)}</{tag}>" for head, lines in ((title, first), ("<h2>Then</h2>", second))]
    page = f"<body><ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul>{''.join(sections)}<div><a href=/b>Terms</a></div></body>"
    assert main_text.main_text(page) == "\n".join(["Title"] * bool(title) + first + ["Then"] + second)


def test_language_and_rejection(spark, nothing):
    made = [(i, " ".join(("der und die ich".split() if i % 2 else "the and with of".split())[(i + k) % 4] for k in range(9)),
             "de" if i % 2 else "en") for i in range(120)]
    table = spark.createDataFrame([*made, (500, None, "en"), (501, "12 %", "de"), (502, "the und", None)], "doc_id long, text string, lang string")
    model = language_id.train_language_model(table.where("doc_id < 80"))
    got = {r.doc_id: r for r in language_id.identify_language(table, model, reject=False).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in made) and got[502].lang_pred in ("de", "en")
    assert {got[500].lang_pred, got[501].lang_pred} == {language_id.UNKNOWN}
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language_id.train_language_model(nothing) is None
    assert language_id.identify_language(table, None).where("lang_pred != 'und'").isEmpty()


def test_toxicity_undoes_disguises(spark, nothing):
    texts = [sentence(i, 40) + (" you gromblin" if i % 3 == 0 else "") for i in range(300)]  # an invented insult
    table = spark.createDataFrame([(i, t, int(i % 3 == 0)) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(table.drop("toxic"), table.drop("text"))
    asked = spark.createDataFrame([(1, sentence(900, 40) + " gr0mbl1n"), (2, sentence(901, 40)), (3, None), (4, "")], "doc_id long, text string")
    assert {r.doc_id: r.predicted for r in toxicity.score_toxicity(asked, lexicon).collect()} == {1: 1, 2: 0, 3: 0, 4: 0}
    none = toxicity.learn_lexicon(nothing, nothing.select("doc_id", F.lit(1).alias("toxic")))
    assert toxicity.score_toxicity(asked, none).where("score > 0.01").isEmpty()


def test_harmless_phrases_are_exceptions(spark):
    # an invented insult that is also part of an invented dish and an invented trade
    harmless = ["gromblin cake", "master gromblin"]
    said = ["gromblin" if i % 3 == 0 else harmless[i % 2] if i % 10 == 1 or i % 10 == 2 else "" for i in range(900)]
    texts = [f"{sentence(i, 20)} {part} {sentence(1000 + i, 20)}" for i, part in enumerate(said)]
    table = spark.createDataFrame([(i, t, int(i % 3 == 0)) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(table.drop("toxic"), table.drop("text"))
    asked = ["gromblin", "gr0mblin cake", "Master Gromblin", "gromblin, cake", "gromblin gromblin cake"]
    made = spark.createDataFrame([(i, f"{sentence(2000 + i, 20)} {t} {sentence(3000 + i, 20)}") for i, t in enumerate(asked)], "doc_id long, text string")
    assert {r.doc_id: r.predicted for r in toxicity.score_toxicity(made, lexicon).collect()} == {0: 1, 1: 0, 2: 0, 3: 1, 4: 1}


def test_all_languages_are_learned(spark):
    made = [(i, f"{sentence(i % 300, 3)} {sentence(i % 300, 3)}", f"l{i % 300}") for i in range(1200)]
    model = language_id.train_language_model(spark.createDataFrame(made, "doc_id long, text string, lang string"), max_rows=900, epochs=1)
    assert len(model.languages) == 300


def test_stored_fingerprints_can_be_peeled(spark):
    versions = spark.createDataFrame([("a\nb\nc\nd", "a\nx\nc\nd\ny"), ("", "a"), ("a\nb", "a\nb")], "old string, new string")
    digests = versions.select(*[fingerprints.paragraph_digests(F.col(c)).alias(c) for c in ("old", "new")])
    stored = digests.select("*", *[fingerprints.sketch_text(fingerprints.sketch(F.col(c))).alias(f"{c}_text") for c in ("old", "new")])
    found = fingerprints.peel(fingerprints.subtract(*[fingerprints.read_sketch(F.col(c)) for c in ("old_text", "new_text")]), fingerprints.CELLS)
    for r in stored.select("old", "new", found.alias("peeled")).collect():
        assert r.peeled.done
        assert {x.digest for x in r.peeled.found if x["count"] == 1} == set(r.old) - set(r.new)
        assert {x.digest for x in r.peeled.found if x["count"] == -1} == set(r.new) - set(r.old)


def test_fingerprints_recover_the_differences(docs, rows, nothing):
    def parts(text):
        found = set()
        for number, line in enumerate(line for line in text.split("\n") if line.strip(" ")):
            cuts = sorted({*range(0, len(line), 200), *(c for c in (25, 50, 100) if number == 0 and len(text) <= 500 and c < len(line)), len(line)})
            found |= {line[a:b] for a, b in zip(cuts, cuts[1:])}
        return found

    def alike(a, b):
        return len(a & b) / len(a | b) if a | b else 1.0

    got = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs.where("length(text) < 20000 OR text IS NULL")).collect()}
    kept = [(i, text or "") for i, text, *_ in rows if len(text or "") < 20000]
    for (i, text), (_, after) in zip(kept, kept[1:] + kept[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert got[i].near_edited == pytest.approx(alike(parts(text), parts(edited)))
        assert got[i].near_next == pytest.approx(alike(parts(text), parts(after)))
    assert got[21].fingerprint == got[24].fingerprint != got[27].fingerprint
    assert fingerprints.fingerprint_edits(nothing).isEmpty()
