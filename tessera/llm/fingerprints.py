"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches of paragraphs.

A text's paragraphs are its lines, long ones cut every ``PARAGRAPH_CHARS`` characters, and count as a
set. The first line of a short text is cut more finely, so that it too has parts that an edit leaves alone. The sketch adds each paragraph's 64-bit digest to one cell of each of three tables. A cell holds a count
and the exclusive or of its digests and of their check values. Subtracting the sketches of two versions cancels
what they share; cells left with a single digest reveal it, and taking it out of its other cells
reveals more (peeling). If cells remain, the sketches were too small for the number of differences.
Those documents get larger ones, made of several small sketches that each take a share of the digests,
so that the work grows with a text's length and not with its square.

Everything is a column expression; arrays never leave their row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.text import let
from tessera.session import fresh_dir
from tessera.sources.files import write_and_reopen

PARAGRAPH_CHARS = 200
#: Where the first line of a text of at most ``SHORT_TEXT`` characters is cut before that length.
_FIRST_CUTS = (25, 50, 100)
SHORT_TEXT = 500
#: Cells per table of the fingerprint, and of the first attempt to compare two versions.
CELLS = 8
_TABLES = 3
_ROUNDS = 14


def paragraph_digests(text: Column) -> Column:
    """The distinct digests of the paragraphs of ``text``, sorted. White space alone is no paragraph."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.trim(line) != "")
    cuts = F.array(*map(F.lit, _FIRST_CUTS))

    def digests(line: Column, number: Column) -> Column:
        length = F.char_length(line)
        every = F.sequence(F.lit(0), length - 1, F.lit(PARAGRAPH_CHARS))
        starts = F.when((number == 0) & (F.char_length(text) <= SHORT_TEXT), F.array_sort(F.concat(every, F.filter(cuts, lambda cut: cut < length)))).otherwise(every)
        return let(starts, lambda at: F.transform(at, lambda start, k: F.xxhash64(F.substring(
            line, start + 1, F.coalesce(F.get(at, k + 1), start + PARAGRAPH_CHARS) - start))))

    return F.array_sort(F.array_distinct(F.flatten(F.transform(lines, digests))))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit("check"))


def _placed(digest: Column, sign: Column, cells: int) -> Column:
    """A digest with its sign, check value and cell in each table."""
    at = [(F.pmod(F.xxhash64(digest, F.lit(t), F.lit(cells)), F.lit(cells)) + t * cells).cast("int") for t in range(_TABLES)]
    return F.struct(digest.alias("digest"), sign.alias("count"), _check(digest).alias("check"), F.array(*at).alias("at"))


def _merged(cell: Column, item: Column, sign: int) -> Column:
    return F.struct((cell["count"] + item["count"] * sign).alias("count"), cell["digest"].bitwiseXOR(item["digest"]).alias("digest"),
                    cell["check"].bitwiseXOR(item["check"]).alias("check"))


def _spread(cells: Column, items: Column, per_table: int, sign: int) -> Column:
    """``cells`` with every item added to (or taken from) its cells."""
    return F.transform(cells, lambda cell, j: F.aggregate(
        F.filter(items, lambda item: F.get(item["at"], F.floor(j / per_table).cast("int")) == j), cell,
        lambda acc, item: _merged(acc, item, sign)))


def sketch(digests: Column, cells: int = CELLS) -> Column:
    """The sketch of an array of distinct digests: ``3 * cells`` structs ``count``, ``digest``, ``check``."""
    zero = F.lit(0).cast("long")
    empty = F.array_repeat(F.struct(F.lit(0).alias("count"), zero.alias("digest"), zero.alias("check")), _TABLES * cells)
    return let(F.transform(digests, lambda d: _placed(d, F.lit(1), cells)), lambda items: _spread(empty, items, cells, 1))


def sketch_text(cells: Column) -> Column:
    """A sketch as text: the count, digest and check value of each cell in hexadecimal."""
    return F.array_join(F.transform(cells, lambda c: F.concat_ws(".", F.hex(c["count"]), F.hex(c["digest"]), F.hex(c["check"]))), "-")


def read_sketch(text: Column) -> Column:
    """The sketch that :func:`sketch_text` wrote, ready to be subtracted from another one and peeled."""
    def number(digits: Column) -> Column:
        return F.conv(digits, 16, -10).cast("long")

    return F.transform(F.split(text, "-"), lambda cell: let(F.split(cell, "\\."), lambda part: F.struct(
        number(part[0]).cast("int").alias("count"), number(part[1]).alias("digest"), number(part[2]).alias("check"))))


def subtract(left: Column, right: Column) -> Column:
    """The sketch of what differs between two sketches of equal size."""
    return F.zip_with(left, right, lambda a, b: _merged(a, b, -1))


def peel(difference: Column, cells: int) -> Column:
    """The digests in a difference of sketches: ``found`` (structs ``digest``, ``count`` 1 or -1) and ``done``."""
    single = "array<struct<digest:bigint,count:int>>"

    def step(state: Column, _: Column) -> Column:
        pure = F.array_distinct(F.transform(
            F.filter(state["cells"], lambda c: (F.abs(c["count"]) == 1) & (c["check"] == _check(c["digest"]))),
            lambda c: F.struct(c["digest"].alias("digest"), c["count"].alias("count"))))
        return let(pure, lambda p: F.when(F.size(p) == 0, state).otherwise(F.struct(
            let(F.transform(p, lambda x: _placed(x["digest"], x["count"], cells)),
                lambda items: _spread(state["cells"], items, cells, -1)).alias("cells"),
            F.concat(state["found"], p).alias("found"))))

    start = F.struct(difference.alias("cells"), F.array().cast(single).alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, step, lambda s: F.struct(
        s["found"].alias("found"), F.forall(s["cells"], lambda c: (c["count"] == 0) & (c["digest"] == 0)).alias("done")))


def changed_paragraphs(versions: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """Add ``removed`` and ``added``: the digests only in ``left`` and only in ``right``.

    ``versions`` is a stored table with two columns of :func:`paragraph_digests`. A row whose sketches can't be
    peeled is dealt by digest into several rows with sketches of their own, and again until all can be. Its
    result is in these rows together: every digest of both columns is in exactly one.
    """
    spark, done, rest, attempt = versions.sparkSession, [], versions, 0
    while not rest.isEmpty():
        attempt += 1
        tried = rest.withColumn("_peeled", peel(subtract(sketch(F.col(left)), sketch(F.col(right))), CELLS))
        tried = write_and_reopen(tried, fresh_dir(spark, "peeled_sketches"))
        done.append(tried.where("_peeled.done").withColumns({
            "removed": F.transform(F.filter("_peeled.found", lambda x: x["count"] == 1), lambda x: x["digest"]),
            "added": F.transform(F.filter("_peeled.found", lambda x: x["count"] == -1), lambda x: x["digest"])}).drop("_peeled"))
        shares = F.greatest(F.lit(4), F.ceil((F.size(left) + F.size(right)) / 12)).cast("int")
        dealt = tried.where(~F.col("_peeled.done")).drop("_peeled").withColumn("_shares", shares).withColumn(
            "_share", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1)))
        own = {c: _share_of(F.col(c), attempt) for c in (left, right)}
        rest = dealt.withColumns(own).drop("_shares", "_share").where((F.size(left) > 0) | (F.size(right) > 0))
    empty = F.array().cast("array<bigint>")
    return reduce(DataFrame.unionByName, done) if done else versions.withColumns({"removed": empty, "added": empty})


def _share_of(digests: Column, attempt: int) -> Column:
    return F.filter(digests, lambda d: F.pmod(F.xxhash64(d, F.lit("share"), F.lit(attempt)), F.col("_shares")) == F.col("_share"))


def likeness(left: Column, right: Column, changed: Column) -> Column:
    """Shared paragraphs among all of two versions, from their numbers and the number of differences."""
    shared = (left + right - changed) / 2
    return F.when(shared + changed == 0, 1.0).otherwise(shared / (shared + changed))


def with_next_text(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text", rows_per_range: int = 4000) -> DataFrame:
    """``id``, ``text`` and ``next``: the text of the next higher id; the lowest id follows the highest.

    Ids are cut into ranges of some thousand rows at quantiles. Texts are shuffled once, by range, and each range's
    last row gets the first text of the range after it. NULL texts count as empty.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    ranges = min(2000, rows.count() // rows_per_range + 1)
    cuts = rows.agg(F.percentile_approx("id", [i / ranges for i in range(1, ranges)] or [0.5], 10 * ranges)).first()[0] or []
    rows = rows.withColumn("range", F.size(F.filter(F.array(*[F.lit(c) for c in sorted(set(cuts))]), lambda c: c < F.col("id"))))
    heads = rows.groupBy("range").agg(F.min_by("text", "id").alias("text"))
    order = Window.orderBy("range")  # one row per range
    first = F.first("text").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = heads.select("range", F.coalesce(F.lead("text").over(order), first).alias("head"))
    follow = F.lead("text").over(Window.partitionBy("range").orderBy("id"))
    return rows.withColumn("follow", follow).join(heads, "range").select("id", "text", F.coalesce("follow", "head").alias("next"))


def fingerprint_edits(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document and a version whose last half comes from the next document.

    Returns ``id_column``, ``n_chars`` (long), ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``: the shares of paragraphs in common with the edited version and with
    the next document. Two empty texts are alike. Ids must be unique.
    """
    spark = docs.sparkSession
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.char_length("text") - half), F.substring(F.col("next"), F.lit(1), half))
    rows = with_next_text(docs, id_column=id_column, text=text).withColumn("edited", edited)
    rows = write_and_reopen(rows.select(
        "id", F.char_length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        paragraph_digests(F.col("text")).alias("own"), paragraph_digests(F.col("edited")).alias("edited"),
        paragraph_digests(F.col("next")).alias("next")), fresh_dir(spark, "paragraph_digests"))
    pairs = rows.select("id", F.col("own").alias("left"), F.explode(F.array(
        F.struct(F.lit("edited").alias("what"), F.col("edited").alias("right")),
        F.struct(F.lit("next").alias("what"), F.col("next").alias("right")))).alias("_v")).select("id", "left", "_v.what", "_v.right")
    counts = changed_paragraphs(pairs).groupBy("id", "what").agg(
        F.sum(F.size("left")).alias("left"), F.sum(F.size("right")).alias("right"),
        F.sum(F.size("removed") + F.size("added")).alias("changed"))
    near = counts.select("id", "what", likeness(F.col("left"), F.col("right"), F.col("changed")).alias("near"))
    changes = near.groupBy("id").agg(F.max(F.when(F.col("what") == "edited", F.col("near"))).alias("near_edited"),
                                     F.max(F.when(F.col("what") == "next", F.col("near"))).alias("near_next"))
    return rows.join(changes, "id").select(
        F.col("id").alias(id_column), "n_chars", "edited_sha256", sketch_text(sketch(F.col("own"))).alias("fingerprint"),
        sketch_text(sketch(F.col("edited"))).alias("edited_fingerprint"), "near_edited", "near_next")
