"""Sets whose members overlap most, such as shows with the same viewers.

Two sets have members in common only if some member belongs to both, so pairs are counted member by
member. A member's pairs grow with the square of its sets. They are dealt out in blocks, and the few
members with the most sets of all ("wide" ones, such as a test account that has seen everything) are left
out of the counting of pairs. What they add follows from which of them each set has: sets that have the same wide members
form a kind, and a kind can only contribute its smallest sets to anyone's best list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ordered import ordered_positions
from tessera.operators.relational import broadcast_if_small
from tessera.session import fresh_dir
from tessera.sources.files import write_and_reopen

#: Members with more sets than this are wide, but at most ``WIDE_MEMBERS`` of them.
WIDE_SETS = 2_000
WIDE_MEMBERS = 8
#: A member's pairs are made in blocks of about the square of this.
_BLOCK = 500


def _pair_counts(rows: DataFrame) -> DataFrame:
    """``a, b, shared`` for all sets ``a < b`` with common members, from distinct ``member, item, n`` (the member's sets)."""
    blocks = F.expr(f"1 + n DIV {_BLOCK}").cast("int")
    left = rows.select("member", F.col("item").alias("a"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    right = rows.select("member", F.col("item").alias("b"), F.pmod(F.xxhash64("item"), blocks).cast("int").alias("block"))
    return left.join(right, ["member", "block"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))


def _best(pairs: DataFrame, top: int) -> DataFrame:
    """The ``top`` rows of each ``item`` by similarity, then common members, then the other set's place."""
    ranked = F.row_number().over(Window.partitionBy("item").orderBy(F.col("similarity").desc(), F.col("common").desc(), "other"))
    return pairs.withColumn("rank", ranked).where(F.col("rank") <= top)


def _similarity(common: Column, size: Column, other_size: Column) -> Column:
    return common / (size + other_size - common)


def most_overlapping(rows: DataFrame, member: str, item: str, *, top: int = 10, least_common: int = 2,
                     wide_sets: int = WIDE_SETS, wide_members: int = WIDE_MEMBERS, names: Sequence[str] = ("rank", "related", "common", "similarity"),
                     ) -> DataFrame:
    """For each value of ``item``, the ``top`` others whose sets of ``member`` overlap most with its own.

    Two items are related if they have ``least_common`` members or more in common (at least 2). Their
    similarity is that number divided by the members that at least one of them has. Best come those with the
    highest similarity, then with more common members, then in ascending order. Repeated rows count once;
    rows with a NULL don't count. Returns ``item`` and the four columns ``names``; items without relations
    have no row. The settings for wide members change the work, never the result.
    """
    if least_common < 2:
        raise ValueError("a single common member can't be required")
    spark = rows.sparkSession
    folder = fresh_dir(spark, "overlap")
    member_of = rows.select(F.col(member).alias("member"), F.col(item).alias("name")).where(
        "member IS NOT NULL AND name IS NOT NULL").distinct()
    member_of = write_and_reopen(member_of, f"{folder}/members")
    sizes = member_of.groupBy("name").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= least_common)
    # numbered in ascending order, so that numbers stand for names in all that follows
    items = write_and_reopen(ordered_positions(sizes, [], [F.col("name")]).select("name", F.col("_pos").alias("item"), "size"), f"{folder}/items")
    lookup = broadcast_if_small(items)
    numbered = write_and_reopen(member_of.join(lookup.select("name", "item"), "name").select("member", "item"), f"{folder}/numbered")

    wide_count = numbered.groupBy("member").agg(F.count(F.lit(1)).alias("n"))
    wide = [row.member for row in wide_count.where(F.col("n") > wide_sets).orderBy(F.col("n").desc(), "member").limit(wide_members).collect()]
    is_wide = F.col("member").isin(wide) if wide else F.lit(False)
    usual = numbered.where(~is_wide).join(broadcast_if_small(wide_count), "member")
    pairs = _pair_counts(usual)

    # which wide members each item has, as an array of their numbers
    places = F.array_position(F.lit(wide), F.col("member")) if wide else F.lit(0)
    kinds = numbered.where(is_wide).groupBy("item").agg(F.sort_array(F.collect_set(places)).alias("kind"))
    about = write_and_reopen(items.join(kinds, "item", "left").select(
        "item", "size", F.coalesce("kind", F.array().cast("array<bigint>")).alias("kind")), f"{folder}/kinds")
    sized = broadcast_if_small(about)

    def of(side: str) -> DataFrame:
        return sized.select(F.col("item").alias(side), F.col("size").alias(f"{side}_size"), F.col("kind").alias(f"{side}_kind"))

    common = F.col("shared") + F.size(F.array_intersect("a_kind", "b_kind"))
    if not wide:
        pairs = pairs.where(F.col("shared") >= least_common)
    found = pairs.join(of("a"), "a").join(of("b"), "b").withColumn("common", common).where(F.col("common") >= least_common)
    both_ways = F.inline(F.array(*[F.struct(F.col(x).alias("item"), F.col(y).alias("other"), "common",
                                            _similarity(F.col("common"), F.col("a_size"), F.col("b_size")).alias("similarity"))
                                   for x, y in (("a", "b"), ("b", "a"))]))
    best = _best(found.select(both_ways), top)
    if wide:
        # of a kind, only the smallest sets can be among an item's best, unless they are found above anyway
        smallest = F.row_number().over(Window.partitionBy("kind").orderBy("size", "item"))
        offered = about.where(F.size("kind") >= least_common).withColumn("place", smallest).where(F.col("place") <= top + 1)
        offered = offered.select(F.col("kind").alias("b_kind"), F.col("item").alias("other"), F.col("size").alias("b_size"))
        kind_pairs = about.select(F.col("kind").alias("a_kind")).distinct().join(
            F.broadcast(offered), F.size(F.array_intersect("a_kind", "b_kind")) >= least_common)  # at most top + 1 per kind
        through_wide = about.join(F.broadcast(kind_pairs), F.col("kind") == F.col("a_kind")).where("item != other").select(
            "item", "other", F.size(F.array_intersect("a_kind", "b_kind")).cast("long").alias("common"), "size", "b_size")
        through_wide = through_wide.withColumn("similarity", _similarity(F.col("common"), F.col("size"), F.col("b_size")))
        together = best.drop("rank").unionByName(through_wide.drop("size", "b_size"))
        best = _best(together.groupBy("item", "other").agg(F.max("common").alias("common"), F.max("similarity").alias("similarity")), top)
    named = best.join(lookup.select("item", F.col("name").alias("_item")), "item").join(
        lookup.select(F.col("item").alias("other"), F.col("name").alias("_other")), "other")
    columns = (F.col("rank"), F.col("_other"), F.col("common"), F.col("similarity"))
    return named.select(F.col("_item").alias(item), *[c.alias(name) for c, name in zip(columns, names)])
