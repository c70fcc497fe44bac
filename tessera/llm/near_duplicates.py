"""Similarity join of documents on the Jaccard index of their word shingles, by parity sketches.

Two sets of sizes a and b with Jaccard index t differ in at most ``(a + b) (1 - t) / (1 + t)``
elements. Documents are compared per size band, whose largest sets bound that difference by D. A
set's elements are dealt by hash over more than D blocks, and each block keeps the exclusive or of
its elements' 64-bit hashes. A differing element changes one block only, so two similar sets agree
in at least one block (pigeonhole), and an equality join on blocks finds them.

Blocks without elements agree between unrelated sets and are not joined. Some blocks are added so
that a similar pair agrees in more blocks than either set has empty ones. The few sets with more
empty blocks than that are dealt again with other hash functions.

Shingles of passages that many documents share would fill blocks alike in all of these. As leaving
out the same shingles everywhere cannot make two sets differ more, the most frequent ones (counted over
all documents) are not dealt. A set that this leaves with too many empty blocks also joins on D + 1 of its
other shingles, of which a similar set lacks D at most. Only sets without that many deal all shingles.
Two of these with more than D / 2 others each are similar only if they share one, so they are not
compared for agreeing in frequent shingles.

Equal sets count as one. Within a block value all sets are first compared with the one that shares
most blocks with others, which in a group of near copies is the copied text. Pairs that this leaves
in different components are compared after that, so that a large group costs one comparison each, and
no link between components is lost. Before two sets are compared in full, and before such a further pair
is made at all, the Hamming distance of 512 parity bits, which their difference can't be below, rules most
unrelated pairs out. As large sets differ in more elements than so few bits can tell, 4096 bits then rule out
most of the rest, and only the sets still needed are sent to be compared in full. Differences
obey the triangle inequality: a set far from the copied text is far from all its near copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.hashing import mix, portions, shingles, text_portions, word_hashes
from tessera.operators.relational import broadcast_if_small
from tessera.session import fresh_dir
from tessera.sources.files import write_and_reopen

SHINGLE_WORDS = 5
#: Least similarity in per cent.
SIMILARITY = 80
#: Length of the sketch of a set.
PARITY_BITS = 512
#: Length of the finer sketch, for the pairs that the first one leaves.
FINE_BITS = 4096
_BAND_GROWTH = 1.5
_DEALS = 8
#: Shingles are frequent from one in so many documents on.
_FREQUENT = 1000
_TEXTS_AT_ONCE = 4096


def _bands(size: int, similarity: int) -> list[tuple[int, int]]:
    """The bands that a set of ``size`` joins: (number, most differing elements).

    A band is named by the largest size that the smaller set of a pair may have in it.
    """
    out, band, low, top = [], 0, 1, 1
    while low <= size:
        largest = top * 100 // similarity
        if size <= largest:
            out.append((band, (top + largest) * (100 - similarity) // (100 + similarity)))
        band, low, top = band + 1, top + 1, max(top + 1, int(top * _BAND_GROWTH))
    return out


def block_keys(elements: np.ndarray, frequent: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """The block values of one set of hashed elements that similar sets share at least one of.

    The lowest bit is no part of the value. Two sets that both have it set need not be compared.

    ``frequent`` (sorted) may hold any elements, the same for all sets that are compared.
    """
    out = []
    at = np.searchsorted(frequent, elements)
    known = frequent[np.minimum(at, len(frequent) - 1)] == elements if len(frequent) else np.zeros(len(elements), bool)
    rare = elements[~known]
    for band, most in _bands(len(elements), similarity):
        spare = most // 8 + bool(most)
        blocks = np.uint64(most + 1 + spare)

        def deal(dealt: np.ndarray, first_deal: int, large: bool = False) -> bool:
            """Add blocks until one deal leaves few enough of them empty."""
            for number in range(first_deal, first_deal + _DEALS if len(dealt) else first_deal):
                mixed = np.sort(mix(dealt ^ np.uint64(number * 0x9E3779B97F4A7C15 & (1 << 64) - 1)))
                block = (mixed >> np.uint64(32)) * blocks >> np.uint64(32)
                first = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
                parity = np.bitwise_xor.reduceat(mix(mixed), first)
                value = mix(parity + mix(block[first] + np.uint64((4 * band * _DEALS + number) << 32)))
                out.append(value & ~np.uint64(1) | np.uint64(large))
                if int(blocks) - len(first) <= spare:
                    return True
            return False

        if not deal(rare, 0):
            out.append(mix(rare[:most + 1] + mix(np.array([band], np.uint64))) & ~np.uint64(1))
            if len(rare) <= most:
                deal(elements, _DEALS, 2 * len(rare) > most)
    return np.concatenate(out) if out else elements


def _set_id(elements: np.ndarray) -> int:
    return int(mix(np.bitwise_xor.reduce(mix(elements + np.uint64(1))) + mix(elements).sum(dtype=np.uint64)[None])[0])


def _each_set(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    hashes, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    for end, count in zip(ends, counts):
        yield shingles(hashes[end - count:end], width)


def _signed(values) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), _signed(np.concatenate([np.empty(0, np.uint64), *rows])))


def _add_counts(counts: list[np.ndarray], found: np.ndarray, sets: int, before: int) -> list[np.ndarray]:
    """``counts`` (shingles, their number of sets, and the number of sets before their first) with more ``sets`` added.

    ``found`` holds the shingles of all these sets and is sorted in place.

    A shingle is dropped once less than one in ``4 * _FREQUENT`` sets since its first has it. So no number falls short by
    more than that share of all sets, and few shingles are held at a time.
    """
    known, times, first = counts
    found.sort()

    def count(wanted: np.ndarray) -> np.ndarray:
        return np.searchsorted(found, wanted, "right") - np.searchsorted(found, wanted)

    times = times + count(known)
    kept = times * 4 * _FREQUENT >= before + sets - first
    more = -(-sets // (4 * _FREQUENT)) - 1  # a new shingle must be found again so often
    fresh = np.setdiff1d(found[more:][found[more:] == found[:max(0, len(found) - more)]], known)
    return [np.concatenate([known[kept], fresh]), np.concatenate([times[kept], count(fresh)]),
            np.concatenate([first[kept], np.full(len(fresh), before)])]


def document_sets(docs: DataFrame, id_column: str, text: str, width: int) -> DataFrame:
    """``id``, ``n_shingles`` and ``set_id`` (a content hash of the shingle set) of every row.

    The last rows of each task also list the shingles that are frequent among all texts of the task (``common``), and
    how many of these have them (``times``).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows, columns = [np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)], 0, []
        for batch in portions(batches, _TEXTS_AT_ONCE):
            if columns:
                none = _lists([np.empty(0, np.uint64)] * len(columns[0]))
                yield pa.RecordBatch.from_arrays([*columns, none, none], names)
            found, sizes, ids = [], [], []
            for portion in text_portions([batch], 1):
                sets = list(_each_set(portion.column(1), width))
                found.append(np.concatenate(sets))
                sizes += map(len, sets)
                ids += [_set_id(s) if len(s) else 0 for s in sets]
            counts = _add_counts(counts, np.concatenate(found), len(ids), rows)
            rows += len(ids)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), _signed(ids)]
        if columns:
            common = counts[1] * 2 * _FREQUENT >= rows
            lists = [_lists(np.array_split(c[common].astype(np.uint64), len(columns[0]))) for c in counts[:2]]
            yield pa.RecordBatch.from_arrays([*columns, *lists], names)

    names = ["id", "n_shingles", "set_id", "common", "times"]
    return docs.select(F.col(id_column).cast("long").alias("id"), text).mapInArrow(
        run, "id long, n_shingles long, set_id long, common array<long>, times array<long>")


def _listed_shingles(members: DataFrame, documents: int) -> DataFrame:
    """``shingle`` and ``times`` from the lists in the rows of ``document_sets``.

    Nearly every shingle is frequent among a few texts. So the lists of small tasks are first added up over some thousand
    documents. Then each task leaves out an equal share of what a shingle's number may fall short by, one in
    ``4 * _FREQUENT`` of all documents. A task that happens to get few rows so gives few shingles, not all of them.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for batch in batches:
            lists.append(tuple(column.flatten().to_numpy() for column in batch.columns))
        found, at = np.unique(np.concatenate([common for common, _ in lists]), return_inverse=True)
        times = np.bincount(at, np.concatenate([times for _, times in lists]), len(found)).astype(np.int64)
        kept = times * 4 * _FREQUENT * tasks >= documents
        yield pa.RecordBatch.from_arrays([pa.array(found[kept]), pa.array(times[kept])], ["shingle", "times"])

    lists = members.select("common", "times").coalesce(max(1, documents // (2 * _TEXTS_AT_ONCE)))
    tasks = lists.rdd.getNumPartitions()
    return lists.mapInArrow(add_up, "shingle long, times long")


def frequent_shingles(members: DataFrame, *, least: int = 5, most: int = 20_000) -> np.ndarray:
    """Sorted hashes of the most frequent shingles of all documents, from the rows of ``document_sets``.

    The lists leave out less than one in a thousand documents of a shingle's number. So all shingles that two in a thousand
    documents have are found, and none that less than one in a thousand has. Beyond ``most``, the less frequent ones are
    dealt like any other, which costs time but no links.
    """
    documents = members.count()
    enough = max(least, -(-documents // _FREQUENT))
    top = (_listed_shingles(members, documents).groupBy("shingle").agg(F.sum("times").alias("n"))
           .where(F.col("n") >= enough).orderBy(F.desc("n"), "shingle").limit(most))
    return np.sort(np.array([r["shingle"] for r in top.collect()], np.int64).view(np.uint64))


def _set_blocks(docs: DataFrame, text: str, width: int, similarity: int, frequent: np.ndarray) -> DataFrame:
    """``set_id``, ``key``, ``large``: the block values of every set, given once per task for equal sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in text_portions(batches, 0):
            ids, keys = [], []
            for elements in _each_set(batch.column(0), width):
                if len(elements) and (own := _set_id(elements)) not in seen:
                    seen.add(own)
                    ids.append(own)
                    keys.append(block_keys(elements, frequent, similarity))
            yield pa.RecordBatch.from_arrays([_signed(ids), _lists(keys)], ["set_id", "keys"])

    found = docs.select(text).mapInArrow(run, "set_id long, keys array<long>")
    return found.select("set_id", F.explode("keys").alias("key")).select(
        "set_id", F.shiftright("key", 1).alias("key"), (F.col("key").bitwiseAND(1) == 1).alias("large"))


def _shingle_lists(docs: DataFrame, width: int) -> DataFrame:
    """``node``, ``elements`` (all shingle hashes), ``n``, ``parity`` and ``fine`` (bits) from ``node`` and ``text``."""
    def sketch(elements: np.ndarray, bits: int) -> np.ndarray:
        at = (elements >> np.uint64(65 - bits.bit_length())).astype(np.int64)
        return np.packbits(np.bincount(at, minlength=bits) & 1).view(np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_portions(batches, 1):
            sets = list(_each_set(batch.column(1), width))
            sketches = [_lists([sketch(s, bits) for s in sets]) for bits in (PARITY_BITS, FINE_BITS)]
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(sets), pa.array(map(len, sets), pa.int64()), *sketches],
                                             ["node", "elements", "n", "parity", "fine"])

    return docs.select("node", "text").mapInArrow(
        run, "node long, elements array<long>, n long, parity array<long>, fine array<long>")


def _joined(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in columns]), side)
    return pairs


def _distance(sketch: str) -> Column:
    """The number of bits in which the sketches of a pair differ."""
    return F.aggregate(F.zip_with(f"a_{sketch}", f"b_{sketch}", lambda x, y: F.bit_count(x.bitwiseXOR(y)).cast("long")),
                       F.lit(0).cast("long"), lambda x, y: x + y)


def _bounded(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` with both sizes and ``least``, a lower bound of the number of differing elements."""
    return write_and_reopen(_joined(pairs, sets, "n", "parity").select("a", "b", "a_n", "b_n", _distance("parity").alias("least")),
                            fresh_dir(pairs.sparkSession, "bounded_pairs"))


def _close(bounded: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The rows ``a``, ``b`` of ``bounded`` that neither sizes nor sketches rule out."""
    def possible(least: Column) -> Column:
        return (100 + similarity) * least <= (100 - similarity) * (F.col("a_n") + F.col("b_n"))

    left = bounded.where(possible(F.col("least")) & (100 * F.least("a_n", "b_n") >= similarity * F.greatest("a_n", "b_n")))
    return write_and_reopen(_joined(left, sets, "fine").where(possible(_distance("fine"))).select("a", "b"),
                            fresh_dir(bounded.sparkSession, "close_pairs"))


def _similar(bounded: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The rows ``a``, ``b`` of ``bounded`` whose sets have at least the given Jaccard index."""
    close = _close(bounded, sets, similarity)
    needed = close.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = sets.join(broadcast_if_small(needed), "node", "left_semi")
    both = F.size(F.array_intersect("a_elements", "b_elements"))
    size = F.size("a_elements") + F.size("b_elements")
    found = _joined(close, sets, "elements").where(100 * both >= similarity * (size - both)).select("a", "b")
    return write_and_reopen(found, fresh_dir(bounded.sparkSession, "similar_pairs"))


def near_duplicate_groups(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text",
                          width: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Group documents linked by shingle sets with a Jaccard index of ``similarity`` per cent or more.

    Returns ``id_column``, ``n_shingles`` and ``component_id`` (the smallest id reachable over
    links), one row per input row. A text of fewer than ``width`` words is one shingle. NULL texts
    and texts without words have no shingles and stand alone. Ids must be integers without NULL.
    """
    spark = docs.sparkSession
    members = write_and_reopen(document_sets(docs, id_column, text, width), fresh_dir(spark, "shingle_sets"))
    nodes = members.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("node"))

    per_key = Window.partitionBy("key")
    frequent = frequent_shingles(members)
    shared = (_set_blocks(docs, text, width, similarity, frequent)
              .withColumn("low", F.min("set_id").over(per_key)).withColumn("high", F.max("set_id").over(per_key))
              .withColumn("size", F.count(F.lit(1)).over(per_key))
              .withColumn("all_large", F.min("large").over(per_key)).where("low != high AND NOT all_large")
              .select("key", "set_id", "size", "large"))
    shared = write_and_reopen(shared, fresh_dir(spark, "shared_blocks"))

    wanted = shared.select("set_id").distinct().join(nodes, "set_id").select("set_id", "node")
    wanted = write_and_reopen(wanted, fresh_dir(spark, "compared_sets"))
    texts = docs.select(F.col(id_column).cast("long").alias("node"), F.col(text).alias("text")).join(
        broadcast_if_small(wanted.select("node")), "node", "left_semi")
    elements = write_and_reopen(_shingle_lists(texts, width), fresh_dir(spark, "compared_shingles"))

    central = shared.groupBy("set_id").agg(F.sum("size").alias("weight")).join(wanted, "set_id")
    placed = shared.select("key", "set_id", "large").distinct().join(central, "set_id").select(
        "key", "node", "large", F.max(F.struct("weight", "node")).over(per_key)["node"].alias("hub"))
    placed = write_and_reopen(placed, fresh_dir(spark, "placed_blocks"))
    tried = _bounded(placed.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct(), elements)
    links = _similar(tried, elements, similarity)

    # beyond this difference from the hub, a set can't be similar to anything that is similar to the hub
    reach = (100 - similarity) * (similarity * (F.col("a_n") + F.col("b_n")) + 200 * F.col("b_n"))
    far = tried.where(similarity * (100 + similarity) * F.col("least") > reach)
    standing = links.withColumn("standing", F.lit("similar")).unionByName(far.select("a", "b", F.lit("far").alias("standing")))
    placed = placed.join(standing.select(F.col("a").alias("node"), F.col("b").alias("hub"), "standing"), ["node", "hub"], "left").select(
        "key", "node", "large", F.when(F.col("node") == F.col("hub"), "similar").otherwise(F.coalesce("standing", F.lit("near"))).alias("standing"))

    def still_split(rows: DataFrame, links: DataFrame) -> DataFrame:
        """The rows of block values whose sets are in several components."""
        grouped = rows.join(connected_components(links), "node", "left").select(
            "key", "node", "large", "standing", F.coalesce("component", "node").alias("component"))
        ends = F.min("component").over(per_key), F.max("component").over(per_key)
        return write_and_reopen(grouped.withColumns({"low": ends[0], "high": ends[1]}).where("low != high").drop("low", "high"),
                                fresh_dir(spark, "split_blocks"))

    # sets near a hub but not similar to it try one of its near copies per block value, then the rest
    split = still_split(placed, links)
    one = F.min(F.when(F.col("standing") == "similar", F.struct(F.xxhash64("key", "node"), "node"))).over(per_key)["node"]
    second = split.withColumn("b", one).where("standing = 'near' AND node != b").select(F.col("node").alias("a"), "b").distinct()
    second = _bounded(second, elements)
    links = links.unionByName(_similar(second, elements, similarity))
    tried = tried.unionByName(second)
    split = still_split(split.drop("component"), links)

    words = [F.get("parity", i).alias(f"parity{i}") for i in range(PARITY_BITS // 64)]
    split = write_and_reopen(split.join(elements.select("node", "n", *words), "node"), fresh_dir(spark, "sketched_blocks"))

    def across(left: DataFrame, right: DataFrame, *more: Column) -> DataFrame:
        """The pairs of sets in different components that share a block value and that their sketches don't rule out."""
        size, least = F.col("l.n") + F.col("r.n"), F.lit(0)
        for i in range(len(words)):
            least = least + F.bit_count(F.col(f"l.parity{i}").bitwiseXOR(F.col(f"r.parity{i}")))
        possible = (100 + similarity) * least <= (100 - similarity) * size
        both = left.alias("l").join(right.alias("r"), reduce(Column.__and__, more, (F.col("l.key") == F.col("r.key")) & (
            F.col("l.component") != F.col("r.component")) & ~(F.col("l.large") & F.col("r.large")) & possible))
        return both.select(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b"))

    others = (across(split.where("standing != 'similar'"), split.where("standing != 'similar'"), F.col("l.node") < F.col("r.node"))
              .unionByName(across(split.where("standing = 'near'"), split.where("standing = 'similar'"))).distinct()
              .join(tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti"))
    links = links.unionByName(_similar(_bounded(others, elements), elements, similarity))

    found = connected_components(links)
    groups = nodes.join(found, "node", "left").select("set_id", F.coalesce("component", "node").alias("component"))
    return members.join(groups, "set_id", "left").select(
        F.col("id").alias(id_column), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"))
