"""A Merkle manifest of a data set: one digest per row, hash trees over them, and proofs.

Every group of rows has a ternary hash tree over its leaves, and the roots of all groups have one of
their own. A tree is stored as blocks, the aligned subtrees of ``BLOCK_HEIGHT`` levels: the roots of a
stage's blocks are the leaves of the next stage, until one block holds the rest. Inside a block the
nodes lie in van Emde Boas order: the tree is cut at half its height, the upper part comes first, then
the lower parts one after another, each laid out in the same way. A path from leaf to root so touches
few stretches of memory at every block size, and a node's place follows from its depth and number alone.

No task sees more than one block. A group of any size is spread over its blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordered import ordered_positions
from tessera.session import fresh_dir
from tessera.sources.files import write_and_reopen

ARITY = 3
BLOCK_HEIGHT = 5
_BLOCK_LEAVES = ARITY ** BLOCK_HEIGHT
_DIGEST_BYTES = 32
_PATH = "array<struct<before: string, after: string>>"
_BLOCKS = "tree string, block long, n long, leaves int, nodes binary, digest binary"


def row_digest(values: Sequence[Column]) -> Column:
    """The SHA-256 of the values' texts as lower-case hex.

    Each value counts as its length in UTF-8 bytes, a colon and its text, a NULL as ``-``, so that
    values can't run into each other.
    """
    def piece(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(piece, values)).cast("binary"), 256)


def _digest(text: str) -> bytes:
    return hashlib.sha256(text.encode()).digest()


def _nodes(levels: int) -> int:
    return (ARITY ** levels - 1) // (ARITY - 1)


def address(depth: int, index: int, levels: int) -> int:
    """The place of node ``index`` (from 0, left to right) at ``depth`` in a stored tree of ``levels`` levels."""
    start = 0
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        levels -= upper
        below = ARITY ** (depth - upper)
        start += _nodes(upper) + index // below * _nodes(levels)
        depth, index = depth - upper, index % below
    return start


@cache
def _places(levels: int) -> list[list[int]]:
    return [[address(depth, i, levels) for i in range(ARITY ** depth)] for depth in range(levels)]


def _height(leaves: int) -> int:
    """Levels above ``leaves`` nodes until a single one remains."""
    height = 0
    while leaves > 1:
        leaves, height = -(-leaves // ARITY), height + 1
    return height


def build_tree(leaves: Sequence[bytes], height: int) -> bytes:
    """The stored nodes of the tree over ``leaves``; places without a node are zero."""
    places, nodes, level = _places(height + 1), bytearray(_DIGEST_BYTES * _nodes(height + 1)), list(leaves)
    for depth in range(height, -1, -1):
        for place, digest in zip(places[depth], level):
            nodes[place * _DIGEST_BYTES:(place + 1) * _DIGEST_BYTES] = digest
        if depth:
            level = [_digest(b"".join(level[i:i + ARITY]).hex()) for i in range(0, len(level), ARITY)]
    return bytes(nodes)


def siblings(nodes: str, height: int, leaves: int, index: int) -> list[tuple[str, str]]:
    """What stands before and after each node on the way from leaf ``index`` to the root, all as hex text."""
    places, found, width = _places(height + 1), [], 2 * _DIGEST_BYTES
    for depth in range(height, 0, -1):
        first = index - index % ARITY
        run = [nodes[p * width:(p + 1) * width] for p in places[depth][first:min(first + ARITY, leaves)]]
        found.append(("".join(run[:index - first]), "".join(run[index - first + 1:])))
        index, leaves = index // ARITY, -(-leaves // ARITY)
    return found


def fold(leaf: str, path: Sequence[tuple[str, str]]) -> str:
    """The root that follows from a leaf and its siblings, as hex text."""
    for before, after in path:
        leaf = hashlib.sha256(f"{before}{leaf}{after}".encode()).hexdigest()
    return leaf


def _block_height(entries: int) -> int:
    """The height of the blocks over ``entries`` nodes of one tree and stage."""
    return BLOCK_HEIGHT if entries > _BLOCK_LEAVES else _height(entries)


def _build_block(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("at")
    leaves, n = rows["digest"].to_pylist(), rows["n"][0].as_py()
    nodes = build_tree(leaves, _block_height(n))
    values = [key[0].as_py(), key[1].as_py(), n, len(leaves), nodes, nodes[:_DIGEST_BYTES]]
    names = ["tree", "block", "n", "leaves", "nodes", "digest"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
    return pa.table([pa.array([v], t) for v, t in zip(values, types)], names=names)


def _block_number(at: str) -> Column:
    return F.expr(f"{at} DIV {_BLOCK_LEAVES}")


def _store_trees(entries: DataFrame, folder: str) -> list[DataFrame]:
    """Store the blocks over ``entries`` (``tree, at, n, digest``), one table per stage from the leaves up."""
    stages: list[DataFrame] = []
    most = entries.agg(F.max("n")).first()[0] or 0
    while True:
        blocks = (entries.select("tree", "at", "n", "digest", _block_number("at").alias("block"))
                  .groupBy("tree", "block").applyInArrow(_build_block, _BLOCKS))
        stages.append(write_and_reopen(blocks, f"{folder}/stage{len(stages)}"))
        if most <= _BLOCK_LEAVES:
            return stages
        most = -(-most // _BLOCK_LEAVES)
        entries = stages[-1].where(F.col("n") > _BLOCK_LEAVES).select(
            "tree", F.col("block").alias("at"), F.expr(f"(n + {_BLOCK_LEAVES - 1}) DIV {_BLOCK_LEAVES}").alias("n"), "digest")


def _tops(stages: Sequence[DataFrame]) -> DataFrame:
    """``tree`` and the root ``digest`` of every tree."""
    return reduce(DataFrame.unionByName, [stage.where(F.col("n") <= _BLOCK_LEAVES).select("tree", "digest") for stage in stages])


_PATHS = pa.schema([("tree", pa.string()), ("at", pa.int64()), ("top", pa.string()),
                    ("above", pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))])


def _leaf_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The path of each of a block's leaves: its siblings in the block, then those above the block's root."""
    for batch in batches:
        for block in batch.to_pylist():
            height, nodes, first = _block_height(block["n"]), block["nodes"].hex(), block["block"] * _BLOCK_LEAVES
            yield pa.RecordBatch.from_pylist(
                [{"tree": block["tree"], "at": first + i, "top": block["top"],
                  "above": [{"before": b, "after": a} for b, a in siblings(nodes, height, block["leaves"], i)] + block["above"]}
                 for i in range(block["leaves"])], _PATHS)


def _paths(blocks: DataFrame) -> DataFrame:
    return blocks.select("tree", "block", "n", "leaves", "nodes", "top", "above").mapInArrow(
        _leaf_paths, f"tree string, at long, top string, above {_PATH}")


def _with_paths(stages: Sequence[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """The lowest stage's blocks with ``top``, the root of their tree, and the siblings ``above`` theirs.

    The DataFrame ``above`` says what stands above the root of each ``tree``; without it, nothing does.
    """
    found: DataFrame | None = None
    for stage in reversed(stages):
        blocks = stage.where(F.col("n") <= _BLOCK_LEAVES).withColumn("top", F.lower(F.hex("digest")))
        blocks = blocks.withColumn("above", F.array().cast(_PATH)) if above is None else blocks.join(above, "tree")
        if found is not None:
            higher = _paths(found).withColumnRenamed("at", "block")
            blocks = blocks.unionByName(stage.where(F.col("n") > _BLOCK_LEAVES).join(higher, ["tree", "block"]))
        found = blocks
    return found


def _prove_block(leaves: pa.Table, blocks: pa.Table) -> pa.Table:
    """Proof and folded root of every leaf of one block."""
    proofs, folded, tops = [], [], []
    for block in blocks.to_pylist():
        height, nodes = _block_height(block["n"]), block["nodes"].hex()
        above = [(pair["before"], pair["after"]) for pair in block["above"]]
        for at, claimed in zip(leaves["at"].to_pylist(), leaves["claimed"].to_pylist()):
            path = siblings(nodes, height, block["leaves"], at % _BLOCK_LEAVES) + above
            proofs.append(hashlib.sha256("".join(map("".join, path)).encode()).hexdigest())
            folded.append(fold(claimed.hex(), path))
            tops.append(block["top"])
    out = leaves.select(["id", "digest"])
    for name, values in (("subroot", tops), ("proof_sha256", proofs), ("folded_root", folded)):
        out = out.append_column(name, pa.array(values, pa.string()))
    return out


def prove_rows(rows: DataFrame, group: Column, order: str, digest: Column, claimed: Column) -> DataFrame:
    """Build the manifest of ``rows`` and check a claimed digest of every row against it.

    ``digest`` and ``claimed`` are lower-case hex: the first makes the trees, the second is what the row is
    taken to be now. Leaves ascend by the integer column ``order`` within ``group``, NULL first, and by
    digest where that is equal; groups ascend by their text, bytewise, NULL first. While a level has several
    nodes, every three consecutive ones (the last run may be shorter) become the digest of their joined hex
    texts.

    Returns, per row, ``order``, ``leaf``, ``subroot`` (of its group), ``root`` (of all), ``proof_sha256`` (of
    the siblings from leaf to root), ``folded_root`` (from the claimed digest and those siblings) and
    ``verified`` (whether that is the root). Repeated rows are leaves of their own. No rows give no rows.
    """
    spark = rows.sparkSession
    folder = fresh_dir(spark, "manifest")
    # a NULL group sorts before the others, whose names begin with a character
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    leaves = write_and_reopen(rows.select(F.col(order).cast("long").alias("id"), tree.alias("tree"), F.unhex(digest).alias("digest"),
                                          F.unhex(claimed).alias("claimed")), f"{folder}/leaves")
    placed = ordered_positions(leaves, ["tree"], [F.col("id"), F.col("digest")], small=False).select(
        "id", "tree", "digest", "claimed", (F.col("_pos") - 1).alias("at"), F.col("_count").alias("n"))
    placed = write_and_reopen(placed, f"{folder}/placed")

    groups = _store_trees(placed, f"{folder}/groups")
    roots = write_and_reopen(_tops(groups).withColumnRenamed("tree", "name"), f"{folder}/roots")
    roots = write_and_reopen(ordered_positions(roots, [], [F.col("name")], small=False).select(
        "name", F.lit("").alias("tree"), "digest", (F.col("_pos") - 1).alias("at"), F.col("_count").alias("n")), f"{folder}/ordered_roots")
    whole = _store_trees(roots, f"{folder}/whole")
    root = _tops(whole).select(F.lower(F.hex("digest"))).first()

    above = roots.select("name", "at").join(_paths(_with_paths(whole)).select("at", "above"), "at")
    above = write_and_reopen(above.select(F.col("name").alias("tree"), "above"), f"{folder}/paths")
    block = ["tree", "block"]
    proved = (placed.withColumn("block", _block_number("at")).groupBy(*block)
              .cogroup(_with_paths(groups, above).groupBy(*block))
              .applyInArrow(_prove_block, "id long, digest binary, subroot string, proof_sha256 string, folded_root string"))
    root = F.lit(root[0] if root else None).cast("string")
    return proved.select(F.col("id").alias(order), F.lower(F.hex("digest")).alias("leaf"), "subroot", root.alias("root"),
                         "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
