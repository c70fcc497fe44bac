"""Walking trees stored as adjacency lists ``(id, parent_id)``.

The walk is a breadth-first loop of joins between the current frontier and the child table.
Every level is worked out once and stored in the shared folder, so lineage (and
the cost of recomputation after a lost executor) stays bounded however deep the tree is.
Rows under a missing parent or inside a cycle are never reached from a root and are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import fresh_dir
from tessera.sources.files import write_and_reopen


def tree_paths(nodes: DataFrame, id_col: str, parent_col: str, label_col: str, *,
               sep: str = " > ", max_depth: int | None = None
               ) -> DataFrame:
    """Depth (roots 0) and label path from the root for every node reachable from a root
    (a node whose parent is NULL). Returns ``(id, depth, path)``."""
    folder = fresh_dir(nodes.sparkSession, "tree_levels")
    edges = nodes.select(F.col(id_col).alias("_id"), F.col(parent_col).alias("_parent"),
                         F.col(label_col).alias("_label"))
    frontier = edges.where(F.col("_parent").isNull()).select(
        "_id", F.lit(0).alias("depth"), F.col("_label").alias("path"))
    frontier = write_and_reopen(frontier, f"{folder}/level0")
    levels = [frontier]
    depth = 0
    while True:
        if max_depth is not None and depth >= max_depth:
            break
        nxt = (edges.where(F.col("_parent").isNotNull())
               .join(frontier.select(F.col("_id").alias("_pid"), "depth", "path"),
                     F.col("_parent") == F.col("_pid"), "inner")
               .select("_id", (F.col("depth") + 1).alias("depth"),
                       F.concat(F.col("path"), F.lit(sep), F.col("_label")).alias("path")))
        # the next join and the final union read the stored level
        nxt = write_and_reopen(nxt, f"{folder}/level{depth + 1}")
        if nxt.isEmpty():
            break
        levels.append(nxt)
        frontier = nxt
        depth += 1
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select(F.col("_id").alias(id_col), F.col("depth").cast("int").alias("depth"), "path")
