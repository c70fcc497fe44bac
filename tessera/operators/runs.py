"""Runs of neighbouring rows: sessions between silences, spells of an unchanged value.

A run ends where a row and the one before it, in time order within their key, are ``apart``. Rows are cut
into ranges of ``(key, start)`` first and merged within each range, so that a key with very many rows is
spread over tasks. What a range could not know, whether its first run goes on from the range before, is
settled afterwards on the merged runs alone, with the same rule.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ordered import is_small, store_in_order


def _merge(rows: DataFrame, within: Sequence[str], start: str, apart: Callable[[Column], Column],
           merged: Mapping[str, Column]) -> DataFrame:
    in_order = Window.partitionBy(*within).orderBy(start)
    before = F.lag(F.struct(*rows.columns)).over(in_order)
    begins = rows.withColumn("_before", before).withColumn(
        "_begins", F.when(F.col("_before").isNull() | apart(F.col("_before")), 1).otherwise(0))
    run = F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (begins.withColumn("_run", run).groupBy(*within, "_run")
            .agg(*[c.alias(name) for name, c in merged.items()]).drop("_run"))


def merge_runs(rows: DataFrame, keys: Sequence[str], start: str, apart: Callable[[Column], Column],
               merged: Mapping[str, Column], *, small: bool | None = None, num_ranges: int | None = None) -> DataFrame:
    """Merge the rows of each key into runs, in ascending order of ``start``.

    ``apart`` says whether the current row begins a new run, given the row before it as a struct.
    ``merged`` names all columns besides ``keys`` and how a run gets them from its rows, ``start`` among
    them. They must be aggregates that can be applied to their own results (sums, not counts), because
    runs are merged twice. A key has at most one row per ``start``.

    ``small`` says whether each key's rows fit one task, which saves a stored copy; None asks the
    optimizer's estimate. The result is the same.
    """
    if num_ranges is None and (is_small(rows) if small is None else small):
        return _merge(rows, keys, start, apart, merged)
    ranges = store_in_order(rows, [*keys, start], num_ranges=num_ranges).drop("_row")
    return _merge(_merge(ranges, ["_range", *keys], start, apart, merged).drop("_range"), keys, start, apart, merged)
