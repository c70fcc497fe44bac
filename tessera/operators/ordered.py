"""Ordered computations that stay parallel: positions, running sums, order statistics.

``Window.partitionBy(p).orderBy(o)`` sends every row of one partition key to one task, and a
window without a partition key sends the whole table to one task. Neither survives a hot key or
a billion-row global order. The helpers here instead:

1. store the rows once in the order of ``(partition keys, order keys)``, range by range, each with
   its range and its place there (later steps read this copy, never the source);
2. count rows and sum values per block, the rows of one partition key in one range;
3. turn places into positions, and sums within blocks into running sums, with the totals of the
   earlier blocks of the same partition key (at most ``#partition keys + #ranges`` rows).

Spark cuts as many ranges as ``spark.sql.shuffle.partitions`` says, so that setting is what to raise
for larger tables. A hot partition key spans many ranges, so it is spread over many tasks. All work is
expressed with built-in DataFrame operations and stays inside the JVM.

Inputs that the optimizer estimates as small take a plain window or aggregate instead, which saves the
stored copy. Both ways give equal values, so the estimate decides about speed only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import fresh_dir
from tessera.sources.files import write_and_reopen

SMALL_ROWS = 4_000_000
_ESTIMATE_MARGIN = 20
#: ``monotonically_increasing_id`` keeps the row's place in its range in this many low bits.
_PLACE_BITS = 33


def estimated_rows(df: DataFrame) -> int | None:
    """Upper-bound row estimate from the optimizer's size statistics (no job is run)."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        rows = stats.rowCount()
        if rows.isDefined():
            return int(str(rows.get()))
        size = int(str(stats.sizeInBytes()))
        width = max(8, int(df._jdf.schema().defaultSize()))
        return size // width + 1
    except Exception:
        return None


def is_small(df: DataFrame, rows: int = SMALL_ROWS) -> bool:
    """True when the optimizer's estimate (with a margin for compression) is within ``rows``.
    Runs no job; an unknown estimate counts as large."""
    est = estimated_rows(df)
    # size statistics come from compressed files and undercount rows, hence the margin
    return est is not None and est * _ESTIMATE_MARGIN <= rows


def store_in_order(df: DataFrame, keys: Sequence[str], *, num_ranges: int | None = None, prefix: str = "_") -> DataFrame:
    """``df`` written in ascending order of the columns ``keys`` (NULLs first) and read again.

    Adds ``{prefix}row`` (long), which ascends in that order, and ``{prefix}range``, the number of
    the range that a row was written in. ``num_ranges`` fixes their count.
    """
    order = [F.col(k).asc_nulls_first() for k in keys]
    ranged = df.repartitionByRange(*([num_ranges] if num_ranges else []), *order).sortWithinPartitions(*order)
    stored = write_and_reopen(ranged.withColumn(f"{prefix}row", F.monotonically_increasing_id()),
                              fresh_dir(df.sparkSession, "ordered"))
    return stored.withColumn(f"{prefix}range", F.shiftright(f"{prefix}row", _PLACE_BITS))


def _added(df: DataFrame, run: str, before: str) -> Column:
    """The sum of two nullable sums, NULL only where both are."""
    a, b, dtype = F.col(run), F.col(before), df.schema[run].dataType
    if isinstance(dtype, T.DecimalType) and dtype.precision == 38:
        # one digit less on each side leaves room for the carry, so that the scale is kept
        narrow = T.DecimalType(37, min(dtype.scale, 37))
        a, b = a.cast(narrow), b.cast(narrow)
    return F.coalesce(a + b, a, b).cast(dtype)


def ordered_positions(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                      sums: Mapping[str, Column] | None = None, *, prefix: str = "_",
                      num_ranges: int | None = None, small: bool | None = None) -> DataFrame:
    """Add the 1-based position of each row within its partition in ascending ``order_by``
    order, running (inclusive) sums and partition totals.

    Adds ``{prefix}pos``, ``{prefix}count`` (partition size) and, for each ``name`` in ``sums``,
    ``{prefix}run_{name}`` and ``{prefix}total_{name}``. Order keys sort ascending with NULLs
    first; pass ``-x`` or an ``isNull`` flag first for other orders. Rows with fully equal keys
    get consecutive positions in an unspecified order. Partition keys may be NULL (one group).

    ``small`` says whether a plain window will do; None asks the optimizer's estimate
    (:func:`is_small`). ``num_ranges`` asks for that many ranges.
    """
    sums, p = dict(sums or {}), prefix
    order = [f"{p}o{i}" for i in range(len(order_by))]
    values = {name: f"{p}v_{name}" for name in sums}
    x = df.withColumns(dict(zip(order, order_by)) | {values[name]: expr for name, expr in sums.items()})
    if num_ranges is None and (is_small(x) if small is None else small):
        whole = Window.partitionBy(*partition_by)
        sorted_rows = whole.orderBy(*[F.col(c).asc_nulls_first() for c in order])
        so_far = sorted_rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cols = {f"{p}pos": F.row_number().over(sorted_rows).cast("long"), f"{p}count": F.count(F.lit(1)).over(whole)}
        for name, value in values.items():
            cols[f"{p}run_{name}"] = F.sum(value).over(so_far)
            cols[f"{p}total_{name}"] = F.sum(value).over(whole)
        return x.withColumns(cols).drop(*order, *values.values())

    rows = store_in_order(x, [*partition_by, *order], num_ranges=num_ranges, prefix=p).drop(*order)
    block = [f"{p}range", *partition_by]
    blocks = rows.groupBy(*block).agg(F.count(F.lit(1)).alias("n"), F.min(f"{p}row").alias("first"),
                                      *[F.sum(v).alias(f"sum_{name}") for name, v in values.items()])
    whole = Window.partitionBy(*partition_by)
    before = whole.orderBy(f"{p}range").rowsBetween(Window.unboundedPreceding, -1)
    block_keys = [f"{p}b{i}" for i in range(len(block))]
    offsets = blocks.select(
        *[F.col(c).alias(k) for c, k in zip(block, block_keys)],
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias(f"{p}shift"),
        F.sum("n").over(whole).alias(f"{p}count"),
        *[F.sum(f"sum_{name}").over(before).alias(f"{p}before_{name}") for name in sums],
        *[F.sum(f"sum_{name}").over(whole).alias(f"{p}total_{name}") for name in sums])
    if not partition_by:
        offsets = F.broadcast(offsets)  # one row per range
    if sums:
        so_far = Window.partitionBy(*block).orderBy(f"{p}row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        rows = rows.withColumns({f"{p}run_{name}": F.sum(v).over(so_far) for name, v in values.items()})
    same = F.lit(True)
    for c, k in zip(block, block_keys):
        same = same & F.col(c).eqNullSafe(F.col(k))
    out = rows.join(offsets, same)
    runs = {f"{p}run_{name}": _added(out, f"{p}run_{name}", f"{p}before_{name}") for name in sums}
    out = out.withColumns({f"{p}pos": F.col(f"{p}row") + F.col(f"{p}shift")} | runs)
    return out.select(*df.columns, f"{p}pos", f"{p}count",
                      *[f"{p}{kind}_{name}" for name in sums for kind in ("run", "total")])


def exact_quantiles(df: DataFrame, group_by: Sequence[str], value: str,
                    probs: Mapping[str, float], *, count_name: str = "n",
                    num_ranges: int | None = None, small: bool | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics (position
    ``q * (n - 1)``, 0-based), per group, over non-NULL values.

    Values are first counted per ``(group, value)`` (map-side combined), then cumulative counts
    come from :func:`ordered_positions`, so neither a hot group nor a large distinct-value set
    lands in one task. Returns one row per group that has a non-NULL value, with ``count_name``
    and one double column per entry of ``probs``.

    ``small`` says whether Spark's ``percentile`` will do, which gives the same values (a caller
    that sized the data further up, before joins the optimizer cannot size, passes it down);
    None asks the optimizer's estimate (:func:`is_small`).
    """
    v = F.col(value).cast("double")
    if num_ranges is None and small is None:
        small = is_small(df)
    if num_ranges is None and small:
        # small input: Spark's exact percentile aggregate gives the same interpolated values
        pct = F.percentile(v, [float(q) for q in probs.values()])
        agg = (df.where(F.col(value).isNotNull() & ~F.isnan(v)).groupBy(*group_by)
               .agg(F.count(F.lit(1)).alias(count_name), pct.alias("_pq")))
        return agg.select(*group_by, count_name,
                          *[F.col("_pq")[i].alias(name) for i, name in enumerate(probs)])
    counted = (df.where(F.col(value).isNotNull() & ~F.isnan(v))
               .groupBy(*group_by, F.col(value).cast("double").alias("_qv"))
               .agg(F.count(F.lit(1)).alias("_qw")))
    found = weighted_quantiles(counted, group_by, "_qv", ["_qw"], probs, num_ranges=num_ranges, small=small)
    return found.select(*group_by, F.col("_qw").alias(count_name), *[F.col(f"{name}_qw").alias(name) for name in probs])


def weighted_quantiles(counted: DataFrame, group_by: Sequence[str], value: str, weights: Sequence[str],
                       probs: Mapping[str, float], *, num_ranges: int | None = None, small: bool | None = None) -> DataFrame:
    """Exact quantiles as in :func:`exact_quantiles`, from counted values, for several counts at once.

    ``counted`` has one row per group and ``value`` with its number of rows in each of the columns
    ``weights``, so that overlapping parts of the data share one ordered pass. Returns, per group, the sum
    of each weight under its name, and ``{quantile}{weight}`` per entry of ``probs``.
    """
    v = F.col(value)
    if num_ranges is None and (is_small(counted) if small is None else small):
        at = [float(q) for q in probs.values()]
        found = counted.groupBy(*group_by).agg(*[F.sum(w).alias(w) for w in weights],
                                               *[F.percentile(v, at, F.col(w)).alias(f"_pq{w}") for w in weights])
        return found.select(*group_by, *weights, *[F.col(f"_pq{w}")[i].alias(f"{name}{w}") for w in weights for i, name in enumerate(probs)])
    pos = ordered_positions(counted, group_by, [v], {w: F.col(w) for w in weights}, prefix="_q_", num_ranges=num_ranges, small=small)
    keep, aggs = F.lit(False), []
    for w in weights:
        n = F.col(f"_q_total_{w}")
        end = F.col(f"_q_run_{w}")  # rows with a value up to this one
        start = end - F.col(w)      # rows with a smaller value
        aggs.append(F.max(n).alias(w))
        for name, q in probs.items():
            r = (n - 1) * F.lit(float(q))
            lo, hi = F.floor(r), F.ceil(r)
            c_lo = (start <= lo) & (lo < end)
            c_hi = (start <= hi) & (hi < end)
            keep = keep | c_lo | c_hi
            aggs += [F.max(F.when(c_lo, v)).alias(f"_lo_{name}{w}"),
                     F.max(F.when(c_hi, v)).alias(f"_hi_{name}{w}"),
                     F.max(r).alias(f"_at_{name}{w}")]
    picked = pos.where(keep).groupBy(*group_by).agg(*aggs)
    cols = [F.col(g) for g in group_by] + [F.col(w) for w in weights]
    for w in weights:
        for name in probs:
            low, high, at = F.col(f"_lo_{name}{w}"), F.col(f"_hi_{name}{w}"), F.col(f"_at_{name}{w}")
            # weighted as ``percentile`` does it, so that the last digits agree
            between = (F.ceil(at) - at) * low + (at - F.floor(at)) * high
            cols.append(F.when(low == high, low).otherwise(between).alias(f"{name}{w}"))
    return picked.select(*cols)
