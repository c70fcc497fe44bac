"""Running totals, trailing means and neighbour lookups over a distributed order.

Built on :func:`tessera.operators.ordered.ordered_positions`, so a global order or a hot
partition key never runs in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ordered import ordered_positions

# Money is summed as a wide decimal so totals do not depend on summation order or partitioning.
MONEY = "decimal(38,10)"
_LARGE = 1e18


def exact_sum(c: Column) -> Column:
    """Sum of a double column computed exactly in decimal, returned as a double."""
    return F.sum(c.cast(MONEY)).cast("double")


def amount_sums(c: Column, name: str) -> list[Column]:
    """Two sums that can be added up in any order and give :func:`total_amount`: ``{name}`` is exact, and
    ``{name}_rest`` has the amounts that no decimal holds (infinite ones, or of ``_LARGE`` and more)."""
    usual = F.abs(c) < _LARGE
    return [F.sum(F.when(usual, c.cast(MONEY))).alias(name), F.sum(F.when(~usual, c)).alias(f"{name}_rest")]


def total_amount(name: str) -> Column:
    """The double that both sums of :func:`amount_sums` make, NULL if there were no amounts."""
    exact, rest = F.col(name).cast("double"), F.col(f"{name}_rest")
    return F.coalesce(exact + rest, exact, rest)


def running_total(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                  value: str, *, pos_name: str, run_name: str, total_name: str | None = None,
                  **kw) -> DataFrame:
    """1-based position and inclusive running sum of ``value`` in ``order_by`` order."""
    out = ordered_positions(df, partition_by, order_by, {"v": F.col(value).cast(MONEY)},
                            prefix="_rt_", **kw)
    out = (out.withColumnRenamed("_rt_pos", pos_name)
           .withColumn(run_name, F.col("_rt_run_v").cast("double")))
    if total_name:
        out = out.withColumn(total_name, F.col("_rt_total_v").cast("double"))
    return out.drop("_rt_run_v", "_rt_total_v", "_rt_count")


def trailing_frame(df: DataFrame, partition_by: Sequence[str], pos: str, size: int,
                   carry: Sequence[str], values: Sequence[str], rows_per_bucket: int = 100_000) -> DataFrame:
    """Gather, for each row, the ``values`` of itself and the ``size - 1`` rows before it.

    ``pos`` numbers the rows of a partition without gaps. Runs of ``rows_per_bucket`` positions form
    a bucket each, and the last ``size - 1`` rows of a bucket also go to the next one, so a window per
    bucket sees all it needs and a hot partition is spread over many. Returns ``partition_by``,
    ``pos``, the ``carry`` columns, and ``{v}_lag{i}`` for i in 0..size-1 (NULL when that earlier
    row does not exist).
    """
    def bucket(position: Column) -> Column:
        return F.floor(position / rows_per_bucket)

    names = list(dict.fromkeys([*partition_by, pos, *carry, *values]))
    rows = df.select(*names, F.explode(F.array_distinct(F.array(
        bucket(F.col(pos)), bucket(F.col(pos) + (size - 1))))).alias("_bucket"))
    earlier = Window.partitionBy(*partition_by, "_bucket").orderBy(pos)
    lags = {f"{v}_lag{i}": F.lag(v, i).over(earlier) if i else F.col(v) for v in values for i in range(size)}
    return rows.withColumns(lags).where(F.col("_bucket") == bucket(F.col(pos))).select(
        *dict.fromkeys([*partition_by, pos, *carry]), *lags)
