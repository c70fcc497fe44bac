"""The sales report as of every month end, as if it had been run then.

Each run cleans the rows it covers with their own medians and quartiles, so its amounts are its own too. The
feed is still read and typed only once, however many months there are:

1. values are counted per month, and the counts of all runs, which add up from month to month, go through one
   ordered pass per statistic;
2. most amounts are the same in every run, because neither a filled-in price nor a fence touches them. They
   are summed up per month, and the sums added up. Only the other rows are worked out once per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.numbers import clip, round_half_even
from tessera.operators.ordered import SMALL_ROWS, is_small, weighted_quantiles
from tessera.operators.relational import broadcast_if_small
from tessera.operators.running import MONEY
from tessera.plans.sales import REPORT_SCHEMA, coerce_sales, report_rows, report_store
from tessera.session import fresh_dir
from tessera.sources.files import write_and_reopen
from tessera.sources.snapshots import SnapshotStore
from tessera.sources.tables import read_table

#: How many times the quartiles' distance a value may lie beyond them.
_FENCE = 1.5
_CLIPPED = ("quantity", "unit_price")


def month_end_stamp(day: dt.date) -> str:
    return f"{day:%Y%m%d}_235959"


def _per_run(runs: int, values: dict[str, str]) -> Column:
    """One row per run: its number, and for each of ``values`` the column ``{prefix}{run}``."""
    return F.inline(F.array(*[F.struct(F.lit(r).alias("run"), *[F.col(f"{prefix}{r}").alias(name) for name, prefix in values.items()])
                              for r in range(runs)]))


def _medians(typed: DataFrame, runs: int, small: bool) -> DataFrame:
    """``run, category, median`` of the known prices and ``missing``, the number of rows that need it."""
    known, covered = F.col("unit_price").isNotNull(), lambda r: F.col("first_run") <= r
    counted = typed.groupBy("category", "unit_price").agg(*[F.count_if(covered(r)).alias(f"n{r}") for r in range(runs)])
    counted = write_and_reopen(counted, fresh_dir(typed.sparkSession, "sales_prices"))
    medians = weighted_quantiles(counted.where(known), ["category"], "unit_price", [f"n{r}" for r in range(runs)], {"median": 0.5}, small=small)
    medians = medians.select(F.col("category").alias("priced"), _per_run(runs, {"median": "mediann"}))
    missing = counted.where(~known).select("category", _per_run(runs, {"missing": "n"}))
    return missing.join(medians.withColumnRenamed("run", "priced_run"),
                        F.col("category").eqNullSafe(F.col("priced")) & (F.col("run") == F.col("priced_run")), "left").select(
        "run", "category", "median", "missing")


def _fences(typed: DataFrame, medians: DataFrame, runs: int, small: bool) -> list[dict[str, float | None]]:
    """Per run, the bounds ``{column}_lo`` and ``{column}_hi`` of the values after filling in the medians."""
    counts = [F.col("first_run") <= r for r in range(runs)]
    values = typed.select("first_run", F.inline(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in _CLIPPED])))
    values = values.where(F.col("value").isNotNull()).groupBy("name", "value").agg(*[F.count_if(c).alias(f"n{r}") for r, c in enumerate(counts)])
    filled = medians.where(F.col("median").isNotNull()).groupBy(F.lit("unit_price").alias("name"), F.col("median").alias("value")).agg(
        *[F.sum(F.when(F.col("run") == r, F.col("missing")).otherwise(0)).alias(f"n{r}") for r in range(runs)])
    together = values.unionByName(filled).groupBy("name", "value").agg(*[F.sum(f"n{r}").alias(f"n{r}") for r in range(runs)])
    quartiles = weighted_quantiles(together, ["name"], "value", [f"n{r}" for r in range(runs)], {"q1": 0.25, "q3": 0.75}, small=small)
    bounds: list[dict[str, float | None]] = [{f"{c}_{end}": None for c in _CLIPPED for end in ("lo", "hi")} for _ in range(runs)]
    for row in quartiles.collect():  # one row per clipped column
        for r in range(runs):
            q1, q3 = row[f"q1n{r}"], row[f"q3n{r}"]
            if q1 is not None:
                bounds[r] |= {f"{row.name}_lo": q1 - _FENCE * (q3 - q1), f"{row.name}_hi": q3 + _FENCE * (q3 - q1)}
    return bounds


def _amount(quantity: Column, price: Column) -> Column:
    price = F.when(price < 0, F.lit(0.0)).otherwise(price)
    return round_half_even(quantity * price * (F.lit(1.0) - F.col("discount")), 0)


def _totals(rows: DataFrame, amount: Column, run: str) -> DataFrame:
    return rows.withColumn("amount", amount).groupBy("category", "region", run).agg(
        F.sum(F.col("amount").cast(MONEY)).alias("sum"), F.count("amount").alias("amounts"), F.count(F.lit(1)).alias("rows"))


def month_end_reports(feed: DataFrame) -> DataFrame:
    """``run_id, section, key, value, rank`` of the sales report as of the end of every month in ``feed``.

    A run covers the rows dated up to its month end and all rows without a date. A feed without dates has no runs.
    """
    spark = feed.sparkSession
    folder, small = fresh_dir(spark, "sales_backfill"), is_small(feed, SMALL_ROWS // 2)
    typed = coerce_sales(feed).select(F.last_day("order_date").alias("month"), "category", F.coalesce("region", F.lit("Unknown")).alias("region"),
                                      "quantity", "unit_price", "discount")
    typed = write_and_reopen(typed, f"{folder}/typed")
    months = [row.month for row in typed.where("month IS NOT NULL").select("month").distinct().orderBy("month").collect()]  # one row per month
    if not months:
        return spark.createDataFrame([], REPORT_SCHEMA).select(F.lit("").alias("run_id"), "*")
    runs = len(months)
    typed = typed.withColumn("first_run", F.coalesce(F.array_position(F.lit(months), F.col("month")).cast("int") - 1, F.lit(0)))
    medians = write_and_reopen(_medians(typed, runs, small), f"{folder}/medians")
    bounds = _fences(typed, medians, runs, small)

    # what no run changes: a known price and a known or missing quantity within the tightest fences
    def untouched(name: str) -> Column:
        low, high = ([b[f"{name}_{end}"] for b in bounds if b[f"{name}_{end}"] is not None] for end in ("lo", "hi"))
        return F.col(name).between(max(low), min(high)) if low else F.lit(False)

    same = F.coalesce(untouched("unit_price") & (F.col("quantity").isNull() | untouched("quantity")), F.lit(False))
    fixed = _totals(typed.where(same), _amount(F.col("quantity"), F.col("unit_price")), "first_run")
    fixed = fixed.withColumn("run", F.explode(F.sequence("first_run", F.lit(runs - 1))))

    varying = typed.where(~same).withColumn("run", F.explode(F.sequence("first_run", F.lit(runs - 1))))
    known = medians.select(F.col("run").alias("median_run"), F.col("category").alias("median_category"), "median")
    varying = varying.join(broadcast_if_small(known), (F.col("run") == F.col("median_run"))
                           & F.col("category").eqNullSafe(F.col("median_category")), "left")

    def bound(name: str, end: str) -> Column:
        return F.get(F.array(*[F.lit(b[f"{name}_{end}"]).cast("double") for b in bounds]), F.col("run"))

    def clipped(name: str, value: Column) -> Column:
        return clip(value, bound(name, "lo"), bound(name, "hi"))

    own = _totals(varying, _amount(clipped("quantity", F.col("quantity")),
                                   clipped("unit_price", F.coalesce("unit_price", "median"))), "run")
    cells = fixed.drop("first_run").unionByName(own)
    total = F.sum("sum")
    totals = cells.groupingSets([["run", "category"], ["run", "region"], ["run"]], "run", "category", "region").agg(
        total.alias("_sum"), F.sum("rows").alias("_rows"), F.try_divide(total.cast("double"), F.sum("amounts")).alias("_avg"),
        F.grouping_id().alias("_gid"))
    totals = write_and_reopen(totals, f"{folder}/totals")
    stamp = F.get(F.lit([month_end_stamp(month) for month in months]), F.col("run")).alias("run_id")
    return report_rows(totals, ["run"]).select(stamp, "section", "key", "value", "rank")


def with_changes(reports: DataFrame) -> DataFrame:
    """Add ``change``: each value minus that of the same figure in the run before, NULL where that run lacks it."""
    runs = reports.select("run_id").distinct()
    before = runs.select("run_id", F.lag("run_id").over(Window.orderBy("run_id")).alias("run_before"))  # one row per run
    earlier = F.lag(F.struct("run_id", "value")).over(Window.partitionBy("section", "key").orderBy("run_id"))
    return (reports.withColumn("_earlier", earlier).join(F.broadcast(before), "run_id")
            .withColumn("change", F.when(F.col("_earlier.run_id") == F.col("run_before"), F.col("value") - F.col("_earlier.value")))
            .select("run_id", "section", "key", "value", "rank", "change"))


def sales_report_backfill(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Store the report of every month end under its run id and return all of them with their changes.

    A repeated backfill replaces the runs. Without ``store_root``, they are kept with the other report runs over
    ``data_dir`` (see :func:`tessera.plans.sales.report_store`).
    """
    store = SnapshotStore(spark, store_root) if store_root else report_store(spark, data_dir)
    reports = write_and_reopen(month_end_reports(read_table(spark, data_dir, "sales_feed")), fresh_dir(spark, "month_end_reports"))
    store.write(reports)
    stored = store.read(REPORT_SCHEMA).join(F.broadcast(reports.select("run_id").distinct()), "run_id", "left_semi")  # one row per month
    return with_changes(stored)
