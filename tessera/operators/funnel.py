"""How far each user gets in an ordered series of steps, with any other events in between."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def funnel_depth(events: DataFrame, user: str, time: str, step: Column, steps: int, *, slice_unit: str = "HOUR") -> DataFrame:
    """``user`` and ``depth``, the number of ``steps`` passed one after another at strictly rising times.

    ``step`` is a row's step from 1; rows without one don't matter, nor do repeated rows. Users whose
    only steps come out of order have depth 0.

    A user's time is cut into slices. Each slice works out by itself where it takes a user who enters it
    with none, one, two ... steps done; a user's slices are then applied in order. So the rows of a user
    with very many events are spread over tasks, and only one short row per slice meets the others.
    """
    rows = events.select(F.col(user).alias("_user"), F.col(time).alias("_time"), step.alias("_step")).where(
        "_user IS NOT NULL AND _time IS NOT NULL AND _step IS NOT NULL")
    rows = rows.withColumn("_slice", F.date_trunc(slice_unit, "_time"))
    within = Window.partitionBy("_user", "_slice")
    # at{i}: when a user who enters with i steps done has passed `passed` more, NULL if never; to{i}: steps done at the end
    rows = rows.withColumns({f"_at{i}": F.min(F.when(F.col("_step") == i + 1, F.col("_time"))).over(within) for i in range(steps)})
    rows = rows.withColumns({f"_to{i}": F.when(F.col(f"_at{i}").isNotNull(), i + 1).otherwise(i) for i in range(steps)})
    for passed in range(2, steps + 1):
        starts = range(steps - passed + 1)
        rows = rows.withColumns({f"_at{i}": F.min(F.when((F.col("_step") == i + passed) & (F.col("_time") > F.col(f"_at{i}")),
                                                         F.col("_time"))).over(within) for i in starts})
        rows = rows.withColumns({f"_to{i}": F.when(F.col(f"_at{i}").isNotNull(), i + passed).otherwise(F.col(f"_to{i}")) for i in starts})
    slices = rows.groupBy("_user", "_slice").agg(*[F.max(f"_to{i}").alias(f"_to{i}") for i in range(steps)])
    leads_to = F.array(*[f"_to{i}" for i in range(steps)], F.lit(steps))
    in_order = F.sort_array(F.collect_list(F.struct("_slice", leads_to.alias("leads_to"))))
    per_user = slices.groupBy("_user").agg(in_order.alias("_slices"))
    depth = F.aggregate("_slices", F.lit(0), lambda done, part: F.get(part["leads_to"], done))
    return per_user.select(F.col("_user").alias(user), depth.alias("depth"))
