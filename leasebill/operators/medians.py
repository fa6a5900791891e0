"""Exact medians of large groups.

Values are counted in narrow ranges first. Only the one or two ranges that hold
the middle of a group are then put in order, so no task sorts a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(df: DataFrame, group: list[str], value: str, width: int, out: str) -> DataFrame:
    """The median of the whole numbers in ``value`` for each ``group``: the mean of the middle two when there is
    an even number. Null values do not count. ``width`` is the size of a range."""
    rows = df.where(F.col(value).isNotNull()).select(*group, F.col(value).alias("_v"), F.floor(F.col(value) / width).alias("_range"))
    ranges = rows.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    placed = (ranges.withColumn("_below", F.coalesce(F.sum("_n").over(upto), F.lit(0)))
              .withColumn("_all", F.sum("_n").over(Window.partitionBy(*group))))
    first, second = F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1")
    middle = placed.where((F.col("_below") < second) & (F.col("_below") + F.col("_n") >= first)).drop("_n")
    in_order = Window.partitionBy(*group, "_range").orderBy("_v")
    return (rows.join(middle, [*group, "_range"]).withColumn("_place", F.col("_below") + F.row_number().over(in_order))
            .where((F.col("_place") == first) | (F.col("_place") == second))
            .groupBy(*group).agg(F.avg(F.col("_v").cast("double")).alias(out)))
