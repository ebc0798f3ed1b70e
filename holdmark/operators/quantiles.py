"""Exact quantiles per group without sorting a group in one task.

A sketch gives two values between which the quantile is sure to lie.  All rows are then
counted: those below as one number, those between per value.  Only these few values are
put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A sketched rank is off by one in so many rows at most.
ACCURACY = 10_000


def exact_quantiles(values: DataFrame, group: str, value: str, quarters: Sequence[int]) -> DataFrame:
    """For each group and each of ``quarters`` (1 to 3), the smallest value that at least so many quarters of the rows don't exceed.

    Returns ``group``, ``Quarter`` and ``Quantile``.  NULL values are left out.
    """
    known = values.where(F.col(value).isNotNull()).select(F.col(group).alias("_group"), F.col(value).alias("_value"))
    edges = [min(max(q / 4 + side * 2 / ACCURACY, 0.0), 1.0) for q in quarters for side in (-1, 1)]
    sketched = known.groupBy("_group").agg(
        F.count(F.lit(1)).alias("_rows"), F.percentile_approx("_value", edges, ACCURACY).alias("_edges")
    )
    between = F.array(
        *[
            F.struct(F.lit(q).alias("quarter"), F.get("_edges", F.lit(2 * i)).alias("low"), F.get("_edges", F.lit(2 * i + 1)).alias("high"))
            for i, q in enumerate(quarters)
        ]
    )
    ranges = sketched.select("_group", "_rows", F.explode(between).alias("_range"))
    # As many ranges as there are groups and quarters; Spark broadcasts them if they are few.
    counted = (
        known.join(ranges, "_group")
        .where(F.col("_value") <= F.col("_range.high"))
        .groupBy("_group", "_rows", "_range.quarter", F.when(F.col("_value") >= F.col("_range.low"), F.col("_value")).alias("_value"))
        .count()
    )
    so_far = F.sum("count").over(
        Window.partitionBy("_group", "quarter").orderBy(F.asc_nulls_first("_value")).rowsBetween(Window.unboundedPreceding, 0)
    )
    reached = counted.withColumn("_reached", so_far).where((F.col("_reached") * 4 >= F.col("quarter") * F.col("_rows")) & F.col("_value").isNotNull())
    return reached.groupBy(F.col("_group").alias(group), F.col("quarter").alias("Quarter")).agg(F.min("_value").alias("Quantile"))
