"""Per-holder totals, and how they are moved from owner ids to holder rows.

A holder row is identified by ``(Client_Id, Name, Surname)``.  Holdings are
summed per owner id *before* they meet the holder rows: sums are linear, so
joining the per-owner sums to every holder row of that id and summing again
by ``(Client_Id, Name, Surname)`` gives exactly the totals of joining every
holding to every holder row first, repeated or re-registered ids included.
The partial aggregate collapses a nominee owner with a large share of all
holdings into one row per map task, so no task ever sees that owner's
holdings whole, and the owner join then pairs two narrow, one-row-per-id
sides.  The join's output is hash-partitioned by ``Client_Id``, which already
satisfies the regrouping, so the regrouping adds no shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdmark.functions.money import absolute_change, percentage_of_terms, quotient_terms, round_cents
from holdmark.operators.typing import as_double, wide_columns

MEASURES = ("Market_Value", "Current_Market_Value")
HOLDER_KEY = ("Client_Id", "Name", "Surname")


def sum_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum each measure per key; a sum over no non-null value is NULL."""
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def regroup_by_holder(
    per_owner: DataFrame, holders: DataFrame, measures: Sequence[str], extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Move per-owner sums onto holder rows and sum them per ``(Client_Id, Name, Surname)``.

    ``extra_keys`` (columns of ``per_owner``) refine the groups.  Owners
    without a holder row drop out, as do holder rows without sums.
    """
    owners = holders.select(F.col("Id").alias("_owner_id"), "Name", "Surname")
    joined = per_owner.join(owners, per_owner["Client_Id"] == owners["_owner_id"], "inner")
    return sum_by(joined, (*HOLDER_KEY, *extra_keys), measures)


def client_totals(valued: DataFrame, holders: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Unrounded base and current totals per holder row (and per ``extra_keys``).

    ``valued`` has ``Client_Id``, ``Market_Value`` (base) and
    ``Current_Market_Value`` per holding, before any owner join.
    """
    measures = (*MEASURES, *wide_columns(valued))
    per_owner = sum_by(valued.where(F.col("Client_Id").isNotNull()), ["Client_Id", *extra_keys], measures)
    return regroup_by_holder(per_owner, holders, measures, extra_keys)


def finish_report(totals: DataFrame, keys: Sequence[str] = HOLDER_KEY) -> DataFrame:
    """Round exact totals into the published report, money as doubles.

    The staged rounding is spread over successive projections, so each
    intermediate (rounded total, absolute change) is computed once per row
    and feeds the next step by reference.  Totals with a part that no exact
    amount can hold are rounded in the same steps, as doubles.
    """
    wide = []
    if wide_columns(totals):
        both = F.struct(
            as_double(totals, "Market_Value").alias("base"),
            F.round(as_double(totals, "Current_Market_Value"), 2).alias("current"),
        )
        wide = [F.when(F.coalesce(*wide_columns(totals)).isNotNull(), both).alias("_wide")]
    rounded = totals.select(
        *keys,
        "Market_Value",
        round_cents("Current_Market_Value").alias("Current_Market_Value"),
        *wide,
    )
    changed = rounded.withColumn(
        "Absolute_Assets_Value_Fluctuation",
        absolute_change("Current_Market_Value", "Market_Value"),
    )
    shifted, twice = quotient_terms("Absolute_Assets_Value_Fluctuation", "Market_Value")
    changed = changed.withColumns({"_shifted": shifted, "_twice": twice})
    percentage = percentage_of_terms("Absolute_Assets_Value_Fluctuation", "Market_Value", F.col("_shifted"), F.col("_twice"))
    published = {
        "Market_Value": F.col("Market_Value"),
        "Current_Market_Value": F.col("Current_Market_Value"),
        "Absolute_Assets_Value_Fluctuation": F.col("Absolute_Assets_Value_Fluctuation"),
        "Percentage_Assets_Value_Fluctuation": percentage,
    }
    published = {name: column.cast("double") for name, column in published.items()}
    if wide:
        base, current = F.col("_wide.base"), F.col("_wide.current")
        change = F.round(current - base, 2)
        doubles = (base, current, change, F.round(F.try_divide(change * 100, base), 4))
        published = {
            name: F.when(F.col("_wide").isNull(), exact).otherwise(double)
            for (name, exact), double in zip(published.items(), doubles)
        }
    return changed.select(*keys, *[column.alias(name) for name, column in published.items()])
