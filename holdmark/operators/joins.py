"""The two inner equi-joins of the valuation.

Holdings meet their owner on ``Client_Id = Id`` and the quote of their
valuation day on ``Date_Market_Value = Date``.  Both joins are plain inner
joins: NULL keys never match, repeated keys on either side multiply rows,
and a holding without owner or without a quote on its exact day drops out.

The owner join must bring each holding together with its holder rows.  A
nominee owner may hold a large share of all holdings, so the join splits
such hot owners over several tasks (see :mod:`holdmark.operators.skew`)
instead of sending all their holdings to one task.

The quote side is one row per quoted day and stays small however many
holdings there are, so Spark's size-checked broadcast (the static estimate,
and AQE's runtime statistics) turns that join into a map-side hash join;
beyond the threshold Spark falls back to a sort-merge join on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdmark.operators.skew import split_hot_join
from holdmark.operators.typing import wide_columns


def attach_owner(holdings: DataFrame, holders: DataFrame, split_hot_owners: bool = True) -> DataFrame:
    """Each holding paired with every holder row whose ``Id`` equals its ``Client_Id``.

    Returns ``Asset_Id, Client_Id, Name, Surname, Asset, Market_Value,
    Date_Market_Value`` with the holding's columns as given.  With
    ``split_hot_owners`` off the join is a plain equi-join, which saves the
    hot-owner count when the owners are known not to be skewed.
    """
    owners = holders.select(F.col("Id").alias("_owner_id"), "Name", "Surname")
    if split_hot_owners:
        joined = split_hot_join(holdings, owners, "Client_Id", "_owner_id", "inner")
    else:
        joined = holdings.join(owners, holdings["Client_Id"] == owners["_owner_id"], "inner")
    return joined.select(
        F.col("Id").alias("Asset_Id"),
        "Client_Id",
        "Name",
        "Surname",
        "Asset",
        "Market_Value",
        "Date_Market_Value",
        *wide_columns(joined),
    )


def attach_price(holdings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each typed holding, of every kind, paired with the quotes of its valuation day.

    Exact day only, no nearest earlier quote.  Adds ``Stock_Price``; the
    quote's other columns are not carried.
    """
    days = quotes.select(F.col("Date").alias("_quote_day"), "Stock_Price")
    joined = holdings.join(days, holdings["Date_Market_Value"] == days["_quote_day"], "inner")
    return joined.drop("_quote_day")


def project_holdings(
    holdings: DataFrame, holders: DataFrame, quotes: DataFrame, split_hot_owners: bool = True
) -> DataFrame:
    """Owner join then price join, narrowed to the columns the valuation needs."""
    owned = attach_owner(holdings, holders, split_hot_owners)
    priced = attach_price(owned, quotes)
    return priced.select(
        "Name",
        "Surname",
        "Asset_Id",
        "Client_Id",
        "Asset",
        "Market_Value",
        "Date_Market_Value",
        "Stock_Price",
        *wide_columns(priced),
    )
