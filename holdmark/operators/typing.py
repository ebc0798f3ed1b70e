"""Typing of delivered holdings and quotes.

One output row per input row, repeats kept; a bad field becomes NULL and
never drops or fails its row.  Money stays an exact ``AMOUNT`` decimal here;
jobs turn it into a double only when they publish it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdmark.functions.parsing import parse_amount, parse_iso_date, parse_number, parse_wide_amount
from holdmark.schemas import PRICE, WIDE


def type_holdings(raw: DataFrame) -> DataFrame:
    """Holdings with ``Market_Value`` as an exact amount and ``Date_Market_Value`` as a date.

    ``Id``, ``Client_Id`` and ``Asset`` pass through unchanged: kinds are not
    trimmed or re-cased, because the valuation compares them as exact text.
    Numbers too long for an exact amount are in ``Wide_Value`` instead, as doubles.
    """
    return raw.select(
        F.col("Id").cast("bigint").alias("Id"),
        F.col("Client_Id").cast("bigint").alias("Client_Id"),
        F.col("Asset"),
        parse_amount("Market_Value").alias("Market_Value"),
        parse_iso_date("Date_Market_Value").alias("Date_Market_Value"),
        parse_wide_amount("Market_Value").alias(WIDE["Market_Value"]),
    )


def wide_columns(df: DataFrame) -> list[str]:
    """The columns of ``df`` that carry what exact amounts can't hold."""
    return [c for c in WIDE.values() if c in df.columns]


def as_double(df: DataFrame, name: str) -> Column:
    """An exact column of ``df`` as a double, with its wide part, if there is one, added in."""
    exact = F.col(name).cast("double")
    if WIDE.get(name) not in df.columns:
        return exact
    wide = F.col(WIDE[name])
    return F.when(wide.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + wide)


def as_doubles(df: DataFrame, *names: str) -> DataFrame:
    """``df`` with these exact columns published as doubles, and without the columns of their wide parts."""
    return df.withColumns({n: as_double(df, n) for n in names}).drop(*WIDE.values())


def type_quotes(raw: DataFrame) -> DataFrame:
    """Quotes with ``Date`` as a date, ``Stock_Price`` as an exact amount and the rate as a double.

    ``News`` passes through with its case kept.
    """
    return raw.select(
        parse_iso_date("Date").alias("Date"),
        F.col("Stock_Price").try_cast(PRICE).alias("Stock_Price"),
        F.col("News"),
        parse_number("Interest_Rate").alias("Interest_Rate"),
    )


def holdings_as_doubles(raw: DataFrame) -> DataFrame:
    """Holdings typed for publishing: like :func:`type_holdings`, but numbers of any length become doubles."""
    return raw.select(
        F.col("Id").cast("bigint").alias("Id"),
        F.col("Client_Id").cast("bigint").alias("Client_Id"),
        "Asset",
        parse_number("Market_Value").alias("Market_Value"),
        parse_iso_date("Date_Market_Value").alias("Date_Market_Value"),
    )


def quotes_as_doubles(raw: DataFrame) -> DataFrame:
    """Quotes typed for publishing: like :func:`type_quotes`, with prices of any size as doubles."""
    return raw.select(
        parse_iso_date("Date").alias("Date"),
        F.col("Stock_Price").cast("double").alias("Stock_Price"),
        "News",
        parse_number("Interest_Rate").alias("Interest_Rate"),
    )
