"""Today's price of the instrument, read from the quote series by date.

The price "as of" a reporting date is the quote of the latest quoted day on
or before that date; when that day carries several rows, the highest
non-null price wins, and when all of them are NULL the price is NULL (no
fallback to an earlier day).  File order is never relied on.

``max(struct(Date, Stock_Price))`` expresses exactly that rule, because
structs compare field by field and NULL sorts lowest, and it runs as a
partial/final aggregate.  The jobs use it as a scalar subquery, which Spark
runs once and inlines as a value: no join and nothing collected by hand.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdmark.functions.parsing import DateLike, as_of_column, to_date_value


def _latest_quote(quotes: DataFrame, as_of: Column) -> Column:
    """Aggregate: struct(Date, Stock_Price) of the latest day not after ``as_of``."""
    return F.max(F.when(F.col("Date") <= as_of, F.struct("Date", "Stock_Price")))


def current_price(quotes: DataFrame, as_of: DateLike = None) -> DataFrame:
    """One row ``Price_Date, Price``; both NULL when no quote lies on or before ``as_of``.

    ``quotes`` must be typed; ``Price`` keeps the quotes' price type.
    """
    latest = quotes.select(_latest_quote(quotes, as_of_column(as_of)).alias("_latest"))
    return latest.select(
        F.col("_latest.Date").alias("Price_Date"),
        F.col("_latest.Stock_Price").alias("Price"),
    )


def current_price_value(quotes: DataFrame, as_of: DateLike = None) -> Column:
    """Today's price as a scalar-subquery column, usable in any other DataFrame."""
    return quotes.select(_latest_quote(quotes, as_of_column(as_of))["Stock_Price"]).scalar()


def prices_as_of(quotes: DataFrame, dates: Sequence[DateLike]) -> Column:
    """Prices as of each of several reporting dates, found in one pass over the quotes.

    Returns a scalar-subquery column holding an array of
    ``struct(As_Of, Price)``, one element per date in the order given.
    """
    days = [to_date_value(d) for d in dates]
    if not days or any(d is None for d in days):
        raise ValueError("prices_as_of needs explicit dates")
    latest = [_latest_quote(quotes, F.lit(d))["Stock_Price"] for d in days]
    pairs = [
        F.struct(F.lit(d).alias("As_Of"), price.alias("Price")) for d, price in zip(days, latest)
    ]
    return quotes.select(F.array(*pairs)).scalar()


def daily_prices(quotes: DataFrame) -> DataFrame:
    """``Date, Stock_Price`` for every day from the first priced quote to the last.

    A day without a price takes that of the latest day before it.  The result
    has one row per calendar day, however many holdings there are.
    """
    priced = quotes.where(F.col("Date").isNotNull() & F.col("Stock_Price").isNotNull())
    highest = priced.groupBy("Date").agg(F.max("Stock_Price").alias("Stock_Price"))
    day_before_next = F.date_sub(F.lead("Date").over(Window.orderBy("Date")), 1)
    ranges = highest.withColumn("_last", F.coalesce(day_before_next, "Date"))
    return ranges.select(F.explode(F.sequence("Date", "_last")).alias("Date"), "Stock_Price")


def attach_latest_price(df: DataFrame, quotes: DataFrame, day: str = "Date_Market_Value") -> DataFrame:
    """Every row with the ``Stock_Price`` in force on its ``day``; NULL before the first price."""
    last_day = quotes.where(F.col("Stock_Price").isNotNull()).select(F.max("Date")).scalar()
    prices = daily_prices(quotes).withColumnRenamed("Date", "_price_day")
    keyed = df.withColumn("_day", F.when(F.col(day).isNotNull(), F.least(F.col(day), last_day)))
    return keyed.join(prices, F.col("_day") == F.col("_price_day"), "left").drop("_day", "_price_day")
