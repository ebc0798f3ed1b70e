"""Schemas and exact numeric types shared by every job.

Text columns stay text until an operator types them, so that a bad cell never
fails or drops a row: it becomes NULL.  Money is carried as fixed-point
decimals inside the jobs and turned into doubles only in the published
columns, so that sums do not depend on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Recorded values: up to 16 integer digits, 6 decimals.
AMOUNT = T.DecimalType(22, 6)
# Quote prices and base values: every BIGINT fits, beside every AMOUNT.
PRICE = T.DecimalType(25, 6)
# Recorded numbers that AMOUNT can't hold exactly are carried beside it as doubles, as are
# their sums: for each money column, the column with that part.
WIDE = {"Market_Value": "Wide_Value", "Current_Market_Value": "Current_Wide_Value"}
# Per-day rates: strictly between -1 and 1, at most 8 decimals.
RATE = T.DecimalType(8, 8)
# Revaluation factor 1 + rate * days: up to 7 integer digits.
FACTOR = T.DecimalType(15, 8)
# Product AMOUNT * FACTOR, and every sum of such values.
VALUE = T.DecimalType(38, 14)

# The four asset kinds the valuation knows, compared as exact text.
STOCKS = "Stocks"
SAVINGS = "Savings"
CARS = "Cars"
PROPERTY = "Property"
RATE_KINDS = (SAVINGS, CARS, PROPERTY)
KNOWN_KINDS = (STOCKS, *RATE_KINDS)

HOLDERS = T.StructType(
    [
        T.StructField("Id", T.LongType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Surname", T.StringType()),
    ]
)

# Holdings as delivered: value and date are text.
RAW_HOLDINGS = T.StructType(
    [
        T.StructField("Id", T.LongType()),
        T.StructField("Client_Id", T.LongType()),
        T.StructField("Asset", T.StringType()),
        T.StructField("Market_Value", T.StringType()),
        T.StructField("Date_Market_Value", T.StringType()),
    ]
)

# Quotes as delivered: one object per day, the rate quoted as text.
RAW_QUOTES = T.StructType(
    [
        T.StructField("Date", T.StringType()),
        T.StructField("Stock_Price", T.LongType()),
        T.StructField("News", T.StringType()),
        T.StructField("Interest_Rate", T.StringType()),
    ]
)

# The quote file is read with every field as text, then typed.
QUOTES_AS_TEXT = T.StructType([T.StructField(f.name, T.StringType()) for f in RAW_QUOTES.fields])

REPORT = T.StructType(
    [
        T.StructField("Client_Id", T.LongType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Surname", T.StringType()),
        T.StructField("Market_Value", T.DoubleType()),
        T.StructField("Current_Market_Value", T.DoubleType()),
        T.StructField("Absolute_Assets_Value_Fluctuation", T.DoubleType()),
        T.StructField("Percentage_Assets_Value_Fluctuation", T.DoubleType()),
    ]
)

REPORT_COLUMNS = tuple(f.name for f in REPORT.fields)
