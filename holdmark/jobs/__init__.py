"""Jobs over a folder holding the three tables as Parquet.

Every function here takes ``(spark, folder)``, reads ``holders``,
``holdings`` and ``stock_quotes`` from ``<folder>/<name>.parquet`` and
returns a lazy DataFrame with published column types: money as doubles,
days as integers, dates as dates.  They are the entry points a scheduler
calls; the building blocks live in :mod:`holdmark.operators` and
:mod:`holdmark.plans`.

The delivered snapshot is cut on ``REPORTING_DATE`` and valued with the
default rates, so that is what these jobs use.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdmark.functions import valuation
from holdmark.functions.parsing import as_of_column
from holdmark.operators import aggregation, joins, pricing, quality, registrations
from holdmark.operators.typing import as_doubles, holdings_as_doubles, quotes_as_doubles, type_holdings
from holdmark.plans import report as report_plan
from holdmark.rates import Rates
from holdmark.sources import files, synthetic, tables
from holdmark.sources.storage import new_work_path

# Reporting date of the delivered table snapshot.
REPORTING_DATE = dt.date(2022, 12, 12)
# First day of the quote series.
FIRST_QUOTE_DATE = dt.date(2016, 1, 1)
# Seed of the synthetic data jobs.
GENERATOR_SEED = 42


def _inputs(spark: SparkSession, folder: str):
    return (
        tables.read_holders(spark, folder),
        tables.read_holdings(spark, folder),
        tables.read_quotes(spark, folder),
    )


def series_dates(year: int = 2022) -> list[dt.date]:
    """Month ends of January to November of ``year``, then the reporting date."""
    month_ends = [dt.date(year, m, calendar.monthrange(year, m)[1]) for m in range(1, 12)]
    return month_ends + [REPORTING_DATE]


# --- typing -----------------------------------------------------------------


def read_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Holdings typed: recorded values as numbers, valuation dates as dates, bad text NULL."""
    return holdings_as_doubles(tables.read_raw_holdings(spark, folder))


def type_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes typed: dates as dates, prices and rates as doubles, bad text NULL."""
    return quotes_as_doubles(tables.read_raw_quotes(spark, folder))


# --- joins ------------------------------------------------------------------


def attach_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Holdings paired with their owner's holder rows; text columns as delivered."""
    return joins.attach_owner(tables.read_raw_holdings(spark, folder), tables.read_holders(spark, folder))


def attach_price(spark: SparkSession, folder: str) -> DataFrame:
    """Typed holdings paired with the quotes of their exact valuation day."""
    priced = joins.attach_price(tables.read_holdings(spark, folder), tables.read_quotes(spark, folder))
    return as_doubles(priced, "Market_Value", "Stock_Price")


def project_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Owner and price joins, narrowed to the columns the valuation needs."""
    holders, holdings, quotes = _inputs(spark, folder)
    return as_doubles(joins.project_holdings(holdings, holders, quotes), "Market_Value", "Stock_Price")


# --- valuation steps ----------------------------------------------------------


def current_price(spark: SparkSession, folder: str) -> DataFrame:
    """The quote of the latest quoted day on or before the reporting date."""
    price = pricing.current_price(tables.read_quotes(spark, folder), REPORTING_DATE)
    return as_doubles(price, "Price")


def days_held(spark: SparkSession, folder: str) -> DataFrame:
    """Signed days from each holding's valuation date to the reporting date."""
    holdings = tables.read_holdings(spark, folder)
    days = valuation.days_held(as_of_column(REPORTING_DATE), "Date_Market_Value")
    return holdings.select("Id", "Date_Market_Value", days.alias("Days"))


def _valued(spark: SparkSession, folder: str) -> DataFrame:
    holdings, quotes = tables.read_holdings(spark, folder), tables.read_quotes(spark, folder)
    return report_plan.valued_rows(holdings, quotes, REPORTING_DATE, Rates())


def base_value(spark: SparkSession, folder: str) -> DataFrame:
    """Each priced holding's base value: the day's price for stocks, else the recorded value."""
    return as_doubles(_valued(spark, folder), "Market_Value").select("Id", "Asset", "Date_Market_Value", "Market_Value")


def revalue(spark: SparkSession, folder: str) -> DataFrame:
    """Each priced holding's current value by kind, with its days held and base."""
    valued = as_doubles(_valued(spark, folder), "Market_Value", "Current_Market_Value")
    return valued.select("Id", "Asset", "Days", "Market_Value", "Current_Market_Value")


def valued_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Every holding surviving both joins, with days held, base and current value."""
    holders, holdings, quotes = _inputs(spark, folder)
    valued = report_plan.valued_holdings(holders, holdings, quotes, REPORTING_DATE, Rates())
    return as_doubles(valued, "Market_Value", "Current_Market_Value")


# --- per-holder totals and the report --------------------------------------------


def _totals(spark: SparkSession, folder: str) -> DataFrame:
    holders, holdings, quotes = _inputs(spark, folder)
    return report_plan.report_totals(holders, holdings, quotes, REPORTING_DATE, Rates())


def client_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded base and current totals per holder row."""
    return as_doubles(_totals(spark, folder), "Market_Value", "Current_Market_Value")


def absolute_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per holder row, the current total rounded to cents and its change from the base total."""
    report = aggregation.finish_report(_totals(spark, folder))
    return report.select(*aggregation.HOLDER_KEY, "Current_Market_Value", "Absolute_Assets_Value_Fluctuation")


def percentage_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per holder row, the rounded absolute change as a percentage of the base total."""
    report = aggregation.finish_report(_totals(spark, folder))
    return report.select(*aggregation.HOLDER_KEY, "Percentage_Assets_Value_Fluctuation")


def fluctuation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per holder row: base total, revalued total, absolute and percentage change."""
    holders, holdings, quotes = _inputs(spark, folder)
    return report_plan.fluctuation_report(holders, holdings, quotes, REPORTING_DATE, Rates())


def report_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Per holder row and asset kind: base total, revalued total, absolute and percentage change."""
    holders, holdings, quotes = _inputs(spark, folder)
    return report_plan.fluctuation_report_by_kind(holders, holdings, quotes, REPORTING_DATE, Rates())


def fluctuation_report_series(spark: SparkSession, folder: str) -> DataFrame:
    """The report for each month end of 2022 up to November and for the reporting date."""
    holders, holdings, quotes = _inputs(spark, folder)
    return report_plan.fluctuation_report_series(holders, holdings, quotes, series_dates(), Rates())


def write_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report as header CSV part files to a fresh shared folder and read it back."""
    out = new_work_path(spark, "report")
    files.write_report(fluctuation_report(spark, folder), out)
    return files.read_report(spark, out)


# --- data-quality checks ------------------------------------------------------------


def dropped_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the holdings the report leaves out, each with the first reason it drops, and read them back."""
    dropped = quality.dropped_holdings(
        tables.read_holders(spark, folder),
        tables.read_raw_holdings(spark, folder),
        tables.read_quotes(spark, folder),
    )
    out = new_work_path(spark, "report_dropped")
    dropped.write.parquet(out)
    return spark.read.parquet(out)


def duplicate_holder_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Holder ids on more than one row, with row and name-variant counts."""
    return quality.duplicate_holder_ids(tables.read_holders(spark, folder))


def duplicate_quote_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Quote days on more than one row, with row and distinct-price counts."""
    return quality.duplicate_quote_dates(tables.read_quotes(spark, folder))


def holder_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per holder row: valued holdings, unknown-kind ones, and holdings dropped for date or quote."""
    holders, holdings, quotes = _inputs(spark, folder)
    return quality.holder_summary(holders, holdings, quotes)


def unknown_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Kind texts the valuation does not know, with their holding counts."""
    return quality.unknown_kinds(tables.read_raw_holdings(spark, folder))


def unreadable_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Texts that typing can't read as the number or date they should be, with their row counts."""
    return quality.unreadable_fields(tables.read_raw_holdings(spark, folder), tables.read_raw_quotes(spark, folder))


def double_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Full names under different holder ids that are equal or one typing slip apart."""
    return registrations.double_registrations(tables.read_holders(spark, folder))


def implausible_values(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded values so far from others of their kind that a typing slip is likely."""
    return quality.implausible_values(read_holdings(spark, folder))


# --- synthetic data ---------------------------------------------------------------


def generate_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """As many synthetic holdings as the folder's holdings table has rows.

    Owners are drawn from the folder's holders and dates from the span of
    its quote series, ending on the reporting date.
    """
    holdings_rows = tables.read_raw_holdings(spark, folder).count()
    return synthetic.generate_holdings(
        spark,
        holdings_rows,
        GENERATOR_SEED,
        tables.read_holders(spark, folder),
        tables.read_raw_quotes(spark, folder),
        REPORTING_DATE,
    )


def generate_holders(spark: SparkSession, folder: str) -> DataFrame:
    """As many synthetic holders as the folder's holders table has rows.

    Names come from the default word lists; with more holders than name
    pairs, pairs repeat in a seeded order.
    """
    holder_rows = tables.read_holders(spark, folder).count()
    return synthetic.generate_holders(spark, holder_rows, GENERATOR_SEED, allow_repeats=True)


def generated_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report over synthetic holdings generated against the folder's holders and quotes."""
    holders = tables.read_holders(spark, folder)
    quotes = tables.read_quotes(spark, folder)
    holdings = type_holdings(generate_holdings(spark, folder))
    return report_plan.fluctuation_report(holders, holdings, quotes, REPORTING_DATE, Rates())
