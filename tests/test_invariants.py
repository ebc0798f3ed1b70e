"""Invariants over the whole odd table copy: nothing is lost, nothing counted twice."""

import os

from pyspark.sql import functions as F

from holdmark import Rates, fluctuation_report
from holdmark.functions.parsing import parse_iso_date
from holdmark.operators.quality import dropped_holdings
from holdmark.sources import tables


def test_every_holding_is_valued_or_dropped(spark, data_root):
    folder = os.path.join(data_root, "odd")
    holders, quotes = tables.read_holders(spark, folder), tables.read_quotes(spark, folder)
    raw = tables.read_raw_holdings(spark, folder)
    keyed = raw.withColumns(
        {"_owner": F.col("Client_Id"), "_day": parse_iso_date("Date_Market_Value")}
    )
    owners = holders.select(F.col("Id").alias("_id")).distinct()
    days = quotes.select(F.col("Date").alias("_quote_day")).distinct()
    survivors = (
        keyed.join(owners, keyed._owner == owners._id, "left_semi")
        .join(days, keyed._day == days._quote_day, "left_semi")
        .select(*raw.columns)
    )
    dropped = dropped_holdings(holders, raw, quotes).select(*raw.columns)
    # As multisets of whole rows: survivors and dropped rows together are exactly the table.
    together = survivors.unionAll(dropped)
    assert together.count() == raw.count()
    assert raw.exceptAll(together).count() == 0 and together.exceptAll(raw).count() == 0


def test_zero_rates_keep_non_stock_values(spark, data_root):
    folder = os.path.join(data_root, "odd")
    holders, quotes = tables.read_holders(spark, folder), tables.read_quotes(spark, folder)
    holdings = tables.read_holdings(spark, folder).where(F.col("Asset").isin("Savings", "Cars", "Property"))
    report = fluctuation_report(holders, holdings, quotes, "2022-12-12", Rates(0, 0, 0))
    changed = report.where(
        F.col("Market_Value").isNotNull()
        & (F.abs(F.col("Current_Market_Value") - F.round(F.col("Market_Value"), 2)) > 1e-9)
    )
    assert report.count() > 0 and changed.count() == 0


def test_holder_summary_counts_every_valued_row(spark, data_root):
    from holdmark.operators.quality import holder_summary
    from holdmark.plans.report import valued_holdings

    folder = os.path.join(data_root, "odd")
    holders, holdings, quotes = tables.read_holders(spark, folder), tables.read_holdings(spark, folder), tables.read_quotes(spark, folder)
    summary = holder_summary(holders, holdings, quotes)
    valued = valued_holdings(holders, holdings, quotes, "2022-12-12")
    assert summary.select(F.sum("Valued_Holdings")).first()[0] == valued.count()
    unknown = valued.where(~F.coalesce(F.col("Asset").isin("Stocks", "Savings", "Cars", "Property"), F.lit(False)))
    assert summary.select(F.sum("Unknown_Kind_Holdings")).first()[0] == unknown.count()


def test_summing_per_owner_before_the_holder_join_equals_the_naive_plan(spark, data_root):
    from holdmark.plans.report import report_totals, valued_holdings

    folder = os.path.join(data_root, "odd")
    holders, holdings, quotes = tables.read_holders(spark, folder), tables.read_holdings(spark, folder), tables.read_quotes(spark, folder)
    fast = report_totals(holders, holdings, quotes, "2022-12-12")
    naive = (
        valued_holdings(holders, holdings, quotes, "2022-12-12")
        .groupBy("Client_Id", "Name", "Surname")
        .agg(*[F.sum(measure).alias(measure) for measure in fast.columns[3:]])
    )
    assert fast.count() == naive.count() > 0
    assert fast.exceptAll(naive).count() == 0 and naive.exceptAll(fast).count() == 0
