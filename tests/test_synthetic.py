"""Seeded generators: ranges, repeatability at any partition count, and exact formulas."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from holdmark.schemas import KNOWN_KINDS
from holdmark.sources.synthetic import generate_holders, generate_holdings, generate_quotes

AS_OF = dt.date(2022, 12, 12)


def test_holders_are_distinct_pairs(spark):
    df = generate_holders(spark, 100, seed=3)
    rows = df.collect()
    assert [r.Id for r in rows] == list(range(1, 101))
    assert len({(r.Name, r.Surname) for r in rows}) == 100
    with pytest.raises(ValueError):
        generate_holders(spark, 101, seed=3)
    assert generate_holders(spark, 250, seed=3, allow_repeats=True).count() == 250


def test_quotes_count_back_from_as_of(spark):
    rows = generate_quotes(spark, 50, seed=1, as_of=AS_OF, rows_per_partition=7).collect()
    assert [r.Date for r in rows] == [(AS_OF - dt.timedelta(days=i)).isoformat() for i in range(50)]
    assert rows[0].Stock_Price == 50000
    assert all(abs(r.Stock_Price - 50000) <= 1000 * i for i, r in enumerate(rows))
    assert all(-0.005 <= float(r.Interest_Rate) <= 0.045 and len(r.Interest_Rate.split(".")[1]) == 4 for r in rows)
    assert {r.News for r in rows} <= {"Excellent", "Good", "Bad", "Awful"}


def test_holdings_ranges_and_partition_independence(spark):
    holders = generate_holders(spark, 40, seed=5)
    quotes = generate_quotes(spark, 30, seed=5, as_of=AS_OF)
    one = generate_holdings(spark, 2000, 9, holders, quotes, AS_OF, rows_per_partition=10_000)
    many = generate_holdings(spark, 2000, 9, holders, quotes, AS_OF, rows_per_partition=37)
    assert many.rdd.getNumPartitions() > 1
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    rows = one.collect()
    assert sorted(r.Id for r in rows) == list(range(1, 2001))
    assert all(1 <= r.Client_Id <= 40 for r in rows)
    assert {r.Asset for r in rows} == set(KNOWN_KINDS)
    assert all((r.Market_Value is None) == (r.Asset == "Stocks") for r in rows)
    assert all(100 <= int(r.Market_Value) <= 100000 for r in rows if r.Market_Value is not None)
    days = {(AS_OF - dt.date.fromisoformat(r.Date_Market_Value)).days for r in rows}
    assert min(days) == 1 and max(days) == 30
    assert one.where(F.col("Date_Market_Value") < (AS_OF - dt.timedelta(days=29)).isoformat()).count() > 0


def test_generated_report_matches_report_over_written_rows(spark, data_root, tmp_path):
    import os

    from holdmark import Rates, fluctuation_report, jobs, type_holdings
    from holdmark.sources import tables

    folder = os.path.join(data_root, "sf0.001")
    path = str(tmp_path / "generated")
    jobs.generate_holdings(spark, folder).write.parquet(path)
    holdings = type_holdings(spark.read.parquet(path))
    expected = fluctuation_report(
        tables.read_holders(spark, folder), holdings, tables.read_quotes(spark, folder), jobs.REPORTING_DATE, Rates()
    )
    got = jobs.generated_report(spark, folder)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0
