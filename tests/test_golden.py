"""The report on hand-checked cases: the four-holder golden case and edge cases."""

import datetime as dt

import pytest
from pyspark.testing import assertDataFrameEqual, assertSchemaEqual

from holdmark import Rates, fluctuation_report, type_holdings, type_quotes
from holdmark.schemas import REPORT

# The given sample case of the report, with the report that belongs to it.  Its rates, days and totals were checked by hand.
GOLDEN_HOLDERS = [(1, "Michael", "Murphy"), (2, "Oliver", "Johnson"), (3, "James", "Williams"), (4, "Harry", "Adams")]
GOLDEN_HOLDINGS = [
    (1, 2, "Stocks", "", "2022-12-06"),
    (2, 1, "Stocks", "", "2022-12-05"),
    (3, 1, "Property", "80568", "2022-12-06"),
    (4, 4, "Stocks", "", "2022-12-06"),
    (5, 2, "Property", "13973", "2022-12-09"),
    (6, 4, "Property", "93379", "2022-12-09"),
    (7, 4, "Stocks", "", "2022-12-07"),
    (8, 4, "Savings", "39007", "2022-12-09"),
    (9, 4, "Cars", "24746", "2022-12-07"),
    (10, 1, "Cars", "9962", "2022-12-06"),
    (11, 2, "Property", "74027", "2022-12-08"),
    (12, 3, "Savings", "53537", "2022-12-08"),
]
GOLDEN_QUOTES = [
    ("2022-12-10", 50000, "Excellent", "0.0302"),
    ("2022-12-09", 49338, "Excellent", "0.0265"),
    ("2022-12-08", 50296, "Bad", "0.0040"),
    ("2022-12-07", 49721, "Bad", "0.0277"),
    ("2022-12-06", 48968, "Awful", "0.0001"),
]
GOLDEN_REPORT = [
    (1, "Michael", "Murphy", 90530.0, 91016.02, 486.02, 0.5369),
    (2, "Oliver", "Johnson", 136968.0, 138507.04, 1539.04, 1.1236),
    (3, "James", "Williams", 53537.0, 53530.58, -6.42, -0.012),
    (4, "Harry", "Adams", 255821.0, 257053.77, 1232.77, 0.4819),
]


def report(frames, holders, holdings, quotes, as_of, rates=Rates()):
    return fluctuation_report(
        frames.holders(holders), type_holdings(frames.holdings(holdings)), type_quotes(frames.quotes(quotes)), as_of, rates
    )


def test_golden_case(spark, frames):
    got = report(frames, GOLDEN_HOLDERS, GOLDEN_HOLDINGS, GOLDEN_QUOTES, "2022-12-12")
    assertSchemaEqual(got.schema, REPORT, ignoreNullable=False)
    assertDataFrameEqual(got, spark.createDataFrame(GOLDEN_REPORT, REPORT), rtol=0, atol=0)


def test_golden_case_is_independent_of_row_order_and_partitions(spark, frames):
    holdings = type_holdings(frames.holdings(list(reversed(GOLDEN_HOLDINGS)))).repartition(7)
    got = fluctuation_report(
        frames.holders(GOLDEN_HOLDERS).repartition(3), holdings, type_quotes(frames.quotes(GOLDEN_QUOTES)), dt.date(2022, 12, 12)
    )
    assertDataFrameEqual(got, spark.createDataFrame(GOLDEN_REPORT, REPORT), rtol=0, atol=0)


# Edge cases, as of 2024-03-10.  The quote after the reporting date must not
# become today's price: that is 120, the 2024-03-09 quote.
EDGE_QUOTES = [
    ("2024-03-12", 150, "Good", "0.01"),
    ("2024-03-09", 120, "Good", "0.01"),
    ("2024-03-08", 100, "Bad", "0.01"),
    ("2023-05-15", 80, "Awful", "0.01"),
]
EDGE_HOLDERS = [(i, f"N{i}", f"S{i}") for i in range(1, 11)]
EDGE_HOLDINGS = [
    (1, 1, "Stocks", "999", "2024-03-08"),
    (2, 2, "Cars", "1000", "2023-05-15"),
    (3, 3, "Savings", "1000", "2024-03-08"),
    (4, 3, "Art", "500", "2024-03-08"),
    (5, 4, "stocks", "500", "2024-03-08"),
    (6, 5, "Property", "0", "2024-03-09"),
    (7, 6, "Savings", "700", "2024-03-07"),
    (8, 8, "Property", "10", "2024-03-09"),
    (9, 9, "Property", "1000", "2024-03-12"),
    (10, 10, "Savings", None, "2024-03-09"),
    (11, 99, "Cars", "100", "2024-03-09"),
]
EDGE_REPORT = [
    (1, "N1", "S1", 100.0, 120.0, 20.0, 20.0),
    (2, "N2", "S2", 1000.0, -200.0, -1200.0, -120.0),
    (3, "N3", "S3", 1500.0, 999.94, -500.06, -33.3373),
    (4, "N4", "S4", 500.0, None, None, None),
    (5, "N5", "S5", 0.0, 0.0, 0.0, None),
    (8, "N8", "S8", 10.0, 10.02, 0.02, 0.2),
    (9, "N9", "S9", 1000.0, 997.0, -3.0, -0.3),
    (10, "N10", "S10", None, None, None, None),
]


def test_edge_cases(spark, frames):
    got = report(frames, EDGE_HOLDERS, EDGE_HOLDINGS, EDGE_QUOTES, "2024-03-10")
    assertDataFrameEqual(got, spark.createDataFrame(EDGE_REPORT, REPORT), rtol=0, atol=0)


def test_repeated_holder_ids_and_quote_days_multiply(spark, frames):
    holders = [(1, "A", "B"), (1, "A", "B"), (2, "C", "D"), (2, "C", "E")]
    holdings = [(1, 1, "Savings", "100", "2024-03-08"), (2, 2, "Stocks", None, "2024-03-09")]
    quotes = [("2024-03-08", 10, "Good", "0"), ("2024-03-09", 20, "Good", "0"), ("2024-03-09", 30, "Bad", "0")]
    got = report(frames, holders, holdings, quotes, "2024-03-09", Rates(0, 0, 0))
    expected = [
        # Holder 1 appears twice with the same names: one group, counted twice.
        (1, "A", "B", 200.0, 200.0, 0.0, 0.0),
        # The 2024-03-09 quote appears twice: the stock counts twice, priced 20
        # then 30; today's price is the higher one, 30.
        (2, "C", "D", 50.0, 60.0, 10.0, 20.0),
        (2, "C", "E", 50.0, 60.0, 10.0, 20.0),
    ]
    assertDataFrameEqual(got, spark.createDataFrame(expected, REPORT), rtol=0, atol=0)


def test_no_quote_before_reporting_date_leaves_stocks_unvalued(spark, frames):
    holdings = [(1, 1, "Stocks", None, "2024-03-12"), (2, 1, "Savings", "100", "2024-03-12")]
    quotes = [("2024-03-12", 10, "Good", "0")]
    got = report(frames, [(1, "A", "B")], holdings, quotes, "2024-03-10", Rates(0, 0, 0))
    assertDataFrameEqual(got, spark.createDataFrame([(1, "A", "B", 110.0, 100.0, -10.0, -9.0909)], REPORT))


def test_empty_quotes_give_no_rows(spark, frames):
    got = report(frames, GOLDEN_HOLDERS, GOLDEN_HOLDINGS, [], "2022-12-12")
    assert got.count() == 0


def test_rates_reject_out_of_range_values():
    with pytest.raises(ValueError):
        Rates(inflation=1.5)
    with pytest.raises(ValueError):
        Rates(depreciation="0.000000001")
    assert Rates(inflation=0.00003).inflation == Rates().inflation
