"""Typing of delivered text: bad text becomes NULL, never an error or a lost row."""

import datetime as dt
from decimal import Decimal

from holdmark.functions.parsing import parse_amount, parse_iso_date, parse_number
from holdmark.operators.typing import type_holdings, type_quotes


def values(spark, texts, fn):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(fn("t")).collect()]


def test_amounts(spark):
    # Made-up values, including deliberately malformed ones.
    texts = ["19.99", " 4500", "-150", "25925 ", "+7", "5.", ".5", "", None, "n/a", "1,250", "€300",
             "1 200", "NULL", "12.5.1", "approx 500", "--", "1e5", " 100", "99999999999999999999"]
    expected = [Decimal("19.99"), Decimal(4500), Decimal(-150), Decimal(25925), Decimal(7), Decimal(5),
                Decimal("0.5")] + [None] * 13
    assert values(spark, texts, parse_amount) == expected


def test_rates_as_doubles(spark):
    assert values(spark, ["0.0213", "-0.0040", " 0.0100 ", "n/a", "", None, "0,02"], parse_number) == [
        0.0213, -0.004, 0.01, None, None, None, None
    ]


def test_iso_dates(spark):
    # Made-up dates, including deliberately malformed ones.
    texts = ["2022-12-11", " 2022-12-09", "2022-11-22 ", "2020-02-29", "2021-02-30", "2022-13-01", "2022-3-5",
             "12/06/2022", "20220315", "31-01-2020", "2019/07/04", "unknown", "", None]
    expected = [dt.date(2022, 12, 11), dt.date(2022, 12, 9), dt.date(2022, 11, 22), dt.date(2020, 2, 29)] + [None] * 10
    assert values(spark, texts, parse_iso_date) == expected


def test_type_holdings_keeps_every_row_and_the_kind_text(spark, frames):
    rows = [
        (1, 7, "Stocks", "", "2022-12-11"),
        (1, 7, "Stocks", "", "2022-12-11"),
        (2, None, "Cars ", "bad", "bad"),
        (3, 5, None, None, None),
        (4, 5, "Property ", " 10.50", " 2016-01-01"),
    ]
    got = type_holdings(frames.holdings(rows)).orderBy("Id").collect()
    assert len(got) == 5
    assert [r.Asset for r in got] == ["Stocks", "Stocks", "Cars ", None, "Property "]
    assert got[4].Market_Value == Decimal("10.5") and got[4].Date_Market_Value == dt.date(2016, 1, 1)
    assert got[2].Market_Value is None and got[2].Date_Market_Value is None


def test_type_quotes(spark, frames):
    rows = [("2022-12-11", 100, "good", "n/a"), ("2022-12-11", None, None, "-0.0040"), (None, 5, "Bad", "")]
    got = type_quotes(frames.quotes(rows)).collect()
    assert [r.Date for r in got] == [dt.date(2022, 12, 11), dt.date(2022, 12, 11), None]
    assert [r.Stock_Price for r in got] == [Decimal(100), None, Decimal(5)]
    assert [r.News for r in got] == ["good", None, "Bad"]
    assert [r.Interest_Rate for r in got] == [None, -0.004, None]


def test_published_numbers_have_no_length_limit_and_a_line_feed_is_no_number(spark, frames):
    from holdmark.operators.typing import holdings_as_doubles

    texts = ["12345678901234567", "1.23456789", "0.0000004", "19.99\n"]
    rows = [(i, 1, "Art", text, "2022-12-11\n") for i, text in enumerate(texts)]
    got = holdings_as_doubles(frames.holdings(rows)).orderBy("Id").collect()
    assert [r.Market_Value for r in got] == [12345678901234567.0, 1.23456789, 4e-7, None]
    assert {r.Date_Market_Value for r in got} == {None}
