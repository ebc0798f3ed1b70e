"""Data-quality checks against small tables with the expected rows written by hand."""

from holdmark.functions.parsing import to_date_value
from holdmark.operators.pricing import current_price
from holdmark.operators.quality import duplicate_holder_ids, duplicate_quote_dates, unknown_kinds, unreadable_fields
from holdmark.operators.typing import type_holdings, type_quotes
from holdmark.plans.report import fluctuation_report_by_kind

DAY = to_date_value("2022-12-02")


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_checks(frames):
    # Made-up rows, including deliberately malformed texts.
    holders = frames.holders([(1, "A", "B"), (1, "A", "B"), (1, "A", None), (2, "C", "D"), (3, None, "E"), (3, None, "E")])
    assert rows(duplicate_holder_ids(holders)) == {(1, 3, 2), (3, 2, 1)}

    delivered = frames.quotes(
        [
            ("2022-12-02", 10, "Good", "0.01"),
            (" 2022-12-02", 12, "Good", "n/a"),
            ("2022-12-02", None, "Bad", "n/a "),
            ("2022-12-14", 99, "Bad", " "),
            ("2022-02-30", 5, None, None),
        ]
    )
    quotes = type_quotes(delivered)
    assert rows(duplicate_quote_dates(quotes)) == {(DAY, 3, 2)}
    assert rows(current_price(quotes, "2022-12-12")) == {(DAY, 12)}

    holdings = frames.holdings(
        [
            (1, 2, "Stocks", "", "2022-12-02"),
            (2, 2, "cars", "1,250", "2022-12-02"),
            (3, 2, "cars", "1,250", "02/12/2022"),
            (4, 2, None, "  ", None),
            (5, 2, "Property", "100", "2022-12-14"),
        ]
    )
    assert rows(unknown_kinds(holdings)) == {("cars", 2), (None, 1)}
    assert rows(unreadable_fields(holdings, delivered)) == {
        ("holdings", "Market_Value", "1,250", 2),
        ("holdings", "Date_Market_Value", "02/12/2022", 1),
        ("stock_quotes", "Date", "2022-02-30", 1),
        ("stock_quotes", "Interest_Rate", "n/a", 1),
        ("stock_quotes", "Interest_Rate", "n/a ", 1),
    }

    by_kind = fluctuation_report_by_kind(holders, type_holdings(holdings), quotes, "2022-12-12")
    # The stock counts once for each of its day's three quotes; the property is valued
    # two days after the reporting date, so its value moves back by two days' rate.
    assert rows(by_kind) == {
        (2, "C", "D", "Stocks", 22.0, 36.0, 14.0, 63.6364),
        (2, "C", "D", "cars", None, None, None, None),
        (2, "C", "D", "Property", 100.0, 99.7, -0.3, -0.3),
    }
