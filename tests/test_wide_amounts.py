"""Recorded numbers of any length reach the rows and the totals."""

import datetime as dt

import pytest

from holdmark.operators.typing import as_doubles, type_holdings, type_quotes
from holdmark.plans.report import fluctuation_report, fluctuation_report_series, valued_holdings


def test_long_numbers_count_in_rows_and_totals(frames):
    # Made-up holdings: 17 digits, 8 decimals, and one that an exact amount holds.
    holders = frames.holders([(1, "A", "B"), (2, "C", "D")])
    quotes = type_quotes(frames.quotes([("2022-12-02", 10, "Good", "0.01")]))
    holdings = type_holdings(
        frames.holdings(
            [
                (1, 1, "Property", "12345678901234567", "2022-12-02"),
                (2, 1, "Property", "100", "2022-12-02"),
                (3, 2, "Savings", "1.23456789", "2022-12-02"),
                (4, 2, "Art", "0.0000004", "2022-12-02"),
                (5, 2, "Stocks", "0.0000004", "2022-12-02"),
            ]
        )
    )
    valued = as_doubles(valued_holdings(holders, holdings, quotes, "2022-12-12"), "Market_Value", "Current_Market_Value")
    rows = {r.Asset_Id: (r.Market_Value, r.Current_Market_Value) for r in valued.collect()}
    assert rows[1] == pytest.approx((12345678901234567, 12345678901234567 * 1.015))
    assert rows[3] == pytest.approx((1.23456789, 1.23456789 * 0.9997))
    assert rows[4] == (0.0000004, None) and rows[5] == (10.0, 10.0)

    report = {r.Client_Id: tuple(r)[3:] for r in fluctuation_report(holders, holdings, quotes, "2022-12-12").collect()}
    series = fluctuation_report_series(holders, holdings, quotes, ["2022-12-12"])
    for row in series.collect():
        assert tuple(row)[4:] == pytest.approx(report[row.Client_Id], rel=1e-12)
    base = 12345678901234567 + 100
    assert report[1] == pytest.approx((base, base * 1.015, base * 0.015, 1.5))
    assert report[2] == pytest.approx((11.23456829, 11.23, 0.0, 0.0), abs=1e-2)
    assert report[2][0] == pytest.approx(11.23456829, rel=1e-12)
