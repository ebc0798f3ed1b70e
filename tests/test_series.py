"""The multi-date report equals the single-date report run once per date."""

import datetime as dt
import os

from pyspark.sql import functions as F

from holdmark import Rates, fluctuation_report, fluctuation_report_series
from holdmark.sources import tables

DATES = [dt.date(2016, 1, 1), dt.date(2020, 3, 15), dt.date(2022, 12, 12), dt.date(2030, 1, 1)]


def test_series_matches_reports(spark, data_root):
    folder = os.path.join(data_root, "odd")
    holders, holdings, quotes = tables.read_holders(spark, folder), tables.read_holdings(spark, folder), tables.read_quotes(spark, folder)
    series = fluctuation_report_series(holders, holdings, quotes, DATES, Rates())
    for day in DATES:
        single = fluctuation_report(holders, holdings, quotes, day, Rates())
        part = series.where(F.col("As_Of") == F.lit(day)).drop("As_Of")
        assert part.count() == single.count()
        assert part.exceptAll(single).count() == 0, day
        assert single.exceptAll(part).count() == 0, day
