"""Tables that grow run by run: the asset register and the reports of every day."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from holdmark import fluctuation_report, type_holdings, type_quotes
from holdmark.sources.register import read_register, update_register
from holdmark.sources.report_table import read_reports, save_report
from test_golden import GOLDEN_HOLDERS, GOLDEN_HOLDINGS, GOLDEN_QUOTES

# Made-up deliveries: restatements, ties, undated rows, a kind with spaces and a very long number.
FIRST = [(1, 7, "Cars", "10", "2022-01-01"), (2, 7, "Stocks", None, "2022-01-02"), (3, None, " Cars ", "5", None)]
SECOND = [
    (1, 8, "Cars", "n/a", "2022-03-01"), (1, 9, "Cars", "99", None),
    (2, 7, "Cars", "1", "2022-01-02"), (2, 6, "Cars", "1", "2022-01-02"),
    (4, 1, "Cars", "12345678901234567890123", "2022-01-01"), (4, 1, "Cars", "9", "2022-01-01"),
]
REGISTER = [
    (1, 8, "Cars", None, dt.date(2022, 3, 1)),
    (2, 7, "Cars", 1.0, dt.date(2022, 1, 2)),
    (3, None, " Cars ", 5.0, None),
    (4, 1, "Cars", 12345678901234567890123.0, dt.date(2022, 1, 1)),
]


@pytest.mark.parametrize("deliveries", [(FIRST, SECOND), (SECOND, FIRST), (FIRST, SECOND, FIRST, SECOND), (FIRST + SECOND, [])])
def test_register_keeps_latest_valuations(spark, frames, tmp_path, deliveries):
    path = str(tmp_path / "register")
    for rows in deliveries:
        update_register(path, type_holdings(frames.holdings(rows)))
    assert sorted(tuple(r) for r in read_register(spark, path).collect()) == REGISTER


def test_failed_delivery_leaves_the_register(spark, frames, tmp_path):
    path = str(tmp_path / "register")
    update_register(path, type_holdings(frames.holdings(FIRST)))
    before = sorted(map(str, read_register(spark, path).collect()))
    broken = type_holdings(frames.holdings(SECOND)).withColumn("Asset", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        update_register(path, broken)
    assert sorted(map(str, read_register(spark, path).collect())) == before


def test_stopped_delivery_loses_no_asset(spark, frames, tmp_path):
    """A run that stops while it writes, whether its own assets or the merged register, leaves an incomplete version."""
    path = str(tmp_path / "register")
    update_register(path, type_holdings(frames.holdings(FIRST)), merge_every=3)
    for version in (2, 3):
        (tmp_path / "register" / f"all-{version}").mkdir()
    for rows in (SECOND, [], FIRST):
        update_register(path, type_holdings(frames.holdings(rows)), merge_every=3)
        assert {r.Id for r in read_register(spark, path).collect()} == {1, 2, 3, 4}
    assert sorted(tuple(r) for r in read_register(spark, path).collect()) == REGISTER
    with pytest.raises(FileNotFoundError):
        read_register(spark, str(tmp_path / "none"))


def test_saved_reports(spark, frames, tmp_path):
    table, folder = f"reports_{uuid.uuid4().hex}", str(tmp_path / "reports")
    holders = frames.holders(GOLDEN_HOLDERS + [(3, "", None)])
    holdings, quotes = type_holdings(frames.holdings(GOLDEN_HOLDINGS)), type_quotes(frames.quotes(GOLDEN_QUOTES))
    days = [dt.date(2022, 12, 11), dt.date(2022, 12, 12)]
    reports = {day: fluctuation_report(holders, holdings, quotes, day) for day in days}
    save_report(reports[days[1]], table, folder, days[0])  # the wrong day's report, corrected below
    save_report(reports[days[1]], table, folder, days[1])
    save_report(reports[days[0]], table, folder, days[0])
    broken = reports[days[0]].withColumn("Name", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        save_report(broken, table, folder, days[1])
    for day, report in reports.items():
        saved = read_reports(spark, table).where(F.col("As_Of") == F.lit(day)).drop("As_Of")
        assertDataFrameEqual(saved, report, rtol=0, atol=0)
    save_report(reports[days[0]].limit(0), table, folder, days[0])
    assert {r.As_Of for r in read_reports(spark, table).collect()} == {days[1]}
    spark.sql(f"DROP TABLE {table}")
