"""File sources and sinks, and the file-to-file job, on small files built by the tests."""

import datetime as dt
import glob
import json
import os
from decimal import Decimal

import pytest
from pyspark.testing import assertDataFrameEqual

from holdmark.plans.etl import report_etl
from holdmark.rates import Rates
from holdmark.schemas import REPORT
from holdmark.sources.config import load_rates, parse_rates
from holdmark.sources import files
from holdmark.sources.files import (
    read_holders_csv,
    read_holdings_csv,
    read_quotes_json,
    read_report,
    write_report,
)
from test_golden import GOLDEN_HOLDERS, GOLDEN_HOLDINGS, GOLDEN_QUOTES, GOLDEN_REPORT

# Made-up holder names with the awkward characters real exports carry.
HOLDERS_TEXT = (
    'Id,Name,Surname\n'
    '1,Ana,"Vell, Jr."\n'
    "2,O'Dara, padded \n"
    '3,"the ""Elder""",Ñúñez\n'
    '4,,\n'
    '5,"two\nlines",Петров\n'
)
HOLDERS_ROWS = [
    (1, "Ana", "Vell, Jr."),
    (2, "O'Dara", " padded "),
    (3, 'the "Elder"', "Ñúñez"),
    (4, None, None),
    (5, "two\nlines", "Петров"),
]


def write(tmp_path, name, text, newline="\n"):
    path = tmp_path / name
    path.write_bytes(text.replace("\n", newline).encode("utf-8") if newline != "\n" else text.encode("utf-8"))
    return str(path)


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_holders_csv(spark, tmp_path, newline):
    text = HOLDERS_TEXT if newline == "\n" else HOLDERS_TEXT.replace("\n", "\r\n").replace("two\r\nlines", "two\nlines")
    path = write(tmp_path, "holders.csv", text)
    got = read_holders_csv(spark, path)
    assertDataFrameEqual(got, spark.createDataFrame(HOLDERS_ROWS, "Id bigint, Name string, Surname string"))
    assert all(not (r.Surname or "").endswith("\r") for r in got.collect())


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_holdings_csv(spark, tmp_path, newline):
    text = (
        "Id,Client_Id,Asset,Market_Value,Date_Market_Value\n"
        "1,2,Stocks,,2022-12-06\n"
        '2,1,"Property - residential, second home",80568, 2022-12-06\n'
        "3,x,Cars,1 200,2022-3-5\n"
    )
    path = write(tmp_path, "holdings.csv", text, newline)
    got = read_holdings_csv(spark, path).orderBy("Id").collect()
    assert [tuple(r) for r in got] == [
        (1, 2, "Stocks", None, "2022-12-06"),
        (2, 1, "Property - residential, second home", "80568", " 2022-12-06"),
        (3, None, "Cars", "1 200", "2022-3-5"),
    ]


def test_quotes_json_array(spark, tmp_path):
    elements = [
        {"Date": "2022-12-10", "Stock_Price": 50000, "News": "Excellent", "Interest_Rate": "0.0302"},
        {"Date": "2022-12-09", "Stock_Price": None, "News": None, "Interest_Rate": "n/a"},
        {"Date": "bad", "Stock_Price": 7, "News": "good", "Interest_Rate": None},
    ]
    path = write(tmp_path, "quotes.json", json.dumps(elements, indent=4))
    got = read_quotes_json(spark, path).collect()
    assert [tuple(r) for r in got] == [
        ("2022-12-10", 50000, "Excellent", "0.0302"),
        ("2022-12-09", None, None, "n/a"),
        ("bad", 7, "good", None),
    ]


def test_quotes_json_is_split_over_tasks(spark, tmp_path):
    """Made-up news with braces and line ends; elements that hold objects make the file be parsed whole."""
    elements = [{"Date": f"day {i}", "Stock_Price": i, "News": 'a },\n    { "b" ]', "Interest_Rate": "0.1"} for i in range(2000)]
    expected = [(e["Date"], e["Stock_Price"], e["News"], e["Interest_Rate"]) for e in elements]
    path = write(tmp_path, "quotes.json", json.dumps(elements, indent=4))
    nested = write(tmp_path, "nested.json", json.dumps([e | {"More": [{"x": 1}, {"x": [2]}]} for e in elements], indent=4))
    compact = write(tmp_path, "compact.json", json.dumps(elements))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert read_quotes_json(spark, path).rdd.getNumPartitions() > 1
        for each in (path, nested, compact):
            assert sorted(map(tuple, read_quotes_json(spark, each).collect())) == sorted(expected)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert read_quotes_json(spark, write(tmp_path, "none.json", "[\n]\n")).count() == 0


def test_write_report_round_trip_and_overwrite(spark, tmp_path):
    rows = [
        (1, "Ana", "Vell, Jr.", 12345678.9, 1.5, -0.25, None),
        (2, 'the "Elder"', " padded ", None, None, None, None),
        (3, "", "two\nlines", 0.0, 0.0, 0.0, None),
    ]
    df = spark.createDataFrame(rows, REPORT).repartition(2)
    out = str(tmp_path / "report")
    write_report(df, out)
    write_report(df, out)
    for part in glob.glob(os.path.join(out, "part-*")):
        with open(part, encoding="utf-8") as fh:
            assert fh.readline().rstrip("\n") == ",".join(REPORT.fieldNames())
    expected = [(1, "Ana", "Vell, Jr.", 12345678.9, 1.5, -0.25, None), rows[1], (3, None, "two\nlines", 0.0, 0.0, 0.0, None)]
    assertDataFrameEqual(read_report(spark, out), spark.createDataFrame(expected, REPORT))


def test_rates_config(spark, tmp_path):
    path = write(tmp_path, "rates.json", '{"inflation": 0.00003, "depreciation": 0.004, "property_revaluation": 0.0015}')
    assert load_rates(spark, path) == Rates()
    assert parse_rates('{"inflation": 0, "depreciation": 0, "property_revaluation": 0.5}').property_revaluation == Decimal("0.5")
    with pytest.raises(KeyError):
        parse_rates('{"inflation": 0.1}')


def golden_files(tmp_path, newline):
    holders = "Id,Name,Surname\n" + "".join(f"{i},{n},{s}\n" for i, n, s in GOLDEN_HOLDERS)
    holdings = "Id,Client_Id,Asset,Market_Value,Date_Market_Value\n" + "".join(
        f"{a},{c},{k},{v},{d}\n" for a, c, k, v, d in GOLDEN_HOLDINGS
    )
    quotes = [dict(zip(["Date", "Stock_Price", "News", "Interest_Rate"], q)) for q in GOLDEN_QUOTES]
    return (
        write(tmp_path, "clients.csv", holders, newline),
        write(tmp_path, "assets.csv", holdings, newline),
        write(tmp_path, "stocks.json", json.dumps(quotes, indent=4)),
        write(tmp_path, "rates.json", '{"inflation": 0.00003, "depreciation": 0.004, "property_revaluation": 0.0015}'),
    )


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_report_etl_end_to_end_and_rerun(spark, tmp_path, newline):
    holders, holdings, quotes, config = golden_files(tmp_path, newline)
    out = str(tmp_path / "out")
    for _ in range(2):
        report_etl(spark, holders, holdings, quotes, config, out, as_of=dt.date(2022, 12, 12))
    assertDataFrameEqual(read_report(spark, out), spark.createDataFrame(GOLDEN_REPORT, REPORT), rtol=0, atol=0)
    dropped = spark.read.option("header", True).csv(out + "_dropped").collect()
    assert [(r.Id, r.Reason) for r in dropped] == [("2", "no_quote")]


def test_columns_bind_by_position_not_header_names(spark, tmp_path):
    path = write(tmp_path, "renamed.csv", "number,first,last\n5,Ana,Lee\n")
    assert [tuple(r) for r in read_holders_csv(spark, path).collect()] == [(5, "Ana", "Lee")]


def test_batch_job_arguments():
    from holdmark.plans.etl import parse_args

    args = parse_args(["--holders", "h", "--holdings", "a", "--quotes", "q", "--config", "c", "--output", "o"])
    assert (args.as_of, args.dropped, args.holdings_multi_line) == (None, None, True)
    args = parse_args(["--holders", "h", "--holdings", "a", "--quotes", "q", "--config", "c", "--output", "o",
                       "--as-of", "2022-12-12", "--dropped", "d", "--holdings-single-line"])
    assert (args.as_of, args.dropped, args.holdings_multi_line) == ("2022-12-12", "d", False)


def test_batch_job_command_line(spark, tmp_path):
    import subprocess
    import sys

    holders, holdings, quotes, config = golden_files(tmp_path, "\n")
    out = str(tmp_path / "cli-out")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = os.path.join(root, "holdmark", "plans", "etl.py")
    env = dict(os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run(
        [sys.executable, script, "--holders", holders, "--holdings", holdings, "--quotes", quotes,
         "--config", config, "--output", out, "--as-of", "2022-12-12"],
        env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assertDataFrameEqual(read_report(spark, out), spark.createDataFrame(GOLDEN_REPORT, REPORT), rtol=0, atol=0)
    assert spark.read.option("header", True).csv(out + "_dropped").count() == 1


def test_empty_report_writes_a_readable_folder(spark, tmp_path):
    out = str(tmp_path / "empty")
    write_report(spark.createDataFrame([], REPORT), out)
    assert read_report(spark, out).count() == 0


def test_a_failed_run_leaves_the_old_report_whole(spark, tmp_path):
    from pyspark.sql import functions as F

    path, schema = str(tmp_path / "report"), "a int, b string"
    first, second = spark.createDataFrame([(1, "x")], schema), spark.createDataFrame([(2, "y")], schema)
    files.write_report(first, path)
    with pytest.raises(Exception):
        files.write_report(second.withColumn("b", F.raise_error(F.lit("stop"))), path)
    assert files.read_report(spark, path, schema).collect() == first.collect()
    files.write_report(second, path)
    assert files.read_report(spark, path, schema).collect() == second.collect()


def test_holdings_with_a_line_end_inside_quotes_stay_whole(spark, tmp_path):
    path = tmp_path / "holdings.csv"
    path.write_text('Id,Client_Id,Asset,Market_Value,Date_Market_Value\n1,2,"Art\nwork",5,2022-01-01\n')
    assert [tuple(r) for r in files.read_holdings_csv(spark, str(path)).collect()] == [(1, 2, "Art\nwork", "5", "2022-01-01")]


def test_csv_files_are_split_where_every_line_is_a_record(spark, tmp_path):
    # Made-up names; the second file has a line end inside a field.
    rows = "".join(f'{i},"Ana ""A""",Silva\r\n' for i in range(2000))
    for name, more in (("plain", "7,Bo,\r\n"), ("broken", '7,"Bo\nBo",\r\n')):
        (tmp_path / f"{name}.csv").write_bytes(("Id,Name,Surname\r\n" + rows + more).encode())
    saved = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        plain, broken = [read_holders_csv(spark, str(tmp_path / f"{name}.csv")) for name in ("plain", "broken")]
        assert plain.rdd.getNumPartitions() > 1 and broken.rdd.getNumPartitions() == 1
        expected = [(i, 'Ana "A"', "Silva") for i in range(2000)]
        assert sorted(map(tuple, plain.collect()), key=str) == sorted([*expected, (7, "Bo", None)], key=str)
        assert sorted(map(tuple, broken.collect()), key=str) == sorted([*expected, (7, "Bo\nBo", None)], key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", saved)
