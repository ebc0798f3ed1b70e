"""The batch job from files to files.

Reads the holders and holdings CSV files and the quotes JSON array, loads
the three rates from a JSON config file, computes the fluctuation report as
of a date (today by default) and replaces the output folder with header CSV
part files.  The holdings the report leaves out are written next to it as a
quarantine, each with the reason it dropped, so that nothing disappears
silently.

Run it with ``spark-submit``::

    spark-submit --py-files holdmark.zip holdmark/plans/etl.py \\
        --holders clients.csv --holdings assets.csv \\
        --quotes quotes.json --config rates.json --output out/report [--as-of 2022-12-12]

or call :func:`report_etl` from an existing session.
"""

from __future__ import annotations

import argparse
from typing import Optional, Sequence

from pyspark.sql import SparkSession

from holdmark.functions.parsing import DateLike, to_date_value
from holdmark.operators.quality import dropped_holdings
from holdmark.operators.typing import type_holdings, type_quotes
from holdmark.plans.report import fluctuation_report
from holdmark.sources.config import load_rates
from holdmark.sources.files import (
    read_holders_csv,
    read_holdings_csv,
    read_quotes_json,
    write_report,
)


def report_etl(
    spark: SparkSession,
    holders_path: str,
    holdings_path: str,
    quotes_path: str,
    config_path: str,
    output_path: str,
    as_of: DateLike = None,
    dropped_path: Optional[str] = None,
    holdings_multi_line: bool = True,
) -> None:
    """Compute the report from the three files and replace ``output_path`` with it.

    ``dropped_path`` (default: ``<output_path>_dropped``) receives the
    holdings the report leaves out.  Both folders are replaced whole on every
    run, so a rerun after a stop or a failure leaves no partial or doubled
    rows.  The reporting date is fixed once at the start of the run.
    """
    rates = load_rates(spark, config_path)
    day = to_date_value(as_of)
    holders = read_holders_csv(spark, holders_path)
    # Each output scans the files for itself; no copy of the largest input is kept.
    raw_holdings = read_holdings_csv(spark, holdings_path, multi_line=holdings_multi_line)
    quotes = type_quotes(read_quotes_json(spark, quotes_path))
    report = fluctuation_report(holders, type_holdings(raw_holdings), quotes, day, rates)
    write_report(report, output_path)
    write_report(
        dropped_holdings(holders, raw_holdings, quotes),
        dropped_path or f"{output_path.rstrip('/')}_dropped",
    )


def parse_args(argv: Optional[Sequence[str]] = None) -> argparse.Namespace:
    """Command-line arguments of the batch job."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--holders", required=True, help="holders CSV file or folder")
    parser.add_argument("--holdings", required=True, help="holdings CSV file or folder")
    parser.add_argument("--quotes", required=True, help="quotes JSON array file")
    parser.add_argument("--config", required=True, help="JSON object with the three rates")
    parser.add_argument("--output", required=True, help="report folder, replaced on every run")
    parser.add_argument("--dropped", help="quarantine folder (default: <output>_dropped)")
    parser.add_argument("--as-of", help="reporting date yyyy-MM-dd (default: today)")
    parser.add_argument(
        "--holdings-single-line",
        dest="holdings_multi_line",
        action="store_false",
        help="split large holdings files over tasks; only for files without line ends inside quotes",
    )
    return parser.parse_args(argv)


def main(argv: Optional[Sequence[str]] = None) -> None:
    """Command-line entry point; the session comes from ``spark-submit``."""
    args = parse_args(argv)
    spark = SparkSession.builder.appName("holdmark-report").getOrCreate()
    try:
        report_etl(
            spark,
            args.holders,
            args.holdings,
            args.quotes,
            args.config,
            args.output,
            as_of=args.as_of,
            dropped_path=args.dropped,
            holdings_multi_line=args.holdings_multi_line,
        )
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
