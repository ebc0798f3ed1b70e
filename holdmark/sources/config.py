"""The job's rate configuration: one JSON object with three per-day rates."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import SparkSession

from holdmark.rates import Rates


def parse_rates(text: str) -> Rates:
    """Rates from JSON text; numbers are read as exact decimals."""
    config = json.loads(text, parse_float=Decimal, parse_int=Decimal)
    if not isinstance(config, dict):
        raise ValueError("rate config must be a JSON object")
    return Rates.from_mapping(config)


def load_rates(spark: SparkSession, path: str) -> Rates:
    """Rates from a JSON config file on any file system Spark can read.

    The file is one small object, read whole as a single text value.
    """
    row = spark.read.text(path, wholetext=True).first()
    if row is None:
        raise ValueError(f"rate config {path} is empty")
    return parse_rates(row[0])
