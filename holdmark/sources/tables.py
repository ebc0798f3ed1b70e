"""Columnar tables: the three inputs stored as Parquet in one folder.

Each table is read with its fixed schema (no schema inference, so building
a job reads no file footer and starts no Spark job) and with only the
columns the jobs use, so the scan prunes everything else and pushes filters
into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from holdmark.operators.typing import type_holdings, type_quotes
from holdmark.schemas import HOLDERS, RAW_HOLDINGS, RAW_QUOTES

HOLDERS_TABLE = "holders"
HOLDINGS_TABLE = "holdings"
QUOTES_TABLE = "stock_quotes"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, columns=None, schema=None) -> DataFrame:
    """Read one Parquet table, with ``schema`` if given, optionally keeping only ``columns``."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def read_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Holder rows as stored: ``Id, Name, Surname``."""
    return read_table(spark, folder, HOLDERS_TABLE, schema=HOLDERS)


def read_raw_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Holdings as delivered, value and date still text."""
    return read_table(spark, folder, HOLDINGS_TABLE, schema=RAW_HOLDINGS)


def read_raw_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes as delivered, date and rate still text."""
    return read_table(spark, folder, QUOTES_TABLE, schema=RAW_QUOTES)


def read_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed holdings."""
    return type_holdings(read_raw_holdings(spark, folder))


def read_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Typed quotes."""
    return type_quotes(read_raw_quotes(spark, folder))
