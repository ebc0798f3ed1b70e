import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
for path in (ROOT, os.path.dirname(os.path.abspath(__file__))):
    if path not in sys.path:
        sys.path.insert(0, path)

HOLDERS_DDL = "Id bigint, Name string, Surname string"
HOLDINGS_DDL = "Id bigint, Client_Id bigint, Asset string, Market_Value string, Date_Market_Value string"
QUOTES_DDL = "Date string, Stock_Price bigint, News string, Interest_Rate string"


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[*]")
        .appName("holdmark-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def frames(spark):
    """Builders of small delivered-shape DataFrames from row tuples."""

    class Frames:
        def holders(self, rows):
            return spark.createDataFrame(rows, HOLDERS_DDL)

        def holdings(self, rows):
            return spark.createDataFrame(rows, HOLDINGS_DDL)

        def quotes(self, rows):
            return spark.createDataFrame(rows, QUOTES_DDL)

    return Frames()
