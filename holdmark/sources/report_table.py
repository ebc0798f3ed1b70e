"""A catalog table that keeps the fluctuation report of every day.

Each run writes its report to a folder of its own and then points the day's
partition at it.  Readers see the old report of that day or the new one, never a
mix; a failed run changes nothing; other days are not touched.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame

from holdmark.functions.parsing import DateLike, to_date_value
from holdmark.schemas import REPORT

DAY_COLUMN = "As_Of"


def save_report(report: DataFrame, table: str, folder: str, as_of: DateLike) -> None:
    """Save ``report`` as all that ``table`` holds for ``as_of``.

    The table is created, with its files below ``folder``, if the catalog has
    none of that name.  Files of a replaced report stay in ``folder``.  An empty
    report leaves the day empty.
    """
    spark, day = report.sparkSession, to_date_value(as_of)
    if day is None:
        raise ValueError("save_report needs the report's date")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REPORT.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}, {DAY_COLUMN} DATE) "
        f"USING parquet PARTITIONED BY ({DAY_COLUMN}) LOCATION '{folder}'"
    )
    run = os.path.join(folder, f"report-{day}-{uuid.uuid4().hex}")
    report.select(*REPORT.names).write.parquet(run)
    partition = f"PARTITION ({DAY_COLUMN} = DATE'{day}')"
    if spark.sql(f"SHOW PARTITIONS {table} {partition}").isEmpty():
        spark.sql(f"ALTER TABLE {table} ADD {partition} LOCATION '{run}'")
    else:
        spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{run}'")
    spark.catalog.refreshTable(table)


def read_reports(spark, table: str) -> DataFrame:
    """Every saved day's report, keyed by ``As_Of``."""
    return spark.table(table).select(DAY_COLUMN, *REPORT.names)
