"""Column helpers that the corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdmark.sources.storage import new_work_path, shared_folder

#: The six ASCII white-space characters: tab, line feed, vertical tab, form feed, carriage return, space.
SPACES = "\t\n\x0b\x0c\r "


def whole_text(text: str = "text") -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case and every other character as it is."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def written_once(frame: DataFrame) -> DataFrame:
    """The frame computed once and kept in the session's shared checkpoint folder.

    What is read again later comes from there, so neither a lost executor nor a
    second use runs the steps before it again.
    """
    spark: SparkSession = frame.sparkSession
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return frame.checkpoint()


def as_table(frame: DataFrame, name: str) -> DataFrame:
    """Like written_once, as Parquet: smaller for large frames, but its files stay until the folder is cleaned up."""
    path = new_work_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)
