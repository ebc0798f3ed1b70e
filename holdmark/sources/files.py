"""Delimited-text and JSON sources, and the report sink.

Readers use fixed schemas (no inference, so no extra pass over the data)
and bind columns by position; the header line is skipped and its names are
ignored.  A field that does not fit its type becomes NULL.  LF and CRLF line
ends both read the same.

CSV follows RFC 4180: fields holding commas, quotes or line ends are quoted
and quotes inside them are doubled.  A quoted line end needs ``multiLine``
parsing, which reads each file in one task.  So the lines are looked through first:
where every line is a whole record, large files are split over tasks.  Callers who
know that no field holds a line end can spare that pass.
"""

from __future__ import annotations

import uuid
from typing import Callable, Mapping, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdmark.schemas import HOLDERS, QUOTES_AS_TEXT, RAW_HOLDINGS, REPORT

# RFC 4180 quoting, used for reading and writing.
_CSV_QUOTING = {"quote": '"', "escape": '"'}


def _read_csv(
    spark: SparkSession,
    path: str,
    schema,
    multi_line: bool,
    options: Optional[Mapping[str, str]],
) -> DataFrame:
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .options(**_CSV_QUOTING)
    )
    whole_files = multi_line and (bool(options) or not _lines_are_records(spark, path))
    reader = reader.option("multiLine", whole_files)
    if options:
        reader = reader.options(**options)
    df = reader.csv(path)
    # A multi-line parse of a CRLF file can leave the carriage return on the
    # last field of a line; strip exactly that character.
    if multi_line:
        last = schema.fields[-1].name
        df = df.withColumn(last, F.regexp_replace(F.col(last), "\r$", ""))
    return df


def _lines_are_records(spark: SparkSession, path: str) -> bool:
    """Whether no record of these files goes on over a line end, and so each line can be parsed alone.

    Quotes come in pairs within a record, so a line with an odd number of them is not a whole one.
    Lines of white space only, or with a carriage return inside, are left to the parser of whole files too.
    """
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    unclear = (quotes % 2 == 1) | line.rlike(r"\r(?!\z)") | line.rlike(r"\A\s+\z")
    return spark.read.option("lineSep", "\n").text(path).where(unclear).isEmpty()


def read_holders_csv(
    spark: SparkSession,
    path: str,
    multi_line: bool = True,
    options: Optional[Mapping[str, str]] = None,
) -> DataFrame:
    """Holder rows ``Id BIGINT, Name STRING, Surname STRING`` from CSV with a header.

    Empty fields read as NULL; surrounding spaces, case and non-ASCII letters
    are kept as written.
    """
    return _read_csv(spark, path, HOLDERS, multi_line, options)


def read_holdings_csv(
    spark: SparkSession,
    path: str,
    multi_line: bool = True,
    options: Optional[Mapping[str, str]] = None,
) -> DataFrame:
    """Holdings as delivered (value and date as text) from CSV with a header.

    Type them with :func:`holdmark.operators.typing.type_holdings`.
    """
    return _read_csv(spark, path, RAW_HOLDINGS, multi_line, options)


def read_quotes_json(spark: SparkSession, path: str) -> DataFrame:
    """Quote rows from a pretty-printed JSON array of day objects, one row per element.

    Every field is read as text with a fixed schema (no inference, and a
    quoted rate stays exactly as written); ``Stock_Price`` is then typed as
    an integer.  Large files are split over tasks where a line ends with the end of
    an element, if every piece is a list of whole elements.  Other files are parsed whole.
    """
    # JSON text holds no line end as it is, so this one is never inside a value.
    piece = F.regexp_replace("value", r"\A\s*\[", "")
    closed = F.concat(F.lit("["), piece, F.when(piece.rlike(r"\]\s*\z"), "").otherwise("}]"))
    elements = F.from_json(closed, T.ArrayType(QUOTES_AS_TEXT))
    pieces = spark.read.option("lineSep", "},\n").text(path).select(elements.alias("elements"))
    unclear = F.coalesce(F.exists("elements", lambda e: e.isNull()), F.lit(True))
    if pieces.where(unclear).isEmpty():
        raw = pieces.select(F.inline("elements"))
    else:
        raw = spark.read.schema(QUOTES_AS_TEXT).option("multiLine", True).json(path)
    return raw.select(
        "Date",
        F.trim(F.col("Stock_Price")).try_cast("bigint").alias("Stock_Price"),
        "News",
        "Interest_Rate",
    )


def write_report(report: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` with comma-separated part files, each with a header.

    NULL and empty text are both written as an empty field; text is written
    as is, surrounding spaces included.  See :func:`replace_folder` for what
    happens to the report before.
    """
    writer = (
        report.write
        .option("header", True)
        .option("sep", ",")
        .options(**_CSV_QUOTING)
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    replace_folder(report.sparkSession, path, writer.csv)


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Replace the folder at ``path`` with what ``write`` puts into the folder it is given.

    That is a new folder beside the old one, which takes its name only when it
    is complete: a failed run leaves the old folder as it was.  The replaced one
    stays beside it as ``<path>-replaced-<id>``, for its owner to remove.
    """
    run = uuid.uuid4().hex
    new = f"{path.rstrip('/')}-new-{run}"
    write(new)
    _swap_in(spark, new, path, f"{path.rstrip('/')}-replaced-{run}")


def _swap_in(spark: SparkSession, new: str, path: str, old: str) -> None:
    """Give the folder new the name path; what had that name is called old from then on."""
    jvm = spark.sparkContext._jvm
    source, target, aside = (jvm.org.apache.hadoop.fs.Path(p) for p in (new, path, old))
    system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if system.exists(target) and not system.rename(target, aside):
        raise OSError(f"can't rename {path} to {old}")
    if not system.rename(source, target):
        raise OSError(f"can't rename {new} to {path}; the report before is in {old}")


def read_report(spark: SparkSession, path: str, schema=REPORT) -> DataFrame:
    """A report folder written by :func:`write_report`, read with the report schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .options(**_CSV_QUOTING)
        .csv(path)
    )
