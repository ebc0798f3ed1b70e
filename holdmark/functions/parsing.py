"""Column functions that type delivered text.

Every parser is total: text that does not have the expected form becomes
NULL instead of failing the row, whatever the session's ANSI setting.
"""

from __future__ import annotations

import datetime as dt
from typing import Optional, Union

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdmark.schemas import AMOUNT

ColumnOrName = Union[Column, str]
DateLike = Union[dt.date, str, None]

# An optional sign and digits with at most one decimal point.
PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
# A plain number of at most 16 integer digits and 6 decimals, zeros around it aside.
EXACT_NUMBER = r"^(?=[+-]?[.]?[0-9])[+-]?0*[0-9]{0,16}([.][0-9]{0,6}0*)?\z"
# A calendar day written exactly as yyyy-MM-dd.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(text: ColumnOrName) -> Column:
    """Exact decimal amount from plain number text, after trimming spaces; NULL if ``AMOUNT`` can't hold it."""
    t = F.trim(_col(text))
    return F.when(t.rlike(EXACT_NUMBER), t.try_cast(AMOUNT))


def parse_wide_amount(text: ColumnOrName) -> Column:
    """Double from plain number text that :func:`parse_amount` can't give exactly, else NULL."""
    return F.when(parse_amount(text).isNull(), parse_number(text))


def parse_number(text: ColumnOrName) -> Column:
    """Double from plain number text, after trimming spaces."""
    t = F.trim(_col(text))
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast(T.DoubleType()))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Date from exact ``yyyy-MM-dd`` text naming a real day, after trimming spaces.

    The pattern fixes the form; the cast rejects impossible days such as
    ``2021-02-30``.  A plain cast is much cheaper than a formatter-based parse.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(ISO_DATE), t.try_cast(T.DateType()))


def to_date_value(as_of: DateLike) -> Optional[dt.date]:
    """Normalise a reporting date argument; None stays None (meaning today)."""
    if as_of is None or isinstance(as_of, dt.datetime):
        return as_of.date() if isinstance(as_of, dt.datetime) else None
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of).strip())


def as_of_column(as_of: DateLike) -> Column:
    """The reporting date as a column: a literal date, or today when None."""
    day = to_date_value(as_of)
    return F.current_date() if day is None else F.lit(day)
