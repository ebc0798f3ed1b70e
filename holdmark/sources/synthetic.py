"""Seeded, distributed sources of synthetic holders, quotes and holdings.

Each generator starts from ``spark.range`` and derives every column from the
row id with built-in expressions, so any number of rows is produced in
parallel and the same arguments give the same rows at any partition count.
Bounds that come from other tables (how many holders, how many quote days)
are read as scalar subqueries, so building a generator runs no job.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdmark.functions.hashing import row_digest, uniform_slice
from holdmark.functions.parsing import DateLike, as_of_column
from holdmark.schemas import KNOWN_KINDS, STOCKS

# Default word lists of the holder generator: given names and family names.
DEFAULT_NAMES = ("Ava", "Bruno", "Celia", "Dario", "Edda", "Farid", "Greta", "Hana", "Ivo", "Jule")
DEFAULT_SURNAMES = ("Alder", "Birch", "Cedar", "Dunes", "Ember", "Fjord", "Grove", "Heath", "Isles", "Juniper")
# News labels of the quote generator.
NEWS_LABELS = ("Excellent", "Good", "Bad", "Awful")

# Quote generator: a day-0 price of 50000 and a daily step drawn from -1000..1000
# that is multiplied by the day's distance, and a rate of 0.02 +- 0.025.
BASE_PRICE = 50000
PRICE_STEP = 1000
BASE_RATE_TEN_THOUSANDTHS = 200
RATE_SPREAD_TEN_THOUSANDTHS = 250
# Holding generator: recorded values are whole numbers in this range.
MIN_VALUE = 100
MAX_VALUE = 100000

_ROWS_PER_PARTITION = 2_000_000


def _ids(spark: SparkSession, n: int, rows_per_partition: int) -> DataFrame:
    if n < 0:
        raise ValueError("n must not be negative")
    parts = max(1, math.ceil(n / rows_per_partition))
    return spark.range(1, n + 1, numPartitions=parts)


def _pick(words: Sequence[str], index: Column) -> Column:
    """``words[index]`` for a zero-based index column."""
    return F.element_at(F.array(*[F.lit(w) for w in words]), (index + 1).cast("int"))


def generate_holders(
    spark: SparkSession,
    n: int,
    seed: int,
    names: Sequence[str] = DEFAULT_NAMES,
    surnames: Sequence[str] = DEFAULT_SURNAMES,
    allow_repeats: bool = False,
    rows_per_partition: int = _ROWS_PER_PARTITION,
) -> DataFrame:
    """``n`` holders ``Id, Name, Surname`` with ids 1..n.

    Pairs are drawn without repetition from the cross product of the two
    word lists, through a seeded permutation ``(a * i + b) mod pairs`` with
    ``a`` coprime to the number of pairs.  More holders than pairs need
    ``allow_repeats``, which lets the permutation wrap around.
    """
    pairs = len(names) * len(surnames)
    if pairs == 0:
        raise ValueError("names and surnames must not be empty")
    if n > pairs and not allow_repeats:
        raise ValueError(f"{n} holders need repeats: only {pairs} distinct pairs exist")
    step = seed % pairs + 1
    while math.gcd(step, pairs) != 1:
        step += 1
    offset = (seed * 7919) % pairs
    index = F.pmod((F.col("id") - 1) * F.lit(step) + F.lit(offset), F.lit(pairs))
    return _ids(spark, n, rows_per_partition).select(
        F.col("id").alias("Id"),
        _pick(names, F.floor(index / len(surnames))).alias("Name"),
        _pick(surnames, F.pmod(index, F.lit(len(surnames)))).alias("Surname"),
    )


def generate_quotes(
    spark: SparkSession,
    n: int,
    seed: int,
    as_of: DateLike = None,
    rows_per_partition: int = _ROWS_PER_PARTITION,
) -> DataFrame:
    """``n`` daily quotes counting back from ``as_of`` (today by default), newest first.

    Day ``i`` (0-based) has price ``50000 + i * U{-1000..1000}``, so prices
    spread out with distance and may reach zero or below; a uniform news
    label; and a rate of ``0.02 + U{-0.025..0.025}`` written with four
    decimals.  Columns are those of delivered quotes: ``Date`` and
    ``Interest_Rate`` as text.
    """
    day = F.col("id") - 1
    digest = row_digest(seed, "id")
    step = uniform_slice(digest, 1, 8, -PRICE_STEP, PRICE_STEP)
    rate = BASE_RATE_TEN_THOUSANDTHS + uniform_slice(
        digest, 11, 8, -RATE_SPREAD_TEN_THOUSANDTHS, RATE_SPREAD_TEN_THOUSANDTHS
    )
    # spark.range yields ids in order across its partitions, so the rows come
    # out newest first without a sort.
    return _ids(spark, n, rows_per_partition).select(
        F.date_format(F.date_sub(as_of_column(as_of), day.cast("int")), "yyyy-MM-dd").alias("Date"),
        (F.lit(BASE_PRICE) + day * step).cast("bigint").alias("Stock_Price"),
        _pick(NEWS_LABELS, uniform_slice(digest, 9, 2, 0, len(NEWS_LABELS) - 1)).alias("News"),
        F.format_string("%.4f", rate.cast("double") / 10000).alias("Interest_Rate"),
    )


def generate_holdings(
    spark: SparkSession,
    n: int,
    seed: int,
    holders: DataFrame,
    quotes: DataFrame,
    as_of: DateLike = None,
    rows_per_partition: int = _ROWS_PER_PARTITION,
) -> DataFrame:
    """``n`` holdings with ids 1..n, owned by existing holders and dated within the quote series.

    ``Client_Id`` is uniform in ``1..h`` with ``h`` the number of holder rows;
    ``Asset`` is uniform among the four kinds; ``Market_Value`` is NULL for
    stocks and otherwise a whole number in 100..100000, as text;
    ``Date_Market_Value`` is ``as_of`` minus ``U{1..d}`` days with ``d`` the
    number of quote rows, as ``yyyy-MM-dd`` text.  The farthest day lies one
    past a ``d``-day series ending on ``as_of``, so about ``1/d`` of the
    holdings find no quote, as in the delivered data.  The draws read hex
    digits 1-15 (owner), 16-17 (kind), 18-25 (value) and 26-32 (day) of the
    row's digest.
    """
    h = holders.select(F.count(F.lit(1))).scalar()
    d = quotes.select(F.count(F.lit(1))).scalar()
    # One digest per row; draws read disjoint slices of its 32 hex digits.
    digest = row_digest(seed, "id")
    kind = _pick(KNOWN_KINDS, uniform_slice(digest, 16, 2, 0, len(KNOWN_KINDS) - 1))
    value = uniform_slice(digest, 18, 8, MIN_VALUE, MAX_VALUE).cast("string")
    back = uniform_slice(digest, 26, 7, 1, d)
    return _ids(spark, n, rows_per_partition).select(
        F.col("id").alias("Id"),
        uniform_slice(digest, 1, 15, 1, h).alias("Client_Id"),
        kind.alias("Asset"),
        F.when(kind != STOCKS, value).alias("Market_Value"),
        F.date_format(F.date_sub(as_of_column(as_of), back.cast("int")), "yyyy-MM-dd").alias(
            "Date_Market_Value"
        ),
    )

