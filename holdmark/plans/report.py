"""The fluctuation report: by how much has each holder's wealth moved since valuation?

Every holding is valued twice.  Its *base* value is what it was worth on its
valuation day: the instrument's quote of that day for ``Stocks``, the
recorded value for any other kind.  Its *current* value is what it is worth
on the reporting date: today's quote for ``Stocks``, and for ``Savings``,
``Cars`` and ``Property`` the base moved linearly by a per-day rate.  The
report sums both per holder and gives the absolute and percentage change.

Holdings drop out when their owner id names no holder row or their
valuation day has no quote (see :mod:`holdmark.operators.quality` for a
quarantine of those rows).  A kind other than the four exact texts counts in
the base total only, which reads as a loss.
"""

from __future__ import annotations

from functools import reduce
from operator import add
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdmark.functions.parsing import DateLike, as_of_column, to_date_value
from holdmark.functions.valuation import rate_literal, revalue_sums, signed_rates
from holdmark.operators.aggregation import (
    HOLDER_KEY,
    client_totals,
    finish_report,
    regroup_by_holder,
    sum_by,
)
from holdmark.operators.joins import attach_owner, attach_price
from holdmark.operators.pricing import current_price_value, prices_as_of
from holdmark.operators.typing import wide_columns
from holdmark.operators.valuation import value_holdings
from holdmark.rates import Rates
from holdmark.schemas import AMOUNT, PRICE, RATE_KINDS, STOCKS, VALUE, WIDE


def valued_rows(holdings: DataFrame, quotes: DataFrame, as_of: DateLike, rates: Rates) -> DataFrame:
    """Priced holdings with ``Days``, base ``Market_Value`` and ``Current_Market_Value``.

    No owner join yet.  ``holdings`` and ``quotes`` must be typed.
    """
    priced = attach_price(holdings, quotes)
    return value_holdings(priced, as_of_column(as_of), current_price_value(quotes, as_of), rates)


def valued_holdings(
    holders: DataFrame,
    holdings: DataFrame,
    quotes: DataFrame,
    as_of: DateLike = None,
    rates: Rates = Rates(),
    split_hot_owners: bool = True,
) -> DataFrame:
    """Every holding that survives both joins, with days held, base and current value."""
    owned = attach_owner(holdings, holders, split_hot_owners).withColumnRenamed("Asset_Id", "Id")
    valued = valued_rows(owned, quotes, as_of, rates)
    return valued.select(
        F.col("Id").alias("Asset_Id"),
        "Client_Id",
        "Name",
        "Surname",
        "Asset",
        "Date_Market_Value",
        "Days",
        "Market_Value",
        "Current_Market_Value",
        *wide_columns(valued),
    )


def report_totals(
    holders: DataFrame,
    holdings: DataFrame,
    quotes: DataFrame,
    as_of: DateLike = None,
    rates: Rates = Rates(),
) -> DataFrame:
    """Exact, unrounded base and current totals per ``(Client_Id, Name, Surname)``."""
    return client_totals(valued_rows(holdings, quotes, as_of, rates), holders)


def fluctuation_report(
    holders: DataFrame,
    holdings: DataFrame,
    quotes: DataFrame,
    as_of: DateLike = None,
    rates: Rates = Rates(),
) -> DataFrame:
    """The report: one row per holder row that has at least one valued holding.

    ``holdings`` and ``quotes`` must be typed (see
    :mod:`holdmark.operators.typing`); ``as_of`` defaults to today.
    """
    return finish_report(report_totals(holders, holdings, quotes, as_of, rates))


def fluctuation_report_by_kind(
    holders: DataFrame,
    holdings: DataFrame,
    quotes: DataFrame,
    as_of: DateLike = None,
    rates: Rates = Rates(),
) -> DataFrame:
    """The report broken down by asset kind: one row per holder row and kind text.

    The rows of one holder add up to that holder's report row before
    rounding.  Kinds are the delivered text, so an unknown kind gets its own
    row, with a base total and no current value.
    """
    totals = client_totals(valued_rows(holdings, quotes, as_of, rates), holders, ("Asset",))
    return finish_report(totals, (*HOLDER_KEY, "Asset"))


# Per-owner sufficient statistics for revaluing at many dates at once.  For a
# rate kind k with signed rate r, a holding of base b valued on day d is worth
# b * (1 + r * (A - d)) on day A, so the owner's current total is
#   sum over k of  S0_k + r_k * (A * S0_k - S1_k)   +   N_stocks * price(A)
# with S0_k = sum b and S1_k = sum b * d.  The identity is exact in decimals.
# W0_k and W1_k are the same sums of values that only a double can hold.
STATISTICS = (
    "Market_Value",
    "_n_stocks",
    WIDE["Market_Value"],
    *[f"{name}_{kind}" for kind in RATE_KINDS for name in ("_s0", "_s1", "_w0", "_w1")],
)


def owner_statistics(holdings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per priced holding, ``Client_Id`` and what it adds to each of ``STATISTICS``.

    Summed per owner they give the report of any date at any rates, see
    :func:`report_from_statistics`.
    """
    priced = attach_price(holdings.where(F.col("Client_Id").isNotNull()), quotes)
    kind, epoch_day = F.col("Asset"), F.unix_date("Date_Market_Value")
    price, recorded = F.col("Stock_Price").cast(PRICE), F.col("Market_Value").cast(AMOUNT)
    # The same sums of what exact amounts can't hold, as doubles.
    wide = F.col(WIDE["Market_Value"])
    stats = {
        "Market_Value": F.when(kind == STOCKS, price).otherwise(recorded),
        "_n_stocks": F.when(kind == STOCKS, F.lit(1)),
        WIDE["Market_Value"]: F.when(~kind.eqNullSafe(STOCKS), wide),
    }
    for name in RATE_KINDS:
        stats[f"_s0_{name}"] = F.when(kind == name, recorded)
        stats[f"_s1_{name}"] = F.when(kind == name, recorded * epoch_day)
        stats[f"_w0_{name}"] = F.when(kind == name, wide)
        stats[f"_w1_{name}"] = F.when(kind == name, wide * epoch_day)
    return priced.select("Client_Id", *[stats[n].alias(n) for n in STATISTICS])


def fluctuation_report_series(
    holders: DataFrame,
    holdings: DataFrame,
    quotes: DataFrame,
    dates: Sequence[DateLike],
    rates: Rates = Rates(),
) -> DataFrame:
    """The report recomputed for several reporting dates, in one pass over the holdings.

    Returns the report's columns keyed by ``As_Of``.  Days and today's price
    follow each date; every holding and quote is used for every date.
    Instead of valuing each holding once per date, the job sums per owner a
    few date-independent statistics and evaluates them per date after the
    owner join, so its cost hardly depends on the number of dates.
    """
    per_owner = sum_by(owner_statistics(holdings, quotes), ["Client_Id"], STATISTICS)
    return report_from_statistics(per_owner, holders, quotes, dates, rates)


def report_from_statistics(
    per_owner: DataFrame,
    holders: DataFrame,
    quotes: DataFrame,
    dates: Sequence[DateLike],
    rates: Rates = Rates(),
) -> DataFrame:
    """The report for each of ``dates``, keyed by ``As_Of``, from the summed statistics of every owner."""
    if not dates:
        raise ValueError("a report needs at least one date")
    totals = regroup_by_holder(per_owner, holders, STATISTICS)

    days = [to_date_value(d) for d in dates]
    prices = prices_as_of(quotes, days)
    first, rate_of = min(days), signed_rates(rates)
    # The value of all rate kinds on the first date, and by how much it moves per day, are worked out
    # once per owner; each date then adds its days.  All types are such that no digit is cut off.
    span = len(str((max(days) - first).days))
    on_first, moves = F.lit(0).cast(VALUE), []
    for kind, rate in rate_of.items():
        s0 = F.coalesce(F.col(f"_s0_{kind}"), F.lit(0).cast(AMOUNT))
        s1 = F.coalesce(F.col(f"_s1_{kind}"), F.lit(0))
        on_first = (on_first + revalue_sums(s0, s1, F.unix_date(F.lit(first)), rate)).cast(VALUE)
        moves.append((rate_literal(rate) * s0.cast("decimal(29,6)")).cast(T.DecimalType(35 - span, VALUE.scale)))
    once = {"_on_first": on_first}
    if len(set(days)) > 1:
        once["_per_day"] = reduce(add, moves)
    dated = totals.withColumns(once).withColumn("_date", F.explode(prices))
    as_of_day = F.unix_date(F.col("_date.As_Of"))
    price = F.col("_date.Price").cast(PRICE)

    # Stocks are worth today's price each; they count as valued only when
    # there is a price.  Rate kinds count when their base is known.
    n_stocks = F.coalesce(F.col("_n_stocks"), F.lit(0))
    current = F.when(price.isNotNull(), (n_stocks * price).cast(VALUE)).otherwise(F.lit(0).cast(VALUE))
    current = (current + F.col("_on_first")).cast(VALUE)
    if "_per_day" in once:
        later = F.datediff("_date.As_Of", F.lit(first)).cast(T.DecimalType(span, 0))
        current = (current + F.col("_per_day") * later).cast(VALUE)
    any_valued = price.isNotNull() & (n_stocks > 0)
    for kind in rate_of:
        any_valued = any_valued | F.col(f"_s0_{kind}").isNotNull()
    moved_wide = [
        F.col(f"_w0_{kind}") + F.lit(float(rate)) * (F.col(f"_w0_{kind}") * as_of_day - F.col(f"_w1_{kind}"))
        for kind, rate in rate_of.items()
    ]
    current_wide = sum((F.coalesce(m, F.lit(0.0)) for m in moved_wide), F.lit(0.0))
    evaluated = dated.select(
        F.col("_date.As_Of").alias("As_Of"),
        *HOLDER_KEY,
        "Market_Value",
        F.when(any_valued, current).alias("Current_Market_Value"),
        WIDE["Market_Value"],
        F.when(F.coalesce(*moved_wide).isNotNull(), current_wide).alias(WIDE["Current_Market_Value"]),
    )
    return finish_report(evaluated, ("As_Of", *HOLDER_KEY))
