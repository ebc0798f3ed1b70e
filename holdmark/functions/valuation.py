"""Column functions of the valuation: days held, base value and current value.

All money arithmetic is exact: recorded values are ``AMOUNT`` decimals, the factor
``1 + rate * days`` is a ``FACTOR`` decimal and their product a ``VALUE``
decimal, so no digit is lost before the final rounding.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdmark.functions.parsing import ColumnOrName, _col
from holdmark.rates import Rates
from holdmark.schemas import AMOUNT, CARS, FACTOR, PRICE, PROPERTY, RATE, SAVINGS, STOCKS, VALUE


def rate_literal(rate: Decimal) -> Column:
    """A per-day rate as an exact decimal literal."""
    return F.lit(rate).cast(RATE)


def signed_rates(rates: Rates) -> dict[str, Decimal]:
    """Per-day change of each rate-valued kind: losses negative, gains positive."""
    return {
        SAVINGS: -rates.inflation,
        CARS: -rates.depreciation,
        PROPERTY: rates.property_revaluation,
    }


def days_held(as_of: Column, valuation_date: ColumnOrName) -> Column:
    """Signed whole days from the valuation date to the reporting date."""
    return F.datediff(as_of, _col(valuation_date))


def base_value(kind: ColumnOrName, day_price: ColumnOrName, recorded: ColumnOrName) -> Column:
    """Stocks take the price of their valuation day; other kinds keep the recorded value."""
    return (
        F.when(_col(kind) == STOCKS, _col(day_price).cast(PRICE))
        .otherwise(_col(recorded).cast(PRICE))
    )


def linear_factor(signed_rate: Decimal, days: ColumnOrName) -> Column:
    """``1 + signed_rate * days`` as an exact decimal."""
    return (F.lit(1) + rate_literal(signed_rate) * _col(days)).cast(FACTOR)


def revalue_sums(base_sum: Column, base_day_sum: Column, day: Column, signed_rate: Decimal) -> Column:
    """Current value, on ``day``, of many holdings of one kind, from two sums over them.

    ``base_sum`` sums their bases and ``base_day_sum`` each base times its
    valuation day; days count from 1970-01-01.  Equal to summing each
    holding's own value, as the rates are linear.
    """
    base_days = (base_sum * day - base_day_sum).cast("decimal(29,6)")
    return (base_sum.cast(VALUE) + (rate_literal(signed_rate) * base_days).cast(VALUE)).cast(VALUE)


def revalue_wide(kind: ColumnOrName, base: ColumnOrName, days: ColumnOrName, rates: Rates) -> Column:
    """Current value, as a double, of a recorded value that no exact amount can hold."""
    factors = [F.when(_col(kind) == name, 1 + F.lit(float(rate)) * _col(days)) for name, rate in signed_rates(rates).items()]
    return _col(base) * F.coalesce(*factors)


def revalue(
    kind: ColumnOrName,
    base: ColumnOrName,
    days: ColumnOrName,
    current_price: Column,
    rates: Rates,
) -> Column:
    """Current value by exact kind text; any other kind, or NULL, gives NULL.

    Stocks are marked to the current price whatever their base; the other
    three kinds move linearly with their per-day rate, without a floor.
    """
    # The base of a rate-valued kind is a recorded value, so it is an AMOUNT.
    k, b = _col(kind), _col(base).try_cast(AMOUNT)
    value = F.when(k == STOCKS, current_price.cast(PRICE).cast(VALUE))
    for name, rate in signed_rates(rates).items():
        value = value.when(k == name, (b * linear_factor(rate, days)).cast(VALUE))
    return value
