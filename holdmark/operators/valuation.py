"""Per-holding valuation: days held, base value and current value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdmark.functions.valuation import base_value, days_held, revalue, revalue_wide
from holdmark.rates import Rates
from holdmark.schemas import STOCKS, WIDE


def value_holdings(priced: DataFrame, as_of: Column, price_today: Column, rates: Rates) -> DataFrame:
    """Adds ``Days`` and replaces ``Market_Value`` by the base and adds ``Current_Market_Value``.

    ``priced`` carries ``Asset``, the typed recorded ``Market_Value``,
    ``Date_Market_Value`` and the day's ``Stock_Price`` (see
    :func:`holdmark.operators.joins.attach_price`).  Other columns pass
    through.  Values stay exact decimals; a ``Wide_Value`` is revalued beside them.
    """
    wide, current_wide = WIDE.values()
    if wide in priced.columns:
        of_record = F.when(F.col("Asset").eqNullSafe(STOCKS), F.lit(None)).otherwise(F.col(wide))
        priced = priced.withColumn(wide, of_record).withColumn(
            current_wide, revalue_wide("Asset", wide, days_held(as_of, "Date_Market_Value"), rates)
        )
    days = days_held(as_of, "Date_Market_Value")
    base = base_value("Asset", "Stock_Price", "Market_Value")
    with_base = priced.withColumns({"Days": days, "Market_Value": base})
    return with_base.withColumn(
        "Current_Market_Value",
        revalue("Asset", "Market_Value", "Days", price_today, rates),
    )
