"""holdmark: revalue client holdings at scale with Spark.

Reads account holders, the assets they hold and the daily quote series of
the instrument that stock holdings are units of; values every holding as of
a reporting date (stocks at market price, savings, cars and property by
linear per-day rates) and reports each holder's total with its absolute and
percentage change.  Every step is a lazy DataFrame function built from
Spark's own expressions.
"""

from holdmark.operators.typing import type_holdings, type_quotes
from holdmark.plans.report import (
    fluctuation_report,
    fluctuation_report_by_kind,
    fluctuation_report_series,
    valued_holdings,
)
from holdmark.rates import Rates

__all__ = [
    "Rates",
    "fluctuation_report",
    "fluctuation_report_by_kind",
    "fluctuation_report_series",
    "type_holdings",
    "type_quotes",
    "valued_holdings",
]
