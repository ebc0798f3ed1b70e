"""Per-day revaluation rates.

Rates are fractions per day and are applied linearly, never compounded:
savings lose ``inflation`` per day, cars lose ``depreciation`` per day and
property gains ``property_revaluation`` per day.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from typing import Mapping, Union

Number = Union[Decimal, float, int, str]

# Default per-day rates of the revaluation job.
DEFAULT_INFLATION = Decimal("0.00003")
DEFAULT_DEPRECIATION = Decimal("0.004")
DEFAULT_PROPERTY_REVALUATION = Decimal("0.0015")

_MAX_DECIMALS = 8


def _exact(value: Number, name: str) -> Decimal:
    """Turn a rate into an exact decimal, going through text for floats."""
    if isinstance(value, bool):
        raise TypeError(f"{name} must be a number, not a bool")
    exact = Decimal(str(value)) if isinstance(value, float) else Decimal(value)
    if not exact.is_finite():
        raise ValueError(f"{name} must be finite, got {value!r}")
    if abs(exact) >= 1:
        raise ValueError(f"{name} is a fraction per day and must lie strictly between -1 and 1")
    if exact.normalize().as_tuple().exponent < -_MAX_DECIMALS:
        raise ValueError(f"{name} may have at most {_MAX_DECIMALS} decimals, got {value!r}")
    return exact


@dataclass(frozen=True)
class Rates:
    """The three per-day rates, held as exact decimals."""

    inflation: Decimal = DEFAULT_INFLATION
    depreciation: Decimal = DEFAULT_DEPRECIATION
    property_revaluation: Decimal = DEFAULT_PROPERTY_REVALUATION

    def __post_init__(self) -> None:
        for name in ("inflation", "depreciation", "property_revaluation"):
            object.__setattr__(self, name, _exact(getattr(self, name), name))

    @classmethod
    def from_mapping(cls, config: Mapping[str, Number]) -> "Rates":
        """Build rates from a config object with the three keys."""
        missing = [k for k in ("inflation", "depreciation", "property_revaluation") if k not in config]
        if missing:
            raise KeyError(f"rate config lacks {', '.join(missing)}")
        return cls(
            inflation=config["inflation"],
            depreciation=config["depreciation"],
            property_revaluation=config["property_revaluation"],
        )
