"""Temperature units. Readings are stored in Kelvin and converted on read."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CELSIUS = "Celsius"
FAHRENHEIT = "Fahrenheit"
UNITS = (CELSIUS, FAHRENHEIT)

# Offsets of the two scales, as the dashboard uses them.
KELVIN_AT_ZERO_CELSIUS = 273.15
FAHRENHEIT_OFFSET = 459.67


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_celsius(kelvin) -> Column:
    return _col(kelvin) - F.lit(KELVIN_AT_ZERO_CELSIUS)


def to_fahrenheit(kelvin) -> Column:
    """((K * 9) / 5) - 459.67 in doubles, in exactly that order of operations."""
    return ((_col(kelvin) * F.lit(9.0)) / F.lit(5.0)) - F.lit(FAHRENHEIT_OFFSET)


def normalize_units(units: str | None) -> str:
    """'Fahrenheit' selects Fahrenheit; any other choice means Celsius."""
    return FAHRENHEIT if units == FAHRENHEIT else CELSIUS


def convert(kelvin, units: str | None = CELSIUS) -> Column:
    return to_fahrenheit(kelvin) if normalize_units(units) == FAHRENHEIT else to_celsius(kelvin)


def convert_by_column(kelvin, units_col) -> Column:
    """Convert with the unit taken from a column holding 'Celsius' or 'Fahrenheit'."""
    return F.when(_col(units_col) == F.lit(FAHRENHEIT), to_fahrenheit(kelvin)).otherwise(to_celsius(kelvin))


def usable(value) -> Column:
    """The value with NaN turned into NULL, so that aggregates skip both."""
    return F.nanvl(_col(value), F.lit(None).cast("double"))


def truncate_toward_zero(value) -> Column:
    """int(x): drop the fraction toward zero (-3.7 -> -3), as a BIGINT."""
    return _col(value).cast("long")


# From here on, values are summed as doubles: sums of decimals could overflow.
LARGE = 1e15


def exact_sum(value, scale: int = 10) -> Column:
    """Sum of doubles that does not depend on row order.

    Each value is rounded to ``scale`` decimals and summed as a decimal, so partial
    aggregates merge to the same result however rows are partitioned or replayed.
    Values too large for that are summed as doubles and added.
    """
    v = _col(value)
    large = F.sum(F.when(F.abs(v) >= LARGE, v))
    exact = F.sum(F.when(F.abs(v) < LARGE, v).cast(f"decimal(38,{scale})")).cast("double")
    return F.when(large.isNull(), exact).otherwise(large + F.coalesce(exact, F.lit(0.0)))
