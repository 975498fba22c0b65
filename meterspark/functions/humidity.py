"""Compute relative humidity from air temperature and dew point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterspark.functions.numbers import is_finite

# Magnus formula coefficients for saturation vapour pressure, with temperatures in degrees Celsius.
MAGNUS_A = 17.625
MAGNUS_B = 243.04


def relative_humidity(air_temperature: Column, dew_temperature: Column) -> Column:
    """Return relative humidity in percent, or null where it is undefined. Values are not capped at 100."""
    humidity = 100 * F.try_divide(
        _saturation_pressure_ratio(dew_temperature),
        _saturation_pressure_ratio(air_temperature),
    )
    return F.when(is_finite(humidity), humidity)


def _saturation_pressure_ratio(celsius: Column) -> Column:
    return F.exp(F.try_divide(MAGNUS_A * celsius, MAGNUS_B + celsius))
