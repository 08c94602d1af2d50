"""Map styling as Column expressions: RGBA ramps, tooltips and choropleth palettes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Six-class ColorBrewer palettes used by the choropleths, light to dark.
BUGN_6 = ["#edf8fb", "#ccece6", "#99d8c9", "#66c2a4", "#2ca25f", "#006d2c"]
YLORRD_6 = ["#ffffb2", "#fed976", "#feb24c", "#fd8d3c", "#f03b20", "#bd0026"]
MISSING_WHITE = "#ffffff"

# Map layers: label shown to the user and the metric behind it.
LAYERS = {
    "Vehicle Ownership Density": "car_ownership_density",
    "Population Density": "population_density",
    "Median Income": "median_income",
    "Per Capita Income": "per_capita_income",
}

_SAFE = 1e9


def _trunc(v: Column) -> Column:
    """Truncate toward zero, on a range wide enough for 0..255 channels (infinities saturate)."""
    x = F.least(F.greatest(v.cast("double"), F.lit(-_SAFE)), F.lit(_SAFE))
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("double")


def _channel(v: Column) -> Column:
    """Clamp to 0..255 and make an integer channel."""
    return F.least(F.greatest(v, F.lit(0.0)), F.lit(255.0)).cast("int")


def vehicle_density_color(x: Column) -> Column:
    """``[255, 255 - t(2x), 0, 100]`` below 100, else ``[255, 0, 0, 150]``."""
    low = F.array(F.lit(255), _channel(F.lit(255.0) - _trunc(x * 2)), F.lit(0), F.lit(100))
    return F.when(x < 100, low).otherwise(F.array(F.lit(255), F.lit(0), F.lit(0), F.lit(150)))


def population_density_color(x: Column) -> Column:
    """``[c, 0, c, 120]`` with ``c = 128 + min(127, t(x/2))``."""
    c = _channel(F.lit(128.0) + F.least(F.lit(127.0), _trunc(x / 2)))
    return F.array(c, F.lit(0), c, F.lit(120))


def median_income_color(x: Column) -> Column:
    """``[t(x/200), t(x/400), 255, 120]``."""
    return F.array(_channel(_trunc(x / 200)), _channel(_trunc(x / 400)), F.lit(255), F.lit(120))


def per_capita_income_color(x: Column) -> Column:
    """``[0, t(x/300), 0, 120]``."""
    return F.array(F.lit(0), _channel(_trunc(x / 300)), F.lit(0), F.lit(120))


LAYER_COLORS = {
    "Vehicle Ownership Density": vehicle_density_color,
    "Population Density": population_density_color,
    "Median Income": median_income_color,
    "Per Capita Income": per_capita_income_color,
}


def format_two_decimals(x: Column) -> Column:
    """Thousands separators and two decimals, half-even on the exact value; infinities as ``inf``."""
    return (F.when(x == float("inf"), F.lit("inf"))
            .when(x == float("-inf"), F.lit("-inf"))
            .when(F.isnan(x), F.lit("nan"))
            .otherwise(F.format_number(x, 2)))


def tooltip_text(label: str, x: Column) -> Column:
    """``"<label>: 1,234.50"``."""
    return F.concat(F.lit(f"{label}: "), format_two_decimals(x))
