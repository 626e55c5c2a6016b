"""Weather unit conversions: live feed metric values to integer archive units, and archive units to display units."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, rint

from plumecast.functions.numbers import round_half_even, truncate

# Unit suffix for each dashboard metric.
DISPLAY_UNITS = {
    "temperature_c": "°C",
    "pressure_hpa": "hPa",
    "precipitation_mm": "mm",
    "humidity_pct": "%",
    "radiation": "W/m²",
    "wind_ms": "m/s",
    "no2": "µg/m³",
    "o3": "µg/m³",
}


def _to_archive_units(pressure_hpa: Column) -> dict[str, Column]:
    return {
        "wind_speed": col("windspeed") / 3.6 * 10,
        "mean_temp": col("temp_c") * 10,
        "global_radiation": col("solarradiation"),
        "precipitation": col("precip") * 10,
        "pressure": pressure_hpa * 10,
        "minimum_visibility": col("visibility") * 10,
        "humidity": col("humidity"),
    }


def truncated_weather() -> dict[str, Column]:
    """Convert feed weather to archive units, truncating toward zero as the served models expect."""
    return {
        name: truncate(value)
        for name, value in _to_archive_units(col("sealevelpressure")).items()
    }


def rounded_weather() -> dict[str, Column]:
    """Convert feed weather to archive units, rounding half to even. Pressure is first rounded to whole hPa."""
    return {
        name: round_half_even(value)
        for name, value in _to_archive_units(rint("sealevelpressure")).items()
    }


def display_weather() -> dict[str, Column]:
    """Convert archive weather to display units. All values are integers except wind speed, which has one decimal."""
    return {
        "temperature_c": round_half_even(col("mean_temp") * 0.1),
        "pressure_hpa": round_half_even(col("pressure") * 0.1),
        "precipitation_mm": round_half_even(col("precipitation") * 0.1),
        "humidity_pct": col("humidity"),
        "radiation": col("global_radiation"),
        "wind_ms": col("wind_speed") / 10,
    }


def format_with_unit(metric: str) -> Column:
    """Format a dashboard metric as a string with its unit suffix. Null values stay null."""
    return concat(col(metric).cast("string"), lit(f" {DISPLAY_UNITS[metric]}"))
