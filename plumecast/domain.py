"""Domain constants shared by all jobs: pollutants, measurements, limits and time windows."""

# Key columns that identify each kind of time series.
SITE_KEY = ("site_id",)
SITE_DAY_KEY = ("site_id", "obs_date")
SITE_SERIES_KEY = ("site_id", "pollutant")
STATION_SERIES_KEY = ("site_id", "station_code", "pollutant")

# The forecast pollutants and their daily limits in µg/m³.
POLLUTANT_LIMITS = {"NO2": 40, "O3": 120}
POLLUTANTS = tuple(POLLUTANT_LIMITS)

# In wide daily tables, each pollutant's column name is its lowercase label.
POLLUTANT_COLUMNS = tuple(label.lower() for label in POLLUTANTS)

# Daily weather columns, stored as integers in archive units.
WEATHER_COLUMNS = (
    "wind_speed",  # 0.1 m/s
    "mean_temp",  # 0.1 °C
    "global_radiation",  # W/m²
    "precipitation",  # 0.1 mm
    "pressure",  # 0.1 hPa
    "minimum_visibility",  # 0.1 km
    "humidity",  # %
)
MEASUREMENT_COLUMNS = POLLUTANT_COLUMNS + WEATHER_COLUMNS

# Daily weather columns from the live feed, in metric units.
FEED_COLUMNS = (
    "temp_c",
    "humidity",
    "precip",
    "windspeed",
    "sealevelpressure",
    "visibility",
    "solarradiation",
)

FORECAST_HORIZON_DAYS = 3
RECENT_DAYS = 7
DAYS_PER_YEAR = 365

# A service day ends at this hour (UTC) and is labelled with its end date.
SERVICE_DAY_END_HOUR = 9
