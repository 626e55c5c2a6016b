"""Stored table layouts. Partition periods are short for recent, often updated data and long for slow-changing history."""

from plumecast.domain import SITE_KEY, SITE_DAY_KEY, SITE_SERIES_KEY, STATION_SERIES_KEY
from plumecast.sources.measurement_responses import RESPONSE_ORDER
from plumecast.sources.stored_table import TableLayout
from plumecast.sources.tables import (
    DAILY_FIELDS,
    POLLUTION_FIELDS,
    SCHEMAS,
    WEATHER_FIELDS,
)

_WEEK = 7
_FOUR_WEEKS = 28
_QUARTER = 91
_YEAR = 364
_STATION_FIELDS = "site_id bigint, station_code string, pollutant string"
_DAILY_MEAN_FIELDS = "obs_date date, n_values bigint, mean_value double"

HISTORY = TableLayout(f"{DAILY_FIELDS}, origin string", SITE_DAY_KEY, "obs_date", _YEAR)
WEATHER = TableLayout(WEATHER_FIELDS, SITE_DAY_KEY, "obs_date", _FOUR_WEEKS)
POLLUTION = TableLayout(POLLUTION_FIELDS, SITE_DAY_KEY, "obs_date", _FOUR_WEEKS)
SITES = TableLayout("site_id bigint", SITE_KEY)
FORECASTS = TableLayout(
    SCHEMAS["forecast_history"],
    (*SITE_SERIES_KEY, "date_predicted", "target_date"),
    "date_predicted",
    _FOUR_WEEKS,
    clustered_by=SITE_KEY,
)

# Streaming tables store each row's arrival ID, so that a late-arriving row cannot overwrite a newer correction.
WEATHER_UPDATES = TableLayout(
    SCHEMAS["feed_weather"], SITE_DAY_KEY, "obs_date", _WEEK, ("arrival_id",), SITE_KEY
)
POLLUTION_UPDATES = TableLayout(
    SCHEMAS["feed_pollution"],
    SITE_DAY_KEY,
    "obs_date",
    _WEEK,
    ("arrival_id",),
    SITE_KEY,
)
LATEST_STATUS = TableLayout(
    "site_id bigint, pollutant string, obs_date date, arrival_id bigint, concentration double, status string, "
    "band string",
    SITE_SERIES_KEY,
    newest_by=("obs_date", "arrival_id"),
)

LATEST_READINGS = TableLayout(
    f"{_STATION_FIELDS}, measured_at timestamp_ntz, response_id bigint, entry_no int, concentration double",
    (*STATION_SERIES_KEY, "measured_at"),
    "date(measured_at)",
    newest_by=RESPONSE_ORDER,
)
REJECTED_RESPONSES = TableLayout(
    f"response_id bigint, {_STATION_FIELDS}, request_date date, http_status int, problem string",
    ("response_id",),
)
STATION_SERVICE_DAYS = TableLayout(
    f"{_STATION_FIELDS}, {_DAILY_MEAN_FIELDS}",
    (*STATION_SERIES_KEY, "obs_date"),
    "obs_date",
    _WEEK,
    clustered_by=SITE_KEY,
)
SERVICE_DAYS = TableLayout(
    f"site_id bigint, pollutant string, {_DAILY_MEAN_FIELDS}",
    (*SITE_SERIES_KEY, "obs_date"),
    "obs_date",
    _WEEK,
)

STATION_DAYS = TableLayout(
    f"{_STATION_FIELDS}, {_DAILY_MEAN_FIELDS}",
    (*STATION_SERIES_KEY, "obs_date"),
    "obs_date",
    _QUARTER,
)
FILE_DAYS = TableLayout(
    f"file_id bigint, {STATION_DAYS.schema}",
    ("file_id", *STATION_DAYS.keys),
    "obs_date",
    _QUARTER,
    clustered_by=STATION_SERIES_KEY,
)

DAILY_SCORES = TableLayout(
    "pollutant string, horizon int, target_date date, n_pairs bigint, rmse double, smape_pct double",
    ("pollutant", "horizon", "target_date"),
    "target_date",
    POLLUTION_UPDATES.period_days,
)
CLUSTER_SCORES = TableLayout(
    "site_cluster int, pollutant string, horizon int, target_date date, n_pairs bigint, rmse double, smape double",
    ("site_cluster", *DAILY_SCORES.keys),
    "target_date",
    POLLUTION_UPDATES.period_days,
)
