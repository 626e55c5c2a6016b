"""DuckDB SQL fragments shared by the ``_sql`` modules, written independently of the Spark code to cross-check it."""

WEATHER = (
    "wind_speed",
    "mean_temp",
    "global_radiation",
    "precipitation",
    "pressure",
    "minimum_visibility",
    "humidity",
)
MEASURES = ("no2", "o3", *WEATHER)
FEED_WEATHER_COLUMNS = (
    "temp_c",
    "humidity",
    "precip",
    "windspeed",
    "sealevelpressure",
    "visibility",
    "solarradiation",
)

REPORT_DAY = "DATE '2025-09-23'"
REFRESH_DAY = "DATE '2025-09-24'"
POLLUTANT_LIMIT = "(CASE pollutant WHEN 'NO2' THEN 40 ELSE 120 END)"
RMSE = "sqrt(avg((predicted - actual) ^ 2))"
SMAPE = "avg(coalesce(2 * abs(predicted - actual) / nullif(abs(predicted) + abs(actual), 0), 0))"
TIME_OF_DAY_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"


def render_each(template: str, names, separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.replace("{0}", str(name)) for name in names)


def nan_to_null(value: str) -> str:
    """Convert NaN to null. Matches on the string form because Parquet statistics omit NaN, so ``isnan`` can miss it."""
    return f"if({value}::VARCHAR LIKE '%nan', NULL, {value})"


def number(text: str) -> str:
    """Parse a string as a finite double, or return null."""
    is_number = rf"regexp_full_match({text}, '[\s\x0b]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\x0b]*')"
    return f"CASE WHEN {is_number} AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"


def cut(value: str) -> str:
    """Truncate toward zero and cast to bigint."""
    return f"try_cast(trunc({value}) AS BIGINT)"


def nearest(value: str) -> str:
    """Round half to even and cast to bigint."""
    return f"try_cast(round_even({value}, 0) AS BIGINT)"


def status_expr(value: str, limit: str = POLLUTANT_LIMIT) -> str:
    """Classify the rounded value as ``Good`` if it is below the limit, or ``Bad`` if it is at or above it."""
    return f"CASE {nearest(value)} < {limit} WHEN true THEN 'Good' WHEN false THEN 'Bad' END"


def band_expr(value: str) -> str:
    """Classify the value into a severity band relative to the pollutant limit."""
    return (
        f"CASE WHEN {value} >= 2 * {POLLUTANT_LIMIT} THEN 'high' WHEN {value} >= {POLLUTANT_LIMIT} THEN 'middle'"
        f" WHEN {value} < {POLLUTANT_LIMIT} THEN 'low' END"
    )


def unpivot_pollutants(table: str) -> str:
    """Unpivot a wide daily table to one row per site, day and pollutant."""
    return f"""(
        SELECT site_id, 'NO2' AS pollutant, obs_date, no2 AS concentration FROM {table}
        UNION ALL SELECT site_id, 'O3', obs_date, o3 FROM {table})"""


def to_archive_units(table: str, to_int=cut, pressure: str = "sealevelpressure") -> str:
    """Convert feed weather to integers in archive units, truncating by default."""
    return f"""(
        SELECT site_id, obs_date, {to_int("windspeed / 3.6::DOUBLE * 10")} AS wind_speed,
            {to_int("temp_c * 10")} AS mean_temp, {to_int("solarradiation")} AS global_radiation,
            {to_int("precip * 10")} AS precipitation, {to_int(f"{pressure} * 10")} AS pressure,
            {to_int("visibility * 10")} AS minimum_visibility, {to_int("humidity")} AS humidity
        FROM {table})"""


def to_rounded_archive_units(table: str) -> str:
    """Convert feed weather to archive units, rounding instead of truncating."""
    return to_archive_units(table, nearest, "round_even(sealevelpressure, 0)")


def join_live_feeds(weather: str, pollution: str) -> str:
    """Full outer join the weather and pollution feeds into one daily table."""
    return f"""(
        SELECT site_id, obs_date, {render_each("{0}", MEASURES)}
        FROM {to_archive_units(weather)} FULL JOIN {pollution} USING (site_id, obs_date))"""


def _deduplicate_feed(table: str, measures: tuple[str, ...]) -> str:
    return f"""(
        SELECT site_id, obs_date, arrival_id, {render_each(nan_to_null("{0}") + " AS {0}", measures)} FROM {table}
        QUALIFY row_number() OVER (PARTITION BY site_id, obs_date ORDER BY arrival_id DESC) = 1)"""


HISTORY = f"(SELECT * REPLACE ({nan_to_null('no2')} AS no2, {nan_to_null('o3')} AS o3) FROM daily_history)"
FORECASTS = f"(SELECT * REPLACE ({nan_to_null('prediction_value')} AS prediction_value) FROM forecast_history)"
LIVE_WEATHER = _deduplicate_feed("feed_weather", FEED_WEATHER_COLUMNS)
LIVE_POLLUTION = _deduplicate_feed("feed_pollution", ("no2", "o3"))
LIVE_DAYS = join_live_feeds(LIVE_WEATHER, LIVE_POLLUTION)


def feature_exprs(pollutant: str) -> dict[str, str]:
    """Return a pollutant's feature expressions by name. They use the window ``w`` and assume no date gaps."""
    lagged_measures = [
        name for name in MEASURES if name not in ("precipitation", "pressure")
    ]
    lagged_measures += ["precipitation", "pressure"] if pollutant == "NO2" else []
    exprs = {name: name for name in MEASURES}
    for field, cycle_fraction in (
        ("weekday", "(isodow(obs_date) - 1) / 7"),
        ("month", "(month(obs_date) - 1) / 12"),
    ):
        exprs |= {
            f"{field}_{trig_fn}": f"{trig_fn}(2 * pi() * {cycle_fraction})"
            for trig_fn in ("sin", "cos")
        }
    exprs |= {
        f"{name}_lag_{k}": f"lag({name}, {k}) OVER w"
        for name in lagged_measures
        for k in range(1, 8)
    }
    exprs |= {
        f"{name}_sma_7": f"({render_each(f'lag({name}, {{0}}) OVER w', range(7), ' + ')}) / 7"
        for name in lagged_measures
    }
    last_year_lags = {
        "": 365,
        **{f"_{k}_days_before": 365 + k for k in range(1, 8)},
        "_3_days_after": 362,
    }
    for suffix, days in last_year_lags.items():
        exprs |= {
            f"{name}_last_year{suffix}": f"lag({name}, {days}) OVER w"
            for name in ("o3", "no2")
        }
    return exprs


def target_exprs(pollutant: str) -> dict[str, str]:
    """Return a pollutant's target expressions by name, using the same window as ``feature_exprs``."""
    name = pollutant.lower()
    return {
        f"{name}_plus_{days}_day": f"lead({name}, {days}) OVER w" for days in (1, 2, 3)
    }


def complete_inputs_query(daily: str) -> str:
    """Select the days with no null features ``x``, per pollutant. The targets ``y`` may contain nulls."""
    gap_filled = f"""(
        SELECT * FROM (
            SELECT site_id, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
            FROM {daily} GROUP BY site_id)
        LEFT JOIN {daily} USING (site_id, obs_date))"""
    union_query = " UNION ALL ".join(
        f"""(SELECT site_id, '{pollutant}' AS pollutant, obs_date,
                [{", ".join(feature_exprs(pollutant).values())}]::DOUBLE[] AS x,
                [{", ".join(target_exprs(pollutant).values())}] AS y
            FROM {gap_filled} WINDOW w AS (PARTITION BY site_id ORDER BY obs_date))"""
        for pollutant in ("NO2", "O3")
    )
    return f"(SELECT * FROM ({union_query}) WHERE list_count(x) = len(x))"


FEATURE_NAMES = f"""(VALUES ('NO2', {list(feature_exprs("NO2"))}), ('O3', {list(feature_exprs("O3"))}))
    AS catalog(pollutant, names)"""

MODELS = f"""(
    SELECT *, list_transform(features, lambda name: list_position(names, name)) AS places
    FROM published_models JOIN {FEATURE_NAMES} USING (pollutant))"""

EXAMPLES = f"""(
    SELECT *, CASE (row_number() OVER (PARTITION BY site_id, pollutant ORDER BY obs_date DESC) - 1) // 365
        WHEN 0 THEN 'test' WHEN 1 THEN 'validation' ELSE 'train' END AS split
    FROM {complete_inputs_query(HISTORY)} WHERE list_count(y) = 3
    QUALIFY count(*) OVER (PARTITION BY site_id, pollutant) > 730)"""


def predictions_query(inputs: str) -> str:
    """Apply the published models to complete inputs, giving a ``predicted`` and ``actual`` value per day and horizon."""
    return f"""(
        WITH RECURSIVE stages AS (
            SELECT pollutant, unnest(layers) AS layer, generate_subscripts(layers, 1) - 1 AS depth FROM published_models
        ), signals AS (
            SELECT site_id, pollutant, obs_date, y, 0 AS depth,
                list_transform(places, lambda place, i: (x[place] - feature_mean[i]) / feature_scale[i]) AS signal
            FROM {inputs} JOIN {MODELS} USING (pollutant)
            UNION ALL
            SELECT site_id, pollutant, obs_date, y, depth + 1, list(value ORDER BY unit)
            FROM (
                SELECT site_id, pollutant, obs_date, y, depth, unit, bias + list_dot_product(weights, fed) AS value
                FROM (SELECT *, if(depth = 0, signal, list_transform(signal, lambda v: greatest(v, 0))) AS fed
                    FROM signals)
                JOIN (SELECT pollutant, depth, unnest(layer.weights) AS weights, unnest(layer.bias) AS bias,
                    generate_subscripts(layer.bias, 1) AS unit FROM stages) USING (pollutant, depth))
            GROUP BY site_id, pollutant, obs_date, y, depth
        )
        SELECT site_id, pollutant, obs_date, horizon, y[horizon] AS actual,
            signal[horizon] * target_scale[horizon] + target_mean[horizon] AS predicted
        FROM (SELECT *, unnest([1, 2, 3]) AS horizon FROM signals)
        JOIN (SELECT pollutant, len(layers) AS depth, target_mean, target_scale FROM published_models)
            USING (pollutant, depth))"""


def forecast_rows_query(inputs: str) -> str:
    """Select the published models' predictions in the forecast history schema."""
    return f"""(
        SELECT site_id, pollutant, obs_date AS date_predicted, obs_date + horizon AS target_date,
            predicted AS prediction_value
        FROM {predictions_query(inputs)})"""
