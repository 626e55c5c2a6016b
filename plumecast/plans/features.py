"""Feature tables, training frames and scalers."""

from pyspark.sql import DataFrame, SparkSession

from plumecast.domain import (
    FORECAST_HORIZON_DAYS,
    MEASUREMENT_COLUMNS,
    POLLUTANTS,
    SITE_DAY_KEY,
    SITE_SERIES_KEY,
)
from plumecast.functions import alias_columns
from plumecast.functions.calendar import (
    calendar_fields,
    cyclical_fields,
    one_hot_fields,
)
from plumecast.operators import scaling, series
from plumecast.operators.columns import unpivot_pollutants
from plumecast.operators.features import (
    TRAIN,
    FeatureSpec,
    lookup_last_year_pollution,
    build_examples,
    summarize_splits,
)
from plumecast.operators.revisions import deduplicate_daily_feed
from plumecast.runtime import resolve_output_dir
from plumecast.sources.exports import write_parquet
from plumecast.sources.tables import read_table
from plumecast.sources.training_input import TrainingInput


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_history")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive weekday, month and year features, with cyclical (sine and cosine) encodings of weekday and month."""
    fields = calendar_fields("obs_date") | cyclical_fields("obs_date")
    return _read_history(spark, data_dir).select(*SITE_DAY_KEY, *alias_columns(fields))


def calendar_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode weekday and month as 19 indicator columns."""
    return _read_history(spark, data_dir).select(
        *SITE_DAY_KEY, *alias_columns(one_hot_fields("obs_date"))
    )


def lag_lead_features(
    spark: SparkSession,
    data_dir: str,
    *,
    lags: int = 7,
    leads: int = FORECAST_HORIZON_DAYS,
) -> DataFrame:
    """Add lag and lead columns to each pollutant series. Offsets count stored rows, not calendar days."""
    pollution = unpivot_pollutants(_read_history(spark, data_dir))
    return series.with_lags_and_leads(
        pollution, "concentration", lags, leads, SITE_SERIES_KEY
    )


def moving_average(spark: SparkSession, data_dir: str, *, size: int = 7) -> DataFrame:
    """Compute the trailing moving average of each measure over the last ``size`` stored rows."""
    return series.with_moving_average(
        _read_history(spark, data_dir), MEASUREMENT_COLUMNS, size
    ).drop(*MEASUREMENT_COLUMNS)


def exp_moving_average(
    spark: SparkSession, data_dir: str, *, span: int = 7
) -> DataFrame:
    """Compute the exponentially weighted moving average of each measure."""
    return series.with_exponential_average(
        _read_history(spark, data_dir), MEASUREMENT_COLUMNS, span
    ).drop(*MEASUREMENT_COLUMNS)


def last_year_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up last year's pollution around each live feed date, using the live feed and falling back to the history."""
    return lookup_last_year_pollution(
        deduplicate_daily_feed(read_table(spark, data_dir, "feed_pollution")),
        _read_history(spark, data_dir),
    )


def training_split_summary(
    spark: SparkSession, data_dir: str, *, source: TrainingInput = TrainingInput()
) -> DataFrame:
    """Report which sites have enough complete rows for training, and the start date of each split."""
    return summarize_splits(
        source.history(spark, data_dir),
        [source.spec(pollutant) for pollutant in POLLUTANTS],
    )


def fit_scalers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: TrainingInput = TrainingInput(),
) -> DataFrame:
    """Fit per-site scalers on the training split, write them to ``scalers``, and return one row per scaled column."""
    specs = [source.spec(pollutant) for pollutant in POLLUTANTS]
    scalers = scaling.fit_scalers(
        build_examples(source.history(spark, data_dir), specs, [TRAIN])
    )
    return scaling.explode_scalers(
        write_parquet(scalers, f"{resolve_output_dir(spark, output_dir)}/scalers"),
        specs,
    )


def _build_training_frame(history: DataFrame, spec: FeatureSpec) -> DataFrame:
    columns = [
        f"features[{index}] AS {name}" for index, name in enumerate(spec.features)
    ]
    columns += [
        f"targets[{index}] AS {name}" for index, name in enumerate(spec.targets)
    ]
    return scaling.scale_examples(build_examples(history, [spec])).selectExpr(
        *SITE_DAY_KEY, "split", *columns
    )


def training_frame_no2(
    spark: SparkSession, data_dir: str, *, source: TrainingInput = TrainingInput()
) -> DataFrame:
    """Build the NO2 training frame: split, features and targets, standardized on each site's training split."""
    return _build_training_frame(source.history(spark, data_dir), source.spec("NO2"))


def training_frame_o3(
    spark: SparkSession, data_dir: str, *, source: TrainingInput = TrainingInput()
) -> DataFrame:
    """Build the O3 training frame: split, features and targets, standardized on each site's training split."""
    return _build_training_frame(source.history(spark, data_dir), source.spec("O3"))
