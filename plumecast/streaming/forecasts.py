"""Generate forecasts from the streaming daily feeds, and recompute them when their inputs are corrected."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, explode, lit, when
from pyspark.sql.streaming import DataStreamWriter

from plumecast.domain import FEED_COLUMNS, POLLUTANT_COLUMNS, SITE_DAY_KEY
from plumecast.models.forecaster import Forecaster, forecast
from plumecast.operators.combine import join_feeds
from plumecast.operators.features import get_required_dates, build_model_inputs
from plumecast.operators.forecasts import explode_forecasts
from plumecast.runtime import run_concurrently
from plumecast.sources.stored_table import StoredTable
from plumecast.streaming.maintenance import foreach_cached_batch


def maintain_forecasts(
    weather_stream: DataFrame,
    pollution_stream: DataFrame,
    models: Sequence[Forecaster],
    weather_table: StoredTable,
    pollution_table: StoredTable,
    forecast_table: StoredTable,
) -> DataStreamWriter:
    """Upsert the weather and pollution streams into their tables, and keep ``forecast_table`` in sync with them.

    An input row affects forecasts issued on its own date and in the following week. A pollution row also affects those
    issued a year later. Only the affected forecasts are deleted, and they are recomputed where features are complete.
    """
    specs = [model.spec for model in models]
    weather_offsets = sorted({offset for spec in specs for offset in spec.recent_reach})
    pollution_offsets = weather_offsets + sorted(
        {offset for spec in specs for offset in spec.last_year_reach.values()}
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        weather_df = batch_df.where("is_weather").drop("is_weather", *POLLUTANT_COLUMNS)
        pollution_df = batch_df.where("NOT is_weather").drop(
            "is_weather", *FEED_COLUMNS
        )
        updates = [(weather_table, weather_df), (pollution_table, pollution_df)]
        run_concurrently(
            forecast_table.spark, [partial(table.upsert, df) for table, df in updates]
        )

        offsets = when(col("is_weather"), lit(weather_offsets)).otherwise(
            lit(pollution_offsets)
        )
        affected_df = batch_df.select(*SITE_DAY_KEY, explode(offsets).alias("days"))
        affected_df = affected_df.select(
            "site_id", date_add("obs_date", "days").alias("obs_date")
        ).distinct()
        issue_dates = {
            obs_date + timedelta(offset)
            for obs_date, is_weather in batch_df.select("obs_date", "is_weather")
            .distinct()
            .collect()
            for offset in (weather_offsets if is_weather else pollution_offsets)
        }

        required_dates = {
            day
            for issue_date in issue_dates
            for day in get_required_dates(specs, issue_date)
        }
        sites_df = batch_df.select("site_id").distinct()
        feed_dfs = [
            table.read_matching(sites_df, table.layout.periods_of_days(required_dates))
            for table in (weather_table, pollution_table)
        ]
        inputs_df = build_model_inputs(join_feeds(*feed_dfs), specs)
        forecasts_df = explode_forecasts(
            forecast(
                inputs_df.join(affected_df, list(SITE_DAY_KEY), "left_semi"), models
            )
        )
        stale_keys_df = affected_df.withColumnRenamed("obs_date", "date_predicted")
        forecast_table.upsert(
            forecasts_df,
            withdrawn=forecast_table.read_matching(
                stale_keys_df, forecast_table.layout.periods_of_days(issue_dates)
            ),
        )

    combined_stream = weather_stream.withColumn("is_weather", lit(True)).unionByName(
        pollution_stream.withColumn("is_weather", lit(False)), allowMissingColumns=True
    )
    return foreach_cached_batch(combined_stream, process_batch)
