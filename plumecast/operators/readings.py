"""From hourly station readings to daily values, and how complete and how spread those readings are."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    avg,
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    covar_pop,
    explode,
    expr,
    floor,
    greatest,
    instr,
    lag,
    least,
    length,
    lit,
    percentile_approx,
    reverse,
    row_number,
    size,
    sort_array,
    split,
    stddev_pop,
    struct,
    timestamp_add,
    try_divide,
    when,
)

from plumecast.domain import POLLUTANTS, SITE_SERIES_KEY, STATION_SERIES_KEY
from plumecast.functions.errors import rmse
from plumecast.functions.times import hours_since_epoch, service_date, service_day_end
from plumecast.operators.revisions import keep_latest_by_key
from plumecast.operators.series import date_ordered_window
from plumecast.runtime import repartition_by_size

READING_KEY = (*STATION_SERIES_KEY, "measured_at")
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# In µg/m³: a daily mean beyond the first is a faulty sensor's, and a series that varies less than the second is flat.
_ORDINARY_LIMIT, _FLAT_SPREAD = 1e4, 1e-4


def _count_and_mean_exprs() -> list[Column]:
    return [
        count("concentration").alias("n_values"),
        avg("concentration").alias("mean_value"),
    ]


def deduplicate_readings(feed: DataFrame, *, with_date: bool = False) -> DataFrame:
    """One reading per station, pollutant and instant: the latest to arrive, even if it blanks the value.

    Nearly every reading is its own key, so a task that reduced a whole split of a large feed would hold all of it. Such
    a feed is first dealt out by station and day, which also lets daily aggregates shrink it before their shuffle.

    ``with_date`` adds that calendar day as ``obs_date``. Grouping such a feed by station and ``obs_date`` needs no
    further shuffle, and so stays in tasks of bounded size.
    """
    timed = feed.where(col("measured_at").isNotNull()).select(
        *READING_KEY, "reading_id", "concentration"
    )
    by_day = repartition_by_size(
        timed.withColumn("obs_date", col("measured_at").cast("date")),
        [*STATION_SERIES_KEY, "obs_date"],
    )
    current = keep_latest_by_key(
        by_day, [*READING_KEY, "obs_date"], ["reading_id"]
    ).drop("reading_id")
    return current if with_date else current.drop("obs_date")


def compute_station_daily_means(
    readings: DataFrame,
    time: str = "measured_at",
    keys: Sequence[str] = STATION_SERIES_KEY,
) -> DataFrame:
    """Each station's mean per calendar day. A day with only missing values has a null mean."""
    return readings.groupBy(*keys, col(time).cast("date").alias("obs_date")).agg(
        *_count_and_mean_exprs()
    )


def compute_site_daily_means(by_station: DataFrame) -> DataFrame:
    """The mean of the stations' daily means, so every station weighs the same. Models are trained on this."""
    day_key = [*SITE_SERIES_KEY, "obs_date"]
    days = repartition_by_size(
        by_station.select(*day_key, "mean_value"), day_key
    ).groupBy(*day_key)
    return days.agg(
        count("mean_value").alias("n_stations"), avg("mean_value").alias("mean_value")
    )


def compute_service_day_means(
    readings: DataFrame, keys: Sequence[str] = SITE_SERIES_KEY
) -> DataFrame:
    """The mean of all of a site's readings from 09:00 to 09:00, so every reading weighs the same. Serving uses this."""
    return readings.groupBy(*keys, service_date("measured_at").alias("obs_date")).agg(
        *_count_and_mean_exprs()
    )


def collect_arrivals_by_station_day(feed: DataFrame, *details: str) -> DataFrame:
    """Each station's distinct ``arrivals`` per pollutant and service day, with any further ``details`` of them.

    This is a plain aggregate, so a stream can keep it in its state store.
    """
    arrival = struct("measured_at", "reading_id", "concentration", *details)
    timed = feed.where(col("measured_at").isNotNull())
    days = timed.groupBy(
        *STATION_SERIES_KEY, service_date("measured_at").alias("obs_date")
    )
    return days.agg(collect_set(arrival).alias("arrivals"))


def compute_arrival_means(days: DataFrame) -> DataFrame:
    """Replace ``arrivals`` with the number and mean of the values that count: the latest arrival of every instant."""
    is_latest = "at = 0 OR arrival.measured_at != arrivals[at - 1].measured_at"
    counted = f"filter(arrivals, (arrival, at) -> ({is_latest}) AND arrival.concentration IS NOT NULL).concentration"
    total = aggregate("arrivals", lit(0.0), lambda so_far, value: so_far + value)
    n_values = size("arrivals").cast("bigint")
    return (
        days.withColumn("arrivals", sort_array("arrivals", asc=False))
        .withColumn("arrivals", expr(counted))
        .withColumns({"n_values": n_values, "mean_value": try_divide(total, n_values)})
        .drop("arrivals")
    )


def compute_finalized_arrival_means(
    days: DataFrame, grace_hours: int = 24
) -> DataFrame:
    """``means_of_arrivals`` that are final ``grace_hours`` after the day ends. Later rows only count in ``n_late``.

    Lateness is judged by each arrival's ``received_at``, so the result does not depend on when rows are processed.
    """
    closes_at = timestamp_add("HOUR", lit(grace_hours), service_day_end("obs_date"))
    in_time = F.filter("arrivals", lambda arrival: arrival["received_at"] < closes_at)
    n_late = (size("arrivals") - size(in_time)).cast("bigint")
    return compute_arrival_means(
        days.withColumns({"arrivals": in_time, "n_late": n_late})
    )


def pool_means(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine rows of ``n_values`` and ``mean_value`` into the mean of all their values. Other counts are added up."""
    counts = [
        F.sum(name).alias(name) for name in parts.columns if name.startswith("n_")
    ]
    mean = try_divide(F.sum(col("n_values") * col("mean_value")), F.sum("n_values"))
    return parts.groupBy(*keys).agg(*counts, mean.alias("mean_value"))


def compute_block_means(readings: DataFrame, block_size: int = 24) -> DataFrame:
    """The mean of each run of ``block_size`` consecutive readings of a station, dated by the run's first reading.

    Readings are numbered within their day and shifted by the count of all earlier days, so no task has to sort a
    station's whole record.
    """
    day_key = [*STATION_SERIES_KEY, "obs_date"]
    dated = repartition_by_size(
        readings.withColumn("obs_date", col("measured_at").cast("date")), day_key
    )
    earlier_days = date_ordered_window(STATION_SERIES_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Both branches share one scan and first shuffle only if the optimizer prunes and filters them alike. Hence the
    # count goes through the value, and the join, in which every row finds its day, is an outer one.
    n_rows = count("concentration") + count_if(col("concentration").isNull())
    days = dated.groupBy(*day_key).agg(n_rows.alias("n_rows"))
    offsets = days.select(*day_key, F.sum("n_rows").over(earlier_days).alias("offset"))
    within_day = row_number().over(Window.partitionBy(*day_key).orderBy("measured_at"))
    return (
        dated.join(offsets, day_key, "full")
        .withColumn(
            "block_no",
            floor((coalesce("offset", lit(0)) + within_day - 1) / block_size),
        )
        .groupBy(*STATION_SERIES_KEY, "block_no")
        .agg(
            F.min("obs_date").alias("obs_date"),
            count("*").alias("n_rows"),
            avg("concentration").alias("mean_value"),
        )
    )


def compare_daily_mean_definitions(readings: DataFrame) -> DataFrame:
    """How far ``service_days``, which models are served with, departs from ``site_days``, which they learned from."""
    day_key = [*SITE_SERIES_KEY, "obs_date"]
    training = compute_site_daily_means(compute_station_daily_means(readings)).select(
        *day_key, col("mean_value").alias("training")
    )
    serving = compute_service_day_means(readings).select(
        *day_key, col("mean_value").alias("serving")
    )
    gap = col("serving") - col("training")
    # Both sides are partitioned by the join key already. An outer join adds no filters that would tell their common
    # first shuffle apart, so that shuffle runs once.
    return (
        training.join(serving, day_key, "full")
        .groupBy(*SITE_SERIES_KEY)
        .agg(
            count(gap).alias("n_days"),
            avg(gap).alias("mean_gap"),
            rmse("serving", "training").alias("rms_gap"),
            F.max(F.abs(gap)).alias("max_abs_gap"),
        )
        .where("n_days > 0")
    )


def compute_peer_agreement(by_station: DataFrame) -> DataFrame:
    """How each station's daily means compare with the mean of its site's other stations on the same days.

    The peers' sum is the site's sum less the station's own part, so no station is paired with another. Spikes are
    summed apart from ordinary values, which they would otherwise round away.
    """
    day_key = [*SITE_SERIES_KEY, "obs_date"]
    own = col("mean_value")
    spike = when(F.abs(own) > _ORDINARY_LIMIT, own).otherwise(0.0)
    measured = by_station.where(own.isNotNull())
    sums = (
        count("*").alias("n_stations"),
        F.sum(own - spike).alias("ordinary"),
        F.sum(spike).alias("spikes"),
    )
    peers = try_divide(
        (col("ordinary") - (own - spike)) + (col("spikes") - spike),
        col("n_stations") - 1,
    )
    days = measured.join(measured.groupBy(*day_key).agg(*sums), day_key).select(
        *STATION_SERIES_KEY,
        when(col("n_stations") > 1, own).alias("own"),
        peers.alias("peers"),
    )
    spreads = stddev_pop("own"), stddev_pop("peers")
    correlation = try_divide(covar_pop("own", "peers"), spreads[0] * spreads[1])
    return days.groupBy(*STATION_SERIES_KEY).agg(
        count("peers").alias("n_days"),
        avg(col("own") - col("peers")).alias("mean_gap"),
        rmse("own", "peers").alias("rms_gap"),
        when(least(*spreads) >= _FLAT_SPREAD, correlation).alias("correlation"),
    )


def _compute_daily_coverage(feed: DataFrame) -> DataFrame:
    """Per station and day: how many hours have a value, the first and the last, and the longest gap between them."""
    days = (
        deduplicate_readings(feed)
        .where(col("concentration").isNotNull())
        .groupBy(*STATION_SERIES_KEY, col("measured_at").cast("date").alias("obs_date"))
        .agg(expr("bit_or(shiftleft(1, hour(measured_at))) AS hours"))
    )
    # One character per hour from midnight up to the last covered hour: "0011" means 02:00 and 03:00.
    timeline = reverse(F.bin("hours"))
    midnight = hours_since_epoch(col("obs_date").cast("timestamp_ntz"))
    gaps = F.slice(split(timeline, "1"), 2, 24)
    return days.withColumns(
        {
            "n_covered": bit_count("hours"),
            "first_hour": midnight + instr(timeline, "1") - 1,
            "last_hour": midnight + length(timeline) - 1,
            "outage": length(array_max(gaps)),
        }
    )


def compute_coverage(feed: DataFrame, stations: DataFrame) -> DataFrame:
    """Per listed station and pollutant, the share of the feed's hours with a value, and the longest run without one."""
    first, last = (
        hours_since_epoch(extreme("measured_at")) for extreme in (F.min, F.max)
    )
    span = feed.agg(struct(first.alias("first"), last.alias("last"))).scalar()
    since_previous_day = (
        col("first_hour")
        - lag("last_hour").over(date_ordered_window(STATION_SERIES_KEY))
        - 1
    )
    reported = (
        _compute_daily_coverage(feed.where(col("pollutant").isin(list(POLLUTANTS))))
        .withColumn("outage", greatest("outage", since_previous_day))
        .groupBy(*STATION_SERIES_KEY)
        .agg(
            F.sum("n_covered").alias("n_covered"),
            F.min("first_hour").alias("first_hour"),
            F.max("last_hour").alias("last_hour"),
            F.max("outage").alias("outage"),
        )
    )
    expected = stations.select(
        "site_id", "station_code", explode(lit(list(POLLUTANTS))).alias("pollutant")
    )
    n_hours = expr("coalesce(span.last - span.first + 1, 0)")
    n_covered = expr("coalesce(n_covered, 0)")
    longest_outage = expr(
        "greatest(first_hour - span.first, outage, span.last - last_hour)"
    )
    return (
        expected.join(reported, list(STATION_SERIES_KEY), "left")
        .withColumn("span", span)
        .select(
            "station_code",
            "pollutant",
            "site_id",
            n_hours.alias("n_hours"),
            n_covered.alias("n_covered"),
            try_divide(n_covered, n_hours).alias("coverage"),
            coalesce(longest_outage, n_hours).alias("longest_outage"),
        )
    )


def summarize_distribution(
    readings: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Exact extremes and sketched quantiles per site and pollutant; a quantile's rank is off by at most 1/accuracy."""
    summary = (
        readings.where(col("concentration").isNotNull())
        .groupBy(*SITE_SERIES_KEY)
        .agg(
            count("*").alias("n_values"),
            F.min("concentration").alias("min_value"),
            percentile_approx(
                "concentration", list(quantiles.values()), accuracy
            ).alias("quantiles"),
            F.max("concentration").alias("max_value"),
        )
    )
    estimates = [
        col("quantiles")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return summary.select(
        *SITE_SERIES_KEY, "n_values", "min_value", *estimates, "max_value"
    )
