"""Plan incremental fetches from the weather and station services based on the data already stored."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from plumecast.domain import (
    FORECAST_HORIZON_DAYS,
    DAYS_PER_YEAR,
    POLLUTANTS,
    RECENT_DAYS,
    STATION_SERIES_KEY,
)
from plumecast.functions.times import service_day_end


@dataclass(frozen=True)
class FetchPolicy:
    """Rules for incrementally loading one feed up to ``end``.

    A site with no stored data starts at ``cold_start``. Otherwise it resumes after its watermark (the last stored day),
    or on that day if ``overlap`` is set. A site that has reached ``end`` is skipped unless ``always_due``. Only days in
    ``counts_from`` .. ``counts_to`` count towards the watermark, because current and last-year rows share a table.
    """

    feed: str
    cold_start: date
    end: date
    counts_from: date | None = None
    counts_to: date | None = None
    overlap: bool = False
    always_due: bool = False

    def last_stored(self) -> Column:
        """Return the aggregate expression for a site's last stored date in this feed."""
        obs_date = col("obs_date")
        return F.max(
            when(
                obs_date.between(
                    self.counts_from or obs_date, self.counts_to or obs_date
                ),
                obs_date,
            )
        )

    def due(self, watermark: Column) -> Column:
        """Return a struct with the inclusive date range to load. Both bounds are null if nothing is due."""
        start = coalesce(
            date_add(watermark, 0 if self.overlap else 1), lit(self.cold_start)
        )
        is_due = watermark.isNull() | (watermark < self.end) | lit(self.always_due)
        return struct(
            lit(self.feed).alias("feed"),
            watermark.alias("last_stored"),
            when(is_due, start).alias("start_date"),
            when(is_due, lit(self.end)).alias("end_date"),
        )


def build_weather_policies(as_of: date) -> list[FetchPolicy]:
    """Build the policies for current and last-year weather. The last-year range refetches its final day every run."""
    return _build_policies(
        "weather", as_of, last_year_days_back=RECENT_DAYS + 1, always_due=True
    )


def build_pollution_policies(as_of: date) -> list[FetchPolicy]:
    """Build the policies for current and last-year pollution."""
    return _build_policies(
        "pollution", as_of, last_year_days_back=RECENT_DAYS, always_due=False
    )


def _build_policies(
    feed: str, as_of: date, last_year_days_back: int, always_due: bool
) -> list[FetchPolicy]:
    year_ago = as_of - timedelta(DAYS_PER_YEAR)
    start = year_ago - timedelta(last_year_days_back)
    end = year_ago + timedelta(FORECAST_HORIZON_DAYS)
    return [
        FetchPolicy(
            feed, as_of - timedelta(RECENT_DAYS), as_of, counts_from=end + timedelta(1)
        ),
        FetchPolicy(
            f"last_year_{feed}",
            start,
            end,
            counts_to=end,
            overlap=True,
            always_due=always_due,
        ),
    ]


def compute_fetch_ranges(
    sites: DataFrame, stored: DataFrame, policies: Sequence[FetchPolicy]
) -> DataFrame:
    """Compute the next date range to load for each site and policy."""
    watermarks = stored.groupBy("site_id").agg(
        *[policy.last_stored().alias(policy.feed) for policy in policies]
    )
    ranges = array(*[policy.due(col(policy.feed)) for policy in policies])
    return sites.join(watermarks, "site_id", "left").select(
        *sites.columns, inline(ranges)
    )


def build_station_requests(
    station_ranges: DataFrame, responses: DataFrame
) -> DataFrame:
    """Build one request per station, pollutant and due date, with its time window and whether it already succeeded."""
    join_keys = [*STATION_SERIES_KEY, "request_date"]
    offsets = sequence(lit(0), datediff("end_date", "start_date"))
    requests = (
        station_ranges.withColumn("offset", explode(offsets))
        .withColumn("request_date", date_add("start_date", "offset"))
        .withColumn("pollutant", explode(lit(list(POLLUTANTS))))
    )
    succeeded = (
        responses.where("http_status = 200")
        .select(*join_keys)
        .distinct()
        .withColumn("answered", lit(True))
    )
    return requests.join(succeeded, join_keys, "left").select(
        "station_code",
        "pollutant",
        "request_date",
        "site_id",
        service_day_end(date_sub("request_date", 1)).alias("window_start"),
        service_day_end("request_date").alias("window_end"),
        col("answered").isNotNull().alias("answered"),
    )
