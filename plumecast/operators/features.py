"""Model features and targets. Training and serving share these definitions to prevent training-serving skew.

Offsets are in calendar days: if a date is absent, its feature is null and is not filled from a neighbouring row. All
windows are partitioned by site, so building a full feature table takes one shuffle of the narrow daily rows.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    inline_outer,
    lag,
    least,
    lit,
    struct,
    when,
)

from plumecast.domain import (
    FORECAST_HORIZON_DAYS,
    DAYS_PER_YEAR,
    MEASUREMENT_COLUMNS,
    POLLUTANT_COLUMNS,
    POLLUTANTS,
    SITE_KEY,
    SITE_DAY_KEY,
)
from plumecast.functions import alias_columns
from plumecast.functions.calendar import CYCLICAL_FIELDS, cyclical_fields
from plumecast.operators.bundles import repartition_bundled
from plumecast.operators.revisions import keep_latest_by_key
from plumecast.operators.series import date_ordered_window, expanding_window
from plumecast.runtime import repartition_by_size

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")

# Measures used for each pollutant's lag features and for the last-year features, in model input order.
_SHARED_MEASURES = (
    "no2",
    "o3",
    "wind_speed",
    "mean_temp",
    "global_radiation",
    "minimum_visibility",
    "humidity",
)
LAGGED_MEASURES = {
    "NO2": (*_SHARED_MEASURES, "precipitation", "pressure"),
    "O3": _SHARED_MEASURES,
}
LAST_YEAR_MEASURES = ("o3", "no2")

# Last-year features extend this many days past the same day last year. Leap years get no special treatment.
_DAYS_AFTER = 3
_MIN_LAST_YEAR_LAG = DAYS_PER_YEAR - _DAYS_AFTER

_SITE_DATE_WINDOW = "PARTITION BY site_id ORDER BY obs_date"


class Term(NamedTuple):
    """A ``_pad_calendar`` output column lagged by ``days_back`` days. A negative offset is a lead."""

    source: str
    days_back: int

    @classmethod
    def last_year(cls, measure: str, days_back: int) -> "Term":
        return cls(f"{measure}_year_ago", days_back - _MIN_LAST_YEAR_LAG)

    @property
    def name(self) -> str:
        return f"`{self.source}@{self.days_back}`" if self.days_back else self.source

    @property
    def sql(self) -> str:
        return (
            f"lag({self.source}, {self.days_back}) OVER ({_SITE_DATE_WINDOW})"
            if self.days_back
            else self.source
        )


@dataclass(frozen=True)
class FeatureSpec:
    """Features, targets and per-site holdout sizes for one pollutant's model.

    ``inputs`` pins the feature selection and order, e.g. to match a saved model. By default all features are used.
    """

    pollutant: str
    lag_days: int = 7
    sma_days: int = 7
    days_ahead: int = FORECAST_HORIZON_DAYS
    validation_rows: int = 365
    test_rows: int = 365
    inputs: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        if self.pollutant not in POLLUTANTS:
            raise ValueError(
                f"cannot forecast {self.pollutant!r}; choose from {', '.join(POLLUTANTS)}"
            )
        if min(self.lag_days, self.sma_days, self.days_ahead) < 1:
            raise ValueError("lag_days, sma_days and days_ahead must be at least 1")
        if unknown := set(self.inputs or ()) - set(self._catalog()):
            raise ValueError(
                f"unknown {self.pollutant} features: {', '.join(sorted(unknown))}"
            )

    @property
    def features(self) -> tuple[str, ...]:
        """Feature names, in model input order."""
        return tuple(self.inputs or self._catalog())

    @property
    def targets(self) -> tuple[str, ...]:
        """Target names, one per horizon."""
        return tuple(
            f"{self.pollutant.lower()}_plus_{days}_day"
            for days in range(1, self.days_ahead + 1)
        )

    @property
    def recent_reach(self) -> range:
        """Lookback offsets of the recent rows that a forecast reads, in days."""
        return range(max(self.lag_days + 1, self.sma_days))

    @property
    def last_year_reach(self) -> dict[str, int]:
        """Lookback offsets of the last-year pollution rows, in days, keyed by feature suffix."""
        offsets_before = {
            f"last_year_{days}_days_before": DAYS_PER_YEAR + days
            for days in range(1, self.lag_days + 1)
        }
        return {
            "last_year": DAYS_PER_YEAR,
            **offsets_before,
            f"last_year_{_DAYS_AFTER}_days_after": _MIN_LAST_YEAR_LAG,
        }

    @property
    def sources(self) -> list[str]:
        """Calendar columns that the features and targets are derived from."""
        return sorted({term.source for term in self.terms(with_targets=True)})

    def vectors(self, with_targets: bool) -> dict[str, list[list[Term]]]:
        """Return the elements of the ``features`` and optional ``targets`` arrays. Each is the mean of its terms."""
        catalog = self._catalog()
        features = [catalog[name] for name in self.features]
        targets = [
            [Term(self.pollutant.lower(), -days)]
            for days in range(1, self.days_ahead + 1)
        ]
        return (
            {"features": features, "targets": targets}
            if with_targets
            else {"features": features}
        )

    def terms(self, with_targets: bool) -> set[Term]:
        """Return the distinct terms used by ``vectors``."""
        return {
            term
            for vector in self.vectors(with_targets).values()
            for element in vector
            for term in element
        }

    def _catalog(self) -> dict[str, list[Term]]:
        lagged = LAGGED_MEASURES[self.pollutant]
        catalog = {
            name: [Term(name, 0)] for name in (*MEASUREMENT_COLUMNS, *CYCLICAL_FIELDS)
        }
        catalog |= {
            f"{name}_lag_{k}": [Term(name, k)]
            for name in lagged
            for k in range(1, self.lag_days + 1)
        }
        catalog |= {
            f"{name}_sma_{self.sma_days}": [Term(name, k) for k in range(self.sma_days)]
            for name in lagged
        }
        for suffix, days in self.last_year_reach.items():
            catalog |= {
                f"{name}_{suffix}": [Term.last_year(name, days)]
                for name in LAST_YEAR_MEASURES
            }
        return catalog


def get_required_dates(specs: Iterable[FeatureSpec], as_of: date) -> list[date]:
    """Return the dates needed to compute the features for ``as_of``."""
    offsets = {
        days
        for spec in specs
        for days in (*spec.recent_reach, *spec.last_year_reach.values())
    }
    return sorted(as_of - timedelta(days) for days in offsets)


def _pad_calendar(daily: DataFrame, terms: Iterable[Term]) -> DataFrame:
    """Pad date gaps with null rows so that every term can be computed as a row offset.

    Padding before each stored row is capped at the largest term offset, which bounds the cost of long gaps. Last
    year's pollution is looked up by date once per row and added as ``<measure>_year_ago``.
    """
    max_offset = max(abs(term.days_back) for term in terms)
    gap_days = datediff("obs_date", lag("obs_date").over(date_ordered_window())) - 1
    value_exprs = [
        f"if(back = 0, {name}, NULL) AS {name}"
        for name in daily.columns
        if name not in SITE_DAY_KEY
    ]
    year_ago_window = f"({_SITE_DATE_WINDOW} RANGE BETWEEN {_MIN_LAST_YEAR_LAG} PRECEDING AND {_MIN_LAST_YEAR_LAG} PRECEDING)"
    return (
        daily.withColumn("padding", least(gap_days, lit(max_offset)))
        .selectExpr("*", "explode(sequence(padding, 0, -1)) AS back")
        .selectExpr(
            "site_id",
            "date_sub(obs_date, back) AS obs_date",
            "back = 0 AS is_stored",
            *value_exprs,
        )
        .selectExpr(
            "*",
            *[
                f"max({name}) OVER {year_ago_window} AS {name}_year_ago"
                for name in LAST_YEAR_MEASURES
            ],
        )
    )


def _index_specs_by_pollutant(specs: Iterable[FeatureSpec]) -> dict[str, FeatureSpec]:
    return {spec.pollutant: spec for spec in specs}


def _with_completeness_flags(
    daily: DataFrame, specs: Mapping[str, FeatureSpec], with_targets: bool
) -> DataFrame:
    """Return the padded calendar with a ``complete_<key>`` flag per spec, without computing any features."""

    def build_completeness_sql(terms: set[Term]) -> str:
        sources_by_lag: dict[int, list[str]] = {}
        for term in sorted(terms):
            sources_by_lag.setdefault(term.days_back, []).append(term.source)
        # Nulls propagate through addition, so one lag per offset checks every column read at that offset.
        sums = [
            Term(" + ".join(names), days_back).sql
            for days_back, names in sources_by_lag.items()
        ]
        return f"is_stored AND {' + '.join(sums)} IS NOT NULL"

    terms_by_spec = {key: spec.terms(with_targets) for key, spec in specs.items()}
    measures = daily.selectExpr(
        *SITE_DAY_KEY, *[f"double({name}) AS {name}" for name in MEASUREMENT_COLUMNS]
    )
    calendar = _pad_calendar(
        measures, set().union(*terms_by_spec.values())
    ).withColumns(cyclical_fields("obs_date"))
    return calendar.selectExpr(
        "*",
        *[
            f"{build_completeness_sql(terms)} AS complete_{key}"
            for key, terms in terms_by_spec.items()
        ],
    )


def _assemble_vectors(
    calendar: DataFrame,
    specs: Sequence[FeatureSpec],
    with_targets: bool,
    label_exprs: Sequence[str],
) -> DataFrame:
    """Build one row of vectors per calendar row and spec where the spec's SQL in ``label_exprs`` is not null."""

    def build_array_sql(vector: list[list[Term]]) -> str:
        sums = [" + ".join(term.name for term in terms) for terms in vector]
        means = [
            total if len(terms) == 1 else f"({total}) / {len(terms)}"
            for total, terms in zip(sums, vector)
        ]
        return f"array({', '.join(means)})"

    terms = sorted(set().union(*(spec.terms(with_targets) for spec in specs)))
    vectors = {spec.pollutant: spec.vectors(with_targets) for spec in specs}
    lagged = calendar.selectExpr(
        *SITE_DAY_KEY,
        *[
            f"{sql} AS label_{pollutant}"
            for sql, pollutant in zip(label_exprs, vectors, strict=True)
        ],
        *[
            f"{term.sql} AS {term.name}" if term.days_back else term.name
            for term in terms
        ],
    )
    # The lambda also keeps this projection out of whole-stage code generation, which would build the long arrays in one
    # method too large for the JVM to compile.
    candidates = ", ".join(
        f"struct('{pollutant}' AS pollutant, label_{pollutant} AS label)"
        for pollutant in vectors
    )
    assembled = lagged.selectExpr(
        *SITE_DAY_KEY,
        f"filter(array({candidates}), candidate -> candidate.label IS NOT NULL) AS wanted",
        *[
            f"{build_array_sql(vector)} AS {name}_{pollutant}"
            for pollutant, spec_vectors in vectors.items()
            for name, vector in spec_vectors.items()
        ],
    )
    vector_exprs = [
        "CASE pollutant "
        + " ".join(
            f"WHEN '{pollutant}' THEN {name}_{pollutant}" for pollutant in vectors
        )
        + f" END AS {name}"
        for name in specs[0].vectors(with_targets)
    ]
    if len(specs) == 1:
        # Avoid a generator: Spark drops its output ordering and would re-sort all vectors for the next window.
        labelled = assembled.where(
            f"label_{specs[0].pollutant} IS NOT NULL"
        ).selectExpr(
            "*",
            "get(wanted, 0).pollutant AS pollutant",
            "get(wanted, 0).label AS label",
        )
    else:
        labelled = assembled.selectExpr("*", "inline(wanted)")
    return labelled.selectExpr(*SITE_DAY_KEY, "pollutant", "label", *vector_exprs)


def build_model_inputs(daily: DataFrame, specs: Sequence[FeatureSpec]) -> DataFrame:
    """Build a ``features`` array for each site, day and pollutant that has no missing features."""
    label_exprs = [f"if(complete_{spec.pollutant}, true, NULL)" for spec in specs]
    calendar = _with_completeness_flags(
        daily, _index_specs_by_pollutant(specs), with_targets=False
    )
    return _assemble_vectors(calendar, specs, False, label_exprs).drop("label")


def chronological_split(
    is_usable: Column,
    validation_rows: int,
    test_rows: int,
    keys: Sequence[str] = SITE_KEY,
) -> Column:
    """Label each series' latest usable rows ``test``, the preceding ones ``validation`` and the rest ``train``.

    The label is null for unusable rows, and for every row of a series whose training split would be empty.
    """
    full_window = date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_usable = count_if(is_usable).over(full_window)
    n_following = n_usable - count_if(is_usable).over(expanding_window(keys))
    label = (
        when(n_following < test_rows, TEST)
        .when(n_following < test_rows + validation_rows, VALIDATION)
        .otherwise(TRAIN)
    )
    return when(is_usable & (n_usable > test_rows + validation_rows), label)


def _with_splits(
    daily: DataFrame, specs: Mapping[str, FeatureSpec], hold_out: bool = True
) -> DataFrame:
    def assign_split(is_usable: Column, spec: FeatureSpec) -> Column:
        return (
            chronological_split(is_usable, spec.validation_rows, spec.test_rows)
            if hold_out
            else when(is_usable, TRAIN)
        )

    split_cols = {
        f"split_{key}": assign_split(col(f"complete_{key}"), spec)
        for key, spec in specs.items()
    }
    return _with_completeness_flags(daily, specs, with_targets=True).withColumns(
        split_cols
    )


def build_examples(
    daily: DataFrame, specs: Sequence[FeatureSpec], splits: Collection[str] = SPLITS
) -> DataFrame:
    """Build ``features`` and ``targets`` arrays per pollutant for the complete rows in the given splits."""
    splits_sql = ", ".join(f"'{split}'" for split in splits)
    label_exprs = [
        f"if(split_{spec.pollutant} IN ({splits_sql}), split_{spec.pollutant}, NULL)"
        for spec in specs
    ]
    calendar = _with_splits(
        repartition_by_size(daily, SITE_KEY), _index_specs_by_pollutant(specs)
    )
    return _assemble_vectors(calendar, specs, True, label_exprs).withColumnRenamed(
        "label", "split"
    )


def build_example_calendar(
    daily: DataFrame, *specs: FeatureSpec, hold_out: bool = True
) -> DataFrame:
    """Return the padded calendar underlying ``build_examples``, with the specs' ``sources`` and each day's split.

    The first spec's split is in ``split_0``, and so on. With a site's rows sorted by date, each term of an example is
    ``days_back`` rows before it. If ``hold_out`` is false, all complete days go to the train split, however short the
    site's history is.
    """
    specs_by_index = {str(index): spec for index, spec in enumerate(specs)}
    columns = [
        *SITE_DAY_KEY,
        *[f"split_{index}" for index in specs_by_index],
        *get_source_columns(specs),
    ]
    # These shuffle files stay on disk for as long as models are being trained on the calendar.
    by_site = repartition_bundled(
        daily.select(*SITE_DAY_KEY, *MEASUREMENT_COLUMNS), SITE_KEY
    )
    return _with_splits(by_site, specs_by_index, hold_out).select(columns)


def get_source_columns(specs: Iterable[FeatureSpec]) -> list[str]:
    """Return the calendar columns used by any of the specs."""
    return sorted({source for spec in specs for source in spec.sources})


def summarize_splits(daily: DataFrame, specs: Sequence[FeatureSpec]) -> DataFrame:
    """Report row counts, whether there is enough data to train, and split start dates per site and pollutant."""

    def build_summary(pollutant: str) -> Column:
        is_complete = col(f"complete_{pollutant}")
        split = col(f"split_{pollutant}")
        stats = {
            "pollutant": lit(pollutant),
            "n_rows": count("*"),
            "n_complete": count_if(is_complete),
            "n_dropped": count_if(~is_complete),
            "accepted": count(split) > 0,
            "n_train": count_if(split == TRAIN),
        }
        start_dates = {
            f"{name}_start": F.min(when(split == name, col("obs_date")))
            for name in SPLITS
        }
        return struct(*alias_columns(stats | start_dates))

    summaries = array(*[build_summary(spec.pollutant) for spec in specs]).alias(
        "summaries"
    )
    calendar = _with_splits(
        repartition_by_size(daily, SITE_KEY), _index_specs_by_pollutant(specs)
    )
    site_summaries = calendar.where("is_stored").groupBy("site_id").agg(summaries)
    return site_summaries.select("site_id", inline_outer("summaries"))


def lookup_last_year_pollution(
    live: DataFrame, history: DataFrame, days_before: int = 7
) -> DataFrame:
    """Look up the pollution around the same day last year for each day in the ``live`` feed.

    Rows in ``live`` take precedence, even if their values are null. Other days come from ``history``, which is read
    only from the start of the feed's lookback window.
    """
    offsets = {"last_year": DAYS_PER_YEAR}
    offsets |= {
        f"before_{days}": DAYS_PER_YEAR + days for days in range(1, days_before + 1)
    }
    offsets[f"after_{_DAYS_AFTER}"] = _MIN_LAST_YEAR_LAG
    terms_by_pollutant = {
        pollutant: [
            Term.last_year(pollutant.lower(), days) for days in offsets.values()
        ]
        for pollutant in POLLUTANTS
    }
    all_terms = [term for terms in terms_by_pollutant.values() for term in terms]

    columns = [*SITE_DAY_KEY, *POLLUTANT_COLUMNS]
    lookback_start = live.agg(
        date_sub(F.min("obs_date"), max(offsets.values()))
    ).scalar()
    lookback = history.where(col("obs_date") >= lookback_start).selectExpr(
        *columns, "false AS is_live"
    )
    combined = (
        live.selectExpr(*columns, "true AS is_live")
        .unionByName(lookback)
        .repartition("site_id")
    )
    stack_rows = [
        ", ".join([f"'{pollutant}'", "obs_date", *(term.name for term in terms)])
        for pollutant, terms in terms_by_pollutant.items()
    ]
    return (
        _pad_calendar(
            keep_latest_by_key(combined, SITE_DAY_KEY, ["is_live"]), all_terms
        )
        .selectExpr(
            *SITE_DAY_KEY,
            "is_live",
            *[f"{term.sql} AS {term.name}" for term in all_terms],
        )
        .where("is_live")
        .selectExpr(
            "site_id",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (pollutant, obs_date, {', '.join(offsets)})",
        )
    )
