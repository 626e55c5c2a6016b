"""Walk-forward backtest of the linear model with yearly retraining, in two passes regardless of the number of years.

A site's training rows for a year are those whose target dates all precede that year. The first pass standardises each
year's training rows by their own mean and standard deviation and reduces them to QR factors, which are merged into one
model per year. The second pass forecasts each year with its model. A task processes one site at a time, and a site has
at most one row per calendar day.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plumecast.models.blocks import as_arrays, tree_reduce
from plumecast.models.estimators import DenseNetwork
from plumecast.models.linear import factor_of, merge_factors, solve_factor
from plumecast.models.site_examples import SiteData, SiteExamples
from plumecast.operators.scaling import CONSTANT_STD_TOLERANCE

MIN_TRAINING_ROWS = 365

_FORECAST_SCHEMA = "obs_date date, test_year int, n_train bigint, actuals array<double>, outputs array<double>, same_day double"


class _TrainingStats(NamedTuple):
    """A site's training statistics for one year: row count, feature and target scalers, and the scaled QR factor."""

    year: int
    n_rows: int
    mean: np.ndarray
    scale: np.ndarray
    factor: np.ndarray


def fit_yearly_models(
    examples: SiteExamples, min_rows: int = MIN_TRAINING_ROWS
) -> dict[int, DenseNetwork]:
    """Fit least squares per year with examples, on all sites (even inactive) with at least ``min_rows`` training rows."""
    sites_rdd = examples.rdd()
    years = sorted(
        sites_rdd.map(lambda site: set(_extract_year(site.day).tolist())).fold(
            set(), set.union
        )
    )

    def compute_factors(site: SiteData) -> dict[int, np.ndarray]:
        return {
            stats.year: stats.factor
            for stats in _iter_yearly_training_stats(
                site, site.values(), years, min_rows
            )
        }

    def merge_by_year(
        left: dict[int, np.ndarray], right: dict[int, np.ndarray]
    ) -> dict[int, np.ndarray]:
        return (
            left
            | right
            | {
                year: merge_factors(left[year], right[year])
                for year in left.keys() & right.keys()
            }
        )

    if not years:
        return {}
    factors_by_year = tree_reduce(sites_rdd.map(compute_factors), merge_by_year)
    return {
        year: solve_factor(factor, examples.spec.days_ahead)
        for year, factor in sorted(factors_by_year.items())
    }


def forecast_years(
    examples: SiteExamples,
    models: Mapping[int, DenseNetwork],
    min_rows: int = MIN_TRAINING_ROWS,
) -> DataFrame:
    """Score each example with its year's model, returning ``outputs`` in original units, ``actuals`` and ``same_day``."""
    spec = examples.spec
    n_features = len(spec.features)
    same_day_index = spec.features.index(spec.pollutant.lower())

    def forecast_site(site: SiteData) -> dict[str, np.ndarray | pa.Array]:
        values = site.values()
        test_years = _extract_year(site.day)
        n_train = np.zeros(len(values), np.int64)
        outputs = np.zeros((len(values), spec.days_ahead))
        for year, n_rows, mean, scale, _ in _iter_yearly_training_stats(
            site, values, sorted(models), min_rows
        ):
            is_test = test_years == year
            scaled_outputs = models[year].predict(
                ((values[is_test] - mean) / scale)[:, :n_features]
            )
            n_train[is_test], outputs[is_test] = (
                n_rows,
                scaled_outputs * scale[n_features:] + mean[n_features:],
            )
        has_forecast = n_train > 0
        scalar_columns = {
            "obs_date": site.day,
            "test_year": test_years,
            "n_train": n_train,
            "same_day": values[:, same_day_index],
        }
        array_columns = {
            "actuals": as_arrays(values[has_forecast, n_features:]),
            "outputs": as_arrays(outputs[has_forecast]),
        }
        return {
            name: column[has_forecast] for name, column in scalar_columns.items()
        } | array_columns

    return examples.per_site(forecast_site, _FORECAST_SCHEMA)


def _extract_year(days: np.ndarray) -> np.ndarray:
    return days.astype("datetime64[Y]").astype(np.int32) + 1970


def _iter_yearly_training_stats(
    site: SiteData, values: np.ndarray, years: list[int], min_rows: int
) -> Iterator[_TrainingStats]:
    """Yield each year's mean, scale and scaled factor, derived from a running QR factor updated once per row."""
    first_train_year = _extract_year(site.day + site.spec.days_ahead) + 1
    # Shift by a row that is in every year's training set, so that constant columns become exactly zero.
    origin = values[first_train_year.argmin()]
    factor = np.empty((0, 1 + len(origin)))
    is_train = np.zeros(len(values), bool)
    for year in years:
        if (is_new := (first_train_year <= year) & ~is_train).any():
            factor = merge_factors(factor, factor_of(values[is_new] - origin))
            is_train = is_train | is_new
        if (n_rows := int(is_train.sum())) >= max(min_rows, 1):
            mean = origin + factor[0, 1:] / factor[0, 0]
            centred_factor = factor[1:, 1:]
            std = np.linalg.norm(centred_factor, axis=0) / np.sqrt(n_rows)
            scale = np.where(
                std > CONSTANT_STD_TOLERANCE * np.maximum(np.abs(mean), 1), std, 1
            )
            scaled_factor = np.zeros_like(factor)
            scaled_factor[0, 0], scaled_factor[1:, 1:] = (
                factor[0, 0],
                centred_factor / scale,
            )
            yield _TrainingStats(year, n_rows, mean, scale, scaled_factor)
