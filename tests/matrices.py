"""Helpers for converting NumPy test data to the DataFrames and blocks used by the solvers."""

from datetime import date, timedelta

import numpy as np

from plumecast.models.blocks import random_blocks
from tests.support import table

SCHEMA = "site_id bigint, pollutant string, obs_date date, features array<double>, targets array<double>, fold int"


def make_examples_df(spark, x, y, fold=0, site=1):
    """Build a DataFrame with one example per row of ``x``, on consecutive dates."""
    folds, sites = (np.broadcast_to(values, len(x)).tolist() for values in (fold, site))
    dates = [date(2000, 1, 1) + timedelta(offset) for offset in range(len(x))]
    return table(
        spark,
        SCHEMA,
        *zip(sites, ["O3"] * len(x), dates, x.tolist(), y.tolist(), folds, strict=True)
    )


def make_blocks(spark, x, y, fold=0, n_blocks=3):
    """Return a context manager that randomly partitions the examples into blocks."""
    return random_blocks(
        make_examples_df(spark, x, y, fold), max_rows=-(-len(x) // n_blocks)
    )


def make_nonlinear_data(n_rows, seed=0):
    """Generate five features and two noisy nonlinear targets. Only the first three features are informative."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n_rows, 5))
    signal = np.column_stack(
        [np.abs(x[:, 0]) + (x[:, 1] > 0), np.sign(x[:, 0]) * np.abs(x[:, 2])]
    )
    return x, signal + rng.normal(0, 0.1, signal.shape)


def rmse(model, x, y):
    """Return the model's root mean squared error over all rows and outputs."""
    return np.sqrt(np.mean((model.predict(x) - y) ** 2))
