"""Per-series min-max scaling and standardization."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    first,
    greatest,
    lit,
    size,
    sqrt,
    when,
    zip_with,
)

from plumecast.domain import MEASUREMENT_COLUMNS, SITE_KEY, SITE_SERIES_KEY
from plumecast.operators.features import TRAIN, FeatureSpec

SCALER_COLUMNS = ("feature_mean", "feature_scale", "target_mean", "target_scale")

# A standard deviation this small relative to the mean is floating-point noise, so the column is treated as constant.
CONSTANT_STD_TOLERANCE = 1e-14


def apply_minmax_scaling(
    daily: DataFrame,
    columns: Sequence[str] = MEASUREMENT_COLUMNS,
    keys: Sequence[str] = SITE_KEY,
) -> DataFrame:
    """Rescale each column to [0, 1] within its series. A constant column becomes 0."""
    series_window = Window.partitionBy(*keys)

    def scale_column(name: str) -> Column:
        min_value, max_value = (
            agg_fn(name).over(series_window).cast("double") for agg_fn in (F.min, F.max)
        )
        return (col(name) - min_value) / when(
            min_value < max_value, max_value - min_value
        ).otherwise(1.0)

    return daily.withColumns({name: scale_column(name) for name in columns})


def _train_summary_expr() -> Column:
    """Build a single summary aggregate over all features and targets, giving non-training rows zero weight."""
    vector = array_to_vector(concat("features", "targets"))
    return Summarizer.metrics("mean", "variance", "count").summary(
        vector, (col("split") == TRAIN).cast("double")
    )


def _with_scaler_columns(summary_df: DataFrame, n_features: Column) -> DataFrame:
    """Expand each non-null ``summary`` into the ``SCALER_COLUMNS`` and ``n_train``. A constant column gets scale 1."""
    n_train = col("n_train")
    means = col("_means")
    scales = col("_scales")

    def compute_scale(mean: Column, variance: Column) -> Column:
        is_constant = variance <= CONSTANT_STD_TOLERANCE**2 * greatest(
            mean * mean, lit(1.0)
        )
        return when(is_constant, 1.0).otherwise(
            sqrt(variance * (n_train - 1) / n_train)
        )

    metric_arrays = {
        name: when(col("summary").isNotNull(), vector_to_array(col("summary")[metric]))
        for name, metric in {"_means": "mean", "_scales": "variance"}.items()
    }
    scaler_columns = {
        f"{kind}_{name}": F.slice(values, *slice_args)
        for kind, slice_args in {
            "feature": (lit(1), n_features),
            "target": (n_features + 1, size(means)),
        }.items()
        for name, values in {"mean": means, "scale": scales}.items()
    }
    return (
        summary_df.withColumns(metric_arrays | {"n_train": col("summary.count")})
        .withColumn("_scales", zip_with(means, scales, compute_scale))
        .withColumns(scaler_columns)
        .drop("summary", *metric_arrays)
    )


def fit_scalers(
    examples: DataFrame, keys: Sequence[str] = SITE_SERIES_KEY
) -> DataFrame:
    """Compute the mean and population standard deviation of every feature and target over each series' training rows.

    The result has one row per series with the four ``SCALER_COLUMNS`` as arrays, and ``n_train``.
    """
    grouped = examples.groupBy(*keys, size("features").alias("n_features"))
    return _with_scaler_columns(
        grouped.agg(_train_summary_expr().alias("summary")), col("n_features")
    ).drop("n_features")


def standardize(column: str, kind: str) -> Column:
    """Convert an array column to z-scores using the row's scaler for ``kind`` (``feature`` or ``target``)."""
    return expr(
        f"transform({column}, (x, i) -> (x - {kind}_mean[i]) / {kind}_scale[i])"
    )


def unstandardize(column: str, kind: str) -> Column:
    """Convert an array of z-scores back to its original units. This is the inverse of ``standardize``."""
    return expr(f"transform({column}, (z, i) -> z * {kind}_scale[i] + {kind}_mean[i])")


def scale_examples(examples: DataFrame) -> DataFrame:
    """Standardize one pollutant's examples using each site's training rows, adding scalers and unscaled ``actuals``.

    The examples are already partitioned by site, so computing the scalers in a site window avoids shuffling the feature
    arrays. The scalers are derived on the site's first row and propagated to the remaining rows.
    """
    site_window = Window.partitionBy(*SITE_KEY)
    is_first_row = (
        count("*").over(
            site_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        == 1
    )
    summary = when(is_first_row, _train_summary_expr().over(site_window))
    with_scalers = _with_scaler_columns(
        examples.withColumn("summary", summary), size("features")
    )
    site_scalers = {
        name: first(name, ignorenulls=True).over(site_window)
        for name in ("n_train", *SCALER_COLUMNS)
    }
    return with_scalers.withColumns(site_scalers).withColumns(
        {
            "features": standardize("features", "feature"),
            "targets": standardize("targets", "target"),
            "actuals": col("targets"),
        }
    )


def explode_scalers(scalers: DataFrame, specs: Sequence[FeatureSpec]) -> DataFrame:
    """Explode the scaler arrays into one row per series and named feature or target."""
    map_entries = ", ".join(
        f"'{spec.pollutant}', array{(*spec.features, *spec.targets)}" for spec in specs
    )
    return scalers.selectExpr(
        "*", f"posexplode(map({map_entries})[pollutant]) AS (at, column_name)"
    ).selectExpr(
        *SITE_SERIES_KEY,
        "column_name",
        "if(at < size(feature_mean), 'feature', 'target') AS kind",
        "coalesce(get(feature_mean, at), target_mean[at - size(feature_mean)]) AS mean_value",
        "coalesce(get(feature_scale, at), target_scale[at - size(feature_mean)]) AS scale_value",
    )
