"""Aggregate expressions for forecast error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sqrt, when

from plumecast.functions import ColumnLike, as_column


def mean_squared_error(
    predicted: ColumnLike = "predicted", actual: ColumnLike = "actual"
) -> Column:
    """Compute the mean squared error."""
    error = as_column(predicted) - as_column(actual)
    return avg(error * error)


def rmse(predicted: ColumnLike = "predicted", actual: ColumnLike = "actual") -> Column:
    """Compute the root mean squared error, in the same units as the inputs."""
    return sqrt(mean_squared_error(predicted, actual))


def smape(predicted: ColumnLike = "predicted", actual: ColumnLike = "actual") -> Column:
    """Compute the symmetric mean absolute percentage error as a fraction in [0, 2], treating 0/0 as zero error."""
    predicted = as_column(predicted)
    actual = as_column(actual)
    denominator = F.abs(predicted) + F.abs(actual)
    return avg(
        when(denominator == 0, 0.0).otherwise(
            2 * F.abs(predicted - actual) / denominator
        )
    )
