"""Aggregate error metrics. Each ignores rows where the prediction or the actual value is null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, var_pop, when

from meterflow.functions.values import percent, ratio
from meterflow.settings import MAPE_GUARD, SETTLED


def error(predicted: str, actual: str = SETTLED) -> Column:
    """Return the signed error per row, which is negative when the prediction is too high."""
    return col(actual) - col(predicted)


def mae(predicted: str, actual: str = SETTLED) -> Column:
    """Compute the mean absolute error."""
    return avg(F.abs(error(predicted, actual)))


def mse(predicted: str, actual: str = SETTLED) -> Column:
    """Compute the mean squared error."""
    residual = error(predicted, actual)
    return avg(residual * residual)


def rmse(predicted: str, actual: str = SETTLED) -> Column:
    """Compute the root mean squared error."""
    return sqrt(mse(predicted, actual))


def r2(predicted: str, actual: str = SETTLED) -> Column:
    """Compute the coefficient of determination, or null if the actual values are constant.

    Constant values are detected by comparing min and max, because merging partial variances of
    equal values can give a nonzero result due to floating-point error.
    """
    scored_actual = when(col(predicted).isNotNull(), col(actual))
    unexplained_ratio = ratio(mse(predicted, actual), var_pop(scored_actual))
    return when(F.max(scored_actual) > F.min(scored_actual), 1 - unexplained_ratio)


def mape(predicted: str, actual: str = SETTLED, epsilon: float = MAPE_GUARD) -> Column:
    """Compute the mean absolute percentage error, excluding near-zero actual values."""
    relative_error = F.abs(ratio(error(predicted, actual), col(actual)))
    return 100 * avg(when(F.abs(actual) > epsilon, relative_error))


def error_reduction_pct(baseline_error: Column, model_error: Column) -> Column:
    """Compute the model's percentage reduction in error relative to a baseline."""
    return percent(baseline_error - model_error, baseline_error)
