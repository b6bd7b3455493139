"""Unit deviances of the Tweedie family, used as the loss for all frequency, severity and pure premium models."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import log, signum, sqrt, try_divide, when

from ratecraft.functions.columns import ColumnOrName, column

POISSON, TWEEDIE, GAMMA = 1.0, 1.5, 2.0


def unit_deviance(
    actual: ColumnOrName, expected: ColumnOrName, power: float = POISSON
) -> Column:
    """Return the per-row deviance for variance function ``expected ** power``. A zero outcome may have a zero mean."""
    y, mu = column(actual), column(expected)
    if power == 0:
        return (y - mu) ** 2
    if power == POISSON:
        return 2 * (when(y > 0, y * log(y / mu)).otherwise(0.0) - y + mu)
    if power == GAMMA:
        return 2 * ((y - mu) / mu - log(y / mu))
    exp1, exp2 = 1 - power, 2 - power
    return 2 * (
        when(y != 0, y**exp2 / (exp1 * exp2) - y * mu**exp1 / exp1).when(y == 0, 0.0)
        + mu**exp2 / exp2
    )


def deviance_residual(
    actual: ColumnOrName, expected: ColumnOrName, power: float = POISSON
) -> Column:
    """Return the signed square root of the unit deviance."""
    return signum(column(actual) - column(expected)) * sqrt(
        F.abs(unit_deviance(actual, expected, power))
    )


def deviance_per_exposure(
    claims: ColumnOrName, rate: ColumnOrName, exposure: ColumnOrName
) -> Column:
    """Aggregate function: return the Poisson deviance of a predicted claim rate, per policy-year."""
    return try_divide(
        F.sum(unit_deviance(claims, column(rate) * column(exposure))), F.sum(exposure)
    )
