"""Aggregates over pairs of measurements of the same thing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def paired_agreement(measured: str, reference: str) -> dict[str, Column]:
    """How well a column agrees with a reference: mean bias, root mean square
    error and Pearson's correlation, which is NULL when either side is constant.

    All are aggregates that merge across tasks; both columns must be non-null."""
    apart = F.col(measured) - F.col(reference)
    varies = [F.min(c) < F.max(c) for c in (measured, reference)]
    return {
        "mean_bias_c": F.avg(apart),
        "rmse_c": F.sqrt(F.avg(apart * apart)),
        "correlation": F.when(varies[0] & varies[1], F.try_divide(F.covar_pop(measured, reference), F.stddev_pop(measured) * F.stddev_pop(reference))),
    }
