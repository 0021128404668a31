"""Approximate aggregates that use bounded memory regardless of group size."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

RANK_ERROR = 0.0005


def approx_percentiles(column: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Estimate each named quantile from a single sketch, with a rank error of at most `RANK_ERROR`."""
    estimates = F.percentile_approx(
        F.col(column).cast("double"), list(quantiles.values()), round(1 / RANK_ERROR)
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
