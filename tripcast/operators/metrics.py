"""Forecast accuracy: weighted absolute percentage error (WAPE).

``wape = 100 * sum(|y - forecast|) / sum(y)``, with both sums taken as in the
published definition: the error sum covers rows where both values exist, the
actual sum covers every row with an actual, so a missing forecast leaves its
actual in the denominator only and is reported in ``n_missing_pred``.  A zero
actual sum gives 0 rather than a division error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wape_columns(y: str = "y", forecast: str = "forecast", rows: Column | None = None) -> list[Column]:
    """Aggregate expressions: n_rows, n_missing_pred, sum_abs_error, sum_actual, wape.

    ``rows`` optionally restricts every expression to the rows where it holds.
    """
    keep = F.lit(True) if rows is None else F.coalesce(rows, F.lit(False))
    yc = F.when(keep, F.col(y).cast("double"))
    fc = F.col(forecast).cast("double")
    sae = F.coalesce(F.sum(F.when(yc.isNotNull() & fc.isNotNull(), F.abs(yc - fc))), F.lit(0.0))
    sa = F.coalesce(F.sum(yc), F.lit(0.0))
    return [
        F.count(F.when(keep, 1)).cast("bigint").alias("n_rows"),
        F.count(F.when(keep & fc.isNull(), 1)).cast("bigint").alias("n_missing_pred"),
        sae.alias("sum_abs_error"),
        sa.alias("sum_actual"),
        F.when(sa == 0, F.lit(0.0)).otherwise(F.lit(100.0) * sae / sa).alias("wape"),
    ]


def wape(scored: DataFrame, by: list[str] | tuple[str, ...] = (), y: str = "y", forecast: str = "forecast") -> DataFrame:
    """WAPE per group (pooled over all rows when ``by`` is empty)."""
    cols = wape_columns(y, forecast)
    if by:
        return scored.groupBy(*by).agg(*cols)
    return scored.agg(*cols)


def attach_actuals(forecast: DataFrame, test: DataFrame, keys=("unique_id", "ds")) -> DataFrame:
    """Every forecast row with the test actual ``y`` at its key, null when absent."""
    actual = test.select(*keys, F.col("y").cast("double").alias("y"))
    return forecast.join(actual, list(keys), "left")
