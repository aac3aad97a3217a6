"""Feature matrix of the global forecasting model: lags and calendar fields.

Lags are counted in rows of the training part of each series (on a gap-filled
panel a row is an hour).  A row whose lag has no earlier training row drops;
nothing is filled.  The series id is not a feature, so one model serves all
series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.time import ntz, weekday
from tripcast.operators.panel import DS, UID, Y

CALENDAR = ("hour", "dayofweek")


def lag_name(k: int) -> str:
    return f"lag{k}"


def feature_names(lags: tuple[int, ...]) -> list[str]:
    return [lag_name(k) for k in lags] + list(CALENDAR)


def calendar_columns(ds: str = DS) -> list:
    return [F.hour(ds).alias("hour"), weekday(ds).alias("dayofweek")]


def lag_features(split_rows: DataFrame, lags: tuple[int, ...] = (1, 24, 168)) -> DataFrame:
    """Training rows with lag and calendar features; rows with an undefined lag drop.

    ``split_rows`` is already partitioned by series, so the lag window only
    sorts inside each partition.
    """
    train = split_rows.where(~F.col("is_test"))
    in_order = Window.partitionBy(UID).orderBy(DS)
    lagged = train.select(
        UID, DS, Y,
        *[F.lag(F.col(Y).cast("double"), k).over(in_order).alias(lag_name(k)) for k in lags],
        *calendar_columns(),
    )
    return lagged.dropna(subset=[lag_name(k) for k in lags])


def rolling_features(panel: DataFrame, spans: tuple[int, ...] = (24, 168)) -> DataFrame:
    """Mean and sample standard deviation of ``y`` over the last hours before each row.

    A frame covers a span of time, not of rows, and ends an hour before the
    row, so a feature never sees its own or a later hour.  Both features are
    null where the frame lacks an hour.  They come from whole sums, which
    makes the spread of constant demand exactly 0.
    """
    hour = F.timestamp_diff("HOUR", ntz("1970-01-01 00:00:00"), F.col(DS))
    numbered = panel.select(UID, DS, F.col(Y).cast("bigint").alias(Y), hour.alias("hour"))
    columns = []
    for span in spans:
        before = Window.partitionBy(UID).orderBy("hour").rangeBetween(-span, -1)
        whole = F.count(Y).over(before) == span
        total, squares = F.sum(Y).over(before), F.sum(F.col(Y) * F.col(Y)).over(before)
        spread = F.sqrt((squares * span - total * total) / (span * (span - 1)))
        columns += [F.when(whole, total / span).alias(f"mean_{span}"), F.when(whole, spread).alias(f"std_{span}")]
    return numbered.select(UID, DS, Y, *columns)
