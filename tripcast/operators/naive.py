"""Seasonal naive forecasts computed inside the per-series partitioning.

With ``n`` training rows and season ``m``, the forecast at step ``k`` is the
training value at row ``n - m + ((k - 1) mod m) + 1``: the last season
repeats.  Each of the last ``m`` training rows (position ``j`` in its season)
is the forecast of steps ``j, j + m, j + 2m, ...``, so the forecast rows are
an ``explode`` of the split frame: no join, no collect, no UDF.  A series
with fewer than ``m`` training rows gets null forecasts for every step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.functions.time import add_hours
from tripcast.operators.panel import DS, UID, Y


def _season_steps(h: int, m: int) -> Column:
    """Array of (step, value) pairs one split-frame row contributes for season m."""
    train_rank = F.col("rn") - F.lit(h)  # 1 = newest training row
    position = F.lit(m) - train_rank + F.lit(1)  # 1..m inside the last season
    enough = F.col("n_train") >= F.lit(m)
    value = F.col(Y).cast("double")
    repeated = F.transform(
        F.sequence(position, F.lit(h), F.lit(m)), lambda k: F.struct(k.alias("step"), value.alias("v"))
    )
    empty = F.array().cast("array<struct<step:int,v:double>>")
    all_null = F.transform(
        F.sequence(F.lit(1), F.lit(h)),
        lambda k: F.struct(k.alias("step"), F.lit(None).cast("double").alias("v")),
    )
    return (
        F.when(enough & (train_rank >= 1) & (train_rank <= m) & (position <= h), repeated)
        .when(~enough & (train_rank == 1), all_null)
        .otherwise(empty)
    )


def seasonal_naive(split_rows: DataFrame, h: int = 168, m: int = 24, name: str = "seasonal_naive") -> DataFrame:
    """Forecast rows ``(unique_id, ds, step, <name>)`` for every series with training rows."""
    out = split_rows.where(F.col("rn") > F.lit(h)).select(
        UID, "last_train_ds", F.explode(_season_steps(h, m)).alias("f")
    )
    return out.select(
        UID,
        add_hours("last_train_ds", F.col("f.step")).alias(DS),
        F.col("f.step").alias("step"),
        F.col("f.v").alias(name),
    )


def seasonal_naive_models(split_rows: DataFrame, h: int, seasons: dict[str, int]) -> DataFrame:
    """Several seasonal naive models in one pass, one output column per model.

    Each training row emits its contributions for every season; one aggregate
    per (series, step) folds them into columns.  The aggregate groups by
    ``unique_id`` first, which the split already partitions on.
    """
    def tag(model_index: int):
        return lambda s: F.struct(
            F.lit(model_index).alias("model"), s["step"].alias("step"), s["v"].alias("v")
        )

    tagged = [F.transform(_season_steps(h, m), tag(i)) for i, m in enumerate(seasons.values())]
    rows = split_rows.where(F.col("rn") > F.lit(h)).select(
        UID, "last_train_ds", F.explode(F.concat(*tagged)).alias("f")
    )
    folded = rows.groupBy(UID, F.col("f.step").alias("step")).agg(
        F.first("last_train_ds").alias("last_train_ds"),
        *[F.max(F.when(F.col("f.model") == i, F.col("f.v"))).alias(name) for i, name in enumerate(seasons)],
    )
    return folded.select(UID, add_hours("last_train_ds", F.col("step")).alias(DS), *seasons)


def scored_seasonal_naive(split_rows: DataFrame, h: int = 168, m: int = 24, name: str = "seasonal_naive") -> DataFrame:
    """Seasonal naive forecasts matched to the test actual at the same hour, in one pass.

    Every split-frame row emits what it contributes: a training row in the
    last season emits its forecast steps, a test row emits its actual, and
    every row marks its split.  One aggregate per (series, hour) then pairs a
    forecast with its actual; it groups by ``unique_id`` first, which the
    split already partitions on, so no join and no further shuffle is needed.
    Output: ``unique_id, ds, <name>, y, has_forecast, is_train``; rows with
    ``has_forecast`` are the forecast rows, ``y`` is null where no test row
    exists at that hour.
    """
    test = F.col("rn") <= F.lit(h)
    own = F.array(F.struct(
        F.col(DS).alias("ds"),
        F.lit(None).cast("double").alias("f"),
        F.when(test, F.col(Y).cast("double")).alias("y"),
        F.lit(False).alias("has_forecast"),
        (~test).alias("is_train"),
    ))
    steps = F.transform(_season_steps(h, m), lambda s: F.struct(
        add_hours("last_train_ds", s["step"]).alias("ds"),
        s["v"].alias("f"),
        F.lit(None).cast("double").alias("y"),
        F.lit(True).alias("has_forecast"),
        F.lit(False).alias("is_train"),
    ))
    contributions = F.when(test, own).otherwise(F.concat(own, steps))
    rows = split_rows.select(UID, F.explode(contributions).alias("c"))
    return rows.groupBy(UID, F.col("c.ds").alias(DS)).agg(
        F.max("c.f").alias(name),
        F.max("c.y").alias("y"),
        F.max("c.has_forecast").alias("has_forecast"),
        F.max("c.is_train").alias("is_train"),
    )
