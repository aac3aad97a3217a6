"""Time-series panels in long form: ``unique_id`` (text), ``ds`` (hour), ``y``.

All per-series work is a window partitioned by ``unique_id``: one shuffle
places each series in one task, and every later step (split, seasonal
forecasts, matching actuals) runs inside that partitioning.  Bounds of the
whole panel are scalar subqueries, so no grid is ever built on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.time import add_hours

UID, DS, Y = "unique_id", "ds", "y"


def top_series(
    demand: DataFrame, k: int = 20, key: str = "pickup_zone_id", value: str = "total_trips"
) -> DataFrame:
    """The ``k`` keys with the largest total, ties broken by the smaller key.

    Planned as a partial aggregate plus ``TakeOrderedAndProject``; only ``k``
    rows reach the final ranking.
    """
    totals = demand.groupBy(key).agg(F.sum(value).alias("grand_total"))
    top = totals.orderBy(F.desc("grand_total"), F.asc(key)).limit(k)
    order = Window.orderBy(F.desc("grand_total"), F.asc(key))
    return top.select(key, "grand_total", F.row_number().over(order).alias("rank"))


def to_panel(
    demand: DataFrame, key: str = "pickup_zone_id", ts: str = "pickup_hour", value: str = "total_trips"
) -> DataFrame:
    """Project a demand table into panel form; the key becomes decimal text."""
    return demand.select(
        F.col(key).cast("string").alias(UID), F.col(ts).alias(DS), F.col(value).alias(Y)
    )


def series_panel(
    demand: DataFrame, top: DataFrame, key: str = "pickup_zone_id", ts: str = "pickup_hour",
    value: str = "total_trips",
) -> DataFrame:
    """Panel of the selected keys only; absent hours stay absent.

    ``top`` holds at most ``k`` rows, so it is broadcast into a semi join.
    """
    chosen = demand.join(F.broadcast(top.select(key)), key, "left_semi")
    return to_panel(chosen, key, ts, value)


def fill_gaps(panel: DataFrame) -> DataFrame:
    """Complete hourly grid between the panel's overall first and last hour.

    Every series gets every hour of ``[lo, hi]``; missing cells get ``y = 0``.
    The grid is generated per series on the executors from the two scalar
    bounds and merged with the panel by one aggregate, so filling twice
    changes nothing and ``sum(y)`` per series is preserved.
    """
    lo = panel.agg(F.min(DS)).scalar()
    hi = panel.agg(F.max(DS)).scalar()
    ids = panel.select(UID).distinct()
    step = F.make_dt_interval(hours=F.lit(1))
    grid = ids.select(UID, F.explode(F.sequence(lo, hi, step)).alias(DS), F.lit(0).cast("bigint").alias(Y))
    # One shuffle by series: the merge aggregate and every later per-series
    # window reuse this partitioning.
    return (
        panel.select(UID, DS, Y)
        .unionByName(grid)
        .repartition(UID)
        .groupBy(UID, DS)
        .agg(F.sum(Y).alias(Y))
    )


def panel_bounds(panel: DataFrame) -> DataFrame:
    """Number of series, overall first and last hour, hours spanned and rows."""
    agg = panel.agg(
        F.count_distinct(UID).alias("n_series"),
        F.min(DS).alias("first_ds"),
        F.max(DS).alias("last_ds"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    # Wall-clock hours between two timestamp_ntz values: no zone conversion,
    # so a daylight-saving change inside the span neither adds nor drops one.
    span = F.timestamp_diff("HOUR", F.col("first_ds"), F.col("last_ds")) + 1
    return agg.select(
        F.col("n_series").cast("bigint").alias("n_series"),
        "first_ds",
        "last_ds",
        F.coalesce(span.cast("bigint"), F.lit(0).cast("bigint")).alias("n_hours"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def split_frame(panel: DataFrame, h: int) -> DataFrame:
    """Panel rows with their split position, from one window per series.

    Adds ``rn`` (1 = newest row), ``n_rows`` (rows of the series),
    ``n_train`` (training rows), ``is_test`` (``rn <= h``) and ``last_train_ds``
    (``ds`` of the newest training row, null when there is none).
    """
    newest_first = Window.partitionBy(UID).orderBy(F.desc(DS))
    whole = newest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return panel.select(
        UID,
        DS,
        Y,
        F.row_number().over(newest_first).alias("rn"),
        F.count(F.lit(1)).over(whole).alias("n_rows"),
        F.nth_value(DS, h + 1).over(whole).alias("last_train_ds"),
    ).select(
        "*",
        F.greatest(F.col("n_rows") - F.lit(h), F.lit(0)).alias("n_train"),
        (F.col("rn") <= F.lit(h)).alias("is_test"),
    )


def holdout_split(panel: DataFrame, h: int = 168) -> DataFrame:
    """Mark the last ``h`` rows of every series as test (rows, not hours)."""
    return split_frame(panel, h).select(UID, DS, Y, "is_test")


def split_counts(split: DataFrame) -> DataFrame:
    """Rows, series and total ``y`` of the training and the test set."""
    agg = split.agg(
        *[
            expr
            for flag, name in ((False, "train"), (True, "test"))
            for expr in (
                F.count(F.when(F.col("is_test") == flag, 1)).alias(f"{name}_rows"),
                F.count_distinct(F.when(F.col("is_test") == flag, F.col(UID))).alias(f"{name}_series"),
                F.coalesce(F.sum(F.when(F.col("is_test") == flag, F.col(Y))), F.lit(0)).alias(f"{name}_y"),
            )
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("split"),
                F.col(f"{name}_rows").cast("bigint").alias("n_rows"),
                F.col(f"{name}_series").cast("bigint").alias("n_series"),
                F.col(f"{name}_y").cast("bigint").alias("y_total"),
            )
            for name in ("train", "test")
        ]
    )
    return agg.select(F.inline(rows))


def history_arrays(split: DataFrame) -> DataFrame:
    """Training values of every series in time order, one array per series.

    A series' history is bounded by the span of the panel, not by the data
    volume, so one row per series is safe to build.
    """
    train = split.where(~F.col("is_test"))
    return train.groupBy(UID).agg(
        F.min(DS).alias("first_ds"),
        F.max(DS).alias("last_ds"),
        F.transform(F.array_sort(F.collect_list(F.struct(DS, Y))), lambda s: s[Y]).alias("history"),
    )


def future_index(split_rows: DataFrame, h: int = 168) -> DataFrame:
    """The ``h`` hours after each series' newest training row, with step 1..h."""
    last = split_rows.where(F.col("rn") == F.lit(h + 1)).select(UID, "last_train_ds")
    return last.select(
        UID, F.explode(F.sequence(F.lit(1), F.lit(h))).alias("step"), "last_train_ds"
    ).select(UID, "step", add_hours("last_train_ds", F.col("step")).alias(DS))


def demand_profile(dense: DataFrame) -> DataFrame:
    """Mean value per series by weekday (Monday 0) and hour of day."""
    return dense.groupBy(
        UID, F.weekday(DS).alias("dayofweek"), F.hour(DS).alias("hour")
    ).agg(F.avg(F.col(Y).cast("double")).alias("mean_trips"), F.count(F.lit(1)).alias("n_hours"))
