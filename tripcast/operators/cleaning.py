"""Trip-record validation: keep, quarantine and account for every input row.

A monthly trip file is not a clean cut of its month: it carries late records
of the previous month, stray records of the next one and broken meter clocks.
A record is *kept* when its pickup lies in the month of the file that
delivered it and its fare and distance are positive.  Every other record is
quarantined with the first rule it breaks, so kept plus quarantined rows are
exactly the input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.functions.time import in_window, month_start, next_month
from tripcast.functions.values import is_positive, positive_filter

PICKUP = "tpep_pickup_datetime"
FILE_MONTH = "file_month"
FARE = "fare_amount"
DISTANCE = "trip_distance"

# Cleaning outcomes in the order the rules are checked.
KEPT = "kept"
OUTSIDE_FILE_MONTH = "outside_file_month"
FARE_NOT_POSITIVE = "fare_not_positive"
DISTANCE_NOT_POSITIVE = "distance_not_positive"
REASONS = [OUTSIDE_FILE_MONTH, FARE_NOT_POSITIVE, DISTANCE_NOT_POSITIVE]
OUTCOMES = [KEPT] + REASONS


def in_own_month(ts: str = PICKUP, file_month: str = FILE_MONTH) -> Column:
    """True when the pickup lies in the calendar month of the delivering file."""
    return F.coalesce(month_start(ts) == month_start(file_month), F.lit(False))


def rejection_reason(positive: tuple[str, ...] = (FARE, DISTANCE)) -> Column:
    """First broken rule of a trip row, or null when the row is kept."""
    reasons = {FARE: FARE_NOT_POSITIVE, DISTANCE: DISTANCE_NOT_POSITIVE}
    expr = F.when(~in_own_month(), F.lit(OUTSIDE_FILE_MONTH))
    for c in positive:
        expr = expr.when(~is_positive(c), F.lit(reasons.get(c, f"{c}_not_positive")))
    return expr


def clean_trips(trips: DataFrame, positive: tuple[str, ...] = (FARE, DISTANCE)) -> DataFrame:
    """Rows in their own file's month with positive measures; columns unchanged."""
    cond = in_own_month()
    for c in positive:
        cond = cond & positive_filter(c)
    return trips.where(cond)


def quarantine_trips(trips: DataFrame, positive: tuple[str, ...] = (FARE, DISTANCE)) -> DataFrame:
    """Rows that cleaning rejects, with ``reason``, the first rule each breaks."""
    return trips.withColumn("reason", rejection_reason(positive)).where(F.col("reason").isNotNull())


def validation_report(trips: DataFrame) -> DataFrame:
    """Rows per delivery file and outcome; all four outcomes appear per file."""
    outcome = F.coalesce(rejection_reason(), F.lit(KEPT))
    counts = trips.groupBy(FILE_MONTH).agg(
        *[F.count(F.when(outcome == o, 1)).alias(o) for o in OUTCOMES]
    )
    stacked = counts.unpivot(FILE_MONTH, OUTCOMES, "reason", "n_rows")
    return stacked.select(FILE_MONTH, "reason", F.col("n_rows").cast("bigint").alias("n_rows"))


def late_trip_report(trips: DataFrame) -> DataFrame:
    """Cross-count of delivery month against pickup month, including broken clocks."""
    return (
        trips.groupBy(FILE_MONTH, month_start(PICKUP).alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            FILE_MONTH,
            "pickup_month",
            (F.col("pickup_month") == F.col(FILE_MONTH)).alias("is_own_month"),
            "n_rows",
        )
    )


def delivery_cut(months: list[dt.date], ts: str = PICKUP) -> Column:
    """Rows of the given delivery months whose pickup lies in that same month.

    Written as literal bounds per month so that Parquet sees ``file_month``
    equality and pickup range predicates.
    """
    cond = None
    for m in months:
        part = (F.col(FILE_MONTH) == F.lit(m)) & in_window(ts, m, next_month(m))
        cond = part if cond is None else (cond | part)
    return cond if cond is not None else F.lit(False)


def stack_months(trips: DataFrame, months: list[dt.date]) -> DataFrame:
    """Stack monthly deliveries, each cut to its own month; exact copies stay.

    One scan with a per-month predicate is the union of the per-file cuts.
    """
    return trips.where(delivery_cut(months))
