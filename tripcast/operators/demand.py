"""Demand rollups: hourly per pickup zone and daily per borough.

Both are tumbling-bucket aggregates.  Spark aggregates map-side before the
shuffle, so a zone that holds a large share of all trips still sends only one
partial row per task and bucket.  Means are exact: sums are carried as
decimals and rounded once at the end (see :mod:`tripcast.functions.values`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.time import day_of, hour_start
from tripcast.functions.values import add_sums, exact_sum, positive_filter, rounded_mean, rounded_ratio
from tripcast.operators.cleaning import DISTANCE, FARE, PICKUP, delivery_cut
from tripcast.sources.dimensions import bounded_broadcast

ZONE = "pu_location_id"


def hourly_demand(trips: DataFrame, months: list[dt.date]) -> DataFrame:
    """Hourly trips, mean fare and mean distance per pickup zone.

    Keeps rows of the given delivery months that lie in their own month and
    have positive fare and distance; one row per hour and zone with a trip.
    """
    kept = trips.where(delivery_cut(months) & positive_filter(FARE) & positive_filter(DISTANCE))
    return hourly_rollup(kept)


def hourly_rollup(kept: DataFrame) -> DataFrame:
    """Roll already-filtered trips up to (pickup_hour, pickup_zone_id)."""
    return kept.groupBy(
        hour_start(PICKUP).alias("pickup_hour"), F.col(ZONE).alias("pickup_zone_id")
    ).agg(
        F.count(F.lit(1)).alias("total_trips"),
        rounded_mean(FARE).alias("avg_fare"),
        rounded_mean(DISTANCE).alias("avg_distance"),
    )


def zone_day_partials(trips: DataFrame, months: list[dt.date]) -> DataFrame:
    """Per day and zone: trip count and exact fare sum of positive-fare trips.

    Aggregating before attaching boroughs shrinks the join input from one row
    per trip to one row per day and zone.
    """
    kept = trips.where(delivery_cut(months) & positive_filter(FARE))
    return kept.groupBy(day_of(PICKUP).alias("ride_date"), F.col(ZONE).alias("zone_id")).agg(
        F.count(F.lit(1)).alias("n"), exact_sum(FARE).alias("fare_sum")
    )


def borough_day_sums(
    trips: DataFrame, zones: DataFrame, months: list[dt.date], boroughs: list[str] | None = None
) -> DataFrame:
    """Trips (``total_trips``) and exact fare sum in millionths (``fare_sum``) per day and borough."""
    lookup = zones.select(F.col("location_id").alias("zone_id"), "borough")
    if boroughs is not None:
        lookup = lookup.where(F.col("borough").isin(boroughs))
    partials = zone_day_partials(trips, months)
    joined = partials.join(bounded_broadcast(lookup), "zone_id", "inner")
    return joined.groupBy("ride_date", "borough").agg(
        F.sum("n").alias("total_trips"), add_sums("fare_sum").alias("fare_sum")
    )


def daily_demand(
    trips: DataFrame,
    zones: DataFrame,
    months: list[dt.date],
    boroughs: list[str] | None = None,
) -> DataFrame:
    """Daily trips and mean fare per borough; ``boroughs`` limits the groups.

    Trips whose zone is not in the lookup drop.  Boroughs compare exactly as
    stored; zones without a borough form one null group when no filter is set.
    """
    return borough_day_sums(trips, zones, months, boroughs).select(
        "ride_date", "borough", "total_trips",
        rounded_ratio(F.col("fare_sum"), F.col("total_trips")).alias("avg_fare"),
    )


def hourly_borough_demand(trips: DataFrame, zones: DataFrame, months: list[dt.date]) -> DataFrame:
    """Hourly trips, mean fare and mean distance per borough.

    Same cleaning as :func:`hourly_demand`; the rollup runs per hour and zone
    first and only that small table is joined to the zone lookup, then the
    exact sums are added per borough.  Zones without a borough form one null
    group; trips of zones missing from the lookup drop.
    """
    kept = trips.where(delivery_cut(months) & positive_filter(FARE) & positive_filter(DISTANCE))
    per_zone = kept.groupBy(hour_start(PICKUP).alias("pickup_hour"), F.col(ZONE).alias("zone_id")).agg(
        F.count(F.lit(1)).alias("n"), exact_sum(FARE).alias("fare"), exact_sum(DISTANCE).alias("distance")
    )
    lookup = bounded_broadcast(zones.select(F.col("location_id").alias("zone_id"), "borough"))
    n = F.sum("n")
    return per_zone.join(lookup, "zone_id").groupBy("pickup_hour", "borough").agg(
        n.alias("total_trips"),
        rounded_ratio(add_sums("fare"), n).alias("avg_fare"),
        rounded_ratio(add_sums("distance"), n).alias("avg_distance"),
    )
