"""Shifts in demand: when a borough's share changed, and between which boroughs trips changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.time import day_of
from tripcast.functions.values import positive_filter
from tripcast.operators.cleaning import FARE, PICKUP, delivery_cut
from tripcast.sources.dimensions import bounded_broadcast


def shift_search(daily: DataFrame, margin: int = 7) -> DataFrame:
    """The day from which each borough's share of all trips differs most from before.

    ``daily`` has ``ride_date``, ``borough`` and ``total_trips``.  Shares
    cancel what moves all boroughs alike.  With the deviations from the
    overall mean added up to a day, the part of the variance that a split at
    that day removes is known at once, so all days are tried in one pass.
    A split leaves at least ``margin`` days on both sides.  Days that remove
    the same part, up to rounding, go to the earliest.
    """
    days = daily.agg(F.array_sort(F.collect_set("ride_date"))).scalar()
    grid = daily.select("borough").distinct().select("borough", F.explode(days).alias("ride_date"), F.lit(0).alias("total_trips"))
    day = Window.partitionBy("ride_date")
    shares = (
        daily.select("borough", "ride_date", "total_trips").unionByName(grid)
        .groupBy("borough", "ride_date").agg(F.sum("total_trips").alias("trips"))
        .select("borough", "ride_date", (100 * F.col("trips") / F.sum("trips").over(day)).alias("share"))
    )
    whole = Window.partitionBy("borough")
    in_order = whole.orderBy("ride_date")
    before, after = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(0, Window.unboundedFollowing)
    centred = shares.select(
        "borough", "ride_date", "share", (F.col("share") - F.avg("share").over(whole)).alias("gap"),
        (F.min("share").over(whole) != F.max("share").over(whole)).alias("changes"),
    )
    k, n = F.count("*").over(before), F.count("*").over(whole)
    removed = F.pow(F.sum("gap").over(before), 2) * n / (k * (n - k)) / F.sum(F.col("gap") * F.col("gap")).over(whole)
    splits = centred.select(
        "borough", "ride_date",
        F.when(F.col("changes") & (k >= margin) & (n - k >= margin), F.least(removed, F.lit(1.0))).alias("explained"),
        F.avg("share").over(before).alias("share_before"), F.avg("share").over(after).alias("share_after"),
    )
    best = F.struct(
        F.round("explained", 12).alias("part"), (-F.unix_date("ride_date")).alias("earlier"),
        "ride_date", "share_before", "share_after", "explained",
    )
    return splits.groupBy("borough").agg(F.max(F.when(F.col("explained").isNotNull(), best)).alias("b")).select(
        "borough", F.col("b.ride_date").alias("shift_date"), "b.share_before", "b.share_after", "b.explained")


def route_effect(
    trips: DataFrame, zones: DataFrame, months: list[dt.date], cutover: dt.date, last: dt.date, charged: str
) -> DataFrame:
    """Change in daily trips between every two boroughs from ``cutover`` on.

    Routes that start or end in the ``charged`` borough pay the surcharge;
    the change of all others together is what would have happened without it.
    Trips are counted per pair of zones before boroughs are attached.
    """
    later = day_of(PICKUP) >= F.lit(cutover)
    routes = trips.where(delivery_cut(months) & positive_filter(FARE)).groupBy("pu_location_id", "do_location_id").agg(
        F.count_if(~later).alias("before"), F.count_if(later).alias("after"))
    for end, name in (("pu_location_id", "pickup_borough"), ("do_location_id", "dropoff_borough")):
        routes = routes.join(bounded_broadcast(zones.select(F.col("location_id").alias(end), F.col("borough").alias(name))), end)
    n_before, n_after = (cutover - months[0]).days, (last - cutover).days + 1
    is_charged = F.coalesce(F.col("pickup_borough") == charged, F.lit(False)) | F.coalesce(F.col("dropoff_borough") == charged, F.lit(False))
    daily = routes.groupBy("pickup_borough", "dropoff_borough").agg(
        (F.sum("before") / n_before).alias("trips_before"), (F.sum("after") / n_after).alias("trips_after")
    ).withColumn("is_charged", is_charged)
    everyone = Window.partitionBy()
    free = lambda c: F.sum(F.when(~F.col("is_charged"), F.col(c))).over(everyone)
    ratio = F.try_divide("trips_after", "trips_before")
    return daily.select(
        "pickup_borough", "dropoff_borough", "is_charged", "trips_before", "trips_after",
        (100 * (ratio - 1)).alias("change_pct"),
        (100 * (F.try_divide(ratio, F.try_divide(free("trips_after"), free("trips_before"))) - 1)).alias("effect_pct"),
    )
