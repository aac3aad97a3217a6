"""Streaming rollups that keep hourly zone demand and daily borough demand current.

Trip files are read as they arrive.  Each micro-batch is filtered exactly as
the batch rollups filter, pre-aggregated to one row per cell with a count
and exact integer sums, and added into the stored table, which is kept per
month so a batch rewrites only the months it touches; means are derived
from the sums when the table is read.  A record that arrives weeks late just
adds to its existing cell, and the result is independent of how the stream
is cut into batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.functions.time import day_of, hour_start, month_start
from tripcast.functions.values import add_sums, exact_sum, positive_filter, rounded_ratio
from tripcast.operators.cleaning import DISTANCE, FARE, PICKUP, delivery_cut
from tripcast.sources import schemas
from tripcast.streaming.snapshots import MonthlySnapshotSink, file_stream, run_to_completion

SUM = T.LongType()  # exact sums in integer millionths

HOURLY_STATE = T.StructType(
    [
        T.StructField("pickup_hour", T.TimestampNTZType()),
        T.StructField("pickup_zone_id", T.LongType()),
        T.StructField("total_trips", T.LongType()),
        T.StructField("fare_sum", SUM),
        T.StructField("distance_sum", SUM),
    ]
)

DAILY_STATE = T.StructType(
    [
        T.StructField("ride_date", T.DateType()),
        T.StructField("borough", T.StringType()),
        T.StructField("total_trips", T.LongType()),
        T.StructField("fare_sum", SUM),
    ]
)


def _add(keys: list[str], sums: list[str]):
    def merge(table: DataFrame, batch: DataFrame) -> DataFrame:
        both = table.unionByName(batch)
        return both.groupBy(*keys).agg(
            F.sum("total_trips").alias("total_trips"),
            *[add_sums(c).cast(SUM).alias(c) for c in sums],
        )
    return merge


def hourly_partials(months: list[dt.date]):
    def prepare(batch: DataFrame) -> DataFrame:
        kept = batch.where(delivery_cut(months) & positive_filter(FARE) & positive_filter(DISTANCE))
        return kept.groupBy(
            hour_start(PICKUP).alias("pickup_hour"), F.col("pu_location_id").alias("pickup_zone_id")
        ).agg(
            F.count(F.lit(1)).alias("total_trips"),
            exact_sum(FARE).cast(SUM).alias("fare_sum"),
            exact_sum(DISTANCE).cast(SUM).alias("distance_sum"),
        )
    return prepare


def daily_partials(zones: DataFrame, months: list[dt.date], boroughs: list[str]):
    lookup = zones.where(F.col("borough").isin(boroughs)).select(
        F.col("location_id").alias("zone_id"), "borough"
    )

    def prepare(batch: DataFrame) -> DataFrame:
        kept = batch.where(delivery_cut(months) & positive_filter(FARE))
        per_zone = kept.groupBy(day_of(PICKUP).alias("ride_date"), F.col("pu_location_id").alias("zone_id")).agg(
            F.count(F.lit(1)).alias("n"), exact_sum(FARE).alias("s")
        )
        return per_zone.join(lookup, "zone_id").groupBy("ride_date", "borough").agg(
            F.sum("n").alias("total_trips"), add_sums("s").cast(SUM).alias("fare_sum")
        )
    return prepare


def hourly_view(table: DataFrame) -> DataFrame:
    n = F.col("total_trips")
    return table.select(
        "pickup_hour", "pickup_zone_id", "total_trips",
        rounded_ratio(F.col("fare_sum"), n).alias("avg_fare"),
        rounded_ratio(F.col("distance_sum"), n).alias("avg_distance"),
    )


def daily_view(table: DataFrame) -> DataFrame:
    return table.select(
        "ride_date", "borough", "total_trips",
        rounded_ratio(F.col("fare_sum"), F.col("total_trips")).alias("avg_fare"),
    )


def trip_stream(spark: SparkSession, folder: str, files_per_batch: int = 8) -> DataFrame:
    """Trip files ``trips*.parquet`` arriving in ``folder``, read with the declared schema."""
    return file_stream(spark, folder, "trips*.parquet", schemas.TRIPS, files_per_batch)


def run_hourly_stream(spark: SparkSession, trips: DataFrame, table_path: str, checkpoint: str,
                      months: list[dt.date]) -> DataFrame:
    """Stream trip records into the hourly demand table and return its current view."""
    sink = MonthlySnapshotSink(
        spark, table_path, HOURLY_STATE,
        _add(["pickup_hour", "pickup_zone_id"], ["fare_sum", "distance_sum"]),
        hourly_partials(months), lambda: month_start("pickup_hour"),
    )
    run_to_completion(trips, sink, checkpoint)
    return hourly_view(sink.read())


def run_daily_stream(spark: SparkSession, trips: DataFrame, zones: DataFrame, table_path: str,
                     checkpoint: str, months: list[dt.date], boroughs: list[str]) -> DataFrame:
    """Stream trip records into the daily borough demand table and return its current view."""
    sink = MonthlySnapshotSink(
        spark, table_path, DAILY_STATE, _add(["ride_date", "borough"], ["fare_sum"]),
        daily_partials(zones, months, boroughs), lambda: month_start("ride_date"),
    )
    run_to_completion(trips, sink, checkpoint)
    return daily_view(sink.read())
