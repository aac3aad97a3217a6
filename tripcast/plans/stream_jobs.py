"""Streaming jobs over a catalog folder: each processes all files available now,
resuming from its saved progress, and returns the table it maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripcast.plans.common import CONTROL, FEBRUARY, JANUARY, TREATED, output_dir
from tripcast.sources import read_zones
from tripcast.streaming import demand_stream, forecast_stream

# Layout version of the stored stream state; a new layout starts a new folder.
STATE_LAYOUT = "v3"


def hourly_demand_stream(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Hourly zone demand kept current from streamed trip files, late records included."""
    base = output_dir(spark, catalog_dir, f"streams/{STATE_LAYOUT}/hourly_demand")
    trips = demand_stream.trip_stream(spark, catalog_dir)
    return demand_stream.run_hourly_stream(
        spark, trips, f"{base}/table", f"{base}/checkpoint", [JANUARY, FEBRUARY]
    )


def daily_borough_demand_stream(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Daily treated and control borough demand kept current from streamed trip files."""
    base = output_dir(spark, catalog_dir, f"streams/{STATE_LAYOUT}/daily_borough_demand")
    trips = demand_stream.trip_stream(spark, catalog_dir)
    return demand_stream.run_daily_stream(
        spark, trips, read_zones(spark, catalog_dir), f"{base}/table", f"{base}/checkpoint",
        [JANUARY, FEBRUARY], [TREATED, CONTROL],
    )


def forecast_runs_latest_stream(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Latest-run forecast store kept current from streamed forecast deliveries."""
    base = output_dir(spark, catalog_dir, f"streams/{STATE_LAYOUT}/forecast_latest")
    runs = forecast_stream.forecast_run_stream(spark, catalog_dir)
    return forecast_stream.run_latest_stream(
        spark, runs, read_zones(spark, catalog_dir), f"{base}/table",
        f"{base}/quarantine", f"{base}/checkpoint",
    )
