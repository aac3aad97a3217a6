"""Jobs over delivered forecasts: load, quarantine, latest-run store, scoring, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators import deliveries, demand, metrics
from tripcast.plans.common import FEBRUARY, JANUARY, STUDY_END, STUDY_START, output_dir
from tripcast.sources import read_forecast_runs, read_forecast_samples, read_trips, read_zones, schemas
from tripcast.sources.tables import SnapshotTable, read_csv, write_csv, write_table

def typed(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return deliveries.typed_forecasts(
        read_forecast_runs(spark, catalog_dir), read_zones(spark, catalog_dir)
    )


def forecast_runs_typed_load(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Valid delivered forecasts with typed keys; rejected rows go to the quarantine table."""
    runs = read_forecast_runs(spark, catalog_dir)
    zones = read_zones(spark, catalog_dir)
    write_table(
        deliveries.quarantined_forecasts(runs, zones),
        output_dir(spark, catalog_dir, "forecast_quarantine"),
    )
    return deliveries.typed_forecasts(runs, zones)


def forecast_quarantine(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Delivered forecast rows rejected for a non-canonical or unknown series id."""
    return deliveries.quarantined_forecasts(
        read_forecast_runs(spark, catalog_dir), read_zones(spark, catalog_dir)
    )


def latest_store(spark: SparkSession, catalog_dir: str) -> SnapshotTable:
    return SnapshotTable(spark, output_dir(spark, catalog_dir, "forecast_latest"), schemas.FORECAST_LATEST)


def merge_delivery(store: SnapshotTable, delivery: DataFrame) -> None:
    """Upsert one delivery of typed forecasts into the latest-run store.

    The new snapshot is ``latest(current snapshot + delivery)``; merging the
    same delivery again writes an identical snapshot.
    """
    current = store.current_version()
    merged = deliveries.merge_latest(store.read(current), delivery)
    store.commit(merged, (current or 0) + 1)


def forecast_runs_latest(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Merge the delivered forecasts into the latest-run store and return the store."""
    store = latest_store(spark, catalog_dir)
    merge_delivery(store, typed(spark, catalog_dir))
    return store.read()


def forecast_delivery_report(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per delivered run: size, copies, rejected ids, missing values, series and hours."""
    return deliveries.delivery_report(
        read_forecast_runs(spark, catalog_dir), read_zones(spark, catalog_dir)
    )


def actual_hourly(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return demand.hourly_demand(read_trips(spark, catalog_dir), [JANUARY, FEBRUARY])


def scored_latest(spark: SparkSession, catalog_dir: str, series: str | None = None) -> DataFrame:
    """Latest forecasts with actuals, of one series if given."""
    forecasts, hourly = typed(spark, catalog_dir), actual_hourly(spark, catalog_dir)
    if series is not None:
        forecasts = forecasts.where(F.col("unique_id") == series)
        hourly = hourly.where(F.col("pickup_zone_id") == F.lit(series).try_cast("bigint"))
    scored = deliveries.score_against(deliveries.latest_forecasts(forecasts), hourly, STUDY_START, STUDY_END)
    return scored.select("model", "unique_id", "ds", "forecast", "y")


def forecast_scoring(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Latest forecast per model, series and hour with the zone's actual trips."""
    return scored_latest(spark, catalog_dir)


def wape_by_model(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Pooled WAPE of each model over its scored series and hours."""
    return metrics.wape(scored_latest(spark, catalog_dir), by=["model"])


def wape_by_series(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """WAPE of each model for each series."""
    return metrics.wape(scored_latest(spark, catalog_dir), by=["model", "unique_id"])


def model_leaderboard(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Models ranked by WAPE with the change relative to seasonal naive."""
    return deliveries.leaderboard(wape_by_model(spark, catalog_dir))


def wide_forecasts(scored: DataFrame) -> DataFrame:
    """One row per series and hour, one forecast column per model, plus the actual."""
    models = schemas.MODEL_COLUMNS
    return scored.groupBy("unique_id", "ds").agg(
        *[F.max(F.when(F.col("model") == F.lit(m), F.col("forecast"))).alias(m) for m in models],
        F.max("y").alias("y"),
    )


def merged_forecasts(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Wide table of every model's latest forecasts and the actuals, saved as CSV and read back."""
    path = output_dir(spark, catalog_dir, "merged_forecasts_csv")
    write_csv(wide_forecasts(scored_latest(spark, catalog_dir)), path)
    return read_csv(spark, path, schemas.MERGED_FORECASTS)


def series_view(spark: SparkSession, catalog_dir: str, series: str = "161") -> DataFrame:
    """Actual against every model's forecast over time for one series."""
    return wide_forecasts(scored_latest(spark, catalog_dir, series)).select(
        "ds", F.col("y").alias("actual"), *schemas.MODEL_COLUMNS
    )


def path_median(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Median over sample paths per run, series and hour."""
    return deliveries.path_median(read_forecast_samples(spark, catalog_dir))


def sample_median_wape(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """WAPE per probabilistic run of its path median against actual trips."""
    medians = deliveries.path_median(read_forecast_samples(spark, catalog_dir))
    valid = deliveries.with_validation(medians, read_zones(spark, catalog_dir)).where(
        F.col("reason").isNull()
    )
    scored = deliveries.score_against(valid, actual_hourly(spark, catalog_dir), STUDY_START, STUDY_END)
    return metrics.wape(scored, by=["run_id"], forecast="median")


def forecast_wape_by_lead_time(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """WAPE of each model's newest forecast that was in hand 0 to 6 days before each hour.

    A backtest may be delivered after the hours it forecasts, so a run counts
    as made at its first hour.
    """
    runs = read_forecast_runs(spark, catalog_dir)
    starts = runs.groupBy("run_id").agg(F.min("ds").alias("started"))
    in_hand = deliveries.lead_time_forecasts(typed(spark, catalog_dir), starts, range(7))
    scored = deliveries.score_against(in_hand, actual_hourly(spark, catalog_dir), STUDY_START, STUDY_END)
    return metrics.wape(scored, by=["model", "lead_days"])


def sample_path_scores(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """How well the whole spread of each probabilistic run's paths fits the actual trips."""
    paths = deliveries.sorted_paths(read_forecast_samples(spark, catalog_dir))
    valid = deliveries.with_validation(paths, read_zones(spark, catalog_dir)).where(F.col("reason").isNull())
    return deliveries.path_scores(deliveries.score_against(valid, actual_hourly(spark, catalog_dir), STUDY_START, STUDY_END))


def sample_path_intervals(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """10%, 50% and 90% quantiles of each probabilistic run's paths per series and hour."""
    return deliveries.path_intervals(read_forecast_samples(spark, catalog_dir))
