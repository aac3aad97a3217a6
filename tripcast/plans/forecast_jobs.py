"""Panel and seasonal-baseline jobs over the hourly zone demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.config import work_dir
from tripcast.operators import demand, features, metrics, naive, panel
from tripcast.plans.common import FEBRUARY, HORIZON, JANUARY, SEASON, TOP_K, WEEKLY_SEASON, report
from tripcast.plans.demand_jobs import build_hourly_table
from tripcast.sources import read_trips


def hourly_rollup(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """January hourly zone demand, checkpointed.

    Panels read the rollup several times (top-k totals, the panel rows, the
    grid bounds); the checkpoint scans the trips once and cuts the lineage,
    so every later read is of the small rollup.
    """
    work_dir(spark)  # makes sure the checkpoint folder is set
    return demand.hourly_demand(read_trips(spark, catalog_dir), [JANUARY]).checkpoint()


def whole_period_rollup(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Hourly zone demand over both deliveries, checkpointed."""
    work_dir(spark)
    return demand.hourly_demand(read_trips(spark, catalog_dir), [JANUARY, FEBRUARY]).checkpoint()


def rolling_demand_features(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Mean and spread of every zone's hourly demand over the past day and week."""
    dense = panel.fill_gaps(panel.to_panel(whole_period_rollup(spark, catalog_dir)))
    return features.rolling_features(dense, (SEASON, WEEKLY_SEASON))


def top_zones(hourly: DataFrame, k: int = TOP_K) -> DataFrame:
    return panel.top_series(hourly, k)


def top_panel(hourly: DataFrame, k: int = TOP_K) -> DataFrame:
    return panel.series_panel(hourly, top_zones(hourly, k))


def dense_top_panel(hourly: DataFrame, k: int = TOP_K) -> DataFrame:
    return panel.fill_gaps(top_panel(hourly, k))


def top_series(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The 20 pickup zones with the most trips in January."""
    return top_zones(hourly_rollup(spark, catalog_dir))


def series_panel(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Long panel of the top zones' hourly demand, gaps left open."""
    return top_panel(hourly_rollup(spark, catalog_dir))


def dense_panel(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Top-zone panel filled to a complete hourly grid with zeros."""
    return dense_top_panel(hourly_rollup(spark, catalog_dir))


def dense_panel_all_zones(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every zone's hourly demand filled to a complete hourly grid with zeros."""
    return panel.fill_gaps(panel.to_panel(hourly_rollup(spark, catalog_dir)))


def zone_demand_profile(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Mean hourly trips of every zone by weekday and hour over the gap-filled panel."""
    return panel.demand_profile(dense_panel_all_zones(spark, catalog_dir))


def panel_bounds(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Series count, first and last hour, hours spanned and rows of the top panel."""
    return panel.panel_bounds(series_panel(spark, catalog_dir))


def holdout_split(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Gap-filled top panel with the last 168 rows of each series marked test."""
    return panel.holdout_split(dense_panel(spark, catalog_dir), HORIZON)


def sparse_holdout_split(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Unfilled top panel with the last 168 rows of each series marked test."""
    return panel.holdout_split(series_panel(spark, catalog_dir), HORIZON)


def split_counts(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Rows, series and trips in the training and test sets."""
    return panel.split_counts(holdout_split(spark, catalog_dir))


def series_history_arrays(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Each series' training values in time order as one array."""
    return panel.history_arrays(holdout_split(spark, catalog_dir))


def future_index(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The 168 forecast hours after each series' last training hour."""
    split = panel.split_frame(dense_panel(spark, catalog_dir), HORIZON)
    return panel.future_index(split, HORIZON)


def _dense_split(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return panel.split_frame(dense_panel(spark, catalog_dir), HORIZON)


def seasonal_naive_forecast(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Same-hour-yesterday forecasts of the test week for the top zones."""
    fc = naive.seasonal_naive(_dense_split(spark, catalog_dir), HORIZON, SEASON)
    return fc.select("unique_id", "ds", "seasonal_naive")


def seasonal_naive_all_zones(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Same-hour-yesterday forecasts of the test week for every zone."""
    split = panel.split_frame(dense_panel_all_zones(spark, catalog_dir), HORIZON)
    return naive.seasonal_naive(split, HORIZON, SEASON).select("unique_id", "ds", "seasonal_naive")


def multi_model_forecast(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Seasonal naive with daily and weekly seasons, one column per model."""
    return naive.seasonal_naive_models(
        _dense_split(spark, catalog_dir), HORIZON,
        {"seasonal_naive_24": SEASON, "seasonal_naive_168": WEEKLY_SEASON},
    )


def _scored_naive(split: DataFrame) -> DataFrame:
    """Seasonal naive forecast rows with their test actual (one pass, no join)."""
    return naive.scored_seasonal_naive(split, HORIZON, SEASON)


def forecast_vs_actual(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Seasonal naive forecasts with the test actual attached."""
    scored = _scored_naive(_dense_split(spark, catalog_dir))
    return scored.where("has_forecast").select("unique_id", "ds", "seasonal_naive", "y")


WAPE_SUMMARY = "wape double, sum_abs_error double, sum_actual double, n_rows bigint, n_missing_pred bigint"


def seasonal_naive_wape(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Flagship: WAPE of the seasonal naive forecast of the top zones' test week.

    Builds and stores the hourly table, fills the top-20 panel, holds out the
    last 168 hours, forecasts with season 24 and scores the result.  The
    score and the train/test row counts come from one aggregate over one
    pass of the panel.
    """
    hourly = build_hourly_table(spark, catalog_dir)
    split = panel.split_frame(dense_top_panel(hourly), HORIZON)
    scored = _scored_naive(split)
    summary = scored.agg(
        *metrics.wape_columns(forecast="seasonal_naive", rows=F.col("has_forecast")),
        F.count(F.when(F.col("is_train"), 1)).alias("train_rows"),
        F.count(F.when(~F.col("is_train") & F.col("y").isNotNull(), 1)).alias("test_rows"),
    ).first()
    report("seasonal_naive_wape", train_rows=summary["train_rows"], test_rows=summary["test_rows"],
           wape=summary["wape"])
    values = [summary[c] for c in ("wape", "sum_abs_error", "sum_actual", "n_rows", "n_missing_pred")]
    return spark.createDataFrame([values], WAPE_SUMMARY)


def sparse_seasonal_naive_wape(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """WAPE of the seasonal naive baseline on the unfilled panel, split by rows."""
    split = panel.split_frame(series_panel(spark, catalog_dir), HORIZON)
    scored = _scored_naive(split)
    has = F.col("has_forecast")
    out = scored.agg(
        *metrics.wape_columns(forecast="seasonal_naive", rows=has),
        F.count(F.when(has & F.col("y").isNull(), 1)).cast("bigint").alias("n_missing_actual"),
    )
    return out.select(
        "wape", "sum_abs_error", "sum_actual", "n_rows", "n_missing_pred", "n_missing_actual"
    )


def seasonal_naive_wape_by_zone(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """WAPE per zone of the all-zone seasonal naive baseline."""
    split = panel.split_frame(dense_panel_all_zones(spark, catalog_dir), HORIZON)
    scored = _scored_naive(split).where("has_forecast")
    return metrics.wape(scored, by=["unique_id"], forecast="seasonal_naive")
