"""Accuracy over many weeks, and forecasts of the week to come."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions.values import nan_to_null
from tripcast.operators import backtest, metrics, naive, panel, pretrained
from tripcast.plans.common import HORIZON, SEASON, output_dir, report
from tripcast.plans.forecast_jobs import dense_top_panel, whole_period_rollup
from tripcast.plans.model_jobs import arima_forecast, boosted_forecast, boosted_forecasts, compare_models, model_scores, pretrained_paths
from tripcast.sources.tables import write_table

MIN_HISTORY = 24 * 24
TRAINED = ["seasonal_naive", "auto_arima", "boosted_trees"]


def rolling_backtest(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """WAPE of every trained model in each past week with at least 24 days before it."""
    return backtest_weeks(spark, dense_top_panel(whole_period_rollup(spark, catalog_dir)))


def backtest_weeks(spark: SparkSession, dense: DataFrame, h: int = HORIZON, min_history: int = MIN_HISTORY) -> DataFrame:
    """Score the models on every test week of a gap-filled panel, each trained on earlier hours only.

    All weeks share one panel and one run of the per-series models.  The
    boosted trees are one model per week, fitted side by side.
    """
    weeks = backtest.weeks_to_test(dense, h, min_history).checkpoint()
    split = backtest.expanding_windows(dense, weeks)
    window_of = F.substring_index("unique_id", ":", 1).cast("int").alias("window")
    split = panel.split_frame(split, h).checkpoint()
    numbers = [r.window for r in weeks.select("window").orderBy("window").collect()]
    boosted = boosted_forecasts(spark, [split.where(F.col("unique_id").startswith(f"{n}:")) for n in numbers])
    keys = ["unique_id", "ds"]
    merged = naive.seasonal_naive(split, h, SEASON).select(*keys, "seasonal_naive").join(
        arima_forecast(spark, split).select(*keys, nan_to_null("auto_arima").alias("auto_arima")), keys, "left")
    trees = spark.createDataFrame([], "unique_id string, ds timestamp_ntz, boosted_trees double")
    for forecast in boosted:
        trees = trees.unionByName(forecast)
    scored = metrics.attach_actuals(merged.join(trees, keys, "left"), split.where("is_test")).select("*", window_of)
    wapes = [metrics.wape_columns(forecast=m)[-1].alias(f"{m}_wape") for m in TRAINED]
    scores = scored.groupBy("window").agg(F.count("*").alias("n_rows"), F.sum("y").alias("sum_actual"), *wapes)
    return weeks.join(scores, "window").select("window", "test_start", "n_rows", "sum_actual", *[f"{m}_wape" for m in TRAINED])


def next_week_forecast(
    spark: SparkSession, catalog_dir: str, load_forecaster: Callable[[], Callable] = pretrained.default_forecaster
) -> DataFrame:
    """Forecast every zone's next week with the model that did best on the last known one.

    The forecasts are also stored, replacing any earlier result.
    """
    dense = panel.fill_gaps(panel.to_panel(whole_period_rollup(spark, catalog_dir))).checkpoint()
    forecast = forecast_next_hours(spark, dense, HORIZON, load_forecaster).checkpoint()
    write_table(forecast, output_dir(spark, catalog_dir, "next_week_forecast"))
    return forecast


def forecast_next_hours(spark: SparkSession, dense: DataFrame, h: int, load_forecaster: Callable[[], Callable]) -> DataFrame:
    """The next ``h`` hours of a gap-filled panel by the model that wins on its last ``h``, refitted on all hours."""
    held_out = panel.split_frame(dense, h).checkpoint()
    scores = model_scores(compare_models(spark, held_out, load_forecaster)).collect()
    winner = backtest.best_model(scores)
    report("next_week_forecast", winner=winner, **{s["model"]: s["wape"] for s in scores})
    split = panel.split_frame(backtest.with_hours_to_come(dense, h), h).checkpoint()
    fit = {
        "seasonal_naive": lambda: naive.seasonal_naive(split, h, SEASON),
        "auto_arima": lambda: arima_forecast(spark, split),
        "boosted_trees": lambda: boosted_forecast(spark, split)[0],
        "pretrained_median": lambda: pretrained.path_quantile(pretrained_paths(spark, split, load_forecaster), 0.5),
    }
    return fit[winner]().select("unique_id", "ds", F.lit(winner).alias("model"), nan_to_null(winner).alias("forecast"))
