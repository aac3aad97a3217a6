"""Model runs: boosted trees, automatic ARIMA and pretrained-model inference."""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.config import python_workers_can_import, store_path
from tripcast.functions.values import nan_to_null
from tripcast.operators import arima, boosting, deliveries, features, metrics, naive, panel, pretrained
from tripcast.plans.common import HORIZON, LAGS, SEASON, TOP_K, output_dir, report
from tripcast.plans.demand_jobs import build_hourly_table
from tripcast.plans.forecast_jobs import dense_top_panel, hourly_rollup, top_panel
from tripcast.sources import schemas
from tripcast.sources.tables import read_csv, write_csv, write_table

GBT_TREES = 100
GBT_SEED = 42
FITS_AT_ONCE = 6
ROWS_PER_FIT_PARTITION = 50_000


def _split_counts(split: DataFrame) -> dict:
    return {r["split"]: r["n_rows"] for r in panel.split_counts(split).collect()}


def dense_split(hourly: DataFrame) -> DataFrame:
    return panel.split_frame(dense_top_panel(hourly, TOP_K), HORIZON)


def feature_matrix(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Lag 1/24/168 and calendar features of the gap-filled top-zone training rows."""
    split = dense_split(hourly_rollup(spark, catalog_dir))
    return features.lag_features(split, LAGS)


def fit_boosted(spark: SparkSession, split: DataFrame) -> GBTRegressionModel | None:
    """Fit the global model on the training rows of ``split``; none if no row has all features.

    The feature matrix is checkpointed, so the many passes of the tree
    learner read it from the checkpoint folder instead of recomputing it, and
    spread over about one partition per ``ROWS_PER_FIT_PARTITION`` rows (at
    most one per core): the learner runs one job per tree level, and on a
    small matrix extra partitions only add scheduling work.
    """
    matrix = features.lag_features(split, LAGS).checkpoint()
    cores = max(spark.sparkContext.defaultParallelism, 1)
    n_rows = matrix.count()
    if not n_rows:
        return None
    matrix = matrix.repartition(min(cores, -(-n_rows // ROWS_PER_FIT_PARTITION)))
    return boosting.fit_global(matrix, LAGS, n_trees=GBT_TREES, seed=GBT_SEED)


def boosted_forecast(spark: SparkSession, split: DataFrame) -> tuple[DataFrame, float]:
    """Recursive forecasts of the fitted global model, and the seconds it took."""
    started = time.time()
    python_workers_can_import(spark)
    model = fit_boosted(spark, split)
    scratch = store_path(spark, "scratch")
    ensemble = boosting.TreeEnsemble.from_model(spark, model, scratch) if model else boosting.TreeEnsemble([], np.zeros(0))
    tails = boosting.series_tails(split, HORIZON, max(LAGS))
    forecast = boosting.recursive_forecast(spark, ensemble, tails, HORIZON, LAGS)
    return forecast, time.time() - started


def boosted_forecasts(spark: SparkSession, splits: list[DataFrame]) -> list[DataFrame]:
    """Recursive forecasts of one global model per split.

    A fit runs many short jobs that leave most cores idle, so a few models
    are fitted side by side.
    """
    fit = inheritable_thread_target(spark)(lambda split: boosted_forecast(spark, split)[0])
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        return list(pool.map(fit, splits))


def gbt_forecast(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Global boosted-tree forecasts of the top zones' test week."""
    split = dense_split(hourly_rollup(spark, catalog_dir))
    forecast, _ = boosted_forecast(spark, split)
    return forecast


def boosted_forecast_run(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Boosted-tree run: forecasts of the gap-filled top zones matched to actuals and scored.

    Stores the forecast rows for later merging and reports row counts, WAPE
    and the fit-and-forecast time.
    """
    split = dense_split(build_hourly_table(spark, catalog_dir))
    counts = _split_counts(split)
    forecast, fit_seconds = boosted_forecast(spark, split)
    scored = metrics.attach_actuals(forecast, split.where(F.col("is_test")))
    path = output_dir(spark, catalog_dir, "boosted_forecasts")
    started = time.time()
    write_table(scored.select("unique_id", "ds", "boosted_trees", "y"), path)
    stored = spark.read.parquet(path)
    score = metrics.wape(stored, forecast="boosted_trees").first()
    report("boosted_forecast_run", train_rows=counts.get("train"), test_rows=counts.get("test"),
           wape=score["wape"], fit_and_forecast_seconds=round(fit_seconds + time.time() - started, 2))
    return stored


def arima_forecast(spark: SparkSession, split: DataFrame) -> DataFrame:
    """Automatic seasonal ARIMA per series on the training rows of ``split``.

    Series are spread over an explicit number of partitions so that the
    CPU-heavy fits run in parallel instead of being coalesced into one task.
    """
    python_workers_can_import(spark)
    train = split.where(~F.col("is_test")).select("unique_id", "ds", F.col("y").cast("double").alias("y"))
    parts = max(spark.sparkContext.defaultParallelism, 1)
    schema = "unique_id string, ds timestamp_ntz, auto_arima double, arima_spec string"
    return (
        train.repartition(parts, "unique_id")
        .groupBy("unique_id")
        .applyInPandas(arima.forecast_group(HORIZON, SEASON), schema)
    )


def auto_arima_forecast(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Automatically chosen seasonal ARIMA forecasts of the top zones' test week."""
    split = dense_split(hourly_rollup(spark, catalog_dir))
    return arima_forecast(spark, split)


def baseline_forecast_run(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Statistical baseline: seasonal naive and auto ARIMA per top zone on the unfilled panel.

    Forecasts are matched to the sparse test set, written as CSV for later
    merging and scored per model.
    """
    hourly = build_hourly_table(spark, catalog_dir)
    split = panel.split_frame(top_panel(hourly, TOP_K), HORIZON)
    counts = _split_counts(split)
    sn = naive.seasonal_naive(split, HORIZON, SEASON).select("unique_id", "ds", "seasonal_naive")
    ar = arima_forecast(spark, split).checkpoint()
    fallbacks = ar.where(F.col("arima_spec").startswith("fallback")).select("unique_id").distinct().count()
    both = sn.join(ar.drop("arima_spec"), ["unique_id", "ds"], "full")
    results = metrics.attach_actuals(both, split.where(F.col("is_test")))
    path = output_dir(spark, catalog_dir, "baseline_forecasts_csv")
    write_csv(results.select(*schemas.BASELINE_RESULTS.fieldNames()), path)
    stored = read_csv(spark, path, schemas.BASELINE_RESULTS)
    scores = {
        m: stored.agg(*metrics.wape_columns(forecast=m)).first()["wape"]
        for m in ("seasonal_naive", "auto_arima")
    }
    report("baseline_forecast_run", train_rows=counts.get("train"), test_rows=counts.get("test"),
           arima_fallbacks=fallbacks, **scores)
    return stored


def pretrained_paths(spark: SparkSession, split: DataFrame, load_forecaster=pretrained.default_forecaster) -> DataFrame:
    python_workers_can_import(spark)
    histories = pretrained.histories_from_split(split, HORIZON)
    return pretrained.sample_paths(histories, load_forecaster, HORIZON, n_samples=20)


def pretrained_sample_paths(
    spark: SparkSession, catalog_dir: str, load_forecaster: Callable[[], Callable] = pretrained.default_forecaster
) -> DataFrame:
    """Sample paths of the next 168 hours for each top zone from a pretrained forecaster.

    ``load_forecaster`` loads the caller's model on the executors.
    """
    split = dense_split(hourly_rollup(spark, catalog_dir))
    return pretrained_paths(spark, split, load_forecaster)


def pretrained_forecast_run(
    spark: SparkSession, catalog_dir: str, load_forecaster: Callable[[], Callable] = pretrained.default_forecaster
) -> DataFrame:
    """Pretrained-model run: path medians merged with the seasonal baseline, scored and saved."""
    split = dense_split(build_hourly_table(spark, catalog_dir))
    medians = pretrained.path_quantile(pretrained_paths(spark, split, load_forecaster), 0.5)
    sn = naive.seasonal_naive(split, HORIZON, SEASON).select("unique_id", "ds", "seasonal_naive")
    merged = metrics.attach_actuals(sn.join(medians, ["unique_id", "ds"], "left"), split.where(F.col("is_test")))
    path = output_dir(spark, catalog_dir, "pretrained_forecasts_csv")
    write_csv(merged.select("unique_id", "ds", "seasonal_naive", "pretrained_median", "y"), path)
    stored = read_csv(
        spark, path,
        "unique_id string, ds timestamp_ntz, seasonal_naive double, pretrained_median double, y double",
    )
    scores = {m: stored.agg(*metrics.wape_columns(forecast=m)).first()["wape"]
              for m in ("seasonal_naive", "pretrained_median")}
    report("pretrained_forecast_run", **scores)
    return stored


def gbt_feature_importance(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Share of each lag and calendar field in what the boosted trees learned."""
    model = fit_boosted(spark, dense_split(hourly_rollup(spark, catalog_dir)))
    names = features.feature_names(LAGS)
    shares = zip(names, model.featureImportances.toArray().tolist() if model else [0.0] * len(names))
    ranked = sorted(shares, key=lambda s: (-s[1], s[0]))
    return spark.createDataFrame(
        [(name, share, rank) for rank, (name, share) in enumerate(ranked, 1)], "feature string, importance double, rank int"
    )


def compare_models(spark: SparkSession, split: DataFrame, load_forecaster: Callable[[], Callable]) -> DataFrame:
    """Forecasts of all four models for the test rows of ``split``, with the actuals."""
    keys = ["unique_id", "ds"]
    boosted, _ = boosted_forecast(spark, split)
    merged = (
        naive.seasonal_naive(split, HORIZON, SEASON).select(*keys, "seasonal_naive")
        .join(arima_forecast(spark, split).drop("arima_spec"), keys, "left")
        .join(boosted, keys, "left")
        .join(pretrained.path_quantile(pretrained_paths(spark, split, load_forecaster), 0.5), keys, "left")
    )
    forecasts = merged.select(*keys, *(nan_to_null(m).alias(m) for m in schemas.MODEL_COLUMNS))
    return metrics.attach_actuals(forecasts, split.where("is_test")).checkpoint()


def model_comparison_run(
    spark: SparkSession, catalog_dir: str, load_forecaster: Callable[[], Callable] = pretrained.default_forecaster
) -> DataFrame:
    """Forecast the top zones' test week with all four models, side by side with the actuals.

    All models learn from the same training rows.  The merged table is also
    written as CSV; the returned rows stay readable when a later run replaces it.
    """
    split = dense_split(build_hourly_table(spark, catalog_dir)).checkpoint()
    counts = _split_counts(split)
    results = compare_models(spark, split, load_forecaster)
    write_csv(results, output_dir(spark, catalog_dir, "model_comparison_csv"))
    scores = {r["model"]: r["wape"] for r in model_scores(results).collect()}
    report("model_comparison_run", train_rows=counts.get("train"), test_rows=counts.get("test"), **scores)
    return results


def model_scores(merged: DataFrame) -> DataFrame:
    """WAPE of each model column of a merged forecast table, one row per model."""
    return metrics.wape(merged.unpivot(["unique_id", "ds", "y"], schemas.MODEL_COLUMNS, "model", "forecast"), by=["model"])


def model_comparison_leaderboard(
    spark: SparkSession, catalog_dir: str, load_forecaster: Callable[[], Callable] = pretrained.default_forecaster
) -> DataFrame:
    """The four models ranked by WAPE on the same test hours."""
    scores = model_scores(model_comparison_run(spark, catalog_dir, load_forecaster))
    ranks = deliveries.leaderboard(scores).select("model", "delta_pct", "rank")
    return scores.join(ranks, "model").select(
        "model", "n_rows", "n_missing_pred", "sum_actual", "wape", "delta_pct", "rank")
