import datetime as dt

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tests.helpers import panel_df
from tripcast.functions.time import ntz
from tripcast.operators import arima, boosting, features, panel, pretrained

H0 = dt.datetime(2019, 1, 1)
LAGS = (1, 24, 168)


def weekly_panel(spark, n_series=4, n_hours=744, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for s in range(n_series):
        for k in range(n_hours):
            ts = H0 + dt.timedelta(hours=k)
            level = 5 + 4 * np.sin(2 * np.pi * (k % 24) / 24) + (3 if ts.weekday() < 5 else 0) + s
            rows.append((str(s), ts, int(rng.poisson(max(level, 0.1)))))
    return panel_df(spark, rows)


def test_first_recursive_step_equals_model_transform(spark, scratch):
    split = panel.split_frame(weekly_panel(spark), 168)
    matrix = features.lag_features(split, LAGS)
    model = boosting.fit_global(matrix, LAGS, n_trees=5, seed=42)
    ensemble = boosting.TreeEnsemble.from_model(spark, model, scratch)
    fc = boosting.recursive_forecast(spark, ensemble, boosting.series_tails(split, 168, 168), 168, LAGS)
    first = {r.unique_id: r.boosted_trees for r in fc.where(F.col("ds") == ntz(H0 + dt.timedelta(hours=576))).collect()}
    # the features of step 1 come from training rows only, so MLlib can score them directly
    train = split.where(~F.col("is_test")).select("unique_id", "ds", "y")
    step1 = (
        train.groupBy("unique_id").agg(F.max("ds").alias("last"))
        .join(train, "unique_id")
        .groupBy("unique_id")
        .agg(
            F.max(F.when(F.col("ds") == F.col("last"), F.col("y"))).cast("double").alias("lag1"),
            F.max(F.when(F.col("ds") == F.col("last") - F.expr("INTERVAL 23 HOURS"), F.col("y"))).cast("double").alias("lag24"),
            F.max(F.when(F.col("ds") == F.col("last") - F.expr("INTERVAL 167 HOURS"), F.col("y"))).cast("double").alias("lag168"),
        )
        .select("*", F.lit(0).alias("hour"), F.lit(4).alias("dayofweek"))
    )
    assembled = VectorAssembler(inputCols=features.feature_names(LAGS), outputCol="features").transform(step1)
    expected = {r.unique_id: r.prediction for r in model.transform(assembled).collect()}
    assert first.keys() == expected.keys()
    for k in first:
        assert first[k] == pytest.approx(expected[k], abs=1e-9)


def test_boosted_forecasts_ignore_test_actuals_and_are_deterministic(spark, scratch):
    base = weekly_panel(spark, n_series=2, n_hours=400)
    changed = base.withColumn("y", F.when(F.col("ds") >= ntz(H0 + dt.timedelta(hours=232)), F.col("y") + 50).otherwise(F.col("y")))

    def run(df):
        split = panel.split_frame(df, 168)
        model = boosting.fit_global(features.lag_features(split, LAGS), LAGS, n_trees=3, seed=42)
        ensemble = boosting.TreeEnsemble.from_model(spark, model, scratch)
        tails = boosting.series_tails(split, 168, 168)
        return sorted(boosting.recursive_forecast(spark, ensemble, tails, 168, LAGS).collect())

    first = run(base)
    assert first == run(changed) == run(base)
    assert len(first) == 2 * 168


def test_lag_pointing_before_history_gives_null(spark, scratch):
    df = weekly_panel(spark, n_series=1, n_hours=500)
    short = panel_df(spark, [("short", H0 + dt.timedelta(hours=k), 1) for k in range(200)])
    split = panel.split_frame(df.unionByName(short), 168)
    model = boosting.fit_global(features.lag_features(split, LAGS), LAGS, n_trees=2, seed=42)
    ensemble = boosting.TreeEnsemble.from_model(spark, model, scratch)
    fc = boosting.recursive_forecast(spark, ensemble, boosting.series_tails(split, 168, 168), 168, LAGS)
    short_rows = fc.where(F.col("unique_id") == "short").collect()
    assert len(short_rows) == 168 and all(r.boosted_trees is None for r in short_rows)
    assert all(r.boosted_trees is not None for r in fc.where(F.col("unique_id") == "0").collect())


def test_hannan_rissanen_recovers_ar1():
    rng = np.random.default_rng(11)
    x = np.zeros(2000)
    for t in range(1, 2000):
        x[t] = 0.7 * x[t - 1] + rng.normal()
    fit = arima._hannan_rissanen(x, (1, 0, 0, 0), 24, np.zeros(2000), True)
    assert fit.coef[0] == pytest.approx(0.7, abs=0.05)


@pytest.mark.parametrize("series", [np.full(100, 3.0), np.zeros(100), np.array([1.0, 2.0, 3.0]), np.array([5.0])])
def test_degenerate_series_give_finite_forecasts(series):
    fc, spec = arima.auto_arima(series, 24, 24)
    assert len(fc) == 24 and np.all(np.isfinite(fc)) and spec


@pytest.mark.parametrize("seed", range(5))
def test_auto_arima_does_not_depend_on_the_unit(seed):
    k = np.arange(24 * 20)
    y = np.random.default_rng(seed).poisson(20 + 10 * np.sin(2 * np.pi * k / 24)).astype(float)
    fc, spec = arima.auto_arima(y, 48, 24)
    scaled, scaled_spec = arima.auto_arima(y * 1000, 48, 24)
    assert scaled_spec == spec
    assert scaled == pytest.approx(fc * 1000, rel=1e-6)


def test_auto_arima_tracks_a_daily_cycle():
    k = np.arange(24 * 30)
    y = 10 + 5 * np.sin(2 * np.pi * k / 24)
    fc, spec = arima.auto_arima(y[:-168], 168, 24)
    wape = np.abs(fc - y[-168:]).sum() / y[-168:].sum()
    assert wape < 0.05, spec


def test_seasonal_cycle_sampler_matches_brute_force(spark):
    rows = [("a", H0 + dt.timedelta(hours=k), (k * 7) % 13) for k in range(24 * 5 + 7)]
    split = panel.split_frame(panel_df(spark, rows), 24)
    histories = pretrained.histories_from_split(split, 24)
    paths = pretrained.sample_paths(histories, pretrained.default_forecaster, h=30, n_samples=6)
    history = [y for _, _, y in rows][:-24]
    n = len(history)
    cycles = n // 24
    got = {(r.sample_id, r.ds): r.value for r in paths.collect()}
    last = H0 + dt.timedelta(hours=n - 1)
    for j in range(1, 7):
        c = (j - 1) % cycles
        season = history[n - (c + 1) * 24: n - c * 24]
        for k in range(1, 31):
            assert got[(j, last + dt.timedelta(hours=k))] == season[(k - 1) % 24]
    med = pretrained.path_quantile(paths).collect()
    by_ds = {}
    for (j, ds), v in got.items():
        by_ds.setdefault(ds, []).append(v)
    for r in med:
        assert r.pretrained_median == pytest.approx(float(np.median(by_ds[r.ds])))
