"""What the model and surcharge jobs return: keys, actuals and inference, and that no later hour leaks into a forecast."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripcast.operators import causal
from tripcast.plans import causal_jobs, forecast_jobs, model_jobs
from tripcast.plans.demand_jobs import build_hourly_table

TERMS = ["Intercept", causal.TREATED, causal.POST, causal.INTERACTION]


def two_sided_p(t, df):
    """Student's t beyond plus and minus t, by adding up the density on a fine grid."""
    angle = np.linspace(0, np.pi / 2, 2_000_001)
    density = np.cos(angle) ** (df - 1)
    outside = angle >= np.arctan(abs(t) / np.sqrt(df))
    return density[outside].sum() / density.sum()


def test_surcharge_jobs_equal_least_squares(spark, sf01):
    rows = causal_jobs.did_design(spark, sf01).toPandas()
    treated, post = (rows[c].to_numpy(float) for c in (causal.TREATED, causal.POST))
    x = np.column_stack([np.ones(len(rows)), treated, post, treated * post])
    y = rows[causal.OUTCOME].to_numpy()
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    df = len(y) - 4
    errors = np.sqrt(((y - x @ beta) ** 2).sum() / df * np.diag(np.linalg.inv(x.T @ x)))

    table = causal_jobs.did_coefficients(spark, sf01).toPandas().set_index("term").loc[TERMS]
    assert table["estimate"].to_numpy() == pytest.approx(beta)
    assert table["std_err"].to_numpy() == pytest.approx(errors)
    assert table["t"].to_numpy() == pytest.approx(beta / errors)
    assert table["p"].to_numpy() == pytest.approx([two_sided_p(t, df) for t in beta / errors], abs=1e-5)
    half = (table["ci_high"] - table["ci_low"]) / 2
    assert (table["ci_low"] + half).to_numpy() == pytest.approx(beta)
    assert [two_sided_p(q, df) for q in half / errors] == pytest.approx([0.05] * 4, abs=1e-5)

    row = table.loc[causal.INTERACTION].to_dict() | {"effect_pct": 100 * np.expm1(beta[3])}
    effect = causal_jobs.did_effect(spark, sf01).first().asDict()
    assert effect == pytest.approx({k: row[k] for k in ("estimate", "std_err", "p", "effect_pct")})
    assert causal_jobs.causal_did_analysis(spark, sf01).first().asDict() == pytest.approx(row | {"n_obs": len(rows)})


def test_baseline_run_covers_the_hours_after_each_series_training(spark, sf001):
    got = model_jobs.baseline_forecast_run(spark, sf001).toPandas()
    split = forecast_jobs.sparse_holdout_split(spark, sf001).toPandas()
    train, test = split[~split["is_test"]], split[split["is_test"]]
    last = train.groupby("unique_id")["ds"].max()
    hours = {(uid, ds + pd.Timedelta(hours=k)) for uid, ds in last.items() for k in range(1, 169)}
    keys = list(zip(got["unique_id"], got["ds"]))
    assert len(keys) == len(hours) and set(keys) == hours
    actual = {(r.unique_id, r.ds): r.y for r in test.itertuples()}
    assert {k: y for k, y in zip(keys, got["y"]) if pd.notna(y)} == {k: y for k, y in actual.items() if k in hours}
    assert np.isfinite(got["auto_arima"]).all()


def test_boosted_run_scores_every_test_hour(spark, sf001, monkeypatch):
    monkeypatch.setattr(model_jobs, "GBT_TREES", 3)
    got = model_jobs.boosted_forecast_run(spark, sf001).toPandas()
    panel = forecast_jobs.holdout_split(spark, sf001).where("is_test").toPandas()
    actual = {(r.unique_id, r.ds): r.y for r in panel.itertuples()}
    assert len(got) == len(actual) and {(r.unique_id, r.ds): r.y for r in got.itertuples()} == actual
    assert np.isfinite(got["boosted_trees"]).all()


@pytest.mark.parametrize("model", ["auto_arima", "boosted_trees"])
def test_actuals_of_the_test_week_change_no_forecast(spark, sf001, monkeypatch, model):
    monkeypatch.setattr(model_jobs, "GBT_TREES", 3)
    split = model_jobs.dense_split(build_hourly_table(spark, sf001))
    changed = split.withColumn("y", F.when(F.col("is_test"), F.col("y") * 7 + 100).otherwise(F.col("y")).cast(split.schema["y"].dataType))
    forecast = {
        "auto_arima": model_jobs.arima_forecast,
        "boosted_trees": lambda *args: model_jobs.boosted_forecast(*args)[0],
    }[model]
    before, after = ({(r.unique_id, r.ds): r[model] for r in forecast(spark, s).collect()} for s in (split, changed))
    assert before and before == after
