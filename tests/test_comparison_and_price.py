"""Model comparison, week-by-week effects and price elasticity against independent computations."""

import duckdb
import numpy as np
import pytest

from tripcast.operators import causal, deliveries
from tripcast.plans import causal_jobs, forecast_jobs, model_jobs
from tripcast.plans.common import CUTOVER


def indexed(df, key):
    return df.toPandas().set_index(key)


def test_all_models_are_scored_on_the_same_hours(spark, sf001, monkeypatch):
    def flat_forecaster():
        """A made-up pretrained model whose every path repeats the last value."""
        return lambda contexts, h, n, seeds: np.array([np.full((n, h), c[-1]) for c in contexts])

    monkeypatch.setattr(model_jobs, "GBT_TREES", 5)
    merged = model_jobs.model_comparison_run(spark, sf001, flat_forecaster)
    rows = merged.toPandas()
    panel = forecast_jobs.holdout_split(spark, sf001).toPandas()
    test = panel[panel["is_test"]]
    actual = {(r.unique_id, r.ds): r.y for r in test.itertuples()}
    assert {(r.unique_id, r.ds): r.y for r in rows.itertuples()} == actual and len(rows) == len(actual)
    last = panel[~panel["is_test"]].sort_values("ds").groupby("unique_id")["y"].last()
    assert (rows["pretrained_median"] == rows["unique_id"].map(last)).all()
    assert rows[["auto_arima", "boosted_trees"]].notna().all().all()

    board = indexed(deliveries.leaderboard(model_jobs.model_scores(merged)), "model")
    wapes = {m: 100 * (rows["y"] - rows[m]).abs().sum() / rows["y"].sum() for m in board.index}
    assert dict(board["wape"]) == pytest.approx(wapes)
    assert list(board.sort_values("rank").index) == sorted(wapes, key=wapes.get)
    assert wapes["seasonal_naive"] == pytest.approx(forecast_jobs.seasonal_naive_wape(spark, sf001).first()["wape"])


def test_event_study_equals_least_squares(spark, sf01):
    rows = causal_jobs.did_design(spark, sf01).toPandas()
    week = np.array([(d - CUTOVER).days // 7 for d in rows["ride_date"]])
    treated = rows[causal.TREATED].to_numpy(float)
    weeks = [w for w in np.unique(week) if w != -1]
    marks = np.column_stack([week == w for w in weeks]).astype(float)
    x = np.column_stack([np.ones(len(rows)), treated, marks, marks * treated[:, None]])
    y = rows[causal.OUTCOME].to_numpy()
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    s2 = ((y - x @ beta) ** 2).sum() / (len(y) - x.shape[1])
    errors = np.sqrt(s2 * np.diag(np.linalg.inv(x.T @ x)))
    got = indexed(causal_jobs.did_event_study(spark, sf01), "week").loc[weeks]
    assert got["estimate"].to_numpy() == pytest.approx(beta[-len(weeks):])
    assert got["std_err"].to_numpy() == pytest.approx(errors[-len(weeks):])


def test_event_study_needs_the_week_before(spark, sf01):
    cells = causal.event_weeks(causal_jobs.did_design(spark, sf01), CUTOVER).toPandas()
    with pytest.raises(causal.DesignError, match="week before"):
        causal.fit_event_study(cells[cells["week"] != -1])


def test_elasticity_divides_effect_by_price_change(spark, sf01):
    got = indexed(causal_jobs.surcharge_elasticity(spark, sf01), "intervention_id")
    effects = indexed(causal_jobs.did_per_intervention(spark, sf01), "intervention_id")
    want = duckdb.sql(f"""
        SELECT i.intervention_id, avg(t.fare_amount) AS fare, any_value(i.surcharge_amount) AS surcharge
        FROM '{sf01}/interventions.parquet' i
        LEFT JOIN ('{sf01}/trips.parquet' t JOIN '{sf01}/zones.parquet' z ON t.pu_location_id = z.location_id)
          ON z.borough = i.treated_borough AND t.tpep_pickup_datetime < i.effective_date
         AND t.fare_amount > 0 AND NOT isnan(t.fare_amount)
         AND t.file_month IN (DATE '2019-01-01', DATE '2019-02-01')
         AND date_trunc('month', t.tpep_pickup_datetime) = t.file_month
        GROUP BY 1""").df().set_index("intervention_id").loc[got.index]
    change = 100 * want["surcharge"] / want["fare"]
    assert got["mean_fare_before"].to_numpy() == pytest.approx(want["fare"].to_numpy(), nan_ok=True)
    assert got["price_change_pct"].to_numpy() == pytest.approx(change.to_numpy(), nan_ok=True)
    ratio = (effects["effect_pct"].loc[got.index] / change).to_numpy()
    assert got["elasticity"].to_numpy() == pytest.approx(ratio, nan_ok=True)


def test_feature_importance_covers_every_feature(spark, sf001, monkeypatch):
    monkeypatch.setattr(model_jobs, "GBT_TREES", 5)
    rows = model_jobs.gbt_feature_importance(spark, sf001).collect()
    assert {r.feature for r in rows} == {"lag1", "lag24", "lag168", "hour", "dayofweek"}
    assert sum(r.importance for r in rows) == pytest.approx(1)
    assert [r.importance for r in rows] == sorted((r.importance for r in rows), reverse=True)
