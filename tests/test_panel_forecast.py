import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import panel_df
from tripcast.operators import metrics, naive, panel

H0 = dt.datetime(2024, 1, 1)


def hours(k):
    return H0 + dt.timedelta(hours=k)


def test_top_k_ties_break_by_smaller_key(spark):
    df = spark.createDataFrame([(48, 5), (100, 5), (7, 9)], "pickup_zone_id bigint, total_trips bigint")
    got = [(r.pickup_zone_id, r.rank) for r in panel.top_series(df, k=2).orderBy("rank").collect()]
    assert got == [(7, 1), (48, 2)]


def test_series_ids_are_decimal_text(spark):
    demand = spark.createDataFrame([(100, H0, 1), (48, H0, 2)], "pickup_zone_id bigint, pickup_hour timestamp_ntz, total_trips bigint")
    top = panel.top_series(demand, 20)
    ids = sorted(r.unique_id for r in panel.series_panel(demand, top).collect())
    assert ids == ["100", "48"]


def test_gap_fill_between_global_bounds(spark):
    df = panel_df(spark, [("a", hours(0), 3), ("a", hours(2), 5), ("b", hours(3), 7)])
    dense = panel.fill_gaps(df)
    got = {u: [r.y for r in sorted(dense.where(F.col("unique_id") == u).collect(), key=lambda r: r.ds)]
           for u in ("a", "b")}
    assert got == {"a": [3, 0, 5, 0], "b": [0, 0, 0, 7]}
    again = panel.fill_gaps(dense)
    assert sorted(again.collect()) == sorted(dense.collect())


def test_gap_fill_of_empty_panel_is_empty(spark):
    assert panel.fill_gaps(panel_df(spark, [])).count() == 0


def test_split_counts_rows_not_hours(spark):
    rows = [("a", hours(k), k) for k in range(5)] + [("b", hours(k * 3), 1) for k in range(2)]
    split = panel.holdout_split(panel_df(spark, rows), h=2)
    sizes = {(r.unique_id, r.is_test): r["count"] for r in split.groupBy("unique_id", "is_test").count().collect()}
    assert sizes == {("a", False): 3, ("a", True): 2, ("b", True): 2}
    counts = {r.split: (r.n_rows, r.n_series, r.y_total) for r in panel.split_counts(split).collect()}
    assert counts == {"train": (3, 1, 3), "test": (4, 2, 9)}


def test_split_counts_keep_an_empty_split(spark):
    split = panel.holdout_split(panel_df(spark, [("a", hours(0), 4)]), h=2)
    counts = {r.split: (r.n_rows, r.n_series, r.y_total) for r in panel.split_counts(split).collect()}
    assert counts == {"train": (0, 0, 0), "test": (1, 1, 4)}


def _naive(spark, rows, h, m):
    split = panel.split_frame(panel_df(spark, rows), h)
    return naive.seasonal_naive(split, h, m)


def test_seasonal_naive_repeats_last_season(spark):
    rows = [("s", hours(k), k + 1) for k in range(7)] + [("s", hours(7 + k), 100) for k in range(5)]
    fc = sorted(_naive(spark, rows, 5, 3).collect(), key=lambda r: r.ds)
    assert [r.seasonal_naive for r in fc] == [5.0, 6.0, 7.0, 5.0, 6.0]
    assert [r.ds for r in fc] == [hours(7 + k) for k in range(5)]


def test_seasonal_naive_short_series_gets_nulls_and_no_training_gets_no_rows(spark):
    rows = [("short", hours(k), 1) for k in range(2 + 4)] + [("tiny", hours(k), 1) for k in range(3)]
    fc = _naive(spark, rows, 4, 3).collect()
    assert {r.unique_id for r in fc} == {"short"}
    assert len(fc) == 4 and all(r.seasonal_naive is None for r in fc)


def test_models_in_one_pass_equal_single_runs(spark):
    rows = [(u, hours(k), (k * 7 + len(u)) % 11) for u in ("a", "bb", "ccc") for k in range(60)]
    split = panel.split_frame(panel_df(spark, rows), 10)
    both = naive.seasonal_naive_models(split, 10, {"m4": 4, "m24": 24, "m60": 60})
    for name, m in (("m4", 4), ("m24", 24), ("m60", 60)):
        single = naive.seasonal_naive(split, 10, m, name)
        left = sorted((r.unique_id, r.ds, r[name]) for r in both.collect())
        right = sorted((r.unique_id, r.ds, r[name]) for r in single.collect())
        assert left == right


def test_forecasts_ignore_test_values_and_partitioning(spark):
    rows = [(u, hours(k), (k * 5 + len(u)) % 9) for u in ("a", "b", "c", "d") for k in range(80)]
    changed = [(u, ds, y + 1000 if ds >= hours(70) else y) for u, ds, y in rows]
    base = sorted(_naive(spark, rows, 10, 24).collect())
    assert sorted(_naive(spark, changed, 10, 24).collect()) == base
    shuffled = panel_df(spark, rows).repartition(7)
    assert sorted(naive.seasonal_naive(panel.split_frame(shuffled, 10), 10, 24).collect()) == base


def test_periodic_panel_has_zero_seasonal_naive_error(spark):
    rows = [(str(z), hours(k), (k % 24) * (z + 1)) for z in range(20) for k in range(744)]
    split = panel.split_frame(panel_df(spark, rows), 168)
    scored = metrics.attach_actuals(naive.seasonal_naive(split, 168, 24), split.where("is_test"))
    assert metrics.wape(scored, forecast="seasonal_naive").first().wape == 0.0


def test_future_index_follows_last_training_hour(spark):
    rows = [("a", hours(k), 1) for k in range(6)] + [("b", hours(k), 1) for k in range(2)]
    split = panel.split_frame(panel_df(spark, rows), 2)
    got = sorted((r.unique_id, r.step, r.ds) for r in panel.future_index(split, 2).collect())
    assert got == [("a", 1, hours(4)), ("a", 2, hours(5))]


def test_history_arrays_are_in_time_order(spark):
    rows = [("a", hours(k), 10 - k) for k in range(6)]
    split = panel.holdout_split(panel_df(spark, rows).repartition(3), 2)
    row = panel.history_arrays(split).first()
    assert row.history == [10, 9, 8, 7] and row.first_ds == hours(0) and row.last_ds == hours(3)


def test_wape_hand_cases(spark):
    def score(pairs):
        df = spark.createDataFrame(pairs, "y double, forecast double")
        return metrics.wape(df).first()

    assert score([(10.0, 8.0), (0.0, 1.0), (30.0, 33.0)]).wape == 15.0
    assert score([(0.0, 1.0), (0.0, 2.0)]).wape == 0.0
    r = score([(10.0, 8.0), (None, 5.0), (30.0, None)])
    assert r.wape == 5.0 and r.n_missing_pred == 1 and r.sum_actual == 40.0


def test_panel_bounds_of_empty_panel(spark):
    r = panel.panel_bounds(panel_df(spark, [])).first()
    assert (r.n_series, r.n_hours, r.n_rows, r.first_ds) == (0, 0, 0, None)


def test_panel_bounds_count_wall_clock_hours_across_daylight_saving(spark):
    # the test session runs in a New York time zone; 2019-03-10 02:00 does not exist there
    rows = [("a", dt.datetime(2019, 3, 9, 12), 1), ("a", dt.datetime(2019, 3, 11, 12), 1)]
    r = panel.panel_bounds(panel_df(spark, rows)).first()
    assert r.n_hours == 49
    dense = panel.fill_gaps(panel_df(spark, rows))
    assert dense.count() == 49
