"""Property tests over small generated panels and trip sets."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import panel_df, trip, trips_df
from tripcast.operators import demand, naive, panel

H0 = dt.datetime(2019, 1, 1)
JAN = dt.date(2019, 1, 1)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

cells = st.dictionaries(
    st.tuples(st.sampled_from(["1", "2", "10", "48"]), st.integers(0, 60)),
    st.integers(1, 9),
    min_size=1,
    max_size=60,
)


def to_rows(d):
    return [(u, H0 + dt.timedelta(hours=k), y) for (u, k), y in d.items()]


@SETTINGS
@given(cells)
def test_gap_fill_keeps_sums_and_is_idempotent(spark, d):
    sparse = panel_df(spark, to_rows(d))
    dense = panel.fill_gaps(sparse)
    sums = {r.unique_id: r.s for r in dense.groupBy("unique_id").agg(F.sum("y").alias("s")).collect()}
    expected = {}
    for (u, _), y in d.items():
        expected[u] = expected.get(u, 0) + y
    assert sums == expected
    hours = {k for _, k in d}
    assert dense.count() == len(expected) * (max(hours) - min(hours) + 1)
    assert sorted(panel.fill_gaps(dense).collect()) == sorted(dense.collect())


@SETTINGS
@given(cells, st.integers(1, 30))
def test_train_and_test_partition_the_panel(spark, d, h):
    split = panel.holdout_split(panel_df(spark, to_rows(d)), h)
    rows = split.collect()
    assert sorted((r.unique_id, r.ds, r.y) for r in rows) == sorted(to_rows(d))
    per_series = {}
    for r in rows:
        per_series.setdefault(r.unique_id, []).append(r)
    for series in per_series.values():
        series.sort(key=lambda r: r.ds)
        flags = [r.is_test for r in series]
        n_test = min(h, len(series))
        assert flags == [False] * (len(series) - n_test) + [True] * n_test


@SETTINGS
@given(cells, st.integers(1, 12), st.integers(1, 8), st.integers(1, 5))
def test_seasonal_naive_ignores_test_values_and_partitioning(spark, d, h, m, parts):
    rows = to_rows(d)
    split = panel.split_frame(panel_df(spark, rows), h)
    base = sorted(naive.seasonal_naive(split, h, m).collect())
    test_keys = {(r.unique_id, r.ds) for r in split.where("is_test").collect()}
    changed = [(u, ds, y + 100 if (u, ds) in test_keys else y) for u, ds, y in rows]
    split2 = panel.split_frame(panel_df(spark, changed).repartition(parts), h)
    assert sorted(naive.seasonal_naive(split2, h, m).collect()) == base


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 30 * 24 - 1), st.sampled_from([1, 7, 48]),
                          st.sampled_from([2.5, 7.0, 10.01, 0.0, -3.0])), min_size=1, max_size=40))
def test_rollup_conserves_kept_trips(spark, trips):
    rows = [trip(H0 + dt.timedelta(hours=k, minutes=7), zone=z, fare=f) for k, z, f in trips]
    hourly = demand.hourly_demand(trips_df(spark, rows), [JAN])
    total = hourly.agg(F.sum("total_trips")).first()[0] or 0
    assert total == sum(1 for _, _, f in trips if f > 0)
