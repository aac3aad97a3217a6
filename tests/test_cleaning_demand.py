import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import trip, trips_df
from tripcast.operators import cleaning, demand

JAN = dt.date(2019, 1, 1)
FEB = dt.date(2019, 2, 1)
T = dt.datetime


def test_time_bounds_are_half_open(spark):
    rows = [
        trip(T(2019, 1, 1, 0, 0, 0)),
        trip(T(2019, 1, 31, 23, 59, 59, 999999)),
        trip(T(2019, 2, 1, 0, 0, 0)),
        trip(T(2088, 1, 5, 3, 0, 0)),
    ]
    hourly = demand.hourly_demand(trips_df(spark, rows), [JAN])
    assert hourly.agg(F.sum("total_trips")).first()[0] == 2


def test_positive_measures_differ_between_hourly_and_daily(spark):
    pairs = [(10, 1), (10, 0), (0, 1), (-5, 1), (None, 1), (float("nan"), 1)]
    rows = [trip(T(2019, 1, 5, 8, 15), fare=f, distance=d) for f, d in pairs]
    df = trips_df(spark, rows)
    assert demand.hourly_demand(df, [JAN]).first().total_trips == 1
    zones = spark.createDataFrame([(161, "Manhattan", "z", "Yellow Zone")], "location_id bigint, borough string, zone string, service_zone string")
    assert demand.daily_demand(df, zones, [JAN]).first().total_trips == 2


def test_each_file_is_cut_to_its_own_month_and_copies_stay(spark):
    rows = [
        trip(T(2019, 2, 3, 9), file_month=JAN),  # a February trip in the January file
        trip(T(2019, 1, 3, 9)),
        trip(T(2019, 1, 3, 9)),
        trip(T(2019, 1, 31, 22), file_month=FEB),  # a late January trip in the February file
        trip(T(2019, 2, 3, 9), file_month=FEB),
    ]
    stacked = cleaning.stack_months(trips_df(spark, rows), [JAN, FEB])
    got = sorted((r.file_month, r.tpep_pickup_datetime) for r in stacked.collect())
    assert got == [(JAN, T(2019, 1, 3, 9)), (JAN, T(2019, 1, 3, 9)), (FEB, T(2019, 2, 3, 9))]


def test_kept_and_quarantined_rows_partition_the_input(spark):
    rows = [
        trip(T(2019, 1, 1, 0)),
        trip(T(2018, 12, 31, 23), fare=-1.0),
        trip(T(2019, 1, 2, 0), fare=None),
        trip(T(2019, 1, 2, 0), distance=float("nan")),
        trip(T(2019, 1, 2, 0), fare=0.0, distance=0.0),
    ]
    df = trips_df(spark, rows)
    kept = cleaning.clean_trips(df).count()
    reasons = sorted(r.reason for r in cleaning.quarantine_trips(df).collect())
    assert kept == 1
    assert reasons == ["distance_not_positive", "fare_not_positive", "fare_not_positive", "outside_file_month"]
    report = {(r.file_month, r.reason): r.n_rows for r in cleaning.validation_report(df).collect()}
    assert len(report) == 4 and sum(report.values()) == 5 and report[(JAN, "kept")] == 1


def test_late_trip_report_counts_broken_clocks(spark):
    rows = [trip(T(2019, 1, 1, 0)), trip(T(2088, 3, 1, 0)), trip(T(2019, 1, 31, 23), file_month=FEB)]
    got = {(r.file_month, r.pickup_month, r.is_own_month): r.n_rows
           for r in cleaning.late_trip_report(trips_df(spark, rows)).collect()}
    assert got == {(JAN, JAN, True): 1, (JAN, dt.date(2088, 3, 1), False): 1, (FEB, JAN, False): 1}


def test_rollup_conserves_counts_and_rounds_means(spark):
    rows = [trip(T(2019, 1, 4, 10, m), fare=f, distance=1.25) for m, f in [(1, 1.0), (2, 1.01), (3, 2.5)]]
    rows.append(trip(T(2019, 1, 4, 11, 0), zone=48, fare=7.0, distance=2.0))
    out = {(r.pickup_hour, r.pickup_zone_id): r for r in demand.hourly_demand(trips_df(spark, rows), [JAN]).collect()}
    cell = out[(T(2019, 1, 4, 10), 161)]
    assert cell.total_trips == 3 and cell.avg_fare == 1.5 and cell.avg_distance == 1.25
    assert sum(r.total_trips for r in out.values()) == 4


def test_zone_lookup_fails_on_repeated_or_null_ids(spark):
    import pytest

    from tripcast.plans.demand_jobs import validated_zones
    from tripcast.sources import schemas

    good = spark.createDataFrame([(1, "EWR", "a", "EWR"), (2, None, None, None)], schemas.ZONES)
    assert validated_zones(good).count() == 2
    repeated = spark.createDataFrame([(1, "EWR", "a", "EWR"), (1, "Queens", "b", "Boro Zone")], schemas.ZONES)
    with pytest.raises(Exception, match="unique"):
        validated_zones(repeated).collect()
    missing = spark.createDataFrame([(None, "EWR", "a", "EWR")], schemas.ZONES)
    with pytest.raises(Exception, match="non-null"):
        validated_zones(missing).collect()


def test_clean_job_stores_the_quarantine(spark, sf001):
    from tripcast.plans.common import output_dir
    from tripcast.plans.demand_jobs import clean_trips
    from tripcast.sources import read_trips

    kept = clean_trips(spark, sf001).count()
    stored = spark.read.parquet(output_dir(spark, sf001, "trip_quarantine"))
    assert kept + stored.count() == read_trips(spark, sf001).count()
    assert stored.where("reason is null").count() == 0
