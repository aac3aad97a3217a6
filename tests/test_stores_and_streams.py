import datetime as dt
import json
import os
import subprocess
import sys

from pyspark.sql import functions as F

from tests.helpers import trip, trips_df
from tripcast.operators import demand, deliveries
from tripcast.plans.demand_jobs import build_hourly_table, ingest_deliveries, merge_month
from tripcast.sources import schemas
from tripcast.sources.tables import OPEN_PARTITIONS
from tripcast.streaming import demand_stream, forecast_stream
from tripcast.streaming.snapshots import file_stream

JAN, FEB = dt.date(2019, 1, 1), dt.date(2019, 2, 1)
T = dt.datetime


def sample_trips(spark):
    rows = []
    for d in range(1, 28):
        for z, n in ((161, 3), (48, 1), (7, 2)):
            for i in range(n):
                rows.append(trip(T(2019, 1, d, (d * 5 + i) % 24, i), zone=z, fare=5.0 + i * 0.01 * d, distance=1.1 + i))
                rows.append(trip(T(2019, 2, d, (d * 3 + i) % 24, i), zone=z, fare=7.25, distance=0.5, file_month=FEB))
    rows.append(trip(T(2019, 1, 31, 23, 30), zone=161, file_month=FEB))  # late January record in the February file
    rows.append(trip(T(2019, 1, 3, 5), zone=161, fare=float("nan")))
    rows.append(trip(T(2019, 1, 3, 5), zone=161))  # exact copies count twice
    rows.append(trip(T(2019, 1, 3, 5), zone=161))
    return rows


def stream_folder(spark, rows, root, n_files):
    folder = os.path.join(root, "landing")
    os.makedirs(folder)
    for i in range(n_files):
        out = os.path.join(root, f"write{i}")
        trips_df(spark, rows[i::n_files]).coalesce(1).write.parquet(out)
        name = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        os.link(os.path.join(out, name), os.path.join(folder, f"trips.parquet.{i:02d}"))
    return folder


def test_hourly_stream_equals_batch_for_any_batching_and_resumes(spark, scratch):
    rows = sample_trips(spark)
    expected = sorted(demand.hourly_demand(trips_df(spark, rows), [JAN, FEB]).collect())
    for n_files in (1, 4):
        root = os.path.join(scratch, f"h{n_files}")
        folder = stream_folder(spark, rows, root, n_files)
        stream = file_stream(spark, folder, "trips.parquet.*", schemas.TRIPS, 1)
        args = (spark, stream, os.path.join(root, "table"), os.path.join(root, "ckpt"), [JAN, FEB])
        first = sorted(demand_stream.run_hourly_stream(*args).collect())
        again = sorted(demand_stream.run_hourly_stream(*args).collect())
        assert first == expected
        assert again == expected


def test_a_held_result_survives_a_rebuild_of_its_table(spark, scratch):
    trips_df(spark, sample_trips(spark)).write.parquet(os.path.join(scratch, "trips.parquet"))
    held = build_hourly_table(spark, scratch)
    rebuilt = build_hourly_table(spark, scratch)
    assert sorted(held.collect()) == sorted(rebuilt.collect()) != []


def test_daily_stream_equals_batch(spark, scratch):
    rows = sample_trips(spark)
    zones = spark.createDataFrame([(161, "Manhattan", "a", "x"), (48, "Brooklyn", "b", "x"), (7, "Queens", "c", "x")], schemas.ZONES)
    expected = sorted(demand.daily_demand(trips_df(spark, rows), zones, [JAN, FEB], ["Manhattan", "Brooklyn"]).collect())
    root = os.path.join(scratch, "d")
    folder = stream_folder(spark, rows, root, 3)
    stream = file_stream(spark, folder, "trips.parquet.*", schemas.TRIPS, 1)
    got = demand_stream.run_daily_stream(spark, stream, zones, os.path.join(root, "t"), os.path.join(root, "c"),
                                         [JAN, FEB], ["Manhattan", "Brooklyn"])
    assert sorted(got.collect()) == expected


def test_latest_stream_ignores_arrival_order(spark, scratch):
    zones = spark.createDataFrame([(161, "Manhattan", "a", "x")], schemas.ZONES)
    d0, c1, c2 = T(2019, 1, 25), T(2019, 1, 24, 1), T(2019, 1, 24, 2)
    newer = [(2, "m", "161", d0, 2.0, c2), (2, "m", "161", d0 + dt.timedelta(hours=1), None, c2), (2, "m", "999", d0, 1.0, c2)]
    older = [(1, "m", "161", d0, 1.0, c1), (1, "m", "161", d0 + dt.timedelta(hours=1), 5.0, c1)]
    folder = os.path.join(scratch, "runs")
    os.makedirs(folder)
    for i, rows in enumerate((newer, older)):  # the newer run arrives first
        out = os.path.join(scratch, f"w{i}")
        spark.createDataFrame(rows, schemas.FORECAST_RUNS).coalesce(1).write.parquet(out)
        name = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        os.link(os.path.join(out, name), os.path.join(folder, f"forecast_runs.parquet.{i}"))
    stream = file_stream(spark, folder, "forecast_runs.parquet.*", schemas.FORECAST_RUNS, 1)
    store = forecast_stream.run_latest_stream(
        spark, stream, zones, os.path.join(scratch, "store"), os.path.join(scratch, "q"), os.path.join(scratch, "c"))
    got = sorted((r.ds, r.run_id, r.forecast) for r in store.collect())
    assert got == [(d0, 2, 2.0), (d0 + dt.timedelta(hours=1), 2, None)]
    quarantined = spark.read.parquet(os.path.join(scratch, "q", "batch=0")).collect()
    assert [r.reason for r in quarantined] == ["unknown_zone"]


def test_reingesting_a_delivery_replaces_its_month(spark, scratch):
    rows = sample_trips(spark)
    df = trips_df(spark, rows)
    path = os.path.join(scratch, "trips")
    ingest_deliveries(df, path)
    ingest_deliveries(df.where(F.col("file_month") == F.lit(FEB)), path)
    ingest_deliveries(df.where(F.col("file_month") == F.lit(FEB)), path)
    stored = spark.read.schema(schemas.TRIPS).parquet(path)
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, df.collect()))


def test_ingesting_more_months_than_are_written_side_by_side(spark, scratch):
    months = [dt.date(2015 + i // 12, i % 12 + 1, 1) for i in range(2 * OPEN_PARTITIONS)]
    rows = [trip(dt.datetime.combine(m, dt.time(k)), zone=k + 1, file_month=m) for k in range(5) for m in months]
    df = trips_df(spark, rows).coalesce(1)
    path = os.path.join(scratch, "trips")
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None)
    ingest_deliveries(df, path)
    ingest_deliveries(df.where(F.col("file_month") >= F.lit(months[10])), path)
    stored = spark.read.schema(schemas.TRIPS).parquet(path)
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, df.collect()))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) == before


# Stores 40,000 made-up trips of two months, taking turns, in a session that logs its tasks.
INGEST_WITH_LOG = """
import datetime as dt, sys
from pyspark.sql import SparkSession, functions as F
from tests.helpers import trip, trips_df
from tripcast.plans.demand_jobs import ingest_deliveries

folder = sys.argv[1]
spark = SparkSession.builder.master("local[1]").config(map={
    "spark.ui.enabled": "false", "spark.eventLog.enabled": "true", "spark.eventLog.dir": f"file://{folder}/log",
    "spark.eventLog.compress": "false", "spark.eventLog.rolling.enabled": "false"}).getOrCreate()
rows = [trip(dt.datetime(2019, m, 5), file_month=dt.date(2019, m, 1)) for m in (1, 2)]
copies = F.explode(F.sequence(F.lit(1), F.lit(20_000)))
ingest_deliveries(trips_df(spark, rows).coalesce(1).withColumn("copy", copies).drop("copy"), f"{folder}/trips")
spark.stop()
"""


def test_ingesting_does_not_hold_a_delivery_in_memory(spark, scratch):
    os.makedirs(os.path.join(scratch, "log"))
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", INGEST_WITH_LOG, scratch], cwd=root, check=True, timeout=300)
    assert spark.read.parquet(os.path.join(scratch, "trips")).count() == 40_000
    (log,) = os.listdir(os.path.join(scratch, "log"))
    with open(os.path.join(scratch, "log", log)) as lines:
        tasks = [e["Task Metrics"] for e in map(json.loads, lines) if e["Event"] == "SparkListenerTaskEnd"]
    assert sum(t["Output Metrics"]["Records Written"] for t in tasks) == 40_000
    assert max(t["Peak Execution Memory"] for t in tasks) < 1_000_000  # the rows take several times that


def test_month_merge_is_idempotent_and_order_free(spark, scratch):
    df = trips_df(spark, sample_trips(spark))
    expected = sorted(demand.hourly_demand(df, [JAN, FEB]).collect())
    cols = schemas.HOURLY_DEMAND.fieldNames()
    for order in ((JAN, FEB, JAN), (FEB, JAN, FEB)):
        path = os.path.join(scratch, "hourly-" + "-".join(str(m) for m in order))
        for month in order:
            merge_month(spark, df.where(F.col("file_month") == F.lit(month)), month, path)
        assert sorted(spark.read.parquet(path).select(*cols).collect()) == expected


def test_month_merge_drops_cells_a_redelivery_lacks(spark, scratch):
    df = trips_df(spark, sample_trips(spark))
    cols = schemas.HOURLY_DEMAND.fieldNames()
    path = os.path.join(scratch, "hourly-shrink")
    for month in (JAN, FEB):
        merge_month(spark, df.where(F.col("file_month") == F.lit(month)), month, path)
    smaller = df.where((F.col("file_month") == F.lit(JAN)) & (F.col("pu_location_id") == 161))
    merge_month(spark, smaller, JAN, path)
    expected = demand.hourly_demand(smaller, [JAN]).unionByName(
        demand.hourly_demand(df.where(F.col("file_month") == F.lit(FEB)), [FEB]))
    assert sorted(spark.read.parquet(path).select(*cols).collect()) == sorted(expected.collect())
    merge_month(spark, df.limit(0), JAN, path)
    left = spark.read.parquet(path).select(*cols)
    assert left.where(F.col("pickup_hour") < F.lit(T(2019, 2, 1))).count() == 0
    assert left.count() == demand.hourly_demand(df.where(F.col("file_month") == F.lit(FEB)), [FEB]).count()


def test_latest_store_merge_is_a_noop_the_second_time(spark, scratch):
    from tripcast.plans.delivery_jobs import merge_delivery
    from tripcast.sources.tables import SnapshotTable

    zones = spark.createDataFrame([(161, "Manhattan", "a", "x")], schemas.ZONES)
    rows = [(1, "m", "161", T(2019, 1, 25), 1.0, T(2019, 1, 24))]
    typed = deliveries.typed_forecasts(spark.createDataFrame(rows, schemas.FORECAST_RUNS), zones)
    store = SnapshotTable(spark, os.path.join(scratch, "latest"), schemas.FORECAST_LATEST)
    merge_delivery(store, typed)
    once = sorted(store.read().collect())
    merge_delivery(store, typed)
    assert sorted(store.read().collect()) == once and store.current_version() == 2


def test_zone_csv_round_trip_keeps_types_and_nulls(spark, scratch):
    from tripcast.sources import read_zones_csv
    from tripcast.sources.tables import write_csv

    zones = spark.createDataFrame(
        [(1, "EWR", "Ñandú Crossing, North", "EWR"), (265, None, None, None)], schemas.ZONES)
    path = os.path.join(scratch, "zones_csv")
    write_csv(zones, path)
    back = read_zones_csv(spark, path)
    assert back.schema == schemas.ZONES
    assert sorted(back.collect(), key=lambda r: r.location_id) == sorted(zones.collect(), key=lambda r: r.location_id)
