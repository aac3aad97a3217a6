"""Inputs as they really arrive: tables in folders, odd ids, broken lookups."""

import pytest

from tripcast.operators.deliveries import with_validation
from tripcast.plans import demand_jobs, stream_jobs
from tripcast.plans.common import output_dir


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_reads_tables_in_folders(spark, sf001, scratch, parts):
    for name in ("trips", "zones"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(parts).write.parquet(f"{scratch}/{name}.parquet")
    keys = lambda df: sorted(map(str, df.select("*").collect()))
    got = stream_jobs.hourly_demand_stream(spark, scratch)
    assert keys(got) == keys(demand_jobs.hourly_demand_two_months(spark, scratch))
    assert got.count() > 0


def test_series_ids(spark):
    zones = spark.createDataFrame([(161,)], "location_id long")
    reasons = {"161": None, "161\n": "not_canonical_id", "0161": "not_canonical_id", "0": "unknown_zone", "9" * 20: "unknown_zone"}
    rows = spark.createDataFrame([(i,) for i in reasons], "unique_id string")
    assert {r.unique_id: r.reason for r in with_validation(rows, zones).collect()} == reasons


def test_repeated_zone_fails_even_a_count(spark):
    zones = spark.createDataFrame([(1, "a", "b", "c"), (1, "a", "b", "c")], "location_id long, borough string, zone string, service_zone string")
    with pytest.raises(Exception, match="unique"):
        demand_jobs.validated_zones(zones).count()
    assert demand_jobs.validated_zones(zones.limit(1)).count() == 1


def test_remote_catalogs_keep_their_output_folder(spark, monkeypatch, tmp_path):
    here = output_dir(spark, "s3a://bucket/taxi", "demand")
    monkeypatch.chdir(tmp_path)
    assert output_dir(spark, "s3a://bucket/taxi", "demand") == here
