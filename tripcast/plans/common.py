"""Defaults shared by the jobs and a small run-report helper."""

from __future__ import annotations

import datetime as dt
import logging
import os
import zlib

from pyspark.sql import DataFrame, SparkSession

from tripcast.config import store_path

log = logging.getLogger("tripcast")

# The two monthly deliveries of the study period.
JANUARY = dt.date(2019, 1, 1)
FEBRUARY = dt.date(2019, 2, 1)
STUDY_START = dt.datetime(2019, 1, 1)
STUDY_END = dt.datetime(2019, 3, 1)

# Forecast set-up: the 20 busiest zones, a one-week hourly holdout, daily season.
TOP_K = 20
HORIZON = 168
SEASON = 24
WEEKLY_SEASON = 168
LAGS = (1, 24, 168)

# Surcharge study: treated and control boroughs and the first day of the change.
TREATED = "Manhattan"
CONTROL = "Brooklyn"
CUTOVER = dt.date(2019, 2, 2)


def report(job: str, **values) -> None:
    """Log figures a job reports (row counts, scores, timings)."""
    log.info("%s: %s", job, ", ".join(f"{k}={v}" for k, v in values.items()))


def output_dir(spark: SparkSession, catalog_dir: str, name: str) -> str:
    """Stored output ``name`` of the jobs that read ``catalog_dir``.

    Outputs of different input folders are kept apart, so a stored table or a
    stream's progress is never mixed with another data set's.  A path with a
    scheme (``s3a://...``) is taken as it is, from whatever folder a job starts.
    """
    place = catalog_dir if "://" in catalog_dir else os.path.abspath(catalog_dir)
    tag = format(zlib.crc32(place.encode()), "08x")
    return store_path(spark, tag, name)


def first_rows(df: DataFrame, keys: list[str], n: int = 5) -> list:
    return df.orderBy(*keys).limit(n).collect()
