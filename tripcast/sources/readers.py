"""Typed readers for a folder of Parquet tables, one ``<name>.parquet`` each.

A *catalog folder* holds the raw inputs: ``trips``, ``zones``,
``interventions``, ``forecast_runs`` and ``forecast_samples``.  Every read
declares its schema, so Spark never infers types and column pruning plus
predicate pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripcast.sources import schemas
from tripcast.sources.tables import read_csv


def table_path(catalog_dir: str, name: str) -> str:
    """Location of table ``name`` inside a catalog folder."""
    return os.path.join(catalog_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_trips(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return read_table(spark, table_path(catalog_dir, "trips"), schemas.TRIPS)


def read_zones(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return read_table(spark, table_path(catalog_dir, "zones"), schemas.ZONES)


def read_interventions(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return read_table(spark, table_path(catalog_dir, "interventions"), schemas.INTERVENTIONS)


def read_forecast_runs(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return read_table(spark, table_path(catalog_dir, "forecast_runs"), schemas.FORECAST_RUNS)


def read_forecast_samples(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return read_table(
        spark, table_path(catalog_dir, "forecast_samples"), schemas.FORECAST_SAMPLES
    )


def read_trip_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Trip records from several delivered Parquet files (one per month) at once."""
    return spark.read.schema(schemas.TRIPS).parquet(*paths)


def read_zones_csv(spark: SparkSession, path: str) -> DataFrame:
    """Zone lookup delivered as CSV with a header, read with declared types."""
    return read_csv(spark, path, schemas.ZONES)
