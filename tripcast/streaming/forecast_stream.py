"""Streaming upkeep of the latest-run forecast store.

Forecast deliveries are read as they arrive.  Every micro-batch is validated
against the zone lookup; rejected rows are written to the quarantine folder
under the batch id (a replay rewrites the same file set), and valid rows are
merged into the store, kept per forecast month, by the newest-run rule.  That
rule is a maximum, so the final store does not depend on arrival order or
batch boundaries, and a run that arrives after a newer one never replaces it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripcast.operators import deliveries
from tripcast.sources import schemas
from tripcast.functions.time import month_start
from tripcast.sources.tables import write_table
from tripcast.streaming.snapshots import MonthlySnapshotSink, file_stream, run_to_completion


class _QuarantiningSink(MonthlySnapshotSink):
    def __init__(self, spark: SparkSession, store_path: str, zones: DataFrame, quarantine_path: str):
        super().__init__(
            spark, store_path, schemas.FORECAST_LATEST, deliveries.merge_latest,
            lambda b: deliveries.typed_forecasts(b, zones).select(*schemas.FORECAST_LATEST.fieldNames()),
            lambda: month_start("ds"),
        )
        self.zones = zones
        self.quarantine_path = quarantine_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_table(deliveries.quarantined_forecasts(batch, self.zones),
                    os.path.join(self.quarantine_path, f"batch={batch_id}"))
        super().__call__(batch, batch_id)


def forecast_run_stream(spark: SparkSession, folder: str, files_per_batch: int = 8) -> DataFrame:
    """Forecast delivery files ``forecast_runs*.parquet`` arriving in ``folder``."""
    return file_stream(spark, folder, "forecast_runs*.parquet", schemas.FORECAST_RUNS, files_per_batch)


def run_latest_stream(spark: SparkSession, runs: DataFrame, zones: DataFrame, store_path: str,
                      quarantine_path: str, checkpoint: str) -> DataFrame:
    """Stream forecast deliveries into the latest-run store and return the store."""
    sink = _QuarantiningSink(spark, store_path, zones, quarantine_path)
    run_to_completion(runs, sink, checkpoint)
    return sink.read()
