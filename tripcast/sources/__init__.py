"""Readers and writers for the raw tables and the stored outputs."""

from tripcast.sources.readers import (
    read_forecast_runs,
    read_forecast_samples,
    read_interventions,
    read_table,
    read_trip_files,
    read_trips,
    read_zones,
    read_zones_csv,
    table_path,
)

__all__ = [
    "read_forecast_runs",
    "read_forecast_samples",
    "read_interventions",
    "read_table",
    "read_trip_files",
    "read_trips",
    "read_zones",
    "read_zones_csv",
    "table_path",
]
