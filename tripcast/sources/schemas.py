"""Declared schemas of the raw input tables and of saved outputs.

Inputs are always read with these schemas so that a file with drifted types
fails loudly instead of being silently reinterpreted.
"""

from pyspark.sql import types as T

TRIPS = T.StructType(
    [
        T.StructField("vendor_id", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("ratecode_id", T.IntegerType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pu_location_id", T.LongType()),
        T.StructField("do_location_id", T.LongType()),
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("file_month", T.DateType()),
    ]
)

ZONES = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

INTERVENTIONS = T.StructType(
    [
        T.StructField("intervention_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("treated_borough", T.StringType()),
        T.StructField("control_borough", T.StringType()),
        T.StructField("effective_date", T.DateType()),
        T.StructField("surcharge_amount", T.DoubleType()),
        T.StructField("notes", T.StringType()),
    ]
)

FORECAST_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("unique_id", T.StringType()),
        T.StructField("ds", T.TimestampNTZType()),
        T.StructField("forecast", T.DoubleType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

FORECAST_SAMPLES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("unique_id", T.StringType()),
        T.StructField("sample_id", T.IntegerType()),
        T.StructField("ds", T.TimestampNTZType()),
        T.StructField("value", T.DoubleType()),
    ]
)

HOURLY_DEMAND = T.StructType(
    [
        T.StructField("pickup_hour", T.TimestampNTZType()),
        T.StructField("pickup_zone_id", T.LongType()),
        T.StructField("total_trips", T.LongType()),
        T.StructField("avg_fare", T.DoubleType()),
        T.StructField("avg_distance", T.DoubleType()),
    ]
)

DAILY_DEMAND = T.StructType(
    [
        T.StructField("ride_date", T.DateType()),
        T.StructField("borough", T.StringType()),
        T.StructField("total_trips", T.LongType()),
        T.StructField("avg_fare", T.DoubleType()),
    ]
)

PANEL = T.StructType(
    [
        T.StructField("unique_id", T.StringType()),
        T.StructField("ds", T.TimestampNTZType()),
        T.StructField("y", T.LongType()),
    ]
)

# Wide forecast table written for dashboards: one column per model.
MODEL_COLUMNS = ["seasonal_naive", "auto_arima", "boosted_trees", "pretrained_median"]

MERGED_FORECASTS = T.StructType(
    [T.StructField("unique_id", T.StringType()), T.StructField("ds", T.TimestampNTZType())]
    + [T.StructField(m, T.DoubleType()) for m in MODEL_COLUMNS]
    + [T.StructField("y", T.DoubleType())]
)

BASELINE_RESULTS = T.StructType(
    [
        T.StructField("unique_id", T.StringType()),
        T.StructField("ds", T.TimestampNTZType()),
        T.StructField("seasonal_naive", T.DoubleType()),
        T.StructField("auto_arima", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
    ]
)

# Latest-run forecast store: one row per model, series and hour.
FORECAST_LATEST = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("unique_id", T.StringType()),
        T.StructField("ds", T.TimestampNTZType()),
        T.StructField("forecast", T.DoubleType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
