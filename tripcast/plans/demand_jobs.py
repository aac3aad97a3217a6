"""Jobs that validate trip deliveries and build the demand tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.operators import cleaning, demand
from tripcast.plans.common import CONTROL, FEBRUARY, JANUARY, TREATED, first_rows, output_dir, report
from tripcast.sources import read_trips, read_zones, read_zones_csv, schemas
from tripcast.sources.tables import replace_partitions, write_build, write_table


def clean_trips(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Trips in their own file's month with positive fare and distance.

    The rejected rows, each with the first rule it breaks, are stored in the
    trip quarantine table; kept and quarantined rows together are the input.
    """
    trips = read_trips(spark, catalog_dir)
    write_table(cleaning.quarantine_trips(trips), output_dir(spark, catalog_dir, "trip_quarantine"))
    return cleaning.clean_trips(trips)


def trip_quarantine(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Trips that cleaning rejects, each with the first rule it breaks."""
    return cleaning.quarantine_trips(read_trips(spark, catalog_dir))


def trip_validation_report(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Rows per delivery file and cleaning outcome."""
    return cleaning.validation_report(read_trips(spark, catalog_dir))


def late_trip_report(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Delivery month against pickup month: late, early and broken-clock records."""
    return cleaning.late_trip_report(read_trips(spark, catalog_dir))


def monthly_files_union(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """January and February deliveries, each cut to its own month, copies kept."""
    stacked = cleaning.stack_months(read_trips(spark, catalog_dir), [JANUARY, FEBRUARY])
    return stacked.select("file_month", "tpep_pickup_datetime", "pu_location_id", "fare_amount")


def validated_zones(zones: DataFrame) -> DataFrame:
    """The zone lookup, failing at run time on a null or repeated location_id."""
    per_id = Window.partitionBy("location_id")
    checked = zones.withColumn("_n", F.count(F.lit(1)).over(per_id))
    bad = F.col("location_id").isNull() | (F.col("_n") > 1)
    guard = F.when(bad, F.raise_error(F.concat(
        F.lit("zone lookup: location_id must be non-null and unique, offending id "),
        F.coalesce(F.col("location_id").cast("string"), F.lit("null")),
    )))
    # In a filter, the check also runs for queries that read no column.
    passed = checked.where(F.coalesce(guard.cast("boolean"), F.lit(True)))
    return passed.select("location_id", "borough", "zone", "service_zone")


def zone_lookup_load(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Zone lookup with declared types; fails on a null or repeated zone id."""
    return validated_zones(read_zones(spark, catalog_dir))


def zone_lookup_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Zone lookup from the CSV file it is delivered as; fails on a null or repeated zone id."""
    return validated_zones(read_zones_csv(spark, path))


def build_hourly_table(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Roll the January delivery up to hourly zone demand and store the table."""
    hourly = demand.hourly_demand(read_trips(spark, catalog_dir), [JANUARY])
    return write_build(hourly.sortWithinPartitions("pickup_hour", "pickup_zone_id"), output_dir(spark, catalog_dir, "hourly_zone_demand"))


def hourly_zone_demand_build(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Build and store hourly_zone_demand; report its size and first rows."""
    table = build_hourly_table(spark, catalog_dir)
    report("hourly_zone_demand", rows=table.count(),
           preview=first_rows(table, ["pickup_hour", "pickup_zone_id"]))
    return table


def hourly_demand_table_summary(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Five smallest rows by key of the stored hourly table plus its row count."""
    table = build_hourly_table(spark, catalog_dir)
    n_rows = table.agg(F.count(F.lit(1))).scalar()
    preview = table.orderBy("pickup_hour", "pickup_zone_id").limit(5)
    return preview.withColumn("table_rows", n_rows)


def hourly_demand_two_months(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Hourly zone demand over both deliveries, each cut to its own month."""
    return demand.hourly_demand(read_trips(spark, catalog_dir), [JANUARY, FEBRUARY])


def build_daily_table(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Daily demand of the treated and control boroughs, stored and read back."""
    daily = demand.daily_demand(
        read_trips(spark, catalog_dir), read_zones(spark, catalog_dir),
        [JANUARY, FEBRUARY], [TREATED, CONTROL],
    )
    return write_build(daily.coalesce(1).sortWithinPartitions("ride_date", "borough"), output_dir(spark, catalog_dir, "daily_borough_demand"))


def daily_borough_demand_build(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Build and store daily_borough_demand for the treated and control boroughs."""
    return build_daily_table(spark, catalog_dir)


def daily_demand_all_boroughs(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Daily trips and mean fare for every borough over both deliveries."""
    return demand.daily_demand(
        read_trips(spark, catalog_dir), read_zones(spark, catalog_dir), [JANUARY, FEBRUARY]
    )


def borough_hourly_demand(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Hourly trips, mean fare and mean distance per borough over both deliveries."""
    return demand.hourly_borough_demand(
        read_trips(spark, catalog_dir), read_zones(spark, catalog_dir), [JANUARY, FEBRUARY]
    )


def ingest_deliveries(trips: DataFrame, path: str) -> None:
    """Store trip deliveries partitioned by file_month; a re-delivery replaces its month."""
    replace_partitions(trips, path, ["file_month"])


def trip_file_ingest(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Ingest every delivery into the partitioned trip store and read it back."""
    path = output_dir(spark, catalog_dir, "trips_by_file_month")
    ingest_deliveries(read_trips(spark, catalog_dir), path)
    return spark.read.schema(schemas.TRIPS).parquet(path)


def merge_month(spark: SparkSession, trips: DataFrame, month, path: str) -> None:
    """Replace the stored hourly cells of ``month`` by the rollup of that delivery.

    The stored table is partitioned by the pickup month (``month=YYYY-MM-01``
    folders). A merge overwrites exactly that month's folder, so cells of the
    month the delivery lacks are gone afterwards (an empty delivery leaves the
    month empty) and every other month is untouched; merging the same delivery
    again writes the same folder.
    """
    hourly = demand.hourly_demand(trips, [month])
    hourly.write.mode("overwrite").parquet(f"{path.rstrip('/')}/month={month.isoformat()}")


def hourly_demand_month_merge(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Merge the January and February deliveries into a month-partitioned hourly table."""
    trips = read_trips(spark, catalog_dir)
    path = output_dir(spark, catalog_dir, "hourly_demand_by_month")
    for month in (JANUARY, FEBRUARY):
        merge_month(spark, trips.where(F.col("file_month") == F.lit(month)), month, path)
    return spark.read.parquet(path).select(*schemas.HOURLY_DEMAND.fieldNames())
