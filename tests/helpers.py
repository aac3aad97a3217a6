"""Builders of small trip tables for unit tests; every row built here is made up for the tests."""

import datetime as dt

from tripcast.sources import schemas

TRIP_FIELDS = schemas.TRIPS.fieldNames()


def trip(pickup, zone=161, fare=10.0, distance=1.0, file_month=dt.date(2019, 1, 1), **kw):
    row = dict.fromkeys(TRIP_FIELDS)
    row.update(
        vendor_id=1, tpep_pickup_datetime=pickup, tpep_dropoff_datetime=pickup + dt.timedelta(minutes=10),
        passenger_count=1, trip_distance=None if distance is None else float(distance), pu_location_id=zone, do_location_id=zone,
        payment_type=1, fare_amount=None if fare is None else float(fare), file_month=file_month,
    )
    row.update(kw)
    return tuple(row[f] for f in TRIP_FIELDS)


def trips_df(spark, rows):
    return spark.createDataFrame(rows, schemas.TRIPS)


def panel_df(spark, rows):
    """rows: (unique_id, ds, y)."""
    return spark.createDataFrame(rows, schemas.PANEL)
