"""End-to-end jobs: each reads a catalog folder of raw tables, runs one
workflow on Spark and returns its result as a DataFrame.

Every job has the signature ``job(spark, catalog_dir) -> DataFrame``; the
catalog folder holds ``trips.parquet``, ``zones.parquet`` and the other raw
tables.  Stored outputs go under the session's ``spark.checkpoint.dir``.
"""
