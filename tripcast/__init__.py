"""tripcast: hourly demand forecasting and surcharge-impact analysis on Spark.

The library turns raw trip records into demand tables, time-series panels,
forecasts, accuracy reports and difference-in-differences estimates.  Every
operator takes and returns Spark DataFrames; the heavy lifting stays inside
Spark SQL, MLlib and Arrow-batched pandas functions.
"""

__version__ = "0.1.0"
