"""Exactly-once upserts of micro-batches into a snapshot table.

Each micro-batch ``b`` produces snapshot ``b + 1`` from the newest committed
snapshot at or below ``b`` and the batch's rows.  Structured Streaming replays
an unfinished batch with the same id and the same input after a restart, so:

* if snapshot ``b + 1`` is already committed, the replay is skipped;
* otherwise it is rebuilt from the same base and the same rows.

Either way no row is lost or counted twice.  The table itself carries the
state (counts, exact sums or newest-run rows), so the streaming query keeps
no aggregation state of its own and late records simply update their cell.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.sources.tables import SnapshotTable, list_dirs, remove_own_path

Merge = Callable[[DataFrame, DataFrame], DataFrame]


class MonthlySnapshotSink:
    """``foreachBatch`` target over a state table kept as one snapshot table per month.

    Rows are assigned to a month by ``month_of`` (a column expression giving
    the first day of the month of the row's time key).  A batch rewrites only
    the months it touches, so the cost of a batch follows the size of those
    months, not of the whole history.  Each month follows the exactly-once
    rule above: month ``m`` gets version ``b + 1`` from its newest committed
    version at or below ``b``, and a replayed batch skips the months it
    already committed.
    """

    def __init__(self, spark: SparkSession, path: str, schema, merge: Merge,
                 prepare: Callable[[DataFrame], DataFrame], month_of: Callable[[], Column]):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.merge = merge
        self.prepare = prepare
        self.month_of = month_of
        self._created: dict[str, list[int]] = {}

    def month_table(self, month: str) -> SnapshotTable:
        return SnapshotTable(self.spark, os.path.join(self.path, f"month={month}"), self.schema)

    def months(self) -> list[str]:
        return sorted(name.split("=", 1)[1] for name in list_dirs(self.spark, self.path)
                      if name.startswith("month="))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        target = batch_id + 1
        partials = self.prepare(batch).withColumn("_month", self.month_of()).cache()
        try:
            touched = [r[0] for r in partials.select("_month").distinct().collect()]
            for month in sorted(str(m) for m in touched):
                table = self.month_table(month)
                versions = table.versions()
                if target in versions:
                    continue
                base = max((v for v in versions if v <= batch_id), default=-1)
                rows = partials.where(F.col("_month") == F.lit(month).cast("date")).drop("_month")
                table.commit(self.merge(table.read(base), rows), target)
                self._retire(month, target)
        finally:
            partials.unpersist()

    def _retire(self, month: str, version: int) -> None:
        """Drop this sink's snapshots of a month that are two or more versions old."""
        created = self._created.setdefault(month, [])
        created.append(version)
        while len(created) > 2:
            old = created.pop(0)
            remove_own_path(self.spark, os.path.join(self.path, f"month={month}", f"v={old}"))

    def read(self) -> DataFrame:
        """The current state: the newest committed snapshot of every month."""
        paths = []
        for month in self.months():
            table = self.month_table(month)
            version = table.current_version()
            if version is not None:
                paths.append(os.path.join(table.path, f"v={version}"))
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


def run_to_completion(stream: DataFrame, sink: MonthlySnapshotSink, checkpoint: str) -> None:
    """Process everything available now, resuming from ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def file_stream(spark: SparkSession, folder: str, pattern: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Stream Parquet files as they arrive in ``folder``.

    ``pattern`` names files, or folders of part files as Spark writes a table.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{folder}/{pattern}")
    )
