"""Stored tables: overwrite, partition-replace, CSV hand-off and snapshot upserts.

All writes are idempotent so that a job that is stopped and rerun leaves the
same table behind:

* :func:`write_table` replaces a whole table (Spark's overwrite commit).
* :func:`write_build` writes a table to a folder of its own and reads it back.
* :func:`replace_partitions` replaces only the partitions present in the new
  rows (dynamic partition overwrite), leaving other partitions untouched.
* :func:`SnapshotTable` keeps numbered, immutable snapshots of a keyed table;
  an upsert writes the next snapshot from the current one plus the new rows.
  A snapshot is visible only after its commit marker exists, so a crash
  mid-write never exposes a partial table.
"""

from __future__ import annotations

import os
import re
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing any earlier table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_build(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new, uniquely named build below ``path`` and read it back.

    Builds never touch each other, so a result that still reads an earlier one
    keeps working, and two jobs may build the same table at once.
    """
    build = os.path.join(path, f"build-{uuid.uuid4().hex}")
    df.write.parquet(build)
    return df.sparkSession.read.schema(df.schema).parquet(build)


# Partitions one task may write side by side: two years of months.
OPEN_PARTITIONS = 24


@contextmanager
def unsorted_partitions(spark: SparkSession):
    """Let tasks write up to ``OPEN_PARTITIONS`` partitions row by row as they come.

    Otherwise each task first sorts its whole input by partition, in memory.
    Rows of further partitions are still sorted.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(OPEN_PARTITIONS))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for; keep the rest."""
    with unsorted_partitions(df.sparkSession):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(path)
        )


# Text survives a round trip whole: a quote is doubled, a backslash means itself,
# outer spaces and line breaks stay, and empty text is quoted where null is not.
CSV_OPTIONS = {
    "header": True,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV with a header, replacing any earlier file set at ``path``."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV hand-off with a declared schema: keys stay text, times typed.

    Quoted text may hold line breaks, so each file is read by one task.
    """
    # A null value of its own keeps quoted empty text apart from null.
    return spark.read.schema(schema).options(**CSV_OPTIONS, nullValue="\0", multiLine=True, mode="FAILFAST").csv(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created moments ago (a scratch model copy)."""
    fs, hpath, _ = _hadoop_fs(spark, path)
    fs.delete(hpath, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, _ = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


class SnapshotTable:
    """A keyed table stored as immutable numbered snapshots under one folder.

    ``v=<n>`` holds snapshot ``n``; it counts once ``v=<n>/_SUCCESS`` exists,
    which Spark's file commit writes last.  Readers take the highest committed
    snapshot.  Writers derive snapshot ``n + 1`` from snapshot ``n``; because
    every upsert here is a deterministic function of (old table, new rows),
    replaying a write after a crash produces the same snapshot.
    """

    _VERSION = re.compile(r"^v=(\d+)$")

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def versions(self) -> list[int]:
        out = []
        for name in list_dirs(self.spark, self.path):
            m = self._VERSION.match(name)
            if m and path_exists(self.spark, os.path.join(self.path, name, "_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame:
        """Snapshot ``version`` (default: newest); a negative version is the empty table."""
        if version is None:
            version = self.current_version()
        if version is None or version < 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            os.path.join(self.path, f"v={version}")
        )

    def commit(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as snapshot ``version`` (overwriting an uncommitted attempt)."""
        write_table(df.select(*[f.name for f in self.schema.fields]),
                    os.path.join(self.path, f"v={version}"))
