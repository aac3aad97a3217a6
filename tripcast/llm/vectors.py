"""Embedding vectors: which rows take part, and how blocks of them meet."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.config import work_dir

#: Bytes of vectors in a block.
BLOCK_BYTES = 8 << 20
#: Up to so many query blocks are sent to every task; more are dealt out with the rows they meet.
BROADCAST_BLOCKS = 8

KINDS = {T.ByteType: np.int8, T.IntegerType: np.int32, T.LongType: np.int64, T.FloatType: np.float32, T.DoubleType: np.float64}


def is_number(x: Column) -> Column:
    """Neither null, NaN nor infinite; never null."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))


def whole_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector holds numbers only and has the usual length.

    The usual length is the most frequent one, the longer of two equally
    frequent ones; rows of any other length can't be compared and drop.
    """
    vector = F.col(vector_col)
    good = rows.where(vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, is_number))
    usual = good.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return good.where(F.size(vector) == (usual["size"] if usual else 0))


def fixed_point(vector_col: str, steps: int, offset: int = 0, kind: str = "long") -> Column:
    """Every entry as the whole number ``floor(steps * entry) + offset``.

    The planner may try this on rows that a filter drops, hence the guard.
    """
    return F.transform(vector_col, lambda x: F.when(is_number(x), F.floor(x.cast("double") * steps) + offset).cast(kind))


def numbers(column: pa.Array) -> np.ndarray:
    """Values of a column without nulls; lists become the rows of a matrix."""
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def tree_reduce(parts: DataFrame, start: np.ndarray, combine: np.ufunc) -> np.ndarray:
    """Combine arrays of one size, one a row as bytes, in a tree of tasks."""
    arrays = parts.rdd.map(lambda r: np.frombuffer(r[0], start.dtype).reshape(start.shape))
    return arrays.treeAggregate(start, combine, combine)


def packed(rows: DataFrame, limit: int = BLOCK_BYTES) -> DataFrame:
    """Pack the rows of each partition into blocks, every column as bytes.

    A block ends once it has ``limit`` bytes. No row moves, so a value that
    many rows share can't fill one task. Columns hold numbers or lists of
    numbers and no nulls.
    """
    names = rows.columns

    def block(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
        joined = [np.concatenate(column).tobytes() for column in zip(*parts)]
        return pa.RecordBatch.from_arrays([pa.array([b], pa.binary()) for b in joined], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            step = max(1, limit * batch.num_rows // max(1, batch.nbytes))
            for start in range(0, batch.num_rows, step):
                waiting.append([numbers(c) for c in batch.slice(start, step).columns])
                size += sum(c.nbytes for c in waiting[-1])
                if size >= limit:
                    yield block(waiting)
                    waiting, size = [], 0
        if waiting:
            yield block(waiting)

    return rows.mapInArrow(run, ", ".join(f"`{name}` binary" for name in names))


def reader(rows: DataFrame):
    """A function that turns one packed row of ``rows`` back into arrays by column name."""
    kinds = {}
    for field in rows.schema:
        inner = field.dataType.elementType if isinstance(field.dataType, T.ArrayType) else field.dataType
        kinds[field.name] = (KINDS[type(inner)], isinstance(field.dataType, T.ArrayType))

    def read(batch: pa.RecordBatch, row: int, prefix: str, key: str) -> dict[str, np.ndarray]:
        """``key`` names a column without lists, which tells the number of rows."""
        get = lambda name: np.frombuffer(batch.column(prefix + name)[row].as_buffer(), kinds[name][0])
        n = len(get(key))
        return {name: get(name).reshape(n, -1) if lists else get(name) for name, (_, lists) in kinds.items()}

    return read


def meet(queries: DataFrame, rows: DataFrame) -> DataFrame:
    """Every block of ``queries`` beside every block of ``rows``: ``block``, ``q_*`` and ``r_*``.

    ``queries`` and ``rows`` are plain rows; both are packed here. A few
    query blocks go to every task and the rows stay where they are. More of
    them are joined on their number and a slot, so that no task gets all rows.
    """
    spark = queries.sparkSession
    work_dir(spark)
    width = max((np.dtype(KINDS[type(f.dataType.elementType)]).itemsize for f in queries.schema if isinstance(f.dataType, T.ArrayType)))
    sizes = queries.select(F.max(F.size(next(f.name for f in queries.schema if isinstance(f.dataType, T.ArrayType)))), F.count("*")).first()
    n_blocks = max(1, -(-(sizes[0] or 0) * width * sizes[1] // BLOCK_BYTES))
    # Written once: a block keeps its number when a lost task runs again.
    asked = packed(queries.repartition(n_blocks), 2 * BLOCK_BYTES).withColumn("block", F.spark_partition_id()).checkpoint()
    asked = asked.select("block", *(F.col(c).alias(f"q_{c}") for c in queries.columns))
    given = packed(rows).select(*(F.col(c).alias(f"r_{c}") for c in rows.columns))
    given = given.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    if n_blocks <= BROADCAST_BLOCKS:
        return given.join(F.broadcast(asked), "block")
    slots = -(-2 * spark.sparkContext.defaultParallelism // n_blocks)
    given = given.withColumn("slot", F.pmod(F.xxhash64(f"r_{rows.columns[0]}"), F.lit(slots)))
    asked = asked.withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))))
    return given.join(asked, ["block", "slot"]).drop("slot")


def first_of_each(rows: np.ndarray, order: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Positions of the first ``most`` entries of each row by ``order``, then id."""
    sorted_at = np.lexsort((ids, order, rows))
    owners = rows[sorted_at]
    starts = np.searchsorted(owners, owners)
    return sorted_at[np.arange(len(owners)) - starts < most]
