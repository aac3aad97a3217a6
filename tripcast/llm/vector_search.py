"""Exact nearest neighbours by a block matrix join.

Blocks of queries meet blocks of vectors. Both are rounded to one byte an
entry, and the product of two such blocks gives every distance with a known
largest error. A pair whose smallest possible distance is beyond what the
query's nearest found so far can reach is dropped. The others are computed
again from the original vectors in double precision and kept in one heap per
query, so the result is that of comparing all pairs in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.llm.vectors import BROADCAST_BLOCKS, meet, reader, whole_vectors

#: Queries and vectors compared at a time.
STRIP, PANEL = 256, 4096
#: Pairs computed in full at a time.
PAIRS = 16384
#: Single-precision sums of byte products are exact up to so many dimensions.
EXACT_DIMENSIONS = 1024


@dataclass
class Rounded:
    """Vectors rounded to ``scale * codes``, with the lengths of the vector, its rounded form and the rest."""

    codes: np.ndarray
    scale: np.ndarray
    length: np.ndarray
    rounded: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Rounded:
        exact = vectors.astype(float)
        scale = np.maximum(np.abs(exact).max(axis=1) / 127, np.finfo(float).tiny)
        codes = np.rint(exact / scale[:, None]).astype(np.int8)
        near = codes * scale[:, None]
        return cls(codes, scale, *(np.linalg.norm(x, axis=1) for x in (exact, near, exact - near)))


def distance_bounds(a: Rounded, b: Rounded, rows: slice) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest possible squared distance of ``a[rows]`` and each of ``b``."""
    product = np.zeros((len(a.scale[rows]), len(b.scale)))
    for start in range(0, a.codes.shape[1], EXACT_DIMENSIONS):
        part = slice(start, start + EXACT_DIMENSIONS)
        product += a.codes[rows, part].astype(np.float32) @ b.codes[:, part].astype(np.float32).T
    product *= np.outer(a.scale[rows], b.scale)
    squares = np.add.outer(a.length[rows] ** 2, b.length**2)
    error = np.outer(a.rounded[rows], b.rest) + np.outer(a.rest[rows], b.length) + 1e-12 * squares
    return squares - 2 * (product + error), squares - 2 * (product - error)


def nearest_neighbours(
    rows: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``query_id``, ``rank``, ``id``, ``score``.

    ``score`` is the Euclidean distance. The nearest comes first and ties go
    to the smaller id. ``is_query`` marks the queries among ``rows``; all rows
    are searched. Rows that bear the query's id are its own and never its
    neighbours.

    A null id, a null vector, a vector of zeros, an entry that is null or not
    finite, or a length other than most vectors' excludes a row. Fewer than
    ``k`` others are all returned. Equal vectors are neighbours at distance 0.
    Where an id repeats among the queries, each of its rows gets its list. An
    empty table gives an empty result.
    """
    vector = F.col(vector_col)
    # Other types than these two are rare and fit a double.
    inner = "float" if rows.schema[vector_col].dataType.simpleString() == "array<float>" else "double"
    used = whole_vectors(rows.where(F.col(id_col).isNotNull()), vector_col).where(F.exists(vector, lambda x: x != 0))
    given = used.select(F.col(id_col).cast("long").alias("id"), vector.cast(f"array<{inner}>").alias("vector"))
    asked = used.where(is_query).select(
        F.monotonically_increasing_id().alias("number"), F.col(id_col).cast("long").alias("id"), vector.cast(f"array<{inner}>").alias("vector")
    )
    read_query, read_row = reader(asked), reader(given)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list] = {}
        blocks: dict[int, Rounded] = {}
        owners: dict[int, int] = {}

        def results() -> pa.RecordBatch:
            found = [(number, owners[number], -i, -d) for number, heap in heaps.items() for d, i in heap]
            columns = list(zip(*found)) or [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["number", "query_id", "id", "score"])

        for batch in batches:
            for at in range(batch.num_rows):
                block = batch.column("block")[at].as_py()
                queries, others = read_query(batch, at, "q_", "id"), read_row(batch, at, "r_", "id")
                if block not in blocks:
                    if len(blocks) == BROADCAST_BLOCKS:
                        yield results()
                        heaps.clear(), blocks.clear()
                    blocks[block] = Rounded.of(queries["vector"])
                for start in range(0, len(others["id"]), PANEL):
                    panel = {name: values[start : start + PANEL] for name, values in others.items()}
                    _fill_heaps(heaps, queries, blocks[block], panel, k)
                owners.update(zip(queries["number"].tolist(), queries["id"].tolist()))
        yield results()

    found = meet(asked, given).mapInArrow(compare, "number long, query_id long, id long, score double")
    place = F.row_number().over(Window.partitionBy("number").orderBy("score", "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _fill_heaps(heaps: dict[int, list], queries: dict, asked: Rounded, panel: dict, k: int) -> None:
    """Put a panel's vectors into the heaps of the queries that they may be near to.

    A heap holds ``(-distance, -id)``, so its first entry is the one to give up.
    """
    given = Rounded.of(panel["vector"])
    for start in range(0, len(queries["id"]), STRIP):
        rows = slice(start, start + STRIP)
        own = [heaps.setdefault(n, []) for n in queries["number"][rows].tolist()]
        reached = np.array([-heap[0][0] if len(heap) == k else np.inf for heap in own])
        low, high = distance_bounds(asked, given, rows)
        low[(same := queries["id"][rows][:, None] == panel["id"])] = np.nan
        high[same] = np.inf
        limit = np.partition(high, k - 1, axis=1)[:, k - 1] if high.shape[1] >= k else np.full(len(high), np.inf)
        i, j = np.nonzero(low <= np.minimum(limit, reached**2 * (1 + 1e-12))[:, None])
        # The likeliest pairs first, so that later ones are measured against a full heap.
        order = np.argsort(low[i, j])
        for at in range(0, len(order), PAIRS):
            a, b = i[order[at : at + PAIRS]], j[order[at : at + PAIRS]]
            gap = queries["vector"][rows][a].astype(float) - panel["vector"][b]
            distance = np.sqrt(np.square(gap).sum(axis=1))
            close = distance <= reached[a]
            for row, score, other in zip(a[close].tolist(), distance[close].tolist(), panel["id"][b[close]].tolist()):
                heap = own[row]
                if len(heap) < k:
                    heappush(heap, (-score, -other))
                elif (-score, -other) > heap[0]:
                    heappushpop(heap, (-score, -other))
                if len(heap) == k:
                    reached[row] = -heap[0][0]
