"""Hard negatives: rows of another label that score almost as high as a positive.

Scores are inner products. One more coordinate gives all vectors the same
length, so that a window of scores around an anchor is a ring of distances
around it. A tree of split points divides the vectors, each going to the
nearest split point of its node. Every split point stores the smallest and
largest distance to each sibling's vectors. A sibling whose range doesn't
meet the ring of distances that the anchor's window allows is left out, with
all below it. The leaves that stay are compared in full, so nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.config import work_dir
from tripcast.llm.vectors import first_of_each, fixed_point, meet, numbers, reader, tree_reduce, whole_vectors

#: Split points of a node, and levels of nodes.
FAN, LEVELS = 16, 2
#: Rows whose vectors choose the split points. All rows are indexed.
SAMPLE = 8192
#: Windows compared at a time, and vectors of a leaf.
STRIP = 1024


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = np.add.outer((a * a).sum(axis=1), (b * b).sum(axis=1)) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class SplitTree:
    """Split points by node, and for each the range of distances to every sibling's vectors.

    Nodes are numbered from the root downwards; child ``j`` of node ``i`` is
    ``FAN * i + 1 + j``. ``square`` is the common squared length of the vectors.
    """

    points: np.ndarray
    square: float
    near: np.ndarray | None = None
    far: np.ndarray | None = None

    @classmethod
    def grow(cls, sample: np.ndarray, square: float) -> SplitTree:
        """Choose each node's split points among its part of the sample, far from each other."""
        inner = (FAN**LEVELS - 1) // (FAN - 1)
        tree = cls(np.zeros((inner, FAN, sample.shape[1] + 1)), square)
        sample = tree.lengthened(sample)
        node = np.zeros(len(sample), int)
        for i in range(inner):
            own = sample[node == i]
            if not len(own):
                continue
            chosen, gap = [own[0]], np.full(len(own), np.inf)
            while len(chosen) < FAN:
                gap = np.minimum(gap, distances(own, chosen[-1][None])[:, 0])
                chosen.append(own[gap.argmax()])
            tree.points[i] = chosen
            node[node == i] = FAN * i + 1 + distances(own, tree.points[i]).argmin(axis=1)
        return tree

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with the coordinate that gives all of them the same length."""
        exact = vectors.astype(float)
        return np.column_stack([exact, np.sqrt(np.maximum(self.square - (exact * exact).sum(axis=1), 0))])

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The leaf of every vector, and the distance ranges that these vectors span."""
        vectors, node = self.lengthened(vectors), np.zeros(len(vectors), int)
        near, far = np.full((len(self.points), FAN, FAN), np.inf), np.full((len(self.points), FAN, FAN), -np.inf)
        for _ in range(LEVELS):
            for i in np.unique(node):
                own = node == i
                gap = distances(vectors[own], self.points[i])
                child = gap.argmin(axis=1)
                for j in np.unique(child):
                    near[i, :, j], far[i, :, j] = gap[child == j].min(axis=0), gap[child == j].max(axis=0)
                node[own] = FAN * i + 1 + child
        return node - len(self.points), near, far

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which leaves (columns) can hold a score between ``low`` and ``high`` for each anchor (rows)."""
        lengths = (anchors.astype(float) ** 2).sum(axis=1)
        inner, outer = (np.sqrt(np.maximum(lengths + self.square - 2 * np.clip(s, -self.square, self.square), 0)) for s in (high, low))
        # An anchor is a place to measure from and has nothing in the added coordinate.
        anchors, slack = np.column_stack([anchors, np.zeros(len(anchors))]), 1e-6 * self.square**0.5
        alive = [(low <= high)[:, None]]
        for level in range(LEVELS):
            first = (FAN**level - 1) // (FAN - 1)
            below = []
            for i in range(first, first + FAN**level):
                gap = distances(anchors, self.points[i])[:, :, None]
                nearest = np.maximum(gap - outer[:, None, None], inner[:, None, None] - gap)
                meets = (self.far[i] >= nearest - slack) & (self.near[i] <= gap + outer[:, None, None] + slack)
                below.append(meets.all(axis=1) & alive[level][:, i - first, None])
            alive.append(np.concatenate(below, axis=1))
        return alive[-1]


def _search(windows: DataFrame, index: DataFrame, tree: SplitTree, same_label: bool, most: int) -> DataFrame:
    """The ``most`` highest scores in each window: ``window``, ``place``, ``id``, ``score``.

    ``windows`` has ``window``, ``id``, ``label``, ``low``, ``high`` and
    ``vector``; of the indexed rows with the same label, or with another one,
    those with a score from ``low`` to ``high`` count, but never the anchor.
    """
    read_window, read_row = reader(windows), reader(index)
    # Whole numbers below 2 ** 24 are exact in single precision, and so are their sums.
    kind = np.float32 if tree.square < 2**24 else float

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                asked, given = read_window(batch, at, "q_", "id"), read_row(batch, at, "r_", "id")
                order = np.argsort(given["leaf"], kind="stable")
                given = {name: values[order] for name, values in given.items()}
                given["vector"] = given["vector"].astype(kind)
                for start in range(0, len(asked["id"]), STRIP):
                    part = {name: values[start : start + STRIP] for name, values in asked.items()}
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in best(part, given)], ["window", "id", "score"])

    def best(asked: dict, given: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        visited = tree.reached(asked["vector"], asked["low"], asked["high"])
        vectors, floor = asked["vector"].astype(kind), asked["low"].copy()
        kept = [np.zeros(0, np.int64) for _ in range(3)]
        waiting: list[tuple] = []

        def thin() -> None:
            nonlocal kept
            rows, ids, scores = (np.concatenate(x) for x in zip(kept, *waiting))
            first = first_of_each(rows, -scores, ids, most)
            kept = [rows[first], ids[first], scores[first]]
            waiting.clear()
            # A full list's last score is the least that can still enter it.
            full = np.flatnonzero(np.bincount(kept[0], minlength=len(floor)) == most)
            last = np.searchsorted(kept[0], full, side="right") - 1
            floor[full] = np.maximum(floor[full], kept[2][last])

        leaves, starts = np.unique(given["leaf"], return_index=True)
        for leaf, a, b in zip(leaves.tolist(), starts.tolist(), [*starts[1:].tolist(), len(given["leaf"])]):
            rows = np.flatnonzero(visited[:, leaf])
            for c in range(a, b if len(rows) else a, STRIP):
                own = slice(c, min(b, c + STRIP))
                scores = vectors[rows] @ given["vector"][own].T
                fits = (scores >= floor[rows, None]) & (scores <= asked["high"][rows, None])
                fits &= (asked["label"][rows, None] == given["label"][own]) == same_label
                fits &= asked["id"][rows, None] != given["id"][own]
                i, j = np.nonzero(fits)
                waiting.append((rows[i], given["id"][own][j], scores[i, j].astype(np.int64)))
                if sum(len(w[0]) for w in waiting) > 8 * most * len(floor):
                    thin()
        if waiting:
            thin()
        return asked["window"][kept[0]], kept[1], kept[2]

    found = meet(windows, index).mapInArrow(compare, "window long, id long, score long")
    place = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= most)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, between: tuple[int, int] = (30, 90), steps: int = 256,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
) -> DataFrame:
    """Hard negatives of every anchor and positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    Each entry becomes the whole number ``floor(steps * entry)``, so scores
    are exact. An anchor's positives are the ``positives`` other rows of its
    label with the highest scores. A positive's hard negatives are the
    ``negatives`` rows of other labels with the highest scores from
    ``between[0]`` to ``between[1]`` percent of its own. Ties go to the smaller
    id, and where there are fewer, all are returned. The lower bound drops
    rows that teach nothing, the upper one rows that may be mislabelled.

    A row takes no part if its id, label or vector is null, if an entry is
    null or not finite, or if its vector has another length than most. A
    positive with a negative score has no window and no negatives. An id that
    repeats stands for all its rows: none of them is its own positive, and
    each anchor row gets its results. An empty table gives an empty result.
    """
    work_dir(rows.sparkSession)
    used = whole_vectors(rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()), vector_col)
    coded = used.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), is_anchor.alias("anchor"),
        fixed_point(vector_col, steps, kind="int").alias("vector"),
    ).checkpoint()
    square = coded.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))).first()[0]
    if (square or 0) >= 2**53:
        raise OverflowError("vectors are too long for exact scores")
    sample = coded.orderBy(F.xxhash64("id", "vector")).limit(SAMPLE).select("id", "label", "vector").collect()
    width = len(sample[0].vector) if sample else 1
    vectors = np.array([r.vector for r in sample]).reshape(-1, width)
    ids, labels = np.array([[r.id, r.label] for r in sample], np.int64).reshape(-1, 2).T
    tree = SplitTree.grow(vectors, square or 0.0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [tree.place(numbers(batch.column("vector").slice(start, 2048)))[0] for start in range(0, batch.num_rows, 2048)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*leaves, []]).astype(np.int32)), *batch.columns], ["leaf", *batch.schema.names])

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = np.full((2, *tree.points.shape[:2], FAN), np.inf)
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                _, near, far = tree.place(numbers(batch.column(0).slice(start, 2048)))
                span = np.minimum(span, [near, -far])
        yield pa.RecordBatch.from_arrays([pa.array([span.tobytes()], pa.binary())], ["span"])

    span = tree_reduce(coded.select("vector").mapInArrow(ranges, "span binary"), np.full((2, *tree.points.shape[:2], FAN), np.inf), np.minimum)
    tree.near, tree.far = span[0], -span[1]
    index = coded.select("id", "label", "vector").mapInArrow(place, "leaf int, id long, label long, vector array<int>")

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The score that an anchor's last positive reaches at least: the sample holds as many that do."""
        for batch in batches:
            own = numbers(batch.column("vector")).astype(float)
            others = (numbers(batch.column("label"))[:, None] == labels) & (numbers(batch.column("id"))[:, None] != ids)
            scores = np.where(others, own @ vectors.T, -np.inf)
            last = np.sort(scores, axis=1)[:, -positives] if len(vectors) >= positives else np.full(len(own), -np.inf)
            low = np.maximum(last, -(2.0**53)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(low)], [*batch.schema.names, "low"])

    anchors = coded.where("anchor").select(F.monotonically_increasing_id().alias("window"), "id", "label", "vector").checkpoint()
    first = anchors.mapInArrow(bound, "window long, id long, label long, vector array<int>, low long").withColumn("high", F.lit(2**53))
    near = _search(first, index, tree, same_label=True, most=positives).select(
        F.col("window").alias("anchor"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    low, high = between
    score = F.col("positive_score")
    # Only a whole score can lie in the window, so its ends are rounded inwards.
    ends = [(-F.floor(-score * low / 100)).alias("low"), F.floor(score * high / 100).alias("high")]
    pairs = near.join(anchors, near.anchor == anchors.window).select(
        F.monotonically_increasing_id().alias("window"), "id", "label", "vector", *ends, "positive_id", "positive_score").checkpoint()
    found = _search(pairs.select("window", "id", "label", "low", "high", "vector"), index, tree, same_label=False, most=negatives)
    names = pairs.select("window", F.col("id").alias("anchor_id"), "positive_id", "positive_score")
    return found.join(names, "window").select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
