"""Score text quality with a kernel model on document statistics.

Random Fourier features approximate a Gaussian kernel over standardised
statistics of a text.  Ridge regression on them needs only two sums, which
each partition adds up for itself; isotonic regression then turns raw scores
into shares of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.config import work_dir
from tripcast.llm.text import byte_class, map_texts, text_bytes

#: Shares of a text's bytes that fall in these classes are statistics of it.
CLASSES = {
    "lower": "abcdefghijklmnopqrstuvwxyz",
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": "0123456789",
    "blank": " \t\x0b\x0c\r",
    "line": "\n",
    "stop": ".,;:",
    "mark": "!?",
    "symbol": "#*$%&|<>=+_@^~\\/",
    "quote": "\"'`()[]{}",
}
STATISTICS = [*CLASSES, "other", "log_length", "word_length", "word_spread", "distinct_bigrams", "repeated_lines"]
#: Random features, and partial fits to calibrate on documents that a fit has not seen.
FEATURES, FOLDS = 256, 4
#: Raw scores are counted in this many steps for calibration.
STEPS = 1000


def _statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; an empty text has zeros."""
    data, starts = text_bytes(texts)
    groups = np.full(256, len(CLASSES), np.intp)
    for i, characters in enumerate(CLASSES.values()):
        groups[byte_class(characters)] = i
    kinds = groups[data]
    blank = list(CLASSES).index("blank"), list(CLASSES).index("line")
    rows = np.zeros((len(texts), len(STATISTICS)))
    for k, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
        if a == b:
            continue
        own = kinds[a:b]
        shares = np.bincount(own, minlength=len(CLASSES) + 1) / (b - a)
        gaps = np.flatnonzero((own == blank[0]) | (own == blank[1]))
        lengths = np.diff(np.concatenate([[-1], gaps, [b - a]])) - 1
        lengths = lengths[lengths > 0]
        pairs = np.bincount(data[a : b - 1].astype(np.intp) * 256 + data[a + 1 : b], minlength=1) if b - a < 1 << 16 else None
        kinds_of_pairs = np.count_nonzero(pairs) if pairs is not None else len(np.unique(data[a : b - 1].astype(np.int32) * 256 + data[a + 1 : b]))
        lines = data[a:b].tobytes().split(b"\n")
        rows[k] = [
            *shares, np.log1p(b - a), lengths.mean() if len(lengths) else 0, lengths.std() if len(lengths) else 0,
            kinds_of_pairs / np.sqrt(b - a), 1 - len(set(lines)) / len(lines),
        ]
    return rows


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and an array ``statistics`` per row."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        rows = _statistics(texts)
        return [pa.ListArray.from_arrays(np.arange(len(rows) + 1) * rows.shape[1], rows.ravel())]

    return map_texts(docs, F.col(id_col), text_col, compute, "statistics array<double>")


@dataclass(frozen=True)
class QualityModel:
    """A fitted scorer: plain arrays, small enough to travel with each task."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    shares: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        return kernel_features((statistics - self.centre) / self.scale, self.directions, self.phases)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Calibrated share of good documents; a little of the raw score keeps the order within a step."""
        raw = self.features(statistics) @ self.weights
        return np.clip(0.999 * np.interp(raw, self.raw, self.shares) + 0.001 * np.clip(raw, 0, 1), 0, 1)


def kernel_features(values: np.ndarray, directions: np.ndarray, phases: np.ndarray) -> np.ndarray:
    """Cosines whose inner products approximate a Gaussian kernel, and a constant."""
    waves = np.sqrt(2 / len(phases)) * np.cos(np.clip(values, -8, 8) @ directions + phases)
    return np.column_stack([waves, np.ones(len(values))])


def isotonic(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-decreasing means closest to ``sums / counts``: neighbours out of order are pooled."""
    blocks: list[list[float]] = []
    for total, count in zip(sums, counts):
        blocks.append([total, count, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [x + y for x, y in zip(blocks[-1], last)]
    return np.repeat([total / count for total, count, _ in blocks], [int(n) for *_, n in blocks])


def fit_quality_model(examples: DataFrame, ridge: float = 1.0, width: float = 0.15, seed: int = 7) -> QualityModel:
    """Fit on ``doc_id``, ``statistics`` and a boolean ``good``.

    Every partition sums its features' products per fold; the driver receives
    one matrix of ``FEATURES`` squared per fold, summed in a tree.  ``width``
    is the kernel's inverse width.  Without examples all texts score 0.5.
    """
    size = len(STATISTICS)
    moments = examples.select(F.posexplode("statistics").alias("i", "x")).groupBy("i").agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("s"))
    found = {r.i: r for r in moments.collect()}
    centre = np.array([found[i].m if i in found else 0.0 for i in range(size)])
    scale = np.array([found[i].s if i in found and found[i].s > 1e-9 else 1.0 for i in range(size)])
    random = np.random.default_rng(seed)
    directions, phases = random.normal(0, np.sqrt(2 * width), (size, FEATURES)), random.uniform(0, 2 * np.pi, FEATURES)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            good = batch.column(2).cast(pa.float64()).to_numpy(zero_copy_only=False)
            folds = batch.column(0).to_numpy(zero_copy_only=False)
            waves = kernel_features((values - centre) / scale, directions, phases)
            for fold in range(FOLDS):
                own = waves[folds == fold]
                total[fold] += own.T @ np.column_stack([own, good[folds == fold]])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    folded = examples.select(F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold"), "statistics", "good")
    empty = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
    parts = folded.mapInArrow(sums, "sums binary").rdd.map(lambda r: np.frombuffer(r.sums).reshape(empty.shape))
    by_fold = parts.treeAggregate(empty, np.add, np.add)

    def solve(total: np.ndarray) -> np.ndarray:
        return np.linalg.solve(total[:, :-1] + ridge * np.eye(FEATURES + 1), total[:, -1])

    whole = by_fold.sum(axis=0)
    unseen = np.array([solve(whole - own) for own in by_fold])

    @F.pandas_udf("int")
    def step(fold, statistics):
        """Raw score of each document under the fit that left its fold out."""
        values = np.array(statistics.tolist(), dtype=float).reshape(-1, size)
        raw = (kernel_features((values - centre) / scale, directions, phases) * unseen[fold.to_numpy()]).sum(axis=1)
        return type(fold)(np.clip(np.round(raw * STEPS), -STEPS, 2 * STEPS).astype(int))

    counts = (
        folded.select("good", step("fold", "statistics").alias("step"))
        .groupBy("step")
        .agg(F.count_if("good").alias("good"), F.count("*").alias("n"))
        .orderBy("step")
        .collect()
    )
    raw, shares = np.array([0.0]), np.array([0.5])
    if counts:
        raw = np.array([r.step / STEPS for r in counts])
        shares = isotonic(np.array([r.good for r in counts]), np.array([r.n for r in counts]))
    return QualityModel(centre, scale, directions, phases, solve(whole), raw, shares)


def score_quality(
    docs: DataFrame, labels: DataFrame, held_out: Column, cut: float = 0.3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score every row of ``docs``: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null ignored).
    The model learns from labelled documents where the expression ``held_out``
    (over ``doc_id``) is false, and sees nothing but the text.  Null and empty
    texts are scored as texts of length 0.
    """
    work_dir(docs.sparkSession)
    statistics = document_statistics(docs, id_col, text_col).withColumn("held_out", held_out).checkpoint()
    marks = labels.where("quality is not null").select(F.col("doc_id").alias("labelled_id"), (F.col("quality") == 1).alias("good"))
    examples = statistics.where("not held_out").join(marks, statistics.doc_id == marks.labelled_id)
    model = fit_quality_model(examples.select("doc_id", "statistics", "good"))

    @F.pandas_udf("double")
    def score(statistics):
        return type(statistics)(model.score(np.array(statistics.tolist(), dtype=float).reshape(-1, len(STATISTICS))))

    scored = statistics.select("doc_id", "held_out", score("statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= cut).cast("int"))
