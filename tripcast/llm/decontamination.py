"""Find documents that hold passages of a benchmark, also reworded ones.

Overlapping windows of each document are compared with the items in a latent
space, found by a randomised singular value decomposition of the items' TF-IDF
vectors.  Windows with a high cosine are candidates even if many words were
replaced; those with enough of an item's words always are, so that text around
a passage cannot hide it.  The longest common subsequence of words, and the
item's answer, then decide.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tripcast.config import work_dir
from tripcast.llm.text import lower_words, map_texts, text_slices

#: Words in a cell; windows begin at each cell and are as many cells long as their items need.
CELL = 16
#: A reworded passage of up to this many times the item's length always lies in one window.
STRETCH = 1.5
#: Dimensions of the latent space, extra ones for the random search, and its seed.
RANK, EXTRA, SEED = 64, 10, 11
#: Items compared at a time, so that what each task holds has a fixed bound.
ITEMS_AT_ONCE = 2_000
#: Words of overlapping windows laid out at a time.
WORDS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class Item:
    item_id: object
    words: list[str]
    answer: list[str]


@dataclass(frozen=True)
class Limits:
    """Shares of an item's words that make a leak, and the cosine of similar windows."""

    overlap: float
    partial: float
    reworded: float
    cosine: float


def _closing_sentence(text: str) -> str:
    sentences = [s for s in re.split(r"[.!?\n]+(?=\s|$)", text) if s.strip()]
    return sentences[-1] if sentences else ""


def common_words(pattern: list[str], words: list[str]) -> int:
    """Length of the longest common subsequence, one bit per pattern word."""
    places: dict[str, int] = {}
    for i, word in enumerate(pattern):
        places[word] = places.get(word, 0) | 1 << i
    open_bits = full = (1 << len(pattern)) - 1
    for word in words:
        matched = open_bits & places.get(word, 0)
        open_bits = (open_bits + matched | open_bits - matched) & full
    return len(pattern) - open_bits.bit_count()


def _document_frequency(docs: DataFrame, text_col: str, vocabulary: pa.Array) -> tuple[np.ndarray, int]:
    """In how many documents each word of the vocabulary occurs, over all of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for part in text_slices(batch, column=0):
                words, counts = lower_words(part.column(0))
                codes = pc.fill_null(pc.index_in(words, vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)
                owners = np.repeat(np.arange(len(counts)), counts)[codes >= 0]
                once = np.unique(owners * len(vocabulary) + codes[codes >= 0]) % len(vocabulary)
                found[:-1] += np.bincount(once, minlength=len(vocabulary))
                found[-1] += len(counts)
        yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], ["found"])

    texts = docs.select(F.col(text_col).cast("string"))
    parts = texts.mapInArrow(count, "found binary").rdd.map(lambda r: np.frombuffer(r.found, np.int64))
    total = parts.treeAggregate(np.zeros(len(vocabulary) + 1, np.int64), np.add, np.add)
    return total[:-1], int(total[-1])


def _latent_space(benchmark: DataFrame, vocabulary: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Directions (words x ``RANK``) that hold most of the items' TF-IDF vectors.

    Each partition multiplies its items with a narrow matrix and back; only the
    summed products, vocabulary by rank, reach the driver.
    """

    def multiply(basis: np.ndarray) -> np.ndarray:
        def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                for text in batch.column(0):
                    words, _ = lower_words(pa.array([text.as_py()], pa.string()))
                    codes, n = np.unique(pc.index_in(words, vocabulary).drop_null().to_numpy(), return_counts=True)
                    row = n * weights[codes]
                    row = row / max(np.linalg.norm(row), 1e-12)
                    total[codes] += np.outer(row, row @ basis[codes])
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

        parts = benchmark.select("text").mapInArrow(products, "sums binary").rdd.map(lambda r: np.frombuffer(r.sums).reshape(basis.shape))
        return parts.treeAggregate(np.zeros_like(basis), np.add, np.add)

    width = min(RANK + EXTRA, len(vocabulary))
    basis = np.random.default_rng(SEED).normal(size=(len(vocabulary), width))
    for _ in range(2):
        basis, _ = np.linalg.qr(multiply(basis))
    values, vectors = np.linalg.eigh(basis.T @ multiply(basis))
    strongest = np.argsort(-values)[:RANK]
    return (basis @ vectors[:, strongest]).astype(np.float32)


class Searcher:
    """Candidate search and checks for a fixed set of benchmark items."""

    def __init__(self, items: list[Item], vocabulary: pa.Array, weights: np.ndarray, space: np.ndarray, limits: Limits):
        self.vocabulary, self.weights, self.limits = vocabulary, weights, limits
        # Words that no item has lie at the origin.
        self.space = np.vstack([space, np.zeros_like(space[:1])])
        cells = lambda item: -(-(math.ceil(STRETCH * len(item.words)) + CELL - 1) // CELL)
        self.items = sorted(items, key=cells)
        self.codes = [pc.index_in(pa.array(i.words, pa.string()), vocabulary).to_numpy() for i in self.items]
        self.counts = [np.unique(codes, return_counts=True) for codes in self.codes]
        # For each word of the vocabulary, and for any other, which items have it.
        self.members = np.zeros((len(vocabulary) + 1, len(items)), np.uint8)
        for i, codes in enumerate(self.codes):
            self.members[codes, i] = 1
        least = lambda share: np.array([math.ceil(share * len(i.words) - 1e-9) for i in self.items])
        self.least = least(min(limits.overlap, limits.partial))
        self.least_if_similar = np.minimum(self.least, least(limits.reworded))
        directions = np.array([self.space[codes].sum(axis=0) for codes in self.codes])
        self.directions = directions / np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-12)
        sizes = np.array([cells(i) for i in self.items])
        self.groups = [(int(n), *np.searchsorted(sizes, [n, n + 1]).tolist()) for n in np.unique(sizes)]

    def search(self, texts: pa.Array) -> list[list[dict]]:
        """The items found in each text, with the place of the best match."""
        words, counts = lower_words(texts)
        found: list[dict] = [{} for _ in range(len(texts))]
        if len(words):
            other = len(self.vocabulary)
            codes = pc.fill_null(pc.index_in(words, self.vocabulary), other).to_numpy(zero_copy_only=False)
            ends = np.cumsum(counts)
            cells = -(-counts // CELL)
            owner = np.repeat(np.arange(len(texts)), cells)
            number = np.arange(len(owner)) - np.repeat(np.cumsum(cells) - cells, cells)
            starts = (ends - counts)[owner] + CELL * number
            last_cell = np.cumsum(cells)[owner]
            sums = np.zeros((len(owner) + 1, len(self.items)), np.int32)
            latent = np.zeros((len(owner) + 1, self.space.shape[1]))
            for k in range(CELL):
                inside = starts + k < ends[owner]
                here = np.where(inside, codes[np.minimum(starts + k, len(codes) - 1)], other)
                sums[1:] += self.members[here]
                latent[1:] += self.space[here]
            np.cumsum(sums, axis=0, out=sums)
            np.cumsum(latent, axis=0, out=latent)
            here = np.arange(len(owner))
            for size, first_item, end_item in self.groups:
                own = slice(first_item, end_item)
                end = np.minimum(here + size, last_cell)
                # A common subsequence is no longer than the item's words found here.
                shared = sums[end, own] - sums[here, own]
                cells = np.flatnonzero((shared >= self.least_if_similar[own]).any(axis=1))
                shared, windows = shared[cells], latent[end[cells]] - latent[cells]
                lengths = np.maximum(np.linalg.norm(windows, axis=1, keepdims=True), 1e-12)
                similar = windows @ self.directions[own].T >= self.limits.cosine * lengths
                similar &= shared >= self.least_if_similar[own]
                enough = shared >= self.least[own]
                stops = np.minimum(starts + size * CELL, ends[owner])
                for item, cell, alike in self._promising(first_item, cells, enough, similar, codes, starts, stops):
                    text, first, last = int(owner[cell]), int(starts[cell]), int(stops[cell])
                    match = self._check(item, codes[first:last], words[first:last], alike)
                    if match:
                        match["first_word"] = first - int(ends[text] - counts[text])
                        known = found[text].get(match["item_id"])
                        if not known or known["overlap"] < match["overlap"]:
                            found[text][match["item_id"]] = match
        return [list(f.values()) for f in found]

    def _promising(
        self, first_item: int, cells: np.ndarray, enough: np.ndarray, similar: np.ndarray,
        codes: np.ndarray, starts: np.ndarray, stops: np.ndarray,
    ) -> Iterator[tuple[int, int, bool]]:
        """Candidates that hold enough of the item, counting no word more often than the item does.

        A similar window must also hold enough of the item's rareness, since
        common words alone don't make a reworded passage.
        """
        candidates, starts, stops = enough | similar, starts[cells], stops[cells]
        for i in np.flatnonzero(candidates.any(axis=0)).tolist():
            item, chosen = first_item + i, np.flatnonzero(candidates[:, i])
            different, times = self.counts[item]
            rareness = self.weights[different]
            width = int((stops - starts)[chosen].max())
            for some in np.array_split(chosen, -(-len(chosen) * (width + len(different)) // WORDS_AT_ONCE)):
                places = starts[some][:, None] + np.arange(width)
                window = np.where(places < stops[some][:, None], codes[np.minimum(places, len(codes) - 1)], len(self.vocabulary))
                number = np.minimum(np.searchsorted(different, window), len(different) - 1)
                row, column = np.nonzero(different[number] == window)
                here = np.bincount(row * len(different) + number[row, column], minlength=len(some) * len(different))
                both = np.minimum(here.reshape(-1, len(different)), times)
                held = both.sum(axis=1)
                alike = similar[some, i] & (held >= self.least_if_similar[item])
                alike &= both @ rareness >= self.limits.reworded * (times @ rareness)
                kept = alike | (held >= self.least[item])
                yield from ((item, *found) for found in zip(cells[some[kept]].tolist(), alike[kept].tolist()))

    def _check(self, number: int, codes: np.ndarray, region: pa.Array, similar: bool) -> dict | None:
        item, own, limits = self.items[number], self.codes[number], self.limits
        shared = codes[self.members[codes, number] > 0]
        common = common_words(own.tolist(), shared.tolist())
        if common < (self.least_if_similar if similar else self.least)[number]:
            return None
        overlap = common / len(item.words)
        answered = bool(item.answer) and common_words(item.answer, region.to_pylist()) == len(item.answer)
        if overlap >= limits.overlap or answered and (similar or overlap >= limits.partial):
            a, b = self.space[own].sum(axis=0), self.space[shared].sum(axis=0)
            cosine = float(a @ b / max(np.linalg.norm(a) * np.linalg.norm(b), 1e-12))
            return {"item_id": item.item_id, "overlap": overlap, "answered": answered, "cosine": cosine}
        return None


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, overlap: float = 0.8, partial: float = 0.6,
    reworded: float = 0.4, cosine: float = 0.5, id_col: str = "doc_id", text_col: str = "text", answer_col: str | None = None,
) -> DataFrame:
    """Return one row per document and benchmark item found in it.

    ``benchmark`` has ``item_id`` and ``text``, and perhaps an answer column;
    without one, an item's closing sentence counts as its answer.  A window
    leaks an item if their longest common subsequence holds ``overlap`` of the
    item's words, or ``partial`` of them and the whole answer.  In a window
    whose cosine with the item is at least ``cosine``, ``reworded`` of them, also
    when weighted by rareness, and the whole answer are enough.  Columns:
    ``doc_id``, ``item_id``, ``overlap``, ``answered``, ``cosine`` (of the item
    and its words found there), ``first_word`` (where the match's surroundings
    begin).

    Items without a word match nothing, nor do null and empty texts.  Repeated
    items and rows give repeated results.  Benchmarks are made for people to
    read, so their items come to the driver, ``ITEMS_AT_ONCE`` at a time.
    """
    work_dir(docs.sparkSession)
    answer = F.col(answer_col) if answer_col else F.lit(None)
    numbered = benchmark.select("item_id", F.col("text").cast("string").alias("text"), answer.cast("string").alias("answer"))
    blocks = max(1, -(-numbered.count() // ITEMS_AT_ONCE))
    item_type = benchmark.schema["item_id"].dataType
    limits = Limits(overlap, partial, reworded, cosine)
    results = None
    for k in range(blocks):
        own = numbered.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        found = _find_items(docs, own, item_type, limits, id_col, text_col)
        results = found if results is None else results.unionByName(found)
    return results


def _find_items(docs, benchmark, item_type, limits, id_col, text_col) -> DataFrame:
    rows = benchmark.where("text is not null").collect()
    split = lambda text: lower_words(pa.array([text], pa.string()))[0].to_pylist()
    items = [Item(r.item_id, split(r.text), split(r.answer if r.answer else _closing_sentence(r.text))) for r in rows]
    items = [i for i in items if i.words]
    columns = f"leaks array<struct<item_id:{item_type.simpleString()},overlap:double,answered:boolean,cosine:double,first_word:long>>"
    if items:
        vocabulary = pa.array(sorted({w for i in items for w in i.words}), pa.string())
        frequency, documents = _document_frequency(docs, text_col, vocabulary)
        weights = np.log((documents + 1) / (frequency + 1)) + 0.01
        space = _latent_space(benchmark, vocabulary, weights) * weights[:, None].astype(np.float32)
        searcher = Searcher(items, vocabulary, weights, space, limits)
        shared = docs.sparkSession.sparkContext.broadcast(searcher)
        search = lambda texts: [pa.array(shared.value.search(texts), kind)]
    else:
        search = lambda texts: [pa.array([[] for _ in texts], kind)]
    kind = to_arrow_type(T.StructType.fromDDL(columns)["leaks"].dataType)
    found = map_texts(docs, F.col(id_col), text_col, search, columns, limit=1 << 20)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, unchanged."""
    # An id may be null or stand for several texts.
    key = F.struct(F.col("doc_id").alias("leaked_id"), F.xxhash64("text").alias("leaked_hash"))
    leaks = find_leaks(docs.select(key.alias("doc_id"), "text"), benchmark).select("doc_id.*").distinct()
    same = docs.doc_id.eqNullSafe(leaks.leaked_id) & (F.xxhash64(docs.text) == leaks.leaked_hash)
    return docs.join(leaks, same, "left_anti")
