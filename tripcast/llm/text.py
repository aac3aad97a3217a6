"""Text helpers shared by the operators: column expressions and Arrow functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Spans found in a text; ``known`` marks those found by a fixed pattern.
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("known", pa.bool_())]))

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    ``lower`` does that on pure ASCII and is much faster than ``translate``,
    which takes the strings that hold other characters.
    """
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def text_slices(batch: pa.RecordBatch, column: int = 1, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``limit`` bytes of text, one row at least."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
        yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame, key: Column, text_col: str, compute: Callable[[pa.Array], list[pa.Array]], columns: str, limit: int = 4 << 20
) -> DataFrame:
    """Compute columns from each text, a few megabytes at a time.

    ``compute`` gets an array of strings and returns one array per column of
    ``columns`` (a DDL string).  The result has ``key`` as ``doc_id`` first.
    """
    source = docs.select(key.alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([source.schema["doc_id"], *T.StructType.fromDDL(columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, limit=limit):
                yield pa.RecordBatch.from_arrays([part.column(0), *compute(part.column(1))], schema.names)

    return source.mapInArrow(run, schema)


def lower_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, A-Z lower-cased, in order, and the number in each text."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat = lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    owners = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    owners = owners[full.to_numpy(zero_copy_only=False)]
    return flat.filter(full), np.bincount(owners, minlength=len(texts))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text begins, plus the end."""
    filled = pc.fill_null(texts, "").cast(pa.large_binary())
    lengths = pc.binary_length(filled).to_numpy(zero_copy_only=False)
    data = b"".join(filled.to_pylist())
    return np.frombuffer(data, np.uint8), np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def byte_class(characters: str) -> np.ndarray:
    """Lookup table over bytes: which of them are among these ASCII characters."""
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


def has_run(data: np.ndarray, starts: np.ndarray, members: np.ndarray, length: int) -> np.ndarray:
    """Per text, whether it may hold a run of at least ``length`` bytes of the class.

    A run over the border of two texts marks both, so this only says which
    texts a pattern must look at.
    """
    breaks = np.concatenate([[-1], np.flatnonzero(~members[data]), [len(data)]])
    long = np.flatnonzero(np.diff(breaks) > length)
    found = np.zeros(len(starts) - 1, bool)
    first = np.searchsorted(starts, breaks[long] + 1, side="right") - 1
    last = np.searchsorted(starts, breaks[long + 1] - 1, side="right") - 1
    for a, b in zip(first.tolist(), last.tolist()):
        found[a : b + 1] = True
    return found
