"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint holds one bit per position: whether over half of the text's
shingle hashes have that bit.  Documents whose fingerprints differ in few bits
are linked, and linked documents form one component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.config import work_dir
from tripcast.llm.components import connected_components, spanning_links
from tripcast.llm.text import lower_words, map_texts

SEED = 42
#: Fingerprints in a tile, at most.
TILE = 1024
#: A fingerprint with one in so many rows is common; its rows go to so many tasks.
COMMON, SLOTS = 1000, 64


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """SimHash of each text as a signed 64-bit integer; no words: 0."""
    words, counts = lower_words(texts)
    shingles = np.where(counts >= shingle, counts - shingle + 1, np.minimum(counts, 1))
    total = int(shingles.sum())
    if not total:
        return np.zeros(len(texts), np.int64)
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_py().encode()
    lengths = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(lengths + 1) - 1
    word_end, shingle_end = np.cumsum(counts), np.cumsum(shingles)
    first = np.arange(total) + np.repeat(word_end - counts - shingle_end + shingles, shingles)
    last = np.minimum(first + shingle, np.repeat(word_end, shingles)) - 1
    spans = map(slice, (ends - lengths)[first].tolist(), ends[last].tolist())
    digests = map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED))
    votes = bit_votes(np.fromiter(digests, np.uint64, total), shingles)
    majority = 2 * votes > shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view(np.int64).ravel()


#: The eight bits of a byte, each as one byte of a 64-bit integer.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def bit_votes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For consecutive groups of hashes, how many have each of the 64 bits.

    Eight counters share one integer, so groups are added up in runs of at most
    255 hashes, which no counter can overflow.
    """
    runs = -(-counts // 255)
    within = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    starts = np.repeat(np.cumsum(counts) - counts, runs) + 255 * within
    columns = hashes.view(np.uint8).reshape(-1, 8).T
    sums = np.column_stack([np.add.reduceat(SPREAD[column], starts) for column in columns]).view(np.uint8)
    votes = np.zeros((len(counts), 64), np.int64)
    some = counts > 0
    votes[some] = np.add.reduceat(sums, (np.cumsum(runs) - runs)[some], axis=0, dtype=np.int64)
    return votes


def document_fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every document."""

    compute = lambda texts: [pa.array(fingerprints(texts, shingle))]
    return map_texts(docs, F.col(id_col), text_col, compute, "fingerprint long")


def _parts(fingerprint: str, radius: int) -> Column:
    """The fingerprint's parts, each a number and the bits it holds.

    There is one part more than bits may differ, so two fingerprints within the
    radius agree fully in at least one of them.
    """
    count = max(radius, 1) + 1
    borders = [64 * i // count for i in range(count + 1)]
    bits = lambda low, high: F.shiftrightunsigned(fingerprint, low).bitwiseAND((1 << (high - low)) - 1)
    return F.array(*(
        F.struct(F.lit(i).alias("part"), bits(low, high).alias("value")) for i, (low, high) in enumerate(pairwise(borders))
    ))


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted fingerprints into tiles that agree in a part.

    A value's run may go on in the next batch, so tiles end with their batch
    and a single fingerprint is left out only if both its neighbours differ.
    """
    for batch in batches:
        part, value, ones = (batch.column(i).to_numpy() for i in range(3))
        rows = len(part)
        if not rows:
            continue
        new = np.ones(rows + 1, bool)
        new[1:-1] = (part[1:] != part[:-1]) | (value[1:] != value[:-1])
        starts = np.flatnonzero(new[:-1] | (np.arange(rows) % TILE == 0))
        ends = np.append(starts[1:], rows)
        alone = (ends - starts == 1) & new[starts] & new[ends] & (starts > 0) & (ends < rows)
        members = pa.ListArray.from_arrays(pa.array(np.append(starts, rows), pa.int32()), batch.column(3))
        first = batch.column(3).take(pa.array(starts))
        columns = [pa.array(part[starts]), pa.array(value[starts]), pa.array(ones[starts]), pa.array(ones[ends - 1]), first, members]
        yield pa.RecordBatch.from_arrays(columns, TILE_COLUMNS).filter(pa.array(~alone))


TILE_COLUMNS = ["part", "value", "fewest", "most", "first", "members"]


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that join every two fingerprints within ``radius`` bits.

    Only fingerprints that agree in a part are compared, tile by tile.  Within
    such a group tiles follow the number of set bits, and two tiles whose
    numbers differ by more than the radius are skipped.  Links of a dense group
    are thinned to those that keep it connected, so their number stays in
    proportion to the fingerprints.  ``prints`` holds distinct values in a
    column ``fingerprint``.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*(batch.column(i) for i in (0, 1))):
                a, b = (x.values.to_numpy(zero_copy_only=False).view(np.uint64) for x in (left, right))
                close = np.bitwise_count(a[:, None] ^ b[None, :]) <= radius
                i, j = np.nonzero(close)
                differ = a[i] != b[j]
                if differ.any():
                    ends = spanning_links(a[i[differ]], b[j[differ]])
                    yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in ends], ["a", "b"])

    order = ["part", "value", "ones", "fingerprint"]
    parts = prints.select("fingerprint", F.bit_count("fingerprint").alias("ones"), F.explode(_parts("fingerprint", radius)).alias("own"))
    tiles = (
        parts.select("own.part", "own.value", "ones", "fingerprint")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_tiles, "part int, value long, fewest int, most int, first long, members array<long>")
        .checkpoint()
    )
    # Pairs are found without the members, which then travel to wherever a pair is compared.
    own, other = (tiles.select("part", "value", *(F.col(c).alias(side + c) for c in TILE_COLUMNS[2:5])) for side in ("own_", "other_"))
    near = (F.col("own_fewest") - F.col("other_most") <= radius) & (F.col("other_fewest") - F.col("own_most") <= radius)
    pairs = own.join(other, ["part", "value"]).where(near & (F.col("own_first") < F.col("other_first")))
    members = lambda side: tiles.select("part", F.col("first").alias(f"{side}_first"), F.col("members").alias(side))
    pairs = pairs.join(members("own"), ["part", "own_first"]).join(members("other"), ["part", "other_first"]).select("own", "other")
    within = tiles.select(F.col("members").alias("own"), F.col("members").alias("other"))
    return within.unionByName(pairs).mapInArrow(compare, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits) and ``component_id`` per row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most
    ``radius`` differing bits.  Texts without a word (null, empty, blank) have
    fingerprint 0 and are linked like any other; a text shorter than a shingle
    is one shingle.  Equal fingerprints are one node, so thousands of copies
    cost as much as one.  Rows that repeat an id each get a row; a null id
    names no component unless all ids in it are null.  An empty table gives an
    empty result.
    """
    work_dir(docs.sparkSession)
    prints = document_fingerprints(docs, shingle, id_col, text_col).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("documents")).checkpoint()
    roots = connected_components(fingerprint_links(distinct, radius).checkpoint())
    linked = distinct.join(roots, distinct.fingerprint == roots.node).select("fingerprint", "root", "first_id")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("smallest_id"))
    linked = linked.join(smallest, "root").select("fingerprint", "smallest_id")
    groups = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest_id", "first_id").alias("component_id")
    )
    # Copies of one text may be a third of all rows. Fingerprints that hold a thousandth or
    # more, so at most a thousand, deal their rows out to several tasks. Slots stay the same
    # when a task runs again, since the rows are read from the checkpoint.
    common = distinct.where(F.col("documents") * COMMON >= distinct.agg(F.sum("documents")).scalar())
    common = F.broadcast(common.select("fingerprint", F.lit(SLOTS).alias("slots")))
    slots = F.coalesce("slots", F.lit(1))
    dealt = prints.withColumn("row", F.monotonically_increasing_id()).join(common, "fingerprint", "left").withColumn("slot", F.col("row") % slots)
    groups = groups.join(common, "fingerprint", "left").withColumn("slot", F.explode(F.sequence(F.lit(0), slots - 1)).alias("slot"))
    return dealt.join(groups, ["fingerprint", "slot"]).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each near-duplicate component.

    It is the one with the smallest id, a null id coming last, and of several
    texts with that id the one with the smallest hash.  Columns are those of
    ``docs``.
    """
    id_and_hash = (F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    # Never null, and different for different texts under one id.
    key = F.struct(F.col(id_col).isNull().alias("without_id"), *id_and_hash)
    groups = near_duplicate_groups(docs.select(key.alias("key"), F.col(text_col).alias("text")), shingle, radius, "key", "text")
    kept = groups.select(F.col("component_id.id").alias("kept_id"), F.col("component_id.text_hash").alias("kept_hash")).distinct()
    packed = docs.select(*id_and_hash, F.struct("*").alias("row"))
    same = packed.id.eqNullSafe(kept.kept_id) & (packed.text_hash == kept.kept_hash)
    # Rows that repeat both the id and the text are copies.
    return packed.join(kept, same, "left_semi").groupBy("id", "text_hash").agg(F.first("row").alias("row")).select("row.*")
