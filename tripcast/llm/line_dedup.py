"""Drop lines that many documents share, leaving each in one document.

Lines are compared by a 128-bit hash of their trimmed, lower-cased form.  The
hashes are range-partitioned and sorted with document and position as further
keys, so a line that fills a third of the corpus spreads over many partitions.
It keeps them: the verdict on a shared line goes to each range that holds the
line, and its places are settled range by range.
The result is a bitmap of kept lines per document, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.config import work_dir
from tripcast.llm.text import BLANKS, ascii_lower

#: Lines in a word of the bitmap.
WORD_BITS = 64


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def keep_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Bitmaps of the lines that stay, for documents that lose a line.

    A line of at least ``min_chars`` characters, found in at least ``min_docs``
    documents, stays only in the largest id that holds it, with all its
    repeats there.  Returns ``doc_id``, ``text_hash`` and ``keep``: an array of
    ``word`` and ``bits``, where bit i of word w stands for line 64 * w + i.
    Words without a dropped line are left out, which keeps bitmaps small.
    A null id counts as no document and never keeps a shared line.
    """
    work_dir(docs.sparkSession)
    lines = docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.posexplode(_lines(text_col)).alias("position", "line")
    )
    key = F.trim(ascii_lower(F.col("line")), F.lit(BLANKS))
    places = (
        lines.select("doc_id", "text_hash", "position", key.alias("key"))
        .where(F.length("key") >= min_chars)
        .select("doc_id", "text_hash", "position", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("hash2"))
    )
    order = ["hash", "hash2", F.col("doc_id").desc(), "position"]
    places = places.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("range", F.spark_partition_id()).checkpoint()
    shared = (
        places.groupBy("hash", "hash2")
        .agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper"), F.min("range").alias("first"), F.max("range").alias("last"))
        .where(F.col("documents") >= min_docs)
        .select("hash", "hash2", "keeper", F.explode(F.sequence("first", "last")).alias("range"))
    )
    dropped = places.join(shared, ["hash", "hash2", "range"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    bit = F.expr(f"shiftleft(1L, cast(position % {WORD_BITS} as int))")
    words = dropped.groupBy("doc_id", "text_hash", F.floor(F.col("position") / WORD_BITS).cast("int").alias("word")).agg(
        F.bitwise_not(F.bit_or(bit)).alias("bits")
    )
    return words.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def _stays(keep: Column, position: Column) -> Column:
    """Whether the bitmap keeps the line at a position."""
    word = F.floor(position / WORD_BITS)
    lost = F.exists(keep, lambda w: (w.word == word) & (F.getbit(w.bits, (position % WORD_BITS).cast("int")) == 0))
    return ~lost


def drop_shared_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All columns of ``docs``, the text without shared lines, in a struct ``row``.

    Also returns ``n_lines`` (before dropping) and ``n_dropped``.  Texts that
    lose no line are unchanged; a null or empty text is one empty line and a
    text that loses all lines becomes empty.  Rows that repeat an id are each
    treated; as documents, they count once.
    """
    bitmaps = keep_bitmaps(docs, min_chars, min_docs, id_col, text_col)
    packed = docs.select(F.struct("*").alias("row"), F.xxhash64(text_col).alias("hash_of_text"))
    same = packed.row[id_col].eqNullSafe(bitmaps.doc_id) & (packed.hash_of_text == bitmaps.text_hash)
    joined = packed.join(bitmaps, same, "left").select("row", "keep", F.col(f"row.`{text_col}`").alias("whole"))
    lines = joined.select("row", "keep", "whole", F.when(F.col("keep").isNotNull(), _lines("whole")).alias("lines"))
    kept = lines.select(
        "row", "whole", "lines", F.filter("lines", lambda line, i: _stays(F.col("keep"), i)).alias("kept")
    )
    breaks = F.octet_length("whole") - F.octet_length(F.replace("whole", F.lit("\n"), F.lit("")))
    text = F.when(F.col("kept").isNull(), F.col("whole")).otherwise(F.array_join("kept", "\n"))
    return kept.select(
        F.col("row").withField(f"`{text_col}`", text).alias("row"),
        (F.coalesce(breaks, F.lit(0)) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).cast("long").alias("n_dropped"),
    )
