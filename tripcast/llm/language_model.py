"""Score texts with a word-pair language model trained on the corpus itself.

The model is an automaton.  Its states are the words of the training texts; an
arc leads from a word to each word seen after it, and a failure arc leads back
to the root, from where every word can be reached.  All arcs carry log
probabilities, so one pass over a text from left to right adds up its score.

The whole automaton is as large as the corpus, so no task holds it.  Documents
are dealt into blocks; each block asks the shards of the count table for the
words and pairs that it holds, and builds the part of the automaton that its
own texts can visit.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isnan

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.llm.text import lower_words

#: Hash of the token that ends each text; no word contains a line feed.
END = xxhash.xxh64_intdigest("\n")
#: Weight of the single-word model in each state, in words seen.
PRIOR = 20.0

Parts = tuple[np.ndarray, np.ndarray]


@dataclass
class Block:
    """Tokens of a block's texts as small numbers, with their 64-bit keys.

    ``tokens`` holds all texts one after another, each closed by the end token.
    A pair is a token and the one before it; a text's first word follows an
    end token.  ``word_keys`` and ``pair_keys`` are sorted and distinct, so any
    task derives the same order from the same texts.
    """

    tokens: np.ndarray
    ends: np.ndarray
    pairs: np.ndarray
    word_keys: np.ndarray
    pair_keys: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Block:
        words, counts = lower_words(texts)
        coded = words.dictionary_encode()
        hashes = [xxhash.xxh64_intdigest(word) for word in coded.dictionary.to_pylist()]
        word_keys, ranks = np.unique(np.array([*hashes, END], np.uint64), return_inverse=True)
        ends = np.cumsum(counts + 1)
        tokens = np.full(len(words) + len(counts), ranks[-1])
        inside = np.ones(len(tokens), bool)
        inside[ends - 1] = False
        tokens[inside] = ranks[coded.indices.to_numpy(zero_copy_only=False)]
        before = np.concatenate([ranks[-1:], tokens[:-1]])
        pair_keys, pairs = np.unique(_pair_key(word_keys[before], word_keys[tokens]), return_inverse=True)
        return cls(tokens.astype(np.int32), ends, pairs.astype(np.int32), word_keys, pair_keys)

    def counts(self, train: np.ndarray) -> Parts:
        """How often each word and each pair occurs in the training texts."""
        weights = np.repeat(train, np.diff(self.ends, prepend=0))
        count = lambda codes, keys: np.bincount(codes, weights, len(keys)).astype(np.int64)
        return count(self.tokens, self.word_keys), count(self.pairs, self.pair_keys)


def _pair_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One well-mixed 64-bit key for two, dependent on their order."""
    key = before * np.uint64(0x9E3779B97F4A7C15) + word
    key = (key ^ (key >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return key ^ (key >> np.uint64(29))


def _cuts(keys: np.ndarray, shards: int) -> list[int]:
    """Where each shard's range of the key space begins in sorted keys."""
    shard = ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
    return np.searchsorted(shard, np.arange(shards + 1)).tolist()


def _totals(keys: list[bytes], counts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Corpus totals in the order of each block's keys, and one per distinct key."""
    _, place = np.unique(np.frombuffer(b"".join(keys), np.uint64), return_inverse=True)
    totals = np.bincount(place, np.frombuffer(b"".join(counts), np.int64)).astype(np.int64) if len(place) else place
    ends = np.cumsum([len(k) // 8 for k in keys])
    return [part.tobytes() for part in np.split(totals[place], ends[:-1])], totals


class Automaton:
    """The part of the model that one block's texts can visit.

    An arc has the number of its pair in the block, so that arcs fit a flat
    array; pairs that training lacks have no arc (``nan``).
    """

    def __init__(self, block: Block, word_counts: np.ndarray, pair_counts: np.ndarray, tokens: int, kinds: int):
        share = (word_counts + 0.5) / (tokens + 0.5 * (kinds + 1))
        self.root = np.log10(share)
        self.failure = np.log10(PRIOR / (word_counts + PRIOR)).tolist()
        self.base = self.root.tolist()
        self.start = int(np.searchsorted(block.word_keys, np.uint64(END)))
        seen = np.flatnonzero(pair_counts)
        _, first = np.unique(block.pairs, return_index=True)
        word = block.tokens[first[seen]]
        before = np.where(first[seen] > 0, block.tokens[first[seen] - 1], self.start)
        self.arcs = np.full(len(pair_counts), np.nan)
        self.arcs[seen] = np.log10((pair_counts[seen] + PRIOR * share[word]) / (word_counts[before] + PRIOR))

    def score(self, tokens: np.ndarray, pairs: np.ndarray) -> float:
        """Log probability of a text: follow arcs, or fail to the root and go on from there."""
        total, state = 0.0, self.start
        for token, arc in zip(tokens.tolist(), self.arcs[pairs].tolist()):
            total += self.failure[state] + self.base[token] if isnan(arc) else arc
            state = token
        return total


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row of ``docs``, learning from those where ``held_out`` is false.

    ``held_out`` is an expression over ``doc_id``.  Returns ``doc_id``,
    ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (seen in
    training), ``train_tokens``, ``base_score`` (words on their own, add-half
    smoothing) and ``score`` (the automaton), both log10 probabilities.  Null
    and empty texts are one end token.  Rows that repeat an id are texts like
    any other.  Blocks and shards number ``spark.sql.shuffle.partitions``,
    which should grow with the input.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    source = source.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    blocks = source.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int"))

    def ask(table: pa.Table) -> pa.Table:
        """One row per shard: this block's keys there and their training counts."""
        block = Block.of(table["text"].combine_chunks())
        words, pairs = block.counts(~table["held_out"].to_numpy())
        columns = []
        for keys, counts in ((block.word_keys, words), (block.pair_keys, pairs)):
            cuts = _cuts(keys, parts)
            columns += [[x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])] for x in (keys, counts)]
        number = table["block"][0].as_py()
        return pa.table([pa.array(range(parts), pa.int32()), pa.array([number] * parts, pa.int32()),
                         *(pa.array(c, pa.binary()) for c in columns)], ASKED)

    def answer(table: pa.Table) -> pa.Table:
        """Totals for each block, and this shard's share of all tokens and kinds."""
        words, totals = _totals(*(table[c].to_pylist() for c in ("words", "word_counts")))
        pairs, _ = _totals(*(table[c].to_pylist() for c in ("pairs", "pair_counts")))
        n = len(words)
        return pa.table([table["block"], table["shard"], pa.array(words, pa.binary()), pa.array(pairs, pa.binary()),
                         pa.array([int(totals.sum())] * n, pa.int64()), pa.array([int(np.count_nonzero(totals))] * n, pa.int64())], ANSWERED)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("shard")
        block = Block.of(texts["text"].combine_chunks())
        words, pairs = (np.frombuffer(b"".join(answers[c].to_pylist()), np.int64) for c in ("words", "pairs"))
        tokens, kinds = (sum(answers[c].to_pylist()) for c in ("tokens", "kinds"))
        model = Automaton(block, words, pairs, tokens, kinds)
        starts = np.concatenate([[0], block.ends[:-1]])
        scores = [model.score(block.tokens[a:b], block.pairs[a:b]) for a, b in zip(starts.tolist(), block.ends.tolist())]
        summed = lambda values: np.add.reduceat(values[block.tokens], starts)
        return pa.table([texts["doc_id"], texts["held_out"], pa.array(block.ends - starts, pa.int64()),
                         pa.array(summed((words > 0).astype(np.int64))), pa.array([tokens] * len(scores), pa.int64()),
                         pa.array(summed(model.root)), pa.array(scores, pa.float64())], scored.names)

    asked = blocks.groupBy("block").applyInArrow(
        ask, "shard int, block int, words binary, word_counts binary, pairs binary, pair_counts binary"
    )
    answered = asked.groupBy("shard").applyInArrow(
        answer, "block int, shard int, words binary, pairs binary, tokens long, kinds long"
    )
    scored = T.StructType([source.schema["doc_id"], *T.StructType.fromDDL(
        "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")])
    return blocks.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(score, scored)


ASKED = ["shard", "block", "words", "word_counts", "pairs", "pair_counts"]
ANSWERED = ["block", "shard", "words", "pairs", "tokens", "kinds"]
