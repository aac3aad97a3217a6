"""Find short license notices, also with typing errors.

A notice with at most k errors leaves one of k + 1 pieces of its phrase
intact (the pigeonhole principle).  Exact search for these pieces is fast; only
where one occurs does bounded-error matching check the whole phrase.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.text import map_texts

#: Phrases that are counted exactly, with their labels.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Short notices searched with errors, with their labels.
NOTICES = {
    "all rights reserved": "reserved",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "licensed under the apache license": "apache",
    "licensed under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
    "released into the public domain": "public-domain",
}
#: One error is allowed for so many characters of a phrase.
CHARACTERS_PER_ERROR = 10

#: Bytes of words in lower-cased UTF-8: digits, a-z and everything beyond ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True


@dataclass(frozen=True)
class Notice:
    phrase: str
    label: str

    @property
    def errors(self) -> int:
        return len(self.phrase) // CHARACTERS_PER_ERROR

    @cached_property
    def seeds(self) -> list[tuple[int, bytes]]:
        """Pieces of the phrase with their places; no set of allowed errors touches all."""
        edges = np.linspace(0, len(self.phrase), self.errors + 2).astype(int).tolist()
        return [(a, self.phrase[a:b].encode()) for a, b in zip(edges, edges[1:])]

    @cached_property
    def pattern(self) -> regex.Pattern:
        return regex.compile(b"(?b)(?<= )(?:%s){e<=%d}(?= )" % (self.phrase.encode(), self.errors))

    def find(self, words: bytes) -> list[tuple[int, int, int]]:
        """Start, end and number of errors of each match in blank-separated words."""
        reach, regions = self.errors + 1, []
        for offset, seed in self.seeds:
            at = words.find(seed)
            while at >= 0:
                regions.append((max(at - offset - reach, 0), at - offset + len(self.phrase) + reach))
                at = words.find(seed, at + 1)
        found, end = [], 0
        for start, stop in sorted(regions):
            while match := self.pattern.search(words, max(start, end - 1), min(stop, len(words))):
                found.append((*match.span(), sum(match.fuzzy_counts)))
                end = match.end() + 1
        return found


def plain_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Each text's lower-cased words with one blank around each, and their number."""
    lowered = pc.fill_null(pc.ascii_lower(texts), "").cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"\n".join([*lowered, b""]), np.uint8)
    ends = np.cumsum([len(x) + 1 for x in lowered])
    word = WORD_BYTES[data]
    closing = np.zeros(len(data), bool)
    closing[1:] = word[:-1] & ~word[1:]
    used = word | closing
    plain = np.where(word, data, 32)[used].astype(np.uint8).tobytes()
    at = np.concatenate([[0], np.cumsum(used)[ends - 1]]).tolist()
    counts = np.diff(np.concatenate([[0], np.cumsum(closing)[ends - 1]]))
    return [b" " + plain[a:b] for a, b in zip(at, at[1:])], counts


def exact_places(phrase: str, words: bytes) -> list[int]:
    """Number of the first word of every place where the phrase stands."""
    needle, places, at = b" %s " % phrase.encode(), [], -1
    while (at := words.find(needle, at + 1)) >= 0:
        places.append(words.count(b" ", 0, at))
    return places


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return license notices per row of ``docs``.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (places of the
    exact ``BASE`` phrases, null if none) and their ``base_labels``; ``labels``
    with those of ``NOTICES`` found with errors; ``notices`` (label, first and
    last word, errors); ``score``: 1 less the share of wrong characters in the
    best notice, 0 without one.  Null and empty texts have no words.
    """
    notices = [Notice(phrase, label) for phrase, label in NOTICES.items()]

    def scan(texts: pa.Array) -> list[pa.Array]:
        rows = []
        all_words, counts = plain_words(texts)
        for words in all_words:
            base = {label: exact_places(phrase, words) for phrase, label in BASE.items()}
            places = [p for found in base.values() for p in found]
            spans, score = [], 1.0 if places else 0.0
            for notice in notices:
                for start, end, errors in notice.find(words):
                    first = words.count(b" ", 0, start) - 1
                    spans.append({"label": notice.label, "first_word": first,
                                  "last_word": first + words.count(b" ", start, end), "errors": errors})
                    score = max(score, 1 - errors / len(notice.phrase))
            exact = {label for label, found in base.items() if found}
            rows.append((len(places), min(places, default=None), max(places, default=None), ",".join(sorted(exact)),
                         ",".join(sorted(exact | {s["label"] for s in spans})), spans, score))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), NOTICE_SPANS, pa.float64()]
        return [pa.array(counts, pa.int64()), *(pa.array(list(c), k) for c, k in zip(zip(*rows), kinds))]

    columns = (
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "notices array<struct<label:string,first_word:long,last_word:long,errors:long>>, score double"
    )
    return map_texts(docs, F.col(id_col), text_col, scan, columns)


NOTICE_SPANS = pa.list_(
    pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int64())])
)
