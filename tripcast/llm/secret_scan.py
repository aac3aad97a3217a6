"""Find secrets: known forms by pattern, and random strings by token efficiency.

A byte-pair vocabulary packs ordinary words into few tokens.  Random strings
don't pack, so few characters per token give them away, whatever their form.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.text import SPANS, byte_class, has_run, map_texts, text_bytes

Span = tuple[str, int, int]

#: Assignments such as ``api_key = "..."``; letters match in either case.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
ASSIGN_MIN, ACCESS_MIN, HEX_MIN = 6, 20, 24
KINDS = ("assign", "access", "hex", "random")

DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
STRING_CHARACTERS = DIGITS + LOWER + LOWER.upper() + "+/_=-"
STRING_MIN = 20
STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Digests by their length in hexadecimal digits: MD5, SHA-1, SHA-224, SHA-256, SHA-384, SHA-512.
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
IDENTIFIER = re.compile(
    r"[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}"  # UUID
    r"|[0-9+/_=-]+"  # numbers, dates, rulers
)
#: The vocabulary's way to cut text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def vocabulary(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def known_forms(text: str, may_have_hex: bool = True) -> list[Span]:
    """Spans of known forms in one text, per kind from left to right."""
    found: list[Span] = []
    if ("=" in text or ":" in text) and any(word in text.lower() for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_MIN]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_MIN]
    if may_have_hex:
        found += [("hex", *m.span()) for m in HEX.finditer(text) if len(m[0]) >= HEX_MIN]
    return found


def random_strings(text: str, tokens: tiktoken.Encoding, efficiency: float) -> list[Span]:
    """Spans of strings with fewer than ``efficiency`` characters per token.

    Digests and identifiers are random by nature and are passed over.
    """
    found = []
    for m in STRING.finditer(text):
        string = m[0]
        digest = len(string) in DIGEST_LENGTHS and re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", string)
        if not digest and not IDENTIFIER.fullmatch(string) and len(string) < efficiency * len(tokens.encode_ordinary(string)):
            found.append(("random", *m.span()))
    return found


def find_secrets(
    docs: DataFrame, vocabulary_path: str | None = None, efficiency: float = 2.0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` per row: an array of ``kind``, ``start``, ``end`` and ``known``.

    Positions count code points, ends are exclusive, order is by start, then
    by kind as in ``KINDS``.  ``known`` marks the forms found by pattern;
    random strings are added where no known form overlaps them.  Null and
    empty texts have none.  ``vocabulary_path`` is a rank file that every
    executor can open; by default ``byte_bpe_50k.tiktoken`` in the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    hex_bytes, string_bytes = byte_class(DIGITS + "abcdef"), byte_class(STRING_CHARACTERS)

    def scan(texts: pa.Array) -> list[pa.Array]:
        path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        data, starts = text_bytes(texts)
        hexes = has_run(data, starts, hex_bytes, HEX_MIN)
        strings = has_run(data, starts, string_bytes, STRING_MIN)
        rows = []
        for text, may_have_hex, may_have_string in zip(texts.to_pylist(), hexes, strings):
            spans = known_forms(text or "", may_have_hex)
            random = random_strings(text or "", vocabulary(path), efficiency) if may_have_string else []
            free = [s for s in random if all(s[2] <= k[1] or k[2] <= s[1] for k in spans)]
            marked = [(*s, True) for s in spans] + [(*s, False) for s in free]
            marked.sort(key=lambda s: (s[1], KINDS.index(s[0])))
            rows.append([dict(zip(("kind", "start", "end", "known"), s)) for s in marked])
        return [pa.array(rows, SPANS)]

    return map_texts(docs, F.col(id_col), text_col, scan, "secrets array<struct<kind:string,start:long,end:long,known:boolean>>")
