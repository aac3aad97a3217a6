"""Find personal data: fixed forms by pattern, further identifiers by context.

Entities of known form are seeds.  The words before them are patterns, such as
"phone: _".  A pattern is trusted as far as the strings that it introduces are,
and a string as far as its patterns are; a few passes over this graph settle
both.  Strings behind trusted patterns are then personal data too, although no
fixed form matches them.  Words without the look of an identifier, such as user
names, are too if identifiers prevail among all that their pattern introduces.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.config import work_dir
from tripcast.llm.text import WORD, byte_class, has_run, lower_words, map_texts, text_bytes

# An address begins where the characters before its "@" do, so only what follows is a pattern.
BEFORE_AT = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
AFTER_AT = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++")
# A match can only begin at the first digit of a run; trying the others would take the square of its length.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORDS = re.compile(WORD)
KINDS = ("email", "ip", "card", "phone")

#: Groups of digits joined by single blanks, hyphens or brackets, or a string without the punctuation around it.
CANDIDATE = re.compile(
    r"(?<![^\s\"'(<\[])(?:"
    r"\(?[A-Z]{0,4}[0-9]+\)?(?:(?:[\x20-]|(?<=\)))\(?(?:[A-Z]{4}[\x20-])?[0-9]+\)?)+(?![A-Za-z0-9@])"
    r"|[A-Za-z0-9+][^\s\"'<>()\[\]]*[A-Za-z0-9])"
)
OPENING, AROUND = "\"'(<[", "\"'()<>[].,;:!?"
#: Digits that make a string an identifier.
DIGITS_MIN = 5
PASSES = 3


def passes_luhn(digits: str) -> bool:
    """Check digit of card numbers: every second digit from the right counts double."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_ip(text: str) -> bool:
    """Whether no part is above 255, however many zeros it begins with."""
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in text.split(".")))


def _emails(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right; each begins behind the one before or the last other character."""
    found, end = [], 0
    for m in AFTER_AT.finditer(text):
        before = max(end, text.rfind("@", end, m.start()) + 1)
        start = before + len(text[before : m.start()].rstrip(BEFORE_AT))
        if start < m.start():
            found.append((start, m.end()))
            end = m.end()
    return found


def known_entities(text: str, has_digit: bool = True) -> list[tuple[str, int, int]]:
    """Entities of fixed form in one text, by kind, then from left to right."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    if has_digit:
        found += [("ip", *m.span()) for m in IP.finditer(text) if _is_ip(m[0])]
        found += [("card", *m.span()) for m in CARD.finditer(text) if _is_card(m[0])]
        if "+" in text:
            found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _contexts(text: str, start: int, end_before: int) -> list[str]:
    """The last word and the last two words before a place.

    Inside a word, only what stands behind the string found before it counts.
    """
    between = text[end_before:start]
    if end_before and not any(map(str.isspace, between)):
        return [between.lower()] if between.rstrip(OPENING) else []
    place, before = start, []
    # Only the first word of a piece can be cut, so a third one makes the last two whole.
    while len(before) < 3 and place:
        place = max(0, start - 2 * max(start - place, 32))
        before = text[place:start].lower().rstrip(OPENING).split()
    return [" ".join(before[-n:]) for n in (1, 2) if len(before) >= n]


def _like_identifier(text: str) -> bool:
    return "@" in text or len(_digits(text)) >= DIGITS_MIN


def _identifiers(text: str, entities: list[tuple[str, int, int]]) -> list[dict]:
    """Seeds, and strings like identifiers that no seed overlaps, with their contexts."""
    found = [{"kind": k, "start": a, "end": b} for k, a, b in entities]
    place = 0
    for a, b in [*sorted((a, b) for _, a, b in entities), (len(text), len(text))]:
        for m in CANDIDATE.finditer(text, place, max(a, place)):
            if _like_identifier(m[0]):
                found.append({"kind": None, "start": m.start(), "end": m.end()})
        place = max(place, b)
    end, contexts = 0, []
    for one in sorted(found, key=lambda f: f["start"]):
        if one["start"] >= end:
            contexts = _contexts(text, one["start"], end)
        one |= {"value": text[one["start"] : one["end"]], "contexts": contexts}
        end = max(end, one["end"])
    return found


def trusted_patterns(occurrences: DataFrame, least_trust: float, least_seeds: int) -> DataFrame:
    """Patterns worth following: ``pattern`` and the ``kind`` that it introduces.

    ``occurrences`` has ``kind`` (null where unknown), ``value`` and
    ``contexts``.  Each pair of pattern and value is one edge of the graph,
    however often it occurs, so neither copies nor a frequent value weigh more.
    """
    edges = occurrences.select(F.explode("contexts").alias("pattern"), "value").distinct().checkpoint()
    seeds = occurrences.where("kind is not null").select("value", "kind").distinct().withColumn("trust", F.lit(1.0)).checkpoint()
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("values"))
    trust = seeds
    for last in [False] * (PASSES - 1) + [True]:
        patterns = (
            edges.join(trust, "value").groupBy("pattern", "kind")
            .agg(F.sum("trust").alias("trust"), F.count_if(F.col("trust") == 1).alias("seeds"))
            .join(sizes, "pattern")
            .select("pattern", "kind", "seeds", (F.col("trust") / F.col("values")).alias("trust"))
            .checkpoint()
        )
        if not last:
            # A string that one doubtful pattern introduces stays doubtful.
            learned = edges.join(patterns, "pattern").groupBy("value", "kind").agg((F.avg("trust") * 0.9).alias("trust"))
            trust = learned.join(seeds.select("value").distinct(), "value", "left_anti").unionByName(seeds)
    trusted = patterns.where((F.col("trust") >= least_trust) & (F.col("seeds") >= least_seeds))
    return trusted.join(sizes, "pattern").select("pattern", F.col("kind").alias("pattern_kind"), "values").checkpoint()


def plain_words(docs: DataFrame, key: Column, text_col: str, patterns: DataFrame, least_trust: float) -> DataFrame:
    """Words behind patterns that introduce identifiers for the most part.

    Returns ``doc_id``, ``start``, ``end`` and ``pattern``.  Of the different
    strings behind such a pattern, identifiers make up ``least_trust`` or more.
    Patterns are one or two words that introduce several seeds, so they come to
    the driver.
    """
    room = {r.pattern: r["values"] * (1 / least_trust - 1) for r in patterns.select("pattern", "values").distinct().collect()}
    seen: dict[str, set[str]] = {pattern: set() for pattern in room}

    def scan(texts: pa.Array) -> list[pa.Array]:
        # A pattern with too many other words here has too many in all documents.
        last = pa.array({p.split()[-1] for p, words in seen.items() if len(words) <= room[p]}, pa.string())
        words, counts = lower_words(texts)
        words = pc.utf8_lower(words)
        hits = np.flatnonzero(pc.is_in(words, last).to_numpy(zero_copy_only=False))
        ends = np.cumsum(counts)
        owners = np.searchsorted(ends, hits, side="right")
        rows: list[list[dict]] = [[] for _ in texts]
        spans, current = [], -1
        for at, owner in zip((hits - (ends - counts)[owners]).tolist(), owners.tolist()):
            if owner != current:
                text, current = texts[owner].as_py(), owner
                spans = [m.span() for m in WORDS.finditer(text)]
            if at + 1 == len(spans):
                continue
            one = text[slice(*spans[at])].lower()
            two = f"{text[slice(*spans[at - 1])].lower()} {one}" if at else one
            alive = [p for p in {one, two} if p in room and len(seen[p]) <= room[p]]
            start, end = spans[at + 1]
            value = text[start:end].strip(AROUND)
            if alive and value and not _begins_identifier(text, start, end):
                start = text.index(value, start)
                for pattern in alive:
                    seen[pattern].add(value)
                    rows[owner].append({"pattern": pattern, "value": value, "start": start, "end": start + len(value)})
        return [pa.array(rows, FOLLOWERS)]

    columns = "found array<struct<pattern:string,value:string,start:long,end:long>>"
    found = map_texts(docs, key, text_col, scan, columns).select("doc_id", F.explode("found").alias("one")).select("doc_id", "one.*").checkpoint()
    others = found.groupBy("pattern").agg(F.count_distinct("value").alias("others"))
    rooms = patterns.groupBy("pattern").agg((F.max("values") * (1 / least_trust - 1)).alias("room"))
    specific = others.join(rooms, "pattern").where("others <= room").select("pattern")
    return found.join(F.broadcast(specific), "pattern").select("doc_id", "start", "end", "pattern")


def _begins_identifier(text: str, start: int, end: int) -> bool:
    """Whether an identifier begins in a word, wherever it ends."""
    word = text[start:end]
    if not re.search("[0-9@]", word):
        return False
    begins = [start, *(start + m.end() for m in re.finditer(r"[\"'(<\[]", word))]
    candidates = (CANDIDATE.match(text, place) for place in begins)
    phone = PHONE.match(text, start + word.find("+")) if "+" in word else None
    return any(m and _like_identifier(m[0]) for m in candidates) or bool(phone and 9 <= len(_digits(phone[0])) <= 15) or bool(known_entities(word))


def find_personal_data(
    docs: DataFrame, least_trust: float = 0.6, least_seeds: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id`` and ``entities`` per row: an array of ``kind``, ``start``, ``end`` and ``known``.

    Positions count code points, ends are exclusive, order is by kind as in
    ``KINDS``, then start.  ``known`` marks entities of fixed form; others
    stand behind a pattern trusted by ``least_trust`` that introduces at least
    ``least_seeds`` different seeds (see ``plain_words`` for words).  Null and empty texts have none; rows that
    repeat an id are each searched.
    """
    work_dir(docs.sparkSession)
    digits = byte_class("0123456789")

    def scan(texts: pa.Array) -> list[pa.Array]:
        with_digit = has_run(*text_bytes(texts), digits, 1)
        rows = []
        for text, has_digit in zip(texts.to_pylist(), with_digit):
            rows.append(_identifiers(text, known_entities(text, has_digit)) if text and (has_digit or "@" in text) else [])
        return [pa.array(rows, FOUND)]

    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    columns = "found array<struct<kind:string,start:long,end:long,value:string,contexts:array<string>>>"
    scanned = map_texts(docs, key, text_col, scan, columns).checkpoint()
    occurrences = scanned.select("doc_id", F.explode("found").alias("one")).select("doc_id", "one.*")
    patterns = trusted_patterns(occurrences, least_trust, least_seeds)
    new = (
        occurrences.where("kind is null").select("doc_id", "start", "end", F.explode("contexts").alias("pattern"))
        .unionByName(plain_words(docs, key, text_col, patterns, least_trust))
        .join(patterns, "pattern")
        .groupBy("doc_id", "start", "end").agg(F.min("pattern_kind").alias("kind"))
        .groupBy(F.col("doc_id").alias("new_id"))
        .agg(F.collect_list(F.struct("kind", "start", "end", F.lit(False).alias("known"))).alias("new"))
    )
    same = (scanned.doc_id.id.eqNullSafe(new.new_id.id)) & (scanned.doc_id.text_hash == new.new_id.text_hash)
    seeds = F.filter("found", lambda e: e.kind.isNotNull())
    spans = F.transform(seeds, lambda e: F.struct(e.kind.alias("kind"), e.start.alias("start"), e.end.alias("end"), F.lit(True).alias("known")))
    order = F.array(*map(F.lit, KINDS))
    ranked = F.transform(
        F.concat(spans, F.coalesce("new", F.array().cast("array<struct<kind:string,start:long,end:long,known:boolean>>"))),
        lambda e: F.struct(F.array_position(order, e.kind).alias("rank"), e.start.alias("start"), e.alias("entity")),
    )
    return scanned.join(new, same, "left").select(
        F.col("doc_id.id").alias("doc_id"), F.transform(F.sort_array(ranked), lambda e: e.entity).alias("entities")
    )


FOLLOWERS = pa.list_(pa.struct([("pattern", pa.string()), ("value", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
FOUND = pa.list_(pa.struct([
    ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()), ("contexts", pa.list_(pa.string())),
]))
