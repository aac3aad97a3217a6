"""Plain Python versions of what the operators must return exactly."""

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return (text or "").translate(LOWER)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def shared_lines(rows, min_chars=40, min_docs=5):
    key = lambda line: lower(line).strip(" \t\n\x0b\x0c\r")
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        gone = lambda k: len(k) >= min_chars and len(holders[k]) >= min_docs and doc_id != max(holders[k])
        kept = [line for line in lines if not gone(key(line))]
        result.append((doc_id, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    return result


def fingerprint(text):
    words = WORD.findall(lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_duplicates(rows, radius=2):
    prints = [fingerprint(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                root[find(i)] = find(j)
    smallest = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        smallest[find(i)].append(doc_id)
    return [(doc_id, f"{prints[i]:016x}", min(smallest[find(i)])) for i, (doc_id, _) in enumerate(rows)]


def license_base(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    places, labels = [], set()
    for phrase, label in phrases.items():
        parts = phrase.split()
        found = [i for i in range(len(words)) if words[i : i + len(parts)] == parts]
        places += found
        labels |= {label} if found else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def secrets(text):
    text = text or ""
    assign = r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    kinds = Counter(k for _, k, _ in found)
    return kinds[0], kinds[1], kinds[2], sha(",".join(s for *_, s in sorted(found)))


def personal_data(text):
    text = text or ""
    digits = lambda s: [int(c) for c in s if c in "0123456789"]

    def luhn(numbers):
        return sum(n if i % 2 == 0 else (2 * n if n < 5 else 2 * n - 9) for i, n in enumerate(reversed(numbers))) % 10 == 0

    tests = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    found = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text) if good(m[0])] for k, (p, good) in tests.items()}
    return *map(len, found.values()), sha(",".join(s for spans in found.values() for s in spans))


def quality_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def base_scores(rows, held_out):
    import math

    tokens = [[*WORD.findall(lower(text)), "\n"] for _, text in rows]
    counts = Counter(t for own, out in zip(tokens, held_out) if not out for t in own)
    n, v = sum(counts.values()), len(counts)
    return [(len(own), sum(counts[t] > 0 for t in own), n, sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own)) for own in tokens]
