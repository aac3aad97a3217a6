"""Leaks of short, just-over-a-window and reworded passages inside ordinary text."""

import random

import pytest

from tripcast.llm.decontamination import drop_contaminated, find_leaks

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "pu", "ra", "so", "ti") for b in ("ba", "den", "fi", "gor", "hul", "jam", "kes", "lin")]


def passage(rng, length):
    return [rng.choice(WORDS) for _ in range(length)]


@pytest.mark.parametrize("change", ["verbatim", "a word added after every third", "a fifth replaced"])
def test_finds_every_leak_among_words_of_the_benchmark(spark, documents, change):
    # Made-up words; the text around a passage has the same vocabulary as the items.
    rng = random.Random(5)
    items = {i: passage(rng, n) for i, n in enumerate([10, 11, 13, 16, 17, 20, 33, 34, 36, 40, 65, 70] * 3)}
    rows = []
    for i, words in items.items():
        if change == "a word added after every third":
            words = [w for k, word in enumerate(words) for w in ([word, "added"] if k % 3 == 2 else [word])]
        if change == "a fifth replaced":
            words = ["other" if k % 5 == 4 else word for k, word in enumerate(words)]
        text = passage(rng, rng.randrange(100, 140)) + words + passage(rng, 120)
        rows.append((i, " ".join(text), "a"))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents(rows), benchmark).collect()}
    assert {(i, i) for i in items} <= found


def test_only_the_leaking_text_of_an_id_is_dropped(spark, documents):
    rng = random.Random(6)
    leak, *clean = (" ".join(passage(rng, 60)) for _ in range(4))
    docs = documents([(None, leak, "a"), (None, clean[0], "a"), (None, clean[1], "a"), (1, leak, "a"), (1, clean[2], "a")])
    benchmark = spark.createDataFrame([(1, leak)], "item_id long, text string")
    assert sorted(r.text for r in drop_contaminated(docs, benchmark).collect()) == sorted(clean)


def test_similar_windows_give_away_passages_with_half_of_their_words_replaced(spark, documents):
    # Made-up prose: few words are common and most are rare, as in any language.
    rng = random.Random(7)
    ordinary = lambda n: [f"w{int(20000 ** rng.random())}" for _ in range(n)]
    items = {i: (ordinary(n), ordinary(4)) for i, n in enumerate([12, 17, 25, 33, 48, 66] * 10)}
    rows = []
    for i, (question, answer) in items.items():
        replaced = set(rng.sample(range(len(question)), len(question) // 2))
        question = [f"other{k}" if k in replaced else word for k, word in enumerate(question)]
        rows.append((i, " ".join([*ordinary(100 + i), *question, *answer, *ordinary(90)]), "a"))
    rows += [(100 + i, " ".join(ordinary(400)), "a") for i in range(100)]
    texts = [(i, f"{' '.join(question)}. {' '.join(answer)}") for i, (question, answer) in items.items()]
    benchmark = spark.createDataFrame([(i, text.replace(".", " .")) for i, text in texts], "item_id long, text string")
    find = lambda **limits: {(r.doc_id, r.item_id) for r in find_leaks(documents(rows), benchmark, **limits).collect()}
    found = find()
    assert [(doc, item) for doc, item in found if doc != item] == []
    assert len(found) >= 0.9 * len(items)
    # No window is as similar as this, so only counts of words are left.
    assert len(find(cosine=1.1)) < 0.5 * len(items)
