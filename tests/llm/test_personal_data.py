"""Identifiers without a fixed form, found by the words before them."""

from tripcast.llm.personal_data import find_personal_data


def test_finds_grouped_digits_and_user_names_behind_learned_patterns(documents):
    # Made-up numbers, addresses and names.
    known = [f"please phone: +1 555 010 {1000 + i} today" for i in range(12)] + [f"the login: user{i}@example.com works" for i in range(12)]
    new = {"phone: ": ["555 123 4567", "(555) 123-4567", "DE89 3704 0044 0532 0130 00"], "login: ": ["marvin", "trillian"]}
    texts = [(f"our {pattern}{value} is new", value) for pattern, values in new.items() for value in values]
    plain = ["please call today", "the works are new"]
    found = find_personal_data(documents(known + [t for t, _ in texts] + plain)).orderBy("doc_id").collect()
    spans = [[(e.start, e.end) for e in r.entities] for r in found[len(known) :]]
    assert spans == [[(t.index(v), t.index(v) + len(v))] for t, v in texts] + [[], []]


def test_long_unbroken_strings_take_no_longer_than_others(documents):
    # Made-up runs; comparing each start with the rest would take hours.
    million = 10**6
    texts = ["1" * million, "a" * million + "@", "1.2." * (million // 4), "a@b.c" + "d" * million, "+" + "5" * million, "00000000001.2.3.4 1.2.3.0256"]
    found = find_personal_data(documents(texts)).orderBy("doc_id").collect()
    counts = [len([e for e in r.entities if e.known]) for r in found]
    assert counts == [0, 0, million // 8, 1, 0, 1]


def test_follows_words_in_other_scripts_and_whatever_their_length(documents):
    # Made-up addresses and names behind upper-case and very long words.
    for before in ("TÉLÉPHONE:", "x" * 90 + " key:"):
        known = [f"le {before} user{i}@example.com va" for i in range(12)]
        new = f"le {before} marvin va"
        found = find_personal_data(documents([*known, new])).orderBy("doc_id").collect()[-1].entities
        assert [(e.start, e.end) for e in found] == [(new.index("marvin"), new.index("marvin") + 6)]
