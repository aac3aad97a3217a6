"""Random strings among the texts, and texts that are null."""

from tripcast.llm.secret_scan import find_secrets


def test_null_text_between_long_words(documents):
    rows = documents(["ends in internationalisation", None, "characteristically begins"]).coalesce(1)
    assert [r.secrets for r in find_secrets(rows).orderBy("doc_id").collect()] == [[], [], []]


def test_random_letters_are_secrets_and_names_in_words_are_not(documents):
    # Made-up keys.
    keys = ["kQzXwPvTmBnRsLdFgHjKyWcZ", "qZxWvKjTgBnMrPdLsFhYc2048"]
    names = ["getUserAccountSettingsByIdentifier", "org/apache/hadoop/mapreduce/lib", "MAX_BUFFER_SIZE_DEFAULT", "name-of-the-branch-2020"]
    found = find_secrets(documents([f"see {word} here" for word in keys + names])).orderBy("doc_id").collect()
    spans = [[(s.kind, s.start, s.end) for s in r.secrets] for r in found]
    assert spans == [[("random", 4, 4 + len(k))] for k in keys] + [[]] * len(names)
