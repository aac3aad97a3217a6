"""Rules for kinds of junk that are rare among the labelled documents."""

import random

from tripcast.llm.quality_rules import FEATURES, learn_rules, verdict


def test_finds_rare_junk_in_a_tail_beside_junk_that_no_rule_fits(spark):
    rng = random.Random(3)
    rows = []
    for i in range(8_000):
        values = dict.fromkeys(FEATURES, 0.0) | {"words": rng.uniform(50, 900), "symbols": rng.uniform(0, 0.1), "marks": rng.uniform(0, 0.1)}
        kind = "symbols" if i < 24 else "marks" if i < 48 else None
        if kind:
            values[kind] = rng.uniform(0.5, 0.6)
        # Bad documents that look like good ones.
        rows.append((i, not kind and i % 400 != 0, *values.values()))
    examples = spark.createDataFrame(rows, ["doc_id", "good", *FEATURES]).coalesce(4)
    kept = examples.where(verdict(learn_rules(examples)))
    assert kept.where("doc_id < 48").count() == 0
    assert kept.where("good").count() > 0.99 * examples.where("good").count()
