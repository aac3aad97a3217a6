"""Sources meet their targets, and the pipeline takes what the mix plans; all texts are made up."""

from collections import Counter

import corpus_pipeline
from tripcast.llm.source_mixing import cycle_weights, mix_sources, take_mix

words = lambda n, name="w": " ".join(f"{name}{i}" for i in range(n))


def test_one_large_document_does_not_keep_a_source_from_its_target(documents):
    for first in range(0, 3000, 1000):
        rows = [(first + i, words(50_000 if i == 7 else 100), "a") for i in range(500)]
        mix = mix_sources(documents(rows), cycle_weights(1), share=1.2).collect()
        assert abs(sum(r.taken for r in mix) - mix[0].target) <= 120
        assert max(r.copies for r in mix) <= 2


def test_mix_takes_repeated_and_missing_ids_as_planned(documents):
    rows = [(i % 7 or None, words(20 + i, f"t{i % 50}"), "ab"[i % 2]) for i in range(120)]
    docs = documents(rows + rows[:10]).selectExpr("*", "text AS copy", "1 AS size", "2 AS copies")
    mixed = take_mix(docs, cycle_weights(2, 1))
    assert mixed.columns == docs.columns
    taken = Counter()
    for r in mixed.collect():
        taken[r.source] += len(r.text.split())
        assert r.copy == r.text and r.size == 1
    sizes = Counter()
    for _, text, source in rows + rows[:10]:
        sizes[source] += len(text.split())
    # The first source can't reach its weight, so it is taken twice and the second fills up.
    total = 1.5 * sum(sizes.values())
    first = min(2 * sizes["a"], total * 2 / 3)
    assert abs(taken["a"] - first) <= 150 and abs(taken["b"] - (total - first)) <= 150


def test_pipeline_keeps_clean_documents_and_drops_copies_and_leaks(spark, tmp_path):
    texts = {i: words(70, f"d{i}x") for i in range(30)}
    passage = words(40, "bench")
    # 100 is a copy of 3; 101 holds a benchmark passage; 102 is too short.
    texts |= {100: texts[3], 101: f"{words(40, 'lead')} {passage} {words(30, 'tail')}", 102: "too short"}
    rows = [(i, t, "a") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(30)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "text", "source"]
    assert {r.doc_id for r in result.collect()} == set(range(30))
