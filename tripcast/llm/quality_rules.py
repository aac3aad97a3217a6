"""Keep or reject documents by a decision list learned from labelled statistics.

Rules such as "capitals > 0.4 and repeats > 0.2" are grown and pruned one after
another; each covers bad documents that earlier rules left.  The finished list
is one ordered Spark conditional expression that a person can read and edit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.config import work_dir
from tripcast.llm.text import WORD

SYMBOLS = "[#*$%&|<>]"
#: Cut points tried for each statistic, at equal shares of the documents that a growing rule covers.
CUTS = 40
#: A rule must be right this often on documents it wasn't grown on.
PRECISION = 0.9
#: Fewest bad documents that justify a rule.
SUPPORT = 3

#: Statistics that rules may test, from the counts of ``text_statistics``.
FEATURES = {
    "words": "cast(n_words as double)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "marks": "n_marks / greatest(word_chars, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
}


def text_statistics(docs: DataFrame, carried: Column, text_col: str = "text") -> DataFrame:
    """Counts per row of ``docs`` beside one ``carried`` column; a null text counts as empty.

    ``n_repeat_words`` counts the words in three-word windows found twice or
    more in the text.  Windows are compared by a 64-bit hash; only texts that
    repeat one are sorted to find where.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = docs.select(
        carried.alias("carried"), text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words")
    )
    window = lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))
    full_lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    counted = words.select(
        "carried",
        F.size("words").cast("long").alias("n_words"),
        F.array_join("words", "").alias("chars"),
        F.transform(full_lines, lambda line: F.xxhash64(line)).alias("lines"),
        F.transform(F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))), window).alias("windows"),
    )
    ordered = F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    lengths = counted.select(
        "carried",
        "n_words",
        F.length("chars").cast("long").alias("word_chars"),
        *(
            (F.length("chars") - F.length(F.regexp_replace("chars", pattern, ""))).cast("long").alias(name)
            for name, pattern in (("n_symbols", SYMBOLS), ("n_capitals", "[A-Z]"), ("n_marks", "[!?]"))
        ),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(repeats, ordered).alias("ordered"),
    )
    same = lambda x, i: F.coalesce(x == F.get("ordered", i)["hash"], F.lit(False))
    twice = F.filter("ordered", lambda w, i: same(w["hash"], i - 1) | same(w["hash"], i + 1))
    covered = F.flatten(F.transform(twice, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))
    repeated = F.coalesce(F.size(F.array_distinct(covered)), F.lit(0))
    return lengths.withColumn("n_repeat_words", F.when(F.col("ordered").isNull(), 0).otherwise(repeated).cast("long")).drop("ordered")


def with_features(statistics: DataFrame) -> DataFrame:
    return statistics.withColumns({name: F.expr(rule) for name, rule in FEATURES.items()})


@dataclass(frozen=True)
class Test:
    """One threshold test of a rule."""

    feature: str
    above: bool
    cut: float

    def condition(self) -> Column:
        return F.col(self.feature) > self.cut if self.above else F.col(self.feature) <= self.cut


Rule = list[Test]


def _holds(rule: Rule) -> Column:
    return reduce(and_, (t.condition() for t in rule), F.lit(True))


def verdict(rules: list[Rule]) -> Column:
    """The ordered conditional: false at the first rule that holds, else true."""
    result = F
    for rule in rules:
        result = result.when(_holds(rule), False)
    return result.otherwise(True) if rules else F.lit(True)


def learn_rules(examples: DataFrame) -> list[Rule]:
    """Learn rules that reject bad documents.

    ``examples`` has the features and a boolean ``good`` (null rows are
    ignored).  Two thirds of them grow each rule, the rest prune it.  The bad
    documents of a rule that isn't precise enough are set aside, and learning
    ends when no rule can be grown.  Only counts per feature and cut point come
    to the driver.  Without bad examples the list is empty and everything is
    kept.
    """
    work_dir(examples.sparkSession)
    names = list(FEATURES)
    grow = F.pmod(F.xxhash64(F.lit("grow"), "doc_id"), F.lit(3)) > 0
    left = examples.where("good is not null").select("good", grow.alias("grow"), *names).checkpoint()
    rules: list[Rule] = []
    while grown := _grown(left, names):
        rule = _pruned(left, grown)
        if rule:
            rules.append(rule)
            left = left.where(~_holds(rule))
        else:
            # Good documents stay, as later rules must spare them too.
            left = left.where(F.col("good") | ~_holds(grown))
    return rules


def _grown(left: DataFrame, names: list[str]) -> Rule:
    """Add the test that gains most until no good document is covered or nothing gains.

    Cut points are set anew among the documents that the rule covers so far, so
    further tests of a statistic move its threshold inside a bin or a tail.
    """
    shares = F.array(*(F.lit(i / CUTS) for i in range(CUTS + 1)))
    rule: Rule = []
    while True:
        covered = left.where(F.col("grow") & _holds(rule))
        found = covered.agg(*(F.percentile_approx(name, shares, 10_000).alias(name) for name in names)).first()
        values = {name: sorted(set(found[name] or [])) for name in names}
        middles = {name: {(a + b) / 2 for a, b in pairwise(values[name])} for name in names}
        cuts = {name: sorted(middles[name].union(values[name])) for name in names}
        # The number of cut points below a value says which tests it passes.
        below = lambda name: F.size(F.filter(F.array(*map(F.lit, cuts[name])), lambda cut: cut < F.col(name))) if cuts[name] else F.lit(0)
        counts = (
            covered.select("good", F.explode(F.array(*(F.struct(F.lit(i).alias("feature"), below(name).alias("bin")) for i, name in enumerate(names)))).alias("at"))
            .groupBy("at.feature", "at.bin")
            .agg(F.count_if(~F.col("good")).alias("bad"), F.count_if("good").alias("good"))
            .collect()
        )
        all_bad, all_good = (sum(r[k] for r in counts if r.feature == 0) for k in ("bad", "good"))
        if all_bad < SUPPORT or not all_good:
            return rule if all_bad >= SUPPORT else []
        before = math.log2(all_bad / (all_bad + all_good))
        best, gain = None, 0.0
        for i, name in enumerate(names):
            rows = [r for r in counts if r.feature == i]
            # Of equal cuts, one between two values suits unseen documents better.
            for k, cut in sorted(enumerate(cuts[name]), key=lambda c: c[1] not in middles[name]):
                bad, good = (sum(r[c] for r in rows if r.bin > k) for c in ("bad", "good"))
                for above, b, g in ((True, bad, good), (False, all_bad - bad, all_good - good)):
                    if b >= SUPPORT and (won := b * (math.log2(b / (b + g)) - before)) > gain + 1e-9:
                        best, gain = Test(name, above, cut), won
        if best is None:
            return rule
        rule = [*rule, best]


def _pruned(left: DataFrame, rule: Rule) -> Rule:
    """The shortest beginning of the rule that is best on the pruning documents."""
    if not rule:
        return []
    heads = [rule[:n] for n in range(1, len(rule) + 1)]
    sums = [f(_holds(h) & test).alias(f"{name}{n}") for n, h in enumerate(heads) for name, test, f in (
        ("bad", ~F.col("good"), F.count_if), ("good", F.col("good"), F.count_if))]
    seen = left.where(~F.col("grow")).agg(*sums).first()
    value = lambda n: (seen[f"bad{n}"] - seen[f"good{n}"]) / max(seen[f"bad{n}"] + seen[f"good{n}"], 1)
    best = max(range(len(heads)), key=lambda n: (value(n), -n))
    bad, good = seen[f"bad{best}"], seen[f"good{best}"]
    return heads[best] if bad and bad >= PRECISION * (bad + good) else []


def _verdicts(docs: DataFrame, labels: DataFrame, min_words: int, max_repeated: float, id_col: str, text_col: str) -> DataFrame:
    """Statistics, ``base_failed`` and ``kept`` per row, with its ``doc_id`` and ``text_hash``."""
    work_dir(docs.sparkSession)
    key = F.struct(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"))
    # Stored, since a filter on these columns would otherwise repeat their work.
    statistics = text_statistics(docs, key, text_col).select("carried.*", "*").drop("carried").checkpoint()
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    judged = with_features(statistics).withColumn("base_failed", failed)
    # Rules learn from the documents that the base rules leave.
    marks = labels.select(F.col("doc_id").alias("labelled_id"), (F.col("quality") == 1).alias("good"))
    rules = learn_rules(judged.where("not base_failed").join(marks, judged.doc_id == marks.labelled_id))
    return judged.withColumn("kept", ~F.col("base_failed") & verdict(rules)).drop(*FEATURES)


def judge_documents(
    docs: DataFrame, labels: DataFrame, min_words: int = 50, max_repeated: float = 0.5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Statistics and verdict per row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  ``base_failed``
    marks texts of fewer than ``min_words`` words or with over
    ``max_repeated`` of their words in repeated windows; ``kept`` is false for
    those and for texts that a learned rule rejects.  Rows that repeat an id
    get a row each.  An empty table gives an empty result.
    """
    return _verdicts(docs, labels, min_words, max_repeated, id_col, text_col).drop("text_hash")


def accepted_documents(
    docs: DataFrame, labels: DataFrame, min_words: int = 50, max_repeated: float = 0.5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, unchanged."""
    kept = _verdicts(docs, labels, min_words, max_repeated, id_col, text_col).where("kept").select("doc_id", "text_hash")
    packed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash_of_text"))
    same = packed.id.eqNullSafe(kept.doc_id) & (packed.hash_of_text == kept.text_hash)
    return packed.join(kept, same, "left_semi").select("row.*")
