"""Corpus jobs over the tables of a catalog folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.decontamination import find_leaks
from tripcast.llm.language_model import score_texts
from tripcast.llm.license_scan import find_licenses
from tripcast.llm.line_dedup import drop_shared_lines
from tripcast.llm.personal_data import find_personal_data
from tripcast.llm.personal_data import KINDS as ENTITY_KINDS
from tripcast.llm.quality_model import score_quality
from tripcast.llm.quality_rules import judge_documents
from tripcast.llm.secret_scan import find_secrets
from tripcast.llm.simhash import near_duplicate_groups
from tripcast.llm.source_mixing import cycle_weights, mix_sources
from tripcast.llm.vector_search import nearest_neighbours
from tripcast.llm.whitening import whiten


def table(spark: SparkSession, catalog: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{catalog}/{name}.parquet")


def fold(number: int) -> Column:
    """Whether a document belongs to one of five fixed folds of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == number


def _joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _counts(spans: str, kinds: tuple[str, ...]) -> list[Column]:
    count = lambda kind: F.size(F.filter(spans, lambda s: s.known & (s.kind == kind)))
    return [count(kind).cast("long").alias(f"n_{kind}") for kind in kinds]


def source_mix(spark: SparkSession, catalog: str) -> DataFrame:
    """Mix all sources with weights 5, 2, 1, repeating, to one and a half times the corpus."""
    mix = mix_sources(table(spark, catalog, "documents"), cycle_weights(5, 2, 1), share=1.5, most=2)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def shared_lines(spark: SparkSession, catalog: str) -> DataFrame:
    """Digest of each document's text without the lines that five or more documents share."""
    lines = drop_shared_lines(table(spark, catalog, "documents"), min_chars=40, min_docs=5)
    digest = F.sha2(F.coalesce("row.text", F.lit("")), 256)
    return lines.select("row.doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, catalog: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage's id."""
    return find_leaks(table(spark, catalog, "documents"), table(spark, catalog, "benchmark"))


def quality_scores(spark: SparkSession, catalog: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labels."""
    return score_quality(table(spark, catalog, "documents"), table(spark, catalog, "labels"), held_out=fold(0))


def license_notices(spark: SparkSession, catalog: str) -> DataFrame:
    """License notices of every document."""
    return find_licenses(table(spark, catalog, "documents"))


def secrets(spark: SparkSession, catalog: str) -> DataFrame:
    """Secrets of every document; the digest covers those of known form."""
    found = find_secrets(table(spark, catalog, "documents"))
    digest = F.sha2(_joined(F.filter("secrets", lambda s: s.known)), 256)
    return found.select(
        "doc_id", *_counts("secrets", ("assign", "access", "hex")), digest.alias("base_sha256"), _joined(F.col("secrets")).alias("spans")
    )


def near_duplicates(spark: SparkSession, catalog: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = near_duplicate_groups(table(spark, catalog, "documents"), shingle=3, radius=2)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def personal_data(spark: SparkSession, catalog: str) -> DataFrame:
    """Personal data of every document; the digest covers entities of fixed form."""
    found = find_personal_data(table(spark, catalog, "documents"))
    digest = F.sha2(_joined(F.filter("entities", lambda s: s.known)), 256)
    return found.select("doc_id", *_counts("entities", ENTITY_KINDS), digest.alias("base_sha256"), _joined(F.col("entities")).alias("spans"))


def text_likelihood(spark: SparkSession, catalog: str) -> DataFrame:
    """Log probability of every document under a model of four of five folds."""
    return score_texts(table(spark, catalog, "documents"), held_out=fold(1))


def quality_verdicts(spark: SparkSession, catalog: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    return judge_documents(table(spark, catalog, "documents"), table(spark, catalog, "labels"), min_words=50, max_repeated=0.5)


def whitened_embeddings(spark: SparkSession, catalog: str) -> DataFrame:
    """Every embedding along the 32 strongest components, one row a component.

    Entries are kept in 64 steps a unit, moved to positive numbers.
    """
    white = whiten(table(spark, catalog, "embeddings"), components=32, steps=64, offset=1_000_000)
    return white.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "one")).select(
        F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), "n", "deviation", "one.whitened", "one.explained", "identity_error")


def similar_embeddings(spark: SparkSession, catalog: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    found = nearest_neighbours(table(spark, catalog, "embeddings"), is_query=F.col("vec_id") % 100 == 0, k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
