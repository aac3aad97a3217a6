"""Clean a text corpus and mix its sources, stage by stage.

Each stage takes the documents that the stage before it kept.  ``run`` applies
all of them to the ``documents`` table of a catalog folder and writes each
result before the next stage reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tripcast.config import work_dir
from tripcast.llm.decontamination import drop_contaminated
from tripcast.llm.jobs import table
from tripcast.llm.line_dedup import drop_shared_lines
from tripcast.llm.quality_rules import accepted_documents
from tripcast.llm.simhash import drop_near_duplicates
from tripcast.llm.source_mixing import cycle_weights, take_mix


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return accepted_documents(docs, table(spark, sf_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that five or more documents share, in all but one."""
    return drop_shared_lines(docs).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs, shingle=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights."""
    return take_mix(docs, cycle_weights(5, 2, 1))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a catalog folder."""
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
