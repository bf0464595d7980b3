"""From raw documents to a training mix, in five stages.

Each stage takes the session, the documents left by the stage before and the folder of
tables, and returns the documents it keeps with the columns of `documents`; only the last one adds
the epoch in which a document appears. `run` writes every stage's result before the next one starts,
so a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoframe.llm import benchmarks, compression, jobs, mixing, privacy, simhash
from chronoframe.llm.shared import stored


def recounted(docs: DataFrame) -> DataFrame:
    """Bring `n_chars` in line with texts that a stage has changed."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short, repetitive or noise."""
    return compression.keep_compressible(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.one_of_each(docs, shingle=4, bits=4)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark items out of the documents that hold them."""
    return recounted(benchmarks.remove_benchmark(docs, jobs.table(spark, sf_dir, "benchmark"), window=13))


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and credentials by the name of their kind."""
    return recounted(privacy.mask_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose and repeat documents so that domains, languages and sources meet their weights."""
    return mixing.mixed_sources(docs, jobs.text_length_domain(), jobs.MIX)


STAGES = [
    ("quality rules", keep_prose),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_text),
    ("personal data", mask_private_data),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table."""
    docs = jobs.table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
