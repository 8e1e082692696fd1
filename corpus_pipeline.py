"""From raw documents to training-ready token sequences.

``STAGES`` names the steps in order. Each takes the session, the documents
that the step before kept, and the folder of the input tables; what it returns
is written as Parquet and read again for the next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import decontaminate, mixture, quality, queries, shards, simhash
from loanlens.sources.store import materialize


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and lines that a source repeats."""
    kept = quality.quality_rules(docs).filter("kept").withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=4, radius=4)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.decontaminate(docs, queries.read(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights, repeating documents where one is short."""
    return mixture.mixed_documents(docs, weights=queries.MIXTURE_WEIGHTS, domain=queries.mixture_domain())


def order_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents, write the token sequences in training order and list where each lies."""
    return shards.sequence_files(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark),
    ("source mixture", mix),
    ("token sequences", order_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``; returns the last one's result."""
    docs = queries.read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
