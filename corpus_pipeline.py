"""A training corpus from raw documents, in five stages.

Each stage works on all documents that the one before it kept and is written as
a Parquet table before the next one starts, so a lost executor or a restart
costs one stage at most.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armslot.llm import merge_automaton, mixing, personal_data, quality_rules, simhash
from armslot.llm.columns import documents
from armslot.llm.pieces import tokenizer_path
from armslot.session import job_dir


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.keep_good(docs, lang="lang")


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def personal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.mask_documents(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Number of tokens and digests of every document in the mix."""
    return merge_automaton.encode_documents(docs, tokenizer_path(merge_automaton.VOCABULARY))


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("personal data", personal),
    ("source mix", mixture),
    ("encoding", encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's table."""
    folder, docs = job_dir(spark, "corpus"), documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
