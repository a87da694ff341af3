"""From raw documents to files of token ids, in five stages.

Each stage is ``(name, function)``; a function takes the session, the documents
that the stage before it kept and the folder of input tables, and returns a
DataFrame.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortcast.llm.contamination import keep_uncontaminated
from cohortcast.llm.mixing import repeat_by_mix
from cohortcast.llm.near_duplicates import keep_one_per_class
from cohortcast.llm.quality_rules import keep_good_documents
from cohortcast.llm.queries import tokenizer_file
from cohortcast.llm.token_files import token_table
from cohortcast.session import materialize


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that meet the quality rules, without their sources' shared lines."""
    return keep_good_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every class of near-identical ones."""
    return keep_one_per_class(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't contain benchmark items."""
    return keep_uncontaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return repeat_by_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every document stands in the files of token ids."""
    return token_table(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("source mix", mix),
    ("token ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each one returns."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
