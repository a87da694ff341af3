"""Each corpus operation applied to a folder of Parquet tables.

Every function takes a session and the folder, works on the whole table, and
returns the operation's result as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortcast.llm import (boilerplate, chat, contamination, licences, mixing, near_duplicates,
                            quality_model, quality_rules, token_alignment, token_files, toxicity,
                            vector_codes, web_archive)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that is not the beginning of another, as text."""
    return chat.format_chats(_table(spark, folder, "conversations"))


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's text without the lines that its site repeats."""
    return boilerplate.drop_site_lines(_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    verdicts = quality_rules.quality_verdicts(_table(spark, folder, "documents"))
    return verdicts.drop("dropped")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's learned quality score."""
    return quality_model.score_held_out(_table(spark, folder, "documents"),
                                        _table(spark, folder, "labels"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from WARC archives, in order of URL and time."""
    return web_archive.archive_pages(_table(spark, folder, "pages"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licences.licence_notices(_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many of every document's words a mix in set proportions takes."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near-identical documents."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in files of token ids."""
    return token_files.token_table(_table(spark, folder, "documents"), tokenizer_file())


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's overlap with the benchmark's items."""
    return contamination.contamination(_table(spark, folder, "documents"),
                                       _table(spark, folder, "benchmark"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored vector as a short code, with its error."""
    return vector_codes.compress_vectors(_table(spark, folder, "embeddings"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    with open(tokenizer_file(), encoding="utf-8") as byte_level, open(
            os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as pieces:
        return token_alignment.alignment_strength(_table(spark, folder, "documents"),
                                                  byte_level.read(), pieces.read())


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and the labelled examples behind it."""
    return toxicity.score_held_out(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
