"""From raw documents to training tokens: filter, clean, deduplicate, mix, encode.

Each stage takes the documents that the one before it kept and is written to
the shared folder before the next one reads it, so a failure costs one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm import bpe, mixing, near_duplicates, quality_rules, repeated_lines
from demandkit.llm.jobs import multilingual_ranks
from demandkit.session import materialize, read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, learnt from the labelled ones."""
    return quality_rules.keep_good(docs, quality_rules.train(docs, read_table(spark, sf_dir, "labels")))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many documents share out of the texts."""
    return repeated_lines.drop_common_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that rare sources, languages and kinds of text weigh more."""
    return mixing.sample_mixture(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; ``exact`` tells that they decode to its text."""
    return bpe.encode_checked(docs, multilingual_ranks())


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", keep_good),
    ("line dedup", drop_common_lines),
    ("near-duplicates", drop_near_duplicates),
    ("mixture", draw_mixture),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus-stage")
    return docs
