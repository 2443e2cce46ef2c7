"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Every stage works on all rows the one before it kept.  Stages are written as
Parquet to the shared folder, so a lost executor repeats only part of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrier.llm.common import read_table, stored
from harrier.llm.decontaminate import drop_contaminated
from harrier.llm.near_documents import keep_one_per_group
from harrier.llm.near_lines import drop_repeated_lines
from harrier.llm.toxicity import REJECT_AT, fit_toxicity, score_toxicity, training_part
from harrier.llm.unigram import encode_documents, piece_model_file


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    labels = read_table(spark, sf_dir, "labels").where(training_part())
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.where(F.col("toxicity") < REJECT_AT).select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier line."""
    return drop_repeated_lines(docs)


def drop_near_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents left, as piece ids."""
    return encode_documents(docs, piece_model_file()).select(
        "doc_id", "lang", "source", "n_tokens", "restored", "token_ids")


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", drop_lines),
    ("near_dedup", drop_near_documents),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
