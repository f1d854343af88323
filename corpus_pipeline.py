"""From raw documents to packed training sequences: each stage's result is written and read again as the next one's input."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm import compression_classifier, decontamination, jobs, line_dedup, packing, simhash
from tarmac.llm.tables import saved, table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    scored = compression_classifier.score(docs, jobs.fit_quality(spark, sf_dir), column="__score")
    return scored.where(f"__score >= {jobs.QUALITY_THRESHOLD}").select(docs.columns)


def repeated_lines_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out lines that repeat an earlier line, exactly or but for a few characters."""
    return line_dedup.without_repeated_lines(docs)


def near_copies_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.without_near_duplicates(docs)


def benchmark_texts_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that hold passages of the benchmark."""
    return decontamination.without_contaminated(docs, table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences, with their token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", repeated_lines_removed),
    ("near-duplicate removal", near_copies_removed),
    ("benchmark decontamination", benchmark_texts_removed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns the pieces of the packed sequences."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
