"""Prepare a document table for language-model training, stage by stage.

Each stage takes all that the one before it kept, is written as Parquet under the
shared checkpoint folder and read again, so that a lost executor never repeats an
earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivalry.llm.common import read_table, saved
from rivalry.llm.decontamination import remove_contaminated
from rivalry.llm.line_dedup import remove_boilerplate
from rivalry.llm.near_dedup import keep_one_of_each_group
from rivalry.llm.packing import packed_documents
from rivalry.llm.quality import keep_good


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lines that many sources share."""
    return remove_boilerplate(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark items."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens."""
    return packed_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("boilerplate lines", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
