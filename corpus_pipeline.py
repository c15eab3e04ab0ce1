"""From raw documents to a training mix: five filtering stages, each written as Parquet before the next reads it.

    from corpus_pipeline import run
    mix = run(spark, "/data/tables")    # a folder with documents, labels and benchmark as Parquet

A stage takes (spark, docs, sf_dir) and returns what it keeps with the columns of `documents`; the last
adds `copies`, the number of times the mix takes each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.llm.decontamination import drop_leaks
from martflow.llm.line_dedup import drop_repeated_lines
from martflow.llm.mixing import mixed_documents
from martflow.llm.near_duplicates import MAX_BITS, SHINGLE_WORDS, drop_near_duplicates
from martflow.llm.toxicity import THRESHOLD, score_toxicity, toxicity_model
from martflow.session import table_path, work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents whose toxicity reaches the threshold; all labels are learned from."""
    model = toxicity_model(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return score_toxicity(docs, model, "__toxicity").where(f"__toxicity < {THRESHOLD}").drop("__toxicity")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """With texts from which lines that the corpus holds elsewhere are taken out."""
    return drop_repeated_lines(docs, counted="__removed").drop("__removed")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """With one document of each group of near duplicates."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BITS)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that hold most of a benchmark text."""
    return drop_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, with their number of copies."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table of `sf_dir`."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    root = work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
