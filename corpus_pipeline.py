"""Convert raw documents to packed training sequences: ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT``.

The folder contains ``documents.parquet`` and ``benchmark.parquet``. Each stage reads the previous stage's output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.encoders import Vocabulary
from tickloom.llm.fuzzy_lines import drop_repeated_lines
from tickloom.llm.order_minhash import drop_near_duplicates
from tickloom.llm.packing import pack_sequences
from tickloom.llm.quality import drop_low_quality
from tickloom.llm.queries import PACKING_TOKENIZER_FILE, table
from tickloom.llm.token_counts import count_tokens
from tickloom.llm.workspace import workspace
from tickloom.session import build_session
from tickloom.sources.folders import checkpoint_to_shared_folder


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or atypical for their language."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove near-duplicate lines, keeping the first occurrence, and drop documents with no lines left."""
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    return drop_repeated_lines(docs).withColumn("n_chars", n_chars)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    return drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack each document's tokens into training sequences."""
    return pack_sequences(count_tokens(docs, Vocabulary.load(PACKING_TOKENIZER_FILE)))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing intermediate results as Parquet.

    The first stage drops null and empty texts, and the third drops duplicate rows. Empty input yields no sequences.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = table(spark, data_dir, "documents")
    with workspace(spark) as ws:
        for _, stage in filter_stages:
            docs = ws.store(stage(spark, docs, data_dir))
        return checkpoint_to_shared_folder(final_stage(spark, docs, data_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
