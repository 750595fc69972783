"""Convert raw documents to token ids: toxicity filtering, exact and near deduplication, source mixing, tokenization.

Each stage takes a SparkSession, the output of the previous stage and the data directory. All stages except the last
return full input rows, so extra columns pass through unchanged regardless of their names. Every stage treats null
text as empty, processes the full text, and returns an empty DataFrame for empty input.

Usage: ``python corpus_pipeline.py DATA OUTPUT``, where the DATA directory contains ``documents`` and ``labels``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.corpus import freeing_shuffles
from starloom.llm.exact_dedup import drop_exact_duplicates
from starloom.llm.near_dedup import drop_near_duplicates
from starloom.llm.queries import (
    read_corpus_table,
    round_trip,
    build_default_mix,
    train_default_toxicity_model,
)
from starloom.session import build_session
from starloom.sources.scratch import new_scratch_path, scratch_scope


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows whose restored text has a toxicity score below 0.5. Ids are ignored, so duplicates are treated alike."""
    return train_default_toxicity_model(docs, sf_dir).drop_toxic(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id (nulls last). Exactly one row is kept on ties."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) per near-duplicate cluster. Exactly one row is kept on ties."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice for the source mix, skipping rows with no words. Null counts as its own source."""
    return build_default_mix(docs).documents()


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the id, token ids, byte offsets and round-trip digests for every row, including duplicates."""
    return round_trip(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("sentencepiece", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run :data:`STAGES` on the ``documents`` in ``sf_dir``, materializing each result in shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage_fn in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark), freeing_shuffles(spark):
            stage_fn(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a mix of token ids."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded mix")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data).write.parquet(
        arguments.output
    )
