"""Ingest raw files into typed Parquet tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from starloom.concurrency import side_by_side
from starloom.operators.titles import build_title_lookup
from starloom.schema import RATING_COLUMNS
from starloom.sources.json_lines import parse_reviews, read_lines, read_products
from starloom.sources.outputs import write_parquet
from starloom.sources.scratch import scratch_scope, stage

log = logging.getLogger(__name__)


def ingest_reviews(
    spark: SparkSession, source_path: str, output_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite ``output_path`` with parsed reviews and ``quarantine_path`` with malformed lines; return both tables.

    Incomplete reviews are kept and flagged in ``status``. The files are decompressed and parsed only once.
    """
    is_malformed = col("status") == "malformed"
    with scratch_scope(spark):
        parsed = parse_reviews(read_lines(spark, source_path), with_text=True)
        parsed = parsed.withColumn("line", when(is_malformed, col("line")))
        staged = stage(parsed, n_malformed=count_if(is_malformed))
        log.info(
            "%d lines, %d of them malformed",
            staged.n_rows,
            staged.figures["n_malformed"],
        )
        reviews = staged.df.filter(~is_malformed).select(
            "file_name", "status", *RATING_COLUMNS, "text"
        )
        malformed = staged.df.filter(is_malformed).select("file_name", "line")
        ingested, quarantined = side_by_side(
            spark,
            [
                lambda: write_parquet(reviews, output_path),
                lambda: write_parquet(malformed, quarantine_path),
            ],
        )
        return ingested, quarantined


def ingest_products(
    spark: SparkSession, source_path: str, output_path: str
) -> DataFrame:
    """Overwrite ``output_path`` with one title per item from raw product files, and return the table."""
    return write_parquet(
        build_title_lookup(read_products(spark, source_path)), output_path
    )
