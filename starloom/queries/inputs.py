"""Shared input loaders for the queries."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.cleaning import (
    clean_ratings,
    filter_complete_rows,
    distinct_pairs,
    latest_per_pair,
    filter_valid_rows,
)
from starloom.operators.quality import ValidationError
from starloom.operators.skew import repartition_randomly
from starloom.operators.splits import part, portable_split
from starloom.sources.json_lines import write_lines
from starloom.sources.outputs import create_small_df
from starloom.sources.scratch import materialize, new_scratch_path
from starloom.sources.shop import read_table

log = logging.getLogger(__name__)


def load_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest complete rating for each user-item pair."""
    return latest_per_pair(filter_complete_rows(read_table(spark, data_dir, "reviews")))


def load_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct user-item pairs from the complete reviews."""
    return distinct_pairs(filter_complete_rows(read_table(spark, data_dir, "reviews")))


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and materialize the cleaned ratings."""
    return materialize(clean_ratings(read_table(spark, data_dir, "reviews")))


def load_untimed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`load_ratings`, but drop the timestamps, which no model uses and which compress poorly."""
    return materialize(
        clean_ratings(read_table(spark, data_dir, "reviews")).drop("timestamp")
    )


def load_ratings_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the reviews with the valid feed rows, then clean and materialize the result."""
    feed_ratings = filter_valid_rows(read_table(spark, data_dir, "review_feed"))
    return materialize(
        clean_ratings(read_table(spark, data_dir, "reviews").unionByName(feed_ratings))
    )


def load_train_and_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return materialized train and test sets from the portable split of the cleaned ratings, without timestamps."""
    split_df = materialize(
        portable_split(clean_ratings(read_table(spark, data_dir, "reviews"))).drop(
            "timestamp"
        )
    )
    return part(split_df, "train"), part(split_df, "test")


def load_lines(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load raw lines. They are expensive to process, so repartition if the table has too few files to use all cores."""
    lines = read_table(spark, data_dir, table_name)
    return (
        repartition_randomly(lines)
        if len(lines.inputFiles()) < spark.sparkContext.defaultParallelism
        else lines
    )


def unpack_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Write a table of raw lines back to gzip files and return the output directory."""
    return write_lines(
        load_lines(spark, data_dir, table_name), new_scratch_path(spark, table_name)
    )


def run_or_empty_if_invalid(
    spark: SparkSession, job: Callable[[], DataFrame], schema: str
) -> DataFrame:
    """Run ``job`` and return its result, or an empty DataFrame with ``schema`` if validation blocks publishing."""
    try:
        return job()
    except ValidationError as error:
        log.error("nothing was published: %s", error)
        return create_small_df(spark, [], schema)
