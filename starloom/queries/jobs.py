"""Queries that run the batch jobs on the shop tables and write their output to scratch storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom import schema
from starloom.operators.cleaning import clean_ratings
from starloom.plans.end_to_end import run_pipeline
from starloom.plans.ingest import ingest_products, ingest_reviews
from starloom.plans.prepare import prepare_ratings
from starloom.plans.report import write_chart_tables
from starloom.plans.train import train_and_recommend
from starloom.queries.inputs import run_or_empty_if_invalid, unpack_files
from starloom.queries.sql_steps import (
    CLEANING_CTES,
    PARSING_CTES,
    core_sql,
    latest_sql,
    json_objects_sql,
    single_pass_sql,
)
from starloom.sources.json_lines import read_reviews
from starloom.sources.outputs import write_parquet
from starloom.sources.scratch import new_scratch_path
from starloom.sources.shop import read_table

_TITLED_RECOMMENDATIONS_SCHEMA = (
    "user_id string, rank int, parent_asin string, title string, score double"
)


def prepare_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validated ratings table from the raw review files. Return no rows if validation fails.

    Out-of-range ratings are not silently dropped: any left after filtering fail the run, to surface bad source data.
    """
    reviews = read_reviews(spark, unpack_files(spark, data_dir, "review_lines"))
    output_path = new_scratch_path(spark, "ratings")
    return run_or_empty_if_invalid(
        spark,
        lambda: prepare_ratings(reviews, output_path).ratings,
        schema.RATINGS_SCHEMA,
    )


PREPARED_RATINGS_SQL = f"""
    WITH {PARSING_CTES},
        complete AS (SELECT * FROM parsed WHERE status = 'ok'),
        reduced AS {single_pass_sql(latest_sql("complete"))}
    SELECT * FROM reduced WHERE NOT EXISTS (SELECT 1 FROM reduced WHERE rating NOT BETWEEN 1 AND 5)"""


def prepare_core_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validated 5-core of the latest ratings. Return no rows if validation fails.

    Unlike the single-pass filter, this guarantees downstream jobs at least five ratings per user and per item.
    """
    reviews = read_table(spark, data_dir, "reviews")
    output_path = new_scratch_path(spark, "core")
    return run_or_empty_if_invalid(
        spark,
        lambda: prepare_ratings(reviews, output_path, to_core=True).ratings,
        schema.RATINGS_SCHEMA,
    )


PREPARED_CORE_SQL = f"""
    WITH {CLEANING_CTES}, core AS {core_sql("latest")}
    SELECT * FROM core WHERE NOT EXISTS (SELECT 1 FROM core WHERE rating NOT BETWEEN 1 AND 5)"""


def train_and_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top-10 recommendations with titles for ten users, using the best model from the default grid.

    Hyperparameters are compared on a random 80/20 split. Results may include items the user has already rated.
    """
    ratings_path = new_scratch_path(spark, "ratings")
    write_parquet(clean_ratings(read_table(spark, data_dir, "reviews")), ratings_path)
    products = read_table(spark, data_dir, "products")
    return train_and_recommend(
        spark, ratings_path, products, new_scratch_path(spark, "reports")
    ).recommendations


def raw_files_to_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build top-10 recommendations with titles for ten users from raw files. Return no rows if validation fails."""
    reviews_dir, products_dir = (
        unpack_files(spark, data_dir, table_name)
        for table_name in ("review_lines", "product_lines")
    )
    output_path = new_scratch_path(spark, "run")
    return run_or_empty_if_invalid(
        spark,
        lambda: run_pipeline(
            spark, reviews_dir, products_dir, output_path
        ).recommendations,
        _TITLED_RECOMMENDATIONS_SCHEMA,
    )


def report_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data for three charts: rating distribution, raw vs. cleaned row counts, and RMSE per configuration."""
    return write_chart_tables(
        read_table(spark, data_dir, "reviews"), new_scratch_path(spark, "charts")
    )


def ingest_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw review files and return every non-blank line with its status, including quarantined lines."""
    input_path = unpack_files(spark, data_dir, "review_lines")
    output_path = new_scratch_path(spark, "landed")
    ingested, quarantined = ingest_reviews(
        spark, input_path, f"{output_path}/reviews", f"{output_path}/quarantine"
    )
    malformed = quarantined.select("file_name", lit("malformed").alias("status"))
    return ingested.unionByName(malformed, allowMissingColumns=True)


INGESTED_REVIEWS_SQL = f"WITH {PARSING_CTES} SELECT * FROM parsed"


def ingest_product_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item-to-title lookup table from the raw product files."""
    return ingest_products(
        spark,
        unpack_files(spark, data_dir, "product_lines"),
        new_scratch_path(spark, "titles"),
    )


TITLE_LOOKUP_SQL = f"""
    SELECT record ->> '$.parent_asin' AS parent_asin, min(record ->> '$.title') AS title, count(*) AS n_lines
    FROM {json_objects_sql("product_lines")} WHERE parent_asin IS NOT NULL GROUP BY parent_asin"""
