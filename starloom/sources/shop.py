"""Readers for the shop's raw tables, each stored as ``NAME.parquet`` in a single data directory.

The schemas declare only the columns the jobs use, so review text and product details are never read.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom import schema

TABLE_SCHEMAS = {
    "reviews": schema.RATINGS_SCHEMA,
    "products": schema.PRODUCTS_SCHEMA,
    "review_lines": schema.LINES_SCHEMA,
    "product_lines": schema.LINES_SCHEMA,
    "review_feed": schema.FEED_SCHEMA,
    "rec_requests": schema.REQUESTS_SCHEMA,
}

# Maximum input size per micro-batch when processing a backlog.
BYTES_PER_BATCH = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table listed in :data:`TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table listed in :data:`TABLE_SCHEMAS` as a stream."""
    # The braces make the path a glob pattern, which lets the file source accept a single file or a directory.
    return stream_parquet(
        spark, f"{data_dir}/{{{table_name}.parquet}}", TABLE_SCHEMAS[table_name]
    )


def stream_parquet(
    spark: SparkSession, path: str, ddl: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream existing and newly added files from a Parquet directory, using the schema given by ``ddl``."""
    return (
        spark.readStream.schema(ddl)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(path)
    )
