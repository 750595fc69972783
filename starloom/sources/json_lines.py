"""Readers and writers for raw review and product files in JSON Lines format, usually gzipped.

Files are read line by line and parsed with an explicit schema. Schema inference would need a second pass, would turn
a numeric column into a string on one bad line, and fails on product details whose keys differ only in case.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    replace,
    substring_index,
    trim,
    url_decode,
    when,
)

from starloom.functions.rules import has_null
from starloom.functions.strict_json import (
    as_integer,
    as_number,
    as_string,
    quote_numbers,
    with_parsed_record,
)
from starloom.operators.skew import repartition_randomly
from starloom.schema import ITEM, RATING_COLUMNS, USER

# Gzip is not splittable. Above this size, one task decompresses the file and its lines are repartitioned for parsing.
LARGE_GZIP_BYTES = 32 * 2**20

_REVIEW_FIELDS = {
    USER: as_string,
    ITEM: as_string,
    "rating": as_number,
    "timestamp": as_integer,
    "text": as_string,
}
_PRODUCT_JSON_SCHEMA = "struct<parent_asin:string,title:string>"

_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def read_lines(
    spark: SparkSession, path: str, large_gzip_bytes: int = LARGE_GZIP_BYTES
) -> DataFrame:
    """Read the non-blank lines of a file, directory or glob pattern as ``file_name`` and ``line`` columns."""
    return _rebalance_lines(
        spark.read.options(**_READ_OPTIONS).text(path), large_gzip_bytes
    )


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream lines from files as they arrive under ``path``, in the same format as :func:`read_lines`."""
    text_df = spark.readStream.options(
        **_READ_OPTIONS, maxFilesPerTrigger=files_per_batch
    ).text(path)
    return _rebalance_lines(text_df, LARGE_GZIP_BYTES)


def write_lines(lines_df: DataFrame, path: str) -> str:
    """Write ``file_name`` and ``line`` rows as gzip files under the new directory ``path``, and return the path.

    Each name becomes a ``file_name=NAME`` partition of part files, so no large file has to go through a single task.
    """
    lines_df.select("file_name", "line").write.partitionBy("file_name").text(
        path, compression="gzip", lineSep="\n"
    )
    return path


def parse_reviews(lines_df: DataFrame, with_text: bool = False) -> DataFrame:
    """Parse raw review lines, adding the four rating columns, a ``status`` and optionally ``text``.

    A field that is missing or has the wrong JSON type becomes null without affecting the others. ``status`` is
    'malformed' if the line is not a single JSON object, 'incomplete' if a rating column is null, and 'ok' otherwise.
    """
    field_names = list(_REVIEW_FIELDS) if with_text else RATING_COLUMNS
    record = col("record")
    parsed_df = with_parsed_record(
        lines_df, f"struct<{','.join(f'{name}:variant' for name in field_names)}>"
    )
    typed_df = parsed_df.withColumns(
        {name: _REVIEW_FIELDS[name](record[name]) for name in field_names}
    )
    status = (
        when(record.isNull(), "malformed")
        .when(has_null(), "incomplete")
        .otherwise("ok")
    )
    return typed_df.withColumn("status", status).drop("record")


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read the four rating columns from raw review files, one row per line. Unparseable values become null."""
    return parse_reviews(read_lines(spark, path)).select(RATING_COLUMNS)


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """Read ``parent_asin`` and ``title`` from well-formed raw product lines. Numbers keep their original text."""
    lines_df = read_lines(spark, path).withColumn(
        "line", quote_numbers("line", [ITEM, "title"])
    )
    return (
        with_parsed_record(lines_df, _PRODUCT_JSON_SCHEMA)
        .filter(col("record").isNotNull())
        .select("record.*")
    )


def _rebalance_lines(df: DataFrame, large_gzip_bytes: int) -> DataFrame:
    # Filters on file name and size prune the file listing, so each file is still read only once.
    is_large = col("_metadata.file_name").endswith(".gz") & (
        col("_metadata.file_size") > large_gzip_bytes
    )
    columns = [_file_name().alias("file_name"), col("value").alias("line")]
    lines_df = (
        df.filter(~is_large)
        .select(columns)
        .union(repartition_randomly(df.filter(is_large).select(columns)))
    )
    return lines_df.filter(trim("line") != "")


def _file_name() -> Column:
    """Return the source file name, or the ``file_name`` partition value for output of :func:`write_lines`."""

    def unescape(name: Column) -> Column:
        return url_decode(replace(name, lit("+"), lit("%2B")))

    parent_dir = substring_index(
        substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    return (
        when(parent_dir == "file_name=__HIVE_DEFAULT_PARTITION__", "")
        .when(
            parent_dir.startswith("file_name="),
            unescape(unescape(substring_index(parent_dir, "=", -1))),
        )
        .otherwise(unescape(col("_metadata.file_name")))
    )
