"""Readers and writers for published Parquet tables and CSV reports. Writes overwrite the previous output."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.sources.files import SUCCESS_MARKER, Folder

# Use RFC 4180 quoting for compatibility with other tools, and preserve whitespace in values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class IncompleteTableError(RuntimeError):
    """Raised when a table is missing or its write did not complete."""


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few result rows, such as one per model configuration."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads the written files."""
    _check_safe_to_overwrite(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return read_committed_parquet(df.sparkSession, path, df.schema)


def read_committed_parquet(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, raising :class:`IncompleteTableError` if it has no success marker."""
    if not Folder(spark, path).has(SUCCESS_MARKER):
        raise IncompleteTableError(f"{path} is not a completely written table")
    return spark.read.schema(schema).parquet(path)


def write_report_csv(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Overwrite the directory ``path`` with a single sorted CSV file. Use only for reports of bounded size."""
    _check_safe_to_overwrite(df.sparkSession, path)
    df.repartition(1).sortWithinPartitions(*order).write.mode("overwrite").options(
        **_CSV_OPTIONS
    ).csv(path)


def write_csv(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Overwrite the directory ``path`` with CSV output of any size, globally sorted when read in file name order."""
    _check_safe_to_overwrite(df.sparkSession, path)
    df.orderBy(*order).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by this module. Strings round-trip unchanged, except that empty strings become null."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, lineSep="\n")
        .csv(path)
    )


def _check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything other than Spark output, to avoid overwriting a mistyped path."""
    unexpected = [
        name
        for name in Folder(spark, path).names()
        if not name.lstrip(".").startswith(("part-", "_"))
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not earlier output and will not be replaced: it holds {unexpected[0]!r}"
        )
