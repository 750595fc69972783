"""Document table conventions and helpers shared by all operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from starloom.operators.ranking import top_per_group

# Composite key that identifies a document even if ids are null or duplicated. Sorts by id, nulls last.
KEY = ["id", "version"]

_NULL_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit("")).alias("text")


def to_valid_utf8(text: Column | str = "text") -> Column:
    """Sanitize ``text`` for character-based kernels: treat null as empty and replace invalid UTF-8 sequences."""
    return make_valid_utf8(coalesce(text, lit("")))


def key_columns(*extra_cols: Column) -> list[Column]:
    """Build the :data:`KEY` columns. Rows with the same id, text and ``extra_cols`` get the same key."""
    version = xxhash64(col("doc_id").isNull(), text_or_empty(), *extra_cols)
    return [coalesce(doc_id(), lit(_NULL_ID)).alias("id"), version.alias("version")]


def is_held_out(n_folds: int) -> Column:
    """Check whether the CRC-32 of the id's decimal string is divisible by ``n_folds``. Null ids are never held out."""
    return coalesce(crc32(doc_id().cast("string")) % n_folds == 0, lit(False))


def select_rows_by_key(
    docs: DataFrame, keys_df: DataFrame, extra_cols: Sequence[Column] = ()
) -> DataFrame:
    """Return one full row of ``docs`` for each row of ``keys_df``, joined on :data:`KEY`."""
    return with_source_row(docs, keys_df.select(KEY), extra_cols).select("row.*")


def with_source_row(
    docs: DataFrame, keys_df: DataFrame, extra_cols: Sequence[Column] = ()
) -> DataFrame:
    """Add a ``row`` struct to ``keys_df`` holding the full matching row of ``docs``, joined on :data:`KEY`."""
    keyed_docs = docs.select(*key_columns(*extra_cols), struct("*").alias("row"))
    return top_per_group(keyed_docs, KEY, KEY, 1).join(keys_df, KEY)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for tables written in this context, since those files are never read again."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
