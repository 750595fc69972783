"""Skew-tolerant joins and aggregations that stay parallel when one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    rand,
    sequence,
    struct,
    xxhash64,
)

from starloom.defaults import SEED
from starloom.functions.aggregates import collect_in_order
from starloom.sources.scratch import materialize, stage

# A table of ids may be broadcast when it is known to have at most this many rows.
BROADCAST_IDS = 1_000_000

TILE_ROWS = 2_048


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df``, which has few rows per key.

    Spark broadcasts a table it finds to be small and otherwise splits skewed shuffle partitions. It only splits
    them if both sides are shuffled specifically for this join and nothing downstream reuses the partitioning, which
    an adjacent ``groupBy`` on the same key prevents. Adding the key's hash to the join keys guarantees both.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*keys)
    joined = df.withColumn("_route", key_hash).join(
        lookup_df.withColumn("_route", key_hash), ["_route", *keys], how
    )
    return joined.drop("_route")


def lookup_bounded(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str],
    max_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Join like :func:`lookup`, but broadcast ``lookup_df`` if it is small enough, to avoid shuffling ``df``.

    The caller must guarantee that ``lookup_df`` is narrow and has at most ``max_rows`` rows.
    """
    if max_rows <= BROADCAST_IDS:
        return df.join(broadcast(lookup_df), on, how)
    return lookup(df, lookup_df, on, how)


def semi_join_ids(df: DataFrame, ids: DataFrame, max_rows: int) -> DataFrame:
    """Semi-join ``df`` to ``ids``, which must have at most ``max_rows`` rows and is broadcast if small enough."""
    if max_rows <= BROADCAST_IDS:
        return df.join(broadcast(ids), ids.columns, "left_semi")
    return lookup(df, ids.distinct(), ids.columns, "left_semi")


def prefilter_by_ids(df: DataFrame, ids: DataFrame, max_rows: int) -> DataFrame:
    """Apply :func:`semi_join_ids` if ``ids`` can be broadcast; otherwise return ``df`` unchanged.

    Use this before a join that ignores the unmatched rows anyway.
    """
    return semi_join_ids(df, ids, max_rows) if max_rows <= BROADCAST_IDS else df


def tighten_row_bound(ids: DataFrame, max_rows: int) -> tuple[DataFrame, int]:
    """Return ``ids`` and a bound on its row count, staging and counting it if ``max_rows`` rules out a broadcast."""
    if max_rows <= BROADCAST_IDS:
        return ids, max_rows
    staged = stage(ids)
    return staged.df, staged.n_rows


def salt_bucket_count(group_size: Column, bucket_size: int) -> Column:
    """Return the number of salt buckets of about ``bucket_size`` rows needed for a group, at least one."""
    return greatest(ceil(group_size / bucket_size), lit(1)).cast("int")


def hash_salt(column: Column | str, n_buckets: Column) -> Column:
    """Hash ``column`` to a salt in ``[0, n_buckets)`` that is deterministic across task retries."""
    return pmod(xxhash64(column), n_buckets).cast("int")


def explode_salts(n_buckets: Column) -> Column:
    """Return a generator expression that replicates a row for each salt in ``[0, n_buckets)``."""
    return explode(sequence(lit(0), n_buckets - 1))


def sum_vectors(
    partials: DataFrame, group_by: Sequence[str], vector_column: str
) -> DataFrame:
    """Merge each group's partial results by summing the arrays in ``vector_column`` element-wise."""
    elements = partials.select(
        *group_by, posexplode(vector_column).alias("at", "element")
    )
    sums = elements.groupBy(*group_by, "at").agg(F.sum("element").alias("element"))
    return sums.groupBy(*group_by).agg(
        collect_in_order(col("element"), "at").alias(vector_column)
    )


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition ``df`` across all cores before work that costs far more than Spark can infer from input size."""
    spark = df.sparkSession
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(n_partitions, *keys)


def repartition_randomly(scan_df: DataFrame) -> DataFrame:
    """Repartition a file scan by a seeded random key using :func:`repartition_by_keys`.

    A retried task reads the rows in the same order, so it generates the same keys.
    """
    return repartition_by_keys(scan_df.withColumn("_lot", rand(SEED)), "_lot").drop(
        "_lot"
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join, salting each key's matches into tiles of ``tile_rows`` by ``tile_rows``.

    Splitting partitions by size does not help such a join: a key's input can be small while its output is huge.
    Both inputs are read twice, so they should be materialized. Their rows should be distinct.
    """

    def count_buckets(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy(on).agg(
            salt_bucket_count(count("*"), tile_rows).alias(count_column)
        )

    bucket_counts = count_buckets(left, "_rows").join(
        count_buckets(right, "_columns"), on
    )
    hot_keys = materialize(
        bucket_counts.filter((col("_rows") > 1) | (col("_columns") > 1))
    )

    def add_salts(df: DataFrame, salt: str, other_salt: str) -> DataFrame:
        with_counts = lookup(df, hot_keys, on, "left").fillna(1, [salt, other_salt])
        salted = with_counts.withColumn(salt, hash_salt(struct(*df.columns), col(salt)))
        return repartition_by_keys(
            salted.withColumn(other_salt, explode_salts(col(other_salt))),
            on,
            "_rows",
            "_columns",
        )

    join_keys = [on, "_rows", "_columns"]
    joined = add_salts(left, "_rows", "_columns").join(
        add_salts(right, "_columns", "_rows").hint("merge"), join_keys
    )
    return joined.drop("_rows", "_columns")
