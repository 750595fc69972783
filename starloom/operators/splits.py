"""Deterministic train/test splits and user sampling.

Random assignments are derived from a hash of the ids. ``randomSplit`` depends on row position instead, so its result
changes with the partitioning and can differ when a failed task is retried.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    concat_ws,
    conv,
    count,
    desc,
    floor,
    lit,
    md5,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from starloom.defaults import SAMPLE_USERS, SEED, TEST_FRACTION
from starloom.functions.times import MILLIS_PER_DAY
from starloom.operators.skew import lookup
from starloom.schema import ITEM, PAIR, USER


def random_split(
    ratings: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column: 'test' for a random ``test_share`` of the pairs, otherwise 'train'."""
    if not 0 <= test_share <= 1:
        raise ValueError("the shares of a split must lie between 0 and 1")
    uniform = shiftrightunsigned(xxhash64(lit(seed), *PAIR), 11) / 2**53
    return _add_split_column(ratings, uniform < test_share)


def portable_split(ratings: DataFrame, with_validation: bool = False) -> DataFrame:
    """Add a ``split`` column that any SQL engine can reproduce, using ten folds based on the pair's MD5 digest.

    Folds 8 and 9 are 'test', fold 7 is 'validation' if ``with_validation`` is set, and the others are 'train'.
    """
    fold = conv(substring(md5(concat_ws("|", *PAIR)), 1, 8), 16, 10).cast("bigint") % 10
    split = when(fold >= 8, "test")
    if with_validation:
        split = split.when(fold == 7, "validation")
    return ratings.withColumn("split", split.otherwise("train"))


def leave_last_out(ratings: DataFrame) -> DataFrame:
    """Add a ``split`` column: 'test' for the latest rating of each user with multiple ratings, otherwise 'train'.

    Timestamp ties are broken by the largest item id.
    """
    latest_items = ratings.groupBy(USER).agg(
        when(count("*") > 1, F.max(struct("timestamp", ITEM))[ITEM]).alias("last_item")
    )
    with_split = _add_split_column(
        lookup(ratings, latest_items, USER), col(ITEM) == col("last_item")
    )
    return with_split.select(*ratings.columns, "split")


def split_by_time(ratings: DataFrame, test_share: float = TEST_FRACTION) -> DataFrame:
    """Add a ``split`` column: 'test' for the latest whole UTC days holding at most ``test_share`` of all rows.

    Unlike a random split, this does not leak future ratings into training. ``ratings`` should be materialized.
    """
    day = floor(col("timestamp") / MILLIS_PER_DAY)
    # There is one row per day, so the unpartitioned windows stay small.
    daily_counts = ratings.groupBy(day.alias("day")).count()
    cumulative_share = F.sum("count").over(Window.orderBy(desc("day"))) / F.sum(
        "count"
    ).over(Window.partitionBy())
    test_days = daily_counts.withColumn("share", cumulative_share).filter(
        col("share") <= test_share
    )
    return _add_split_column(ratings, day >= test_days.agg(F.min("day")).scalar())


def part(ratings: DataFrame, split: str) -> DataFrame:
    """Return the rows of the given split, without the ``split`` column."""
    return ratings.filter(col("split") == split).drop("split")


def training_mean() -> Column:
    """Return an aggregate expression for the mean rating in the 'train' split."""
    return avg(when(col("split") == "train", col("rating")))


def sample_users(rows: DataFrame, n: int = SAMPLE_USERS, seed: int = SEED) -> DataFrame:
    """Deterministically sample ``n`` distinct users from ``rows``, or all of them if there are fewer."""
    return (
        rows.select(USER)
        .distinct()
        .orderBy(md5(concat(lit(f"{seed}|"), USER)), USER)
        .limit(n)
    )


def _add_split_column(ratings: DataFrame, is_test: Column) -> DataFrame:
    return ratings.withColumn("split", when(is_test, "test").otherwise("train"))
