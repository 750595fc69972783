"""Convert between tables of user-item pairs and combined user/item tables keyed by ``side`` and ``id``."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline

from starloom.operators.skew import lookup, lookup_bounded
from starloom.schema import PARTNER_COLUMNS, SIDE_ID, SIDES


def is_side(side: str) -> Column:
    """Return a predicate matching rows of the given ``side``, 'user' or 'item'."""
    return expr(f"side = '{side}'")


def project_side(pairs: DataFrame, side: str, *columns: str) -> DataFrame:
    """Select each pair's key for ``side`` as ``id`` and its other key as ``partner``, plus ``columns``."""
    return pairs.select(SIDES[side], PARTNER_COLUMNS[side], *columns).toDF(
        "id", "partner", *columns
    )


def explode_sides(pairs: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode each pair into a user row and an item row with ``side``, ``id``, ``partner`` and ``columns``."""
    exprs = [
        f"struct('{side}' AS side, {key} AS id, {PARTNER_COLUMNS[side]} AS partner)"
        for side, key in SIDES.items()
    ]
    return pairs.select(inline(array(*map(expr, exprs))), *columns)


def count_ratings_per_id(pairs: DataFrame) -> DataFrame:
    """Return ``side``, ``id`` and ``n_ratings`` for every user and item in a single scan."""
    return (
        explode_sides(pairs)
        .groupBy(SIDE_ID)
        .count()
        .withColumnRenamed("count", "n_ratings")
    )


def count_by(df: DataFrame, column: str, count_column: str = "n_ratings") -> DataFrame:
    """Count the rows for each value of ``column``."""
    return df.groupBy(column).count().withColumnRenamed("count", count_column)


def select_side(ids: DataFrame, side: str, *columns: Column | str) -> DataFrame:
    """Select the user or item rows of ``ids``, renaming ``id`` to that side's key column."""
    return (
        ids.filter(is_side(side))
        .select("id", *columns)
        .withColumnRenamed("id", SIDES[side])
    )


def union_sides(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union users and items by name with a leading ``side`` column. Missing columns are filled with null."""
    users = users.selectExpr("'user' AS side", "*")
    items = items.selectExpr("'item' AS side", "*")
    return users.unionByName(items, allowMissingColumns=True)


def join_to_pairs(
    pairs: DataFrame,
    ids: DataFrame,
    *columns: str,
    how: str = "inner",
    n_ids: Mapping[str, int] | None = None,
) -> DataFrame:
    """Join ``columns`` from ``ids`` for each pair's user and item, as ``user_<column>`` and ``item_<column>``.

    If the column values are small, pass each side's row count as ``n_ids`` so that a small side can be broadcast.
    """
    for side, key in SIDES.items():
        side_df = select_side(ids, side, *columns).toDF(
            key, *[f"{side}_{column}" for column in columns]
        )
        pairs = (
            lookup_bounded(pairs, side_df, key, n_ids[side], how)
            if n_ids
            else lookup(pairs, side_df, key, how)
        )
    return pairs


def filter_pairs_by_ids(pairs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the pairs whose user and item are both in ``ids``."""
    return join_to_pairs(pairs, ids, how="left_semi").select(pairs.columns)
