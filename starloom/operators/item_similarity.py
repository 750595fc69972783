"""Item-item collaborative filtering using the exact cosine similarity of item rating vectors.

A user with d ratings contributes to d * d cells of the similarity matrix. Those cells are never exploded into rows:

* Items are partitioned into tiles of equal cost. Each task multiplies its tile by the rating lists of the users
  involved and returns only each item's top neighbours.
* An item too expensive for one tile is salted by user across several, and Spark aggregates its partial sums.
* A *heavy user* (whale), whose cells alone are a large share of the total cost, is excluded from the multiplication.
  Heavy users' ratings form a short vector per item, and the neighbours they contribute are found by vector search.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    pmod,
    rint,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.defaults import NUM_RECOMMENDATIONS
from starloom.functions.aggregates import total
from starloom.functions.vectors import divide
from starloom.kernels.co_ratings import compute_co_rating_similarities
from starloom.operators.ranking import top_per_group, add_position
from starloom.operators.search import find_nearest_neighbours
from starloom.operators.sides import count_by
from starloom.operators.skew import (
    lookup,
    salt_bucket_count,
    hash_salt,
    repartition_by_keys,
)
from starloom.schema import ITEM, PAIR, USER
from starloom.sources.scratch import StagedTable, materialize, stage

# Similarities and scores that are equal when rounded to this many decimals are treated as ties.
SIMILARITY_DECIMALS = 9

CELLS_PER_TILE = 1_000_000
RATINGS_PER_LIST = 4_096

# A heavy user has more ratings than this, and over 1 / MAX_HEAVY_USERS of the cells left after excluding heavier users.
HEAVY_USER_THRESHOLD = 2_000
MAX_HEAVY_USERS = 64


def compute_item_neighbours(
    ratings: DataFrame,
    n: int = NUM_RECOMMENDATIONS,
    cells_per_tile: int = CELLS_PER_TILE,
    whale_ratings: int = HEAVY_USER_THRESHOLD,
) -> DataFrame:
    """Find each item's ``n`` most similar co-rated items, given a materialized table of positive ratings.

    Returns ``parent_asin``, ``rank``, ``neighbour``, ``n_common`` and ``cosine``. Ties are broken by ascending
    neighbour id.
    """
    user_counts = stage(
        count_by(ratings, USER, "n_by_user"),
        cells=total(F.pow("n_by_user", 2)),
        most=F.max("n_by_user"),
    )
    heavy_users, n_cells = _find_heavy_users(user_counts, whale_ratings)
    with_counts = lookup(
        ratings.select(*PAIR, "rating"), user_counts.df, USER
    ).withColumn("by_whale", col(USER).isin(heavy_users))
    items = _compute_item_stats(with_counts)
    if not heavy_users:
        items = items.drop("slack")

    similarities = _compute_tiled_similarities(
        with_counts.filter(~col("by_whale")), items, n, n_cells, cells_per_tile
    )
    if heavy_users:
        similarities = _add_heavy_user_contributions(
            similarities, ratings, heavy_users, items, n
        )

    top_n = top_per_group(
        similarities, ["item"], [_scale_and_round("cosine").desc(), "neighbour"], n
    )
    for join_key, id_col in (("item", ITEM), ("neighbour", "neighbour_id")):
        top_n = lookup(
            top_n, items.select("number", ITEM).toDF(join_key, id_col), join_key
        )
    return top_n.select(
        ITEM, "rank", col("neighbour_id").alias("neighbour"), "n_common", "cosine"
    )


def recommend_item_based(
    ratings: DataFrame, neighbours: DataFrame, n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each user's top ``n`` unrated items. Each rating adds rating * cosine to its item's neighbours' scores."""
    neighbour_lists = neighbours.groupBy(ITEM).agg(
        collect_list(struct("neighbour", "cosine")).alias("near")
    )
    candidates = lookup(ratings, neighbour_lists, ITEM).select(
        USER, "rating", inline("near")
    )
    votes = candidates.select(
        USER,
        col("neighbour").alias(ITEM),
        (col("rating") * col("cosine")).alias("vote"),
    )
    # Union the user's own ratings as null votes, so already rated items are excluded without an extra shuffle.
    grouped = votes.unionByName(ratings.select(PAIR), allowMissingColumns=True).groupBy(
        PAIR
    )
    scores = grouped.agg(
        F.sum("vote").alias("score"), bool_or(col("vote").isNull()).alias("is_rated")
    )
    top_n = top_per_group(
        scores.filter(~col("is_rated")),
        [USER],
        [_scale_and_round("score").desc(), ITEM],
        n,
    )
    return top_n.select(USER, "rank", ITEM, "score")


def _scale_and_round(col_name: str) -> Column:
    return rint(col(col_name) * 10**SIMILARITY_DECIMALS)


def _find_heavy_users(
    user_counts: StagedTable, whale_ratings: int
) -> tuple[list[str], float]:
    """Return the heavy user ids and the total cell count of all other users."""
    heavy_users = []
    n_cells = user_counts.figures["cells"]
    if (user_counts.figures["most"] or 0) > whale_ratings:
        for user, n_ratings in user_counts.df.orderBy(desc("n_by_user"), USER).take(
            MAX_HEAVY_USERS
        ):
            if n_ratings <= whale_ratings or n_ratings**2 <= n_cells / MAX_HEAVY_USERS:
                break
            heavy_users.append(user)
            n_cells -= n_ratings**2
    return heavy_users, n_cells


def _compute_item_stats(ratings_with_counts: DataFrame) -> DataFrame:
    """Compute per-item statistics.

    ``number`` is the item's index in id order, ``cells`` its multiplication cost, ``norm`` its L2 norm, and ``slack``
    the norm of its heavy-user ratings divided by ``norm``.
    """
    squared_rating = col("rating") * col("rating")
    items = ratings_with_counts.groupBy(ITEM).agg(
        total(when(~col("by_whale"), col("n_by_user"))).alias("cells"),
        sqrt(F.sum(squared_rating)).alias("norm"),
        sqrt(
            total(when(col("by_whale"), squared_rating)) / F.sum(squared_rating)
        ).alias("slack"),
    )
    return add_position(items, [ITEM]).withColumn("number", col("position").cast("int"))


def _compute_tiled_similarities(
    ratings_with_counts: DataFrame,
    items: DataFrame,
    n: int,
    n_cells: float,
    cells_per_tile: int,
) -> DataFrame:
    """Compute ``n_common`` and ``cosine`` per ``item`` and ``neighbour``, for at least all top-``n`` candidates."""
    parallelism = ratings_with_counts.sparkSession.sparkContext.defaultParallelism
    n_tiles = max(parallelism, ceil(n_cells / cells_per_tile))
    n_item_buckets = salt_bucket_count(col("cells"), max(1, cells_per_tile // 2))
    entries = lookup(ratings_with_counts, items, ITEM).withColumns(
        {
            "tile": pmod(
                xxhash64("number", hash_salt(USER, n_item_buckets)), lit(n_tiles)
            ),
            "share": col("rating") / col("norm"),
            "whole": n_item_buckets == 1,
            "piece": hash_salt(
                "number", salt_bucket_count(col("n_by_user"), RATINGS_PER_LIST)
            ),
        }
    )

    def collect_rating_lists(
        prefix: str, group_col: str, fields: list[str]
    ) -> DataFrame:
        grouped = entries.groupBy(USER, group_col).agg(
            collect_list(struct(*fields)).alias("list")
        )
        return grouped.select(
            USER,
            group_col,
            *[col("list")[field].alias(f"{prefix}_{field}") for field in fields],
        )

    fields = [name for name in ("number", "share", "slack") if name in entries.columns]
    tile_lists = collect_rating_lists("own", "tile", [*fields, "whole"])
    user_lists = collect_rating_lists("other", "piece", fields)
    tiles = repartition_by_keys(
        lookup(tile_lists, user_lists, USER).drop(USER, "piece"), "tile"
    ).groupBy("tile")
    partial_sums = tiles.applyInArrow(
        lambda tile: compute_co_rating_similarities(tile, n, SIMILARITY_DECIMALS),
        "item int, neighbour int, n_common bigint, cosine double",
    )
    return partial_sums.groupBy("item", "neighbour").agg(
        F.sum("n_common").alias("n_common"), F.sum("cosine").alias("cosine")
    )


def _add_heavy_user_contributions(
    similarities: DataFrame,
    ratings: DataFrame,
    heavy_users: list[str],
    items: DataFrame,
    n: int,
) -> DataFrame:
    """Add the heavy users' contributions to ``similarities``, including neighbours co-rated only by heavy users.

    Such a neighbour can only be in an item's top ``n`` if it is in the top ``n`` by heavy-user contribution alone.
    """
    rating_cols = [
        total(when(col(USER) == user, col("rating"))) for user in heavy_users
    ]
    heavy_ratings = (
        ratings.filter(col(USER).isin(heavy_users))
        .groupBy(ITEM)
        .agg(array(*rating_cols).alias("stars"))
    )
    features = divide("stars", col("norm")).alias("features")
    vectors = materialize(
        heavy_ratings.join(items, ITEM).select(col("number").alias("id"), features)
    )
    nearest = find_nearest_neighbours(vectors, n, SIMILARITY_DECIMALS)
    candidates = nearest.select(
        col("id").alias("item"), explode("matches.id").alias("neighbour")
    )

    item_pairs = similarities.join(candidates, ["item", "neighbour"], "full")
    for join_key in ("item", "neighbour"):
        item_pairs = lookup(
            item_pairs, vectors.toDF(join_key, f"{join_key}_shares"), join_key, "left"
        )
    products = [
        zeroifnull(col("item_shares")[i] * col("neighbour_shares")[i])
        for i in range(len(heavy_users))
    ]
    n_common = sum(
        ((product > 0).cast("bigint") for product in products), zeroifnull("n_common")
    )
    combined = item_pairs.withColumns(
        {"n_common": n_common, "cosine": sum(products, zeroifnull("cosine"))}
    )
    return combined.filter(col("n_common") > 0).select(similarities.columns)
