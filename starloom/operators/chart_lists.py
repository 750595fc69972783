"""Top-N recommendations from a global item ranking, excluding the items each user has already seen.

To avoid a user-item cross join, the ranking is split into pages of 64 positions, and a user's seen items on each page
are stored as a bitmask. Most users only need the first page, which does not require shuffling their seen items.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    posexplode,
)

from starloom.defaults import NUM_RECOMMENDATIONS
from starloom.operators.ranking import top_per_group, add_position
from starloom.operators.sides import count_by
from starloom.operators.skew import (
    explode_salts,
    lookup,
    salt_bucket_count,
    semi_join_ids,
)
from starloom.schema import ITEM, PAIR, USER
from starloom.sources.outputs import create_small_df
from starloom.sources.scratch import materialize, stage

_PAGE_SIZE = 64


def recommend_top_unseen(
    scores: DataFrame, users: DataFrame, seen: DataFrame, n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend the ``n`` highest-scoring items per user, excluding pairs in ``seen``. ``users`` must be distinct.

    Returns ``user_id``, ``rank``, ``parent_asin`` and ``score``. Ties are broken by ascending item id.
    """
    scores, order_by = scores.select(ITEM, "score"), [desc("score"), ITEM]
    top_items = [
        (*row, position)
        for position, row in enumerate(scores.orderBy(*order_by).take(_PAGE_SIZE))
    ]
    first_page = broadcast(
        create_small_df(
            scores.sparkSession,
            top_items,
            f"{ITEM} string, score double, position bigint",
        )
    )
    seen_masks = seen.join(first_page, ITEM).groupBy(USER).agg(_seen_positions_mask())
    needs_more_pages = bit_count("taken") > _PAGE_SIZE - n
    masks = stage(
        users.select(USER).join(seen_masks, USER, "left").fillna(0),
        n_deep=count_if(needs_more_pages),
    )

    unseen = masks.df.filter(~needs_more_pages).select(
        USER, posexplode(_first_unseen_positions(n)).alias("at", "position")
    )
    recs = unseen.join(first_page, "position").select(
        USER, (col("at") + 1).alias("rank"), ITEM, "score"
    )
    if not masks.figures["n_deep"]:
        return recs

    multi_page_users = masks.df.filter(needs_more_pages).select(USER)
    multi_page_seen = materialize(
        semi_join_ids(seen.select(PAIR), multi_page_users, masks.figures["n_deep"])
    )
    return recs.union(
        _recommend_across_pages(
            add_position(scores, order_by), multi_page_users, multi_page_seen, n
        ).select(recs.columns)
    )


def _recommend_across_pages(
    ranked_items: DataFrame, users: DataFrame, seen: DataFrame, n: int
) -> DataFrame:
    """Recommend using one row per user and page. A user who has seen d items only needs the first d + n positions."""
    positions = ranked_items.select(
        ITEM, "position", expr(f"int(position div {_PAGE_SIZE})").alias("page")
    )
    seen_masks = (
        lookup(seen, positions, ITEM).groupBy(USER, "page").agg(_seen_positions_mask())
    )
    seen_counts = users.join(count_by(seen, USER, "n_seen"), USER, "left").fillna(0)
    pages = seen_counts.select(
        USER,
        explode_salts(salt_bucket_count(col("n_seen") + n, _PAGE_SIZE)).alias("page"),
    )

    unseen = (
        pages.join(seen_masks, [USER, "page"], "left")
        .fillna(0)
        .withColumn("place", explode(_first_unseen_positions(n)))
    )
    candidates = unseen.select(
        USER, (col("page").cast("bigint") * _PAGE_SIZE + col("place")).alias("position")
    )
    return lookup(
        top_per_group(candidates, [USER], ["position"], n), ranked_items, "position"
    )


def _seen_positions_mask() -> Column:
    """Aggregate a group's positions into ``taken``, a bitmask of their offsets within the page."""
    return expr(f"bit_or(shiftleft(1L, int(position % {_PAGE_SIZE}))) AS taken")


def _first_unseen_positions(n: int) -> Column:
    """Return the first ``n`` offsets within a page that are not set in the ``taken`` bitmask."""
    candidate_offsets = expr(
        f"sequence(0, least({n} + bit_count(taken), {_PAGE_SIZE}) - 1)"
    )
    return F.slice(
        F.filter(candidate_offsets, lambda offset: bit_get("taken", offset) == 0), 1, n
    )
