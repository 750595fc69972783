"""Contiguous integer indices for users and items, in descending order of frequency.

The mappings are ordinary tables. MLlib's ``StringIndexer`` gives the same indices but holds every id in one process.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, zeroifnull

from starloom.operators.ranking import add_position
from starloom.operators.sides import join_to_pairs, count_ratings_per_id
from starloom.schema import SIDE_ID, SIDES

INDEX_SCHEMA = "side string, id string, idx int"


def build_index(pairs: DataFrame) -> DataFrame:
    """Build a materialized index, contiguous from 0 on each side: ``side``, ``id``, ``idx`` and ``n_ratings``."""
    return build_index_from_counts(count_ratings_per_id(pairs))


def build_index_from_counts(counts: DataFrame) -> DataFrame:
    """Build the same index as :func:`build_index` from precomputed rating counts."""
    ranked = add_position(counts, [desc("n_ratings"), "id"], per_side=True)
    return ranked.select(
        *SIDE_ID, col("position").cast("int").alias("idx"), "n_ratings"
    )


def index_new_ids(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """Assign indices to the ids in ``pairs`` missing from ``index``, starting after each side's highest index."""
    new_ids = build_index_from_counts(
        count_ratings_per_id(pairs).join(index, SIDE_ID, "left_anti")
    )
    offsets = index.groupBy("side").agg((F.max("idx") + 1).alias("first_free"))
    # Broadcast the offsets, which have only one row per side.
    with_offsets = new_ids.join(broadcast(offsets), "side", "left")
    return with_offsets.select(
        *SIDE_ID, (zeroifnull("first_free") + col("idx")).alias("idx")
    )


def with_index(
    ratings: DataFrame, index: DataFrame, n_ids: Mapping[str, int] | None = None
) -> DataFrame:
    """Add ``user_id_idx`` and ``parent_asin_idx``, dropping rows with an id that is missing from ``index``."""
    index_cols = [col(f"{side}_idx").alias(f"{key}_idx") for side, key in SIDES.items()]
    return join_to_pairs(ratings, index, "idx", n_ids=n_ids).select(
        *ratings.columns, *index_cols
    )
