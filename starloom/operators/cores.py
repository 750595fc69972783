"""K-core filtering: find the largest set of pairs in which every user and every item has at least k ratings.

Removing items below k can push users below k and vice versa, so a single filter pass does not guarantee the minimum.
The core is the result of repeating the filter until convergence (peeling). It is unique and may be empty.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, explode, expr, lit

from starloom.defaults import MIN_RATINGS
from starloom.operators.cleaning import (
    filter_min_ratings,
    min_rating_count,
    with_rating_counts,
)
from starloom.operators.profiling import density
from starloom.operators.sides import (
    explode_sides,
    is_side,
    select_side,
    filter_pairs_by_ids,
    count_ratings_per_id,
)
from starloom.operators.skew import lookup_bounded
from starloom.schema import PAIR, PARTNER_COLUMNS, SIDE_ID, SIDES
from starloom.sources.outputs import create_small_df
from starloom.sources.scratch import StagedTable, materialize, stage

# An id has one count for each threshold ``k`` at which it has not been removed yet.
_COUNT_KEY = [*SIDE_ID, "k"]


class PeelingStep(NamedTuple):
    """Counts after one peeling iteration, which removes users below k and then items below k."""

    round_no: int
    n_ratings: int
    n_users: int
    n_items: int
    n_removed: int


@dataclass(frozen=True)
class Peeling:
    """Result of k-core peeling: the ``core`` rows and a ``trace`` of the iterations."""

    core: DataFrame
    trace: list[PeelingStep]

    def trace_table(self) -> DataFrame:
        """Return the trace as a DataFrame, from the input (round 0) to the first round that removed nothing."""
        schema = "round_no int, n_ratings bigint, n_users bigint, n_items bigint, n_removed bigint"
        return create_small_df(self.core.sparkSession, self.trace, schema)


def k_core(ratings: DataFrame, k: int = MIN_RATINGS) -> DataFrame:
    """Return the k-core of a table with one row per pair."""
    # The single-pass filter is the cheapest way to drop the long tail, which accounts for nearly all removals.
    return peel(materialize(filter_min_ratings(ratings, k)), k).core


def core_additions(
    core: DataFrame, pairs: DataFrame, k: int = MIN_RATINGS
) -> DataFrame:
    """Return the pairs to add to a materialized k-core after the dataset has grown to ``pairs``.

    Adding data never shrinks the core, so its ids are exempt and only the pairs outside it are peeled.
    """
    candidates = materialize(
        filter_min_ratings(pairs.select(PAIR), k).join(core, PAIR, "left_anti")
    )
    return peel(candidates, k, exempt=materialize(count_ratings_per_id(core))).core


def core_sweep(pairs: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Return a materialized table's k-core shape and single-pass row count for each ``k`` in ``thresholds``.

    Each id has one count per ``k``, so all cores are peeled in the same scans of the pairs.
    """
    k_values = sorted(set(thresholds))
    with_min_count = with_rating_counts(pairs).select(
        *PAIR, min_rating_count().alias("fewest")
    )
    candidates = materialize(with_min_count.filter(col("fewest") >= k_values[0]))
    per_k = candidates.withColumn("k", explode(lit(k_values))).filter(
        col("fewest") >= col("k")
    )
    active = _stage_counts(
        explode_sides(per_k, "k").groupBy(_COUNT_KEY).agg(count("*").alias("n_ratings"))
    )
    single_pass_sizes = materialize(
        active.df.groupBy("k").agg(_sizes()["n_ratings"].alias("n_single_pass"))
    )
    while active.figures["n_thin"]:
        active = _peel_once(candidates, active, k_values[-1])

    core_sizes = active.df.groupBy("k").agg(
        *[size.alias(name) for name, size in _sizes().items()]
    )
    thresholds_df = create_small_df(pairs.sparkSession, zip(k_values), "k int")
    shapes = (
        thresholds_df.join(core_sizes, "k", "left")
        .join(single_pass_sizes, "k", "left")
        .fillna(0)
    )
    return shapes.select(
        "k",
        "n_ratings",
        "n_users",
        "n_items",
        density("n_ratings").alias("density"),
        "n_single_pass",
    )


def peel(
    pairs: DataFrame, k: int = MIN_RATINGS, exempt: DataFrame | None = None
) -> Peeling:
    """Alternately remove users and items below ``k`` until none remain, keeping the ids in the ``exempt`` counts.

    The only state is a count per remaining id, and each iteration subtracts the pairs of the ids just removed. The
    materialized table ``pairs`` is scanned for those pairs, and rewritten only once half of its ids are removed.
    """
    counts = count_ratings_per_id(pairs).withColumn("k", lit(k))
    active = _stage_counts(
        counts if exempt is None else counts.join(exempt, SIDE_ID, "left_anti")
    )
    n_materialized_ids = active.n_rows

    def get_remaining_pairs() -> DataFrame:
        return filter_pairs_by_ids(
            pairs, active.df if exempt is None else active.df.drop("k").union(exempt)
        )

    sizes = [active.figures]
    while active.figures["n_thin"]:
        if 2 * active.n_rows <= n_materialized_ids:
            pairs, n_materialized_ids = (
                materialize(get_remaining_pairs()),
                active.n_rows,
            )
        active = _peel_once(pairs, active, k)
        sizes.append(active.figures)

    trace = [
        PeelingStep(
            i,
            curr["n_ratings"],
            curr["n_users"],
            curr["n_items"],
            prev["n_ratings"] - curr["n_ratings"],
        )
        for i, (prev, curr) in enumerate(pairwise([sizes[0], *sizes, sizes[-1]]))
    ]
    return Peeling(get_remaining_pairs(), trace)


def _sizes() -> dict[str, Column]:
    return {
        "n_ratings": expr("coalesce(sum(if(side = 'user', n_ratings, 0)), 0)"),
        "n_users": count_if(is_side("user")),
        "n_items": count_if(is_side("item")),
    }


def _is_below_k() -> Column:
    return expr("n_ratings < k")


def _stage_counts(counts: DataFrame) -> StagedTable:
    return stage(counts, n_thin=count_if(_is_below_k()), **_sizes())


def _peel_once(pairs: DataFrame, active: StagedTable, max_k: int) -> StagedTable:
    """Remove users below k, then the items left below k. Return the updated counts and discard ``active``."""
    is_below_k = _is_below_k()
    # Apart from the ids already below k, only the items rated by removed users can drop below it.
    max_removed = active.figures["n_thin"] * max_k

    def decrement_counts(counts: DataFrame, side: str, removed: DataFrame) -> DataFrame:
        removed_pairs = lookup_bounded(
            pairs.select(PAIR), removed, PARTNER_COLUMNS[side], max_removed
        )
        deltas = removed_pairs.selectExpr(
            f"'{side}' AS side", f"{SIDES[side]} AS id", "k", "-1 AS n_ratings"
        )
        # A join would infer these null filters for only one consumer of the result, causing a second shuffle.
        entries = (
            counts.filter(is_side(side))
            .unionByName(deltas)
            .filter("id IS NOT NULL AND k IS NOT NULL")
        )
        return (
            entries.groupBy(_COUNT_KEY)
            .agg(expr("sum(n_ratings) AS n_ratings"))
            .filter("n_ratings > 0")
        )

    items = decrement_counts(
        active.df,
        "item",
        removed=select_side(active.df.filter(is_below_k), "user", "k"),
    )
    users = decrement_counts(
        active.df.filter(~is_below_k),
        "user",
        removed=select_side(items.filter(is_below_k), "item", "k"),
    )
    remaining = _stage_counts(users.union(items.filter(~is_below_k)))
    active.discard()
    return remaining
