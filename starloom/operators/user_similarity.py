"""Jaccard similarity self-join on users' item sets, without comparing all users who share an item.

Uses prefix filtering (Bayardo, Ma and Srikant, 2007; Wang, Li and Feng, 2012). With each user's items sorted by
ascending frequency, two sets with enough overlap must share items in their prefixes. Only users who share a prefix
*signature* are compared, so popular items, which sort last, rarely generate candidates. There are no false negatives.
"""

from fractions import Fraction
from math import ceil, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from starloom.defaults import MIN_RATINGS
from starloom.operators.ranking import add_position
from starloom.operators.sides import count_by
from starloom.operators.skew import lookup, tiled_join
from starloom.schema import ITEM, PAIR, USER
from starloom.sources.scratch import StagedTable, materialize, stage

MIN_JACCARD = 0.5

# Small sets may contain only popular items, so they are matched on two shared items instead of one.
SMALL_SET_THRESHOLD = 32


def find_similar_users(
    pairs: DataFrame,
    min_jaccard: float = MIN_JACCARD,
    min_items: int = MIN_RATINGS,
    small_set: int = SMALL_SET_THRESHOLD,
) -> DataFrame:
    """Find all pairs of users with at least ``min_items`` items each and a similarity of at least ``min_jaccard``.

    ``pairs`` must be a materialized table of distinct user-item pairs. Returns ``user_a``, ``user_b``, ``n_common``
    and ``jaccard``, with ``user_a < user_b``.
    """
    threshold = Fraction(min_jaccard).limit_denominator(10_000)
    if not 0 < threshold <= 1 or ceil(threshold * min_items) < 2:
        raise ValueError(
            "min_jaccard must be at most 1 and, with min_items, demand two shared items or more"
        )

    members = _group_equal_sets(pairs, min_items)
    representatives = members.df.filter(col(USER) == col("leader")).select(USER, "size")
    user_items = materialize(lookup(pairs.select(PAIR), representatives, USER))
    matches = _verify_candidates(
        _candidates(user_items, threshold, small_set), user_items, threshold
    )
    if members.figures["has_copies"]:
        matches = _expand_group_matches(matches, members.df)
    return matches.select(
        least("large", "small").alias("user_a"),
        greatest("large", "small").alias("user_b"),
        "n_common",
        "jaccard",
    )


def _group_equal_sets(pairs: DataFrame, min_items: int) -> StagedTable:
    """Group users with identical item sets, so that only one representative per group needs to be matched.

    Returns each user's set ``size`` and ``leader``, the representative, which is the lowest user id in the group.
    """
    digests = [
        bit_xor(xxhash64(lit(seed), ITEM)).alias(f"digest_{seed}") for seed in (1, 2)
    ]
    item_sets = (
        pairs.groupBy(USER)
        .agg(count("*").alias("size"), *digests)
        .filter(col("size") >= min_items)
    )
    group_keys = ["size", "digest_1", "digest_2"]
    members = lookup(
        item_sets,
        item_sets.groupBy(group_keys).agg(F.min(USER).alias("leader")),
        group_keys,
    )
    return stage(
        members.select(USER, "size", "leader"),
        has_copies=bool_or(col(USER) != col("leader")),
    )


def _min_overlap(fraction: Fraction, size: Column) -> Column:
    """Return ``fraction * size``, rounded up."""
    return F.ceil(size * fraction.numerator / fraction.denominator)


def _build_signatures(
    user_items: DataFrame, threshold: Fraction, small_set: int
) -> DataFrame:
    """Build each set's prefix signatures, with ``room``: the maximum overlap if that signature is the first match.

    The prefix ends where this upper bound falls below ``threshold`` times the set size. A user pair is matched on
    two-item signatures if its smaller set has at most ``small_set`` items and on single-item signatures otherwise,
    so medium-sized sets get both kinds.
    """
    size = col("size")
    with_frequency = lookup(user_items, count_by(user_items, ITEM, "n_users"), ITEM)

    ranked = add_position(
        with_frequency.filter(size > small_set), [USER, "n_users", ITEM]
    )
    one_item_signatures = lookup(
        ranked, ranked.groupBy(USER).agg(F.max("position").alias("last")), USER
    ).select(
        USER,
        "size",
        xxhash64(ITEM).alias("signature"),
        (col("last") - col("position") + 1).alias("room"),
        lit(True).alias("native"),
    )

    sorted_items = sort_array(collect_list(struct("n_users", ITEM)))[ITEM]
    prefixes = (
        with_frequency.filter(size <= floor(small_set / threshold))
        .groupBy(USER, "size")
        .agg(
            F.slice(
                sorted_items, 1, (size - _min_overlap(threshold, size) + 2).cast("int")
            ).alias("prefix")
        )
    )
    exploded = prefixes.select("*", posexplode("prefix").alias("position", "second"))
    two_item_signatures = exploded.withColumn(
        "first", explode(F.slice("prefix", 1, col("position")))
    ).select(
        USER,
        "size",
        xxhash64("first", "second"),
        size - col("position") + 1,
        size <= small_set,
    )
    return one_item_signatures.filter(
        col("room") >= _min_overlap(threshold, size)
    ).union(two_item_signatures)


def _candidates(
    user_items: DataFrame, threshold: Fraction, small_set: int
) -> DataFrame:
    """Return the (``large``, ``small``) user pairs that share a signature and can still reach the required overlap."""
    signatures = materialize(_build_signatures(user_items, threshold, small_set))
    overlap_ratio = threshold / (1 + threshold)

    def alias_side(df: DataFrame, side: str) -> DataFrame:
        return df.select("signature", USER, "size", "room").toDF(
            "signature", side, f"{side}_size", f"{side}_room"
        )

    # The smaller set of a pair must share a larger fraction of its items, so it can use an even shorter prefix.
    in_short_prefix = col("native") & (
        col("room") >= _min_overlap(2 * overlap_ratio, col("size"))
    )
    joined = tiled_join(
        alias_side(signatures, "large"),
        alias_side(signatures.filter(in_short_prefix), "small"),
        "signature",
    )
    is_ordered = expr("(small_size, small) < (large_size, large)")
    required_overlap = _min_overlap(
        overlap_ratio, col("large_size") + col("small_size")
    )
    can_match = least("large_room", "small_room") >= required_overlap
    return (
        joined.filter(is_ordered & can_match)
        .select("large", "large_size", "small", "small_size")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, user_items: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the candidates that meet ``threshold``, counting overlap by semi-joining the smaller set to the larger."""
    probe_items = lookup(
        candidates, user_items.select(col(USER).alias("small"), ITEM), "small"
    )
    shared_items = lookup(
        probe_items,
        user_items.select(col(USER).alias("large"), ITEM),
        ["large", ITEM],
        "left_semi",
    )
    overlap_counts = shared_items.groupBy(candidates.columns).agg(
        count("*").alias("n_common")
    )
    union_size = col("large_size") + col("small_size") - col("n_common")
    matches = overlap_counts.filter(
        col("n_common") >= _min_overlap(threshold, union_size)
    )
    return matches.select(
        "large", "small", "n_common", (col("n_common") / union_size).alias("jaccard")
    )


def _expand_group_matches(matches: DataFrame, members: DataFrame) -> DataFrame:
    """Expand matches between representatives to all group members, and add the pairs within each group."""
    duplicate_groups = (
        members.filter(col(USER) != col("leader")).select("leader", "size").distinct()
    )
    user_pairs = matches.union(
        duplicate_groups.select("leader", "leader", "size", lit(1.0))
    )
    user_pairs = user_pairs.withColumn("same_set", col("large") == col("small"))
    for side in ("large", "small"):
        side_members = members.select(col("leader").alias(side), USER)
        user_pairs = (
            tiled_join(materialize(user_pairs), side_members, side)
            .drop(side)
            .withColumnRenamed(USER, side)
        )
    return user_pairs.filter(~col("same_set") | (col("small") < col("large")))
