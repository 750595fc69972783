"""The preparation job: clean raw reviews into a validated ratings table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import floor, format_string, when

from starloom.concurrency import side_by_side
from starloom.defaults import MIN_RATINGS
from starloom.functions.rules import in_range
from starloom.operators.cleaning import (
    filter_complete_rows,
    filter_min_ratings,
    latest_per_pair,
)
from starloom.operators.cores import k_core
from starloom.operators.profiling import (
    compute_matrix_profile,
    compute_rating_distribution,
)
from starloom.operators.quality import RuleResult, validate
from starloom.schema import RATING_COLUMNS
from starloom.sources.outputs import write_parquet
from starloom.sources.scratch import StagedTable, materialize, scratch_scope, stage

log = logging.getLogger(__name__)

# Subdirectory of the published table that holds the raw rating distribution. Readers of the table skip it.
DISTRIBUTION_REPORT = "_report/rating_distribution"


@dataclass(frozen=True)
class PreparationResult:
    """The published ``ratings`` and the metrics reported during preparation."""

    ratings: DataFrame
    raw_profile: Row
    raw_distribution: DataFrame
    n_kept: int
    rules: list[RuleResult]


def prepare_ratings(
    reviews: DataFrame,
    output_path: str,
    min_ratings: int = MIN_RATINGS,
    to_core: bool = False,
) -> PreparationResult:
    """Write the latest rating for each user-item pair to the Parquet table at ``output_path``.

    Users and items with fewer than ``min_ratings`` ratings are dropped in a single pass. With ``to_core``, filtering
    repeats until all meet the minimum (the k-core), which is then validated too. If any rule fails,
    ``ValidationError`` lists every failure and ``output_path`` is left untouched.

    ``reviews`` is read once, and the rows written are exactly the rows validated. The raw rating distribution is
    published with them, as the table :data:`DISTRIBUTION_REPORT`.
    """
    spark = reviews.sparkSession
    with scratch_scope(spark):
        raw = materialize(reviews.select(RATING_COLUMNS))

        def clean_and_stage() -> StagedTable:
            latest = latest_per_pair(filter_complete_rows(raw))
            return stage(
                k_core(latest, min_ratings)
                if to_core
                else filter_min_ratings(latest, min_ratings)
            )

        (profile, distribution), cleaned = side_by_side(
            spark, [lambda: _report_raw_stats(raw), clean_and_stage]
        )
        log.info(
            "kept %d ratings, %.1f%% of raw",
            cleaned.n_rows,
            100 * cleaned.n_rows / max(profile.n_reviews, 1),
        )
        rule_results = validate(cleaned.df, min_ratings if to_core else None)
        ratings = write_parquet(cleaned.df, output_path)
        report = write_parquet(distribution, f"{output_path}/{DISTRIBUTION_REPORT}")
        return PreparationResult(ratings, profile, report, cleaned.n_rows, rule_results)


def _report_raw_stats(raw: DataFrame) -> tuple[Row, DataFrame]:
    profile = compute_matrix_profile(raw).first()
    distribution = materialize(compute_rating_distribution(raw))
    log.info(
        "raw: %d reviews, %d users, %d items, matrix fill %s",
        profile.n_reviews,
        profile.n_users,
        profile.n_items,
        profile.density,
    )
    bucket = when(in_range(), format_string("%d stars", floor("rating"))).otherwise(
        "missing or off the scale"
    )
    for label, n_reviews, share in sorted(
        distribution.groupBy(bucket).sum("n_reviews", "share").collect()
    ):
        log.info("%s: %d reviews (%.1f%%)", label, n_reviews, 100 * share)
    return profile, distribution
