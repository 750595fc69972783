"""Data quality rules for rating tables, and validation that stops a job from publishing an invalid table."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from starloom.functions.aggregates import total
from starloom.functions.rules import has_null, out_of_range
from starloom.operators.sides import explode_sides, is_side, count_ratings_per_id
from starloom.schema import PAIR, RATING_COLUMNS, SIDE_ID

log = logging.getLogger(__name__)

# Rules whose metric is a row count.
COUNT_BASED_RULES = ["rating_range", "no_nulls", "no_repeats", "non_empty"]


class RuleResult(NamedTuple):
    """The outcome of one rule. ``passed`` is None for informational metrics."""

    rule: str
    hard: bool
    value: int | None
    passed: bool | None


class ValidationError(Exception):
    """Raised when a table fails a hard rule. ``results`` holds all results and ``broken`` names the failed rules."""

    def __init__(self, results: Sequence[RuleResult]):
        self.results = list(results)
        self.broken = [result.rule for result in results if result.passed is False]
        super().__init__(f"ratings break these rules: {', '.join(self.broken)}")


def compute_quality_metrics(ratings: DataFrame, *group_cols: str) -> DataFrame:
    """Compute one metric column per rule in a single scan, grouped by ``group_cols``."""
    per_pair = ratings.groupBy(*group_cols, *PAIR).agg(
        count_if(out_of_range()).alias("rating_range"),
        count_if(has_null()).alias("no_nulls"),
        (count("*") - 1).alias("no_repeats"),
        count("*").alias("non_empty"),
    )
    exploded = explode_sides(per_pair, *group_cols, *COUNT_BASED_RULES)
    per_id = exploded.groupBy(*group_cols, *SIDE_ID).agg(
        *[F.sum(name).alias(name) for name in COUNT_BASED_RULES]
    )
    return per_id.groupBy(*group_cols).agg(
        *[
            total(when(is_side("user"), col(name))).alias(name)
            for name in COUNT_BASED_RULES
        ],
        *[
            F.min(when(is_side(side), col("non_empty"))).alias(f"min_per_{side}")
            for side in ("user", "item")
        ],
    )


def evaluate_rules(min_ratings: int | None = None) -> Column:
    """Evaluate a row of :func:`compute_quality_metrics`, returning an array of (rule, hard, value, passed) structs.

    The minimum rating counts per user and per item are informational, unless ``min_ratings`` makes them hard rules.
    """
    conditions: dict[str, Column | None] = {
        "rating_range": col("rating_range") == 0,
        "no_nulls": col("no_nulls") == 0,
        "no_repeats": col("no_repeats") == 0,
        "non_empty": col("non_empty") > 0,
    }
    for rule in ("min_per_user", "min_per_item"):
        conditions[rule] = (
            None
            if min_ratings is None
            else col(rule).isNull() | (col(rule) >= min_ratings)
        )
    return array(
        *[
            struct(
                lit(rule).alias("rule"),
                lit(condition is not None).alias("hard"),
                col(rule).alias("value"),
                lit(condition).cast("boolean").alias("passed"),
            )
            for rule, condition in conditions.items()
        ]
    )


def build_quality_report(
    ratings: DataFrame, min_ratings: int | None = None
) -> DataFrame:
    """Return one row per rule with ``rule``, ``hard``, ``value`` and ``passed``."""
    return compute_quality_metrics(ratings).select(inline(evaluate_rules(min_ratings)))


def validate(ratings: DataFrame, min_ratings: int | None = None) -> list[RuleResult]:
    """Evaluate and log every rule, then raise :class:`ValidationError` if any hard rule failed."""
    return _enforce_hard_rules(
        [
            RuleResult(*row)
            for row in build_quality_report(ratings, min_ratings).collect()
        ]
    )


def validate_minimum(pairs: DataFrame, min_ratings: int) -> list[RuleResult]:
    """Like :func:`validate`, but only check that every user and every item has at least ``min_ratings`` pairs."""
    min_counts = sorted(
        count_ratings_per_id(pairs).groupBy("side").min("n_ratings").collect(),
        reverse=True,
    )
    return _enforce_hard_rules(
        [
            RuleResult(f"min_per_{side}", True, value, value >= min_ratings)
            for side, value in min_counts
        ]
    )


def _enforce_hard_rules(results: list[RuleResult]) -> list[RuleResult]:
    for result in results:
        status = {True: "pass", False: "FAIL", None: "info"}[result.passed]
        log.info("%s %s: %s", status, result.rule, result.value)
    if any(result.passed is False for result in results):
        raise ValidationError(results)
    return results


def find_invalid_rows(reviews: DataFrame) -> DataFrame:
    """Return the rows that fail the null or range check, with ``has_null`` and ``out_of_range`` flags."""
    flagged = reviews.select(
        *RATING_COLUMNS,
        has_null().alias("has_null"),
        out_of_range().alias("out_of_range"),
    )
    return flagged.filter(col("has_null") | col("out_of_range"))
