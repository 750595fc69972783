"""Rating tables updated incrementally from the review feed. Results do not depend on arrival order or lateness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, get, inline, lit, size, struct

from starloom import schema
from starloom.defaults import MIN_RATINGS
from starloom.functions.aggregates import collect_in_order
from starloom.functions.rules import is_valid
from starloom.operators.cleaning import latest_per_pair, filter_valid_rows
from starloom.operators.merging import EXACT_SUM, item_figure_entries
from starloom.operators.ranking import top_per_group
from starloom.operators.sides import explode_sides
from starloom.operators.titles import add_titles
from starloom.plans.refresh import LatestRatings, ReducedRatings
from starloom.schema import ID_SIDE, ITEM, PAIR, SIDE_ID
from starloom.sources.scratch import StagedTable
from starloom.sources.tables import KeyedTable
from starloom.streaming.job import StreamJob
from starloom.streaming.state import RunningTotals


class LatestRatingsStream(StreamJob):
    """Upserts each pair's latest rating. The state store tracks these, so a batch never reads the stored table."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._ratings = KeyedTable(
            spark, f"{folder}/ratings", schema.RATINGS_SCHEMA, PAIR
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return latest_per_pair(filter_valid_rows(stream))

    def absorb(self, batch: StagedTable, batch_id: int) -> None:
        self._ratings.upsert(batch.df, batch_id)

    def read(self) -> DataFrame:
        return self._ratings.read()


class ReducedRatingsStream(StreamJob):
    """Applies the single-pass filter to the latest ratings, withholding each until its user and item both qualify."""

    def __init__(
        self, spark: SparkSession, folder: str, min_ratings: int = MIN_RATINGS
    ):
        super().__init__(spark, folder)
        self._ratings = ReducedRatings(spark, folder, min_ratings)

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_valid_rows(stream)

    def absorb(self, batch: StagedTable, batch_id: int) -> None:
        self._ratings.refresh(batch.df, gated=False)

    def read(self) -> DataFrame:
        return self._ratings.table.read()


class ItemStatsStream(StreamJob):
    """Maintains each item's rating count, five-star count and mean, using only each user's latest rating."""

    def __init__(self, spark: SparkSession, folder: str, products: DataFrame):
        super().__init__(spark, folder)
        self._products = products
        self._ratings = LatestRatings(spark, f"{folder}/ratings")
        stats_schema = f"{ITEM} string, n_ratings bigint, n_five_star bigint, rating_sum {EXACT_SUM}"
        self._figures = RunningTotals(spark, f"{folder}/figures", stats_schema, [ITEM])

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_valid_rows(stream)

    def absorb(self, batch: StagedTable, batch_id: int) -> None:
        changes_df = self._ratings.changes(batch.df).df
        # Update the stats first, idempotently. Until the ratings are upserted, a retry computes the same changes.
        self._figures.add(item_figure_entries(changes_df), batch_id)
        self._ratings.table.upsert(changes_df, batch_id)

    def read(self) -> DataFrame:
        mean_rating = (col("rating_sum").cast("double") / col("n_ratings")).alias(
            "mean_rating"
        )
        stats_df = add_titles(self._figures.read(), self._products)
        return stats_df.select(ITEM, "title", "n_ratings", "n_five_star", mean_rating)


class ThresholdCrossingsStream(StreamJob):
    """Tracks when each user and item reaches ``min_ratings`` pairs, starting from the reviews in ``history_df``.

    Only each id's first ``min_ratings`` partners (a user's items or an item's users) are stored, with their arrival
    times, which are null for historical pairs. This bounds the state for hot keys and is enough to correct the result
    when rows arrive out of order. ``history_df`` is read only on the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history_df: DataFrame,
        min_ratings: int = MIN_RATINGS,
    ):
        super().__init__(spark, folder)
        self._min_ratings = min_ratings
        table_schema = "side string, id string, firsts array<struct<partner:string,arrived_at:timestamp_ntz>>"
        self._firsts = KeyedTable(
            spark, f"{folder}/first_partners", table_schema, ID_SIDE
        )
        if not self._firsts.exists():
            null_arrived_at = lit(None).cast("timestamp_ntz").alias("arrived_at")
            self._firsts.replace(
                self._first_partners(
                    explode_sides(filter_valid_rows(history_df), null_arrived_at)
                )
            )

    def transform(self, stream: DataFrame) -> DataFrame:
        return explode_sides(stream.filter(is_valid()), "arrived_at")

    def absorb(self, batch: StagedTable, batch_id: int) -> None:
        existing_df = self._firsts.find(batch.df.select(SIDE_ID), batch.n_rows).select(
            *SIDE_ID, inline("firsts")
        )
        self._firsts.upsert(
            self._first_partners(existing_df.unionByName(batch.df)), batch_id
        )

    def _first_partners(self, arrivals_df: DataFrame) -> DataFrame:
        # Wrap in a struct so a historical pair's null arrival time sorts first instead of being ignored by min().
        first_arrival = F.min(struct("arrived_at"))["arrived_at"].alias("arrived_at")
        partners_df = arrivals_df.groupBy(*SIDE_ID, "partner").agg(first_arrival)
        earliest_df = top_per_group(
            partners_df, SIDE_ID, ["arrived_at", "partner"], self._min_ratings
        )
        first_partners = collect_in_order(
            struct("partner", "arrived_at"), "rank"
        ).alias("firsts")
        return earliest_df.groupBy(SIDE_ID).agg(first_partners)

    def read(self) -> DataFrame:
        """Return the ids that crossed the threshold, with ``n_before`` (historical pair count) and ``reached_at``."""
        arrivals = col("firsts.arrived_at")
        n_before = (
            (size(arrivals) - size(array_compact(arrivals)))
            .cast("bigint")
            .alias("n_before")
        )
        df = self._firsts.read().select(
            *SIDE_ID, n_before, get(arrivals, self._min_ratings - 1).alias("reached_at")
        )
        return df.filter(col("reached_at").isNotNull())
