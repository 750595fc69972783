"""Train the factor model with MLlib's alternating least squares (ALS).

MLlib uses 32-bit ids and processes all ratings of an id in one task, which limits the ratings per user or item.
"""

from math import ceil

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from starloom.functions.aggregates import total
from starloom.operators.factorization import (
    DEFAULT_HYPERPARAMETERS,
    VECTORS_SCHEMA,
    FactorModel,
    Hyperparameters,
)
from starloom.operators.indexing import build_index_from_counts, with_index
from starloom.operators.sides import is_side, count_ratings_per_id, union_sides
from starloom.schema import SIDE_ID, SIDES
from starloom.sources.outputs import create_small_df
from starloom.sources.scratch import materialize, stage

# Every iteration sends each factor vector to every block it shares a rating with, so more blocks mean more shuffle
# traffic per rating. Use only a few blocks, and add more only when they would exceed a task's memory.
# The count is capped because MLlib's memory usage is quadratic in the number of blocks.
SMALLEST_BLOCK = 8_000
MAX_RATINGS_PER_BLOCK = 10_000_000
MIN_BLOCKS = 4
MAX_BLOCKS = 1_000

# After an executor failure, its partitions are recomputed for at most this many iterations.
CHECKPOINT_INTERVAL = 5


def compute_block_count(n_ratings: int) -> int:
    """Return the number of ALS blocks per side.

    The count affects random initialization, so it must not depend on the cluster size.
    """
    base_blocks = min(n_ratings / SMALLEST_BLOCK, MIN_BLOCKS)
    return min(ceil(max(base_blocks, n_ratings / MAX_RATINGS_PER_BLOCK, 1)), MAX_BLOCKS)


class TrainingSet:
    """A materialized ratings table, indexed once and reused to fit multiple models."""

    def __init__(self, ratings: DataFrame):
        side_counts = {side: count_if(is_side(side)) for side in SIDES}
        counts = stage(
            count_ratings_per_id(ratings), n_ends=total("n_ratings"), **side_counts
        )
        self.n_ratings = counts.figures["n_ends"] // 2
        self._ids = build_index_from_counts(counts.df)
        n_ids = {side: counts.figures[side] for side in SIDES}
        indexed_ratings = with_index(ratings, self._ids, n_ids).select(
            "user_id_idx", "parent_asin_idx", "rating"
        )
        self._ratings = materialize(indexed_ratings.toDF("user", "item", "rating"))

    def fit(self, params: Hyperparameters = DEFAULT_HYPERPARAMETERS) -> FactorModel:
        """Train a model. If there are no ratings, the model has no vectors and makes no predictions."""
        if not self.n_ratings:
            return FactorModel(
                create_small_df(self._ratings.sparkSession, [], VECTORS_SCHEMA), params
            )
        vectors = self._ids.join(self._mllib_vectors(params), ["side", "idx"])
        return FactorModel(
            materialize(vectors.select(*SIDE_ID, "idx", "n_ratings", "features")),
            params,
        )

    def _mllib_vectors(self, params: Hyperparameters) -> DataFrame:
        als_model = ALS(
            rank=params.rank,
            regParam=params.reg_param,
            maxIter=params.iterations,
            implicitPrefs=params.implicit,
            alpha=params.alpha,
            nonnegative=not params.implicit,
            seed=params.seed,
            numUserBlocks=compute_block_count(self.n_ratings),
            numItemBlocks=compute_block_count(self.n_ratings),
            checkpointInterval=CHECKPOINT_INTERVAL,
        ).fit(self._ratings)
        return union_sides(
            als_model.userFactors, als_model.itemFactors
        ).withColumnRenamed("id", "idx")


def train(
    ratings: DataFrame, params: Hyperparameters = DEFAULT_HYPERPARAMETERS
) -> FactorModel:
    """Fit a single model to a materialized ratings table."""
    return TrainingSet(ratings).fit(params)
