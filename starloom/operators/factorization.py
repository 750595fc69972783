"""Matrix factorization model: one latent vector per user and per item, whose dot product predicts a rating."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.defaults import ITERATIONS, SEED
from starloom.functions.vectors import dot
from starloom.operators.sides import join_to_pairs, is_side

# ``idx`` is the integer index assigned to the id for training.
VECTORS_SCHEMA = (
    "side string, id string, idx int, n_ratings bigint, features array<float>"
)


@dataclass(frozen=True)
class Hyperparameters:
    """Training hyperparameters. ``reg_param`` is applied per rating.

    An explicit model predicts ratings and has non-negative vectors. An ``implicit`` model predicts whether a user
    interacts with an item, with confidence 1 + ``alpha`` * rating for observed pairs and 1 for unobserved pairs.
    """

    rank: int = 50
    reg_param: float = 0.1
    iterations: int = ITERATIONS
    implicit: bool = False
    alpha: float = 10.0
    seed: int = SEED

    def __post_init__(self) -> None:
        if min(self.rank, self.reg_param, self.iterations) <= 0:
            raise ValueError("rank, reg_param and iterations must be positive")


DEFAULT_HYPERPARAMETERS = Hyperparameters()


@dataclass(frozen=True)
class FactorModel:
    """A trained model. ``vectors`` is a materialized :data:`VECTORS_SCHEMA` table that also holds the id mapping."""

    vectors: DataFrame
    settings: Hyperparameters

    def side(self, side: str) -> DataFrame:
        """Return ``id`` and ``features`` for the model's 'user' or 'item' side."""
        return self.vectors.filter(is_side(side)).select("id", "features")

    def predict(self, pairs: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add an unclipped ``prediction``. Rows with an unseen id are dropped, or get a null if ``keep_unknown``."""
        joined = join_to_pairs(
            pairs, self.vectors, "features", how="left" if keep_unknown else "inner"
        )
        prediction = dot("user_features", "item_features", self.settings.rank)
        return joined.select(*pairs.columns, prediction.alias("prediction"))
