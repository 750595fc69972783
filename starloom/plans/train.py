"""The training job: tune a model on cleaned ratings, then write tuning results and sample recommendations."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom import schema
from starloom.defaults import NUM_RECOMMENDATIONS, SAMPLE_USERS, SEED, TRAIN_FRACTION
from starloom.operators.factorization import Hyperparameters
from starloom.operators.recommend import (
    flatten,
    format_recommendations,
    recommend_top_items,
)
from starloom.operators.sides import select_side
from starloom.operators.splits import part, random_split, sample_users
from starloom.operators.tuning import STANDARD_GRID, Tuning, tune
from starloom.schema import USER
from starloom.sources.outputs import read_committed_parquet, write_report_csv
from starloom.sources.scratch import materialize

log = logging.getLogger(__name__)

# Directory names of the two CSV reports.
TUNING_RESULTS = "tuning_results"
RECOMMENDATIONS_SAMPLE = "recommendations_sample"


@dataclass(frozen=True)
class TrainingResult:
    """All tuning trials, and the best model's recommendations for the sampled users, with product titles."""

    tuning: Tuning
    recommendations: DataFrame


def tune_on_random_split(
    ratings: DataFrame,
    grid: Sequence[Hyperparameters] = STANDARD_GRID,
    train_weight: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> Tuning:
    """Run a grid search on a seeded split of materialized ``ratings``, logging each RMSE and marking the best trial."""
    split_df = random_split(ratings, 1 - train_weight, seed)
    tuning = tune(part(split_df, "train"), part(split_df, "test"), grid)
    for trial in tuning.trials:
        log.info(
            "rank %d, regularization %s: RMSE %s on %d ratings%s",
            trial.model.settings.rank,
            trial.model.settings.reg_param,
            trial.rmse,
            trial.n_scored,
            " (best)" if trial is tuning.best else "",
        )
    return tuning


def train_and_recommend(
    spark: SparkSession,
    ratings_path: str,
    products: DataFrame,
    output_dir: str,
    grid: Sequence[Hyperparameters] = STANDARD_GRID,
    n_users: int = SAMPLE_USERS,
    top_n: int = NUM_RECOMMENDATIONS,
    train_weight: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> TrainingResult:
    """Tune a model on the Parquet table at ``ratings_path`` and overwrite the two CSV reports under ``output_dir``.

    ``train_weight`` is the fraction of ratings to train on; ``seed`` controls both the split and the user sample. The
    iteration count and feedback type are set in ``grid``. Recommendations may include items the user has already rated.
    """
    tuning = tune_on_random_split(
        read_committed_parquet(spark, ratings_path, schema.RATINGS_SCHEMA),
        grid,
        train_weight,
        seed,
    )
    tuning_df = tuning.table().select(
        "rank", col("reg_param").alias("regParam"), "rmse"
    )
    write_report_csv(
        tuning_df, f"{output_dir}/{TUNING_RESULTS}", order=["rank", "regParam"]
    )

    model = tuning.best.model
    users = sample_users(select_side(model.vectors, "user"), n_users, seed)
    recs = materialize(
        format_recommendations(
            flatten(recommend_top_items(model, top_n, users)), products
        )
    )
    report = recs.select(USER, "rank", "title", "score")
    write_report_csv(
        report, f"{output_dir}/{RECOMMENDATIONS_SAMPLE}", order=[USER, "rank"]
    )
    return TrainingResult(tuning, recs)
