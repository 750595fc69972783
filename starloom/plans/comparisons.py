"""Experiments that vary one choice at a time: data preparation, split strategy or model."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, col, count, when

from starloom.concurrency import side_by_side
from starloom.defaults import ITERATIONS, MIN_RATINGS, SEED, TRAIN_FRACTION
from starloom.functions.aggregates import rmse
from starloom.operators import evaluation
from starloom.operators.baselines import popularity
from starloom.operators.chart_lists import recommend_top_unseen
from starloom.operators.cores import k_core
from starloom.operators.factorization import FactorModel, Hyperparameters
from starloom.operators.recommend import flatten, recommend_top_items
from starloom.operators.sides import filter_pairs_by_ids
from starloom.operators.splits import (
    leave_last_out,
    part,
    portable_split,
    random_split,
    split_by_time,
)
from starloom.operators.training import TrainingSet, train
from starloom.operators.tuning import Trial
from starloom.schema import ITEM, PAIR, USER
from starloom.sources.outputs import create_small_df
from starloom.sources.scratch import materialize, scratch_scope, stage

SPLITS = {
    "random": portable_split,
    "leave_last_out": leave_last_out,
    "by_time": split_by_time,
}

HOLDOUT_METRICS_SCHEMA = (
    "n_test bigint, n_scored bigint, rmse double, baseline_rmse double"
)


class TrainingOptions(NamedTuple):
    """The iteration count, the training fraction, and the seed for both the split and factor initialization."""

    iterations: int = ITERATIONS
    train_weight: float = TRAIN_FRACTION
    seed: int = SEED


def evaluate_holdout(
    train_df: DataFrame, test_df: DataFrame, params: Hyperparameters
) -> Row:
    """Train on the materialized ``train_df`` and return the :data:`HOLDOUT_METRICS_SCHEMA` metrics for ``test_df``.

    The model RMSE and the global-mean baseline RMSE both cover only ratings whose user and item appear in training.
    """
    prediction = col("prediction")
    baseline = when(prediction.isNotNull(), train_df.agg(avg("rating")).first()[0])
    predictions = train(train_df, params).predict(test_df, keep_unknown=True)
    return predictions.agg(
        count("*"), count(prediction), rmse(prediction), rmse(baseline)
    ).first()


def compare_with_core(
    ratings: DataFrame, params: Hyperparameters, k: int = MIN_RATINGS
) -> DataFrame:
    """Compare a model trained on the denser k-core with one trained on all ``ratings``, using the same test set.

    Returns ``n_train``, ``n_scored`` and ``rmse`` for each ``variant``, 'single_pass' and 'core'.
    """
    spark = ratings.sparkSession

    def fit_model(split_df: DataFrame) -> tuple[int, FactorModel]:
        training_set = TrainingSet(part(split_df, "train"))
        return training_set.n_ratings, training_set.fit(params)

    with scratch_scope(spark):
        full_df = materialize(portable_split(ratings))
        jobs = {
            "single_pass": lambda: fit_model(full_df),
            "core": lambda: fit_model(materialize(k_core(full_df, k))),
        }
        variants = dict(zip(jobs, side_by_side(spark, jobs.values()), strict=True))
        # A pair whose user and item are both in the k-core is itself in the k-core.
        _, core_model = variants["core"]
        test_df = materialize(
            filter_pairs_by_ids(part(full_df, "test"), core_model.vectors)
        )
        rows = []
        for variant, (n_train, model) in variants.items():
            trial = Trial.of(model, test_df)
            rows.append((variant, n_train, trial.n_scored, trial.rmse))
    return create_small_df(
        spark, rows, "variant string, n_train bigint, n_scored bigint, rmse double"
    )


def compare_splits(ratings: DataFrame, params: Hyperparameters) -> DataFrame:
    """Compare train/test split strategies on a materialized ratings table.

    Returns the metrics from :func:`evaluate_holdout` for each ``split`` in :data:`SPLITS`.
    """

    def evaluate_split(name: str) -> tuple:
        train_df, test_df = (
            flagged.filter(col(name) == is_test).select(*PAIR, "rating")
            for is_test in (False, True)
        )
        return name, *evaluate_holdout(train_df, test_df, params)

    spark = ratings.sparkSession
    with scratch_scope(spark):
        flagged = materialize(
            _add_split_flags(ratings).select(*PAIR, "rating", *SPLITS)
        )
        rows = side_by_side(spark, [partial(evaluate_split, name) for name in SPLITS])
    return create_small_df(spark, rows, f"split string, {HOLDOUT_METRICS_SCHEMA}")


def _add_split_flags(ratings: DataFrame) -> DataFrame:
    """Add a boolean column named after each strategy in :data:`SPLITS`, true for the ratings in its test set."""
    # Splits scan their input twice, so apply the one that needs a join last.
    for name in sorted(SPLITS, key=lambda name: SPLITS[name] is leave_last_out):
        ratings = (
            SPLITS[name](ratings).withColumn(name, col("split") == "test").drop("split")
        )
    return ratings


def compare_options(
    ratings: DataFrame, variants: Sequence[TrainingOptions], params: Hyperparameters
) -> DataFrame:
    """Return each variant with its ``n_train``, ``n_test``, ``n_scored`` and ``rmse`` on materialized ``ratings``."""

    def prepare_split(train_weight: float, seed: int) -> tuple[TrainingSet, DataFrame]:
        split_df = random_split(ratings, 1 - train_weight, seed)
        return TrainingSet(part(split_df, "train")), part(split_df, "test")

    def evaluate_variant(options: TrainingOptions) -> tuple:
        training_set, test_df = datasets[options.train_weight, options.seed]
        model = training_set.fit(
            replace(params, iterations=options.iterations, seed=options.seed)
        )
        trial = Trial.of(model, test_df)
        return (
            *options,
            training_set.n_ratings,
            n_ratings - training_set.n_ratings,
            trial.n_scored,
            trial.rmse,
        )

    spark = ratings.sparkSession
    n_ratings = ratings.count()
    splits = list(
        dict.fromkeys((options.train_weight, options.seed) for options in variants)
    )
    with scratch_scope(spark):
        datasets = dict(
            zip(
                splits,
                side_by_side(
                    spark, [partial(prepare_split, *split) for split in splits]
                ),
                strict=True,
            )
        )
        rows = side_by_side(
            spark, [partial(evaluate_variant, options) for options in variants]
        )
    metrics_schema = "n_train bigint, n_test bigint, n_scored bigint, rmse double"
    return create_small_df(
        spark, rows, f"iterations int, train_weight double, seed int, {metrics_schema}"
    )


def compare_recommenders(
    train_df: DataFrame, test_df: DataFrame, models: Mapping[str, Hyperparameters]
) -> DataFrame:
    """Evaluate unseen-item recommendations from 'popularity' and each of ``models`` for all users in ``train_df``.

    ``train_df`` must be materialized. Returns, per ``model``, the mean precision, recall and NDCG on ``test_df``, and
    ``catalog_coverage``: the fraction of training items recommended to at least one user.
    """

    def evaluate_recommender(name: str) -> tuple:
        if name in models:
            recs = materialize(
                flatten(
                    recommend_top_items(
                        training_set.fit(models[name]), exclude=train_df
                    )
                )
            )
        else:
            recs = materialize(
                recommend_top_unseen(
                    item_scores.df, train_df.select(USER).distinct(), train_df
                )
            )
        metrics = evaluation.mean_ranking_quality(
            evaluation.ranking_quality(recs, users, test_df)
        ).first()
        return (
            name,
            *metrics,
            (
                recs.select(ITEM).distinct().count() / item_scores.n_rows
                if item_scores.n_rows
                else None
            ),
        )

    spark = train_df.sparkSession
    with scratch_scope(spark):
        training_set = TrainingSet(train_df)
        item_scores = stage(popularity(train_df))
        users = materialize(evaluation.get_evaluable_users(train_df, test_df))
        rows = side_by_side(
            spark,
            [partial(evaluate_recommender, name) for name in ("popularity", *models)],
        )
    metrics_schema = "mean_precision double, mean_recall double, mean_ndcg double, catalog_coverage double"
    return create_small_df(
        spark, rows, f"model string, n_users bigint, {metrics_schema}"
    )
