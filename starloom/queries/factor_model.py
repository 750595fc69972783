"""Queries for ALS model training, tuning, evaluation and inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.operators import evaluation, recommend
from starloom.operators.cleaning import (
    clean_ratings,
    latest_per_pair,
    filter_valid_rows,
)
from starloom.operators.factorization import Hyperparameters
from starloom.operators.least_squares import fold_in
from starloom.operators.sides import select_side, union_sides
from starloom.operators.skew import lookup
from starloom.operators.titles import add_titles
from starloom.operators.training import train
from starloom.operators.tuning import tune
from starloom.plans import comparisons
from starloom.plans.backtest import backtest
from starloom.plans.export import export_from_saved_model, export_recommendations
from starloom.plans.promotion import retrain_and_promote
from starloom.plans.wide_search import search_settings
from starloom.queries.inputs import (
    load_ratings_with_feed,
    load_ratings,
    load_train_and_test,
    load_untimed_ratings,
)
from starloom.schema import ITEM, USER
from starloom.sources.models import ModelRegistry, load_model, save_model
from starloom.sources.outputs import write_parquet, write_report_csv
from starloom.sources.scratch import materialize, new_scratch_path
from starloom.sources.shop import read_table

IMPLICIT_SETTINGS = Hyperparameters(rank=10, implicit=True)


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model, then return its user and item factors."""
    model_path = new_scratch_path(spark, "model")
    save_model(train(load_untimed_ratings(spark, data_dir)), model_path)
    return load_model(spark, model_path).vectors.drop("idx")


def als_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test ratings whose user and item both appear in the training set."""
    train_df, test_df = load_train_and_test(spark, data_dir)
    return train(train_df).predict(test_df)


def als_tuning_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out RMSE of the four default grid configurations and write it as a CSV report."""
    results = tune(*load_train_and_test(spark, data_dir)).table()
    write_report_csv(
        results, new_scratch_path(spark, "tuning"), order=["rank", "reg_param"]
    )
    return results


def als_wide_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate twelve configurations on a validation fold and report the best one's error on a separate test set."""
    return search_settings(
        clean_ratings(read_table(spark, data_dir, "reviews")),
        new_scratch_path(spark, "search"),
    )


def als_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down prediction error by the user's number of training ratings and by rating value."""
    train_df, test_df = load_train_and_test(spark, data_dir)
    return evaluation.error_breakdown(train(train_df).predict(test_df), train_df)


def als_single_pass_vs_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of models trained on the denser 5-core and on the single-pass table."""
    return comparisons.compare_with_core(
        clean_ratings(read_table(spark, data_dir, "reviews")), Hyperparameters(rank=10)
    )


def als_split_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare error and coverage on a random split with two temporal splits, which better reflect production use."""
    return comparisons.compare_splits(load_ratings(spark, data_dir), Hyperparameters())


def als_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest cleaning and training as of each January 1 from 2020 to 2023, evaluating on that year's new pairs."""
    return backtest(read_table(spark, data_dir, "reviews"))


def als_training_options_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of held-out error to iteration count, seed and training set size."""
    option_overrides = [
        {},
        {"iterations": 20},
        {"seed": 43},
        {"iterations": 2},
        {"train_weight": 0.5},
    ]
    variants = [
        comparisons.TrainingOptions(**overrides) for overrides in option_overrides
    ]
    return comparisons.compare_options(
        load_untimed_ratings(spark, data_dir), variants, Hyperparameters()
    )


def compare_recommenders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare precision, recall, NDCG and catalog coverage of a popularity baseline, explicit ALS and implicit ALS."""
    model_params = {"explicit": Hyperparameters(), "implicit": IMPLICIT_SETTINGS}
    return comparisons.compare_recommenders(
        *load_train_and_test(spark, data_dir), model_params
    )


def als_implicit_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items per training user with an implicit-feedback model."""
    train_df, _ = load_train_and_test(spark, data_dir)
    model = train(train_df, IMPLICIT_SETTINGS)
    return recommend.flatten(recommend.recommend_top_items(model, exclude=train_df))


def als_fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in feed users missing from the model and return their factors with the unchanged item factors."""
    model = train(load_untimed_ratings(spark, data_dir))
    feed_ratings = latest_per_pair(
        filter_valid_rows(read_table(spark, data_dir, "review_feed"))
    )
    new_user_ratings = materialize(
        lookup(feed_ratings, select_side(model.vectors, "user"), USER, "left_anti")
    )
    return union_sides(fold_in(model, new_user_ratings), model.side("item"))


def als_retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a model trained on the reviews with one retrained to include the feed, and report which is served.

    Both are evaluated on the same held-out ratings, falling back to the mean rating for unknown users or items.
    """
    registry = ModelRegistry(spark, new_scratch_path(spark, "registry"))
    retrain_and_promote(clean_ratings(read_table(spark, data_dir, "reviews")), registry)
    return retrain_and_promote(load_ratings_with_feed(spark, data_dir), registry)


def als_top_n_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every user's top-10 recommendations to Parquet, along with the factors used to score them."""
    model = train(load_untimed_ratings(spark, data_dir))
    return write_parquet(
        recommend.union_item_vectors(recommend.recommend_top_items(model), model),
        new_scratch_path(spark, "lists"),
    )


def recs_titled_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every user's top-10 recommendations with titles to CSV and read them back."""
    recs = recommend.flatten(
        recommend.recommend_top_items(train(load_untimed_ratings(spark, data_dir)))
    )
    return export_recommendations(
        recs, read_table(spark, data_dir, "products"), new_scratch_path(spark, "lists")
    )


def recommend_from_saved_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a saved model's recommendations and titles for known requesting users, with and without rated items."""
    ratings = load_untimed_ratings(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    save_model(train(ratings), model_path)
    products = read_table(spark, data_dir, "products")
    users = read_table(spark, data_dir, "rec_requests")

    def export_recs(exclude: DataFrame | None) -> DataFrame:
        recs = export_from_saved_model(
            model_path,
            products,
            new_scratch_path(spark, "lists"),
            users,
            exclude=exclude,
        )
        return recs.select(
            USER,
            lit(exclude is not None).alias("exclude_rated"),
            "rank",
            ITEM,
            "title",
            "score",
        )

    return export_recs(None).union(export_recs(ratings))


def als_distinctive_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unrated items each user is predicted to like more than average, to reduce popularity bias."""
    ratings = load_untimed_ratings(spark, data_dir)
    return recommend.flatten(
        recommend.recommend_debiased_items(train(ratings), exclude=ratings)
    )


def approx_als_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate top-10 recommendations for every user without scoring all user-item pairs."""
    model = train(load_untimed_ratings(spark, data_dir))
    return recommend.union_item_vectors(
        recommend.recommend_approx_top_items(model), model
    )


def als_top_n_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unreviewed items per requesting user, falling back to popular items for cold-start users."""
    model = train(load_untimed_ratings(spark, data_dir))
    requests = read_table(spark, data_dir, "rec_requests")
    reviews = read_table(spark, data_dir, "reviews")
    return recommend.recommend_unseen_with_fallback(model, requests, reviews)


def als_score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each request's candidate items by predicted rating."""
    ratings = load_untimed_ratings(spark, data_dir)
    return recommend.rank_candidates(
        train(ratings), read_table(spark, data_dir, "rec_requests"), ratings
    )


def als_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's ten nearest neighbors in the latent factor space."""
    return recommend.find_similar_items(train(load_untimed_ratings(spark, data_dir)))


def als_popularity_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users each item is recommended to. A few items appear in nearly every list and most in none."""
    ratings = load_untimed_ratings(spark, data_dir)
    exposure = evaluation.item_exposure(
        recommend.flatten(recommend.recommend_top_items(train(ratings))), ratings
    )
    exposure_with_titles = add_titles(exposure, read_table(spark, data_dir, "products"))
    return exposure_with_titles.select(
        ITEM, "title", "n_ratings", "n_lists", "user_share"
    )


def als_score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often recommendation scores fall outside the rating range, by list position."""
    model = train(load_untimed_ratings(spark, data_dir))
    return evaluation.score_range(
        recommend.flatten(recommend.recommend_top_items(model))
    )


def als_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each user's top-10 unseen items, treating held-out items rated four stars or more as relevant."""
    train_df, test_df = load_train_and_test(spark, data_dir)
    users = materialize(evaluation.get_evaluable_users(train_df, test_df))
    recs = recommend.flatten(
        recommend.recommend_top_items(train(train_df), users=users, exclude=train_df)
    )
    return evaluation.ranking_quality(recs, users, test_df)
