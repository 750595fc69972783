"""Generate recommendations from a factor model and rank the candidate items supplied in requests.

The *nested* format has one row per user with ``recommendations``, an array of (parent_asin, score) sorted by
descending score. The *flat* format has one row per user and ``rank``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    desc,
    explode,
    lit,
    posexplode,
    row_number,
    struct,
    zip_with,
)

from starloom.defaults import NUM_RECOMMENDATIONS
from starloom.functions.aggregates import collect_in_order
from starloom.functions.vectors import divide, norm
from starloom.operators.chart_lists import recommend_top_unseen
from starloom.operators.factorization import FactorModel
from starloom.operators.ranking import top_per_group
from starloom.operators.search import VectorIndex, find_nearest_neighbours
from starloom.operators.sides import select_side, project_side, union_sides
from starloom.operators.skew import lookup, lookup_bounded, prefilter_by_ids
from starloom.operators.titles import add_titles
from starloom.schema import ITEM, PAIR, USER
from starloom.sources.scratch import StagedTable, materialize, stage

RECOMMENDATIONS_TYPE = "array<struct<parent_asin:string,score:double>>"
RECOMMENDATIONS_SCHEMA = (
    f"user_id string, features array<float>, recommendations {RECOMMENDATIONS_TYPE}"
)

SCORE_DECIMALS = 3
POPULARITY_DISCOUNT = 0.75
MAX_COSINE = 0.9


def recommend_top_items(
    model: FactorModel,
    n: int = NUM_RECOMMENDATIONS,
    users: DataFrame | None = None,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Return each user's ``features`` and top ``n`` items in nested format, omitting the pairs in ``exclude``.

    Covers all users in the model, or only those also in ``users`` if given. ``users`` must not contain duplicates.
    """
    user_vectors = model.side("user")
    if users is not None:
        known_users = _stage_known_users(model, users)
        user_vectors = lookup_bounded(
            user_vectors,
            known_users.df.toDF("id"),
            "id",
            known_users.n_rows,
            "left_semi",
        )
        exclude = (
            None
            if exclude is None
            else prefilter_by_ids(exclude, known_users.df, known_users.n_rows)
        )
    return recommend_for_vectors(
        user_vectors, VectorIndex(model.side("item")), n, exclude
    )


def _stage_known_users(model: FactorModel, users: DataFrame) -> StagedTable:
    """Stage and count the ``users`` that have a vector in the model. ``users`` must not contain duplicates."""
    return stage(
        select_side(model.vectors, "user").join(users.select(USER), USER, "left_semi")
    )


def recommend_for_vectors(
    user_vectors: DataFrame,
    item_index: VectorIndex,
    n: int = NUM_RECOMMENDATIONS,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Recommend items like :func:`recommend_top_items`, given arbitrary user vectors and a reusable item index."""
    return _to_nested_recommendations(
        item_index.search(
            user_vectors, n, None if exclude is None else project_side(exclude, "user")
        )
    )


def recommend_approx_top_items(
    model: FactorModel, n: int = NUM_RECOMMENDATIONS, max_cosine: float = MAX_COSINE
) -> DataFrame:
    """Approximate :func:`recommend_top_items` for all users, pruning items that need a cosine above ``max_cosine``.

    Exact search continues while an item could reach the top ``n`` with a cosine similarity of 1, which is rare in
    practice (Teflioudi and Gemulla, 2016). Scores are exact, and a user's lowest score is at least ``max_cosine``
    times that of any missed item. Lower values trade recall for speed.
    """
    return _to_nested_recommendations(
        VectorIndex(model.side("item")).search(
            model.side("user"), n, max_cosine=max_cosine
        )
    )


def recommend_debiased_items(
    model: FactorModel,
    exclude: DataFrame | None = None,
    n: int = NUM_RECOMMENDATIONS,
    discount: float = POPULARITY_DISCOUNT,
) -> DataFrame:
    """Return nested recommendations adjusted to reduce popularity bias.

    An item's score is the user's prediction minus ``discount`` times the mean prediction over all users. This equals
    the dot product with a shifted user vector, which is returned as ``features``, so the search stays exact.
    """
    user_vectors = model.side("user")
    elements = user_vectors.select(posexplode("features").alias("at", "element"))
    means = elements.groupBy("at").agg(avg("element").alias("mean"))
    mean_vector = means.agg(collect_in_order(col("mean"), "at")).scalar()
    shifted_features = zip_with(
        "features", "crowd", lambda x, mean: (x - discount * mean).cast("float")
    )
    shifted_vectors = user_vectors.withColumn("crowd", mean_vector).select(
        "id", shifted_features.alias("features")
    )
    return recommend_for_vectors(
        shifted_vectors, VectorIndex(model.side("item")), n, exclude
    )


def _to_nested_recommendations(search_results: DataFrame) -> DataFrame:
    recommendations = col("matches").cast(RECOMMENDATIONS_TYPE).alias("recommendations")
    return search_results.select(col("id").alias(USER), "features", recommendations)


def flatten(nested: DataFrame) -> DataFrame:
    """Explode nested recommendations into ``user_id``, 1-based ``rank``, ``parent_asin`` and ``score``."""
    entries = nested.select(USER, posexplode("recommendations").alias("at", "entry"))
    return entries.select(USER, (col("at") + 1).alias("rank"), "entry.*")


def format_recommendations(
    recommendations: DataFrame, products: DataFrame
) -> DataFrame:
    """Format flat recommendations for display by adding titles and rounding scores."""
    score = F.round("score", SCORE_DECIMALS).alias("score")
    return add_titles(recommendations, products).select(
        USER, "rank", ITEM, "title", score
    )


def union_item_vectors(nested: DataFrame, model: FactorModel) -> DataFrame:
    """Union nested recommendations with item vectors, keyed by ``side`` and ``id``. Items have null recommendations."""
    return union_sides(nested.withColumnRenamed(USER, "id"), model.side("item"))


def recommend_unseen_with_fallback(
    model: FactorModel,
    users: DataFrame,
    reviews: DataFrame,
    n: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return flat recommendations of items that ``users`` have not reviewed, labelled by ``source``.

    Users in the model get its predictions ('model'). Cold-start users get the most rated items, scored by rating
    count ('popular').
    """
    target_users = stage(users.select(USER).dropna().distinct())
    reviewed = lookup_bounded(
        reviews.select(PAIR).dropna(),
        target_users.df,
        USER,
        target_users.n_rows,
        "left_semi",
    )
    seen = materialize(reviewed.distinct())
    personalized = flatten(recommend_top_items(model, n, target_users.df, exclude=seen))
    cold_start_users = target_users.df.join(
        select_side(model.vectors, "user"), USER, "left_anti"
    )
    popular = recommend_top_unseen(
        _get_popularity_scores(model), cold_start_users, seen, n
    )
    combined = personalized.withColumn("source", lit("model")).union(
        popular.withColumn("source", lit("popular"))
    )
    return combined.select(USER, "rank", "source", ITEM, "score")


def build_popular_recommendations(
    model: FactorModel, n: int = NUM_RECOMMENDATIONS
) -> Column:
    """Build a literal ``recommendations`` array of the model's ``n`` most rated items, scored by rating count."""
    top_items = _get_popularity_scores(model).orderBy(desc("score"), ITEM).take(n)
    return array(*[struct(lit(item), lit(score)) for item, score in top_items]).cast(
        RECOMMENDATIONS_TYPE
    )


def _get_popularity_scores(model: FactorModel) -> DataFrame:
    return select_side(
        model.vectors, "item", col("n_ratings").cast("double").alias("score")
    )


def find_similar_items(model: FactorModel, n: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return each item's ``features`` and top ``n`` ``neighbours`` by cosine similarity. Zero vectors never match."""
    items = model.side("item")
    nonzero_items = items.withColumn("length", norm("features")).filter(
        col("length") > 0
    )
    unit_vector = divide("features", col("length")).cast("array<float>")
    results = find_nearest_neighbours(
        nonzero_items.select("id", unit_vector.alias("features")), n
    )
    neighbours = coalesce("matches", array()).cast(
        "array<struct<parent_asin:string,cosine:double>>"
    )
    return items.join(results, "id", "left").select(
        col("id").alias(ITEM), "features", neighbours.alias("neighbours")
    )


def explode_request_candidates(requests: DataFrame) -> DataFrame:
    """Return one row per request and distinct candidate: ``request_id``, ``user_id`` and ``parent_asin``."""
    candidate = explode(array_distinct(array_compact("candidates"))).alias(ITEM)
    return requests.select("request_id", USER, candidate)


def rank_candidates(
    model: FactorModel, requests: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return the ``score``, ``rank`` and user's ``known_rating`` for every candidate the model can score.

    Retried requests are deduplicated. Each window partition is bounded by the size of the request's candidate array.
    """
    known_users = _stage_known_users(model, requests.select(USER).distinct())
    requests, ratings = (
        prefilter_by_ids(df, known_users.df, known_users.n_rows)
        for df in (requests, ratings)
    )
    scored = model.predict(
        explode_request_candidates(requests.distinct())
    ).withColumnRenamed("prediction", "score")
    with_ratings = lookup(
        scored, ratings.select(*PAIR, col("rating").alias("known_rating")), PAIR, "left"
    )
    rank = row_number().over(
        Window.partitionBy("request_id").orderBy(desc("score"), ITEM)
    )
    return with_ratings.select(
        "request_id", ITEM, USER, "known_rating", "score", rank.alias("rank")
    )


def select_top_unrated_candidates(
    requests: DataFrame,
    scores: DataFrame,
    ratings: DataFrame,
    n: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return each request's top ``n`` unrated candidates by item ``score``. ``requests`` must be deduplicated."""
    unrated = lookup(explode_request_candidates(requests), ratings, PAIR, "left_anti")
    top_candidates = top_per_group(
        lookup(unrated, scores, ITEM), ["request_id"], [desc("score"), ITEM], n
    )
    return top_candidates.select("request_id", "rank", USER, ITEM, "score")
