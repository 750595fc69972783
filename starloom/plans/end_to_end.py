"""The end-to-end pipeline: preparation followed by training, from raw files to CSV reports."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starloom.defaults import MIN_RATINGS
from starloom.operators.factorization import Hyperparameters
from starloom.operators.tuning import STANDARD_GRID
from starloom.plans.prepare import prepare_ratings
from starloom.plans.train import TrainingResult, train_and_recommend
from starloom.sources.files import SUCCESS_MARKER, Folder
from starloom.sources.json_lines import read_products, read_reviews

log = logging.getLogger(__name__)

# Both marker files are in the ratings table's directory, so they are deleted as soon as an overwrite starts.
_PREPARED_MARKER = "_prepared.json"
_TRAINED_MARKER = "_trained.json"


def run_pipeline(
    spark: SparkSession,
    reviews_path: str,
    products_path: str,
    output_dir: str,
    min_ratings: int = MIN_RATINGS,
    to_core: bool = False,
    grid: Sequence[Hyperparameters] = STANDARD_GRID,
    resume: bool = True,
) -> TrainingResult:
    """Prepare ``output_dir``/ratings from raw review files, then train on it and write reports to ``output_dir``.

    With ``resume``, if the previous run had the same input path and filter settings and stopped after preparation, its
    ratings table is reused without reading the raw reviews. After a completed run, everything is recomputed.
    """
    ratings_dir = Folder(spark, f"{output_dir}/ratings")
    prepare_config = {
        "reviews": reviews_path,
        "min_ratings": min_ratings,
        "to_core": to_core,
    }
    is_prepared = (
        ratings_dir.has(SUCCESS_MARKER)
        and ratings_dir.read_manifest(_PREPARED_MARKER) == prepare_config
    )
    if resume and is_prepared and not ratings_dir.has(_TRAINED_MARKER):
        log.info("resuming from %s", ratings_dir.path)
    else:
        prepare_ratings(
            read_reviews(spark, reviews_path), ratings_dir.path, min_ratings, to_core
        )
        ratings_dir.write_manifest(_PREPARED_MARKER, prepare_config)
    result = train_and_recommend(
        spark, ratings_dir.path, read_products(spark, products_path), output_dir, grid
    )
    ratings_dir.write_manifest(_TRAINED_MARKER, {"rmse": result.tuning.best.rmse})
    return result
