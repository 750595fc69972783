"""Build the data tables for the charts in a project report."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, format_string, lit

from starloom.defaults import MAX_RATING_VALUE, MIN_RATING_VALUE
from starloom.operators.cleaning import clean_ratings
from starloom.operators.factorization import Hyperparameters
from starloom.operators.tuning import STANDARD_GRID
from starloom.plans.train import tune_on_random_split
from starloom.sources.outputs import create_small_df, write_report_csv
from starloom.sources.scratch import scratch_scope, stage

_CHART_SCHEMA = "label string, value double, best boolean"


def write_chart_tables(
    reviews: DataFrame, output_dir: str, grid: Sequence[Hyperparameters] = STANDARD_GRID
) -> DataFrame:
    """Overwrite one CSV table per chart under ``output_dir``, and return their union, labelled by ``figure``.

    The charts show raw review counts per star rating, raw versus cleaned row counts, and test RMSE per grid point.
    """
    spark = reviews.sparkSession
    stars = range(int(MIN_RATING_VALUE), int(MAX_RATING_VALUE) + 1)
    n_raw, *star_counts = reviews.agg(
        F.count("*"), *[count_if(col("rating") == star) for star in stars]
    ).first()
    with scratch_scope(spark):
        ratings = stage(clean_ratings(reviews).drop("timestamp"))
        tuning_df = tune_on_random_split(ratings.df, grid).table()

    def build_chart_df(counts: dict) -> DataFrame:
        return create_small_df(
            spark,
            [(str(label), float(count), False) for label, count in counts.items()],
            _CHART_SCHEMA,
        )

    params_label = format_string("%d/%.2f", "rank", "reg_param")
    charts = {
        "rating_distribution": build_chart_df(
            dict(zip(stars, star_counts, strict=True))
        ),
        "data_reduction": build_chart_df({"raw": n_raw, "cleaned": ratings.n_rows}),
        "rmse_tuning": tuning_df.select(
            params_label.alias("label"), col("rmse").alias("value"), "best"
        ),
    }
    for figure, chart in charts.items():
        write_report_csv(chart, f"{output_dir}/{figure}", order=["label"])
    return reduce(
        DataFrame.union,
        [
            chart.select(lit(name).alias("figure"), "*")
            for name, chart in charts.items()
        ],
    )
