"""Resolve item titles from product rows that may be duplicated, conflicting or missing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from starloom.operators.sides import count_by
from starloom.operators.skew import lookup
from starloom.schema import ITEM


def build_title_lookup(products: DataFrame) -> DataFrame:
    """Return one row per item with its minimum non-null ``title`` and its product row count, ``n_lines``."""
    valid_products = products.filter(col(ITEM).isNotNull())
    return valid_products.groupBy(ITEM).agg(
        F.min("title").alias("title"), count("*").alias("n_lines")
    )


def add_titles(df: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join each item's ``title``, null if it has none. No rows are dropped or duplicated."""
    return lookup(df, build_title_lookup(products).select(ITEM, "title"), ITEM, "left")


def find_title_issues(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Find reviewed items whose rows in ``products`` are 'missing', 'untitled', 'conflicting' or 'repeated'."""
    product_counts = products.groupBy(ITEM).agg(
        count("*").alias("n_product_rows"), count_distinct("title").alias("n_titles")
    )
    review_counts = count_by(reviews.filter(col(ITEM).isNotNull()), ITEM, "n_reviews")
    counts = review_counts.join(product_counts, ITEM, "left").fillna(
        0, ["n_product_rows", "n_titles"]
    )
    problem = (
        when(col("n_product_rows") == 0, "missing")
        .when(col("n_titles") == 0, "untitled")
        .when(col("n_titles") > 1, "conflicting")
        .when(col("n_product_rows") > 1, "repeated")
    )
    classified = counts.select(
        ITEM, problem.alias("problem"), "n_reviews", "n_product_rows", "n_titles"
    )
    return classified.filter(col("problem").isNotNull())
