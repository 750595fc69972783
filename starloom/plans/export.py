"""Exporting any number of recommendation lists for people, or other tools, to read."""

import logging

from pyspark.sql import DataFrame

from starloom.defaults import NUM_RECOMMENDATIONS
from starloom.operators.recommend import (
    flatten,
    format_recommendations,
    recommend_top_items,
)
from starloom.operators.sides import select_side
from starloom.operators.skew import semi_join_ids
from starloom.schema import ITEM, PAIR, USER
from starloom.sources.models import load_model
from starloom.sources.outputs import read_csv, write_csv
from starloom.sources.scratch import materialize, stage

log = logging.getLogger(__name__)

# Where the chosen users without a list are named inside the export, whose readers skip the folder.
UNKNOWN_USERS_REPORT = "_report/unknown_users"


def export_recommendations(
    lists: DataFrame, products: DataFrame, output: str
) -> DataFrame:
    """Replace ``output`` with flat ``lists`` as titled CSV, ordered by user and rank, and return it as read back."""
    titled = _write_with_titles(lists, products, output)
    # An id is never null, so one that reads back as null was empty.
    return read_csv(lists.sparkSession, output, titled.schema).fillna("", PAIR)


def export_from_saved_model(
    model_path: str,
    products: DataFrame,
    output: str,
    users: DataFrame | None = None,
    list_length: int = NUM_RECOMMENDATIONS,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Export titled lists from a saved model, for all its users or the chosen ``users``, without the pairs ``exclude``.

    Returns the rows that were written. Chosen users whom the model does not know are counted in the log and named in
    :data:`UNKNOWN_USERS_REPORT`.
    """
    model = load_model(products.sparkSession, model_path)
    chosen = (
        None if users is None else materialize(users.select(USER).dropna().distinct())
    )
    titled = _write_with_titles(
        flatten(recommend_top_items(model, list_length, chosen, exclude)),
        products,
        output,
    )
    if chosen is not None:
        unknown = stage(
            chosen.join(select_side(model.vectors, "user"), USER, "left_anti")
        )
        write_csv(unknown.df, f"{output}/{UNKNOWN_USERS_REPORT}", order=[USER])
        log.info("the model does not know %d of the chosen users", unknown.n_rows)
    return titled


def _write_with_titles(lists: DataFrame, products: DataFrame, output: str) -> DataFrame:
    # A sort reads its input twice, the first time to choose its ranges, and would otherwise search twice.
    lists = materialize(lists)
    # Lists tend to share few items. Stored on their own, those products are seen to be small enough to broadcast.
    listed = stage(lists.select(ITEM).distinct())
    named = materialize(
        semi_join_ids(products.select(ITEM, "title"), listed.df, listed.n_rows)
    )
    titled = format_recommendations(lists, named)
    write_csv(titled, output, order=[USER, "rank"])
    return titled
