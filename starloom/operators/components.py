"""Connected components of the user-item graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    when,
    xxhash64,
)

from starloom.operators.sides import explode_sides, is_side, select_side
from starloom.operators.skew import lookup
from starloom.schema import ITEM, SIDE_ID, USER
from starloom.sources.scratch import materialize, stage


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each id in materialized ``pairs`` with its ``component`` (smallest item id) and component rating count.

    Users only serve to connect items, so each user is replaced by edges from their items to their smallest item.
    The much smaller item graph is then contracted into stars.
    """
    representative = F.min(when(is_side("user"), col("partner")).otherwise(col("id")))
    nodes = materialize(
        explode_sides(pairs)
        .groupBy(SIDE_ID)
        .agg(representative.alias("high"), count("*").alias("n_ratings"))
    )
    edges = lookup(pairs, select_side(nodes, "user", col("high").alias("low")), USER)
    stars = contract_to_stars(
        edges.select(col(ITEM).alias("high"), "low").filter("high > low").distinct()
    )

    labelled = materialize(
        lookup(nodes, stars, "high", "left").withColumn(
            "component", coalesce("low", "high")
        )
    )
    sizes = (
        labelled.filter(is_side("item"))
        .groupBy("component")
        .agg(F.sum("n_ratings").alias("component_ratings"))
    )
    return lookup(labelled, sizes, "component").select(
        *SIDE_ID, "component", "component_ratings"
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewrite ``high`` to ``low`` edges until each node points directly to the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014). The edge count never increases, and the number
    of steps is logarithmic in the path length. Both steps aggregate a minimum per node and join it back, so the edges
    of a high-degree node are never collected in a single task.
    """
    checksum = bit_xor(xxhash64("high", "low"))
    current = stage(edges, checksum=checksum)
    while True:
        large_star_edges = stage(_large_star(current.df))
        previous = current
        current = stage(_small_star(large_star_edges.df), checksum=checksum)
        previous.discard()
        large_star_edges.discard()
        if current.figures == previous.figures:
            return current.df


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, or to the node itself if none is smaller."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", "low")
    )
    return lookup(edges, min_neighbours, "low", "left").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_edges = lookup(edges, min_neighbours, "high").select(
        explode(array("high", "low")).alias("node"), "smallest"
    )
    return (
        new_edges.filter(col("node") != col("smallest")).toDF("high", "low").distinct()
    )
