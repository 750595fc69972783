"""Bias model that predicts a rating as the global mean plus a user bias and an item bias."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, zeroifnull

from starloom.operators.graph import RatingGraph
from starloom.operators.sides import explode_sides, is_side
from starloom.schema import SIDE_ID
from starloom.sources.scratch import StagedTable, stage

PENALTY = 5.0
TOLERANCE = 1e-10


def fit_biases(
    ratings: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Fit user and item biases to materialized ``ratings`` by least squares with an L2 ``penalty``.

    Returns every id with ``n_ratings`` and ``adjusted_mean``, the global mean plus its bias.

    At the optimum, an id's bias times its ``weight`` equals the sum of its mean-centered ratings (``surplus``) minus
    its neighbours' biases. Eliminating the user biases leaves a linear system in the item biases, which conjugate
    gradient solves in far fewer passes over the graph than alternating updates.
    """
    if penalty <= 0:
        raise ValueError("without a positive penalty the offsets are not unique")
    global_mean = lit(ratings.agg(avg("rating")).first()[0]).cast("double")
    node_stats = (
        explode_sides(ratings, "rating")
        .groupBy(SIDE_ID)
        .agg(
            count("*").alias("n_ratings"),
            (count("*") + float(penalty)).alias("weight"),
            F.sum(col("rating") - global_mean).alias("surplus"),
        )
    )
    graph = RatingGraph.of(ratings, node_stats)
    users = graph.nodes.filter(is_side("user"))
    items = graph.nodes.filter(is_side("item"))
    residual = col("surplus") - col("received")

    initial_biases = users.withColumn("value", col("surplus") / col("weight"))
    system = items.join(
        _sum_neighbour_values(graph, initial_biases, "user"), "node"
    ).withColumn("residual", residual)
    item_biases = _solve_item_biases(graph, system, penalty, tolerance)
    users = users.join(_sum_neighbour_values(graph, item_biases, "item"), "node")

    def select_adjusted_means(nodes: DataFrame, bias: Column) -> DataFrame:
        return nodes.select(
            *SIDE_ID, "n_ratings", (global_mean + bias).alias("adjusted_mean")
        )

    item_means = select_adjusted_means(items.join(item_biases, "node"), col("value"))
    return select_adjusted_means(users, residual / col("weight")).union(item_means)


def _sum_neighbour_values(
    graph: RatingGraph, values: DataFrame, side: str
) -> DataFrame:
    return graph.send(values, side).groupBy("node").agg(expr("sum(value) AS received"))


def _solve_item_biases(
    graph: RatingGraph, system: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve for the item biases with the preconditioned conjugate gradient method.

    Uses the Chronopoulos and Gear (1989) formulation, which needs only one Spark action per iteration.
    """
    precond_residual = col("residual") / col("weight")
    regularized_mean = (F.sum("value") / (count("*") + penalty)).alias("value")
    matvec = col("residual") - col("received")
    metrics = {
        "size": F.sum(precond_residual * col("residual")),
        "curvature": F.sum(precond_residual * col("image")),
        "largest": zeroifnull(F.max(F.abs(precond_residual))),
    }

    def stage_with_matvec(state: DataFrame) -> StagedTable:
        """Add ``image``, the system matrix times the preconditioned residual, and collect the inner products."""
        user_values = (
            graph.send(state.withColumn("value", precond_residual), "item")
            .groupBy("node")
            .agg(regularized_mean)
        )
        joined = state.join(_sum_neighbour_values(graph, user_values, "user"), "node")
        return stage(joined.withColumn("image", matvec).drop("received"), **metrics)

    zeros = dict.fromkeys(["value", "direction", "direction_image"], lit(0.0))
    state = stage_with_matvec(
        system.select("node", "weight", "residual").withColumns(zeros)
    )
    prev_rho, alpha = float("inf"), 1.0
    while state.figures["largest"] > tolerance:
        rho = state.figures["size"]
        beta = rho / prev_rho
        prev_rho = rho
        alpha = rho / (state.figures["curvature"] - beta * rho / alpha)
        direction = precond_residual + beta * col("direction")
        direction_matvec = col("image") + beta * col("direction_image")
        next_state = state.df.select(
            "node",
            "weight",
            (col("residual") - alpha * direction_matvec).alias("residual"),
            (col("value") + alpha * direction).alias("value"),
            direction.alias("direction"),
            direction_matvec.alias("direction_image"),
        )
        prev_state, state = state, stage_with_matvec(next_state)
        prev_state.discard()
    return state.df.select("node", "value")
