"""Ratings preparation, analytics and recommendation jobs on Apache Spark."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from starloom import defaults, schema
from starloom.operators.factorization import DEFAULT_HYPERPARAMETERS, Hyperparameters
from starloom.operators.quality import ValidationError
from starloom.operators.tuning import settings_grid
from starloom.plans.backtest import TEST_YEARS, backtest
from starloom.plans.daily_loads import load_daily_partitions
from starloom.plans.end_to_end import run_pipeline
from starloom.plans.export import export_from_saved_model
from starloom.plans.ingest import ingest_products, ingest_reviews
from starloom.plans.prepare import prepare_ratings
from starloom.plans.promotion import retrain_and_promote
from starloom.plans.refresh import LatestRatings, ReducedRatings
from starloom.plans.report import write_chart_tables
from starloom.plans.train import train_and_recommend
from starloom.plans.wide_search import WIDE_RANKS, WIDE_REG_PARAMS, search_settings
from starloom.queries import all_queries
from starloom.session import build_session
from starloom.sources.json_lines import read_products, read_reviews, stream_lines
from starloom.sources.models import ModelRegistry, save_model
from starloom.sources.outputs import (
    IncompleteTableError,
    read_committed_parquet,
    write_parquet,
    write_report_csv,
)
from starloom.sources.scratch import scratch_scope
from starloom.sources.shop import stream_parquet
from starloom.sources.tables import KeyedTable
from starloom.streaming import monitors, ratings, serving
from starloom.streaming.files import ReviewFileIngestStream
from starloom.streaming.job import StreamJob

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

_MAX_DISPLAY_ROWS = 100

_OPTIONS = {
    "reviews": {"required": True, "help": "raw reviews: a file, a folder or a pattern"},
    "products": {
        "required": True,
        "help": "product metadata: a file, a folder or a pattern",
    },
    "format": {
        "choices": ["jsonl", "parquet"],
        "default": "jsonl",
        "help": "of the reviews and products",
    },
    "ratings": {
        "required": True,
        "help": "a Parquet table written by the prepare command",
    },
    "feed": {
        "required": True,
        "help": "a Parquet folder of reviews with their time of arrival, arrived_at",
    },
    "requests": {
        "required": True,
        "help": "a Parquet folder of recommendation requests",
    },
    "table": {
        "required": True,
        "help": "a table kept by a merge or stream command: a folder with _layout.json",
    },
    "model": {"required": True, "help": "a saved model"},
    "registry": {"required": True, "help": "the folder of model releases"},
    "output": {"required": True, "help": "the folder to write to"},
    "quarantine": {"required": True, "help": "the folder for malformed lines"},
    "min-ratings": {
        "type": int,
        "default": defaults.MIN_RATINGS,
        "help": "the fewest ratings per user and item",
    },
    "core": {
        "action": "store_true",
        "help": "repeat the filter until the minimum holds for everyone",
    },
    "ranks": {"type": int, "nargs": "+", "help": "the model ranks to try"},
    "reg-params": {
        "type": float,
        "nargs": "+",
        "help": "the regularization strengths to try",
    },
    "rank": {
        "type": int,
        "default": DEFAULT_HYPERPARAMETERS.rank,
        "help": "the model's rank",
    },
    "reg-param": {
        "type": float,
        "default": DEFAULT_HYPERPARAMETERS.reg_param,
        "help": "the regularization strength",
    },
    "iterations": {
        "type": int,
        "default": defaults.ITERATIONS,
        "help": "how often to solve for users and items",
    },
    "train-weight": {
        "type": float,
        "default": defaults.TRAIN_FRACTION,
        "help": "the share of ratings to train on",
    },
    "seed": {
        "type": int,
        "default": defaults.SEED,
        "help": "of the split, the first vectors and the sample",
    },
    "feedback": {
        "choices": ["explicit", "implicit"],
        "default": "explicit",
        "help": "learn from stars, or from picks",
    },
    "years": {
        "type": int,
        "nargs": "+",
        "default": TEST_YEARS,
        "help": "the years to replay",
    },
    "for-users": {
        "help": "a Parquet table with the user_id of those to make lists for; by default everyone"
    },
    "exclude-rated": {
        "metavar": "RATINGS",
        "help": "leave out the pairs in this table of the prepare command",
    },
    "min-gain": {
        "type": float,
        "default": 0.0,
        "help": "by how much RMSE a new model must be better",
    },
    "users": {
        "type": int,
        "default": defaults.SAMPLE_USERS,
        "help": "the number of users in the sample",
    },
    "list-length": {
        "type": int,
        "default": defaults.NUM_RECOMMENDATIONS,
        "help": "the number of items per user",
    },
    "save-model": {"help": "also save the best model in this folder"},
    "start-over": {
        "action": "store_true",
        "help": "do not resume a run that stopped after preparation",
    },
    "interval": {
        "help": "keep running at this interval, such as '5 minutes'; without it, stop when caught up"
    },
    "max-delay-hours": {
        "type": float,
        "help": "bound the state, trusting that no row is delivered later than this",
    },
    "name": {
        "required": True,
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data": {"required": True, "help": "the folder that holds the shop's tables"},
    "save": {
        "help": "write the whole result to this Parquet folder instead of showing its first rows"
    },
}

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 1 if validation fails, a table is incomplete or a path already exists, otherwise 0."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    spark = build_session(f"starloom-{args.command}", args.master, dict(args.conf))
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except (ValidationError, IncompleteTableError, FileExistsError) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        nargs=2,
        metavar=("KEY", "VALUE"),
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def _register_command(name: str, options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options.split()
        return handler

    return register


def _load_reviews(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.format == "parquet":
        return spark.read.schema(schema.RATINGS_SCHEMA).parquet(args.reviews)
    return read_reviews(spark, args.reviews)


def _products(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.format == "parquet":
        return spark.read.schema(schema.PRODUCTS_SCHEMA).parquet(args.products)
    return read_products(spark, args.products)


def _build_param_grid(
    args: Arguments, base: Hyperparameters = DEFAULT_HYPERPARAMETERS
) -> Sequence[Hyperparameters]:
    return settings_grid(
        args.ranks or defaults.RANKS, args.reg_params or defaults.REG_PARAMS, base
    )


def _max_delay(args: Arguments) -> timedelta | None:
    return (
        None if args.max_delay_hours is None else timedelta(hours=args.max_delay_hours)
    )


def _run_feed_stream(job: StreamJob, args: Arguments) -> None:
    job.start(
        stream_parquet(job.spark, args.feed, schema.FEED_SCHEMA), args.interval
    ).awaitTermination()


@_register_command("prepare", "reviews format output min-ratings core")
def _prepare(spark: SparkSession, args: Arguments) -> None:
    """Convert raw reviews into a validated Parquet ratings table."""
    prepare_ratings(
        _load_reviews(spark, args), args.output, args.min_ratings, args.core
    )


@_register_command(
    "train",
    "ratings products format output ranks reg-params iterations train-weight seed feedback "
    "users list-length save-model",
)
def _train(spark: SparkSession, args: Arguments) -> None:
    """Tune the model and write the tuning results and sample recommendations as CSV."""
    grid = _build_param_grid(
        args,
        Hyperparameters(
            iterations=args.iterations,
            implicit=args.feedback == "implicit",
            seed=args.seed,
        ),
    )
    products = _products(spark, args)
    result = train_and_recommend(
        spark,
        args.ratings,
        products,
        args.output,
        grid,
        args.users,
        args.list_length,
        args.train_weight,
        args.seed,
    )
    if args.save_model:
        save_model(result.tuning.best.model, args.save_model)
    result.recommendations.orderBy(schema.USER, "rank").show(
        _MAX_DISPLAY_ROWS, truncate=60
    )


@_register_command(
    "run", "reviews products output min-ratings core ranks reg-params start-over"
)
def _run(spark: SparkSession, args: Arguments) -> None:
    """Run preparation and training end to end, from raw JSON Lines files to CSV reports."""
    run_pipeline(
        spark,
        args.reviews,
        args.products,
        args.output,
        args.min_ratings,
        args.core,
        _build_param_grid(args),
        not args.start_over,
    )


@_register_command("charts", "reviews format output ranks reg-params")
def _charts(spark: SparkSession, args: Arguments) -> None:
    """Write the data for three charts: rating distribution, raw vs. cleaned row counts, and RMSE per parameter set."""
    write_chart_tables(
        _load_reviews(spark, args), args.output, _build_param_grid(args)
    ).show()


@_register_command("search", "ratings output ranks reg-params")
def _search(spark: SparkSession, args: Arguments) -> None:
    """Run a wide grid search on a validation fold, resuming from any previous run."""
    grid = settings_grid(args.ranks or WIDE_RANKS, args.reg_params or WIDE_REG_PARAMS)
    search_settings(
        read_committed_parquet(spark, args.ratings, schema.RATINGS_SCHEMA),
        args.output,
        grid,
    ).show(len(grid))


@_register_command("retrain", "ratings registry rank reg-param min-gain")
def _retrain(spark: SparkSession, args: Arguments) -> None:
    """Train a new model and promote it with updated recommendations if it outperforms the serving model."""
    ratings_df = read_committed_parquet(spark, args.ratings, schema.RATINGS_SCHEMA)
    registry = ModelRegistry(spark, args.registry)
    retrain_and_promote(
        ratings_df, registry, Hyperparameters(args.rank, args.reg_param), args.min_gain
    ).show()


@_register_command("backtest", "reviews format output years rank reg-param")
def _backtest(spark: SparkSession, args: Arguments) -> None:
    """Clean and train on the data before each test year, and write each model's error for that year as CSV."""
    metrics = backtest(
        _load_reviews(spark, args),
        args.years,
        Hyperparameters(args.rank, args.reg_param),
    )
    write_report_csv(metrics, args.output, order=["test_year"])


@_register_command(
    "export", "model products format output for-users list-length exclude-rated"
)
def _export(spark: SparkSession, args: Arguments) -> None:
    """Export a saved model's recommendations with product titles as CSV, for all or selected users."""
    users = spark.read.parquet(args.for_users) if args.for_users else None
    rated = (
        read_committed_parquet(spark, args.exclude_rated, schema.RATINGS_SCHEMA)
        if args.exclude_rated
        else None
    )
    export_from_saved_model(
        args.model, _products(spark, args), args.output, users, args.list_length, rated
    )


@_register_command("ingest-reviews", "reviews output quarantine")
def _ingest_reviews(spark: SparkSession, args: Arguments) -> None:
    """Ingest raw review files into Parquet and quarantine malformed lines."""
    ingest_reviews(spark, args.reviews, args.output, args.quarantine)


@_register_command("ingest-products", "products output")
def _ingest_products(spark: SparkSession, args: Arguments) -> None:
    """Build the item-to-title lookup table from raw product files."""
    ingest_products(spark, args.products, args.output)


@_register_command("load-days", "feed output")
def _load_days(spark: SparkSession, args: Arguments) -> None:
    """Validate each daily partition of the feed and publish only those that pass."""
    load_daily_partitions(
        spark.read.schema(schema.FEED_SCHEMA).parquet(args.feed), args.output
    )


@_register_command("merge-latest", "reviews format output")
def _merge_latest(spark: SparkSession, args: Arguments) -> None:
    """Upsert a batch of reviews into the latest ratings table."""
    log.info(
        "%d ratings changed",
        LatestRatings(spark, args.output).refresh(_load_reviews(spark, args)).count(),
    )


@_register_command("merge-reduced", "reviews format output min-ratings")
def _merge_reduced(spark: SparkSession, args: Arguments) -> None:
    """Merge a batch of reviews into the reduced ratings table, which excludes users and items with too few ratings."""
    ReducedRatings(spark, args.output, args.min_ratings).refresh(
        _load_reviews(spark, args)
    ).groupBy("change").count().show()


@_register_command("snapshot", "table output")
def _snapshot(spark: SparkSession, args: Arguments) -> None:
    """Write a snapshot of a merged or streamed table as plain Parquet, for training or external tools."""
    write_parquet(KeyedTable.open(spark, args.table).read(), args.output)


@_register_command("stream-files", "reviews output interval")
def _stream_files(spark: SparkSession, args: Arguments) -> None:
    """Stream complete reviews from landing files into a table and maintain a per-file ingestion log."""
    ReviewFileIngestStream(spark, args.output).start(
        stream_lines(spark, args.reviews), args.interval
    ).awaitTermination()


@_register_command("stream-latest", "feed output interval")
def _stream_latest(spark: SparkSession, args: Arguments) -> None:
    """Maintain the latest rating for each user and item pair."""
    _run_feed_stream(ratings.LatestRatingsStream(spark, args.output), args)


@_register_command("stream-reduced", "feed output interval min-ratings")
def _stream_reduced(spark: SparkSession, args: Arguments) -> None:
    """Maintain the reduced ratings table, which excludes users and items with too few ratings."""
    _run_feed_stream(
        ratings.ReducedRatingsStream(spark, args.output, args.min_ratings), args
    )


@_register_command("stream-items", "feed products format output interval")
def _stream_items(spark: SparkSession, args: Arguments) -> None:
    """Maintain each item's rating count, mean rating and five-star count."""
    _run_feed_stream(
        ratings.ItemStatsStream(spark, args.output, _products(spark, args)), args
    )


@_register_command(
    "stream-crossings", "feed reviews format output interval min-ratings"
)
def _stream_threshold_crossings(spark: SparkSession, args: Arguments) -> None:
    """Record when each user and item reaches the minimum number of ratings."""
    _run_feed_stream(
        ratings.ThresholdCrossingsStream(
            spark, args.output, _load_reviews(spark, args), args.min_ratings
        ),
        args,
    )


@_register_command("stream-distribution", "feed output interval max-delay-hours")
def _stream_distribution(spark: SparkSession, args: Arguments) -> None:
    """Track the rating distribution by review date (event time)."""
    _run_feed_stream(
        monitors.DailyDistributionStream(spark, args.output, _max_delay(args)), args
    )


@_register_command("stream-quality", "feed output interval max-delay-hours")
def _stream_quality(spark: SparkSession, args: Arguments) -> None:
    """Run null, range and duplicate checks over hourly windows."""
    _run_feed_stream(
        monitors.QualityMonitorStream(spark, args.output, _max_delay(args)), args
    )


@_register_command("stream-error", "feed model output interval")
def _stream_error(spark: SparkSession, args: Arguments) -> None:
    """Track a saved model's daily error and coverage."""
    _run_feed_stream(monitors.ModelErrorStream(spark, args.output, args.model), args)


@_register_command("stream-lists", "feed registry reviews format output interval")
def _stream_recommendations(spark: SparkSession, args: Arguments) -> None:
    """Update user factors and recommendations as ratings arrive, using the current serving model."""
    registry = ModelRegistry(spark, args.registry)
    history = _load_reviews(spark, args)
    _run_feed_stream(
        serving.FreshListsStream(spark, args.output, registry, history), args
    )


@_register_command("stream-answers", "requests ratings output interval list-length")
def _stream_answers(spark: SparkSession, args: Arguments) -> None:
    """Respond to each request once with its top-rated candidates, excluding items the user has already rated."""
    ratings_df = read_committed_parquet(spark, args.ratings, schema.RATINGS_SCHEMA)
    job = serving.RequestAnswerStream(spark, args.output, ratings_df, args.list_length)
    job.start(
        stream_parquet(spark, args.requests, schema.REQUESTS_SCHEMA), args.interval
    ).awaitTermination()


@_register_command("query", "name data save")
def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query against the shop tables."""
    result = all_queries()[args.name](spark, args.data)
    if args.save:
        write_parquet(result, args.save)
    else:
        result.show()
