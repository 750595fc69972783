"""Hourly and daily health metrics for the review feed and the model.

Two of the monitors keep state to detect duplicates. By default, state is retained indefinitely and results are exact
regardless of delivery order. Setting ``max_delay``, the maximum time a row may lag the latest ``arrived_at``, adds a
watermark that evicts expired state. Rows that arrive later than that may be miscounted.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sqrt, try_divide

from starloom.functions.rules import has_null, is_valid, out_of_range
from starloom.functions.times import MILLIS_PER_DAY, epoch_millis, hour_start, utc_date
from starloom.operators.factorization import FactorModel
from starloom.operators.sides import explode_sides
from starloom.schema import ITEM, PAIR, RATING_COLUMNS, SIDE_ID, USER
from starloom.sources.buckets import IdFolder
from starloom.sources.models import has_model, load_model, save_model
from starloom.sources.scratch import StagedTable, materialize
from starloom.streaming.job import StreamJob
from starloom.streaming.state import (
    RunningTotals,
    get_first_occurrences,
    count_recent_occurrences,
    count_occurrences,
)

# A review counts toward its day only if it arrives at most this many days after (late) or before (early) its timestamp.
MAX_DAYS_LATE = 7
MAX_DAYS_EARLY = 1

_HOUR_AND_PAIR = ["hour_start", *PAIR]


class _StatefulMonitor(StreamJob):
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, max_delay: timedelta | None):
        super().__init__(spark, folder)
        self._max_delay = max_delay

    def _sightings(
        self, df: DataFrame, key_cols: list[str], event_ms: Column, max_span: timedelta
    ) -> DataFrame:
        """Count occurrences per key. Keys that arrive together must have event times at most ``max_span`` apart."""
        if self._max_delay is None:
            return count_occurrences(df, key_cols)
        return count_recent_occurrences(
            df, key_cols, event_ms, max_span + self._max_delay
        )


class DailyDistributionStream(_StatefulMonitor):
    """Counts reviews per rating and UTC review date, deduplicating redeliveries and dropping very late reviews."""

    def __init__(
        self, spark: SparkSession, folder: str, max_delay: timedelta | None = None
    ):
        super().__init__(spark, folder, max_delay)
        table_schema = "review_day date, rating double, n_reviews bigint"
        self._counts = RunningTotals(
            spark, f"{folder}/counts", table_schema, ["review_day", "rating"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        event_ms = col("timestamp")
        lag = epoch_millis(col("arrived_at")) - event_ms
        valid_df = stream.filter(
            is_valid()
            & lag.between(
                -MAX_DAYS_EARLY * MILLIS_PER_DAY, MAX_DAYS_LATE * MILLIS_PER_DAY
            )
        )
        counts_df = self._sightings(
            valid_df,
            RATING_COLUMNS,
            event_ms,
            timedelta(days=MAX_DAYS_LATE + MAX_DAYS_EARLY),
        )
        return valid_df.select(RATING_COLUMNS).unionByName(
            counts_df, allowMissingColumns=True
        )

    def absorb(self, batch: StagedTable, batch_id: int) -> None:
        new_df = get_first_occurrences(batch.df, RATING_COLUMNS)
        day = utc_date(col("timestamp")).alias("review_day")
        self._counts.add(
            new_df.select(day, "rating", lit(1).alias("n_reviews")), batch_id
        )

    def read(self) -> DataFrame:
        """Return the counts, each with its ``share`` of the daily total."""
        counts_df = self._counts.read()
        daily_totals_df = counts_df.groupBy("review_day").agg(
            F.sum("n_reviews").alias("n_that_day")
        )
        share = (col("n_reviews") / col("n_that_day")).alias("share")
        return counts_df.join(daily_totals_df, "review_day").select(
            *counts_df.columns, share
        )


class QualityMonitorStream(_StatefulMonitor):
    """Counts rows that fail the null, range and duplicate checks, per arrival hour."""

    def __init__(
        self, spark: SparkSession, folder: str, max_delay: timedelta | None = None
    ):
        super().__init__(spark, folder, max_delay)
        counts_ddl = (
            "n_rows bigint, n_with_null bigint, n_out_of_range bigint, n_repeats bigint"
        )
        self._hours = RunningTotals(
            spark,
            f"{folder}/hours",
            f"hour_start timestamp_ntz, {counts_ddl}",
            ["hour_start"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        feed_df = stream.withColumn("hour_start", hour_start(col("arrived_at")))
        has_pair = col(USER).isNotNull() & col(ITEM).isNotNull()
        flags = {
            "n_rows": lit(True),
            "n_with_null": has_null(),
            "n_out_of_range": out_of_range(),
            "n_repeats": has_pair,
        }
        flagged_df = feed_df.select(
            *_HOUR_AND_PAIR,
            *[flag.cast("int").alias(name) for name, flag in flags.items()],
        )
        hour_ms = epoch_millis(col("hour_start")).cast("bigint")
        counts_df = self._sightings(
            feed_df.filter(has_pair), _HOUR_AND_PAIR, hour_ms, timedelta(hours=1)
        )
        return flagged_df.unionByName(counts_df, allowMissingColumns=True)

    def absorb(self, batch: StagedTable, batch_id: int) -> None:
        # Every row with a user-item pair is flagged as a duplicate, so subtract each pair's first row in the hour.
        delta_df = get_first_occurrences(batch.df, _HOUR_AND_PAIR).select(
            "hour_start", lit(-1).alias("n_repeats")
        )
        self._hours.add(
            batch.df.drop(*PAIR, "n_sightings").unionByName(
                delta_df, allowMissingColumns=True
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the hourly counts and whether each hour ``passed`` all three checks."""
        return self._hours.read().withColumn(
            "passed", greatest("n_with_null", "n_out_of_range", "n_repeats") == 0
        )


class ModelErrorStream(StreamJob):
    """Tracks a saved model's error and coverage on incoming ratings, per arrival day.

    The first run copies the model into the job's directory, so a resumed job keeps using the same model even if
    ``model_path`` has since been overwritten.
    """

    def __init__(self, spark: SparkSession, folder: str, model_path: str):
        super().__init__(spark, folder)
        if not has_model(spark, f"{folder}/model"):
            save_model(load_model(spark, model_path), f"{folder}/model")
        model = load_model(spark, f"{folder}/model")
        self._vectors = IdFolder(
            spark, f"{folder}/model", model.vectors.schema, "id"
        ).split_if_large()
        self._settings = model.settings
        table_schema = (
            "arrival_day date, n_ratings bigint, n_scored bigint, squared_error double"
        )
        self._days = RunningTotals(
            spark, f"{folder}/days", table_schema, ["arrival_day"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_valid()).select(
            col("arrived_at").cast("date").alias("arrival_day"), *PAIR, "rating"
        )

    def absorb(self, batch: StagedTable, batch_id: int) -> None:
        # Join only the vectors for ids in this batch, to avoid scanning the whole model for a small batch.
        vectors_df = self._vectors.find(
            explode_sides(batch.df).select(SIDE_ID), 2 * batch.n_rows
        )
        scored_df = FactorModel(materialize(vectors_df), self._settings).predict(
            batch.df, keep_unknown=True
        )
        error = col("prediction") - col("rating")
        delta_df = scored_df.select(
            "arrival_day",
            lit(1).alias("n_ratings"),
            error.isNotNull().cast("int").alias("n_scored"),
            F.pow(error, 2).alias("squared_error"),
        )
        self._days.add(delta_df, batch_id)

    def read(self) -> DataFrame:
        """Return daily ``n_ratings``, ``n_scored`` (user and item both in the model) and the scored rows' ``rmse``."""
        rmse = sqrt(try_divide("squared_error", "n_scored"))
        return self._days.read().withColumn("rmse", rmse).drop("squared_error")
