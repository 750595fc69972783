"""State maintained across micro-batches: key occurrence counts for deduplication, and running totals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, timestamp_millis

from starloom.sources.scratch import stage
from starloom.sources.tables import KeyedTable


def count_occurrences(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the cumulative count, ``n_sightings``, of each key in a micro-batch. Requires the 'update' output mode.

    Unlike ``dropDuplicates``, this uses partial aggregation, so heavily duplicated keys are combined before the shuffle.
    """
    return stream.groupBy(*key_cols).agg(count("*").alias("n_sightings"))


def count_recent_occurrences(
    stream: DataFrame, key_cols: Sequence[str], event_ms: Column, ttl: timedelta
) -> DataFrame:
    """Apply :func:`count_occurrences` with a watermark on ``event_ms``, each key's event time in epoch milliseconds.

    Keys more than ``ttl`` behind the latest event time are evicted from state, and their late rows are dropped.
    """
    event_time_df = stream.withColumn("event_time", timestamp_millis(event_ms))
    watermarked_df = event_time_df.withWatermark(
        "event_time", f"{int(ttl.total_seconds()) + 1} seconds"
    )
    return count_occurrences(watermarked_df, [*key_cols, "event_time"]).drop(
        "event_time"
    )


def get_first_occurrences(
    batch_df: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return keys first seen in this micro-batch, which must hold both rows and their :func:`count_occurrences`."""
    is_new = count_if(col("n_sightings").isNull()) == F.max("n_sightings")
    return (
        batch_df.groupBy(*key_cols)
        .agg(is_new.alias("is_new"), *aggregates)
        .filter("is_new")
        .drop("is_new")
    )


class RunningTotals(KeyedTable):
    """A keyed table whose non-key columns hold running sums."""

    def add(self, delta_df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's ``delta_df`` to the per-key totals. Idempotent for a given ``batch_id``."""
        batch_totals = stage(self._summed(delta_df))
        existing_df = self.find(batch_totals.df.select(self.key), batch_totals.n_rows)
        self.upsert(self._summed(existing_df.unionByName(batch_totals.df)), batch_id)

    def _summed(self, df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in self.key]
        return df.groupBy(self.key).agg(
            *[F.sum(name).alias(name) for name in value_cols]
        )
