"""Base class and shared configuration for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.session import default_settings
from starloom.sources.scratch import StagedTable, scratch_scope, stage

# Use RocksDB because state holds a row per user-item pair, which outgrows the heap in a long-running job.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session configuration on startup, so two jobs must not modify it concurrently.
_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming job that incrementally updates tables in ``folder``.

    The checkpoint is stored in the same directory, so restarting a job there resumes it. Spark then replays at most
    the last micro-batch, and every job handles the replay idempotently, even after a partial write.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""

    @abstractmethod
    def absorb(self, batch: StagedTable, batch_id: int) -> None:
        """Update the tables with one non-empty micro-batch from :meth:`transform`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result over all micro-batches processed so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. '5 minutes'), or with ``availableNow`` if omitted."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        with _START_LOCK, default_settings(stream.sparkSession, STATE_STORE_CONF):
            return writer.foreachBatch(self._on_batch).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result of :meth:`read`."""
        self.start(stream).awaitTermination()
        return self.read()

    @contextmanager
    def running(
        self, stream: DataFrame, interval: str = "100 milliseconds"
    ) -> Iterator[Callable[[], None]]:
        """Run the job inside a ``with`` block, yielding a function that waits for available input to be processed."""
        query = self.start(stream, interval)

        def wait_until_caught_up() -> None:
            # The first call can return after a trigger that listed the files before the latest one arrived.
            query.processAllAvailable()
            query.processAllAvailable()

        try:
            yield wait_until_caught_up
        finally:
            query.stop()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Staging the batch runs its stateful operators exactly once. Reading it back in the job's own session gives
        # downstream joins accurate size statistics and adaptive query execution, which stateful streams disable.
        with scratch_scope(self.spark):
            batch = stage(batch_df).in_session(self.spark)
            if batch.n_rows:
                self.absorb(batch, batch_id)
