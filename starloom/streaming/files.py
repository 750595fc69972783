"""Streaming ingestion of raw review files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from starloom import schema
from starloom.schema import RATING_COLUMNS
from starloom.sources.json_lines import parse_reviews
from starloom.sources.scratch import StagedTable
from starloom.sources.tables import AppendTable
from starloom.streaming.job import StreamJob

_COUNT_COLUMNS = ["n_lines", "n_malformed", "n_incomplete"]


class ReviewFileIngestStream(StreamJob):
    """Appends complete reviews from a stream of lines to ``ratings`` exactly once, with a per-file audit log."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ratings = AppendTable(
            spark, f"{folder}/ratings", f"{schema.RATINGS_SCHEMA}, file_name string"
        )
        counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        self._ledger = AppendTable(
            spark, f"{folder}/ledger", f"file_name string, {counts_ddl}"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_reviews(stream).select("file_name", "status", *RATING_COLUMNS)

    def absorb(self, batch: StagedTable, batch_id: int) -> None:
        status = col("status")
        self.ratings.append(batch.df.filter(status == "ok"), batch_id)
        file_counts_df = batch.df.groupBy("file_name").agg(
            count("*").alias("n_lines"),
            count_if(status == "malformed").alias("n_malformed"),
            count_if(status == "incomplete").alias("n_incomplete"),
        )
        self._ledger.append(file_counts_df, batch_id)

    def read(self) -> DataFrame:
        """Return per-file audit counts joined with ``n_stored`` and ``latest_timestamp`` from the ratings table."""
        audit_df = (
            self._ledger.read()
            .groupBy("file_name")
            .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
        )
        stored_stats_df = (
            self.ratings.read()
            .groupBy("file_name")
            .agg(
                count("*").alias("n_stored"),
                F.max("timestamp").alias("latest_timestamp"),
            )
        )
        return audit_df.join(stored_stats_df, "file_name", "left").fillna(
            0, ["n_stored"]
        )
