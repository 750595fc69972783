"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    hour,
    lit,
    make_dt_interval,
)

MILLIS_PER_DAY = 86_400_000


def utc_date(epoch_millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor(epoch_millis / MILLIS_PER_DAY).try_cast("int"))


def epoch_millis(utc_timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to epoch milliseconds, as a decimal with microsecond precision."""
    since_epoch = utc_timestamp - lit("1970-01-01").cast("timestamp_ntz")
    return since_epoch.cast("decimal(20, 6)") * 1000


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )
