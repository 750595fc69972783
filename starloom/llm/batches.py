"""Split Arrow batches into kernel input blocks that fit in the CPU cache and worker memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from starloom.llm.kernels.ragged import offsets_of

BLOCK_BYTES = 2**20
BATCH_BYTES = 2**23

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Fixed overhead added to each row's length, so blocks of empty values are also bounded.
_ROW_OVERHEAD_BYTES = 64

Kernel = Callable[[pa.Array], pa.Array]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at :data:`BATCH_BYTES`, unless the session already sets a limit.

    Several copies of each batch are held off-heap, so Spark's default size causes memory pressure on small executors.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def block_slices(values: pa.Array, block_size: int = BLOCK_BYTES) -> list[slice]:
    """Split a string or list array into slices of about ``block_size`` bytes or elements, never splitting a value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    offsets = offsets_of(lengths.fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES)
    block_ids = offsets[:-1] * round(offsets[-1] / block_size) // offsets[-1]
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
    return [slice(start, end) for start, end in pairwise([*starts, len(values)])]


def split_batches(
    batches: Iterable[pa.RecordBatch],
    block_size: int = BLOCK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split record batches so each holds about ``block_size`` bytes in ``column``."""
    for batch in batches:
        for row_slice in block_slices(batch[column], block_size):
            yield batch[row_slice]


def block_udf(
    make_kernel: Callable[[], Kernel], data_type: str, block_size: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that initializes its kernel once per task and applies it to each block."""

    @arrow_udf(data_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for values in batches:
            kernel = kernel or make_kernel()
            for row_slice in block_slices(values, block_size):
                yield kernel(values[row_slice])

    return apply
