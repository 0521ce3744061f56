"""Apply a kernel to size-bounded blocks of text within each partition."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintworks.llm.arrays import get_bytes_and_offsets
from stintworks.sources.shipping import ship_package

# Small enough to keep a kernel's arrays in the CPU cache, regardless of the Arrow batch size.
BLOCK_BYTES = 1 << 20


def iter_block_slices(
    column: pa.Array, max_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield text column slices of at most ``max_bytes``. An oversized text gets its own slice."""
    return iter_bounded_slices(get_bytes_and_offsets(column)[1], max_bytes)


def iter_bounded_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices whose ``offsets`` span at most ``max_size``, or a single oversized element."""
    start = 0
    while start < len(offsets) - 1:
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        end = max(max_end, start + 1)
        yield slice(start, end)
        start = end


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks based on the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in iter_block_slices(batch["text"]):
            yield batch[row_slice]


def map_blocks(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``kernel`` to every block of ``df`` without a shuffle."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: map(kernel, iter_blocks(batches)), schema)


def make_text_udf(
    spark: SparkSession, kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Build a UDF that applies ``kernel`` to each block of texts, returning one value per text.

    Nulls are replaced with empty strings and malformed UTF-8 with U+FFFD before the kernel runs.
    """
    ship_package(spark)

    @F.arrow_udf(return_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[rows]) for rows in iter_block_slices(texts)]
        )

    return lambda text: apply_kernel(
        F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))
    )
