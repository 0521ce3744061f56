"""Key salting to distribute the rows of a skewed key across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum number of tasks that a single key is distributed across.
SALTS = 4096
BLOCK_ROWS = 4096

SaltColumns = Sequence[str | Column]


def salt(spread_by: SaltColumns, num_salts: int = SALTS) -> Column:
    """Return a deterministic, hash-based salt so that retried tasks partition rows identically."""
    return F.pmod(F.xxhash64(F.lit(0), *spread_by), F.lit(num_salts))


def file_block_salt_columns() -> SaltColumns:
    """Return salt columns for a Parquet scan, based on each row's file path and row index.

    Exact duplicates differ only in file position, and they compress too well for adaptive query
    execution to detect the skew. Only filters and projections may have been applied to the scan.
    """
    return [
        F.col("_metadata.file_path"),
        F.floor(F.col("_metadata.row_index") / BLOCK_ROWS),
    ]
