"""Represent duplicate rows as a single row and a count to avoid join fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES_COL = "copies"


def count_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows, storing each row's number of occurrences in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(COPIES_COL))


def expand_copies(df: DataFrame, block: int = 100_000) -> DataFrame:
    """Repeat each row ``copies`` times, splitting large counts into blocks spread across tasks."""
    columns = [name for name in df.columns if name != COPIES_COL]
    last_index = F.col(COPIES_COL) - 1
    blocks = df.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), last_index, F.lit(block)))
    )
    copy_indices = F.sequence(
        "_first", F.least(last_index, F.col("_first") + (block - 1))
    )
    return (
        blocks.repartition(*columns, "_first")
        .withColumn("_copy", F.explode(copy_indices))
        .select(*columns)
    )


def expand_sparse_copies(df: DataFrame, max_local_copies: int = 100) -> DataFrame:
    """Expand like ``expand_copies``, skipping the shuffle for counts up to ``max_local_copies``."""
    is_low_count = F.col(COPIES_COL) <= max_local_copies
    copy_index = F.explode(F.sequence(F.lit(1), F.col(COPIES_COL)))
    low_count_df = (
        df.filter(is_low_count)
        .withColumn("_copy", copy_index)
        .drop(COPIES_COL, "_copy")
    )
    return low_count_df.unionByName(expand_copies(df.filter(~is_low_count)))
