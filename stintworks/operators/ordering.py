"""``lag`` and ``row_number`` for groups too large for one task to sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintworks.sources.workspace import materialize


def with_lag(
    rows: DataFrame,
    column: str,
    name: str,
    *,
    by: Sequence[str],
    order: Sequence[Column],
    slices: Sequence[Column],
) -> DataFrame:
    """Add the previous row's ``column`` as ``name``, or null for the first row of each group.

    ``order`` must have no ties, and ``slices`` must split it into contiguous ranges, as a prefix
    of the sort key does. Each slice is sorted independently. A second window combines only the
    boundary rows, so each slice's first row can read the last row of the previous slice.
    """
    slice_window = Window.partitionBy(*by, *slices).orderBy(*order)
    lagged = rows.withColumns(
        {
            name: F.lag(column).over(slice_window),
            "_first": F.lag(F.lit(False), 1, True).over(slice_window),
            "_last": F.lead(F.lit(False), 1, True).over(slice_window),
        }
    )
    interior_slice_key = F.when(~F.col("_first") & ~F.col("_last"), F.struct(*slices))
    boundary_window = Window.partitionBy(*by, interior_slice_key).orderBy(*order)
    previous = F.when(F.col("_first"), F.lag(column).over(boundary_window)).otherwise(
        F.col(name)
    )
    return lagged.withColumn(name, previous).drop("_first", "_last")


def with_row_number(
    rows: DataFrame,
    name: str,
    *,
    by: Sequence[str],
    order: Sequence[Column | str],
    overall: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group, sorted by ``order``. Ties are broken arbitrarily.

    If set, ``overall`` names an extra global row number column, sorted by group and then ``order``.

    Range partitioning spreads even a very large group evenly across tasks. The sorted result is
    materialized immediately because range boundaries are sampled and would change on recomputation.
    A row's number is its position among the group's rows in its partition, plus the group's row
    count in earlier partitions.
    """
    sorted_df = materialize(
        rows.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {
                "_piece": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        ),
        "sorted",
    ).withColumn("_group", F.struct(*by))

    running_count = F.sum("_size").over(Window.partitionBy("_group").orderBy("_piece"))
    offsets = (
        sorted_df.groupBy("_group", "_piece")
        .agg(F.count("*").alias("_size"), F.max("_place").alias("_last_place"))
        .select(
            "_group", "_piece", (running_count - F.col("_last_place")).alias("_shift")
        )
    )
    row_number_cols = [(F.col("_place") + F.col("_shift")).alias(name)]
    if overall:
        # This unpartitioned window has only one row per sort partition.
        global_running_count = F.sum(F.count("*")).over(Window.orderBy("_piece"))
        global_offsets = sorted_df.groupBy("_piece").agg(
            (global_running_count - F.max("_place")).alias("_overall")
        )
        offsets = offsets.join(global_offsets, "_piece")
        row_number_cols.append((F.col("_place") + F.col("_overall")).alias(overall))
    return sorted_df.join(offsets, ["_group", "_piece"]).select(
        *rows.columns, *row_number_cols
    )
