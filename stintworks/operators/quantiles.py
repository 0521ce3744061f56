"""Exact per-group quantiles and interquartile range (IQR) outlier detection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintworks.operators.lookups import skew_aware_join
from stintworks.sources.workspace import materialize

# Log-scale bands per factor of e. Values in a band agree to about five significant digits.
BANDS_PER_E = 65_536
# Shifts the logarithm of the smallest positive double, about -744, above zero.
_LOG_OFFSET = 746


def group_quantiles(
    df: DataFrame,
    column: str,
    quantiles: Mapping[str, float],
    *,
    by: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Return each group's ``observations`` count and its linearly interpolated ``quantiles``.

    Each row counts ``weight`` times. Null values are ignored and null keys are grouped together.

    Spark's ``percentile`` keeps all of a group's distinct values in one task's memory. This instead
    materializes them, counts them in narrow bands and sorts only bands containing a target rank.
    """
    observations = F.col("observations")
    ranks = {
        name: (observations - 1) * probability
        for name, probability in quantiles.items()
    }
    value_counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*by, F.col(column).alias("_value"))
        .agg((F.sum(weight) if weight else F.count("*")).alias("_count"))
        .withColumn("_band", _band(F.col("_value")))
    )
    value_counts = materialize(value_counts, "values")

    group_window = Window.partitionBy(*by)
    has_target_rank = F.lit(False)
    for rank in ranks.values():
        band_end = F.col("_before") + F.col("_size")
        has_target_rank |= (F.col("_before") <= F.ceil(rank)) & (
            F.floor(rank) < band_end
        )
    bands = (
        value_counts.groupBy(*by, "_band")
        .agg(F.sum("_count").alias("_size"))
        .withColumn(
            "_before",
            F.sum("_size").over(group_window.orderBy("_band")) - F.col("_size"),
        )
        .withColumn("observations", F.sum("_size").over(group_window))
        .filter(has_target_rank)
    )

    def interpolate(rank: Column) -> Column:
        low = F.min(F.when(F.col("_through") > F.floor(rank), F.col("_value")))
        high = F.min(F.when(F.col("_through") > F.ceil(rank), F.col("_value")))
        return F.when(low == high, low).otherwise(
            low + (high - low) * F.max(rank - F.floor(rank))
        )

    # A struct key makes the join null-safe. Partitioning by both the columns and the struct lets
    # the window reuse the output partitioning of any join strategy.
    join_key = F.struct(*by).alias("_group")
    band_window = Window.partitionBy(*by, "_group", "_band").orderBy("_value")
    return (
        bands.select("*", join_key)
        .join(
            value_counts.select(join_key, "_band", "_value", "_count"),
            ["_group", "_band"],
            "left",
        )
        .withColumn("_through", F.col("_before") + F.sum("_count").over(band_window))
        .groupBy(*by)
        .agg(
            F.max(observations).alias("observations"),
            *(interpolate(rank).alias(name) for name, rank in ranks.items()),
        )
    )


def iqr_bounds(
    df: DataFrame,
    column: str,
    *,
    by: Sequence[str],
    reach: float = 1.5,
    floor: float = float("-inf"),
    cap: float = float("inf"),
    weight: str | None = None,
) -> DataFrame:
    """Return each group's quartiles and the outlier bounds ``reach`` IQRs outside them.

    ``lower_bound`` is at least ``floor`` and ``upper_bound`` at most ``cap``, so the two can cross.
    """
    quartiles = group_quantiles(
        df, column, {"q1": 0.25, "q3": 0.75}, by=by, weight=weight
    )
    margin = (F.col("q3") - F.col("q1")) * reach
    return quartiles.withColumns(
        {
            "lower_bound": F.greatest(F.col("q1") - margin, F.lit(floor)),
            "upper_bound": F.least(F.col("q3") + margin, F.lit(cap)),
        }
    )


def mark_in_bounds(
    df: DataFrame, column: str, bounds: DataFrame, *, by: Sequence[str]
) -> DataFrame:
    """Inner join rows to their group's ``iqr_bounds`` and add an inclusive ``in_bounds`` flag."""
    return skew_aware_join(df, bounds, by, "observations").withColumn(
        "in_bounds", F.col(column).between(F.col("lower_bound"), F.col("upper_bound"))
    )


def _band(value: Column) -> Column:
    """Return a log-scale band index that is non-decreasing in ``value``, at any scale or sign."""
    magnitude = F.rint((F.log(F.abs(value)) + _LOG_OFFSET) * BANDS_PER_E)
    return F.coalesce(F.signum(value) * magnitude, F.lit(0.0))
