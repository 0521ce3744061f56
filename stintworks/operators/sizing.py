"""Size-based planning helpers that do not trigger a Spark job."""

from pyspark.sql import DataFrame, SparkSession


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's estimate from file sizes. It ignores filter selectivity, so it errs high."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan too small to use every core, ahead of expensive per-row work.

    Larger scans are returned unchanged to avoid the cost of shuffling them.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    min_split_bytes = _get_sql_conf(df).filesOpenCostInBytes()
    return (
        df.repartition(num_cores, key)
        if estimated_bytes(df) < num_cores * min_split_bytes
        else df
    )


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
