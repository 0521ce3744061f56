"""Read, replace and bulk-load versioned Parquet tables."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintworks.sources.schemas import conform_to_schema
from stintworks.sources.versions import create_version, require_version


class WriteResult(NamedTuple):
    """A DataFrame that reads back the written data, and its row count."""

    rows: DataFrame
    row_count: int


def write_with_count(
    rows: DataFrame, write_fn: Callable[[DataFrame], DataFrame]
) -> WriteResult:
    """Write ``rows`` and observe the row count. ``write_fn`` must write them in a single action."""
    observation = Observation()
    written_df = write_fn(rows.observe(observation, F.count("*").alias("row_count")))
    return WriteResult(written_df, observation.get["row_count"])


def replace_table(
    rows: DataFrame,
    path: str,
    notes: Mapping | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``rows`` as the next version of the table at ``path`` and read it back."""
    version_dir = create_version(rows.sparkSession, path, notes)
    rows.write.parquet(version_dir, mode="append", partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(version_dir)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed version of a table and lowercase its column names."""
    df = spark.read.parquet(require_version(spark, path))
    return df.toDF(*(name.lower() for name in df.columns))


def load_by_name(
    rows: DataFrame, schema: StructType, path: str, notes: Mapping | None = None
) -> DataFrame:
    """Replace a table's contents with ``rows``, matching columns to ``schema`` by name."""
    return replace_table(conform_to_schema(rows, schema), path, notes)
