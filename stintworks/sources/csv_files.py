"""Headered CSV I/O that round-trips nulls, empty strings, whitespace, quotes and line breaks."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintworks.sources.schemas import conform_to_schema
from stintworks.sources.versions import latest_version, create_version, require_version
from stintworks.sources.workspace import materialize

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# An empty field is null and "" is an empty string. Spark's reader conflates the two by default,
# so nullValue is set to a sentinel that never appears in the data.
_READ_OPTIONS = {**_DIALECT, "multiLine": True, "nullValue": "\0null"}
# Multiline CSV files aren't splittable across tasks, so cap the rows per file.
ROWS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write ``rows`` as the next version of the extract at ``path`` and return a scan of it."""
    version_dir = create_version(rows.sparkSession, path)
    writer = rows.write.options(**_DIALECT, maxRecordsPerFile=ROWS_PER_FILE)
    writer.csv(version_dir, mode="append", compression=compression)
    return read_csv(rows.sparkSession, rows.schema, path)


def read_csv(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read committed extracts. A header that doesn't match ``schema`` is an error."""
    reader = spark.read.schema(schema).options(**_READ_OPTIONS, enforceSchema=False)
    return reader.csv([require_version(spark, path) for path in paths])


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    schema: StructType,
    other_names: Mapping[str, str] | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read an external CSV source, matching the columns of ``schema`` by header name.

    Pass ``line_breaks=False`` if no value spans lines, so large files can be split across tasks.
    """
    reader = spark.read.options(**{**_READ_OPTIONS, "multiLine": line_breaks})
    return conform_to_schema(reader.csv(path), schema, other_names)


def write_seasons(
    rows: DataFrame,
    path: str,
    seasons: Iterable[int],
    resume: bool = False,
    is_materialized: bool = False,
    **csv_options,
) -> list[int]:
    """Overwrite the given season partitions of an extract and return the years written.

    The rows are computed in one pass. Seasons are then committed sequentially, so completed ones
    survive an interruption and ``resume`` skips them. An existing season stays readable until its
    replacement is committed. Unlisted seasons are unchanged, and a listed season with no rows is
    emptied. Set ``is_materialized`` to skip the temporary copy when the rows come from a table.
    """
    pending_years = [
        year
        for year in sorted(set(seasons))
        if not (resume and latest_version(rows.sparkSession, _season_path(path, year)))
    ]
    if len(pending_years) > 1 and not is_materialized:
        rows = materialize(rows.filter(F.col("year").isin(pending_years)), "seasons")
    for year in pending_years:
        write_csv(
            rows.filter(F.col("year") == year), _season_path(path, year), **csv_options
        )
    return pending_years


def read_seasons(
    spark: SparkSession, schema: StructType, path: str, seasons: Iterable[int]
) -> DataFrame:
    """Read the given seasons of an extract saved by ``write_seasons``."""
    return read_csv(
        spark, schema, *(_season_path(path, year) for year in sorted(set(seasons)))
    )


def _season_path(path: str, year: int) -> str:
    return f"{path}/{year:d}"
