"""Read external Parquet files, handling mismatched column types and skipping unreadable files."""

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintworks.operators.unions import union_all
from stintworks.sources.literals import literal_table
from stintworks.sources.paths import read_file
from stintworks.sources.schemas import DOUBLE, LONG, conform_to_schema

_MAX_FOOTER_BYTES = 1 << 26
_TICKS_PER_SECOND = {"s": 1, "ms": 10**3, "us": 10**6, "ns": 10**9}
# Spark error conditions that indicate a bad file. Anything else is a job or cluster failure.
_FILE_ERROR_PATTERN = re.compile(
    r"\[(?:FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|PARQUET_TYPE_)[^\n]*"
)


class _BadFooterError(OSError):
    """Raised when a file has no valid Parquet footer."""


READ_ERRORS = (PySparkException, Py4JJavaError, _BadFooterError)


class UnreadableFile(NamedTuple):
    """A skipped file and the reason it couldn't be read."""

    path: str
    error: str


def read_parquet_by_name(
    spark: SparkSession, schema: StructType, *paths: str
) -> list[DataFrame]:
    """Read Parquet files with matching column types and conform them to ``schema``.

    Return a single scan unless the files use different duration units. pandas and Arrow store
    durations as plain integers and record the unit only in footer metadata that Spark ignores.
    """
    df = spark.read.parquet(*paths)
    double_cols = {field.name for field in schema if field.dataType == DOUBLE}
    if not any(
        field.dataType == LONG and field.name.lower() in double_cols
        for field in df.schema
    ):
        return [conform_to_schema(df, schema)]

    def convert_durations(
        scan: DataFrame, units: Sequence[tuple[str, str]]
    ) -> DataFrame:
        seconds_cols = {
            name: F.col(name) / _TICKS_PER_SECOND[unit] for name, unit in units
        }
        return conform_to_schema(scan.withColumns(seconds_cols), schema)

    files_by_units = defaultdict(list)
    for file in map(unquote, df.inputFiles()):
        files_by_units[_duration_units(spark, file)].append(file)
    if len(files_by_units) == 1:
        return [convert_durations(df, *files_by_units)]
    reader = spark.read.schema(df.schema)
    return [
        convert_durations(reader.parquet(*files), units)
        for units, files in files_by_units.items()
    ]


def read_readable(
    spark: SparkSession,
    schema: StructType,
    files: Sequence[str],
    trust_footers: bool = False,
) -> tuple[DataFrame, list[UnreadableFile]]:
    """Return the rows of all fully readable ``files`` in ``schema``, and the skipped files.

    The files are validated in one scan, and any batch that fails is bisected. Valid files cost one
    extra pass, files with mismatched types get separate scans, and a corrupt file yields no rows.
    With ``trust_footers``, files with valid, consistent footers skip that pass. Corrupt data in
    them then surfaces only at read time, as an error that ``parse_file_error`` recognizes.
    """
    trusted, unverified = (
        _split_by_footers(spark, files) if trust_footers else ([], list(files))
    )
    scans = []
    skipped = []
    pending = [batch for batch in (trusted, unverified) if batch]
    while pending:
        batch = pending.pop()
        try:
            df = union_all(read_parquet_by_name(spark, schema, *batch))
            if batch is not trusted:
                df.write.format("noop").mode("append").save()
            scans.append(df)
        except READ_ERRORS as error:
            if not (file_error := parse_file_error(error)):
                raise
            if len(batch) == 1:
                skipped.append(UnreadableFile(batch[0], file_error))
            else:
                pending += [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
    return union_all(scans or [literal_table(spark, [], schema)]), skipped


def parse_file_error(error: Exception) -> str | None:
    """Extract the file error message from ``error``, or return None if it isn't a file error."""
    match = _FILE_ERROR_PATTERN.search(str(error))
    return match.group() if match else None


def list_data_files(
    spark: SparkSession, path: str
) -> tuple[list[str], list[UnreadableFile]]:
    """Recursively list the non-hidden files at ``path``, split into non-empty and empty files."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    non_empty = {
        unquote(uri) for (uri,) in listing.select("_metadata.file_path").collect()
    }
    files = sorted(
        unquote(uri).replace(":///", ":/", 1) for uri in listing.inputFiles()
    )
    empty = [
        UnreadableFile(file, "the file is empty")
        for file in files
        if file not in non_empty
    ]
    return [file for file in files if file in non_empty], empty


def _split_by_footers(
    spark: SparkSession, files: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split files into those with valid footers compatible with the first's schema, and the rest.

    No rows are read. Schema merging makes the executors open every footer, and a failure identifies
    one bad file. Attempts are capped at about log2(len(files)), beyond which bisection is cheaper.
    """
    candidates, bad_files = sorted(files), []
    for _ in range(len(files).bit_length()):
        if len(candidates) <= 1:
            return candidates, bad_files
        try:
            merged_schema = spark.read.parquet(*candidates, mergeSchema=True).schema
            if merged_schema == spark.read.parquet(candidates[0]).schema:
                return candidates, bad_files
            break
        except READ_ERRORS as error:
            file_error = unquote(parse_file_error(error) or "")
            failed = [file for file in candidates if file in file_error]
            if not failed:
                break
            candidates, bad_files = [
                file for file in candidates if file not in failed
            ], bad_files + failed
    return [], list(files)


def _duration_units(spark: SparkSession, file: str) -> tuple[tuple[str, str], ...]:
    footer_length = int.from_bytes(read_file(spark, file, last=8)[:4], "little")
    footer = pa.BufferReader(
        read_file(spark, file, last=min(footer_length, _MAX_FOOTER_BYTES) + 8)
    )
    try:
        arrow_schema = pq.read_schema(footer)
    except (pa.ArrowException, OSError) as error:
        raise _BadFooterError(f"[CANNOT_READ_FILE_FOOTER] {file}: {error}") from error
    return tuple(
        (f.name, f.type.unit) for f in arrow_schema if pa.types.is_duration(f.type)
    )
