"""Storage for job outputs, laid out as ``<root>/<layer>/<name>``."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from stintworks.sources.paths import qualify_path, scratch_path
from stintworks.sources.tables import read_table, replace_table
from stintworks.sources.versions import latest_version, read_version_metadata


class OriginMismatchError(ValueError):
    """Raised when a job would reuse a table built from different exports or seasons."""


class Workspace:
    """An output folder. Without ``root``, a new one is taken under ``spark.checkpoint.dir``.

    ``source_dir`` and ``seasons`` are the origin of what is written here, and are noted with it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        source_dir: str | None = None,
        seasons: Iterable[int] | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else scratch_path(spark, "run")
        self.origin: dict[str, object] = {}
        if source_dir is not None:
            self.origin["source_dir"] = qualify_path(spark, str(source_dir))
        if seasons is not None:
            self.origin["seasons"] = sorted(set(seasons))

    def path(self, layer: str, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{layer}/{name}"

    def has(self, layer: str, name: str) -> bool:
        """Return whether the named output has a committed version. Raise if its origin differs."""
        version_dir = latest_version(self.spark, self.path(layer, name))
        if version_dir:
            self._require_same_origin(
                version_dir, read_version_metadata(self.spark, version_dir)
            )
        return version_dir is not None

    def write(self, layer: str, name: str, rows: DataFrame) -> DataFrame:
        """Replace the named table with ``rows`` and read it back."""
        return replace_table(rows, self.path(layer, name), self.origin)

    def read(self, layer: str, name: str) -> DataFrame:
        """Read the named table, which must have a committed version."""
        return read_table(self.spark, self.path(layer, name))

    def _require_same_origin(self, version_dir: str, notes: Mapping) -> None:
        for key, expected in self.origin.items():
            if notes.get(key, expected) != expected:
                raise OriginMismatchError(
                    f"{version_dir} was made with {key} {notes[key]}, not {expected}; "
                    "rebuild it or use another output folder"
                )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back, so they are computed only once.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the Parquet table
    gives downstream steps column pruning and accurate size statistics for join planning.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
