"""Build the full warehouse, read its models and run data quality checks."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintworks.jobs.ingestion import EXTRACTS, Extract, land, load_raw_table, open_run
from stintworks.jobs.models import create_direct_models
from stintworks.operators.unions import union_all
from stintworks.plans import quality
from stintworks.plans.calendar import SEASONS
from stintworks.plans.lineage import LAYERS, STAGING_SOURCES, FullExtraction, Models
from stintworks.session import run_concurrently
from stintworks.sources.literals import literal_table
from stintworks.sources.schemas import LONG, RAW_SCHEMAS, STRING, schema_of
from stintworks.sources.tables import write_with_count
from stintworks.sources.workspace import Workspace, materialize

log = logging.getLogger(__name__)

STORED_LAYER = "marts"
# Uncompressed, the extracts would be larger than all downstream tables combined.
EXTRACT_COMPRESSION = "gzip"


class Warehouse:
    """A built warehouse that any Spark session can open from its directory.

    Raw tables and marts are persisted. Staging and intermediate models are views over raw tables.
    """

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.views = Models({name: workspace.read("raw", name) for name in RAW_SCHEMAS})

    @staticmethod
    def is_built(workspace: Workspace) -> bool:
        """Return whether all raw tables and marts have been completely written."""
        tables = {"raw": RAW_SCHEMAS, STORED_LAYER: LAYERS[STORED_LAYER]}
        return all(
            workspace.has(layer, name) for layer in tables for name in tables[layer]
        )

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a raw table or model by layer and name."""
        if name not in {"raw": RAW_SCHEMAS, **LAYERS}.get(layer, ()):
            raise KeyError(f"the warehouse has no {name!r} in layer {layer!r}")
        is_stored = layer in ("raw", STORED_LAYER)
        return self.workspace.read(layer, name) if is_stored else self.views[name]

    def publish(self) -> dict[str, DataFrame]:
        """Register all models as ``<layer>__<name>`` temp views and return them keyed by name."""
        models = {}
        for layer, names in LAYERS.items():
            for name in names:
                models[name] = self.read(layer, name)
                models[name].createOrReplaceTempView(f"{layer}__{name}")
        return models

    def rebuild_marts(self) -> dict[str, int]:
        """Overwrite all marts and return their row counts.

        Shared inputs are materialized once, mainly to avoid rescanning raw telemetry.
        """
        spark = self.workspace.spark
        models = Models(self.views.raw)
        models.lap_telemetry, models.distinct_laps, models.distinct_stops = (
            run_concurrently(
                spark,
                [
                    partial(materialize, models.lap_telemetry, "lap_telemetry"),
                    partial(materialize, models.distinct_laps, "laps"),
                    partial(materialize, models.distinct_stops, "stops"),
                ],
            )
        )
        models.driver_race_performance = materialize(
            models.driver_race_performance, "performance"
        )
        # Reuse the materialized results so the views don't recompute them on every read.
        self.views.distinct_laps = models.distinct_laps
        self.views.distinct_stops = models.distinct_stops
        self.views.driver_race_performance = models.driver_race_performance

        def write_mart(name: str, df: DataFrame) -> int:
            return write_with_count(
                df, partial(self.workspace.write, STORED_LAYER, name)
            ).row_count

        names = LAYERS[STORED_LAYER]
        row_counts = run_concurrently(
            spark, [partial(write_mart, name, models[name]) for name in names]
        )
        return dict(zip(names, row_counts, strict=True))


def build_warehouse(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[int] = SEASONS,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Ingest the exports, load the raw tables, build all sixteen models and report row counts."""
    extraction, workspace = open_run(
        spark, source_dir, output_dir, seasons, skip_unreadable
    )
    extraction = FullExtraction(extraction.exports, extraction.seasons)

    def load_table(name: str, df: DataFrame) -> tuple[str, int]:
        return name, load_raw_table(name, df, workspace).row_count

    def ingest_and_load(extract: Extract) -> tuple[str, int]:
        landed_df = land(
            extract, extraction, workspace, compression=EXTRACT_COMPRESSION
        )
        return load_table(extract.name, landed_df)

    load_tasks = [partial(ingest_and_load, extract) for extract in EXTRACTS]
    load_tasks.append(partial(load_table, "telemetry_raw", extraction.telemetry_raw))
    raw_counts = dict(run_concurrently(spark, load_tasks))

    warehouse = Warehouse(workspace)
    mart_counts = warehouse.rebuild_marts()
    staging_counts = {
        model: raw_counts[table] for model, table in STAGING_SOURCES.items()
    }
    return _build_model_report(spark, warehouse.publish(), staging_counts | mart_counts)


def quality_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[int] = SEASONS,
) -> DataFrame:
    """Run the fifteen uniqueness and not-null checks and log whether all of them passed.

    Checks run on the warehouse in ``output_dir`` if it is built, otherwise on models computed from
    the exports. A warehouse built from different exports or seasons is rejected.
    """
    workspace = Workspace(spark, output_dir, source_dir, seasons)
    is_built = Warehouse.is_built(workspace)
    models = (
        Warehouse(workspace).publish()
        if is_built
        else create_direct_models(spark, source_dir, seasons)
    )
    report_df, _ = check_models(models, workspace)
    return report_df


def check_models(
    models: Mapping[str, DataFrame], workspace: Workspace
) -> tuple[DataFrame, bool]:
    """Write the quality report for ``models``; return it and whether all checks passed."""
    report_df = workspace.write("reports", "quality", quality.quality_report(models))
    check_count, failed_count = report_df.agg(
        F.count("*"), F.count_if(~F.col("passed"))
    ).first()
    if failed_count:
        log.warning(
            "quality: FAIL, %d of %d checks found failures", failed_count, check_count
        )
    else:
        log.info("quality: PASS, all %d checks", check_count)
    return report_df, not failed_count


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate keys in the staging models."""
    return quality.duplicate_keys(create_direct_models(spark, source_dir))


def null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the staged laps and results that have no driver code."""
    return quality.missing_driver_codes(create_direct_models(spark, source_dir))


def data_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows, seasons and drivers in each staged dataset."""
    return quality.coverage(create_direct_models(spark, source_dir))


def _build_model_report(
    spark: SparkSession,
    models: Mapping[str, DataFrame],
    known_counts: Mapping[str, int],
) -> DataFrame:
    """Report each model's row count, scanning only the models missing from ``known_counts``."""
    known_rows, count_dfs = [], []
    for layer, names in LAYERS.items():
        materialization = "table" if layer == STORED_LAYER else "view"
        for name in names:
            metadata = {"model": name, "layer": layer, "materialized": materialization}
            if name in known_counts:
                known_rows.append({**metadata, "row_count": known_counts[name]})
            else:
                columns = [
                    F.lit(value).alias(column) for column, value in metadata.items()
                ]
                count_dfs.append(
                    models[name].agg(*columns, F.count("*").alias("row_count"))
                )
    schema = schema_of(model=STRING, layer=STRING, materialized=STRING, row_count=LONG)
    return union_all([literal_table(spark, known_rows, schema), *count_dfs])
