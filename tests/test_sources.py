import csv
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stintworks.sources import csv_files, paths, tables
from stintworks.sources.schemas import (
    DOUBLE,
    INT,
    LONG,
    STRING,
    conform_to_schema,
    schema_of,
)
from stintworks.sources.versions import UnfinishedOutputError
from stintworks.sources.workspace import OriginMismatchError, Workspace, materialize
from tests.support import assert_same_rows, create_df, values


def make_failing_df(spark):
    """Return a DataFrame of 2024 rows in which one task fails halfway through its write."""
    load = F.when(F.col("id") == 75, F.raise_error("lost in mid-write")).otherwise(2)
    return spark.range(100, numPartitions=2).select(
        F.lit(2024).alias("year"), load.alias("load")
    )


def test_conform_to_schema_matches_columns_by_name_and_casts(spark):
    df = create_df(
        spark,
        "Extra int, LAP string, Time interval day to second, Speed double, raceId string",
        [
            (1, "3.0", timedelta(seconds=91.5), float("nan"), "9007199254740993"),
            (2, "x", None, 1.5, None),
        ],
    )
    schema = schema_of(race_id=LONG, speed=DOUBLE, lap=INT, time=DOUBLE, absent=STRING)
    conformed_df = conform_to_schema(df, schema, {"race_id": "raceId"})
    assert conformed_df.schema == schema
    assert values(conformed_df, *schema.names) == [
        (None, 1.5, None, None, None),
        (9007199254740993, None, 3, 91.5, None),
    ]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    # Synthetic strings covering CSV edge cases.
    texts = [
        None,
        "",
        " a ",
        'say "hi", twice',
        "x\ny",
        "x\r\ny",
        "back\\",
        '"',
        "#c",
        "null",
        "é",
    ]
    numbers = [0.1 + 0.2, 1e-300, 12345678.9, None, float("inf")]
    df = create_df(
        spark,
        "text string, x double, flag boolean, again string",
        [
            (text, x, None if x is None else x > 1, text)
            for text in texts
            for x in numbers
        ],
    )
    assert_same_rows(csv_files.write_csv(df, str(tmp_path / "extract")), df)


def test_csv_output_is_readable_by_standard_parser(spark, tmp_path):
    df = create_df(spark, "name string, n int", [('Grand "Prix", 1950', None)])
    csv_files.write_csv(df, str(tmp_path / "extract"))
    (csv_path,) = (tmp_path / "extract").glob("v000001/*.csv")
    with csv_path.open(newline="") as file:
        assert list(csv.DictReader(file)) == [{"name": 'Grand "Prix", 1950', "n": ""}]


def test_write_seasons_overwrites_only_requested_seasons(spark, tmp_path):
    path = str(tmp_path / "summary")
    schema = "year int, load int"
    initial_df = create_df(spark, schema, [(2022, 1), (2023, 1), (2024, 1)])
    csv_files.write_seasons(initial_df, path, [2022, 2023, 2024])
    csv_files.write_seasons(
        create_df(spark, schema, [(2022, 2), (2024, 2)]), path, [2023, 2024]
    )
    stored_df = csv_files.read_seasons(
        spark, initial_df.schema, path, [2022, 2023, 2024]
    )
    assert values(stored_df, "year", "load") == [(2022, 1), (2024, 2)]


def test_interrupted_load_keeps_completed_seasons_and_resumes(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "summary")
    df = create_df(spark, "year int, load int", [(2023, 1), (2024, 1)])
    write_csv = csv_files.write_csv

    def fail_on_2024(season_df, folder):
        if folder.endswith("2024"):
            raise InterruptedError
        return write_csv(season_df, folder)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(csv_files, "write_csv", fail_on_2024)
        csv_files.write_seasons(df, path, [2023, 2024])
    assert csv_files.read_seasons(spark, df.schema, path, [2023]).count() == 1
    with pytest.raises(UnfinishedOutputError):
        csv_files.read_seasons(spark, df.schema, path, [2023, 2024])

    retry_df = df.withColumn("load", F.lit(2))
    assert csv_files.write_seasons(retry_df, path, [2023, 2024], resume=True) == [2024]
    stored_df = csv_files.read_seasons(spark, df.schema, path, [2023, 2024])
    assert values(stored_df, "year", "load") == [(2023, 1), (2024, 2)]


def test_load_by_name_overwrites_table(spark, tmp_path):
    path = str(tmp_path / "table")
    schema = schema_of(lap=INT, speed=DOUBLE)
    tables.load_by_name(
        create_df(spark, "lap int, speed double", [(1, 1.0)]), schema, path
    )
    tables.load_by_name(
        create_df(spark, "Other int, SPEED int", [(0, 200)]), schema, path
    )
    assert values(tables.read_table(spark, path), "lap", "speed") == [(None, 200.0)]


def test_read_rejects_table_without_success_marker(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    workspace.write("marts", "laps", create_df(spark, "LAP int", [(1,)]))
    assert workspace.read("marts", "laps").columns == ["lap"]
    (tmp_path / "marts" / "laps" / "v000001" / "_SUCCESS").unlink()
    assert not workspace.has("marts", "laps")
    with pytest.raises(UnfinishedOutputError):
        workspace.read("marts", "laps")


def test_failed_overwrite_preserves_existing_season(spark, tmp_path):
    path = str(tmp_path / "summary")
    initial_df = create_df(spark, "year int, load int", [(2024, 1)])

    def read_load_ids():
        return values(
            csv_files.read_seasons(spark, initial_df.schema, path, [2024]), "load"
        )

    csv_files.write_seasons(initial_df, path, [2024])
    with pytest.raises(Exception, match="lost in mid-write"):
        csv_files.write_seasons(make_failing_df(spark), path, [2024])
    assert read_load_ids() == [1]
    csv_files.write_seasons(initial_df.withColumn("load", F.lit(3)), path, [2024])
    assert read_load_ids() == [3]


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    path = str(tmp_path / "table")
    initial_df = tables.replace_table(
        create_df(spark, "year int, load int", [(2024, 1)]), path
    )
    with pytest.raises(Exception, match="lost in mid-write"):
        tables.replace_table(make_failing_df(spark), path)
    assert values(tables.read_table(spark, path), "load") == [1]
    tables.replace_table(initial_df.withColumn("load", F.col("load") + 2), path)
    assert values(tables.read_table(spark, path), "load") == [3]


def test_workspace_rejects_table_from_different_exports_or_seasons(spark, tmp_path):
    root = str(tmp_path)
    Workspace(spark, root, "/exports/a", [2024, 2023]).write(
        "marts", "laps", spark.range(1)
    )
    assert Workspace(spark, root, "file:/exports/a/", (2023, 2024)).has("marts", "laps")
    for origin in (["/exports/b", [2023, 2024]], ["/exports/a", [2023]]):
        with pytest.raises(OriginMismatchError):
            Workspace(spark, root, *origin).has("marts", "laps")


def test_materialize_truncates_lineage(spark):
    uuid_df = materialize(spark.range(5).select(F.expr("uuid()").alias("id")), "drawn")
    assert all("/stintworks/drawn-" in path for path in uuid_df.inputFiles())
    assert values(uuid_df, "id") == values(uuid_df, "id")


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_session_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert paths.scratch_path(session, "laps").startswith(
        "hdfs:///shared/stintworks/laps-"
    )
    assert paths.scratch_path(session, "laps") != paths.scratch_path(session, "laps")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        paths.scratch_path(make_fake_cluster_session({}), "laps")
