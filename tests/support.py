"""Helpers for comparing results."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import StructType

from stintworks.jobs.sql import build_statement
from stintworks.sources.literals import literal_table
from stintworks.sources.schemas import EXPORT_SCHEMAS


@contextmanager
def spark_settings(spark, settings):
    """Temporarily override Spark session settings."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def create_df(spark, ddl, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    return literal_table(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def run_sql(sql, source_dir):
    """Run DuckDB SQL over a directory of exports."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in EXPORT_SCHEMAS:
            path = Path(source_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(df, statement_name, source_dir):
    """Assert that a job's output matches the result of the named SQL statement."""
    assert_same_table(
        df.toArrow(), run_sql(build_statement(statement_name), source_dir)
    )


def assert_same_rows(actual, expected):
    """Assert that two DataFrames contain the same rows, ignoring order."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows.

    Row order is ignored, and floating-point values are compared with a tolerance.
    """
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    assert [c.null_count for c in actual.columns] == [
        c.null_count for c in expected.columns
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-9
    )


def values(df, *columns):
    """Collect columns as a sorted list, nulls first: scalars for one column, tuples for several."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def get_physical_plan(df):
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_sorted_pandas(table):
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    # The offset avoids rounding ties for means of millisecond-precision times.
    sort_keys.update(
        {name: pc.round(pc.add(table[name], 1.37e-8), 6) for name in float_columns}
    )
    indices = pc.sort_indices(
        pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
    )
    return table.take(indices).to_pandas()
