"""Helpers to build small DataFrames and compare results with each other or with SQL definitions."""

import math
from contextlib import redirect_stdout
from io import StringIO

import duckdb
import pyarrow as pa

from homeledger.definitions import inline_definitions
from homeledger.sources.schemas import SCHEMAS


def run_sql(source_dir, statement):
    """Run a statement in DuckDB over a directory's source tables, inlining definitions it uses."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.sql("SET timezone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        return connection.sql(inline_definitions(statement)).to_arrow_table()


def query_definition(source_dir, name):
    return run_sql(source_dir, f"-- uses: {name}\nSELECT * FROM {name}\n")


def table(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow so that no Python workers are needed."""
    column_names = [field.split()[0] for field in schema.split(",")]
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(column_names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def get_query_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def collect_tuples(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def assert_same_rows(actual, expected):
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _schema_signature(actual) == _schema_signature(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _schema_signature(arrow_table):
    return [
        (field.name, str(field.type).removeprefix("large_"))
        for field in arrow_table.schema
    ]


def _sorted_rows(arrow_table):
    rows = zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    return sorted(rows, key=_row_sort_key)


def _row_sort_key(row):
    return [
        (v is not None, float(f"{v:.7g}") if isinstance(v, float) else v) for v in row
    ]


def _close(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
