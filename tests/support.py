"""Helpers for writing small test tables and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from spellwork.plans.catalog import build_sql
from spellwork.sources.layouts import TABLE_LAYOUTS
from spellwork.sources.publishing import VersionedFolder
from spellwork.vocabulary import EVENT_SOURCES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
}


def create_arrow_table(table_name, rows):
    """Build an Arrow table with the declared schema. Omitted columns are null, or a placeholder if required."""
    columns = {}
    for field in TABLE_LAYOUTS[table_name]:
        default = ("x" if field.type == "string" else 0) if field.required else None
        columns[field.name] = pa.array(
            [row.get(field.name, default) for row in rows], ARROW_TYPES[field.type]
        )
    return pa.table(columns)


def write_tables(output_dir, tables):
    """Write every declared table to a directory as Parquet. Tables that are not provided are written empty."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name in TABLE_LAYOUTS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def create_event_row(
    event_type, index, person_id, date_text, subtype=None, result=None, **columns
):
    """Build a row for the source table of the given event type."""
    source = EVENT_SOURCES[event_type]
    optional_fields = {source.subtype: subtype, source.result: result}
    populated_fields = {
        column: value
        for column, value in optional_fields.items()
        if column and value is not None
    }
    return {
        "table_index": index,
        "ute_id": person_id,
        source.date: date_text,
        **populated_fields,
        **columns,
    }


def run_reference_sql(data_dir, query_name):
    """Run a query's reference SQL in DuckDB on the tables in a directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in TABLE_LAYOUTS:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.sql(build_sql(query_name))
        return list(result.columns), result.fetchall()


def run_reference_sql_as_pandas(data_dir, query_name):
    columns, rows = run_reference_sql(data_dir, query_name)
    return pd.DataFrame(rows, columns=columns)


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, ignoring order and comparing floats with a tolerance."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return type(left) is type(right) and left == right

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"


def create_table_df(spark, table_name, rows):
    """Create a DataFrame from rows using the table's declared schema."""
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def get_current_version_dir(spark, path):
    """Return the local directory of the latest version published at a path."""
    return Path(VersionedFolder(spark, str(path)).current().removeprefix("file:"))


def auc(labels, scores):
    """Compute the area under the ROC curve by comparing all positive-negative pairs."""
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores, float)
    return (np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2
