"""Test helpers for building small synthetic corpora and checking results."""

import random

import duckdb

from spellwork.llm.statements import read_sql_file
from spellwork.operators.frames import create_local_dataframe
from tests.support import assert_same_rows, collect_rows

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "node",
    "digest",
    "block",
    "id",
    "features",
    "label",
    "probability",
    "rank",
    "_verdict",
    "_SCAN",
    "_row",
)


def documents(spark, texts, ids=None):
    """Create a multi-partition DataFrame of ``doc_id`` and ``text``, with extra columns to test name collisions."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(3)
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"'mine' AS {name}" for name in CONFLICTING_COLUMNS])


def assert_conflicting_columns_unchanged(rows):
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def random_words(count, seed, letters="bdeghilmnorstv"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(count, seed, **options):
    return " ".join(random_words(count, seed, **options))


def assert_matches_sql(df, data_dir, query_name):
    """Assert that the DataFrame matches the named SQL query in DuckDB, comparing only the columns the query returns."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(read_sql_file(query_name))
        assert df.columns[: len(expected.columns)] == expected.columns
        assert_same_rows(collect_rows(df.select(expected.columns)), expected.fetchall())


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out
