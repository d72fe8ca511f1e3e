"""Helpers for unions, small local DataFrames and very wide projections."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_COLUMNS_PER_STEP = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or model statistics, from local rows and a DDL schema.

    Converting through Arrow produces a local relation, whose size is known to the optimizer.
    """
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def select_in_batches(
    df: DataFrame, passthrough_cols: Sequence[str], expressions: Mapping[str, Column]
) -> DataFrame:
    """Select ``passthrough_cols`` and many named expressions, evaluating the expressions in small batches.

    Spark's codegen fuses plain projections into one method, which the JVM won't JIT-compile above 8,000 bytes.
    That also slows the underlying scan. Inlining a single-element array keeps each batch in its own method.
    """
    output_names = {f"_computed_{i}": name for i, name in enumerate(expressions)}
    columns = [
        expressions[name].alias(temp_name) for temp_name, name in output_names.items()
    ]
    for start in range(0, len(columns), _COLUMNS_PER_STEP):
        df = df.select(
            "*",
            F.inline(F.array(F.struct(*columns[start : start + _COLUMNS_PER_STEP]))),
        )
    return df.select(
        *passthrough_cols,
        *[F.col(temp_name).alias(name) for temp_name, name in output_names.items()],
    )
