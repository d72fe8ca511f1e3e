"""Read and append to Parquet, catalog and JDBC tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from spellwork.sources.layouts import TABLE_LAYOUTS, Layout, layout_to_ddl


class Tables(Protocol):
    """A storage backend that provides access to tables by name."""

    def scan(self, name: str) -> DataFrame:
        """Lazily read a full table."""

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it doesn't exist."""


@dataclass(frozen=True)
class ParquetTables:
    """Tables stored as ``<folder>/<name>.parquet``, each a file or a folder of files."""

    spark: SparkSession
    folder: str
    layouts: Mapping[str, Layout] = field(
        default_factory=lambda: TABLE_LAYOUTS, repr=False
    )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def scan(self, name: str) -> DataFrame:
        """Read a table, using its declared schema if it has one."""
        reader = self.spark.read
        if name in self.layouts:
            reader = reader.schema(layout_to_ddl(self.layouts[name]))
        return reader.parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))


@dataclass(frozen=True)
class CatalogTables:
    """Tables in one schema of the Spark session's catalog."""

    spark: SparkSession
    schema: str

    def scan(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.schema}.{name}")

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").saveAsTable(f"{self.schema}.{name}")


@dataclass(frozen=True)
class JdbcTables:
    """Tables in one schema of a relational database; ``properties`` holds credentials and other JDBC options."""

    spark: SparkSession
    url: str
    schema: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 32

    def scan(self, name: str) -> DataFrame:
        """Read a table, using parallel range partitions on its first integer column if it has one."""
        table = f"{self.schema}.{name}"
        properties = dict(self.properties)
        unpartitioned_df = self.spark.read.jdbc(self.url, table, properties=properties)
        partition_column = next(
            (
                column
                for column, dtype in unpartitioned_df.dtypes
                if dtype in ("int", "bigint")
            ),
            None,
        )
        if partition_column is None:
            return unpartitioned_df
        bounds_query = f"(SELECT MIN({partition_column}) AS low, MAX({partition_column}) AS high FROM {table}) bounds"
        lower, upper = self.spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        if lower is None:
            return unpartitioned_df
        return self.spark.read.jdbc(
            self.url,
            table,
            partition_column,
            lower,
            upper,
            self.connections,
            properties=properties,
        )

    def append(self, name: str, df: DataFrame) -> None:
        writer = df.write.option("numPartitions", self.connections)
        writer.jdbc(self.url, f"{self.schema}.{name}", "append", dict(self.properties))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return ParquetTables(spark, folder).scan(name)
