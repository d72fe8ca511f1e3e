"""Streaming Parquet sources for the register tables."""

from pyspark.sql import DataFrame, SparkSession

from spellwork.sources.filesystem import escape_glob
from spellwork.sources.layouts import TABLE_LAYOUTS, layout_to_ddl

MAX_BATCH_BYTES = 32 << 30


def stream_table(
    spark: SparkSession, name: str, path: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream a register table in place using its declared schema, reading existing files first, then new ones.

    Each micro-batch reads whole files up to ``batch_bytes``, and always at least one file.
    ``path`` may be a directory or a single file.
    """
    reader = spark.readStream.schema(layout_to_ddl(TABLE_LAYOUTS[name])).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default, Spark ignores files last modified more than a week before the newest file.
    reader = reader.option("maxFileAge", "36500d")
    # Spark can only stream a single file if its path is a glob pattern.
    parent, separator, basename = escape_glob(path.rstrip("/")).rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")
