"""Streaming table sinks with exactly-once semantics across restarts.

Each function processes all available input and then returns the table. The checkpoint is stored next to the
table under ``path``, so a scheduled run or a retry after a failure resumes where the previous run stopped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from spellwork.sources.publishing import UpsertTable

# Late data is never dropped, so state grows with the number of keys and must be kept off the JVM heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def upsert_stream(updates_df: DataFrame, keys: Sequence[str], path: str) -> DataFrame:
    """Upsert a streaming aggregation into a table, writing only the keys changed by each micro-batch.

    Uses the RocksDB state store unless the session configures another provider.
    """
    conf = updates_df.sparkSession.conf
    for name, value in _STATE_STORE_SETTINGS.items():
        conf.set(name, conf.get(name, value))
    table = UpsertTable(
        updates_df.sparkSession, f"{path}/table", updates_df.schema, keys
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, str(batch_id)):
            # This batch was committed before a restart, but must still be evaluated for Spark to save its state.
            batch_df.write.format("noop").mode("append").save()

    _run_available_now(
        updates_df.writeStream.outputMode("update").foreachBatch(upsert_batch), path
    )
    return table.read()


def append_stream(stream_df: DataFrame, path: str) -> DataFrame:
    """Append every row of a stream to a Parquet table."""
    _run_available_now(
        stream_df.writeStream.format("parquet").option("path", f"{path}/table"), path
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(f"{path}/table")


def _run_available_now(writer: DataStreamWriter, path: str) -> None:
    writer.option("checkpointLocation", f"{path}/progress").trigger(
        availableNow=True
    ).start().awaitTermination()
