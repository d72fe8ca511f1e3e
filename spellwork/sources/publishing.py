"""Publish results atomically.

Plain Parquet has no transactions, and overwriting a folder deletes the old table before the new one exists.
Each write therefore goes to a new versioned subfolder, which becomes visible once its commit marker is written.
Nothing is ever deleted: cleanup of superseded and uncommitted versions is left to the storage retention policy.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spellwork.functions.columns import all_of
from spellwork.operators.frames import union_all
from spellwork.sources import filesystem

COMMIT_MARKER = "_COMMITTED.json"

# Keys can be wide, so this is well below the usual broadcast threshold.
_MAX_BROADCAST_KEYS = 100_000
_KEY_BUCKETS = 2**22


@dataclass(frozen=True)
class VersionedFolder:
    """A versioned folder that exposes its latest committed version. Assumes a single writer at a time."""

    spark: SparkSession
    path: str

    def versions(self) -> list[str]:
        """Return the paths of the committed versions, oldest first."""
        return [
            posixpath.dirname(marker)
            for marker in filesystem.glob_paths(
                self.spark, self.path, f"v*/{COMMIT_MARKER}"
            )
        ]

    def current(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published in {self.path}.")
        return versions[-1]

    def note(self, version_path: str) -> dict[str, Any]:
        """Read a version's commit metadata."""
        return filesystem.read_json(self.spark, f"{version_path}/{COMMIT_MARKER}")

    def next_number(self) -> int:
        """Return the next version number."""
        versions = self.versions()
        return self.note(versions[-1])["number"] + 1 if versions else 1

    @contextmanager
    def publish(self, **metadata: Any) -> Iterator[str]:
        """Yield a new version path to write to, and commit it unless the block raises."""
        version_number = self.next_number()
        version_path = f"{self.path}/v{version_number:09d}-{uuid.uuid4().hex[:8]}"
        yield version_path
        filesystem.write_json(
            self.spark,
            f"{version_path}/{COMMIT_MARKER}",
            {**metadata, "number": version_number},
        )


def overwrite_table(
    df: DataFrame,
    path: str,
    validate: Callable[[DataFrame], None] | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Atomically overwrite a published table and return the written rows.

    ``validate`` runs on the written rows before the commit. If it or the write fails, the previous version stays current.
    """
    spark = df.sparkSession
    with VersionedFolder(spark, path).publish() as version_path:
        df.write.partitionBy(*partition_by).parquet(version_path)
        written_df = (
            spark.read.schema(df.schema).parquet(version_path).select(*df.columns)
        )
        if validate:
            validate(written_df)
    return written_df


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version published by ``overwrite_table``."""
    return spark.read.parquet(VersionedFolder(spark, path).current())


def _bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_KEY_BUCKETS))


class UpsertTable:
    """A merge-on-read table with one row per key, upserted in named batches.

    Each batch writes only its inserted or updated rows, and readers resolve the latest row per key, so the cost
    of a batch doesn't grow with the table. The table is compacted into a snapshot every ``compact_after`` batches.
    ``partition_by`` enables partition pruning; its columns must be immutable for a given key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int = 32,
        partition_by: Sequence[str] = (),
    ):
        self._folder = VersionedFolder(spark, path)
        self._schema = schema
        self._keys = list(keys)
        self._compact_after = compact_after
        self._partition_by = partition_by
        self._notes: dict[str, dict[str, Any]] = {}

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [
            metadata["batch"]
            for metadata in self._commits().values()
            if "batch" in metadata
        ]

    def upsert(
        self, df: DataFrame, batch: str, is_update: Column | None = None
    ) -> bool:
        """Atomically upsert rows with unique keys. Skip the batch and return False if it was already committed.

        Callers that know which rows have an existing key can flag them with ``is_update`` to make reads cheaper.
        """
        committed_batches = self.batches()
        if batch in committed_batches:
            return False
        self._write(
            df,
            F.lit(bool(committed_batches)) if is_update is None else is_update,
            batch=batch,
        )
        if len(self._live_versions()) > self._compact_after:
            self._write(self.read(), F.lit(False), snapshot=True)
        return True

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.current(self.history())

    def current(self, history_df: DataFrame) -> DataFrame:
        """Filter a subset of ``history`` to the rows not superseded by a later batch.

        Small update sets are broadcast to avoid a shuffle. Otherwise, only rows sharing a bucket with an update are shuffled.
        """
        if len(self._live_versions()) <= 1:
            return history_df.select(*self._schema.names)
        key_aliases = [f"_updated_{key}" for key in self._keys]
        updates_df = (
            self.history()
            .filter("_is_update")
            .select(*self._keys, "_version")
            .toDF(*key_aliases, "_updated_in")
        )
        keys_match = all_of(
            F.col(key).eqNullSafe(F.col(alias))
            for key, alias in zip(self._keys, key_aliases, strict=True)
        )
        is_superseded = keys_match & (F.col("_version") < F.col("_updated_in"))
        if updates_df.count() <= _MAX_BROADCAST_KEYS:
            return history_df.join(
                F.broadcast(updates_df), is_superseded, "left_anti"
            ).select(*self._schema.names)
        buckets_df = F.broadcast(
            updates_df.select(_bucket(key_aliases).alias("_bucket")).distinct()
        )
        in_updated_bucket = _bucket(self._keys) == F.col("_bucket")
        resolved_df = history_df.join(buckets_df, in_updated_bucket, "left_semi").join(
            updates_df, is_superseded, "left_anti"
        )
        return (
            history_df.join(buckets_df, in_updated_bucket, "left_anti")
            .unionByName(resolved_df)
            .select(*self._schema.names)
        )

    def history(self) -> DataFrame:
        """Return both current and superseded rows, which is sufficient for reading immutable columns."""
        storage_schema = (
            StructType([*self._schema])
            .add("_version", "integer")
            .add("_is_update", "boolean")
        )
        reader = self._folder.spark.read.schema(storage_schema)
        version_dfs = [
            reader.parquet(version_path) for version_path in self._live_versions()
        ] or [reader.parquet()]
        return union_all(version_dfs)

    def _write(self, df: DataFrame, is_update: Column, **metadata: Any) -> None:
        version_columns = F.lit(self._folder.next_number()).alias(
            "_version"
        ), is_update.alias("_is_update")
        with self._folder.publish(**metadata) as version_path:
            df.select(*self._schema.names, *version_columns).write.partitionBy(
                *self._partition_by
            ).parquet(version_path)

    def _commits(self) -> dict[str, dict[str, Any]]:
        # Commit metadata is immutable, so cache it after the first read.
        self._notes = {
            path: self._notes.get(path) or self._folder.note(path)
            for path in self._folder.versions()
        }
        return self._notes

    def _live_versions(self) -> list[str]:
        live_paths: list[str] = []
        for version_path, metadata in self._commits().items():
            live_paths = (
                [version_path]
                if metadata.get("snapshot")
                else [*live_paths, version_path]
            )
        return live_paths
