"""Spark session setup, shared working directories and concurrent job execution."""

import hashlib
import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, is_dataclass
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Backtests run many jobs with the same stages. These settings reduce per-job overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults; if ``master`` is omitted, defer to spark-submit."""
    builder = SparkSession.builder.appName("spellwork").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="spellwork-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def settings_digest(*settings: Any) -> str:
    """Return a short hash of plain values and dataclasses that is stable across runs."""
    payload = json.dumps(
        settings,
        sort_keys=True,
        default=lambda obj: asdict(obj) if is_dataclass(obj) else str(obj),
    )
    return hashlib.sha256(payload.encode()).hexdigest()[:10]


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, which is much smaller than a checkpoint and supports column pruning."""
    spark = df.sparkSession
    staging_dir = new_work_dir(spark, "staging")
    df.write.parquet(staging_dir)
    return spark.read.schema(df.schema).parquet(staging_dir)


def materialize_partitioned(df: DataFrame, partition_column: str) -> DataFrame:
    """Materialize ``df`` as Parquet, partitioned by a low-cardinality column to enable partition pruning."""
    spark = df.sparkSession
    staging_dir = new_work_dir(spark, "staging")
    df.write.partitionBy(partition_column).parquet(staging_dir)
    return spark.read.schema(df.schema).parquet(staging_dir).select(*df.columns)


def parallel_map(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run one independent Spark job per item concurrently, so that small jobs don't leave the cluster idle.

    Results are returned in input order. The first error is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run the given jobs concurrently and return their results in order."""
    return parallel_map(spark, lambda job: job(), jobs)
