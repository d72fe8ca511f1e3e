"""Data skew handling: detect hot keys that have too many rows for one task.

Detection only selects the execution path for a key's rows. Both paths are exact, so a
misclassified key affects performance but never the result.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS_SETTING = "spark.spellwork.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000
TASK_ROWS_SETTING = "spark.spellwork.taskRows"
DEFAULT_TASK_ROWS = 600_000

_SAMPLES_PER_HOT_KEY = 100

DataFrameTransform = Callable[[DataFrame], DataFrame]


def estimate_num_tasks(df: DataFrame, row_cost: int = 1) -> int:
    """Estimate the task count for ``spark.spellwork.taskRows`` rows per task, weighting each row by ``row_cost``.

    Spark sizes tasks by compressed bytes, but narrow rows take many times more memory in a sort or a hash table.
    """
    max_rows_per_task = int(
        df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))
    )
    return math.ceil(df.count() * row_cost / max_rows_per_task)


def build_hot_key_predicate(
    df: DataFrame, keys: Sequence[str], row_cost: int = 1
) -> Column | None:
    """Return a predicate matching the rows of hot keys, or None if no key is hot.

    A key is hot if it has more rows than an average shuffle partition, so there are never more hot keys than
    partitions. Keys with fewer than ``spark.spellwork.hotKeyRows`` rows, weighted by ``row_cost``, are not
    worth the overhead of skew handling. Key sizes are estimated in one pass over the key columns.
    """
    conf = df.sparkSession.conf
    min_rows = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))) / row_cost
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    key_hash = F.xxhash64(*keys)
    # The rollup adds a grand total row with a null fingerprint. No key's count exceeds that total.
    top_counts = (
        df.select(*keys)
        .sample(fraction=fraction, seed=0)
        .select(key_hash.alias("fingerprint"))
        .rollup("fingerprint")
        .agg(F.count("*").alias("seen"))
        .filter(F.col("seen") >= min_rows * fraction)
        .orderBy(F.desc("seen"))
        .limit(num_partitions + 1)
        .collect()
    )
    avg_partition_rows = top_counts[0].seen / num_partitions if top_counts else 0
    hot_hashes = [
        row.fingerprint
        for row in top_counts
        if row.fingerprint is not None and row.seen > avg_partition_rows
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def route_by_key_size(
    df: DataFrame,
    keys: Sequence[str],
    ordinary: DataFrameTransform,
    hot: DataFrameTransform,
) -> DataFrame:
    """Apply ``hot`` to rows of hot keys and the equivalent ``ordinary`` transform to the rest, then union them."""
    is_hot = build_hot_key_predicate(df, keys)
    if is_hot is None:
        return ordinary(df)
    return ordinary(df.filter(~is_hot)).unionByName(hot(df.filter(is_hot)))
