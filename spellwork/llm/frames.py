"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellwork.functions.columns import ColumnOrName
from spellwork.operators.joins import MAX_BROADCAST_ROWS

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def sanitize_text(column: ColumnOrName) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches at a few megabytes for the session of ``df``, unless a limit is already configured.

    A task allocates arrays many times the size of its batch, and a row limit does not bound memory for long texts.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return df


def broadcast_if_small(df: DataFrame, at_most: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count, or the upper bound ``at_most`` if given, is small."""
    return (
        F.broadcast(df)
        if (df.count() if at_most is None else at_most) <= MAX_BROADCAST_ROWS
        else df
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
