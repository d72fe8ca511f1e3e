"""CSV I/O with headers, preserving accents, whitespace, quotes, line breaks and empty strings versus nulls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spellwork.runtime import parallel_map
from spellwork.sources import filesystem
from spellwork.sources.publishing import VersionedFolder

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Spark reads a quoted empty field as null unless nullValue is overridden. This sentinel is a Unicode
# noncharacter, so it won't occur in real text. Unquoted empty fields are still read as null.
_SENTINEL_CHAR = chr(0xFFFF)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    encoding: str = "UTF-8",
    **options: str | bool,
) -> DataFrame:
    """Read CSV files by column position, ignoring header names and failing fast on malformed rows.

    An unquoted empty field is null and a quoted one is an empty string. ``options`` are passed to Spark's reader;
    use ``multiLine=True`` if fields contain line breaks, in which case each file is read by a single task.
    """
    reader_options = {
        **_CSV_OPTIONS,
        "encoding": encoding,
        "mode": "FAILFAST",
        "nullValue": _SENTINEL_CHAR,
        **options,
    }
    return spark.read.schema(schema).options(**reader_options).csv(path)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the export at ``path`` with ``df`` as UTF-8 CSV, and return the data read back from it.

    ``multiLine`` makes files non-splittable, so it is enabled only if a value contains a line break.
    """
    spark = df.sparkSession
    with VersionedFolder(spark, path).publish() as version_dir:
        df.write.options(**_CSV_OPTIONS).csv(version_dir)
    unbalanced_lines = spark.read.text(version_dir, lineSep="\n").filter(
        F.regexp_count("value", F.lit('"')) % 2 == 1
    )
    return read_csv(
        spark,
        version_dir,
        df.schema,
        multiLine=not unbalanced_lines.isEmpty(),
        lineSep="\n",
    )


def write_csv_lines(lines: DataFrame, header: str, path: str) -> None:
    """Write the CSV-formatted ``line_text`` column to a new directory of UTF-8 files, each with the header.

    Spark's CSV writer would quote the lines again, so they are written as text, one file per task, and renamed.
    """
    spark = lines.sparkSession
    is_first_in_partition = F.monotonically_increasing_id() == F.shiftleft(
        F.spark_partition_id().cast("long"), 33
    )
    content = lines.select(
        F.concat(
            F.when(is_first_in_partition, header + "\n").otherwise(""),
            F.col("line_text"),
        )
    )
    if lines.isEmpty():
        content = spark.range(1, numPartitions=1).select(F.lit(header))
    # Use a partitioned write so that tasks with no rows don't create empty files.
    content.withColumn("_draft", F.lit(1)).write.partitionBy("_draft").option(
        "maxRecordsPerFile", 0
    ).text(path)
    temp_paths = filesystem.glob_paths(spark, path, "_draft=1/part-*")
    final_paths = {
        temp_path: f"{path}/part-{index:06d}.csv"
        for index, temp_path in enumerate(temp_paths)
    }
    parallel_map(
        spark,
        lambda temp_path: filesystem.rename(spark, temp_path, final_paths[temp_path]),
        temp_paths,
    )
