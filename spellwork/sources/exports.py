"""Clean a delivery of raw export files line by line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spellwork.operators.joins import small_lookup_join
from spellwork.operators.ordered import add_surrogate_key, pick_per_key
from spellwork.runtime import parallel_map, materialize
from spellwork.sources.csv_files import write_csv_lines
from spellwork.sources.layouts import EXPORT_LAYOUTS
from spellwork.sources.publishing import VersionedFolder
from spellwork.vocabulary import CANCELLATION, EVENT_SOURCES

EXPORT_SOURCES = tuple(EVENT_SOURCES)
EXPORT_ENCODING = "ISO-8859-1"

# Header prefix of files exported with a row index as their first column.
_INDEX_HEADER = b"Unnamed: 0,"

# Sources whose exported header is unusable and is replaced with the layout's column names.
_HEADER_OVERRIDES = {
    CANCELLATION: ",".join(field.name for field in EXPORT_LAYOUTS[CANCELLATION])
}


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of a folder's files as ``file_name``, ``line_no`` and ``line_bytes``.

    The bytes are not decoded, and large files are split across tasks.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").cast("binary").alias("line_bytes"),
    )
    numbered_df = add_surrogate_key(
        lines_df, ["block_start", "read_order"], "line_no", per=["file_name"]
    )
    return materialize(numbered_df.select("file_name", "line_no", "line_bytes"))


class Delivery:
    """Raw export lines for the selected sources, with header positions computed once.

    A file's source is its name up to the first hyphen, and its header is its first line containing a comma.
    """

    def __init__(
        self, raw_lines_df: DataFrame, sources: Sequence[str] = EXPORT_SOURCES
    ):
        self._lines = raw_lines_df.filter(_source_from_file_name().isin(*sources))
        line_bytes = F.col("line_bytes")
        self._headers = materialize(
            self._lines.filter(F.contains(line_bytes, F.lit(b",")))
            .groupBy("file_name")
            .agg(
                F.min("line_no").alias("header_no"),
                F.min_by(
                    F.startswith(line_bytes, F.lit(_INDEX_HEADER)), "line_no"
                ).alias("indexed"),
            )
        )

    def headers(self) -> DataFrame:
        """Return one header per ``source`` as ``line_text``, taken from the first file that has one."""
        first_files_df = pick_per_key(
            self._headers.withColumn("source", _source_from_file_name()),
            ["source"],
            ["file_name"],
        )
        # Safe to broadcast: there is at most one row per selected source.
        header_positions_df = F.broadcast(
            first_files_df.withColumnRenamed("header_no", "line_no")
        )
        return _repair_lines(
            self._lines.join(header_positions_df, ["file_name", "line_no"])
        )

    def data_lines(self) -> DataFrame:
        """Return the decoded lines after each header as ``file_name``, ``line_no``, ``source`` and ``line_text``.

        Title lines, empty lines, trailing carriage returns and any exported index column are removed.
        Malformed lines are kept so that the load step can report them.
        """
        lines_df = small_lookup_join(self._lines, self._headers, ["file_name"])
        return _repair_lines(
            lines_df.filter(
                (F.col("line_no") > F.col("header_no"))
                & ~F.col("line_bytes").isin(b"", b"\r")
            )
        )


def _source_from_file_name() -> Column:
    return F.substring_index("file_name", "-", 1)


def _repair_lines(lines_df: DataFrame) -> DataFrame:
    line_bytes = F.col("line_bytes")
    line_text = F.col("line_text")
    trimmed_bytes = F.substr(
        line_bytes,
        F.lit(1),
        F.length(line_bytes) - F.endswith(line_bytes, F.lit(b"\r")).cast("int"),
    )
    without_index = F.when(
        F.col("indexed"), F.substr(line_text, F.instr(line_text, ",") + 1)
    ).otherwise(line_text)
    decoded_df = lines_df.withColumn(
        "line_text", F.decode(trimmed_bytes, EXPORT_ENCODING)
    )
    return decoded_df.select(
        "file_name",
        "line_no",
        _source_from_file_name().alias("source"),
        without_index.alias("line_text"),
    )


def publish_repaired_files(
    raw_lines_df: DataFrame, path: str, sources: Sequence[str] = EXPORT_SOURCES
) -> DataFrame:
    """Publish a new version at ``path`` with one folder of UTF-8 CSV files, including headers, per source.

    Also write every data line with its original file name and line number to ``lines.parquet``, and return that table.
    """
    spark = raw_lines_df.sparkSession
    delivery = Delivery(raw_lines_df, sources)
    repaired_df = delivery.data_lines()
    header_rows = delivery.headers().select("source", "line_text").collect()
    headers = {
        source: _HEADER_OVERRIDES.get(source, header) for source, header in header_rows
    }
    with VersionedFolder(spark, path).publish() as version_path:
        repaired_df.write.partitionBy("source").parquet(f"{version_path}/lines.parquet")
        lines_df = spark.read.schema(repaired_df.schema).parquet(
            f"{version_path}/lines.parquet"
        )

        def write_source(source: str) -> None:
            sorted_df = lines_df.filter(F.col("source") == source).sortWithinPartitions(
                "file_name", "line_no"
            )
            write_csv_lines(sorted_df, headers[source], f"{version_path}/{source}")

        parallel_map(spark, write_source, headers)
    return lines_df.select(*repaired_df.columns)
