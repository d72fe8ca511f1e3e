"""K-nearest neighbours model that scores a snapshot from the labels of its nearest training snapshots."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Any, Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from spellwork.features.matrix import FeatureMatrix
from spellwork.journeys.snapshots import SNAPSHOT_KEY
from spellwork.models.base import RiskModel
from spellwork.models.blocks import split_dense_and_codes
from spellwork.operators.joins import lookup_join
from spellwork.operators.nearest import RECALL_SAMPLE_SIZE, PROBES, CellIndex
from spellwork.operators.ordered import add_surrogate_key
from spellwork.runtime import materialize


@dataclass(frozen=True)
class NeighbourModel(RiskModel):
    """A k-nearest neighbours model whose training data and cell index remain distributed DataFrames.

    The first ``width`` features are stored as a dense array, and the remaining one-hot indicators as a single code.
    """

    training: DataFrame
    cells: CellIndex
    width: int
    k: int
    probes: int
    checked: int

    def neighbours(self, df: DataFrame) -> DataFrame:
        """Return the neighbour, its ``distance`` and the row's ``prob`` for each input row and ``neighbour_no``."""
        queries = materialize(
            _with_indicator_codes(df, self.width).withColumn(
                "id", F.monotonically_increasing_id()
            )
        )
        neighbour_lookup = self.training.select(
            F.col("id").alias("point_id"),
            F.col("application_id").alias("neighbour_id"),
            F.col("ref_date").alias("neighbour_ref_date"),
            F.col("ltu").alias("neighbour_ltu"),
        )
        matches = self.cells.nearest(queries, self.k, self.probes, self.checked)
        return (
            lookup_join(matches, neighbour_lookup, ["point_id"])
            .join(queries.drop("features", "code"), "id")
            .withColumn(
                "prob",
                F.avg(F.col("neighbour_ltu").cast("double")).over(
                    Window.partitionBy("id")
                ),
            )
            .drop("id", "point_id")
        )

    def score(self, df: DataFrame) -> DataFrame:
        return (
            self.neighbours(df)
            .filter(F.col("neighbour_no") == 1)
            .select(*df.drop("features").columns, "prob")
        )

    def save(self, folder: str) -> dict[str, Any]:
        self.training.write.parquet(f"{folder}/training.parquet")
        return {
            "width": self.width,
            "k": self.k,
            "probes": self.probes,
            "checked": self.checked,
        }

    @classmethod
    def load(cls, spark: SparkSession, folder: str, state: Mapping[str, Any]) -> Self:
        training_df = spark.read.parquet(f"{folder}/training.parquet")
        return cls(training_df, CellIndex(training_df), **state)


def train_neighbours(
    matrix: FeatureMatrix,
    *,
    n_neighbors: int = 5,
    probes: int = PROBES,
    checked: int = RECALL_SAMPLE_SIZE,
) -> NeighbourModel:
    """Build a cell index over the training rows; ``probes`` and ``checked`` are passed to ``CellIndex.nearest``.

    Ties between rows with identical features are broken by lowest key, so only the first ``n_neighbors`` duplicates
    can ever be returned. Spark applies that limit within each task before the shuffle.
    """
    duplicate_rank = F.row_number().over(
        Window.partitionBy(*matrix.encoder.features).orderBy(*SNAPSHOT_KEY)
    )
    candidates = matrix.snapshots.withColumn("copy_no", duplicate_rank).filter(
        F.col("copy_no") <= n_neighbors
    )
    # The ids determine the index cells, so derive them from the keys rather than the physical partitioning.
    encoded_df = FeatureMatrix(
        add_surrogate_key(candidates, SNAPSHOT_KEY, "id"), matrix.encoder
    ).rows()
    width = len(matrix.names) - matrix.encoder.widest
    training_df = materialize(
        _with_indicator_codes(
            encoded_df.select("id", *SNAPSHOT_KEY, "ltu", "features"), width
        )
    )
    return NeighbourModel(
        training_df, CellIndex(training_df), width, n_neighbors, probes, checked
    )


def _with_indicator_codes(df: DataFrame, width: int) -> DataFrame:
    def split_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dense, codes = split_dense_and_codes(batch["features"], width)
            arrays = pa.array(list(dense), pa.list_(pa.float64()))
            yield batch.drop_columns("features").append_column(
                "features", arrays
            ).append_column("code", codes)

    schema = (
        StructType([*df.drop("features").schema])
        .add("features", ArrayType(DoubleType()))
        .add("code", "long")
    )
    return df.mapInArrow(split_features, schema)
