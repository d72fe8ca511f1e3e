"""Training data cached as NumPy blocks on the executors, for algorithms that sum a statistic over all rows per pass.

A spell's snapshots are contiguous and share their categorical values, so blocks run-length encode those values.
The highest-cardinality categorical is stored as one integer code per run, so the cost of a pass does not depend on
its number of levels (e.g. the number of parishes).
"""

import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from spellwork.features.encoding import IDENTITY_SCALER
from spellwork.features.matrix import FeatureMatrix
from spellwork.models.base import cached

# Pickle this module by value so the library doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Above either limit (task count, total element count), partial sums are reduced in a shuffle before being collected.
_MOST_TOTALS_TO_FETCH = 32
_MOST_FIGURES_TO_FETCH = 2_000_000
_FIGURES_PER_SLICE = 16_384
_ROWS_PER_BLOCK = 20_000
_MOST_ROWS_PER_TASK = 1_000_000
_SPELLS_PER_CHUNK = 2_000


@dataclass(frozen=True)
class Block:
    """A batch of training rows: numeric features, labels and categoricals encoded as runs of the given ``lengths``.

    For each run, ``codes`` holds a 1-based index into the last ``levels`` indicators (0 if none is set), and
    ``flags`` holds the remaining indicators.
    """

    numbers: np.ndarray
    labels: np.ndarray
    lengths: np.ndarray
    flags: np.ndarray
    codes: np.ndarray
    levels: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        numeric_coefs, indicator_coefs = np.split(weights, [self.numbers.shape[1]])
        return self.numbers @ numeric_coefs + self.indicators_times(indicator_coefs)

    def indicators_times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row's indicator features with ``weights``."""
        flag_coefs, code_coefs = np.split(weights, [self.flags.shape[1]])
        return np.repeat(
            self.flags.astype(float) @ flag_coefs
            + np.append(0, code_coefs)[self.codes],
            self.lengths,
        )

    def per_indicator(self, values: np.ndarray) -> np.ndarray:
        """For each indicator, sum ``values`` over the rows where it is set."""
        run_sums = self._per_run(values)
        return np.append(run_sums @ self.flags.astype(float), self._per_level(run_sums))

    def derivatives(self, gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Return the flattened gradient and Hessian from the loss derivatives w.r.t. each row's linear predictor."""
        weighted = self.numbers * hessians[:, None]
        flags = self.flags.astype(float)
        run_numeric = self._per_run(weighted)
        run_hessians = self._per_run(hessians)
        run_sums = np.hstack([run_numeric, flags * run_hessians[:, None]])
        width = run_sums.shape[1]
        lower = flags.T @ run_sums
        upper = np.hstack(
            [self.numbers.T @ weighted, lower[:, : self.numbers.shape[1]].T]
        )
        flat_indices = (self.codes[:, None] * width + np.arange(width)).ravel()
        cross = np.bincount(flat_indices, run_sums.ravel(), (self.levels + 1) * width)[
            width:
        ]
        gradient_parts = gradients @ self.numbers, self.per_indicator(gradients)
        return np.concatenate(
            [
                *gradient_parts,
                upper.ravel(),
                lower.ravel(),
                cross,
                self._per_level(run_hessians),
            ]
        )

    def _per_run(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.lengths.cumsum() - self.lengths)

    def _per_level(self, run_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.codes, run_values, self.levels + 1)[1:]


BlockStatistic = Callable[[Block], np.ndarray]


def split_dense_and_codes(
    vectors: pa.StructArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split sparse vectors into a dense matrix of the first ``width`` features and codes for the one-hot remainder."""
    indices, values = (
        vectors.field(name).flatten().to_numpy() for name in ("places", "values")
    )
    rows = np.repeat(np.arange(len(vectors)), vectors.field("places").value_lengths())
    is_dense = indices < width
    dense = np.zeros((len(vectors), width))
    codes = np.zeros(len(vectors), np.int64)
    dense[rows[is_dense], indices[is_dense]] = values[is_dense]
    codes[rows[~is_dense]] = indices[~is_dense] - width + 1
    return dense, codes


@contextmanager
def block_sums(
    matrix: FeatureMatrix,
    prepare: Callable[[np.ndarray], np.ndarray] = np.asarray,
    dtype: type = np.float64,
    block_rows: float = _ROWS_PER_BLOCK,
    extras: Sequence[Column] = (),
) -> Iterator[Callable[..., np.ndarray]]:
    """Cache the matrix in blocks of about ``block_rows`` rows and yield a function that sums a statistic over them.

    A statistic maps a block, with its numeric features transformed by ``prepare``, to a flat array. If that array is
    large, pass its length as ``size``. Each call makes one pass over the data: every task aggregates its own blocks
    and emits only a partial sum. Statistics are serialised to the executors by value, so they must be local
    functions that depend only on NumPy.
    ``extras`` are evaluated on the ``folded`` rows and appended to each block's numeric features.
    """
    matrix, levels, num_numeric = (
        matrix.laid_out(),
        matrix.encoder.widest,
        len(matrix.encoder.scales),
    )
    width = len(matrix.names) - levels
    fields = ("numbers", "labels", "lengths", "flags", "codes")
    categories = dict(matrix.encoder.indicators)
    extra_cols = {f"_extra_{i}": extra for i, extra in enumerate(extras)}
    scales = {
        name: tuple(scale)
        for name, scale in {
            **matrix.encoder.scales,
            **dict.fromkeys(extra_cols, IDENTITY_SCALER),
        }.items()
    }
    # Task startup costs more than computing most statistics, so use as few task waves as the per-task row limit allows.
    cores = matrix.snapshots.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        matrix.tasks, cores * math.ceil(matrix.size / cores / _MOST_ROWS_PER_TASK)
    )

    def encode_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        sizes = batch["_snapshots"].to_numpy().astype(np.int64)
        numeric = np.zeros((len(scales), sizes.sum()))
        for values, (name, (mean, std)) in zip(numeric, scales.items()):
            if std > 0:
                values[:] = (
                    _expand_to_snapshots(batch[name], sizes).astype(float) - mean
                ) / std
        return (
            prepare(numeric.T).astype(dtype),
            _expand_to_snapshots(batch["ltu"], sizes),
            *_runs(batch, categories, sizes),
        )

    def serialise_block(chunks: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        numeric_bytes, *other_bytes = (
            np.concatenate(arrays).tobytes() for arrays in zip(*chunks)
        )
        values = (
            pa.compress(numeric_bytes, "lz4", asbytes=True),
            *other_bytes,
            len(numeric_bytes),
        )
        return pa.record_batch([[value] for value in values], [*fields, "size"])

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, num_rows = [], 0
        for batch in batches:
            for start in range(0, len(batch), _SPELLS_PER_CHUNK):
                chunk = encode_batch(batch.slice(start, _SPELLS_PER_CHUNK))
                chunks = [*chunks, chunk]
                num_rows = num_rows + len(chunk[0])
                if num_rows >= block_rows:
                    yield serialise_block(chunks)
                    chunks, num_rows = [], 0
        if chunks:
            yield serialise_block(chunks)

    def deserialise_block(
        numbers: bytes,
        labels: bytes,
        lengths: bytes,
        flags: bytes,
        codes: bytes,
        size: int,
    ) -> Block:
        numeric = np.frombuffer(pa.decompress(numbers, size, "lz4"), dtype).reshape(
            len(labels), -1
        )
        run_lengths = np.frombuffer(lengths, np.int64)
        run_codes = np.frombuffer(codes, np.int64)
        bits = np.unpackbits(
            np.frombuffer(flags, np.uint8).reshape(len(run_codes), -1),
            axis=1,
            count=width - num_numeric,
        )
        return Block(
            numeric, np.frombuffer(labels, bool), run_lengths, bits, run_codes, levels
        )

    def sum_over_blocks(statistic: BlockStatistic, size: int = 0) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(
                statistic(deserialise_block(**block))
                for batch in batches
                for block in batch.to_pylist()
            )
            if isinstance(total, np.ndarray):
                for start in range(0, total.size, _FIGURES_PER_SLICE):
                    yield _make_slice_batch(
                        start, total[start : start + _FIGURES_PER_SLICE]
                    )

        slices_df = blocks_df.mapInArrow(sum_partition, "start long, total binary")
        if (
            num_tasks > _MOST_TOTALS_TO_FETCH
            or (num_tasks - 1) * size > _MOST_FIGURES_TO_FETCH
        ):
            slices_df = slices_df.repartition("start").mapInArrow(
                _sum_slices, slices_df.schema
            )
        totals = _sum_slices(slices_df.toArrow().to_batches())
        return np.concatenate(
            [np.frombuffer(row["total"][0].as_py()) for row in totals]
        )

    spells_df = matrix.folded().withColumns(
        {**extra_cols, "_snapshots": F.size("ref_date")}
    )
    schema = "".join(f"{field} binary, " for field in fields) + "size long"
    serialised_df = spells_df.select(
        *scales, *categories, "ltu", "_snapshots"
    ).mapInArrow(build_blocks, schema)
    with cached(serialised_df.coalesce(num_tasks)) as blocks_df:
        yield sum_over_blocks


def _expand_to_snapshots(column: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Expand a folded column to one value per snapshot by flattening lists or repeating scalars."""
    if isinstance(column, pa.ListArray | pa.LargeListArray):
        return column.flatten().to_numpy(zero_copy_only=False)
    return column.to_numpy(zero_copy_only=False).repeat(sizes)


def _runs(
    batch: pa.RecordBatch, categories: Mapping[str, Sequence[str]], sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run-length encode the categoricals, returning each run's snapshot count, bit-packed flags and code."""
    encoded = np.zeros((max(len(categories), 1), len(batch)), np.int64)
    for codes, (name, levels) in zip(encoded, categories.items()):
        codes[:] = (
            pc.index_in(batch[name], pa.array(levels)).fill_null(-1).to_numpy() + 1
        )
    starts = np.flatnonzero(
        np.append(True, (encoded[:, 1:] != encoded[:, :-1]).any(axis=0))
    )
    *flag_codes, widest_codes = encoded[:, starts]
    flags = [
        codes == code + 1
        for codes, levels in zip(flag_codes, categories.values())
        for code in range(len(levels))
    ]
    flag_matrix = np.array(flags, bool).reshape(len(flags), len(starts)).T
    return (
        np.add.reduceat(sizes, starts),
        np.packbits(flag_matrix, axis=1),
        widest_codes,
    )


def _make_slice_batch(start: int, total: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"start": [start], "total": [total.astype(float).tobytes()]})


def _sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for row in batch.to_pylist():
            totals[row["start"]] = totals.get(row["start"], 0) + np.frombuffer(
                row["total"]
            )
    for start in sorted(totals):
        yield _make_slice_batch(start, totals[start])
