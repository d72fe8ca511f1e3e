"""Word shingles and their TF-IDF weights."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellwork.llm.arrays import (
    Words,
    to_list_array,
    ngram_hashes,
    lookup_sorted,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    segment_reduce,
)

_CELLS_PER_COMMON_SHINGLE = 4
_CELLS_PER_ROW = 2048
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Shingles:
    """The distinct shingle hashes of a batch of texts, sorted ascending within each text, with one value per hash."""

    hashes: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "Shingles":
        """Count the shingles of ``shingle_size`` normalized words. A shorter text with at least one word is one shingle."""
        words = Words.folded(texts)
        padded_lengths = np.maximum(words.counts, shingle_size)
        starts = lengths_to_offsets(padded_lengths)[:-1]
        counts = np.where(words.counts > 0, padded_lengths - shingle_size + 1, 0)
        padded = np.zeros(padded_lengths.sum(), np.uint64)
        padded[concat_ranges(starts, words.counts)] = words.hashes()
        hashes = ngram_hashes(padded, shingle_size)[concat_ranges(starts, counts)].view(
            np.int64
        )
        offsets = lengths_to_offsets(counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = hashes[1:] != hashes[:-1]
        is_first[offsets[:-1][counts > 0]] = True
        first_indices = np.flatnonzero(is_first)
        return cls(
            hashes[first_indices],
            np.diff(first_indices, append=len(hashes)),
            np.diff(np.searchsorted(first_indices, offsets)),
        )

    def totals(self) -> np.ndarray:
        """Return the sum of values for each text."""
        return segment_reduce(np.add, self.values, self.counts)

    def each(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over the ``(hashes, values)`` of each text in order."""
        offsets = lengths_to_offsets(self.counts).tolist()
        return (
            (self.hashes[start:end], self.values[start:end])
            for start, end in zip(offsets, offsets[1:])
        )


@dataclass(frozen=True)
class TfIdf:
    """TF-IDF weighting, tf * (1 + ln((1 + documents) / (1 + df))), with df clamped to a lower bound.

    The bound is the sum of all document frequencies divided by ``max_common``, and at least 1. It is therefore the
    same fraction of documents at any corpus size, and at most ``max_common`` shingles can exceed it. This
    down-weights boilerplate without letting a near duplicate's few edited shingles outweigh its many shared ones.
    """

    size: int
    common: np.ndarray
    common_idf: np.ndarray
    rare_idf: float

    @classmethod
    def fit(cls, texts: DataFrame, shingle_size: int, max_common: int) -> "TfIdf":
        """Fit on exact document frequencies over the entire ``text`` column, without shuffling rare shingles.

        The first pass sums frequencies into hash table cells. A shingle can only exceed the lower bound if its
        cell does, so the second pass counts just those candidates individually.
        """
        texts = texts.select("text")
        cell_counts = _cell_totals(
            texts,
            shingle_size,
            -(-max_common * _CELLS_PER_COMMON_SHINGLE // _CELLS_PER_ROW),
        )
        min_doc_freq = max(cell_counts.sum() / max_common, 1)
        is_frequent = cell_counts > min_doc_freq

        def count_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hashes = Shingles.of(batch["text"], shingle_size).hashes
                candidate_counts = np.unique(
                    hashes[is_frequent[hashes % len(is_frequent)]], return_counts=True
                )
                yield pa.record_batch(list(candidate_counts), ["shingle", "df"])

        grouped_counts = texts.mapInArrow(
            count_candidates, "shingle long, df long"
        ).groupBy("shingle")
        common = (
            grouped_counts.agg(F.sum("df").alias("df"))
            .filter(F.col("df") > float(min_doc_freq))
            .toArrow()
            .sort_by("shingle")
        )
        idf = 1 + np.log(
            (1 + texts.count()) / (1 + np.append(common["df"].to_numpy(), min_doc_freq))
        )
        return cls(shingle_size, common["shingle"].to_numpy(), idf[:-1], idf[-1])

    def weigh(self, texts: pa.Array) -> Shingles:
        """Return the TF-IDF weighted shingles of ``texts``, which must not contain nulls."""
        shingles = Shingles.of(texts, self.size)
        return Shingles(
            shingles.hashes, shingles.values * self._idf(shingles), shingles.counts
        )

    def similarities(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return the pairwise weighted Jaccard similarities of ``left`` and ``right``. Every text must contain a word.

        Giving the nth occurrence of each shingle its own column turns the sum of minimum weights into a matrix
        product. Only columns present on both sides are built.
        """
        sides = [self._uses(texts) for texts in (left, right)]
        columns, intersection = np.intersect1d(sides[0][1], sides[1][1]), np.zeros(
            (len(left), len(right))
        )
        for start in range(0, len(columns), _COLUMN_BATCH_SIZE):
            column_batch = columns[start : start + _COLUMN_BATCH_SIZE]
            left_matrix, right_matrix = matrices = [
                np.zeros((n_texts, len(column_batch))) for n_texts in intersection.shape
            ]
            for matrix, (text_indices, occurrence_hashes, idf) in zip(
                matrices, sides, strict=True
            ):
                first_indices = np.searchsorted(occurrence_hashes, column_batch)
                counts = (
                    np.searchsorted(occurrence_hashes, column_batch, side="right")
                    - first_indices
                )
                indices = concat_ranges(first_indices, counts)
                matrix[text_indices[indices], lengths_to_segment_ids(counts)] = idf[
                    indices
                ]
            intersection += left_matrix @ (right_matrix > 0).T
        totals = [np.bincount(text_indices, idf) for text_indices, _, idf in sides]
        return intersection / (np.add.outer(*totals) - intersection)

    def _uses(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, hash and IDF weight of every shingle occurrence, sorted by hash."""
        shingles = Shingles.of(texts, self.size)
        occurrence_hashes = concat_ranges(shingles.hashes, shingles.values)
        order = np.argsort(occurrence_hashes)
        shingle_indices = lengths_to_segment_ids(shingles.values)[order]
        return (
            lengths_to_segment_ids(shingles.counts)[shingle_indices],
            occurrence_hashes[order],
            self._idf(shingles)[shingle_indices],
        )

    def _idf(self, shingles: Shingles) -> np.ndarray:
        return lookup_sorted(
            self.common, self.common_idf, shingles.hashes, self.rare_idf
        )


def _cell_totals(texts: DataFrame, shingle_size: int, n_rows: int) -> np.ndarray:
    """Sum document frequencies into a hash table of counters per partition, then merge the tables row by row."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((n_rows, _CELLS_PER_ROW), np.int64)
        for batch in batches:
            np.add.at(
                table.ravel(),
                Shingles.of(batch["text"], shingle_size).hashes % table.size,
                1,
            )
        nonzero_rows = np.flatnonzero(table.any(axis=1))
        yield pa.record_batch(
            {
                "row": nonzero_rows,
                "cells": to_list_array(
                    table[nonzero_rows].ravel(),
                    np.full(len(nonzero_rows), _CELLS_PER_ROW),
                ),
            }
        )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            batch["cells"].flatten().to_numpy().reshape(-1, _CELLS_PER_ROW).sum(axis=0)
            for batch in batches
        )
        yield pa.record_batch({"row": [key[0].as_py()], "cells": [total]})

    schema = "row long, cells array<long>"
    totals = (
        texts.mapInArrow(count_partition, schema)
        .groupBy("row")
        .applyInArrow(merge_counts, schema)
        .toArrow()
    )
    cell_counts = np.zeros((n_rows, _CELLS_PER_ROW), np.int64)
    cell_counts[totals["row"].to_numpy()] = (
        totals["cells"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _CELLS_PER_ROW)
    )
    return cell_counts.ravel()
