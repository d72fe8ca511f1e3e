"""Remove passages that occur earlier in the corpus, using one FM-index per shard.

Matching every document against every shard would be quadratic in corpus size, so shards are partitioned by content.
The anchor of a word window is its minimizer: the n-gram with the smallest hash. Equal windows have equal anchors,
and consecutive windows usually share an anchor, in which case they form a passage. Passages are partitioned by
anchor, so all occurrences of a window land in the same shard:

1. Partition documents into blocks and count anchors across all blocks.
2. Skip passages whose anchor occurs once, since they cannot repeat, and shuffle the rest to their shards. A hot
   anchor would skew its shard, so its windows are routed individually by their own hash.
3. In each shard, index the distinct passages, query the index with all passages, and emit the intervals whose
   matching statistics span at least one full window.
4. In each block, remove the emitted intervals from the documents.

Hashes are only used for routing. Matching compares the words themselves, so the result is exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spellwork.llm.arrays import (
    Words,
    to_list_array,
    first_occurrence_mask,
    ngram_hashes,
    lookup_sorted,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    segment_reduce,
)
from spellwork.llm.fm_index import SEPARATOR, FmIndex
from spellwork.llm.frames import limit_arrow_batch_size, sanitize_text
from spellwork.operators.joins import small_lookup_join
from spellwork.operators.ordered import running_sum, scan
from spellwork.runtime import materialize

# The place column is a word's position within its block. Corpus order is (doc_id, block, place).
_PASSAGE_SCHEMA = (
    "shard long, block long, doc_id long, place long, length long, text string"
)
_INTERVAL_SCHEMA = "block long, place long, length long"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string"

_PASSAGES_AT_ONCE = 50_000
_SHARDS_PER_BLOCK = 2


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 4 << 20,
    crowd: int = 2000,
) -> DataFrame:
    """Remove every word covered by a run of ``window`` consecutive words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Earlier means a smaller integer id, or a
    smaller start offset in the same document. Windows are matched against the original input, before any removal.

    Returns one row per document: the id, ``n_words``, ``n_removed``, the ``removed`` intervals (zero-based word
    offsets, end exclusive) and ``kept_text``, joined by single spaces. Other columns are ignored. Null text has no
    words. Rows that share an id are separate documents ordered by text, so a duplicate row counts as a later
    occurrence. Rows with a null id cannot be ordered and are dropped. Empty input produces an empty result.

    ``block_bytes`` is the amount of text a task holds in memory, and an anchor with more than ``crowd`` passages is
    treated as a hot key. Neither affects the result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    texts_df = limit_arrow_batch_size(docs).select(
        F.col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    blocks_df, n_blocks = _assign_blocks(
        texts_df.filter(F.isnotnull("doc_id")), block_bytes
    )
    search = _PassageSearch(window, n_blocks * _SHARDS_PER_BLOCK, crowd)

    # All three passes over the blocks reuse a single shuffle of the texts.
    first_pass, second_pass, third_pass = (
        blocks_df.toDF(*blocks_df.columns).groupBy("block") for _ in range(3)
    )
    repeated_anchors_df = (
        first_pass.applyInArrow(
            lambda block: search.count_anchors(block),
            "block long, anchor long, passages long",
        )
        .withColumn("passages", F.sum("passages").over(Window.partitionBy("anchor")))
        .filter(F.col("passages") > 1)
    )
    passages_df = second_pass.cogroup(
        repeated_anchors_df.groupBy("block")
    ).applyInArrow(
        lambda block, anchors: search.route_passages(block, anchors), _PASSAGE_SCHEMA
    )

    def match_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for intervals in search.match_shard(batches):
            yield from intervals.select(["block", "place", "length"]).to_batches()

    intervals_df = passages_df.groupBy("shard").applyInArrow(
        match_shard, _INTERVAL_SCHEMA
    )
    result_df = third_pass.cogroup(intervals_df.groupBy("block")).applyInArrow(
        _cut_out, _RESULT_SCHEMA
    )
    return result_df.withColumnRenamed("doc_id", id_column)


def _assign_blocks(texts_df: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Add a ``block`` column and return the DataFrame with the number of hash-partitioned blocks.

    Rows are assigned by id hash. If an id's rows do not fit in one block, they fill extra blocks in text order.
    """
    row_bytes = F.octet_length("text") + F.lit(16).cast("long")
    id_sizes_df = texts_df.groupBy("doc_id").agg(
        F.sum(row_bytes).alias("bytes"), F.count("*").alias("rows")
    )
    is_hot = (F.col("rows") > 1) & (F.col("bytes") > block_bytes)
    total_bytes, n_hot = id_sizes_df.agg(F.sum("bytes"), F.count_if(is_hot)).first()
    n_blocks = max(
        math.ceil((total_bytes or 0) / block_bytes),
        texts_df.sparkSession.sparkContext.defaultParallelism,
    )
    hash_block = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))
    if not n_hot:
        return texts_df.withColumn("block", hash_block), n_blocks

    hot_ids_df = materialize(id_sizes_df.filter(is_hot).select("doc_id"))
    hot_df, regular_df = (
        small_lookup_join(texts_df, hot_ids_df, ["doc_id"], how=how, at_most=n_hot)
        for how in ("left_semi", "left_anti")
    )
    # Serial numbers break ties between identical rows. Materialize them, since a retry could assign different ones.
    numbered_df = materialize(
        hot_df.withColumn("serial", F.monotonically_increasing_id())
    )
    cumulative_df = scan(
        numbered_df, [], ["doc_id", "text", "serial"], so_far=running_sum(row_bytes)
    )
    overflow_df = cumulative_df.select(
        "doc_id",
        "text",
        (n_blocks + F.floor(F.col("so_far") / block_bytes)).alias("block"),
    )
    return regular_df.withColumn("block", hash_block).unionByName(overflow_df), n_blocks


@dataclass(frozen=True)
class _PassageSearch:
    """Executor-side steps of the search, each applied to one block or one shard."""

    window: int
    shards: int
    crowd: int

    def count_anchors(self, block: pa.Table) -> pa.Table:
        words = Words.of(block["text"])
        anchors, counts = np.unique(
            self._passages(words.hashes(), words.counts)[0], return_counts=True
        )
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(anchors)),
                "anchor": anchors,
                "passages": counts,
            }
        )

    def route_passages(self, block: pa.Table, anchor_counts: pa.Table) -> pa.Table:
        """Assign candidate passages to shards. Duplicates within the block are known matches and get null text."""
        doc_ids, words = _in_corpus_order(block)
        hashes = words.hashes()
        block_id = block["block"][0].as_py()
        anchors, positions, window_counts = self._passages(hashes, words.counts)
        anchor_counts = anchor_counts.sort_by("anchor")
        frequencies = lookup_sorted(
            anchor_counts["anchor"].to_numpy(),
            anchor_counts["passages"].to_numpy(),
            anchors,
            0,
        )
        is_regular = (frequencies > 0) & (frequencies <= self.crowd)
        is_hot = frequencies > self.crowd
        hot_positions = concat_ranges(positions[is_hot], window_counts[is_hot])
        shard_keys = np.concatenate(
            [
                anchors[is_regular],
                ngram_hashes(hashes, self.window)[hot_positions].view(np.int64),
            ]
        )
        lengths = (
            np.concatenate([window_counts[is_regular], np.ones_like(hot_positions)])
            + self.window
            - 1
        )
        positions = np.concatenate([positions[is_regular], hot_positions])
        routes = {
            "shard": shard_keys % self.shards,
            "block": np.full(len(shard_keys), block_id),
        }
        routes |= {
            "doc_id": doc_ids[lengths_to_segment_ids(words.counts)[positions]],
            "place": positions,
            "length": lengths,
        }
        routes = pa.table(routes)

        buffer, known_matches = [], []
        for start in range(0, max(len(routes), 1), _PASSAGES_AT_ONCE):
            chunk = slice(start, start + _PASSAGES_AT_ONCE)
            texts = words.joined(
                concat_ranges(positions[chunk], lengths[chunk]), lengths[chunk]
            )
            originals, duplicates = _split_duplicates(
                [*buffer, routes[chunk].append_column("text", texts)]
            )
            buffer = [originals]
            duplicates = duplicates.drop_columns("text").append_column(
                "text", pa.nulls(len(duplicates), pa.string())
            )
            known_matches.append(duplicates.set_column(0, "shard", duplicates["block"]))
        return pa.concat_tables([*buffer, *known_matches])

    def match_shard(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Yield the repeated intervals in one shard, deduplicating passages incrementally to bound memory use."""
        buffer: list[pa.Table] = []
        for batch in batches:
            if sum(map(len, buffer[1:])) > _PASSAGES_AT_ONCE:
                originals, duplicates = _split_duplicates(buffer)
                buffer = [originals]
                yield duplicates
            passages = pa.Table.from_batches([batch])
            buffer.append(passages.filter(passages["text"].is_valid()))
            yield passages.filter(passages["text"].is_null())
        if any(map(len, buffer)):
            yield self._match(_concat_sorted_by_position(buffer))

    def _passages(
        self, hashes: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's anchor, position and window count. Two equal windows never share a passage."""
        ngram_size = math.ceil(0.4 * self.window)
        ngrams = ngram_hashes(hashes, ngram_size)
        min_hashes = ngrams
        for _ in range(self.window - ngram_size):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        positions = concat_ranges(
            lengths_to_offsets(word_counts)[:-1],
            np.maximum(word_counts - self.window + 1, 0),
        )
        anchors = min_hashes[positions]
        is_start = np.ones(len(positions), bool)
        anchor_expired = ngrams[positions[:-1]] == anchors[:-1]
        is_start[1:] = (
            (np.diff(positions) > 1) | (anchors[1:] != anchors[:-1]) | anchor_expired
        )
        starts = np.flatnonzero(is_start)
        return (
            anchors[starts].view(np.int64),
            positions[starts],
            np.diff(starts, append=len(positions)),
        )

    def _match(self, passages: pa.Table) -> pa.Table:
        text_codes = _dictionary_encode(passages["text"].combine_chunks())
        is_first = first_occurrence_mask(text_codes)
        words = Words.of(passages["text"].filter(is_first))
        starts = lengths_to_offsets(words.counts + 1)
        text = np.full(starts[-1], SEPARATOR, np.int32)
        text[concat_ranges(starts[:-1], words.counts)] = (
            _dictionary_encode(words.values) + 1
        )
        index = FmIndex(text)

        # The index is in corpus order, so a passage can match earlier text, and a duplicate can also match its original.
        # All duplicates of a passage therefore share a single query.
        passage_query_ids = 2 * text_codes.astype(np.int64) + ~is_first
        query_ids = np.flatnonzero(np.bincount(passage_query_ids))

        def match_ending_at(query_ids: np.ndarray, ends: np.ndarray) -> pa.Table:
            begin = starts[query_ids // 2]
            lengths = index.matching_statistics(
                text, begin, begin + ends, begin + ends + query_ids % 2
            )
            return pa.table(
                {"search": query_ids, "offset": ends - lengths, "length": lengths}
            )

        # A suffix match often covers the whole passage, and windows inside it do not need separate queries.
        passage_lengths = words.counts[query_ids // 2]
        suffix_matches = match_ending_at(query_ids, passage_lengths)
        n_uncovered = passage_lengths - np.maximum(
            suffix_matches["length"].to_numpy(), self.window
        )
        other_matches = match_ending_at(
            np.repeat(query_ids, n_uncovered), concat_ranges(self.window, n_uncovered)
        )
        matches = pa.concat_tables([suffix_matches, other_matches]).filter(
            pc.field("length") >= self.window
        )
        queries = passages.select(["block", "place"]).append_column(
            "search", [passage_query_ids]
        )
        joined = queries.join(matches, "search", join_type="inner", use_threads=False)
        return joined.set_column(1, "place", pc.add(joined["place"], joined["offset"]))


def _in_corpus_order(block: pa.Table) -> tuple[np.ndarray, Words]:
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return block["doc_id"].to_numpy(), Words.of(block["text"])


def _concat_sorted_by_position(tables: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(tables).sort_by(
        [(column, "ascending") for column in ("doc_id", "block", "place")]
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()


def _split_duplicates(tables: list[pa.Table]) -> tuple[pa.Table, pa.Table]:
    passages = _concat_sorted_by_position(tables)
    is_first = first_occurrence_mask(
        _dictionary_encode(passages["text"].combine_chunks())
    )
    return passages.filter(is_first), passages.filter(~is_first)


def _cut_out(block: pa.Table, intervals: pa.Table) -> pa.Table:
    doc_ids, words = _in_corpus_order(block)
    size = len(words.values) + 1
    offsets = intervals["place"].to_numpy()
    deltas = np.bincount(offsets, minlength=size) - np.bincount(
        offsets + intervals["length"].to_numpy(), minlength=size
    )
    is_removed = np.cumsum(deltas)[:-1] > 0
    n_removed = segment_reduce(np.add, is_removed, words.counts, np.int64)

    doc_indices = lengths_to_segment_ids(n_removed)
    positions = concat_ranges(0, words.counts)[is_removed]
    run_offsets = np.flatnonzero(
        (np.diff(doc_indices, prepend=-1) > 0) | (np.diff(positions, prepend=-1) > 1)
    )
    starts = positions[run_offsets]
    runs = pa.StructArray.from_arrays(
        [starts, starts + np.diff(run_offsets, append=len(doc_indices))],
        ["start", "end"],
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed": to_list_array(
                runs, np.bincount(doc_indices[run_offsets], minlength=len(doc_ids))
            ),
            "kept_text": words.joined(
                np.flatnonzero(~is_removed), words.counts - n_removed
            ),
        }
    )
