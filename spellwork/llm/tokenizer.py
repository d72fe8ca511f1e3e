"""SentencePiece BPE encoding and decoding, vectorised over all words in a batch.

Pieces never cross the start of a word, so each batch is split into words and each distinct word is encoded once.
Symbols are stored in one flat array. In each round, every word merges its best-ranked pair (leftmost on ties) and
the array is compacted, until no mergeable pairs remain. No shuffle is required.
"""

import heapq
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellwork.llm.arrays import (
    to_list_array,
    code_points,
    lengths_to_offsets,
    segment_reduce,
    strings_from_utf8,
    utf8_bytes,
)
from spellwork.llm.frames import (
    unique_column_name,
    limit_arrow_batch_size,
    sanitize_text,
)
from spellwork.llm.piece_model import SPACE_MARK, PieceModel, pair_key

_NONE = -1
# Vectorised merging takes one round per merge, which is quadratic in word length. Longer words use a heap.
_LONGEST_VECTORISED_WORD = 256


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    text_column: str = "text",
    into: str = "token_ids",
) -> DataFrame:
    """Add a column of piece ids, matching the SentencePiece library's output without sampling or BOS/EOS ids.

    Null or empty text produces an empty list. Texts are never truncated. All rows are preserved, including
    duplicates, and an existing column named ``into`` is replaced.
    """
    encode_udf = F.arrow_udf(lambda texts: encode_batch(model, texts), "array<int>")
    return limit_arrow_batch_size(docs).withColumn(
        into, encode_udf(sanitize_text(text_column))
    )


def decode_pieces(
    docs: DataFrame,
    model: PieceModel,
    ids_column: str = "token_ids",
    into: str = "text",
) -> DataFrame:
    """Add a column with the text decoded from each list of piece ids.

    A null or empty list decodes to an empty string, null ids are skipped, and invalid UTF-8 bytes become
    U+FFFD. An out-of-vocabulary id raises an error. An existing column named ``into`` is replaced.
    """
    decode_udf = F.arrow_udf(lambda ids: decode_batch(model, ids), "string")
    return limit_arrow_batch_size(docs).withColumn(into, decode_udf(ids_column))


def encode_and_decode(
    docs: DataFrame,
    model: PieceModel,
    text_column: str = "text",
    into: str = "token_ids",
    decoded: str = "decoded",
) -> DataFrame:
    """Combine ``encode_pieces`` and ``decode_pieces`` in one UDF. Chaining them would make Spark encode twice."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encode_batch(model, texts)
        return pa.StructArray.from_arrays(
            [ids, decode_batch(model, ids)], ["ids", "text"]
        )

    temp_column = unique_column_name(docs, "pieces")
    round_trip_udf = F.arrow_udf(round_trip, "ids array<int>, text string")
    result_df = limit_arrow_batch_size(docs).withColumn(
        temp_column, round_trip_udf(sanitize_text(text_column))
    )
    return result_df.withColumns(
        {into: F.col(temp_column)["ids"], decoded: F.col(temp_column)["text"]}
    ).drop(temp_column)


def encode_batch(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """Encode a batch of non-null texts as lists of piece ids."""
    words, words_per_text = _split_words(texts, model.dummy_prefix)
    words = words.dictionary_encode()
    char_codes, lengths = code_points(words.dictionary)
    char_codes = char_codes.astype(np.int64)
    symbols = model.characters[char_codes]
    symbols = np.where(symbols == _NONE, char_codes + model.size, symbols)

    is_long = lengths > _LONGEST_VECTORISED_WORD
    offsets = lengths_to_offsets(lengths)
    in_short_word = np.repeat(~is_long, lengths)
    symbols[in_short_word] = _merge_in_rounds(
        model, symbols[in_short_word], lengths[~is_long]
    )
    for word_index in np.flatnonzero(is_long):
        span = slice(offsets[word_index], offsets[word_index + 1])
        symbols[span] = _merge_with_heap(model, symbols[span])

    ids_per_word = _apply_byte_fallback(model, symbols, lengths).take(words.indices)
    return to_list_array(
        ids_per_word.flatten(),
        segment_reduce(np.add, ids_per_word.value_lengths().to_numpy(), words_per_text),
    )


def decode_batch(model: PieceModel, id_lists: pa.ListArray) -> pa.Array:
    """Decode a batch of piece id lists into texts."""
    flat_ids = id_lists.flatten()
    counts = id_lists.value_lengths().fill_null(0).to_numpy()
    if flat_ids.null_count:
        counts = segment_reduce(
            np.add, flat_ids.is_valid().to_numpy(zero_copy_only=False), counts, np.int64
        )
    ids = flat_ids.drop_null().to_numpy().astype(np.int64)
    if len(ids) and not 0 <= ids.min() <= ids.max() < model.size:
        raise ValueError(f"Piece ids must lie between 0 and {model.size - 1}.")
    surfaces = pa.array(model.surfaces + model.opening_surfaces, pa.large_binary())
    surface_lengths = pc.binary_length(surfaces).to_numpy()

    # The first piece with non-empty output in each text uses its surface form without the dummy prefix.
    is_visible = (surface_lengths > 0)[ids]
    n_visible = segment_reduce(np.add, is_visible, counts, np.int64)
    ids[
        np.flatnonzero(is_visible)[lengths_to_offsets(n_visible)[:-1][n_visible > 0]]
    ] += model.size
    data, lengths = utf8_bytes(surfaces.take(ids))

    # A control piece produces no output, but the bytes on either side must not combine into one character.
    boundaries = np.sort(
        np.concatenate([lengths_to_offsets(counts), np.flatnonzero(~is_visible)])
    )
    segments = _decode_utf8(
        strings_from_utf8(
            data, np.diff(lengths_to_offsets(lengths)[boundaries]), pa.large_binary()
        )
    )
    return pc.binary_join(to_list_array(segments, counts - n_visible + 1), "")


def _decode_utf8(segments: pa.Array) -> pa.Array:
    try:
        return segments.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            segment.decode(errors="surrogateescape") for segment in segments.to_pylist()
        )
        return pa.array(
            [
                re.sub(r"[\udc80-\udcff]", "\N{REPLACEMENT CHARACTER}", segment)
                for segment in escaped
            ]
        )


def _split_words(texts: pa.Array, dummy_prefix: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of spaces. Return the words, with leading spaces, and the word count per text."""
    data, lengths = utf8_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
    if dummy_prefix:
        data = np.insert(data, lengths_to_offsets(lengths)[:-1][lengths > 0], ord(" "))
        lengths = lengths + (lengths > 0)
    offsets = lengths_to_offsets(lengths)
    is_word_start = data == ord(" ")
    is_word_start[1:] &= ~is_word_start[:-1]
    is_word_start[offsets[:-1][lengths > 0]] = True
    starts = np.flatnonzero(is_word_start)
    return strings_from_utf8(data, np.diff(starts, append=len(data))), np.diff(
        np.searchsorted(starts, offsets)
    )


def _merge_in_rounds(
    model: PieceModel, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Apply all BPE merges to every word. Each piece is stored at its first character's index, ``_NONE`` elsewhere."""
    result = np.full(len(symbols), _NONE)
    output_indices = np.arange(len(symbols))
    offsets = lengths_to_offsets(lengths)
    pair_pieces = model.pairs[pair_key(symbols, np.roll(symbols, -1))]
    pair_pieces[offsets[1:] - 1] = _NONE
    while len(lengths):
        best_indices = (
            np.minimum.reduceat(
                model.ranks[pair_pieces] << 32 | np.arange(len(symbols)), offsets[:-1]
            )
            & 0xFFFFFFFF
        )
        can_merge = pair_pieces[best_indices] != _NONE
        merge_indices = best_indices[can_merge]
        position = (best_indices - offsets[:-1])[can_merge]
        is_active = np.repeat(can_merge, lengths)
        finished = np.flatnonzero(~is_active)
        result[output_indices[finished]] = symbols[finished]

        (
            symbols[merge_indices],
            pair_pieces[merge_indices],
            is_active[merge_indices + 1],
        ) = (pair_pieces[merge_indices], _NONE, False)
        active = np.flatnonzero(is_active)
        symbols = symbols[active]
        pair_pieces = pair_pieces[active]
        output_indices = output_indices[active]
        lengths = lengths[can_merge] - 1
        offsets = lengths_to_offsets(lengths)
        merge_indices = offsets[:-1] + position
        changed = np.concatenate(
            [merge_indices[position > 0] - 1, merge_indices[position < lengths - 1]]
        )
        pair_pieces[changed] = model.pairs[
            pair_key(symbols[changed], symbols[changed + 1])
        ]
    return result


def _merge_with_heap(model: PieceModel, word: np.ndarray) -> list[int]:
    """Apply BPE merges to one long word using a heap, in the same order as ``_merge_in_rounds``."""
    symbols, end = word.tolist(), len(word)
    prev_index = list(range(-1, end))
    next_index = list(range(1, end + 1))
    heap: list[tuple[int, int, int, int]] = []
    pair_cache: dict[int, tuple[int, int]] = {}

    def key_at(left: int) -> int:
        return (
            pair_key(symbols[left], symbols[next_index[left]])
            if left >= 0 and next_index[left] < end
            else _NONE
        )

    def push_candidate(left: int) -> None:
        if (key := key_at(left)) not in pair_cache:
            piece = int(model.pairs[[key]][0])
            pair_cache[key] = int(model.ranks[piece]), piece
        rank, piece = pair_cache[key]
        if piece != _NONE:
            heapq.heappush(heap, (rank, left, key, piece))

    for left in range(end):
        push_candidate(left)
    while heap:
        _, left, key, piece = heapq.heappop(heap)
        if key_at(left) == key:
            right = next_index[left]
            (
                symbols[left],
                symbols[right],
                next_index[left],
                prev_index[next_index[right]],
            ) = (piece, _NONE, next_index[right], left)
            push_candidate(prev_index[left])
            push_candidate(left)
    return symbols


def _apply_byte_fallback(
    model: PieceModel, symbols: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Return each word's piece ids, encoding out-of-vocabulary characters as UTF-8 byte pieces."""
    is_unknown = symbols >= model.size
    char_codes = symbols[is_unknown] - model.size
    piece_counts = (symbols != _NONE).astype(np.int64)
    piece_counts[is_unknown] = np.searchsorted(
        [0, 0x80, 0x800, 0x10000], char_codes, side="right"
    )
    ids = np.repeat(symbols, piece_counts)
    data = char_codes.astype("<u4").tobytes().decode("utf-32-le").encode()
    ids[ids >= model.size] = model.byte_pieces[np.frombuffer(data, np.uint8)]
    return to_list_array(
        ids.astype(np.int32), segment_reduce(np.add, piece_counts, lengths)
    )
