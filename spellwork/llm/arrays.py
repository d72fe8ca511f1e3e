"""Executor-side helpers for ragged arrays, stored as a flat array of values and an array of segment lengths."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_reduce(
    ufunc: np.ufunc, values: np.ndarray, lengths: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Reduce each segment to a single value, returning 0 for empty segments."""
    non_empty = lengths > 0
    result = np.zeros(len(lengths), dtype or values.dtype)
    result[non_empty] = ufunc.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=dtype
    )
    return result


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    """Look up the values for ``query_keys`` by binary search in the sorted ``keys``, using ``default`` if missing."""
    if not len(keys):
        return np.full(query_keys.shape, default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def first_occurrence_mask(codes: np.ndarray) -> np.ndarray:
    """Return a mask of each code's first occurrence. Codes must be assigned in order of first appearance."""
    return np.diff(np.maximum.accumulate(codes), prepend=codes.dtype.type(-1)) > 0


def mix64(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to 64-bit values, so that each input bit affects all output bits."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of unsigned values along the first axis."""
    num_windows = max(len(values) - window_size + 1, 0)
    hashes = np.full((num_windows, *values.shape[1:]), window_size, np.uint64)
    for offset in range(window_size):
        hashes *= _HASH_BASE
        hashes += values[offset : offset + num_windows]
    return hashes


def ngram_hashes(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute ``rolling_hashes`` and mix the result so that its bits are uniformly distributed."""
    return mix64(rolling_hashes(values, ngram_size))


def sequence_hashes(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each segment of unsigned values."""
    factors = mix64(
        np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64) * _HASH_BASE
    ) | np.uint64(1)
    terms = factors[concat_ranges(0, lengths)]
    terms *= values
    return mix64(segment_reduce(np.add, terms, lengths) + lengths.astype(np.uint64))


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the byte length of each string. Input must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(strings.buffers()[2], np.uint8)[
        offsets[0] : offsets[-1]
    ], np.diff(offsets)


def strings_from_utf8(
    data: np.ndarray | bytes,
    lengths: np.ndarray,
    dtype: pa.DataType = pa.large_string(),
) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and lengths; the inverse of ``utf8_bytes``."""
    return pa.Array.from_buffers(
        dtype,
        len(lengths),
        [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)],
    )


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and the character count of each string. Input must not contain nulls."""
    utf32_bytes = utf8_bytes(strings)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), pc.utf8_length(
        strings
    ).to_numpy().astype(np.int64)


def replace_with_spaces(strings: pa.Array, characters: str) -> pa.Array:
    """Replace the given ASCII characters with spaces."""
    data, lengths = utf8_bytes(strings)
    return strings_from_utf8(
        data.tobytes().translate(
            bytes.maketrans(characters.encode(), b" " * len(characters))
        ),
        lengths,
    )


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as a flat array of words and a word count per text."""

    values: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Tokenize texts on ASCII whitespace. Input must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        tokens = (
            tokens.combine_chunks() if isinstance(tokens, pa.ChunkedArray) else tokens
        )
        values = tokens.flatten()
        counts = tokens.value_lengths().to_numpy().astype(np.int64)
        non_empty = pc.binary_length(values).to_numpy() > 0
        if non_empty.all():
            return cls(values, counts)
        return cls(
            values.filter(non_empty),
            segment_reduce(np.add, non_empty, counts, np.int64),
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Lowercase texts and tokenize on ASCII whitespace and punctuation. Input must not contain nulls."""
        return cls.of(replace_with_spaces(pc.utf8_lower(texts), string.punctuation))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return sequence_hashes(*utf8_bytes(self.values))

    def joined(self, indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words at ``indices`` into space-separated texts, with word counts given by ``lengths``."""
        return pc.binary_join(
            to_list_array(self.values.take(indices).cast(pa.string()), lengths), " "
        )
