"""Process Arrow strings as NumPy arrays of bytes and word hashes, in slices of bounded size."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2**19

# Per-row overhead added to each text's size, so that slices of empty strings are also bounded.
_ROW_BYTES = 64


def build_byte_mask(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


IS_SPACE = build_byte_mask(b" \t\n\v\f\r")


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield evenly sized row slices of about ``max_bytes``. Individual texts are never split."""
    if len(texts):
        ends = np.cumsum(
            pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, dtype=np.int64
        )
        n_slices = -(-ends[-1] // max_bytes)
        split_points = np.flatnonzero(np.diff((ends - 1) * n_slices // ends[-1])) + 1
        yield from (
            slice(start, end)
            for start, end in pairwise([0, *split_points.tolist(), len(texts)])
        )


def map_texts(
    function: Callable[[pa.Array], pa.Array], text: Column | str, result_type: str
) -> Column:
    """Apply a vectorized function to a text column as a scalar Arrow UDF, in slices. Nulls become empty strings."""

    @F.arrow_udf(result_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(texts[row_slice].fill_null(""))
                for row_slice in iter_slices(texts)
            ]
        )

    return apply_in_slices(text)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_segments(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array. Empty segments sum to 0."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def encode_varints(values: np.ndarray, segment_offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each segment of non-negative integers as big-endian base-128 varints. The high bit marks continuation."""
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << shift
    byte_offsets = sizes_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[1:] - 1
    continuation_bit = 0
    while len(values):
        data[positions] = values & 127 | continuation_bit
        remaining = np.flatnonzero(values > 127)
        values = values[remaining] >> 7
        positions = positions[remaining] - 1
        continuation_bit = 128
    buffers = [None, pa.py_buffer(byte_offsets[segment_offsets]), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(segment_offsets) - 1, buffers
    ).cast(pa.binary())


def decode_varints(encoded: bytes) -> np.ndarray:
    """Decode any concatenation of :func:`encode_varints` segments into a flat integer array."""
    data = np.frombuffer(encoded, np.uint8)
    values = data[data < 128].astype(np.int64)
    continuation_indices = np.flatnonzero(data >= 128)
    value_indices = continuation_indices - np.arange(len(continuation_indices))
    bytes_from_end = np.searchsorted(value_indices, value_indices, "right") - np.arange(
        len(continuation_indices)
    )
    np.add.at(
        values,
        value_indices,
        (data[continuation_indices] & 127).astype(np.int64) << 7 * bytes_from_end,
    )
    return values


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, each followed by one space, and their offsets."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    _, offset_buffer, data = terminated.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(terminated) + 1).astype(
        np.int64
    )
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts: flat arrays of 64-bit word hashes and byte lengths, with per-text offsets."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_delimiter: np.ndarray = IS_SPACE) -> "Words":
        data, text_offsets = to_utf8_buffer(texts)
        boundaries = np.flatnonzero(np.diff(is_delimiter.take(data), prepend=True))
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]
        return cls(
            _hash_spans(data, starts, lengths),
            lengths,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def shingle_sets(self, size: int) -> list[np.ndarray]:
        """Return each text's sorted, distinct ``size``-word shingle hashes. A shorter text forms a single shingle."""
        positions = positions_in_segments(self.counts)
        shingle_hashes = self.hashes
        for lag in range(1, size):
            shingle_hashes = splitmix64(shingle_hashes) + np.roll(self.hashes, lag) * (
                positions >= lag
            )
        spans = pairwise(self.bounds.tolist())
        return [
            distinct(shingle_hashes[max(start, min(start + size, end) - 1) : end])
            for start, end in spans
        ]


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash spans in 8-byte chunks, salting each chunk with its distance from the end of the span."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    n_chunks = (lengths + 7) >> 3
    chunk_offsets = positions_in_segments(n_chunks) << 3
    remaining = (np.repeat(lengths, n_chunks) - chunk_offsets).astype(np.uint64)
    chunks = uint64_view[np.repeat(starts, n_chunks) + chunk_offsets] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    return segment_sums(
        splitmix64(splitmix64(chunks) + remaining), sizes_to_offsets(n_chunks)
    )
