"""Count the tokens in an Arrow batch of lowercased texts, without creating a Python object per token.

This module is pickled by value, so executors need only NumPy and PyArrow.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Texts are tokenized in slices of about this many bytes. A single text never spans slices.
_SLICE_BYTES = 2**22


def _split_batch(texts: pa.Array) -> list[slice]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    ]


def _words(texts: pa.Array, gaps: Sequence[bytes]) -> pa.ListArray:
    """Split each text on the delimiters in ``gaps``. Leading and trailing delimiters yield empty strings."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    single_bytes = b"".join(delimiter for delimiter in gaps if len(delimiter) == 1)
    data = (
        data[offsets[0] : offsets[-1]]
        .to_pybytes()
        .translate(bytes.maketrans(single_bytes, b" " * len(single_bytes)))
    )
    for delimiter in (delimiter for delimiter in gaps if len(delimiter) > 1):
        data = data.replace(delimiter, b" " * len(delimiter))
    normalized = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data)
    )
    return pc.ascii_split_whitespace(normalized)


def _term_frequencies(
    words: pa.ListArray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term id and count of each distinct (row, term) pair, sorted. Negative ids are skipped."""
    pairs = (
        np.repeat(
            np.arange(len(words), dtype=np.int64) << 32,
            words.value_lengths().to_numpy(),
        )
        | term_ids
    )
    pairs, counts = np.unique(pairs.compress(pairs >= 0), return_counts=True)
    return pairs >> 32, pairs.astype(np.int32), counts


def count_terms(
    texts: pa.Array, gaps: Sequence[bytes], terms: pa.Array
) -> pa.StructArray:
    """Return a sparse count vector per text: ascending ``indices`` into ``terms``, and their counts as ``values``."""
    chunks = []
    for row_slice in _split_batch(texts):
        words = _words(texts[row_slice], gaps)
        rows, term_ids, counts = _term_frequencies(
            words, pc.index_in(words.flatten(), terms).fill_null(-1).to_numpy()
        )
        offsets = np.searchsorted(rows, np.arange(len(words) + 1)).astype(np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (term_ids, counts.astype(float))
        ]
        chunks.append(pa.StructArray.from_arrays(list_arrays, ["indices", "values"]))
    return pa.concat_arrays(chunks)


def count_levels(
    gaps: Sequence[bytes], stopwords: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate ``(*keys, text)`` rows into partial counts ``(*keys, term, tf, n_docs)``.

    The empty sentinel term is also counted once per text.
    """
    excluded_terms = pa.array(["", *stopwords], pa.string())
    for batch in (
        batch[row_slice]
        for batch in batches
        for row_slice in _split_batch(batch.columns[-1])
    ):
        *keys, texts = batch.columns
        words = _words(texts, gaps)
        encoded = words.flatten().dictionary_encode()
        terms = pa.concat_arrays(
            [encoded.dictionary.cast(pa.string()), excluded_terms[:1]]
        )
        term_id_lookup = np.where(
            pc.is_in(terms, excluded_terms).to_numpy(zero_copy_only=False),
            -1,
            np.arange(len(terms)),
        )
        term_counts = _term_frequencies(
            words, term_id_lookup.take(encoded.indices.to_numpy())
        )
        sentinel_counts = (
            np.arange(len(texts)),
            np.full(len(texts), len(terms) - 1),
            np.ones(len(texts), int),
        )
        rows, term_ids, tfs = map(np.concatenate, zip(term_counts, sentinel_counts))

        group_ids = np.zeros(len(texts), np.int64)
        for key in keys:
            codes = key.dictionary_encode(null_encoding="encode").indices.to_numpy()
            group_ids = np.unique(group_ids * len(texts) + codes, return_inverse=True)[
                1
            ]
        first_rows = np.unique(group_ids, return_index=True)[1]
        shape = max(len(first_rows), 1), len(terms), tfs.max(initial=0) + 1
        flat_indices, n_docs = np.unique(
            np.ravel_multi_index((group_ids[rows], term_ids, tfs), shape),
            return_counts=True,
        )
        group_ids, term_ids, tfs = np.unravel_index(flat_indices, shape)
        columns = [
            *(key.take(first_rows[group_ids]) for key in keys),
            terms.take(term_ids),
            tfs.astype(np.int32),
            n_docs,
        ]
        yield pa.record_batch(
            columns, [*batch.schema.names[:-1], "term", "tf", "n_docs"]
        )
