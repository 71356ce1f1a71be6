"""Sparse linear algebra kernels that run on executors, one Arrow batch of reviews at a time.

This module is pickled by value, so executors need only NumPy and PyArrow.
"""

import pickle
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql.types import BinaryType, LongType, StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The number of terms in each row, followed by the term indices and counts flattened in row order.
Counts = tuple[np.ndarray, np.ndarray, np.ndarray]
Weighting = tuple[np.ndarray, np.ndarray]
Batches = Iterator[pa.RecordBatch]

# A sliced ELLPACK sparse matrix: strips of similar-length rows as (row indices, columns, padded values).
# Each strip is multiplied by all models at once and is small enough to stay in the CPU cache.
Strips = list[tuple[np.ndarray, np.ndarray, np.ndarray]]
_STRIP_ENTRIES = 2048
_MODELS_AT_ONCE = 96

# Convert scores to losses and slopes in chunks of this size so they stay in the CPU cache.
_SCORES_AT_ONCE = 16_384

# A batch of training rows: the labels, the feature matrix, its transpose, and the
# quantization scale of each feature.
Block = tuple[np.ndarray, Strips, Strips, np.ndarray]

# Parameters for building a training set's blocks from term counts: the excluded folds, the
# category-to-label mapping, the feature IDFs and the weighting of the counted terms.
BlockSpec = tuple[range, np.ndarray, np.ndarray, Weighting]

# Sums are serialized as bytes and keyed by training set index.
SUMS = StructType().add("set_no", LongType()).add("payload", BinaryType())

# Fixed-point precision used in training, in fractional bits. Sums are exact for up to millions
# of reviews, so within that range models are bitwise identical regardless of partitioning.
_VALUE_BITS = 22
_WEIGHT_BITS = 24
_SCORE_BITS = 10
_SLOPE_BITS = 14
_SQUARE_BITS = 36
_LOSS_BITS = 30


def _quantize(values: np.ndarray, bits: int | np.ndarray) -> np.ndarray:
    return np.rint(values * 2.0**bits) * 2.0**-bits


def _to_quantized_columns(weights: np.ndarray) -> np.ndarray:
    """Transpose weight rows into columns, quantizing each relative to its largest magnitude to fit float32."""
    _, exponents = np.frexp(np.abs(weights).max(axis=1, initial=2.0**-100))
    return np.ascontiguousarray(
        _quantize(weights.T, _WEIGHT_BITS - exponents), np.float32
    )


def _downcast_unsigned(naturals: np.ndarray) -> np.ndarray:
    return naturals.astype(np.min_scalar_type(int(naturals.max(initial=0))))


def _build_strips(
    lengths: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> Strips:
    """Build padded strips from row ``lengths`` and entries flattened in row order."""
    row_order = np.argsort(_downcast_unsigned(lengths), kind="stable")[::-1].astype(
        np.int32
    )
    shapes, start = [], 0
    while start < len(lengths):
        width = max(int(lengths[row_order[start]]), 1)
        shapes.append(
            (min(max(_STRIP_ENTRIES // width, 1), len(lengths) - start), width)
        )
        start += shapes[-1][0]

    heights, widths = np.array(shapes, np.intp).reshape(-1, 2).T
    widths, shifts = np.repeat(widths, heights), lengths - np.cumsum(lengths)
    shifts[row_order] += np.cumsum(widths) - widths
    positions = np.repeat(shifts, lengths) + np.arange(len(columns))
    padded_columns, padded_values = (
        np.zeros(widths.sum(), entries.dtype) for entries in (columns, values)
    )
    padded_columns[positions], padded_values[positions] = columns, values

    strips, row, offset = [], 0, 0
    for height, width in shapes:
        rows = row_order[row : row + height]
        strip_slice = slice(offset, offset + height * width)
        strips.append(
            (
                rows,
                padded_columns[strip_slice].reshape(-1, width),
                padded_values[strip_slice].reshape(-1, width),
            )
        )
        row, offset = row + height, strip_slice.stop
    return strips


def _product(
    strips: Strips, dense: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Multiply a sparse matrix by a dense one in float64, yielding row indices and result rows per strip."""
    # Padding references row 0, so that row must exist even if the model has no features.
    dense = dense if len(dense) else np.zeros((1, dense.shape[1]))
    for rows, columns, values in strips:
        yield rows, (
            values[:, None].astype(float)
            @ dense.take(columns, axis=0).astype(float, copy=False)
        )[:, 0]


def _counts(vectors: pa.StructArray) -> Counts:
    indices = vectors.field("indices")
    values = vectors.field("values")
    return (
        indices.value_lengths().to_numpy(),
        indices.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )


def normalized_tfidf_entries(
    counts: Counts, weighting: Weighting
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and value of each non-zero entry in the L2-normalized TF-IDF vectors."""
    (lengths, terms, frequencies), (column_by_term, idf_by_term) = counts, weighting
    values = frequencies * idf_by_term.take(terms)
    nonzero = np.flatnonzero(values > 0)
    rows = np.repeat(np.arange(len(lengths)), lengths).take(nonzero)
    values = values.take(nonzero)
    return (
        rows,
        column_by_term.take(terms.take(nonzero)),
        values / np.sqrt(np.bincount(rows, values * values)).take(rows),
    )


def answers(
    counts: pa.StructArray,
    weighting: Weighting,
    categories: Sequence[str],
    weights: np.ndarray,
) -> pa.StructArray:
    """Return a linear model's prediction for each row. The last column of ``weights`` is the intercept."""
    if not categories:
        categories, weights = [None], np.zeros((1, 1))
    rows, columns, values = normalized_tfidf_entries(_counts(counts), weighting)
    margins = np.stack(
        [
            np.bincount(rows, model[columns] * values, len(counts)) + model[-1]
            for model in weights
        ],
        1,
    )
    max_margins = margins.max(axis=1)
    fields = {
        "prediction": pa.array(categories, pa.string()).take(margins.argmax(axis=1)),
        "margin": max_margins,
        "probability": 1 / np.exp(margins - max_margins[:, None]).sum(axis=1),
        "n_terms": np.bincount(rows, minlength=len(counts)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def predict_group_batch(
    model_groups: Sequence[Sequence[tuple]],
    counts: pa.StructArray,
    group_indices: pa.Array,
) -> pa.ListArray:
    """Return a list of predictions (see :func:`answers`) for each row, one per model in the row's group."""
    group_indices = group_indices.to_numpy()
    chunks = []
    take_indices = np.full((len(counts), len(model_groups[0])), -1)
    for group_index, group in enumerate(model_groups):
        group_rows = np.flatnonzero(group_indices == group_index)
        group_counts = counts.take(group_rows)
        for model_index, model in enumerate(group):
            take_indices[group_rows, model_index] = sum(map(len, chunks)) + np.arange(
                len(group_rows)
            )
            chunks.append(answers(group_counts, *model))
    offsets = np.arange(len(counts) + 1, dtype=np.int32) * take_indices.shape[1]
    return pa.ListArray.from_arrays(
        offsets, pa.concat_arrays(chunks).take(take_indices.ravel())
    )


def pack_blocks(
    categories: Sequence[str], recipes: Broadcast, batches: Batches
) -> Batches:
    """Serialize each batch into one row: a block if there is a single block spec, otherwise the shared inputs."""
    for batch in batches:
        category_indices = pc.index_in(
            batch["category"], pa.array(categories, pa.string())
        ).fill_null(0)
        reviews = list(
            map(
                _downcast_unsigned,
                (
                    category_indices.to_numpy(),
                    batch["fold"].to_numpy(),
                    *_counts(batch["counts"]),
                ),
            )
        )
        packed = (
            _build_block(reviews, *recipes.value)
            if len(recipes.value) == 1
            else reviews
        )
        yield pa.record_batch({"block": [pickle.dumps(packed)]})


def _build_block(reviews: Sequence[np.ndarray], spec: BlockSpec) -> Block:
    category_indices, folds, lengths, terms, frequencies = reviews
    excluded_folds, label_by_category, idf, weighting = spec
    row_mask = (folds < excluded_folds.start) | (folds >= excluded_folds.stop)
    entry_mask = np.repeat(row_mask, lengths)
    rows, columns, values = normalized_tfidf_entries(
        (lengths[row_mask], terms[entry_mask], frequencies[entry_mask]), weighting
    )
    # Terms that occur in nearly all reviews have tiny values, so quantize them with a smaller power-of-two scale.
    scales = np.minimum(2.0 ** np.frexp(idf)[1], 1)
    values = _quantize(values / scales.take(columns), _VALUE_BITS).astype(np.float32)
    labels = label_by_category[category_indices[row_mask]]
    columns = _downcast_unsigned(columns)
    column_order = np.argsort(columns, kind="stable")
    vectors = _build_strips(np.bincount(rows, minlength=len(labels)), columns, values)
    doc_freqs = np.bincount(columns, minlength=len(scales))
    return (
        labels,
        vectors,
        _build_strips(
            doc_freqs,
            _downcast_unsigned(rows).take(column_order),
            values.take(column_order),
        ),
        scales,
    )


def moments(block: Block, _: Sequence[None]) -> np.ndarray:
    """Return the sum and sum of squares of each feature."""
    _, _, transposed, scales = block
    sums = np.zeros((2, len(scales)))
    for features, _, values in transposed:
        values = values.astype(float)
        sums[:, features] = values.sum(axis=1), _quantize(
            values * values, _SQUARE_BITS
        ).sum(axis=1)
    return sums * [scales, scales**2]


def gram_products(block: Block, probes: Sequence[np.ndarray]) -> np.ndarray:
    """Return the Gram matrix product ``X.T @ X @ probe`` for each probe vector."""
    labels, vectors, transposed, scales = block
    probes = np.array(probes)
    scores = np.empty((len(labels), len(probes)))
    sums = np.zeros(probes.T.shape)
    for rows, products in _product(vectors, _to_quantized_columns(probes * scales)):
        scores[rows] = _quantize(products, _SCORE_BITS)
    for features, products in _product(transposed, scores):
        sums[features] = products
    return sums.T * scales


def hinge_sums(block: Block, trials: Sequence[tuple]) -> np.ndarray:
    """Compute loss and gradient sums for binary model trials of ``(label, width, baseline_slopes, weights)``.

    A row's margin violation is ``1 - y * margin``. Its slope is the smoothed hinge derivative,
    which rises from 0 to 1 over ``width`` and equals the baseline slope at zero violation.
    Each result holds the sums of the hinge loss, of slope times violation and of the squared
    deviation from the baseline slope. These are followed by the slope sums and then the
    slope-weighted vector sums, each for the negative class and then the positive class.
    """
    trial_chunks = (
        trials[start : start + _MODELS_AT_ONCE]
        for start in range(0, len(trials), _MODELS_AT_ONCE)
    )
    return np.vstack(
        [_hinge_sums(block, *map(np.array, zip(*chunk))) for chunk in trial_chunks]
    )


def _hinge_sums(
    block: Block,
    targets: np.ndarray,
    widths: np.ndarray,
    baseline_slopes: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    labels, vectors, transposed, scales = block
    weights, intercepts = (
        _to_quantized_columns(weights[:, :-1] * scales),
        weights[:, -1],
    )

    # Encode each row's label as its index among the target labels; all other labels share one extra class.
    unique_targets, model_classes = np.unique(targets, return_inverse=True)
    row_classes = np.where(
        np.isin(labels, unique_targets),
        np.searchsorted(unique_targets, labels),
        len(unique_targets),
    )
    is_positive = np.arange(len(unique_targets) + 1)[:, None] == model_classes

    # Scale losses and slopes to fixed point so that rounding to an integer quantizes them.
    loss_scale = 2.0**_LOSS_BITS
    slope_scale = 2.0**_SLOPE_BITS
    sign_by_class = np.where(is_positive, -loss_scale, loss_scale)
    baseline_by_class = np.where(is_positive, *baseline_slopes.T[::-1]) * slope_scale
    intercepts = intercepts.copy()
    widths = widths * (loss_scale / slope_scale)
    hinge_loss, linear_term, smoothing_term, slope_sums = np.zeros((4, len(targets)))
    all_slopes = np.empty((len(labels), len(targets)), np.int16)
    for rows, violations in _iter_chunks(
        _product(vectors, weights), max(_SCORES_AT_ONCE // len(targets), 1)
    ):
        ones = np.ones(len(rows))
        chunk_classes = row_classes.take(rows)
        violations += intercepts
        violations *= sign_by_class.take(chunk_classes, axis=0)
        violations += loss_scale
        slopes = violations / widths
        buffer = baseline_by_class.take(chunk_classes, axis=0)
        slopes += buffer
        all_slopes[rows] = np.rint(
            slopes.clip(0, slope_scale, out=slopes), out=slopes
        ).astype(np.int16)
        slope_sums += ones @ slopes
        buffer -= slopes
        buffer *= buffer
        buffer *= loss_scale / slope_scale**2
        smoothing_term += ones @ np.rint(buffer, out=buffer)
        slopes *= violations
        slopes *= 1 / slope_scale
        linear_term += ones @ np.rint(slopes, out=slopes)
        hinge_loss += ones @ np.rint(
            np.maximum(violations, 0, out=violations), out=violations
        )

    vector_sums = np.zeros((len(scales), len(targets)))
    for features, sums in _product(transposed, all_slopes):
        vector_sums[features] = sums
    if len(row_classes) and row_classes.min() == row_classes.max():
        positive_slope_sums = slope_sums * is_positive[row_classes[0]]
        positive_vector_sums = (vector_sums * is_positive[row_classes[0]]).T
    else:
        positive_slope_sums, positive_vector_sums = _own_sums(
            block, row_classes, model_classes, all_slopes
        )
    # The sums are exact, so subtracting the positive class gives the negative class without rounding error.
    totals = (
        hinge_loss / loss_scale,
        linear_term / loss_scale,
        smoothing_term / loss_scale,
        (slope_sums - positive_slope_sums) / slope_scale,
        positive_slope_sums / slope_scale,
    )
    return np.hstack(
        [
            np.transpose(totals),
            (vector_sums.T - positive_vector_sums) * (scales / slope_scale),
            positive_vector_sums * (scales / slope_scale),
        ]
    )


def _iter_chunks(
    products: Iterator[tuple[np.ndarray, np.ndarray]], chunk_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    for rows, scores in products:
        for start in range(0, len(rows), chunk_size):
            yield rows[start : start + chunk_size], scores[start : start + chunk_size]


def _own_sums(
    block: Block, row_classes: np.ndarray, model_classes: np.ndarray, slopes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each model's slope sum and slope-weighted vector sum over its positive-class rows.

    Models for different classes have disjoint positive rows, so each pass handles one model per class.
    """
    _, vectors, _, scales = block
    n_classes = model_classes.max() + 2
    slope_sums = np.zeros(len(model_classes))
    vector_sums = np.zeros((len(model_classes), len(scales)))
    if not vectors:
        return slope_sums, vector_sums
    rows, columns, values = (
        np.concatenate(parts, axis=None) for parts in zip(*vectors)
    )
    heights, widths = zip(*(strip_columns.shape for _, strip_columns, _ in vectors))
    lengths = np.repeat(widths, heights)
    row_classes = row_classes[rows]
    stride = max(len(scales), 1)
    flat_indices = np.repeat(row_classes * stride, lengths) + columns
    values = values.astype(float)
    pending = np.arange(len(model_classes))
    while len(pending):
        active_classes, first_indices = np.unique(
            model_classes[pending], return_index=True
        )
        models = pending[first_indices]
        pending = np.delete(pending, first_indices)
        model_by_class = np.zeros(n_classes, int)
        model_by_class[active_classes] = models
        positive_slopes = slopes[rows, model_by_class[row_classes]].astype(float)
        slope_sums[models] = np.bincount(row_classes, positive_slopes, n_classes)[
            active_classes
        ]
        sums = np.bincount(
            flat_indices,
            np.repeat(positive_slopes, lengths) * values,
            n_classes * stride,
        )
        vector_sums[models] = sums.reshape(n_classes, stride)[
            active_classes, : len(scales)
        ]
    return slope_sums, vector_sums


def measure_blocks(
    measure: Callable, recipes: Broadcast, requests: Broadcast, batches: Batches
) -> Batches:
    """Apply ``measure`` to each packed row for its ``set_nos`` that have requests, and sum by training set."""

    def iter_partial_sums() -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for serialized, set_indices in zip(
                batch["block"], batch["set_nos"].to_pylist()
            ):
                packed = pickle.loads(serialized.as_buffer())
                for set_index in requests.value.keys() & set_indices:
                    block = (
                        packed
                        if len(recipes.value) == 1
                        else _build_block(packed, recipes.value[set_index])
                    )
                    yield set_index, measure(block, requests.value[set_index])

    return _serialize_totals(iter_partial_sums())


def merge_sums(batches: Batches) -> Batches:
    """Merge partial sums from multiple tasks."""
    return _serialize_totals(read_sums(batches))


def read_sums(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for set_index, payload in zip(batch["set_no"], batch["payload"]):
            yield set_index.as_py(), np.frombuffer(payload.as_buffer())


def _serialize_totals(partial_sums: Iterator[tuple[int, np.ndarray]]) -> Batches:
    totals = {}
    for set_index, sums in partial_sums:
        totals[set_index] = totals.get(set_index, 0.0) + sums
    return (
        pa.record_batch({"set_no": [set_index], "payload": [total.tobytes()]})
        for set_index, total in totals.items()
    )
