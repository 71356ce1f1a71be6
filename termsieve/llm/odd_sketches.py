"""Build LSH band keys and odd sketches (Mitzenmacher, Pagh and Pham, 2014) from MinHash samples.

Each sample flips one bit of a document's sketch. Samples shared by two documents cancel out in
the XOR of their sketches, so its popcount estimates the number of differing samples. The estimate
is most precise when few samples differ.
"""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termsieve.llm.arrays import (
    Words,
    sizes_to_offsets,
    splitmix64,
    segment_sums,
    iter_slices,
)

SIGNATURE_SCHEMA = "struct<n_shingles: bigint, set_digest: binary, bands: array<bigint>, sketch: binary>"

# Prune a pair only if its sketch distance is more than this many standard deviations past the threshold.
_MARGIN = 5.0


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold has an 8 in a million chance of sharing no LSH band.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 64
    band_size: int = 8
    sketch_words: int = 16

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_bands, self.band_size, self.sketch_words)
            < 1
        ):
            raise ValueError(
                "the threshold must be in (0, 1] and all sizes must be positive"
            )

    @property
    def n_samples(self) -> int:
        return self.n_bands * self.band_size

    @property
    def sketch_bits(self) -> int:
        return 64 * self.sketch_words

    @property
    def max_odd_bits(self) -> float:
        """The largest plausible Hamming distance between the sketches of a pair at the threshold."""
        expected_flips = 2 * self.n_samples * (1 - self.threshold)
        bias = math.exp(-2 * expected_flips / self.sketch_bits)
        sampling_variance = 2 * expected_flips * self.threshold * bias**2
        collision_variance = max(
            self.sketch_bits * (1 - bias**2) / 4 - expected_flips * bias**2, 0
        )
        return self.sketch_bits * (1 - bias) / 2 + _MARGIN * math.sqrt(
            sampling_variance + collision_variance
        )

    def estimate(self, hamming_distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distances between sketches."""
        bias = np.maximum(1 - 2 * hamming_distances / self.sketch_bits, 1e-9)
        return np.maximum(1 + self.sketch_bits * np.log(bias) / (4 * self.n_samples), 0)

    def is_reached(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold in exact arithmetic. ``total_size`` is the sum of the two set sizes."""
        threshold = Fraction(self.threshold).limit_denominator()
        return (
            overlap * threshold.denominator
            >= (total_size - overlap) * threshold.numerator
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        chunks = (Words.of(pc.ascii_lower(texts[rows])) for rows in iter_slices(texts))
        return [
            shingles
            for words in chunks
            for shingles in words.shingle_sets(self.shingle_words)
        ]

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return a ``SIGNATURE_SCHEMA`` struct for each text. Identical shingle sets have the same digest."""
        shingle_sets = self.shingle_sets(texts)
        samples = splitmix64(
            self._min_hashes(shingle_sets)
            | np.arange(self.n_samples, dtype=np.uint64) << 32
        )
        bands = (
            samples.reshape(len(shingle_sets), self.n_bands, self.band_size)
            .sum(axis=2)
            .view(np.int64)
        )
        bit_indices = (samples % self.sketch_bits).astype(np.int64) + np.arange(
            len(shingle_sets)
        )[:, None] * self.sketch_bits
        parities = (
            np.bincount(
                bit_indices.ravel(), minlength=len(shingle_sets) * self.sketch_bits
            )
            % 2
        )
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "set_digest": pa.array(
                hashlib.blake2b(shingles, digest_size=16).digest()
                for shingles in shingle_sets
            ),
            "bands": pa.array(list(bands)),
            "sketch": pa.array(
                map(bytes, np.packbits(parities.reshape(len(shingle_sets), -1), axis=1))
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _min_hashes(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the MinHash values of each set. Each permutation is a multiplication by an odd constant."""
        padded_sets = [
            shingles if len(shingles) else np.zeros(1, np.uint64)
            for shingles in shingle_sets
        ]
        hashes = splitmix64(np.concatenate(padded_sets)).astype(np.uint32) | 1
        starts = sizes_to_offsets([len(shingles) for shingles in padded_sets])[:-1]
        factors = splitmix64(np.arange(self.n_samples)).astype(np.uint32) | 1
        permuted = np.empty_like(hashes)
        min_hashes = [
            np.minimum.reduceat(np.multiply(hashes, factor, out=permuted), starts)
            for factor in factors
        ]
        return np.stack(min_hashes, axis=1)


class Tile:
    """A pairwise comparison of documents across two blocks, or within a single block.

    Documents with the same ``label`` are already in the same connected component and are not compared.
    """

    def __init__(self, rows: pa.Table, config: SimilarityConfig):
        self._rows, self._rule = rows, config
        self._labels = rows["label"].to_numpy().copy()
        self._sketches = np.frombuffer(
            b"".join(rows["sketch"].to_pylist()), np.uint64
        ).reshape(len(rows), -1)
        self._max_odd_bits = config.max_odd_bits
        block_ids = rows["block"].to_numpy()
        self._first = np.flatnonzero(block_ids == rows["first_block"][0].as_py())
        self._second = np.flatnonzero(block_ids == rows["second_block"][0].as_py())

    def _partners(self, row: int) -> np.ndarray:
        """Return indices of second-block rows in other components that pass the sketch filter, most similar first."""
        candidates = self._second[self._labels[self._second] != self._labels[row]]
        hamming_distances = np.bitwise_count(
            self._sketches[candidates] ^ self._sketches[row]
        ).sum(axis=1)
        within_limit = np.flatnonzero(hamming_distances <= self._max_odd_bits)
        return candidates[within_limit[np.argsort(hamming_distances[within_limit])]]

    def promising_rows(self) -> pa.Table:
        """Return the rows that belong to at least one candidate pair, based on sketches only."""
        is_candidate = np.zeros(len(self._rows), bool)
        for row in self._first:
            candidates = self._partners(row)
            is_candidate[candidates] = True
            is_candidate[row] |= len(candidates) > 0
        return self._rows.filter(is_candidate)

    def links(self) -> pa.Table:
        """Verify candidate pairs on the full texts and return the edges of a spanning forest over component labels."""
        shingle_sets = self._rule.shingle_sets(self._rows["text"])
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        # Shingles unique to one row cannot overlap, giving an upper bound that cheaply prunes most near misses.
        n_non_unique = segment_sums(doc_freqs[shingle_ids] > 1, sizes_to_offsets(sizes))
        edges = []
        for row in self._first:
            candidates = self._partners(row)
            max_overlap = np.minimum(n_non_unique[row], n_non_unique[candidates])
            candidates = candidates[
                self._rule.is_reached(max_overlap, sizes[row] + sizes[candidates])
            ]
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                overlap = len(
                    np.intersect1d(
                        shingle_sets[row], shingle_sets[candidate], assume_unique=True
                    )
                )
                if self._rule.is_reached(overlap, sizes[row] + sizes[candidate]):
                    edges.append((self._labels[row], self._labels[candidate]))
                    self._labels[self._labels == max(edges[-1])] = min(edges[-1])
                    candidates = candidates[
                        self._labels[candidates] != self._labels[row]
                    ]
        src, dst = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"one": src, "other": dst})
