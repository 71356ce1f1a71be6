"""Find passages within a small word-level edit distance of given items, using the CGK embedding and LSH.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence that emits the
current word at each step. A random bit that depends on the step and the word decides whether it advances. Two
walks misaligned by an edit drift until they realign, and then stay aligned, so a small edit distance
becomes a small Hamming distance. Sampling a few positions of a walk therefore gives a locality-sensitive
hash (LSH) on which near-duplicates collide (Zhang and Zhang, 2017).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termsieve.llm.arrays import (
    Words,
    sizes_to_offsets,
    build_byte_mask,
    distinct,
    splitmix64,
    positions_in_segments,
)

MATCHES_SCHEMA = "array<struct<item_id: bigint, edits: int>>"

_IS_DELIMITER = ~build_byte_mask(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
)
_TRIALS = 500
_WALKS_PER_TRY = 4
_MAX_CELLS = 2**20


def tokenize_normalized(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words. In scripts written without spaces, each character is a word."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    return Words.of(
        pc.replace_substring_regex(
            texts, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
        ),
        _IS_DELIMITER,
    )


@dataclass(frozen=True)
class EditSearchConfig:
    """Match criteria and LSH parameters for the edit distance search.

    A passage matches an item if their word-level edit distance (insertions, deletions and substitutions)
    is at most ``max_edit_percent`` of the item's length. Items shorter than ``min_words`` are ignored
    because they would match by chance. Exact copies are always found; copies at the maximum edit distance
    are found with probability at least ``recall``.
    """

    max_edit_percent: int = 20
    min_words: int = 5
    recall: float = 0.99
    keys_per_walk: int = 16
    samples_per_key: int = 4

    def __post_init__(self):
        if not (
            0 <= self.max_edit_percent <= 33
            and self.min_words >= 2
            and 0 < self.recall < 1
        ):
            raise ValueError(
                "allow 0 to 33 percent of edits, items of 2 words or more, and a recall between 0 and 1"
            )

    def max_edits(self, length: int) -> int:
        return length * self.max_edit_percent // 100

    def keys(self, windows: np.ndarray, walks: range) -> np.ndarray:
        """Return a row of LSH keys per window of words. Each walk takes two steps per word and reads 0 past the end."""
        n_windows, length = windows.shape
        seeds = splitmix64(np.array(walks))[:, None]
        step_multipliers = (
            splitmix64(seeds + np.arange(2 * length, dtype=np.uint64)) | 1
        )
        padded = np.pad(windows, ((0, 0), (0, length))).ravel()
        positions = np.tile(np.arange(n_windows) * 2 * length, (len(walks), 1))
        embeddings = np.empty((2 * length, len(walks), n_windows), np.uint64)
        for step, emitted in enumerate(embeddings):
            padded.take(positions, out=emitted)
            positions += (emitted * step_multipliers[:, step, None] >> 63).view(
                np.int64
            )

        draws = splitmix64(
            ~seeds
            + np.arange(self.keys_per_walk * self.samples_per_key, dtype=np.uint64)
        )
        sampled_steps = ((draws >> 32) * (2 * length) >> 32).astype(np.int64)
        samples = embeddings[sampled_steps, np.arange(len(walks))[:, None]] + length
        salted = (samples * (draws | 1)[:, :, None]).reshape(
            -1, self.samples_per_key, n_windows
        )
        return salted.sum(axis=1).T

    def keys_in_chunks(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        length: int,
        n_walks: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of ``(window indices, keys)`` for windows of ``length`` words, truncated at ``ends``."""
        cells_per_window = n_walks * max(
            2 * length, self.keys_per_walk * self.samples_per_key
        )
        for chunk in np.array_split(
            np.arange(len(starts)),
            min(len(starts), len(starts) * cells_per_window // _MAX_CELLS + 1),
        ):
            positions = starts[chunk, None] + np.arange(length)
            keys = self.keys(
                words.take(positions, mode="clip") * (positions < ends[chunk, None]),
                range(n_walks),
            )
            yield np.repeat(chunk, keys.shape[1]), keys.ravel()

    def walks_needed(self, length: int) -> int:
        """Estimate the number of walks needed to reach ``recall``, using synthetic items and maximally edited copies."""
        rng = np.random.default_rng(length)
        n_edits = self.max_edits(length)
        random_words = rng.integers(
            1, 2**64, (_TRIALS, length + 2 * n_edits), np.uint64
        )
        items, copies = random_words[:, :length], []
        for words in random_words.tolist():
            positions = np.sort(rng.choice(length, n_edits, replace=False))[::-1]
            for position, edit_type in zip(
                positions.tolist(), rng.integers(3, size=n_edits).tolist()
            ):
                new_word = words.pop()
                words[position : position + 1] = (
                    [],
                    [new_word],
                    [new_word, words[position]],
                )[edit_type]
            copies.append(words[:length])
        copies, n_walks = np.array(copies, np.uint64), 0
        while len(items) > (1 - self.recall) * _TRIALS:
            walks = range(n_walks, n_walks + _WALKS_PER_TRY)
            missed = (self.keys(items, walks) != self.keys(copies, walks)).all(axis=1)
            items = items[missed]
            copies = copies[missed]
            n_walks = walks.stop
        return n_walks


class ItemIndex:
    """An LSH index of items, with a bigram table that prefilters candidate windows for each item length."""

    def __init__(self, ids: pa.Array, texts: pa.Array, config: EditSearchConfig):
        self._ids = ids
        self._search = config
        self._items = tokenize_normalized(texts)
        counts = self._items.counts
        offsets = self._items.bounds
        hashes = self._items.hashes
        lengths = distinct(counts[counts >= config.min_words]).tolist()
        # Round long items up to the next power of two so that they share one estimate of the walk count.
        length_buckets = {
            length: length if length <= 64 else 2 ** (length - 1).bit_length()
            for length in lengths
        }
        walks_by_bucket = {
            length: config.walks_needed(length)
            for length in set(length_buckets.values())
        }
        self._walks = {
            length: walks_by_bucket[length_buckets[length]] for length in lengths
        }

        key_items = [np.zeros(0, np.int32)]
        keys = [np.zeros(0, np.uint64)]
        for length, n_walks in self._walks.items():
            item_indices = np.flatnonzero(counts == length).astype(np.int32)
            for window_indices, chunk_keys in config.keys_in_chunks(
                hashes,
                offsets[item_indices],
                offsets[item_indices + 1],
                length,
                n_walks,
            ):
                key_items.append(item_indices[window_indices])
                keys.append(chunk_keys)
        order = np.argsort(np.concatenate(keys))
        self._keys = np.concatenate(keys)[order]
        self._owners = np.concatenate(key_items)[order]

        self._pair_bits = max(len(hashes).bit_length() + 2, 16)
        self._pair_table = np.zeros(2**self._pair_bits, np.uint64)
        length_bits = 1 << np.repeat(counts % 64, counts).astype(np.uint64)
        np.bitwise_or.at(self._pair_table, self._pair_slots(hashes), length_bits[:-1])

    def _pair_slots(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes[:-1] * 3 + hashes[1:]) >> (64 - self._pair_bits)).view(np.int64)

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the items matched in each text, with the smallest edit distance found, as ``MATCHES_SCHEMA``."""
        words = tokenize_normalized(texts)
        edit_distances = {}
        for (row, item), hits in groupby(
            sorted(self._collisions(words)), key=lambda hit: hit[:2]
        ):
            pattern = self._items.hashes[
                self._items.bounds[item] : self._items.bounds[item + 1]
            ].tolist()
            text = words.hashes[words.bounds[row] : words.bounds[row + 1]]
            starts = np.array([start for _, _, start in hits]) - words.bounds[row]
            clusters = np.split(
                starts, np.flatnonzero(np.diff(starts) > 4 * len(pattern)) + 1
            )
            passages = (
                text[
                    max(cluster[0] - 2 * len(pattern), 0) : cluster[-1]
                    + 3 * len(pattern)
                ]
                for cluster in clusters
            )
            edits = min(
                min_substring_edit_distance(pattern, passage.tolist())
                for passage in passages
            )
            if edits <= self._search.max_edits(len(pattern)):
                edit_distances[row, item] = edits
        rows, items = np.array(list(edit_distances), np.int64).reshape(-1, 2).T
        fields = [self._ids.take(items), pa.array(edit_distances.values(), pa.int32())]
        entries = pa.StructArray.from_arrays(fields, ["item_id", "edits"])
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(rows, minlength=len(texts))), entries
        )

    def _collisions(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text index, item index, start)`` for windows that share an LSH key with an item of the same length."""
        length_masks = self._pair_table.take(self._pair_slots(words.hashes))
        bigram_hits = np.flatnonzero(length_masks)
        length_masks = length_masks[bigram_hits]
        for length, n_walks in self._walks.items():
            starts = self._possible_starts(
                bigram_hits[length_masks & (1 << length % 64) != 0], length
            )
            if not len(starts):
                continue
            rows = np.searchsorted(words.bounds, starts, "right") - 1
            chunks = self._search.keys_in_chunks(
                words.hashes, starts, words.bounds[rows + 1], length, n_walks
            )
            for windows, keys in chunks:
                first_hit = np.searchsorted(self._keys, keys)
                n_hits = np.searchsorted(self._keys, keys, "right") - first_hit
                items = self._owners[
                    np.repeat(first_hit, n_hits) + positions_in_segments(n_hits)
                ]
                candidate_pairs = distinct(
                    np.repeat(windows, n_hits) * len(self._ids) + items
                )
                windows, items = np.divmod(candidate_pairs, len(self._ids))
                yield from zip(
                    rows[windows].tolist(), items.tolist(), starts[windows].tolist()
                )

    def _possible_starts(self, bigram_hits: np.ndarray, length: int) -> np.ndarray:
        """Return the starts of candidate windows. No match is lost, as an edit breaks at most two of an item's bigrams."""
        n_edits = self._search.max_edits(length)
        min_hits = length - 1 - 2 * n_edits
        span = length - 2 + n_edits
        if len(bigram_hits) < min_hits:
            return bigram_hits[:0]
        earliest = bigram_hits[min_hits - 1 :] - span
        latest = bigram_hits[: len(bigram_hits) - min_hits + 1]
        earliest, latest = earliest[earliest <= latest], latest[earliest <= latest]
        earliest = np.maximum(earliest, np.concatenate([[0], latest + 1])[:-1])
        return np.repeat(earliest, latest - earliest + 1) + positions_in_segments(
            latest - earliest + 1
        )


def min_substring_edit_distance(pattern: list[int], text: list[int]) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, using bit vectors (Myers, 1999)."""
    pattern_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        pattern_masks[word] = pattern_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for word in text:
        match_or_neg = pattern_masks.get(word, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | (full_mask & ~(diag_zero | vert_pos))
        horiz_neg = diag_zero & vert_pos
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = full_mask & (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1))
        vert_neg = full_mask & diag_zero & horiz_pos << 1
        min_distance = min(min_distance, distance)
    return min_distance
