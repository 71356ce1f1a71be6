"""Compute corpus-wide n-gram counts and map them back to each occurrence.

One row per token would shuffle many times the corpus size and skew tasks on common words.
Instead, documents are packed into blocks, and each block requests each of its distinct n-grams once,
along with its local count. Shards (n-gram hash ranges) aggregate the requests and return
the totals in request order. Block and shard sizes are bounded, and no n-gram is pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsieve.llm.arrays import (
    Words,
    sizes_to_offsets,
    splitmix64,
    encode_varints,
    iter_slices,
    decode_varints,
)
from termsieve.plans.scratch import materialize_to_parquet

BLOCK_BYTES = 8 * 2**20
SHARD_TOKENS = 1_000_000

_BEGIN, _END = 1, 2
_BLOCKS_SCHEMA = (
    "deleted boolean, doc_ids array<bigint>, trains array<boolean>, lengths array<bigint>, "
    "vocabulary array<bigint>, tokens binary, n_tokens bigint, n_train_tokens bigint"
)
_REQUESTS_SCHEMA = (
    "shard bigint, block bigint, deleted boolean, keys array<bigint>, counts array<int>"
)

# Most counts fit in a one-byte varint. Arrays would use 8+ bytes per count in every scan, sort and Arrow batch.
_RESPONSES_SCHEMA = (
    "shard bigint, block bigint, counts binary, kept_counts binary, n_distinct bigint"
)


class TokenBlock:
    """A block of documents stored as a flat array of word hashes, with an end token after each document."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.doc_ids = row["doc_ids"][0].values
        self.trains = row["trains"][0].values.to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"][0].values.to_numpy()
        self.starts = sizes_to_offsets(self.lengths)[:-1]
        byte_planes = pa.decompress(
            row["tokens"][0].as_buffer(), 4 * self.lengths.sum(), "zstd"
        )
        vocab_indices = (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(4, -1)
            .T.copy()
            .view("<i4")
            .ravel()
        )
        self.tokens = (
            row["vocabulary"][0].values.to_numpy().view(np.uint64)[vocab_indices]
        )

    @staticmethod
    def pack(docs: pa.RecordBatch) -> pa.RecordBatch:
        """Serialize documents into one row, storing tokens as compressed indices into a per-block vocabulary."""
        chunks = [
            Words.of(pc.ascii_lower(docs["text"][rows]))
            for rows in iter_slices(docs["text"])
        ]
        lengths = np.concatenate([words.counts + 1 for words in chunks])
        tokens = np.concatenate(
            [np.insert(words.hashes, words.bounds[1:], _END) for words in chunks]
        )
        encoded = pa.array(tokens.view(np.int64)).dictionary_encode()
        byte_planes = (
            encoded.indices.to_numpy()
            .astype("<i4")
            .view(np.uint8)
            .reshape(-1, 4)
            .T.tobytes()
        )
        list_cols = dict(
            doc_ids=docs["doc_id"],
            trains=docs["trains"],
            lengths=lengths,
            vocabulary=encoded.dictionary,
        )
        return pa.record_batch(
            {
                "deleted": docs["deleted"][:1],
                **{
                    name: pa.ListArray.from_arrays([0, len(values)], values)
                    for name, values in list_cols.items()
                },
                "tokens": [pa.compress(byte_planes, "zstd", asbytes=True)],
                "n_tokens": [lengths.sum()],
                "n_train_tokens": [
                    lengths @ docs["trains"].to_numpy(zero_copy_only=False)
                ],
            }
        )

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token within each document, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def ngrams(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each token, for n = 1, 2 and so on."""
        keys = self.tokens
        while True:
            yield keys
            keys = splitmix64(self.previous(keys, _BEGIN)) + self.tokens

    def training_counts(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes of one order and their counts in the block's training documents."""
        keys = next(islice(self.ngrams(), order - 1, None))
        sort_idx, is_first = _sort_and_group_keys(keys)
        is_train = np.repeat(self.trains, self.lengths)[sort_idx]
        return keys[sort_idx[is_first]], np.add.reduceat(
            is_train, np.flatnonzero(is_first), dtype=np.int32
        )

    def counts(
        self, responses: pa.Table, column: str, n_tokens: int, n_docs: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the per-token n-gram counts and context counts for each order.

        Every word is followed by a token, so the context count equals the count of the preceding (n-1)-gram.
        """
        context_counts = np.full(len(self.tokens), n_tokens)
        for order, keys in zip(
            range(1, pc.max(responses["order"]).as_py() + 1), self.ngrams()
        ):
            order_responses = responses.filter(
                pc.equal(responses["order"], order)
            ).sort_by("shard")
            counts = _look_up(keys, b"".join(order_responses[column].to_pylist()))
            yield counts, context_counts
            context_counts = self.previous(counts, n_docs)


def _sort_and_group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys`` and a mask of each key's first occurrence in sorted order."""
    sort_idx = np.argsort(keys)
    sorted_keys = keys[sort_idx]
    return sort_idx, np.append(True, sorted_keys[1:] != sorted_keys[:-1])


def _look_up(keys: np.ndarray, encoded_counts: bytes) -> np.ndarray:
    """Return each key's count, given varint-encoded counts for the distinct keys in ascending key order."""
    sort_idx, is_first = _sort_and_group_keys(keys)
    group_ids = np.empty(len(keys), np.int32)
    group_ids[sort_idx] = np.cumsum(is_first, dtype=np.int32) - 1
    del sort_idx
    return decode_varints(encoded_counts)[group_ids]


@dataclass(frozen=True)
class CorpusTotals:
    n_docs: int
    n_tokens: int


@dataclass(frozen=True)
class CountedCorpus:
    """Materialized blocks and their count responses. ``kept`` holds the training totals excluding deleted documents."""

    blocks: DataFrame
    replies: DataFrame
    train: CorpusTotals
    kept: CorpusTotals
    n_words: int

    @classmethod
    def of(cls, docs: DataFrame, order: int) -> "CountedCorpus":
        """Count n-grams up to ``order`` in rows of ``doc_id, text, trains, deleted``, where ``trains`` is true."""
        blocks = materialize_to_parquet(
            docs.mapInArrow(_pack_blocks, _BLOCKS_SCHEMA).withColumn(
                "block", F.monotonically_increasing_id()
            )
        )
        train_sizes = (F.size(F.array_remove("trains", False)), F.col("n_train_tokens"))
        sum_cols = [
            F.col("n_tokens"),
            *train_sizes,
            *(F.when(~F.col("deleted"), size) for size in train_sizes),
        ]
        n_tokens, *totals = blocks.agg(
            *(F.zeroifnull(F.sum(column)) for column in sum_cols)
        ).first()
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_shards = max(n_tokens // SHARD_TOKENS + 1, n_partitions)

        def compute_responses(n: int) -> DataFrame:
            requests = blocks.mapInArrow(
                partial(_build_count_requests, order=n, n_shards=n_shards),
                _REQUESTS_SCHEMA,
            )
            order_responses = requests.groupBy("shard").applyInArrow(
                _build_count_responses, _RESPONSES_SCHEMA
            )
            return materialize_to_parquet(
                order_responses, free_shuffles=True
            ).withColumn("order", F.lit(n))

        responses = [compute_responses(n) for n in range(1, order + 1)]
        n_words = responses[0].agg(F.zeroifnull(F.sum("n_distinct"))).first()[0]
        return cls(
            blocks,
            reduce(DataFrame.union, responses),
            CorpusTotals(*totals[:2]),
            CorpusTotals(*totals[2:]),
            n_words,
        )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for docs in (
            batch.filter(batch["deleted"]),
            batch.filter(pc.invert(batch["deleted"])),
        ):
            yield from (
                TokenBlock.pack(docs[rows])
                for rows in iter_slices(docs["text"], BLOCK_BYTES)
            )


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        keys, counts = TokenBlock(row).training_counts(order)
        shards, sizes = np.unique((keys >> 32) * n_shards >> 32, return_counts=True)
        yield pa.record_batch(
            {
                "shard": shards.astype(np.int64),
                "block": pa.repeat(row["block"][0], len(shards)),
                "deleted": pa.repeat(row["deleted"][0], len(shards)),
                "keys": pa.ListArray.from_arrays(
                    sizes_to_offsets(sizes), keys.view(np.int64)
                ),
                "counts": pa.ListArray.from_arrays(sizes_to_offsets(sizes), counts),
            }
        )


def _build_count_responses(requests: pa.Table) -> pa.Table:
    """Aggregate one shard's requests. The first response also holds the shard's number of distinct training n-grams."""
    sizes = pc.list_value_length(requests["keys"]).to_numpy()
    is_deleted = requests["deleted"].to_numpy()
    deleted_key_mask = np.repeat(is_deleted, sizes)
    counts = pc.list_flatten(requests["counts"]).to_numpy()
    group_ids = np.unique(
        pc.list_flatten(requests["keys"]).to_numpy(), return_inverse=True
    )[1]
    totals = np.bincount(group_ids, counts).astype(np.int64)
    retained_totals = np.bincount(group_ids, counts * ~deleted_key_mask).astype(
        np.int64
    )
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            "counts": encode_varints(totals[group_ids], sizes_to_offsets(sizes)),
            "kept_counts": encode_varints(
                retained_totals[group_ids[deleted_key_mask]],
                sizes_to_offsets(sizes * is_deleted),
            ),
            "n_distinct": np.count_nonzero(totals) * (np.arange(len(sizes)) == 0),
        }
    )
