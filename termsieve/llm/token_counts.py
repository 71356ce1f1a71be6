"""Token counting with a cache keyed by content digest, so the same tokenizer never encodes the same content twice."""

import hashlib
import json
import os
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from importlib.metadata import version
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from termsieve.llm.arrays import segment_sums, iter_slices
from termsieve.llm.columns import digest, text_or_empty
from termsieve.llm.joins import skew_aware_left_join
from termsieve.plans.joins import split_by_bloom_filter
from termsieve.plans.scratch import materialize_to_parquet
from termsieve.sources.files import FileSystemClient

_ENTRIES = "content_digest binary, n_tokens bigint"

# A byte-level tokenizer treats a run of letters and its leading space as one word. These Latin, Greek and
# Cyrillic ranges are letters in any Unicode version; all other characters are left to the tokenizer to classify.
_LETTER_RANGES = ("AZ", "az", "ÀÖ", "Øö", "øɏ", "ΎΡ", "Σώ", "Ѐҁ")
_LETTERS = "".join(
    chr(code)
    for first, last in _LETTER_RANGES
    for code in range(ord(first), ord(last) + 1)
)
_MAX_KNOWN_PIECES = 500_000
_PIECES_PER_CALL = 2_000

TokenCounter = Callable[[pa.Array], Sequence[int]]


@dataclass(frozen=True)
class Vocabulary:
    """The content of a tokenizer file, and the library that reads it."""

    library: str
    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a ``.json`` or ``.model`` file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(os.environ["TOKENIZER_DIR"] if folder is None else folder, name)
        libraries = {".json": "tokenizers", ".model": "sentencepiece"}
        if path.suffix not in libraries:
            raise ValueError(f"{name} is neither a .json nor a .model file")
        return cls(libraries[path.suffix], path.read_bytes())

    @property
    def version_digest(self) -> str:
        """SHA-256 digest of the library name, library version and tokenizer file content."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)} ".encode() + self.content
        ).hexdigest()


@dataclass(frozen=True)
class CountCache:
    """Parquet cache of token counts under ``folder``, partitioned by tokenizer version.

    The cache is append-only. Concurrent runs may write duplicate entries, which is harmless.
    """

    folder: str
    vocabulary: Vocabulary

    @property
    def _path(self) -> str:
        return f"{self.folder}/tokenizer={self.vocabulary.version_digest}"

    def entries(self, spark: SparkSession) -> DataFrame:
        if FileSystemClient(spark).last_match(self._path, "part-*") is None:
            return spark.createDataFrame([], _ENTRIES).limit(0)
        return spark.read.schema(_ENTRIES).parquet(self._path)

    def add(self, contents_df: DataFrame) -> None:
        """Encode rows of ``content_digest, content`` and append their token counts to the cache."""
        library = self.vocabulary.library
        vocab_bc = contents_df.sparkSession.sparkContext.broadcast(
            self.vocabulary.content
        )

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counter = (
                _load_json_counter(vocab_bc.value)
                if library == "tokenizers"
                else _load_sentencepiece_counter(vocab_bc.value)
            )
            for batch in batches:
                for sub_batch in (
                    batch[row_slice] for row_slice in iter_slices(batch["content"])
                ):
                    n_tokens = pa.array(counter(sub_batch["content"]), pa.int64())
                    yield sub_batch.select(["content_digest"]).append_column(
                        "n_tokens", n_tokens
                    )

        contents_df.mapInArrow(encode, _ENTRIES).write.mode("append").parquet(
            self._path
        )


def count_tokens(
    docs_df: DataFrame,
    cache: CountCache,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for every row, encoding only distinct contents missing from the cache.

    The content that is hashed, measured and encoded is the full text after ``normalise``, with null
    treated as an empty string. No special tokens, truncation or padding are applied. Duplicate rows
    and rows with null ids are preserved, other columns are ignored, and empty input gives an empty
    result. A Bloom filter keeps cached texts out of the shuffle.
    """
    contents_df = docs_df.select("doc_id", normalise(text_or_empty()).alias("content"))
    contents_df = contents_df.withColumn("content_digest", digest("content"))
    doc_digests_df = materialize_to_parquet(
        contents_df.select(
            "doc_id",
            "content_digest",
            F.octet_length("content").cast("bigint").alias("n_bytes"),
        )
    )
    digest_counts_df = doc_digests_df.groupBy("content_digest").agg(
        F.count("*").alias("n_rows")
    )

    misses_df = materialize_to_parquet(
        digest_counts_df.join(
            cache.entries(docs_df.sparkSession), "content_digest", "anti"
        ).select("content_digest")
    )
    if n_misses := misses_df.count():
        # Texts are deduplicated map-side before their only shuffle, which the exact join then reuses.
        candidates_df, _ = split_by_bloom_filter(
            contents_df.drop("doc_id"), F.col("content_digest"), misses_df, n_misses
        )
        cache.add(
            candidates_df.dropDuplicates(["content_digest"]).join(
                misses_df.hint("merge"), "content_digest", "semi"
            )
        )

    cached_counts_df = (
        cache.entries(docs_df.sparkSession)
        .groupBy("content_digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    token_counts_df = materialize_to_parquet(
        digest_counts_df.join(cached_counts_df, "content_digest")
    )
    return skew_aware_left_join(
        doc_digests_df, token_counts_df, "content_digest"
    ).select("doc_id", "n_bytes", "n_tokens")


def _load_sentencepiece_counter(model_bytes: bytes) -> TokenCounter:
    model = SentencePieceProcessor(model_proto=model_bytes)
    return lambda texts: [
        len(ids) for ids in model.encode(texts.to_pylist(), num_threads=1)
    ]


def _load_json_counter(json_bytes: bytes) -> TokenCounter:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(json_bytes)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count_batch_tokens(texts: pa.Array) -> list[int]:
        return [
            len(encoding)
            for encoding in tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]

    config = json.loads(json_bytes)
    if not _splits_before_spaces(config):
        return count_batch_tokens
    # An added token that starts with a letter can match mid-word, which only the full tokenizer detects.
    if any(token["content"][:1].isalpha() for token in config.get("added_tokens", ())):
        return _make_chunked_counter(_memoize_counter(count_batch_tokens, {}))
    return _make_chunked_counter(_make_word_counter(tokenizer, count_batch_tokens))


def _splits_before_spaces(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain_token = (
        not (
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
        )
        for token in config.get("added_tokens", ())
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return (
        is_byte_level
        and not pre_tokenizer["add_prefix_space"]
        and not config.get("normalizer")
        and all(is_plain_token)
    )


def _make_chunked_counter(counter: TokenCounter) -> TokenCounter:
    """Build a counter that sums per-chunk counts, to avoid re-encoding common chunks or encoding long texts at once."""

    def count_text_tokens(texts: pa.Array) -> np.ndarray:
        chunks, offsets = _split_texts_before_spaces(texts)
        dict_encoded = chunks.dictionary_encode()
        return segment_sums(
            np.take(counter(dict_encoded.dictionary), dict_encoded.indices), offsets
        )

    return count_text_tokens


def _split_texts_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that follows a non-whitespace character. Return the chunks and per-text offsets.

    Tokens of a byte-level tokenizer never cross these split points.
    """
    split = pc.split_pattern(texts.cast(pa.string()), " ")
    parts = split.flatten()
    text_offsets = split.offsets.to_numpy()
    ends_in_space = pc.utf8_is_space(pc.utf8_slice_codeunits(parts, -1))
    merges_with_next = pc.or_(ends_in_space, pc.equal(parts, "")).to_numpy(
        zero_copy_only=False
    )
    is_text_start = np.zeros(len(parts) + 1, bool)
    is_text_start[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_text_start | np.append(True, ~merges_with_next))
    prefixed_parts = pc.if_else(
        is_text_start[:-1], parts, pc.binary_replace_slice(parts, 0, 0, " ")
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(chunk_offsets, prefixed_parts), ""
    ), np.searchsorted(chunk_offsets, text_offsets)


def _make_word_counter(tokenizer: Tokenizer, counter: TokenCounter) -> TokenCounter:
    """Build a counter that encodes alphabetic words separately from their trailing punctuation.

    These words need no further pre-tokenization, so they go directly to the tokenizer's model.
    """
    model = tokenizer.model
    to_byte_level = normalizers.ByteLevel().normalize_str

    def count_word_tokens(words: pa.Array) -> list[int]:
        lines = to_byte_level("\n".join(words.to_numpy(zero_copy_only=False)))
        return [
            len(model.tokenize(word)) if word else 0
            for word in lines.split(to_byte_level("\n"))
        ]

    cache: dict[str, int] = {}
    word_counter = _memoize_counter(count_word_tokens, cache)
    remainder_counter = _memoize_counter(counter, cache)

    def count_chunk_tokens(chunks: pa.Array) -> np.ndarray:
        words = pc.ascii_rtrim(chunks, string.punctuation)
        is_alphabetic = pc.match_substring_regex(words, f"^ ?[{_LETTERS}]+$")
        remainders = pc.if_else(
            is_alphabetic, pc.utf8_ltrim(chunks, f" {_LETTERS}"), chunks
        )
        return word_counter(pc.if_else(is_alphabetic, words, "")) + remainder_counter(
            remainders
        )

    return count_chunk_tokens


def _memoize_counter(counter: TokenCounter, cache: dict[str, int]) -> TokenCounter:
    """Wrap ``counter`` to encode only the chunks missing from ``cache`` and store their counts there."""

    def count_chunk_tokens(chunks: pa.Array) -> np.ndarray:
        if len(cache) > _MAX_KNOWN_PIECES:
            cache.clear()
        dict_encoded = chunks.dictionary_encode()
        unique_chunks = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(map(cache.get, unique_chunks, repeat(-1)), np.int64)
        miss_indices = np.flatnonzero(counts < 0)
        for start in range(0, len(miss_indices), _PIECES_PER_CALL):
            batch_indices = miss_indices[start : start + _PIECES_PER_CALL]
            counts[batch_indices] = counter(dict_encoded.dictionary.take(batch_indices))
        cache.update(zip(unique_chunks[miss_indices], counts[miss_indices].tolist()))
        return counts[dict_encoded.indices]

    return count_chunk_tokens
