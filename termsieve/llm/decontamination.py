"""Find and remove documents that contain an exact or near-duplicate copy of a benchmark item.

The benchmark is indexed in blocks of bounded size. Each block is broadcast and matched in a single
scan of the corpus, so no document text is shuffled.
"""

import pickle
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsieve.llm.arrays import iter_slices
from termsieve.llm.columns import digest
from termsieve.llm.edit_search import MATCHES_SCHEMA, EditSearchConfig, ItemIndex
from termsieve.llm.joins import skew_aware_left_join
from termsieve.plans.joins import anti_join_keys
from termsieve.plans.scratch import materialize_to_parquet

BLOCK_CHARACTERS = 4_000_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: EditSearchConfig = EditSearchConfig()
) -> DataFrame:
    """Return ``doc_id, contaminated, matches`` for every row, checked against an ``(item_id, text)`` benchmark.

    ``matches`` lists ``(item_id, edits)`` sorted by id. Matching ignores case and punctuation and covers
    the full text regardless of length, and every match is verified exactly. Null and empty texts on either
    side never match. Distinct items with identical text are all reported; duplicate items are reported once.
    Ids may be null, duplicate document rows are preserved and other columns are ignored. An empty corpus
    returns an empty result, and an empty benchmark flags no documents.
    """
    keyed_docs = docs.select("doc_id", _row_key().alias("key"))
    joined_df = skew_aware_left_join(
        keyed_docs,
        _find_contaminated_rows(docs, benchmark, config),
        "key",
        width=F.size("matches"),
    )
    matches = F.coalesce("matches", F.array()).alias("matches")
    return joined_df.select(
        "doc_id", F.col("matches").isNotNull().alias("contaminated"), matches
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: EditSearchConfig = EditSearchConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all columns."""
    contaminated_keys = _find_contaminated_rows(docs, benchmark, config).select("key")
    return anti_join_keys(
        docs, _row_key(), contaminated_keys, contaminated_keys.count()
    )


def _row_key() -> Column:
    """Build a null-safe join key from ``doc_id`` and ``text``, so duplicate texts with different ids get different keys."""
    return digest(
        F.concat_ws(" ", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text")
    )


def _find_contaminated_rows(
    docs: DataFrame, benchmark: DataFrame, config: EditSearchConfig
) -> DataFrame:
    """Return ``key, matches, n_rows`` for each distinct row with at least one match."""
    block_results = [
        _search_block(docs, ItemIndex(ids, texts, config))
        for ids, texts in _iter_benchmark_blocks(benchmark)
    ]
    matches = F.sort_array(F.flatten(F.collect_list("matches"))).alias("matches")
    return materialize_to_parquet(
        reduce(DataFrame.union, block_results)
        .groupBy("key")
        .agg(matches, F.max("count").alias("n_rows"))
    )


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield the benchmark items as ``(ids, texts)`` blocks. Always yields at least one block."""
    items = (
        benchmark.select(F.col("item_id").cast("bigint"), "text")
        .filter(F.col("text") != "")
        .distinct()
    )
    ids, texts, n_chars = [], [], 0
    for item_id, text in items.toLocalIterator():
        if texts and n_chars + len(text) > BLOCK_CHARACTERS:
            yield pa.array(ids, pa.int64()), pa.array(texts)
            ids, texts, n_chars = [], [], 0
        ids.append(item_id)
        texts.append(text)
        n_chars += len(text)
    yield pa.array(ids or [None], pa.int64()), pa.array(texts or [""])


def _search_block(docs: DataFrame, index: ItemIndex) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(index))

    @F.arrow_udf(MATCHES_SCHEMA)
    def find_items(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_index = pickle.loads(broadcast_index.value)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    local_index.matches(texts[row_slice])
                    for row_slice in iter_slices(texts)
                ]
            )

    # Mark the UDF as nondeterministic, or Spark would evaluate it once for the filter and again for the projection.
    docs_with_matches = docs.select(
        "doc_id", "text", find_items.asNondeterministic()("text").alias("matches")
    )
    contaminated_df = materialize_to_parquet(
        docs_with_matches.filter(F.size("matches") > 0)
        .groupBy(_row_key().alias("key"), "matches")
        .count()
    )
    broadcast_index.destroy()
    return contaminated_df
