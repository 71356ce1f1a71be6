"""Cluster near-duplicates with MinHash LSH, filtering by odd sketches and verifying on the full shingle sets.

Candidate pairs are never materialized. Instead:

1. Documents with identical shingle sets are deduplicated.
2. The most central member of each band bucket becomes its pivot. A pivot's neighbourhood is the
   union of its buckets, so every candidate pair lies within some neighbourhood.
3. Each document is compared with its best pivot only. This connects most of each near-duplicate
   cluster in linear time.
4. Within each neighbourhood, all pairs that are not yet connected are compared.

Comparisons run in tiles of bounded size, first on sketches; texts are joined only to rows that pass.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsieve.llm.arrays import map_texts
from termsieve.llm.components import connected_components
from termsieve.llm.joins import skew_aware_left_join
from termsieve.llm.odd_sketches import SIGNATURE_SCHEMA, SimilarityConfig, Tile
from termsieve.plans.joins import semi_join_keys, anti_join_keys, unique_column_name
from termsieve.plans.scratch import materialize_to_parquet

# Approximate block capacity, in shingles or in short documents.
BLOCK_SHINGLES = 500_000
BLOCK_DOCUMENTS = 1_000

# Buckets are hashed into this many slots to detect those that may be too large for a single task.
BAND_SLOTS = 50_000

_TILE = ("pivot", "first_block", "second_block")


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. Two documents share an edge
    if the Jaccard similarity of their shingle sets is at least the configured threshold.
    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is
    true if it equals ``doc_id``.

    A text shorter than the shingle size has one shingle. A null or blank text has no shingles and
    no edges. Long texts are not truncated. Rows that share an id are treated as one document, with
    the edges of all its texts. A row with a null id has a null component and is kept.
    Other columns are ignored, and empty input returns an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    hashed_df = docs.select(
        "doc_id",
        map_texts(config.signatures, "text", SIGNATURE_SCHEMA).alias("signature"),
    )
    signatures_df = materialize_to_parquet(hashed_df.select("doc_id", "signature.*"))
    representatives_df, exact_edges_df = _deduplicate_shingle_sets(signatures_df)

    neighbours_df = _find_candidate_pivots(representatives_df)
    candidates_df = materialize_to_parquet(
        neighbours_df.groupBy("doc_id").agg(
            F.max(F.struct("centrality", "pivot"))["pivot"].alias("pivot")
        )
    )
    texts_df = materialize_to_parquet(
        semi_join_keys(
            docs, F.col("doc_id"), candidates_df.select("doc_id"), candidates_df.count()
        ).distinct()
    )
    sketches_df = materialize_to_parquet(
        representatives_df.select("doc_id", "n_shingles", "sketch")
        .distinct()
        .join(candidates_df, "doc_id", "semi")
    )

    pivot_groups_df = (
        candidates_df.union(candidates_df.select("pivot", "pivot"))
        .distinct()
        .withColumn("label", F.col("doc_id"))
    )
    pivot_edges_df = _find_duplicate_edges(
        _build_tiles(
            pivot_groups_df.join(sketches_df, "doc_id"), among_outsiders=False
        ),
        texts_df,
        config,
    )
    components_df = connected_components(pivot_edges_df)

    labelled_df = _with_root(sketches_df, components_df, "label").join(
        neighbours_df.select("doc_id", "pivot"), "doc_id"
    )
    remaining_edges_df = _find_duplicate_edges(
        _build_tiles(labelled_df, among_outsiders=True), texts_df, config
    )
    components_df = connected_components(
        exact_edges_df.union(components_df).union(remaining_edges_df)
    )

    clusters_df = _with_root(
        signatures_df.select("doc_id", "n_shingles"), components_df, "component_id"
    )
    return clusters_df.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    If several rows share a kept id, the one whose text sorts last is kept. All rows with a null id are kept.
    """
    id_counts_df = (
        cluster_near_duplicates(docs, config)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids_df = materialize_to_parquet(
        id_counts_df.filter(~F.col("kept") | (F.col("count") > 1))
    )
    n_duplicate_ids, n_repeated_ids = duplicate_ids_df.agg(
        F.count("*"), F.count_if("kept")
    ).first()
    unique_df = anti_join_keys(
        docs, F.col("doc_id"), duplicate_ids_df.select("doc_id"), n_duplicate_ids
    )
    if not n_repeated_ids:
        return unique_df
    repeated_df = semi_join_keys(
        docs,
        F.col("doc_id"),
        duplicate_ids_df.filter("kept").select("doc_id"),
        n_repeated_ids,
    )
    row_number_col = unique_column_name(docs, "place")
    dedup_window = Window.partitionBy("doc_id").orderBy(
        F.desc("text"), F.to_json(F.struct("*"))
    )
    numbered_df = repeated_df.withColumn(
        row_number_col, F.row_number().over(dedup_window)
    )
    return unique_df.union(
        numbered_df.filter(F.col(row_number_col) == 1).drop(row_number_col)
    )


def _deduplicate_shingle_sets(signatures_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the signatures of the lowest-id document per shingle set, and edges from its duplicates to it."""
    valid_df = signatures_df.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    shingle_sets_df = valid_df.groupBy("set_digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
    )
    joined_df = skew_aware_left_join(
        valid_df,
        materialize_to_parquet(shingle_sets_df.filter(F.col("n_rows") > 1)),
        "set_digest",
    )
    is_duplicate = F.coalesce("first_id", "doc_id") != F.col("doc_id")
    return joined_df.filter(~is_duplicate), joined_df.filter(is_duplicate).select(
        "doc_id", "first_id"
    ).toDF("one", "other")


def _find_candidate_pivots(representatives_df: DataFrame) -> DataFrame:
    """Return ``doc_id, pivot, centrality`` for the pivots of the buckets each document shares with another.

    A pivot's centrality is the total size of its buckets, which is highest at the centre of a cluster.
    """
    bands_df = representatives_df.select("doc_id", F.explode("bands").alias("band"))
    skewed_slots_df = _find_skewed_slots(bands_df)
    members_df = _with_bucket_aggregate(
        bands_df, skewed_slots_df, "size", F.count("*")
    ).filter(F.col("size") > 1)
    members_df = members_df.distinct().withColumn(
        "centrality", F.sum("size").over(Window.partitionBy("doc_id"))
    )
    members_df = materialize_to_parquet(members_df.drop("size"))
    pivots_df = _with_bucket_aggregate(
        members_df,
        skewed_slots_df,
        "best",
        F.max(F.struct("centrality", F.col("doc_id").alias("pivot"))),
    )
    return materialize_to_parquet(pivots_df.select("doc_id", "best.*").distinct())


def _band_slot() -> Column:
    return F.pmod("band", F.lit(BAND_SLOTS))


def _find_skewed_slots(bands_df: DataFrame) -> DataFrame:
    """Return the slots whose row count exceeds both twice the mean and ``BLOCK_DOCUMENTS``.

    Only these slots can contain a bucket above that threshold.
    """
    slot_counts_df = materialize_to_parquet(
        bands_df.groupBy(_band_slot().alias("slot")).count()
    )
    mean_count = (
        slot_counts_df.agg(F.zeroifnull(F.sum("count"))).first()[0] / BAND_SLOTS
    )
    return slot_counts_df.filter(
        F.col("count") > max(2 * mean_count, BLOCK_DOCUMENTS)
    ).select("slot")


def _with_bucket_aggregate(
    rows: DataFrame, skewed_slots_df: DataFrame, name: str, aggregate: Column
) -> DataFrame:
    """Add a column ``name`` holding ``aggregate`` over all rows with the same ``band``.

    Unskewed buckets use a window with one shuffle. Buckets in skewed slots use partial aggregation and are joined back.
    """
    unskewed_df = anti_join_keys(rows, _band_slot(), skewed_slots_df, BAND_SLOTS)
    skewed_df = semi_join_keys(rows, _band_slot(), skewed_slots_df, BAND_SLOTS)
    bucket_stats_df = materialize_to_parquet(
        skewed_df.groupBy("band").agg(
            aggregate.alias(name), F.count("*").alias("n_rows")
        )
    )
    windowed_df = unskewed_df.withColumn(
        name, aggregate.over(Window.partitionBy("band"))
    )
    return windowed_df.unionByName(
        skew_aware_left_join(skewed_df, bucket_stats_df, "band")
    )


def _build_tiles(members_df: DataFrame, among_outsiders: bool) -> DataFrame:
    """Hash-partition each pivot's members into blocks, and replicate each block for every block it is compared with.

    The label with the most members is the core, whose blocks need not be compared with each other.
    Non-core blocks are numbered first, and are compared with each other only if ``among_outsiders`` is true.
    """
    members_df = materialize_to_parquet(members_df)
    load = F.col("n_shingles") / BLOCK_SHINGLES + 1 / BLOCK_DOCUMENTS
    label_stats_df = members_df.groupBy("pivot", "label").agg(
        F.count("*").alias("n_rows"), F.sum(load).alias("load")
    )
    sort_key = F.struct(
        "n_rows", (F.col("label") == F.col("pivot")).alias("is_pivot"), "label", "load"
    )
    pivot_stats_df = label_stats_df.groupBy("pivot").agg(
        F.max(sort_key).alias("core"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("load").alias("load"),
    )
    layouts_df = pivot_stats_df.select(
        "pivot",
        "n_rows",
        F.col("core.label").alias("core"),
        F.ceil("core.load").alias("n_inner"),
        F.ceil(F.col("load") - F.col("core.load")).alias("n_outer"),
    )
    n_core_blocks = F.col("n_inner")
    n_non_core_blocks = F.col("n_outer")
    in_core = F.col("label") == F.col("core")

    def hash_to_block(n_blocks: Column) -> Column:
        return F.pmod(F.xxhash64("doc_id"), n_blocks)

    targets_for_core = F.sequence(F.lit(0), n_non_core_blocks - 1)
    targets_for_non_core = F.sequence(
        F.lit(0) if among_outsiders else n_non_core_blocks,
        n_non_core_blocks + n_core_blocks - 1,
    )
    tiles_df = skew_aware_left_join(
        members_df, materialize_to_parquet(layouts_df), "pivot"
    ).filter(n_non_core_blocks > 0)
    tiles_df = tiles_df.withColumn(
        "block",
        F.when(in_core, n_non_core_blocks + hash_to_block(n_core_blocks)).otherwise(
            hash_to_block(n_non_core_blocks)
        ),
    )
    tiles_df = tiles_df.withColumn(
        "met",
        F.explode(F.when(in_core, targets_for_core).otherwise(targets_for_non_core)),
    )
    first_block = F.least("block", "met").alias("first_block")
    second_block = F.greatest("block", "met").alias("second_block")
    return tiles_df.select(
        "pivot", first_block, second_block, "block", "doc_id", "label", "sketch"
    )


def _find_duplicate_edges(
    tiles_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    candidates_df = tiles_df.groupBy(*_TILE).applyInArrow(
        lambda rows: Tile(rows, config).promising_rows(), tiles_df.schema
    )
    tiles_with_texts = candidates_df.join(texts_df, "doc_id").groupBy(*_TILE)
    return tiles_with_texts.applyInArrow(
        lambda rows: Tile(rows, config).links(), "one bigint, other bigint"
    )


def _with_root(rows: DataFrame, components_df: DataFrame, name: str) -> DataFrame:
    return rows.join(components_df.toDF("doc_id", name), "doc_id", "left").withColumn(
        name, F.coalesce(name, "doc_id")
    )
