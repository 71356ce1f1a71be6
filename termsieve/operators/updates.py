"""Incrementally update a corpus and its term counts from a change feed of new and edited reviews.

A feed has ``event_id``, ``doc_id``, ``category``, ``review_text`` and ``changed_at``. A
review's latest version has the greatest ``changed_at`` (null is oldest), then the highest
``event_id``. Reviews in the initial corpus have neither, so any feed version supersedes them.

A merge appends only newer versions and never rewrites the stored corpus. Merges are idempotent:
replaying a feed, splitting it into batches or applying it out of order produces the same state.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.functions.text import Tokenizer
from termsieve.operators.corpus import is_rankable
from termsieve.operators.ranking import presence_counts
from termsieve.plans.joins import semi_join_keys, anti_join_keys
from termsieve.plans.ordering import top_k_per_group
from termsieve.plans.scratch import materialize
from termsieve.sources.outputs import TransactionalTableStore
from termsieve.sources.tables import create_small_dataframe

REVIEW_COLUMNS = ("doc_id", "category", "review_text")
VERSION_COLUMNS = (*REVIEW_COLUMNS, "event_id", "changed_at")

# Compact the appended count deltas once there are more than this many.
MAX_PIECES = 32


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each review."""
    order = [F.desc_nulls_last("changed_at"), F.desc_nulls_last("event_id")]
    return top_k_per_group(
        versions.select(*VERSION_COLUMNS), ["doc_id"], order, 1, "age"
    ).drop("age")


def to_initial_versions(reviews: DataFrame) -> DataFrame:
    """Convert reviews to initial versions, whose null ``event_id`` and ``changed_at`` sort as oldest."""
    null_version_cols = (
        "bigint(NULL) AS event_id",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
    )
    return reviews.selectExpr(*REVIEW_COLUMNS, *null_version_cols)


def upsert_versions(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest versions from the materialized ``updates`` table into ``base``."""
    unchanged = anti_join_keys(
        base, F.col("doc_id"), updates.select("doc_id"), updates.count()
    )
    return unchanged.unionByName(get_latest_versions(updates))


def apply_feed(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the corpus with a change feed applied, without persisting the result."""
    return upsert_versions(
        to_initial_versions(stored), materialize(get_latest_versions(feed))
    )


def detect_changes(existing: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the feed versions that supersede all ``existing`` ones, as ``new`` and ``old`` structs.

    ``old`` is null for a newly inserted review. Regardless of feed size, this avoids shuffling
    the versions of reviews that are not in the feed.
    """

    def to_version_struct(versions: DataFrame, struct_col: str) -> DataFrame:
        return versions.select("doc_id", F.struct(*VERSION_COLUMNS).alias(struct_col))

    def version_sort_key(struct_col: str) -> Column:
        return F.struct(f"{struct_col}.changed_at", f"{struct_col}.event_id")

    incoming = materialize(get_latest_versions(feed))
    matched = get_latest_versions(
        semi_join_keys(
            existing, F.col("doc_id"), incoming.select("doc_id"), incoming.count()
        )
    )
    return (
        to_version_struct(incoming, "new")
        .join(to_version_struct(matched, "old"), "doc_id", "left")
        .filter(version_sort_key("new") > version_sort_key("old"))
    )


class ReviewTable:
    """A persistent review table that supports upserts."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = TransactionalTableStore(spark, path)

    def load(self, reviews: DataFrame) -> None:
        """Overwrite the table with the given reviews."""
        self._rewrite(to_initial_versions(reviews))

    def merge(self, feed: DataFrame) -> None:
        """Append the feed's newer versions. Initial versions can never supersede them, so are not read."""
        existing = self._folder.read("base").filter(F.col("event_id").isNotNull())
        if "versions" in self._folder:
            existing = existing.unionByName(self._folder.read("versions"))
        self._folder.commit(
            append={"versions": detect_changes(existing, feed).select("new.*")}
        )

    def compact(self) -> None:
        """Compact the appended versions into the base table, so that reads are a plain scan again."""
        self._rewrite(self._current())

    def read(self) -> DataFrame:
        """Return the current reviews, with ``event_id`` set for versions that came from a feed."""
        return self._current().drop("changed_at")

    def _current(self) -> DataFrame:
        base = self._folder.read("base")
        return (
            upsert_versions(base, self._folder.read("versions"))
            if "versions" in self._folder
            else base
        )

    def _rewrite(self, versions: DataFrame) -> None:
        self._folder.commit(replace={"base": versions}, forget=["versions"])


class TermCountTable:
    """Persistent presence counts, updated incrementally by tokenizing only the reviews a feed changes.

    ``stored`` is the initial corpus, before any feed, and must be the same in every run. Its
    counts are computed when the table is first opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tokenizer: Tokenizer,
        stored: DataFrame | None = None,
    ):
        if stored is None:
            stored = create_small_dataframe(
                spark, [], "doc_id bigint, category string, review_text string"
            )
        self._stored = to_initial_versions(stored)
        self._tokenizer = tokenizer
        self._folder = TransactionalTableStore(spark, path)
        if "counts" not in self._folder:
            counts = presence_counts(self._stored.filter(is_rankable()), tokenizer)
            self._folder.commit(
                replace={"counts": counts}, notes={"tokenizer": tokenizer.to_dict()}
            )
        elif Tokenizer.from_dict(self._folder.notes["tokenizer"]) != tokenizer:
            raise ValueError(
                f"the counts in {path} were made with another tokenizer or stop list"
            )

    def merge(self, feed: DataFrame) -> None:
        """Retract the counts of superseded versions and add the counts of new ones.

        Versions and counts are committed atomically, so a rerun does not double count.
        """
        store, existing = self._folder, self._stored
        if "versions" in store:
            existing = existing.unionByName(store.read("versions"))
        changes = materialize(detect_changes(existing, feed))
        signed_versions = F.stack(F.lit(2), "new", F.lit(1), "old", F.lit(-1)).alias(
            "version", "sign"
        )
        reviews = (
            changes.select(signed_versions)
            .select("version.*", "sign")
            .filter(is_rankable())
        )
        deltas = presence_counts(reviews, self._tokenizer, weight=F.col("sign")).filter(
            F.col("n_docs") != 0
        )
        store.commit(append={"versions": changes.select("new.*"), "counts": deltas})
        if len(store.paths("counts")) > MAX_PIECES:
            versions = get_latest_versions(store.read("versions"))
            store.commit(replace={"versions": versions, "counts": self.read()})

    def read(self) -> DataFrame:
        """Return the current counts, equal to :func:`presence_counts` of the current corpus."""
        counts = (
            self._folder.read("counts")
            .groupBy("category", "term")
            .agg(F.sum("n_docs").alias("n_docs"))
        )
        return counts.filter(F.col("n_docs") != 0)
