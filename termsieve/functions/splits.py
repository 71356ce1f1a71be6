"""Deterministic splits, folds and samples based on a hash of each row's key.

A seeded ``randomSplit`` depends on the partitioning of its input. Hash-based
assignment does not: it is stable across clusters, task retries and the
insertion or deletion of other rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")


def _hash32(key_col: str, salt: str) -> Column:
    digest = F.md5(F.concat(F.lit(f"{salt}:"), F.col(key_col).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


@dataclass(frozen=True)
class SplitRule:
    """Assigns rows to splits and folds by hashing the ``key`` column; not stratified."""

    key: str = "doc_id"
    train_share: float = 0.70
    validation_share: float = 0.15
    n_folds: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.train_share <= self.train_share + self.validation_share <= 1:
            raise ValueError(
                "the shares must not be negative and must sum to at most 1"
            )
        if self.n_folds < 2:
            raise ValueError("cross-validation needs at least two folds")

    def split(self) -> Column:
        """Return the name of the row's split."""
        normalized_hash = _hash32(self.key, str(self.seed)) / 2**32
        return (
            F.when(normalized_hash < self.train_share, TRAIN)
            .when(
                normalized_hash < self.train_share + self.validation_share, VALIDATION
            )
            .otherwise(TEST)
        )

    def fold(self) -> Column:
        """Return the row's zero-based fold index, which is independent of its split."""
        return (_hash32(self.key, f"fold:{self.seed}") % self.n_folds).cast("int")

    def divide(self, reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the training rows with a ``fold`` column, and the held-out rows with a ``split`` column."""
        train = reviews.filter(self.split() == TRAIN).withColumn("fold", self.fold())
        return train, reviews.withColumn("split", self.split()).filter(
            F.col("split") != TRAIN
        )


def in_sample(key_col: str, fraction: float, seed: int = 42) -> Column:
    """Return whether a row is in a deterministic sample; smaller samples are subsets of larger ones."""
    return _hash32(key_col, f"sample:{seed}") / 2**32 < fraction
