"""Review filters for each job, and review counts by category and split."""

from collections import Counter, defaultdict
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsieve.functions.splits import SPLITS
from termsieve.functions.statistics import safe_divide
from termsieve.plans.ordering import add_row_numbers
from termsieve.plans.scratch import materialize

# Capped because classifiers keep per-category state and send it to every task.
MAX_CATEGORIES = 100_000


def is_rankable() -> Column:
    """Match reviews with a non-empty category and text. Null text also matches, as a document with no terms."""
    return (F.col("category") != "") & (
        F.col("review_text").isNull() | (F.col("review_text") != "")
    )


def is_labelled() -> Column:
    """Match reviews with a non-null category and text, as classifiers require. Empty strings are allowed."""
    return F.col("category").isNotNull() & F.col("review_text").isNotNull()


def count_categories(reviews: DataFrame) -> DataFrame:
    """Count total, rankable and labelled reviews per category, numbering categories in code-point order."""
    sizes = (
        reviews.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_rankable()).alias("n_ranking_docs"),
            F.count_if(is_labelled()).alias("n_model_docs"),
        )
    )
    numbered = add_row_numbers(sizes, ["category"], "category_no", start=1)
    return numbered.select(
        "category", F.col("category_no").cast("int"), *sizes.columns[1:]
    )


def collect_category_sizes(
    sizes: DataFrame, part: str, n_parts: int
) -> dict[Any, Counter]:
    """Collect ``(part, category, n_docs)`` rows to the driver as category counts keyed by ``part``.

    Raises ``ValueError`` if there are too many categories for a classifier.
    """
    rows = (
        sizes.select(part, "category", "n_docs")
        .orderBy("category")
        .take(MAX_CATEGORIES * n_parts + 1)
    )
    if len(rows) > MAX_CATEGORIES * n_parts:
        raise ValueError(
            f"too many categories for a classifier: over {MAX_CATEGORIES:,}"
        )
    sizes_by_part = defaultdict(Counter)
    for part_key, category, n_docs in rows:
        sizes_by_part[part_key][category] += n_docs
    return sizes_by_part


def index_labels(reviews: DataFrame) -> DataFrame:
    """Return ``(category, label, n_docs)`` with labels assigned by descending frequency, like ``StringIndexer``."""
    sizes = reviews.groupBy("category").agg(F.count("*").alias("n_docs"))
    numbered = add_row_numbers(sizes, [F.desc("n_docs"), "category"], "label")
    return numbered.select("category", F.col("label").cast("double"), "n_docs")


def count_splits(reviews: DataFrame) -> DataFrame:
    """Count each category's reviews per ``split`` and flag categories missing from the training split."""
    split_counts = [
        F.count_if(F.col("split") == split).alias(f"n_{split}") for split in SPLITS
    ]
    sizes = materialize(reviews.groupBy("category").agg(*split_counts))
    train_total = sizes.select(F.sum("n_train")).scalar()
    return sizes.withColumns(
        {
            "train_share": safe_divide(F.col("n_train"), train_total),
            "unseen": F.col("n_train") == 0,
        }
    )
