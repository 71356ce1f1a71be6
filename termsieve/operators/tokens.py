"""Term frequencies, tokenizer comparison and stop word statistics for a corpus."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsieve.functions.text import Tokenizer
from termsieve.sources.tables import create_small_dataframe


def explode_term_frequencies(reviews: DataFrame, tokens: Column) -> DataFrame:
    """Explode each review into one row per distinct ``term`` in ``tokens``, with its frequency ``tf``.

    Frequencies are computed as run lengths in the sorted array, which avoids a shuffle.
    """
    return (
        reviews.withColumn("ordered", F.sort_array(tokens))
        .selectExpr(
            "*",
            "filter(sequence(0, size(ordered)), i -> NOT get(ordered, i) <=> get(ordered, i - 1)) AS cuts",
        )
        # Use an outer explode: with an inner one, Spark infers a filter that recomputes the arrays.
        .selectExpr("*", "posexplode_outer(cuts) AS (run, cut)")
        .selectExpr("*", "get(ordered, cut) AS term", "get(cuts, run + 1) - cut AS tf")
        .filter("tf IS NOT NULL")
        .drop("ordered", "cuts", "run", "cut")
    )


def compare_tokenizers(
    reviews: DataFrame, tokenizers: Mapping[str, Tokenizer]
) -> DataFrame:
    """Count the tokens, distinct terms, exclusive terms and reviews without tokens for each tokenizer.

    All tokenizers share one scan and one shuffle.
    """
    token_lists = F.posexplode(
        F.array(*(tokenizer.tokens() for tokenizer in tokenizers.values()))
    )
    # A review without tokens produces a null term.
    tokens = reviews.select(token_lists.alias("tokenizer", "tokens")).select(
        "tokenizer", F.explode_outer("tokens").alias("term")
    )
    counts = [
        F.count_if(F.col("tokenizer") == index) for index in range(len(tokenizers))
    ]
    term_counts = tokens.groupBy("term").agg(
        F.array(*counts).alias("counts"),
        sum((count > 0).cast("int") for count in counts).alias("n_finders"),
    )

    is_term = F.col("term").isNotNull()
    profiles = []
    for index, name in enumerate(tokenizers):
        count = F.col("counts")[index]
        profiles.append(
            F.struct(
                F.lit(name).alias("profile"),
                F.zeroifnull(F.sum(F.when(is_term, count))).alias("n_tokens"),
                F.count_if(is_term & (count > 0)).alias("n_terms"),
                F.count_if(is_term & (count > 0) & (F.col("n_finders") == 1)).alias(
                    "n_own_terms"
                ),
                F.zeroifnull(F.sum(F.when(~is_term, count))).alias(
                    "n_docs_without_terms"
                ),
            )
        )
    return term_counts.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )


def count_stopword_hits(reviews: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count the occurrences, reviews and categories for each stop word, with zeros for unmatched words."""
    counts_by_category = (
        explode_term_frequencies(reviews, tokenizer.removed_words())
        .groupBy(F.col("term").alias("word"), "category")
        .agg(F.sum("tf").alias("n_occurrences"), F.count("*").alias("n_docs"))
    )
    all_stopwords = create_small_dataframe(
        reviews.sparkSession, zip(sorted(tokenizer.stopwords)), "word string"
    )
    return (
        counts_by_category.unionByName(all_stopwords, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.zeroifnull(F.sum("n_occurrences")).alias("n_occurrences"),
            F.zeroifnull(F.sum("n_docs")).alias("n_docs"),
            F.count("category").alias("n_categories"),
        )
    )
