"""Build the dictionary of top terms, along with related reports and summary statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsieve.functions.text import ANY_TERM, Tokenizer, format_decimals
from termsieve.operators.corpus import is_rankable
from termsieve.operators.ranking import TOP_TERMS, TermRanking
from termsieve.operators.tokens import explode_term_frequencies
from termsieve.plans.joins import broadcast_if_small
from termsieve.plans.ordering import add_row_numbers
from termsieve.plans.scratch import materialize, materialize_to_parquet
from termsieve.sources.tables import create_small_dataframe

# Reports with up to this many scored terms are numbered in a single task. Larger ones are range-partitioned.
SHORT_REPORT_TERMS = 100_000


def merge_top_terms(top_terms: DataFrame) -> DataFrame:
    """Deduplicate top terms across categories into ``(term_no, term, n_lists, best_chi2)`` in code-point order."""
    terms = top_terms.groupBy("term").agg(
        F.count("*").alias("n_lists"), F.max("chi2").alias("best_chi2")
    )
    numbered = add_row_numbers(terms, ["term"], "term_no", start=1)
    return numbered.select(F.col("term_no").cast("int"), *terms.columns)


def build_report_lines(ranking: TermRanking, k: int = TOP_TERMS) -> DataFrame:
    """Build the text report as ``(line_no, line, n_terms)``.

    Each category gets a line ``name term:score ...``, even if it has no terms. The last
    line is the dictionary.
    """
    # Emit each top term twice: for its category's line and for the dictionary line (null category).
    scored_term = F.concat("term", F.lit(":"), format_decimals(F.col("chi2"), 6))
    stacked_entries = F.stack(
        F.lit(2), "category", "term_rank", scored_term, F.lit(None), F.lit(0), "term"
    )
    entries = ranking.top_terms(k).select(
        stacked_entries.alias("category", "place", "entry")
    )
    dictionary_line = create_small_dataframe(
        entries.sparkSession, [(None,)], "category string"
    )
    sorted_entries = F.array_compact(
        F.sort_array(F.collect_set(F.struct("place", "entry")))["entry"]
    )
    lines = (
        ranking.sizes.select("category")
        .union(dictionary_line)
        .unionByName(entries, allowMissingColumns=True)
        .groupBy("category")
        .agg(sorted_entries.alias("entries"))
        .select(
            "category",
            F.concat_ws(" ", "category", "entries").alias("line"),
            F.size("entries").alias("n_terms"),
        )
    )
    sort_order = F.asc_nulls_last("category")
    if ranking.n_categories * k <= SHORT_REPORT_TERMS:
        lines = materialize(
            lines.withColumn("line_no", F.row_number().over(Window.orderBy(sort_order)))
        )
    else:
        lines = add_row_numbers(lines, [sort_order], "line_no", start=1)
    return lines.select(F.col("line_no").cast("int"), "line", "n_terms")


def measure_coverage(
    reviews: DataFrame, tokenizer: Tokenizer, k: int = TOP_TERMS
) -> DataFrame:
    """Count, per category, the reviews containing one of its own top terms and those containing any top term.

    Reviews must have a unique ``doc_id``.
    """
    ranking = TermRanking.of(reviews, tokenizer)
    top_terms = materialize(
        ranking.top_terms(k).select("category", "term", F.lit(True).alias("own"))
    )
    max_top_terms = ranking.n_categories * k
    coverage = (
        reviews.filter(is_rankable())
        .select(
            "doc_id",
            "category",
            F.explode(F.array_distinct(tokenizer.words())).alias("term"),
        )
        .join(
            broadcast_if_small(top_terms.select("term"), max_top_terms),
            "term",
            "left_semi",
        )
        .join(
            broadcast_if_small(top_terms, max_top_terms), ["category", "term"], "left"
        )
        .groupBy("category", "doc_id")
        .agg(F.bool_or("own").alias("own"))
        .groupBy("category")
        .agg(F.count_if("own").alias("n_with_own"), F.count("*").alias("n_with_any"))
    )
    sizes = ranking.sizes.withColumnRenamed("category_docs", "n_docs")
    return sizes.join(coverage, "category", "left").fillna(0)


def summarize_corpus(
    reviews: DataFrame, tokenizer: Tokenizer, k: int = TOP_TERMS
) -> DataFrame:
    """Return one row of exact corpus statistics for term ranking, computed in a single scan."""
    tokenized = reviews.filter(is_rankable()).withColumn("tokens", tokenizer.tokens())
    # Reviews without terms get the ANY_TERM sentinel twice, so its total minus n_docs counts those reviews.
    sentinels = F.array_repeat(
        F.lit(ANY_TERM), F.when(F.size("tokens") == 0, 2).otherwise(1)
    )
    counts = materialize_to_parquet(
        explode_term_frequencies(tokenized, F.concat("tokens", sentinels))
        .groupBy("category", "term")
        .agg(F.count("*").alias("n_docs"), F.sum("tf").alias("total"))
    )
    ranking = TermRanking(counts)
    is_term = F.col("term") != ANY_TERM
    term_totals = counts.groupBy("term").agg(
        F.sum("total").alias("total"), F.count("*").alias("n_pairs")
    )
    return term_totals.agg(
        F.lit(ranking.n_docs).cast("bigint").alias("n_docs"),
        F.zeroifnull(F.sum(F.when(~is_term, F.col("total") - ranking.n_docs))).alias(
            "n_docs_without_terms"
        ),
        F.lit(ranking.n_categories).cast("bigint").alias("n_categories"),
        F.lit(len(tokenizer.stopwords)).cast("bigint").alias("n_stopwords"),
        F.zeroifnull(F.sum(F.when(is_term, F.col("total")))).alias("n_tokens"),
        F.count_if(is_term).alias("n_terms"),
        F.zeroifnull(F.sum(F.when(is_term, F.col("n_pairs")))).alias("n_pairs"),
    ).withColumn(
        "n_dictionary_terms",
        ranking.top_terms(k).select(F.count_distinct("term")).scalar(),
    )
