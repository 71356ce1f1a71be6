"""Host-level quality filtering based on document failure rates, implemented entirely in Spark SQL."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsieve.functions.binding import let
from termsieve.llm.columns import WORD, digest, text_or_empty, words
from termsieve.llm.joins import skew_aware_left_join
from termsieve.plans.scratch import materialize_to_parquet

SYMBOL = "[#*$%&|<>]"
WINDOW_WORDS = 5

# Minimum and maximum prior strength, as a document pseudo-count, regardless of the variance between hosts.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the failure rate above which a host is rejected.

    ``min_words`` and ``max_repeat_percent`` are the base rules, which reject a document regardless
    of its host. All rules contribute to the host's failure rate.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 30
    mean_word_length: tuple[int, int] = (3, 10)
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def any_failed(self) -> Column:
        n_words, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        return (
            self.base_failed()
            | (100 * F.col("n_symbols") > self.max_symbols_per_100_words * n_words)
            | (
                100 * F.col("n_dup_lines")
                > self.max_duplicate_line_percent * F.col("n_lines")
            )
            | ~F.col("word_chars").between(min_length * n_words, max_length * n_words)
        )


def extract_domain(url: Column | str) -> Column:
    """Return the URL's lowercased host without ``www.``, or the input unchanged if it is not a URL."""
    return F.coalesce(
        F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", ""),
        url,
    )


def apply_host_rules(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, :func:`text_counts`, failure flags, host, host-level results and ``kept``.

    A row is kept if it passes the base rules and its host is not rejected. Null and blank texts have
    no words, so they fail; long texts are not truncated. Rows with a null host are not treated as one
    host: their rate is null and only the base rules apply. A host exactly at the threshold is accepted.
    Duplicate rows are all counted, the id may be null and other columns are ignored. Empty input
    returns an empty result.
    """
    counts_df = docs.select(
        "doc_id",
        F.inline(F.array(text_counts(text_or_empty()))),
        host.cast("string").alias("host"),
    )
    flagged_df = materialize_to_parquet(counts_df).withColumns(
        {"base_failed": rules.base_failed(), "failed": rules.any_failed()}
    )
    rates_df = host_failure_rates(flagged_df)
    lookup_df = rates_df.select(
        digest("host").alias("key"), "n_rows", "host_failure_rate"
    )
    joined_df = skew_aware_left_join(
        flagged_df.withColumn("key", digest("host")), lookup_df, "key"
    ).drop("key")
    is_rejected = F.coalesce(
        F.col("host_failure_rate") > rules.max_host_failure_rate, F.lit(False)
    )
    return joined_df.withColumns(
        {"host_rejected": is_rejected, "kept": ~F.col("base_failed") & ~is_rejected}
    )


def host_failure_rates(flagged_df: DataFrame) -> DataFrame:
    """Compute the fraction of ``failed`` rows per ``host``, shrunk towards a beta prior fitted across hosts."""
    hosts_df = materialize_to_parquet(
        flagged_df.groupBy("host").agg(
            F.count("*").alias("n_rows"), F.count_if("failed").alias("n_failed")
        )
    )
    has_host = F.col("host").isNotNull()
    mean, strength = _fit_beta_prior(hosts_df.filter(has_host))
    smoothed_rate = (F.col("n_failed") + mean * strength) / (F.col("n_rows") + strength)
    return hosts_df.withColumn("host_failure_rate", F.when(has_host, smoothed_rate))


def _fit_beta_prior(hosts_df: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength by the method of moments.

    Hosts are weighted equally so that large hosts do not dominate. The variance of the rates under
    a beta-binomial model is ``mean (1 - mean) (1/n + (1 - 1/n) / (strength + 1))``.
    """
    rate = F.col("n_failed") / F.col("n_rows")
    mean, variance, mean_inverse_size = hosts_df.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n_rows"))
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if not variance or mean_inverse_size == 1:
        return mean or 0.0, max_strength
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    return mean, max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)


def text_counts(text: Column) -> Column:
    """Return a struct of ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines``.

    Only lines containing a word are counted, and a line is a duplicate if it equals an earlier one.
    Repeated words are those covered by any five-word n-gram that occurs more than once in the text.
    """

    def build_counts(tokens: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(tokens) > WINDOW_WORDS, _count_repeated_words(tokens)
            ).otherwise(0),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    lines_with_words = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        words(text),
        lambda tokens: let(lines_with_words, lambda lines: build_counts(tokens, lines)),
    )


def _count_repeated_words(tokens: Column) -> Column:
    def find_repeat_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_entries, i - 1)["window"],
                F.get(sorted_entries, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda total, n: total + n)

    def count_repeats(ngrams: Column) -> Column:
        entries = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        has_repeats = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_repeats,
            let(let(F.sort_array(entries), find_repeat_starts), count_covered_words),
        ).otherwise(0)

    ngram_starts = F.sequence(F.lit(1), F.size(tokens) - WINDOW_WORDS + 1)
    return let(
        F.transform(
            ngram_starts,
            lambda start: F.concat_ws(" ", F.slice(tokens, start, WINDOW_WORDS)),
        ),
        count_repeats,
    )
