"""Queries that run each operator with production settings on all documents in a dataset directory.

Where some output columns can be expressed in SQL, the constant after the query holds the DuckDB equivalent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.llm.columns import in_fold
from termsieve.llm.decontamination import find_contamination
from termsieve.llm.host_rules import extract_domain, apply_host_rules
from termsieve.llm.language_id import LanguageMixture
from termsieve.llm.language_model import InterpolatedModel
from termsieve.llm.mixing import Mix, round_robin_weights
from termsieve.llm.near_duplicates import cluster_near_duplicates
from termsieve.llm.odd_sketches import SimilarityConfig
from termsieve.llm.personal_data import SpanModel
from termsieve.llm.quality_model import QualityModel, text_statistics
from termsieve.llm.span_candidates import PII_TYPES
from termsieve.llm.span_examples import generate_synthetic_examples
from termsieve.llm.tables import read_documents, read_table
from termsieve.llm.token_counts import CountCache, Vocabulary, count_tokens
from termsieve.llm.toxicity import THRESHOLD, ToxicityModel
from termsieve.plans.scratch import new_scratch_path, materialize_to_parquet

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS = _WORDS.replace(
    "text",
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
)


def _label_is_held_out() -> Column:
    return in_fold(3, 1)


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the classifiers' training split (two thirds of the labels)."""
    return read_table(spark, sf_dir, "labels").filter(~_label_is_held_out())


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        _label_is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.8 on word bigrams."""
    return cluster_near_duplicates(
        read_documents(spark, sf_dir), SimilarityConfig(shingle_words=2, threshold=0.8)
    )


NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, words[i : i + 1] AS shingle
    FROM worded, unnest(range(1, greatest(len(words), 2))) AS firsts(i) WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 80 * (x.n + y.n - common.n)
),
reach AS (SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strict PII spans, plus all detected spans as a string."""

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_strict_spans(pii_type: str) -> Column:
        return (
            F.size(F.filter("strict_spans", lambda span: span["kind"] == pii_type))
            .cast("bigint")
            .alias(f"n_{pii_type}")
        )

    spans_df = SpanModel.fit(generate_synthetic_examples(spark)).find(
        read_documents(spark, sf_dir)
    )
    strict_digest = F.sha2(format_spans("strict_spans"), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_strict_spans, PII_TYPES),
        strict_digest,
        format_spans("spans").alias("spans"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on six sevenths of the corpus."""
    model = InterpolatedModel.fit(read_documents(spark, sf_dir), trains=~in_fold(7, 2))
    return model.scores().select(
        "doc_id",
        (~F.col("trains")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.corpus.train.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out, unnest(list_append({_LOWER_WORDS}, ' ')) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n
"""


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its predicted label at a threshold of 0.7."""
    docs = read_documents(spark, sf_dir)
    return _to_predictions(
        ToxicityModel.fit(docs, training_labels(spark, sf_dir)).score(docs), THRESHOLD
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's primary language and language mixture, training on three quarters of the corpus."""
    docs = read_documents(spark, sf_dir).withColumn("held_out", in_fold(4, 2))
    predictions = LanguageMixture.fit(docs.filter(~F.col("held_out"))).predict(docs)
    shares = F.transform(
        "languages",
        lambda entry: F.format_string("%s:%.3f", entry["lang"], entry["share"]),
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.array_join(shares, ",").alias("languages"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix with round-robin source weights of 5, 2, 1."""
    allocation = Mix.of(
        read_documents(spark, sf_dir), round_robin_weights(SOURCE_WEIGHTS)
    ).allocation()
    allocated_words = (F.col("size") * F.col("copies")).alias("taken")
    return allocation.select(
        "doc_id", "size", "source_size", "target", allocated_words, "copies"
    )


SOURCE_SIZES_SQL = f"""
SELECT doc_id, len({_WORDS}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size FROM documents
"""


def host_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality rule counts and whether the document and its source pass the rules."""
    results_df = apply_host_rules(
        read_documents(spark, sf_dir), extract_domain("source")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "host_failure_rate"
    )


TEXT_COUNTS_SQL = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS} AS words,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM parts),
windows AS (
    SELECT doc_id, i, list(word) OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM tokens
),
repeats AS (SELECT doc_id, i FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (SELECT doc_id, count(DISTINCT i + step) AS n FROM repeats, range(5) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item with up to 20% of its words edited; list matches as ``item:edits``."""
    contamination_df = find_contamination(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    formatted_matches = F.transform(
        "matches", lambda match: F.concat_ws(":", match["item_id"], match["edits"])
    )
    return contamination_df.withColumn("matches", F.array_join(formatted_matches, ","))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label at a threshold of 0.5."""
    statistics_df = materialize_to_parquet(
        read_documents(spark, sf_dir).select(
            "doc_id", text_statistics().alias("statistics")
        )
    )
    labels = training_labels(spark, sf_dir).select(
        "doc_id", F.col("quality").alias("label")
    )
    model = QualityModel.fit(statistics_df.join(labels, "doc_id"))
    return _to_predictions(model.score(statistics_df, F.col("statistics")), 0.5)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, starting with an empty cache."""
    cache = CountCache(
        new_scratch_path(spark, "token-counts"), Vocabulary.read(TOKENIZER)
    )
    return count_tokens(read_documents(spark, sf_dir), cache).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT
    )
