"""Vocabulary, TF-IDF and chi-square feature selection on the stored reviews."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.functions.text import Tokenizer
from termsieve.models.coverage import vocabulary_coverage
from termsieve.models.features import FeatureModel
from termsieve.operators import selection
from termsieve.operators.vocabulary import build_vocabulary, level_counts
from termsieve.plans.concurrency import run_concurrently
from termsieve.plans.scratch import new_scratch_path
from termsieve.queries import inputs, ranking, sql
from termsieve.sources.tables import read_table

_SMALLEST_SHOWN_P_VALUE = 1e-9


def _fit_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    reviews = inputs.labelled_reviews(spark, sf_dir)
    return selection.fit_features(reviews, inputs.tuned_tokenizer(spark, sf_dir)).table


def vocabulary_idf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 5,000 most frequent terms and their IDF, with a minimum document frequency of 5."""
    counts = level_counts(
        inputs.labelled_reviews(spark, sf_dir), inputs.tuned_tokenizer(spark, sf_dir)
    )
    return build_vocabulary(counts).drop("corpus_docs")


VOCABULARY_IDF_SQL = f"WITH {sql.vocabulary_ctes()} SELECT * FROM vocabulary"


def tfidf_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the raw count and TF-IDF weight of each vocabulary term in each labelled review."""
    reviews = inputs.labelled_reviews(spark, sf_dir)
    feature_model = FeatureModel.fit(reviews, inputs.tuned_tokenizer(spark, sf_dir))
    return feature_model.tfidf(reviews).select(
        "doc_id", "feature_index", "term", "tf", "tfidf"
    )


TFIDF_VECTORS_SQL = f"""
    WITH {sql.vocabulary_ctes()}
    SELECT doc_id, feature_index, term, tf, tf * idf AS tfidf FROM counts JOIN vocabulary USING (term)
"""


def feature_chi2_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run Pearson's chi-square test of each TF-IDF feature against the category; report p-values below 1e-9 as 0."""
    p_value = F.when(F.col("p_value") < _SMALLEST_SHOWN_P_VALUE, 0.0).otherwise(
        F.col("p_value")
    )
    chi2_results = _fit_feature_table(spark, sf_dir)
    return chi2_results.select(
        "feature_index", "term", "statistic", "dof", p_value.alias("p_value")
    )


FEATURE_CHI2_TEST_SQL = f"""
    WITH {sql.selection_ctes()}
    SELECT feature_index, term, statistic, dof, if(p_value < 1e-9, 0, p_value) AS p_value FROM tests
"""


def selected_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the top 2,000 and top 500 TF-IDF features by association with the category."""
    return selection.select_features(_fit_feature_table(spark, sf_dir))


SELECTED_FEATURES_SQL = f"""
    WITH {sql.selection_ctes()}
    SELECT budget, (row_number() OVER (PARTITION BY budget ORDER BY feature_index) - 1)::INT AS selected_index,
        feature_index, term
    FROM ranked JOIN (VALUES (2000), (500)) AS budgets (budget) ON selection_rank <= budget
"""


def dictionary_vs_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each term appears in the per-category top terms, the 2,000 selected features or both."""
    query_fns = ranking.top_terms_per_category, _fit_feature_table
    top_terms, features = run_concurrently(
        spark, [partial(query_fn, spark, sf_dir) for query_fn in query_fns]
    )
    return selection.compare_term_sets(
        top_terms, selection.select_features(features, [selection.BUDGET])
    )


DICTIONARY_VS_SELECTION_SQL = f"""
    SELECT term,
        CASE WHEN term_no IS NULL THEN 'selection' WHEN budget IS NULL THEN 'dictionary' ELSE 'both' END
            AS found_in,
        coalesce(n_lists, 0) AS n_lists, feature_index
    FROM ({ranking.MERGED_DICTIONARY_SQL})
    FULL JOIN (SELECT * FROM ({SELECTED_FEATURES_SQL}) WHERE budget = 2000) USING (term)
"""


def normalized_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the classifier input for all splits: selected, L2-normalized TF-IDF fitted on the training split only."""
    train, _ = inputs.train_and_held_out(spark, sf_dir)
    feature_model = FeatureModel.select(train, inputs.tuned_tokenizer(spark, sf_dir))
    reviews = inputs.labelled_reviews(spark, sf_dir).withColumn(
        "split", inputs.BY_DOC_ID.split()
    )
    return feature_model.unit_values(reviews).select(
        "doc_id", "split", "term", "feature_value"
    )


NORMALIZED_FEATURES_SQL = f"""
    WITH {sql.selection_ctes(sql.TRAIN)},
    weighted AS (
        SELECT doc_id, split, term, count(*) * idf AS tfidf
        FROM (SELECT doc_id, split, unnest(tokens) AS term FROM ({sql.tuned_tokens(sql.with_splits())}))
        JOIN ranked USING (term) WHERE selection_rank <= 2000 AND idf > 0 GROUP BY doc_id, split, term, idf)
    SELECT doc_id, split, term, tfidf / sqrt(sum(tfidf ** 2) OVER (PARTITION BY doc_id)) AS feature_value
    FROM weighted
"""


def fast_feature_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the fixed-hyperparameter classifier's vocabulary, IDF and feature selection on the training split."""
    train, _ = inputs.train_and_held_out(spark, sf_dir)
    is_selected = (F.col("selection_rank") <= selection.BUDGET).alias("selected")
    return selection.fit_features(train, Tokenizer.fast()).table.select(
        "feature_index", "term", "idf", is_selected
    )


def heldout_vocabulary_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the training vocabulary's coverage per split and category."""
    reviews = inputs.labelled_reviews(spark, sf_dir).withColumn(
        "split", inputs.BY_DOC_ID.split()
    )
    return vocabulary_coverage(reviews, inputs.tuned_tokenizer(spark, sf_dir))


HELDOUT_VOCABULARY_COVERAGE_SQL = f"""
    WITH {sql.vocabulary_ctes(sql.TRAIN)},
    occurrences AS (SELECT doc_id, unnest(tokens) AS term FROM ({sql.tuned_tokens()}))
    SELECT split, category, count(DISTINCT doc_id) AS n_docs, count(term) AS n_tokens,
        count(feature_index) AS n_known_tokens,
        count(term) FILTER (term NOT IN (SELECT term FROM counts)) AS n_unseen_tokens,
        n_docs - count(DISTINCT doc_id) FILTER (feature_index IS NOT NULL) AS n_empty_vectors
    FROM ({sql.with_splits()}) LEFT JOIN occurrences USING (doc_id) LEFT JOIN vocabulary USING (term)
    GROUP BY split, category
"""


def fold_selection_stability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how many of the five cross-validation fits have each term in their vocabulary and how many select it."""
    train, _ = inputs.train_and_held_out(spark, sf_dir)
    return selection.compute_selection_stability(
        train, inputs.tuned_tokenizer(spark, sf_dir), inputs.BY_DOC_ID.n_folds
    )


_FOLD_FITS = " UNION ALL ".join(
    f"(WITH {sql.selection_ctes(f'{sql.TRAIN} AND fold <> {fold}')} SELECT * FROM ranked)"
    for fold in range(5)
)

FOLD_SELECTION_STABILITY_SQL = f"""
    SELECT term, count(*)::INT AS n_in_vocabulary,
        (count(*) FILTER (selection_rank <= 2000))::INT AS n_selected_2000,
        (count(*) FILTER (selection_rank <= 500))::INT AS n_selected_500
    FROM ({_FOLD_FITS}) GROUP BY term
"""


def saved_features_apply(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the stored corpus's vocabulary and IDF, then reload them to vectorize the review feed."""
    model_path = new_scratch_path(spark, "features")
    reviews = inputs.labelled_reviews(spark, sf_dir)
    FeatureModel.fit(reviews, inputs.tuned_tokenizer(spark, sf_dir)).save(
        spark, model_path
    )
    events = (
        read_table(spark, sf_dir, "review_feed")
        .select("event_id", "review_text")
        .dropna()
    )
    deduped_events = events.dropDuplicates(["event_id"])
    return (
        FeatureModel.load(spark, model_path)
        .tfidf(deduped_events)
        .select("event_id", "feature_index", "term", "tfidf")
    )


SAVED_FEATURES_APPLY_SQL = f"""
    WITH {sql.vocabulary_ctes()}
    SELECT event_id, feature_index, term, count(*) * idf AS tfidf
    FROM (SELECT event_id, unnest(tokens) AS term FROM ({sql.tuned_tokens(sql.EVENTS_WITH_TEXT)}))
    JOIN vocabulary USING (term) GROUP BY event_id, feature_index, term, idf
"""
