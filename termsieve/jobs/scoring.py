"""Jobs to train and save a classifier, and to score raw exports with the saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.functions.splits import SplitRule
from termsieve.functions.text import Tokenizer
from termsieve.models.classifier import LinearClassifier
from termsieve.models.portable import save_pipeline_model
from termsieve.models.svm import SvmSetting, fit_text_svm
from termsieve.operators.selection import BUDGET
from termsieve.operators.vocabulary import VocabularyLimits
from termsieve.sources.exports import parse_lines
from termsieve.sources.outputs import TransactionalTableStore
from termsieve.sources.stopwords import read_stopwords
from termsieve.sources.tables import repartition_if_needed

PROFILES = ("tuned", "fast")


def train_and_save(
    reviews: DataFrame,
    tokenizer: Tokenizer,
    model_path: str,
    params: SvmSetting = SvmSetting(),
    max_features: int = BUDGET,
    limits: VocabularyLimits = VocabularyLimits(),
) -> LinearClassifier:
    """Fit the features and an SVM on all labelled reviews, and save them to the ``model_path`` directory."""
    classifier = fit_text_svm(reviews, tokenizer, params, max_features, limits)
    classifier.save(reviews.sparkSession, model_path)
    return classifier


def train_portable_model(
    spark: SparkSession,
    profile: str,
    input_path: str,
    stopwords_path: str,
    model_path: str,
    split_rule: SplitRule = SplitRule(),
) -> LinearClassifier:
    """Fit an SVM on the training split of a Parquet table of reviews, and save it as a Spark ``PipelineModel``.

    The ``tuned`` profile reads its stopwords from ``stopwords_path``; ``fast`` uses a built-in list.
    """
    if profile not in PROFILES:
        raise ValueError(f"the profile must be one of {PROFILES}")
    tokenizer = (
        Tokenizer.fast()
        if profile == "fast"
        else Tokenizer.tuned(read_stopwords(spark, stopwords_path))
    )
    train_df, _ = split_rule.divide(
        repartition_if_needed(spark.read.parquet(input_path))
    )
    classifier = fit_text_svm(train_df, tokenizer)
    save_pipeline_model(spark, classifier, model_path)
    return classifier


def score_lines(lines: DataFrame, model_path: str, output_path: str) -> DataFrame:
    """Predict a label for each ``(line_id, line)`` row with non-null review text, using only the saved model.

    Overwrites the ``predictions`` table at ``output_path`` and returns it.
    """
    spark = lines.sparkSession
    reviews = parse_lines(lines).filter(F.col("review_text").isNotNull())
    predictions = LinearClassifier.load(spark, model_path).predict(reviews)
    output_df = predictions.select("line_id", "category", "prediction")
    return TransactionalTableStore(spark, output_path).replace("predictions", output_df)
