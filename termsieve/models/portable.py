"""Export a classifier as a standard ``PipelineModel`` that any Spark application can load without this package."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    IndexToString,
    Normalizer,
    SQLTransformer,
    StopWordsRemover,
)
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import SparkSession

from termsieve.functions.text import ANY_TERM, string_literal
from termsieve.models.classifier import LinearClassifier
from termsieve.sources.files import FileSystemClient


def as_pipeline_model(classifier: LinearClassifier) -> PipelineModel:
    """Convert a classifier to a pipeline of built-in MLlib stages.

    The pipeline reads ``review_text`` and adds ``n_tokens`` and ``prediction`` (the category name).
    """
    features = classifier.features
    tokenizer = classifier.features.tokenizer
    words_sql = f"regexp_extract_all(lower(coalesce(review_text, '')), {string_literal(tokenizer.pattern)}, 0)"
    stopwords = sorted(tokenizer.stopwords) or [ANY_TERM]
    return PipelineModel(
        [
            SQLTransformer(statement=f"SELECT *, {words_sql} AS _words FROM __THIS__"),
            StopWordsRemover(
                inputCol="_words",
                outputCol="_tokens",
                stopWords=stopwords,
                caseSensitive=True,
            ),
            CountVectorizerModel.from_vocabulary(
                list(features.terms or [ANY_TERM]), "_tokens", "_counts"
            ),
            ElementwiseProduct(
                scalingVec=Vectors.dense(features.idf or [0.0]),
                inputCol="_counts",
                outputCol="_tfidf",
            ),
            Normalizer(p=2.0, inputCol="_tfidf", outputCol="_features"),
            *_build_prediction_stages(classifier),
            SQLTransformer(
                statement="SELECT * EXCEPT (_words, _tokens, _counts, _tfidf, _features, _label), "
                "size(_tokens) AS n_tokens FROM __THIS__"
            ),
        ]
    )


def _build_prediction_stages(classifier: LinearClassifier) -> list[Transformer]:
    """Build the stages that predict the category with the largest margin.

    Uses MLlib's multinomial model because, unlike ``OneVsRestModel``, it takes the argmax without a Python UDF.
    """
    if not classifier.categories:
        return [
            SQLTransformer(
                statement="SELECT *, NULL AS _label, string(NULL) AS prediction FROM __THIS__"
            )
        ]
    weights = classifier.weights
    coefficients = weights[:, :-1] if classifier.features.terms else 0 * weights
    intercepts = Vectors.dense(weights[:, -1].tolist())
    # MLlib has no public API for constructing a model from existing weights.
    java_args = (
        DenseMatrix(*coefficients.shape, coefficients.ravel("F")),
        intercepts,
        len(weights),
        True,
    )
    java_class = "org.apache.spark.ml.classification.LogisticRegressionModel"
    model = LogisticRegressionModel(
        JavaWrapper._new_java_obj(java_class, "largest_margin", *java_args)
    )
    return [
        model.setFeaturesCol("_features")
        .setPredictionCol("_label")
        .setRawPredictionCol("")
        .setProbabilityCol(""),
        IndexToString(
            inputCol="_label",
            outputCol="prediction",
            labels=list(classifier.categories),
        ),
    ]


def save_pipeline_model(
    spark: SparkSession, classifier: LinearClassifier, path: str
) -> None:
    """Save the classifier so that it can be read with ``PipelineModel.load(path)``.

    Readers never see a partially written model. Any previous model is kept alongside the new one.
    """
    with FileSystemClient(spark).replacing_folder(
        path, marker="metadata"
    ) as staging_path:
        as_pipeline_model(classifier).save(staging_path)
