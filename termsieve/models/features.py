"""Fitted features: a tokenizer, a bounded vocabulary and its IDF weights."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from termsieve.functions.text import Tokenizer, lowercase_text
from termsieve.functions.token_arrays import count_terms
from termsieve.operators.selection import BUDGET, fit_features
from termsieve.operators.vocabulary import (
    VocabularyLimits,
    build_vocabulary,
    level_counts,
    compute_tfidf,
)
from termsieve.sources.files import FileSystemClient
from termsieve.sources.tables import create_small_dataframe


def _with_count_vectors(
    reviews: DataFrame, words: Column, terms: Sequence[str]
) -> DataFrame:
    """Add the MLlib vector ``counts``. ``words`` may include stop words, since the vocabulary has none."""
    # Equivalent to ``from_vocabulary``, but sends the terms as one string to avoid a JVM call per term.
    # An empty vocabulary becomes a single empty term, which matches no token.
    jvm = reviews.sparkSession.sparkContext._jvm
    vocabulary = (
        getattr(jvm, "java.util.regex.Pattern").compile("\n").split("\n".join(terms))
    )
    java_model = getattr(jvm, "org.apache.spark.ml.feature.CountVectorizerModel")(
        vocabulary
    )
    vectorizer = (
        CountVectorizerModel(java_model).setInputCol("words").setOutputCol("counts")
    )
    return vectorizer.transform(reviews.withColumn("words", words)).drop("words")


def _with_count_arrays(
    reviews: DataFrame, tokenizer: Tokenizer, terms: Sequence[str]
) -> DataFrame:
    """Add ``counts`` as a struct of ``indices`` and ``values``, using an Arrow UDF if the tokenizer supports it."""
    if not (delimiters := tokenizer.gaps):
        return _with_count_vectors(reviews, tokenizer.words(), terms).withColumn(
            "counts", F.unwrap_udt("counts")
        )
    vocabulary = pa.array([term or None for term in terms], pa.large_string())

    @F.arrow_udf("struct<indices array<int>, values array<double>>")
    def count(texts: pa.Array) -> pa.Array:
        return count_terms(texts, delimiters, vocabulary)

    return reviews.withColumn("counts", count(lowercase_text()))


@dataclass(frozen=True)
class FeatureModel:
    """Transforms batch or streaming text into TF-IDF features without a shuffle."""

    tokenizer: Tokenizer
    terms: tuple[str, ...]
    idf: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        reviews: DataFrame,
        tokenizer: Tokenizer,
        limits: VocabularyLimits = VocabularyLimits(),
    ) -> "FeatureModel":
        """Fit a model on the full corpus vocabulary, without feature selection."""
        return cls.from_rows(
            tokenizer,
            build_vocabulary(level_counts(reviews, tokenizer), limits).collect(),
        )

    @classmethod
    def select(
        cls,
        reviews: DataFrame,
        tokenizer: Tokenizer,
        budget: int = BUDGET,
        limits: VocabularyLimits = VocabularyLimits(),
    ) -> "FeatureModel":
        """Select the ``budget`` terms most associated with the category, regardless of the number of categories."""
        ranked_terms_df = fit_features(reviews, tokenizer, limits).table
        return cls.from_rows(
            tokenizer,
            ranked_terms_df.filter(F.col("selection_rank") <= budget).collect(),
        )

    @classmethod
    def from_rows(
        cls, tokenizer: Tokenizer, vocabulary: Iterable[Row]
    ) -> "FeatureModel":
        """Build a model from vocabulary rows, ordering terms by ``feature_index``."""
        rows = sorted(vocabulary, key=lambda row: row.feature_index)
        return cls(
            tokenizer, tuple(row.term for row in rows), tuple(row.idf for row in rows)
        )

    def table(self, spark: SparkSession) -> DataFrame:
        rows = zip(range(len(self.terms)), self.terms, self.idf)
        return create_small_dataframe(
            spark, rows, "feature_index int, term string, idf double"
        )

    def tfidf(self, reviews: DataFrame) -> DataFrame:
        """Return one row per term in each review, with ``feature_index``, ``tf`` and ``tfidf``."""
        return compute_tfidf(reviews, self.tokenizer, self.table(reviews.sparkSession))

    def vectorize(self, reviews: DataFrame) -> DataFrame:
        """Add ``features``: L2-normalized TF-IDF as a sparse MLlib vector, or a zero vector."""
        idf = Vectors.dense(self.idf or [0.0])
        idf_scaler = ElementwiseProduct(
            scalingVec=idf, inputCol="counts", outputCol="weighted"
        )
        normalizer = Normalizer(p=2.0, inputCol="weighted", outputCol="features")
        counts_df = _with_count_vectors(reviews, self.tokenizer.words(), self.terms)
        return normalizer.transform(idf_scaler.transform(counts_df)).drop(
            "counts", "weighted"
        )

    def unit_values(self, reviews: DataFrame) -> DataFrame:
        """Return :meth:`vectorize` output in long format: ``term`` and ``feature_value`` per non-zero entry."""
        vector = F.unwrap_udt("features")
        entries = F.inline(F.arrays_zip(vector["indices"], vector["values"]))
        return (
            self.vectorize(reviews)
            .select(*reviews.columns, entries.alias("feature_index", "feature_value"))
            .filter(F.col("feature_value") != 0)
            .join(
                F.broadcast(self.table(reviews.sparkSession).drop("idf")),
                "feature_index",
            )
        )

    def count_known_tokens(self, reviews: DataFrame) -> DataFrame:
        """Add the total token count ``n_tokens`` and the in-vocabulary count ``n_known_tokens``."""
        counts_df = _with_count_vectors(
            reviews.withColumn("tokens", self.tokenizer.tokens()),
            F.col("tokens"),
            self.terms,
        )
        n_known = F.aggregate(
            F.unwrap_udt("counts")["values"],
            F.lit(0.0),
            lambda total, count: total + count,
        )
        count_cols = {
            "n_tokens": F.size("tokens"),
            "n_known_tokens": n_known.cast("int"),
        }
        return counts_df.withColumns(count_cols).drop("tokens", "counts")

    @classmethod
    def from_dict(cls, data: dict) -> "FeatureModel":
        return cls(
            Tokenizer.from_dict(data["tokenizer"]),
            tuple(data["terms"]),
            tuple(data["idf"]),
        )

    def to_dict(self) -> dict:
        return {
            "tokenizer": self.tokenizer.to_dict(),
            "terms": self.terms,
            "idf": self.idf,
        }

    def save(self, spark: SparkSession, model_dir: str) -> None:
        FileSystemClient(spark).write_text(
            f"{model_dir}/features.json", json.dumps(self.to_dict())
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "FeatureModel":
        return cls.from_dict(
            json.loads(FileSystemClient(spark).read_text(f"{model_dir}/features.json"))
        )


@dataclass(frozen=True)
class CountedReviews:
    """Reviews tokenized once for several feature models.

    ``rows`` has a struct column ``counts`` whose ``indices`` point into ``terms``.
    """

    rows: DataFrame
    terms: tuple[str, ...]

    @classmethod
    def of(cls, reviews: DataFrame, models: Sequence[FeatureModel]) -> "CountedReviews":
        tokenizers = {model.tokenizer for model in models}
        if len(tokenizers) != 1:
            raise ValueError("the models must share one tokenizer")
        terms = tuple(sorted({term for model in models for term in model.terms}))
        return cls(_with_count_arrays(reviews, tokenizers.pop(), terms), terms)

    def weighting(self, model: FeatureModel) -> tuple[np.ndarray, np.ndarray]:
        """Return each counted term's column index and IDF in ``model``; both are 0 if the model lacks the term."""
        term_to_index = {term: index for index, term in enumerate(self.terms)}
        term_indices = [term_to_index[term] for term in model.terms]
        columns = np.zeros(len(self.terms), np.int32)
        idf = np.zeros(len(self.terms))
        columns[term_indices], idf[term_indices] = (
            np.arange(len(term_indices)),
            model.idf,
        )
        return columns, idf
