"""Chi-square statistics and IDF as column expressions that are valid for any corpus size.

The term-presence expressions use the 2x2 contingency table of "contains the term" against "is in the
category". They derive it from the columns ``n_docs`` (both), ``term_docs``, ``category_docs``
and ``corpus_docs``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to this many documents, a product of two counts is exact both as a bigint and
# as a double. Larger corpora fall back to slower decimal arithmetic.
_SMALL_CORPUS_LIMIT = 2**26


def _overflow_safe_sql(template: str, **counts: str) -> str:
    """Render a SQL template, casting the counts to a type in which their products cannot overflow.

    ``{finer}`` scales a dividend so that decimal division keeps twelve more decimal places.
    """
    bigint_counts = {name: f"CAST({count} AS BIGINT)" for name, count in counts.items()}
    decimal_counts = {
        name: f"CAST({count} AS DECIMAL(18, 0))" for name, count in counts.items()
    }
    branches = template.format(finer=1, **bigint_counts), template.format(
        finer=10**12, **decimal_counts
    )
    return f"if(corpus_docs <= {_SMALL_CORPUS_LIMIT}, {', '.join(branches)})"


_DETERMINANT_SQL = _overflow_safe_sql(
    "double({a} * {n} - {t} * {m})",
    a="n_docs",
    n="corpus_docs",
    t="term_docs",
    m="category_docs",
)


def contingency_cells() -> list[Column]:
    """Return the cells ``a`` (term and category), ``b`` (term only), ``c`` (category only) and ``d`` (neither)."""
    return [
        F.expr("n_docs AS a"),
        F.expr("term_docs - n_docs AS b"),
        F.expr("category_docs - n_docs AS c"),
        F.expr("corpus_docs - term_docs - category_docs + n_docs AS d"),
    ]


def contingency_determinant() -> Column:
    """Return ``ad - bc``: positive if the term is over-represented in the category, 0 if they are independent."""
    return F.expr(_DETERMINANT_SQL)


def presence_chi2() -> Column:
    """Return Pearson's chi-square statistic without continuity correction, or 0 if a marginal total is 0."""
    marginal_product = "double(term_docs) * (corpus_docs - term_docs) * category_docs * (corpus_docs - category_docs)"
    return F.expr(
        f"least(coalesce(try_divide(corpus_docs * pow({_DETERMINANT_SQL}, 2), {marginal_product}), 0), corpus_docs)"
    )


def chi2_sort_key() -> Column:
    """Return a sort key that orders the terms of one category by chi-square score and preserves ties.

    Floating-point rounding can make equal scores differ, which would override the
    tie-breaker. Within a category the score increases with a^2/(a+b) + c^2/(c+d), so the key is that
    sum computed by long division: integer part (``whole``), fractional ``digits`` and remainder (``tail``).
    """
    numerator = (
        "({a} * {a} % {holding} * {lacking} + {c} * {c} % {lacking} * {holding})"
    )
    denominator = "({holding} * {lacking})"
    integer_part = (
        "{a} * {a} div {holding} + {c} * {c} div {lacking} + "
        + f"{numerator} div {denominator}"
    )
    scaled_remainder = f"{numerator} % {denominator} * {{finer}}"
    tail = f"double({scaled_remainder} % {denominator} * {{finer}} / {denominator})"
    sort_key_sql = _overflow_safe_sql(
        f"named_struct('whole', {integer_part}, 'digits', {scaled_remainder} div {denominator}, 'tail', {tail})",
        a="n_docs",
        c="category_docs - n_docs",
        holding="greatest(term_docs, 1)",
        lacking="greatest(corpus_docs - term_docs, 1)",
    )
    return F.expr(sort_key_sql)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def deterministic_sum(value: Column) -> Column:
    """Sum doubles to 12 decimal places with a result that does not depend on row order.

    Integer parts and scaled fractional parts are summed separately. Both are integers, so their sums are exact.
    """
    integer_part = F.rint(value)
    return (
        F.sum(integer_part) + F.sum(F.rint((value - integer_part) * 2.0**42)) / 2.0**42
    )


def inverse_document_frequency(doc_freq: Column, n_docs: Column) -> Column:
    """Return MLlib's smoothed IDF, which is 0 for a term that occurs in every document."""
    return F.log((n_docs + 1) / (doc_freq + 1))


def chi2_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail probability of the chi-square distribution, or 1 for zero degrees of freedom.

    Spark SQL has no incomplete gamma function, so this calls the one that MLlib uses.
    """
    upper_tail = F.java_method(
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        dof / 2,
        statistic / 2,
    )
    return F.when(dof > 0, upper_tail.cast("double")).otherwise(1.0)
