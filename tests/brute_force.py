"""Pure-Python reference implementations that work row by row and use exact arithmetic where possible."""

import hashlib
import math
import string
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import groupby

import numpy as np

from termsieve.functions.text import DELIMITERS

_TOKEN_CHAR_PREDICATES = {
    "rank": lambda char: not (char.isspace() or char.isdecimal() or char in DELIMITERS),
    "tuned": lambda char: char not in string.whitespace + string.digits + DELIMITERS,
    "fast": lambda char: char in string.ascii_lowercase + string.digits + "_",
}


def tokens(profile, text, stopwords=()):
    raw_tokens = (
        "".join(chars)
        for is_token, chars in groupby(
            (text or "").lower(), _TOKEN_CHAR_PREDICATES[profile]
        )
        if is_token
    )
    return [
        token
        for token in raw_tokens
        if token not in stopwords and (profile != "rank" or len(token) > 1)
    ]


@cache
def chi2(a, b, c, d):
    """Return Pearson's chi-squared statistic for a 2x2 contingency table."""
    n = a + b + c + d
    margins = [
        (a, a + b, a + c),
        (b, a + b, b + d),
        (c, c + d, a + c),
        (d, c + d, b + d),
    ]
    cells = [
        (observed, Fraction(row_total * column_total, n))
        for observed, row_total, column_total in margins
    ]
    return sum(
        (observed - expected) ** 2 / expected
        for observed, expected in cells
        if expected
    )


def top_terms(reviews, k=75):
    """Return each category's top ``k`` terms and chi-squared scores in rank order. Rows must include ``tokens``."""
    category_sizes = Counter(row["category"] for row in reviews)
    doc_freqs = Counter(term for row in reviews for term in set(row["tokens"]))
    rankings = {}
    for category, size in category_sizes.items():
        category_doc_freqs = Counter(
            term
            for row in reviews
            if row["category"] == category
            for term in set(row["tokens"])
        )
        term_counts = (
            (term, a, doc_freqs[term] - a) for term, a in category_doc_freqs.items()
        )
        ranked_terms = sorted(
            (-chi2(a, b, size - a, len(reviews) - size - b), term)
            for term, a, b in term_counts
        )
        rankings[category] = {
            term: float(-neg_score) for neg_score, term in ranked_terms[:k]
        }
    return rankings


def vocabulary(reviews):
    term_freqs = Counter(term for row in reviews for term in row["tokens"])
    doc_freqs = Counter(term for row in reviews for term in set(row["tokens"]))
    return sorted(
        (term for term in term_freqs if doc_freqs[term] >= 5),
        key=lambda term: (-term_freqs[term], term),
    )[:5000]


def ranked_features(reviews):
    """Return the vocabulary as ``(term, index)`` pairs, by ascending chi-squared p-value of term count vs. category."""
    category_sizes = Counter(row["category"] for row in reviews)
    contingency_tables = {term: defaultdict(Counter) for term in vocabulary(reviews)}
    for row in reviews:
        for term, count in Counter(
            filter(contingency_tables.__contains__, row["tokens"])
        ).items():
            contingency_tables[term][count][row["category"]] += 1

    def scaled_p_value(term):
        levels = [
            *contingency_tables[term].values(),
            category_sizes - sum(contingency_tables[term].values(), Counter()),
        ]
        cells = [
            (level[category], level.total() * size / len(reviews))
            for level in levels
            for category, size in category_sizes.items()
        ]
        half_chi2 = (
            sum((observed - expected) ** 2 / expected for observed, expected in cells)
            / 2
        )
        dof = (len(levels) - 1) * (len(category_sizes) - 1)
        powers = (i / 2 for i in range(dof % 2, dof, 2))
        tail = sum(
            math.exp(power * math.log(half_chi2) - half_chi2 - math.lgamma(power + 1))
            for power in powers
        )
        return round((tail + dof % 2 * math.erfc(math.sqrt(half_chi2))) * 2**53)

    return sorted(
        ((term, index) for index, term in enumerate(contingency_tables)),
        key=lambda entry: scaled_p_value(entry[0]),
    )


def _hash32(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def split(key):
    normalized_hash = _hash32(f"42:{key}") / 2**32
    return (
        "train"
        if normalized_hash < 0.70
        else "validation" if normalized_hash < 0.85 else "test"
    )


def fold(key):
    return _hash32(f"fold:42:{key}") % 5


def is_in_sample(key):
    return _hash32(f"sample:42:{key}") / 2**32 < 0.1


def weighted_f1(pairs):
    """Return the support-weighted F1 score of ``(label, prediction)`` pairs."""
    pairs = list(pairs)
    support, predicted_counts = (Counter(values) for values in zip(*pairs))
    true_positives = Counter(
        label for label, prediction in pairs if label == prediction
    )
    return sum(
        n * 2 * true_positives[label] / (n + predicted_counts[label])
        for label, n in support.items()
    ) / len(pairs)


def svm_objective(vectors, is_target, weights, reg_param=0.01, standardization=True):
    """Return the L2-regularized mean hinge loss. The last element of ``weights`` is the intercept."""
    margins = np.where(is_target, 1, -1) * (vectors @ weights[:-1] + weights[-1])
    scale = vectors.std(axis=0, ddof=1) if standardization else 1
    return (
        np.maximum(1 - margins, 0).mean()
        + reg_param / 2 * ((weights[:-1] * scale) ** 2).sum()
    )


def svm_minimum(vectors, is_target, reg_param=0.01, standardization=True):
    """Approximate the minimum SVM objective from below using sequential minimal optimization (SMO) on the dual."""
    if standardization:
        std = vectors.std(axis=0, ddof=1)
        vectors = vectors[:, std > 0] / std[std > 0]
    kernel = vectors @ vectors.T / reg_param
    signs = np.where(is_target, 1.0, -1.0)
    lower_bounds = np.minimum(signs, 0) / len(signs)
    upper_bounds = np.maximum(signs, 0) / len(signs)
    duals = np.zeros(len(signs))
    gradient = signs.copy()
    for _ in range(100_000):
        i = np.where(duals < upper_bounds, gradient, -np.inf).argmax()
        j = np.where(duals > lower_bounds, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-4:
            break
        curvature = max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        step = min(
            (gradient[i] - gradient[j]) / curvature,
            upper_bounds[i] - duals[i],
            duals[j] - lower_bounds[j],
        )
        duals[[i, j]] += step, -step
        gradient -= step * (kernel[i] - kernel[j])
    return signs @ duals - duals @ kernel @ duals / 2


def softmax(vectors, weights):
    exp_logits = np.exp(vectors @ weights[:, :-1].T + weights[:, -1])
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def logistic_gradient(vectors, one_hot_labels, weights, reg_param=0.01):
    """Return the gradient of the L2-regularized multinomial logistic loss.

    ``one_hot_labels`` has one row per review and one column per row of ``weights``.
    """
    errors = softmax(vectors, weights) - one_hot_labels
    penalty = reg_param * weights[:, :-1] * vectors.var(axis=0, ddof=1)
    return np.column_stack(
        [errors.T @ vectors / len(vectors) + penalty, errors.mean(axis=0)]
    )
