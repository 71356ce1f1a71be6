import math
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from termsieve.functions.splits import SplitRule
from termsieve.functions.statistics import (
    chi2_p_value,
    contingency_cells,
    presence_chi2,
    chi2_sort_key,
)
from termsieve.sources.tables import create_small_dataframe
from tests import brute_force
from tests.helpers import assert_same_rows


def margins(spark, tables):
    rows = [(a, a + b, a + c, a + b + c + d) for a, b, c, d in tables]
    return create_small_dataframe(
        spark,
        rows,
        "n_docs bigint, term_docs bigint, category_docs bigint, corpus_docs bigint",
    )


def test_chi2_matches_exact_arithmetic_across_magnitudes(spark):
    rng = random.Random(0)
    tables = [
        (2, 0, 1, 0),
        (3, 4, 0, 0),
        (1, 5, 4, 0),
        (10**4, 0, 0, 10**4),
        (10**11 + 1, 10**11, 10**11, 10**11),
    ]
    tables += [
        tuple(rng.randint(1, 10**digits) for _ in "abcd")
        for digits in range(1, 13)
        for _ in range(20)
    ]
    scores = (
        margins(spark, tables).select(*contingency_cells(), presence_chi2()).collect()
    )
    assert len(scores) == len(tables)
    for *cells, score in scores:
        assert score == pytest.approx(float(brute_force.chi2(*cells)), rel=1e-14, abs=0)


@pytest.mark.parametrize("copies", [1, 10_007, 1_000_003, 10_000_000_019])
def test_sort_key_preserves_score_order_and_ties(spark, copies):
    tables = [(a, b, 12 - a, 24 - b) for a, b in product(range(13), range(25))]
    scaled_tables = [tuple(cell * copies for cell in table) for table in tables]
    rows = (
        margins(spark, scaled_tables)
        .select(chi2_sort_key(), *contingency_cells())
        .collect()
    )
    pairs = sorted({(brute_force.chi2(*cells), tuple(key)) for key, *cells in rows})
    scores, keys = zip(*pairs)
    assert len(set(scores)) == len(set(keys)) == len(pairs) < len(tables) / 2
    assert list(keys) == sorted(keys)


def test_sort_key_distinguishes_one_review_in_a_trillion(spark):
    tables = [
        (a, 10**11 + delta, 3 - a, 9 * 10**11 - delta)
        for a in range(4)
        for delta in range(5)
    ]
    rows = (
        margins(spark, tables).select(chi2_sort_key(), *contingency_cells()).collect()
    )
    scores, keys = zip(
        *sorted((brute_force.chi2(*cells), tuple(key)) for key, *cells in rows)
    )
    assert len(set(scores)) == len(set(keys)) == len(tables) and list(keys) == sorted(
        keys
    )


def test_p_values_match_closed_forms(spark):
    cases = [(x, 1, math.erfc(math.sqrt(x / 2))) for x in (0.0, 0.3, 9.0, 70.0)]
    cases += [(x, 2, math.exp(-x / 2)) for x in (0.5, 60.0, 1e12)] + [(0.0, 0, 1.0)]
    cases_df = create_small_dataframe(
        spark, cases, "statistic double, dof int, expected double"
    )
    for expected, p_value in cases_df.select(
        "expected", chi2_p_value(F.col("statistic"), F.col("dof"))
    ).collect():
        assert p_value == pytest.approx(expected, rel=1e-11, abs=0)


def test_splits_and_folds_depend_only_on_key(spark):
    keys = [-5, 0, 2**62, *range(1, 300)]
    rule = SplitRule()
    assignments_df = (
        create_small_dataframe(spark, zip(keys), "doc_id bigint")
        .repartition(5)
        .select("doc_id", rule.split(), rule.fold())
    )
    assert_same_rows(
        assignments_df,
        [(key, brute_force.split(key), brute_force.fold(key)) for key in keys],
    )


@pytest.mark.parametrize(
    "options", [{"train_share": 0.9}, {"train_share": 0}, {"n_folds": 1}]
)
def test_split_rule_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        SplitRule(**options)
