"""Check queries against plain Python reference implementations that are independent of their SQL definitions."""

import json
from collections import Counter, defaultdict

import pytest

from termsieve.queries import corpus, estimates, exports, features, ranking, tokens
from tests import brute_force
from tests.helpers import assert_same_rows, read_table_rows


@pytest.fixture(scope="module")
def stopwords(typical_dir):
    return {
        row["line"].strip().lower()
        for row in read_table_rows(typical_dir, "stopword_lines")
    } - {""}


@pytest.fixture(scope="module")
def rankable(typical_dir, stopwords):
    rows = (
        row
        for row in read_table_rows(typical_dir, "reviews")
        if row["category"] and row["review_text"] != ""
    )
    return [
        row | {"tokens": brute_force.tokens("rank", row["review_text"], stopwords)}
        for row in rows
    ]


@pytest.fixture(scope="module")
def labelled(typical_dir, stopwords):
    rows = [
        row
        for row in read_table_rows(typical_dir, "reviews")
        if None not in (row["category"], row["review_text"])
    ]
    for row in rows:
        row["tokens"] = brute_force.tokens("tuned", row["review_text"], stopwords)
        row["split"] = brute_force.split(row["doc_id"])
    return rows


@pytest.fixture(scope="module")
def lists(rankable):
    return brute_force.top_terms(rankable)


@pytest.fixture(scope="module")
def dictionary(lists):
    return Counter(term for scores in lists.values() for term in scores)


def group_rows(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in key_columns)].append(row)
    return groups


def sizes(rows):
    return Counter(row["category"] for row in rows if row["category"] is not None)


def test_category_sizes(spark, typical_dir, rankable, labelled):
    counters = (
        sizes(read_table_rows(typical_dir, "reviews")),
        sizes(rankable),
        sizes(labelled),
    )
    expected = [
        (category, i, *(counts[category] for counts in counters))
        for i, category in enumerate(sorted(counters[0]), 1)
    ]
    assert_same_rows(corpus.category_sizes(spark, typical_dir), expected)


def test_corpus_summary(spark, typical_dir, rankable, stopwords, dictionary):
    pairs = [(term, row["category"]) for row in rankable for term in row["tokens"]]
    review_stats = (
        len(rankable),
        sum(not row["tokens"] for row in rankable),
        len(sizes(rankable)),
    )
    term_stats = (
        len(stopwords),
        len(pairs),
        len(dict(pairs)),
        len(set(pairs)),
        len(dictionary),
    )
    assert_same_rows(
        corpus.corpus_summary(spark, typical_dir), [review_stats + term_stats]
    )


def test_split_category_counts(spark, typical_dir, labelled):
    train, validation, test = (
        sizes(group_rows(labelled, "split")[split,])
        for split in ("train", "validation", "test")
    )
    expected = [
        (
            category,
            train[category],
            validation[category],
            test[category],
            train[category] / train.total(),
            category not in train,
        )
        for category in sizes(labelled)
    ]
    assert_same_rows(corpus.split_category_counts(spark, typical_dir), expected)


def test_numbered_documents(spark, typical_dir):
    expected = []
    for doc_id, row in enumerate(
        sorted(
            read_table_rows(typical_dir, "review_lines"), key=lambda row: row["line_id"]
        )
    ):
        try:
            record = json.loads(row["line"], parse_int=str, parse_float=str)
        except ValueError:
            continue
        if isinstance(record, dict) and "" not in (
            record.get("category", ""),
            record.get("reviewText", ""),
        ):
            expected.append((doc_id, record["category"], record["reviewText"]))
    assert_same_rows(exports.numbered_documents(spark, typical_dir), expected)


def test_stopword_hits(spark, typical_dir, labelled, stopwords):
    hits = {word: [] for word in stopwords}
    for row in labelled:
        for word in filter(
            hits.__contains__, brute_force.tokens("tuned", row["review_text"])
        ):
            hits[word].append(row)
    expected = [
        (word, len(rows), len(group_rows(rows, "doc_id")), len(sizes(rows)))
        for word, rows in hits.items()
    ]
    assert_same_rows(tokens.stopword_hits(spark, typical_dir), expected)


def test_merged_dictionary(spark, typical_dir, lists, dictionary):
    expected = [
        (
            position,
            term,
            dictionary[term],
            max(scores.get(term, 0.0) for scores in lists.values()),
        )
        for position, term in enumerate(sorted(dictionary), 1)
    ]
    assert_same_rows(ranking.merged_dictionary(spark, typical_dir), expected)


def test_yearly_top_terms(spark, typical_dir, rankable):
    rows_by_year = group_rows(
        (row | {"year": row["posted_at"].year} for row in rankable if row["posted_at"]),
        "year",
    )
    rankings = {
        (year, category, term): (rank, score)
        for (year,), rows in rows_by_year.items()
        for category, scores in brute_force.top_terms(rows).items()
        for rank, (term, score) in enumerate(scores.items(), 1)
    }
    expected = [
        (
            year,
            category,
            rank,
            term,
            score,
            rankings.get((year - 1, category, term), [None])[0],
        )
        for (year, category, term), (rank, score) in rankings.items()
    ]
    assert_same_rows(ranking.yearly_top_terms(spark, typical_dir), expected)


def test_dictionary_coverage(spark, typical_dir, rankable, lists, dictionary):
    def count_covered(rows, terms):
        return sum(any(term in terms for term in row["tokens"]) for row in rows)

    expected = [
        (
            category,
            len(rows),
            count_covered(rows, lists[category]),
            count_covered(rows, dictionary),
        )
        for (category,), rows in group_rows(rankable, "category").items()
    ]
    assert_same_rows(ranking.dictionary_coverage(spark, typical_dir), expected)


def test_dictionary_vs_selection(spark, typical_dir, labelled, dictionary):
    selected = dict(brute_force.ranked_features(labelled)[:2000])
    membership_labels = {
        (True, True): "both",
        (True, False): "dictionary",
        (False, True): "selection",
    }
    expected = [
        (
            term,
            membership_labels[term in dictionary, term in selected],
            dictionary[term],
            selected.get(term),
        )
        for term in {*dictionary, *selected}
    ]
    assert_same_rows(features.dictionary_vs_selection(spark, typical_dir), expected)


def test_heldout_vocabulary_coverage(spark, typical_dir, labelled):
    train = group_rows(labelled, "split")["train",]
    vocabulary = set(brute_force.vocabulary(train))
    train_terms = {term for row in train for term in row["tokens"]}
    expected = []
    for key, rows in group_rows(labelled, "split", "category").items():
        terms = [term for row in rows for term in row["tokens"]]
        counts = (
            len(terms),
            sum(term in vocabulary for term in terms),
            sum(term not in train_terms for term in terms),
        )
        expected.append(
            (
                *key,
                len(rows),
                *counts,
                sum(vocabulary.isdisjoint(row["tokens"]) for row in rows),
            )
        )
    assert_same_rows(features.heldout_vocabulary_coverage(spark, typical_dir), expected)


def test_fold_selection_stability(spark, typical_dir, labelled):
    ranks_by_term = defaultdict(list)
    for fold in range(5):
        rows = [
            row
            for row in labelled
            if row["split"] == "train" and brute_force.fold(row["doc_id"]) != fold
        ]
        for rank, (term, _) in enumerate(brute_force.ranked_features(rows)):
            ranks_by_term[term].append(rank)
    expected = [
        (term, *(sum(rank < k for rank in ranks) for k in (5000, 2000, 500)))
        for term, ranks in ranks_by_term.items()
    ]
    assert_same_rows(features.fold_selection_stability(spark, typical_dir), expected)


def test_sampled_top_terms_and_ranking_agreement(spark, typical_dir, rankable, lists):
    sample = [row for row in rankable if brute_force.is_in_sample(row["doc_id"])]
    sample_top_terms = brute_force.top_terms(sample)
    ranked = [
        (category, rank, *pair)
        for category, scores in sample_top_terms.items()
        for rank, pair in enumerate(scores.items(), 1)
    ]
    assert_same_rows(estimates.sampled_top_terms(spark, typical_dir), ranked)

    agreement = []
    for category, scores in lists.items():
        n_overlap = len(scores.keys() & sample_top_terms.get(category, ()))
        counts = (
            sizes(rankable)[category],
            sizes(sample)[category],
            len(scores),
            n_overlap,
        )
        agreement.append((category, *counts, n_overlap / (len(scores) or 1)))
    assert_same_rows(estimates.sample_ranking_agreement(spark, typical_dir), agreement)
