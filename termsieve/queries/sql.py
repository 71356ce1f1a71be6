"""DuckDB SQL fragments used to build the reference queries.

They favor simplicity, computing every cell of every table explicitly, and share no
logic with the Spark plans that they validate.
"""

_SYMBOLS = r"""()\[\]{}.!?,;:+=\-_"''`~#@&*%€$§\\/"""
_SPACES = r"\p{Z}\t-\r\x1c-\x1f\x85"

STOPWORDS = f"""
    SELECT lower(regexp_replace(line, '^[{_SPACES}]+|[{_SPACES}]+$', '', 'g')) AS word, count(*) AS n_lines
    FROM stopword_lines GROUP BY word HAVING word <> ''
"""

LABELLED = (
    "SELECT * FROM reviews WHERE category IS NOT NULL AND review_text IS NOT NULL"
)

OBJECT_LINES = """
    SELECT line_id, object, object ->> '$.category' AS category, object ->> '$.reviewText' AS review_text
    FROM (SELECT line_id, try_cast(line AS JSON) AS object FROM review_lines)
    WHERE json_type(object) = 'OBJECT'
"""

LABELLED_LINES = f"SELECT * FROM ({OBJECT_LINES}) WHERE category IS NOT NULL AND review_text IS NOT NULL"

EVENTS_WITH_TEXT = "SELECT DISTINCT * FROM review_feed WHERE review_text IS NOT NULL"

LATEST_VERSIONS = """
    SELECT doc_id, category, review_text, event_id FROM review_feed
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY changed_at DESC NULLS LAST, event_id DESC) = 1
"""

SUGGESTION_PAIRS = """
    SELECT channel, category, suggested, suggested_at
    FROM category_suggestions JOIN reviews USING (doc_id)
    WHERE category IS NOT NULL AND suggested IS NOT NULL
"""


def with_splits(corpus: str = LABELLED, key: str = "doc_id") -> str:
    """Build SQL that adds hash-based ``split`` and ``fold`` columns to the corpus."""
    hash_fraction = f"('0x' || left(md5('42:' || {key}), 8))::BIGINT / 4294967296"
    return f"""
        SELECT *,
            CASE WHEN {hash_fraction} < 0.70 THEN 'train' WHEN {hash_fraction} < 0.85 THEN 'validation' ELSE 'test' END
                AS split,
            (('0x' || left(md5('fold:42:' || {key}), 8))::BIGINT % 5)::INT AS fold
        FROM ({corpus})
    """


TRAIN = f"SELECT * FROM ({with_splits()}) WHERE split = 'train'"


def rankable(corpus: str = "SELECT * FROM reviews") -> str:
    return f"SELECT * FROM ({corpus}) WHERE category <> '' AND review_text IS DISTINCT FROM ''"


def _words_sql(separators: str) -> str:
    return f"regexp_split_to_array(lower(coalesce(review_text, '')), '[{separators}{_SYMBOLS}]+')"


def _tokens_sql(corpus: str, words_expr: str, min_length: int) -> str:
    return f"""
        SELECT * EXCLUDE (stop),
            list_filter({words_expr}, lambda word: length(word) >= {min_length} AND word NOT IN stop) AS tokens
        FROM (SELECT *, (SELECT coalesce(list(word), []) FROM ({STOPWORDS})) AS stop FROM ({corpus}))
    """


TUNED_WORDS = _words_sql(r" \t-\r0-9")


def rank_tokens(corpus: str) -> str:
    """Build SQL that adds a ``tokens`` column using the term-ranking tokenizer's rules."""
    return _tokens_sql(corpus, _words_sql(_SPACES + r"\p{Nd}"), 2)


def tuned_tokens(corpus: str = LABELLED) -> str:
    """Build SQL that adds a ``tokens`` column using the tuned classifier's tokenizer rules."""
    return _tokens_sql(corpus, TUNED_WORDS, 1)


# Chi-square statistic of a 2x2 contingency table, and an integer sort key that ranks
# the scores within a category without floating-point rounding.
CHI2 = """
    coalesce((a + b + c + d) * (a * d - b * c) ** 2 / nullif((a + b)::DOUBLE * (c + d) * (a + c) * (b + d), 0), 0)
"""
EXACT_ORDER = """
    coalesce((a * d - b * c)::HUGEINT * (a * d - b * c) * 1000000000000000000 // nullif((a + b) * (c + d), 0), 0)
"""


def ranking_ctes(
    corpus: str = "SELECT * FROM reviews", partition_expr: str = "0"
) -> str:
    """Build the ``docs``, ``sizes``, ``pairs``, ``scores`` and ``top`` CTEs, ranking each partition separately."""
    return f"""
        docs AS (SELECT *, {partition_expr} AS part FROM ({rank_tokens(rankable(corpus))})),
        sizes AS (
            SELECT part, category, count(*) AS m, (sum(count(*)) OVER (PARTITION BY part))::BIGINT AS n
            FROM docs GROUP BY part, category),
        pairs AS (
            SELECT part, category, term, count(*) AS a, (sum(count(*)) OVER (PARTITION BY part, term))::BIGINT AS t
            FROM (SELECT part, category, unnest(list_distinct(tokens)) AS term FROM docs)
            GROUP BY part, category, term),
        scores AS (
            SELECT part, category, term, a, t - a AS b, m - a AS c, n - t - m + a AS d, {CHI2} AS chi2
            FROM pairs JOIN sizes USING (part, category)),
        top AS (
            SELECT part, category, term, chi2,
                (row_number() OVER (PARTITION BY part, category ORDER BY {EXACT_ORDER} DESC, term))::INT
                    AS term_rank
            FROM scores QUALIFY term_rank <= 75)
    """


def vocabulary_ctes(corpus: str = LABELLED) -> str:
    """Build the ``docs``, ``counts`` and ``vocabulary`` CTEs."""
    return f"""
        docs AS ({tuned_tokens(corpus)}),
        counts AS (
            SELECT doc_id, category, term, count(*)::INT AS tf
            FROM (SELECT doc_id, category, unnest(tokens) AS term FROM docs) GROUP BY ALL),
        vocabulary AS (
            SELECT (row_number() OVER (ORDER BY sum(tf) DESC, term) - 1)::INT AS feature_index, term,
                sum(tf)::BIGINT AS total_count, count(*) AS doc_freq,
                ln(((SELECT count(*) FROM docs) + 1) / (count(*) + 1)) AS idf
            FROM counts GROUP BY term HAVING count(*) >= 5 QUALIFY feature_index < 5000)
    """


def selection_ctes(corpus: str = LABELLED) -> str:
    """Extend :func:`vocabulary_ctes` with the ``tests`` and ``ranked`` CTEs for chi-square feature selection.

    Cells are summed in sorted order so that identical contingency tables yield identical statistics.

    With s = dof / 2 and x = statistic / 2, the p-value is a series in the terms x^v e^-x / v!. Below
    the mean it is 1 minus their sum for v = s, s + 1, ...; above it, their sum for v = s - 1, s - 2, ...
    plus, for an odd dof, erfc(sqrt(x)), which is integrated with the trapezoidal rule.
    """
    return f"""
        {vocabulary_ctes(corpus)},
        classes AS (SELECT category, count(*) AS class_docs FROM docs GROUP BY category),
        held AS (SELECT term, category, tf, count(*) AS n FROM counts JOIN vocabulary USING (term) GROUP BY ALL),
        levels AS (SELECT term, tf FROM held UNION SELECT term, 0 FROM held),
        cells AS (
            SELECT term, tf, class_docs,
                if(tf > 0, coalesce(n, 0), class_docs - coalesce(sum(n) OVER (PARTITION BY term, category), 0))
                    AS observed
            FROM levels JOIN classes ON true LEFT JOIN held USING (term, tf, category)),
        expectations AS (
            SELECT *, sum(observed) OVER (PARTITION BY term, tf) * class_docs / (SELECT count(*) FROM docs)
                AS expected
            FROM cells),
        statistics AS (
            SELECT feature_index, term, idf,
                if(idf = 0, 0, list_sum(list_sort(list((observed - expected) ** 2 / expected)))) AS statistic,
                if(idf = 0, 0, (count(DISTINCT tf) - 1) * ((SELECT count(*) FROM classes) - 1))::INT AS dof
            FROM expectations JOIN vocabulary USING (term) GROUP BY feature_index, term, idf),
        tests AS (
            SELECT * EXCLUDE (s, x), CASE
                WHEN s = 0 OR x = 0 THEN 1
                WHEN x < s + 1 THEN
                    1 - list_sum([exp((s + k) * ln(x) - x - lgamma(s + k + 1)) FOR k IN range(500)])
                ELSE coalesce(list_sum([exp((s - k - 1) * ln(x) - x - lgamma(s - k)) FOR k IN range(dof // 2)]), 0)
                    + dof % 2 * sqrt(x) * exp(-x) / pi() / 8
                        * list_sum([exp(-k * k / 64) / (k * k / 64 + x) FOR k IN range(-56, 57)])
                END AS p_value
            FROM (SELECT *, dof / 2 AS s, statistic / 2 AS x FROM statistics)),
        ranked AS (
            SELECT *, row_number() OVER (ORDER BY round(p_value * 2 ** 53), feature_index) AS selection_rank
            FROM tests)
    """


def class_counts(pairs: str, group_by: str) -> str:
    """Build SQL that computes per-class ``support``, ``n_predicted`` and ``n_correct`` from suggestion pairs."""
    return f"""
        SELECT {group_by}, category, coalesce(support, 0) AS support, coalesce(n_predicted, 0) AS n_predicted,
            coalesce(n_correct, 0) AS n_correct
        FROM (
            SELECT {group_by}, category, count(*) AS support, count(*) FILTER (category = suggested) AS n_correct
            FROM ({pairs}) GROUP BY ALL)
        FULL JOIN (SELECT {group_by}, suggested AS category, count(*) AS n_predicted FROM ({pairs}) GROUP BY ALL)
            USING ({group_by}, category)
    """


def overall_scores(pairs: str, group_by: str) -> str:
    return f"""
        SELECT {group_by}, sum(support)::BIGINT AS n_pairs, sum(n_correct) / sum(support) AS accuracy,
            sum(support * 2 * n_correct / (support + n_predicted)) / sum(support) AS weighted_f1
        FROM ({class_counts(pairs, group_by)}) GROUP BY ALL
    """
