"""Small test corpora. All text, including insults and personal data, is synthetic."""

import random
import re
import string
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from termsieve.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "ka ki ko ta ti to na ni no ma mi mo ra ri ro sa".split(),
    "bb": "sch ung ber ach lich ver ein heit gen pf tz eck ült orm".split(),
    "cc": "жа зо ле ни ту ры пш ёв ск ию дь мо ха чи".split(),
}

# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key word bits score spans strict_spans redacted copy draw n_rows place label block pivot size rate seed ticket "
    "count host content matches toxic trains deleted signature statistics languages kept words entry Weight a.b"
).split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )


def generate_text(rng, n_words, lang="aa"):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 3)))
        for _ in range(n_words)
    )


def apply_random_edits(rng, text, n_edits):
    """Apply ``n_edits`` random word-level deletions, substitutions or insertions to the text."""
    tokens = text.split()
    for index in sorted(rng.sample(range(len(tokens)), n_edits), reverse=True):
        new_word = "".join(rng.choices(string.ascii_lowercase, k=9))
        tokens[index : index + 1] = rng.choice(
            [[], [new_word], [new_word, tokens[index]]]
        )
    return " ".join(tokens)


def make_documents(spark, texts):
    """Create a multi-partition documents DataFrame with ids starting at 0."""
    return create_small_dataframe(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(3)


def make_edge_case_rows():
    """Return rows with nulls in every column, blank and very long texts, unusual characters and duplicates.

    The duplicates include whole rows, ids and texts.
    """
    rng = random.Random(0)
    typical_text = generate_text(rng, 40)
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "ONE",
        "É é\u00a0x 😀 \0",
        "\ufeff" + typical_text,
        typical_text,
        typical_text,
        "1" * 30_000,
    ]
    texts += [
        "x" * 200_000,
        generate_text(rng, 120_000),
        "a b c d e " * 5,
        "same line\nsame line\n\n\nsame line\r",
    ]
    rows = [
        (doc_id, text, "aa", f"s{doc_id % 2}", None)
        for doc_id, text in enumerate(texts, start=-2)
    ]
    duplicate_row = (2**62, generate_text(rng, 30), None, None, 5)
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (None, generate_text(rng, 20), None, "", 1),
        (None, None, None, None, None),
    ]


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def make_edge_case_documents(spark):
    return with_conflicting_columns(
        create_small_dataframe(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA)
    )


def make_empty_documents(spark):
    return create_small_dataframe(spark, [], DOCUMENTS_SCHEMA)


def write_tables(data_dir, docs, labels=(), benchmark=()):
    """Write the documents, labels and benchmark tables as Parquet and return the directory path."""
    long_type = pa.int64()
    int_type = pa.int32()
    string_type = pa.string()
    tables = {
        "documents": (
            docs,
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
        ),
        "labels": (
            labels,
            {"doc_id": long_type, "quality": int_type, "toxic": int_type},
        ),
        "benchmark": (benchmark, {"item_id": long_type, "text": string_type}),
    }
    for name, (rows, fields) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(fields, row)) for row in rows], pa.schema(fields)
        )
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that the result matches a DuckDB reference query, comparing only the columns the query selects."""
    connection = duckdb.connect(config={"memory_limit": "4GB"})
    connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
    ids = [
        str(doc_id)
        for (doc_id,) in connection.sql(
            "SELECT DISTINCT doc_id FROM documents"
        ).fetchall()
    ]
    connection.register(
        "checksums",
        pa.table({"digits": ids, "checksum": [zlib.crc32(i.encode()) for i in ids]}),
    )
    connection.execute(
        "CREATE MACRO crc32(given) AS (SELECT checksum FROM checksums WHERE digits = given)"
    )
    expected = connection.sql(sql)
    assert_same_rows(result_df.select(*expected.columns), expected.fetchall())
