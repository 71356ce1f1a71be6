"""A small test warehouse of edge-case rows. All text, including the malformed lines, is synthetic."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

CATEGORY_WORDS = {
    "Books": "plot author chapter novel ending",
    "Music": "sound lyrics album chorus guitar",
    "Garden": "hose seeds spade lawn compost",
    "Écharpes": "laine soie chaude douce nouée",
}
COMMON_WORDS = "the a is great poor really x don't mp3_player café straße <b> 🙂🙂 ｚｚ ab\xa0cd 5€ ab٣cd".split(
    " "
)
STOPWORD_LINES = [
    "The",
    "\tthe ",
    "",
    "IS\r",
    "a\xa0",
    "don't",
    "sort of",
    "STRAßE",
    "back\\slash",
    "${x}",
    " ",
]

EDGE_CASE_REVIEWS = [
    ("Books", None),
    ("Books", ""),
    ("Books", " \t"),
    (None, "plot without a category"),
    ("", "an empty category"),
    ("books", "plot in a category of another case"),
    ("Garden ", "hose in a padded category"),
    ("Vouchers", "123 !!! a"),
    ("Vouchers", "The IS the"),
    ("Music", "sound " * 3000 + "coda"),
]

MALFORMED_LINES = [
    "",
    " \t",
    "null",
    "503",
    "plain text",
    "{}",
    '[{"category": "Books", "reviewText": "in an array"}]',
    '{"category": "Books", "reviewText": "cut off", "votes": [1,',
    '{"category": "Books", "reviewText": "glued"}{"category": "Music", "reviewText": "together"}',
    "{'category': 'Books', 'reviewText': 'single quotes'}",
    '{"category": "Books"}',
    '{"Category": "Books", "reviewText": "wrong case", "lot": 1}',
    '{"shop": {"category": "Books"}, "reviewText": "nested only", "lot": "a", "reply": null}',
    ' {"reviewText":5,"category":"Music","stars":4.5,"verified":true,"votes":[]}\t',
]


def generate_reviews(count, seed=0):
    """Yield ``(category, text)`` pairs whose words are strongly but not perfectly correlated with the category."""
    rng = random.Random(seed)
    for _ in range(count):
        category = rng.choices(list(CATEGORY_WORDS), weights=[5, 3, 2, 1])[0]
        topic_words = CATEGORY_WORDS[
            category if rng.random() < 0.93 else rng.choice(list(CATEGORY_WORDS))
        ].split()
        words = rng.choices(topic_words, k=rng.randint(1, 4)) + rng.choices(
            COMMON_WORDS, k=rng.randint(2, 8)
        )
        words += ["".join(rng.choices("klmno", k=3)) for _ in range(2)]
        rng.shuffle(words)
        yield category, rng.choice([" ", ", ", "\n"]).join(words).capitalize() + "!"


def as_json_line(category, text, **options):
    return json.dumps({"stars": 4, "reviewText": text, "category": category}, **options)


def generate_feed_events(count, seed=1):
    """Generate out-of-order, late and duplicate upsert events, skewed so that a third share one ``doc_id``."""
    rng = random.Random(seed)
    events = []
    for event_id, (category, text) in enumerate(
        [*generate_reviews(count, seed), *EDGE_CASE_REVIEWS]
    ):
        doc_id = (
            7
            if event_id % 3 == 0
            else rng.choice([rng.randrange(40), 2**33 + rng.randrange(40)])
        )
        arrived_at = datetime(2024, 3, 1, 5) + timedelta(hours=12 * rng.randrange(30))
        delay = rng.choice(
            [
                timedelta(0),
                timedelta(hours=24),
                timedelta(hours=24, microseconds=1),
                timedelta(60),
            ]
        )
        events.append(
            (
                event_id,
                doc_id,
                category,
                text,
                arrived_at - delay if event_id % 7 else None,
                arrived_at,
            )
        )
    events += rng.sample(events, count // 5)
    rng.shuffle(events)
    return events


def write_edge_case_warehouse(warehouse_dir):
    rng = random.Random(2)
    labeled_texts = [
        *generate_reviews(200),
        *EDGE_CASE_REVIEWS,
        *[("Books", "The same great plot again")] * 100,
    ]

    def write_table(name, columns, rows):
        pq.write_table(
            pa.table(list(zip(*rows)), columns.split()),
            warehouse_dir / f"{name}.parquet",
        )

    def random_posted_at():
        return rng.choice(
            [
                None,
                datetime(2020, 12, 31, 23, 59),
                datetime(2021, 1, 1),
                datetime(2023, 6, 1),
            ]
        )

    product_codes = [None, "", "P1", "P1", "P1", "P2", "P3"]
    reviews = [
        (doc_id, *pair, rng.choice(product_codes), random_posted_at())
        for doc_id, pair in enumerate(labeled_texts)
    ]
    write_table(
        "reviews", "doc_id category review_text product_code posted_at", reviews
    )
    write_table("documents", "doc_id lang text", [review[:3] for review in reviews])
    write_table("stopword_lines", "line_no line", enumerate(STOPWORD_LINES))
    write_table(
        "review_feed",
        "event_id doc_id category review_text changed_at arrived_at",
        generate_feed_events(120),
    )

    lines = (
        MALFORMED_LINES[:4]
        + [
            as_json_line(*pair, ensure_ascii=rng.random() < 0.5)
            for pair in labeled_texts
        ]
        + MALFORMED_LINES
    )
    numbered_lines = [(index**4 - 50, line) for index, line in enumerate(lines)]
    write_table(
        "review_lines", "line_id line", rng.sample(numbered_lines, len(numbered_lines))
    )

    suggestions = [
        (
            rng.choice([3, rng.randrange(330), rng.randrange(195, 215)]),
            rng.choice(["writer", "seller"]),
            rng.choice([None, "", "books", "Nonsense", "Books", "Books", "Music"]),
            rng.choice(
                [
                    None,
                    datetime(2024, 1, 7, 23, 59, 59),
                    datetime(2024, 1, 8),
                    datetime(2023, 12, 31),
                ]
            ),
        )
        for _ in range(400)
    ]
    write_table(
        "category_suggestions", "doc_id channel suggested suggested_at", suggestions
    )
