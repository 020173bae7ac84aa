"""Small edge-case tables with boundary values, skewed so a third of the rows share one hot key.

All names, addresses, numbers and deliberately malformed text are synthetic test data.
"""

import random
from datetime import date, datetime
from decimal import Decimal

from feedbackmart.schema import (
    FEED,
    LEXICON,
    ORDER_STATUSES,
    RAW_CUSTOMER_LOG,
    RAW_FEEDBACK_LOG,
    RAW_TABLES,
    STAR_TABLES,
    TEXT_LENGTHS,
)

KEYED_TABLES = (*RAW_TABLES, *STAR_TABLES, RAW_FEEDBACK_LOG, RAW_CUSTOMER_LOG)
ALL_TABLES = (FEED, *KEYED_TABLES, LEXICON)

# U+FF5E sorts before U+1F600 by code point, but after it by UTF-16 code unit.
TEXTS = [
    "",
    " ",
    "Ann",
    "ann",
    "Ann ",
    "n/a",
    "null",
    "a,b",
    'a "b"',
    '"',
    "back\\",
    "a\r\nb",
    "a\nb",
    "\ttab",
    "#hash",
    "007",
    "～",
    "😀",
]
WORDS = [
    "Good",
    "good.",
    "bad",
    "BAD!",
    "boxes",
    "box",
    "the",
    "us",
    "xs",
    "was",
    "wouldn't",
    "n't",
    "it's",
    "it's's",
    "add-on",
    "3.50",
    "o'clock",
    "'quoted'",
    "end-",
    "Größe",
    "ПЛОХО",
    "箱は青い",
    "𝒜𝒜",
    "ｚｚ",
    "a",
    "42",
    "can’t",
    "👍",
    "under_score",
    "\r\n",
    '"',
    ",",
]
DAYS = [
    date(1, 1, 1),
    date(1582, 10, 10),
    date(2020, 2, 29),
    date(2021, 1, 3),
    date(2023, 6, 30),
    date(2023, 7, 1),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 12, 30),
    date(2025, 1, 29),
    date(2025, 1, 30),
    date(9999, 12, 31),
]
AMOUNTS = [
    Decimal(text) for text in ("0.00", "-5.10", "19.99", "99999999.99", "-99999999.99")
]

VALID_VALUES = {
    "email": ["a@x.example", " A@X.example ", "b@x.example", "@", "no-at", "a＠x", ""],
    "phone_number": [
        "0555000111",
        "555000111",
        "0555000222\n",
        "+5550001112",
        "٠١٢٣٤٥٦٧٨٩",
        "",
    ],
    "gender": ["😀" * 10, "female", ""],
    "age": [-1, 17, 18, 25, 26, 35, 36, 45, 46, 60, 61, 80, 81],
    "rating": [1, 2, 3, 4, 4, 5, 5, 5, 5, 5, 5],
    "order_status": [*ORDER_STATUSES * 3, "shipped", ""],
    "sentiment": ["positive", "positive", "neutral", "negative"] * 4
    + ["neutral ", "Positive", ""],
    "product_category": ["Camping", "camping", "Camping ", "Décor", ""],
    "feedback_date": DAYS,
    "order_date": DAYS[:4],
    "total_amount": AMOUNTS,
    "product_price": AMOUNTS,
    "stored_at": [datetime(2024, 12, 14, 23, 59, 59, 999999)] * 2
    + [datetime(2024, 12, 15)],
    "cal_year": [2020, 2022, 2023, 2024],
    **dict.fromkeys(
        ["cal_month", "cal_day", "cal_week", "cal_quarter", "category_number"], [1, 2]
    ),
}
BAD_DATES = [
    "2025-02-30",
    "2023-02-29",
    "0000-01-01",
    " 2025-01-01",
    "2025-01-01\n",
    "2025-1-1",
    "2025-01",
    "2025-01-01 00:00:00",
    "20250101",
    "+2025-01-01",
    "２０２５-01-01",
    " ",
    "",
]
INVALID_VALUES = {
    "rating": [0, 6, -1],
    **dict.fromkeys(["feedback_date", "order_date"], BAD_DATES),
    **dict.fromkeys(
        ["total_amount", "product_price"], [Decimal(10**8), Decimal(-(10**8))]
    ),
    **{column: ["é" * max_length + " "] for column, max_length in TEXT_LENGTHS.items()},
}
ARRIVAL_TIMES = [
    datetime(2025, 2, 28, 23, 59, 59, 999999),
    datetime(2025, 3, 1),
    datetime(2025, 3, 1, 12),
]

IDS = [-(2**63), -1, 0, *range(1, 300), 2**40, 2**63 - 1]
DATE_IDS = list(range(-2, 14))
HOT_ID = 7


def _random_value(rng, column):
    if rng.random() < 0.06:
        return None
    if column.endswith("_id"):
        ids = DATE_IDS if column == "date_id" else IDS
        return HOT_ID if rng.random() < 1 / 3 else rng.choice(ids)
    if column == "review_text":
        return " ".join(rng.choices(WORDS, k=rng.randrange(9)))
    return rng.choice(VALID_VALUES.get(column, TEXTS))


def _generate_table_rows(rng, table):
    ids = DATE_IDS if table.key == "date_id" else IDS
    keys = sorted({HOT_ID, *rng.sample(ids, len(ids) * 3 // 4)})
    return [
        {table.key: key, **{c: _random_value(rng, c) for c in table.attributes}}
        for key in keys
    ]


def _generate_feed_rows(rng):
    invalid_fields = [
        (column, value)
        for column, choices in INVALID_VALUES.items()
        for value in choices
    ]
    lines = []
    for line_no in rng.sample(range(10**12), 500):
        row = {column: _random_value(rng, column) for column in FEED.columns[3:]}
        row.update(
            {c: day.isoformat() for c, day in row.items() if isinstance(day, date)}
        )
        file_id = rng.randrange(12)
        if file_id < 3 and invalid_fields:
            row.update(
                [
                    invalid_fields.pop(),
                    *rng.sample(
                        invalid_fields, min(len(invalid_fields), rng.randrange(2))
                    ),
                ]
            )
        row.update(
            line_no=line_no, file_id=file_id, received_at=rng.choice(ARRIVAL_TIMES)
        )
        lines.append(row)
    redelivered = [{**row, "line_no": row["line_no"] + 1} for row in lines[:30]]
    lines += redelivered + lines[20:60] + lines[:1] * 200
    rng.shuffle(lines)
    return lines


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    lexicon = [
        ("the", True, None),
        ("was", True, "wa"),
        ("it", True, None),
        ("boxes", False, "box"),
        ("box", False, "crate"),
        ("us", False, "the"),
        ("xs", False, "x"),
        ("good", False, None),
    ]
    return {
        FEED: _generate_feed_rows(rng),
        LEXICON: [dict(zip(LEXICON.columns, entry)) for entry in lexicon],
        **{table: _generate_table_rows(rng, table) for table in KEYED_TABLES},
    }
