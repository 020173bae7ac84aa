"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# U+212A and U+0130 turn into ASCII letters under a full Unicode lower-casing.
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "!?", "\0", "x" * 5000, "K İ É é 😀 箱 a"]

_SYLLABLES = {
    "en": "th er an ing tion wh ea ble".split(),
    "de": "sch ung keit ä ö ß pf lich".split(),
    "fr": "é è eau oi que ç elle eux".split(),
}


def documents(spark, rows):
    """Build a documents DataFrame from texts, or tuples that begin with ``doc_id`` and ``text``."""
    tuples = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    records = [
        {**dict(zip(DOCUMENTS_SCHEMA.names, row)), "n_chars": len(row[1] or "")}
        for row in tuples
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).repartition(2)


def make_pages_df(spark, rows):
    records = [dict(zip(PAGES_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, PAGES_SCHEMA)
    ).repartition(2)


def words_of(text, pattern):
    return re.findall(pattern, (text or "").encode().lower().decode())


def generate_text(seed, n_words, language="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[language], k=3)) for _ in range(n_words)
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
