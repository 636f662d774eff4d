"""Helpers for building small test corpora. All texts in these tests are synthetic."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Syllables used to generate words in each synthetic language.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne", "ra", "si", "po"],
    "bb": ["sch", "ung", "ter", "öl", "ein", "brä", "ne", "kt"],
    "cc": ["да", "но", "ми", "ст", "ов", "ре", "жи", "лу"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "no\u00a0break\u2003wide \x1c\x00 controls",
    "ÀÉÎ İstanbul ẞ 😀 日本語",
    "x" * 5000,
    "again " * 200,
]


def words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_sentence(rng: random.Random, count: int = 60, language: str = "aa") -> str:
    return " ".join(words(rng, count, language)).capitalize() + "."


def create_documents_table(texts, **columns) -> pa.Table:
    """Build an Arrow table of documents, defaulting to zero-based IDs and a single language and source."""
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["aa"] * len(texts),
        "source": ["site"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return pa.table(
        {name: list(values) for name, values in (defaults | columns).items()},
        DOCUMENT_SCHEMA,
    )


def create_documents_df(spark, texts, **columns):
    return spark.createDataFrame(create_documents_table(texts, **columns)).repartition(
        3
    )


def collect_by_doc_id(df, column):
    """Collect a column's values into a list ordered by doc_id."""
    return df.orderBy("doc_id").select(column).toArrow()[0].to_pylist()
