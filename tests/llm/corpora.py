"""Small synthetic corpora that cover common edge cases."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

LONG_TEXT = " ".join(f"w{n * n % 9973}x{n // 4000}" for n in range(40_000))
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "Née 字 \U0001f60a\x00 no\xa0break"),
    (None, "a text without an id"),
    (None, None),
    (9005, "this row comes twice over"),
    (9005, "this row comes twice over"),
    (9006, "one id"),
    (9006, "for two texts"),
    (9007, LONG_TEXT),
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "id",
    "n",
    "sort_id",
    "text_hash",
    "key_hash",
    "kept",
    "first",
    "spans",
    "count",
    "number",
    "grade",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, extra string columns and conflicting columns in up to 3 partitions."""
    rows, columns = list(rows), ["doc_id", "text", *extra_columns]
    schema = ", ".join(
        f"{name} {'long' if name == 'doc_id' else 'string'}" for name in columns
    )
    table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(columns)}
    )
    return (
        spark.createDataFrame(table, schema)
        .coalesce(3)
        .selectExpr("*", *(f"'{n}' AS `{n}`" for n in CONFLICTING_COLUMN_NAMES))
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def collect_retained_docs(filtered_df: DataFrame, input_df: DataFrame) -> Counter:
    """Assert that a filter preserved the input columns and return the retained (doc_id, text) pairs as a multiset."""
    rows = filtered_df.collect()
    assert filtered_df.dtypes == input_df.dtypes and all(
        row[-len(CONFLICTING_COLUMN_NAMES) :] == CONFLICTING_COLUMN_NAMES
        for row in rows
    )
    return Counter(row[:2] for row in rows)


def random_words(rng: random.Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Sample ``n_words`` words with replacement from a synthetic vocabulary of size ``vocabulary``."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with up to ``n_edits`` random insertions, deletions and substitutions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = random_words(
            rng, rng.randrange(2), vocabulary=8
        )
    return words
