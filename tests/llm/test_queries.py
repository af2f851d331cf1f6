"""Tests for the built-in queries (SQL parity, empty tables, task retries) and the end-to-end pipeline."""

import hashlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

import corpus_pipeline
from tendershare.llm import corpus, queries, sql
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, to_multiset

SQL_BY_QUERY = {
    queries.near_duplicates: sql.NEAR_DUPLICATES,
    queries.exact_duplicates: sql.EXACT_DUPLICATES,
    queries.repeated_words: sql.REPEATED_WORDS,
}
QUERIES_WITHOUT_SQL = [
    queries.personal_data_spans,
    queries.secret_spans,
    queries.toxicity_grades,
    queries.token_digests,
    queries.repeated_bytes,
    queries.languages,
    queries.benchmark_leaks,
    corpus_pipeline.run,
]


def write_input_folder(rows: list[dict], typical_dir: str, folder) -> str:
    for name in ("labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{typical_dir}/{name}.parquet")[: len(rows)],
            folder / f"{name}.parquet",
        )
    schema = pa.schema(
        [
            *pq.read_schema(f"{typical_dir}/documents.parquet"),
            *((n, pa.string()) for n in CONFLICTING_COLUMN_NAMES),
        ]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / "documents.parquet")
    return str(folder)


@pytest.fixture
def failing_first_attempts(monkeypatch):
    """Simulate executor loss by failing the first task of every Python step once, after it has yielded its rows."""
    map_batches = corpus.map_batches

    def flaky_map_batches(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if (
                TaskContext.get().attemptNumber()
                == TaskContext.get().partitionId()
                == 0
            ):
                raise RuntimeError("made-up executor loss")

        return map_batches(df, fail_first_attempt, schema)

    monkeypatch.setattr(corpus, "map_batches", flaky_map_batches)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_despite_task_failures(
    spark, typical_dir, failing_first_attempts, query
):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{typical_dir}/documents.parquet'"
        )
        expected = connection.sql(SQL_BY_QUERY[query])
        actual_df = query(spark, typical_dir)
        assert actual_df.columns == expected.columns and to_multiset(
            actual_df
        ) == to_multiset(expected.fetchall())


@pytest.mark.parametrize(
    "query", [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL], ids=lambda query: query.__name__
)
def test_empty_tables_return_no_rows(spark, typical_dir, tmp_path, query):
    assert query(spark, write_input_folder([], typical_dir, tmp_path)).collect() == []


def test_spans_are_sorted_by_start_and_kind(spark, typical_dir, tmp_path):
    # Both the address and the token are synthetic.
    rows = [
        {
            "doc_id": 1,
            "text": "é 1.2.3.4@a.bc token=0123456789abcdef token%3Dmade-up-value",
        },
        {"doc_id": 2},
    ]
    folder = write_input_folder(rows, typical_dir, tmp_path)

    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    pii_spans = "email:2:14,ip:2:9"
    secret_spans = "assign:15:37,hex:21:37"
    assert to_multiset(queries.personal_data_spans(spark, folder)) == to_multiset(
        [
            (1, 1, 1, 0, 0, sha256_hex(pii_spans), pii_spans),
            (2, 0, 0, 0, 0, sha256_hex(""), ""),
        ]
    )
    assert to_multiset(queries.secret_spans(spark, folder)) == to_multiset(
        [
            (
                1,
                1,
                0,
                1,
                sha256_hex(secret_spans),
                f"{secret_spans},assign:38:59",
                True,
            ),
            (2, 0, 0, 0, sha256_hex(""), "", True),
        ]
    )


def test_pipeline_applies_every_stage(spark, typical_dir, tmp_path):
    source = pq.read_table(
        f"{typical_dir}/documents.parquet", filters=[("lang", "=", "en")]
    )
    words = " ".join(source["text"].to_pylist()).split()[::7]
    clean_texts = {n: " ".join(words[n::100][:200]) for n in range(100)}
    benchmark_text = pq.read_table(f"{typical_dir}/benchmark.parquet")["text"][
        0
    ].as_py()
    rows_to_drop = [
        (
            200,
            "Съешь же ещё этих мягких французских булок, да выпей чаю, и сразу станет веселее жить. "
            * 9,
        ),
        (-1, clean_texts[1].encode().upper().decode()),
        (2, clean_texts[2]),
        (203, f"{clean_texts[3]} and a little more"),
        (204, f"{' '.join(words[:150])} {benchmark_text}"),
        *EDGE_CASE_ROWS[:3],
    ]
    rows = [
        {"doc_id": n, "text": text, "lang": "en"} for n, text in clean_texts.items()
    ]
    rows += [{"doc_id": n, "text": text} for n, text in rows_to_drop]
    actual_df = corpus_pipeline.run(
        spark, write_input_folder(rows, typical_dir, tmp_path)
    ).select("doc_id", "decoded_sha256")
    assert to_multiset(actual_df) == to_multiset(
        (n, hashlib.sha256(text.encode()).hexdigest())
        for n, text in clean_texts.items()
    )
