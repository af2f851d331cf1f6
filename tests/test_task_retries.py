"""Test that file writes are idempotent when Spark retries tasks that fail midway, as on executor loss."""

import pytest
from pyspark import TaskContext

from tendershare.sources.landing import land_files, land_lines
from tendershare.sources.portal import read_json_lines
from tests.compare import assert_same_rows


@pytest.fixture
def flaky(spark, configured):
    """Yield a DataFrame of IDs 0 to 399 whose four tasks each fail halfway through their first attempt."""

    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 5 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made-up executor loss")
            yield batch

    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        yield spark.range(0, 400, 1, 4).mapInArrow(fail_first_attempt, "id bigint")


def test_replace_table_writes_and_counts_each_row_once_on_retry(flaky, warehouse):
    assert warehouse.replace_table(flaky, "t") == 400
    assert_same_rows(warehouse.read_table("t"), zip(range(400)))


def test_land_files_leaves_no_duplicate_or_partial_files_on_retry(flaky, tmp_path):
    land_files(
        flaky.selectExpr(
            "string(id) AS file_name", "binary(repeat(string(id), 9)) AS content"
        ),
        str(tmp_path),
    )
    content_by_name = {path.name: path.read_text() for path in tmp_path.iterdir()}
    assert content_by_name == {str(row_id): str(row_id) * 9 for row_id in range(400)}


def test_land_lines_writes_each_line_once_on_retry(spark, flaky, tmp_path):
    lines_df = flaky.selectExpr(
        "string(id % 3) AS file_name", "id AS line_id", "string(id) AS json_text"
    )
    landed_df = read_json_lines(spark, land_lines(lines_df, str(tmp_path)))
    assert_same_rows(
        landed_df, [(str(row_id % 3), str(row_id)) for row_id in range(400)]
    )
