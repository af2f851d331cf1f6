"""Compare every query that has a SQL equivalent with its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tendershare.errors import MissingInputError
from tendershare.queries import catalog
from tendershare.queries.sql import list_statement_names
from tests.compare import assert_matches_sql

QUERIES = catalog()
QUERIES_REQUIRING_JSONL = ("stage_contracts", "publish_kpi_tables")


def compare(spark, data_dir, tables, name):
    if tables == "empty_dir" and name in QUERIES_REQUIRING_JSONL:
        with pytest.raises(MissingInputError, match="No landed contracts"):
            QUERIES[name](spark, data_dir)
    else:
        assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases concurrently, since a single query leaves most cores idle on tables this small."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(
            compare, spark, request.getfixturevalue(case["tables"]), **case
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_statement_names())
@pytest.mark.parametrize("tables", ["typical_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
