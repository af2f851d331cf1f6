"""Tests that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts.

All IDs are synthetic and all outages are simulated.
"""

import random
import shutil
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tendershare.operators.contracts import normalize_contracts
from tendershare.operators.registry import distinct_suppliers
from tendershare.queries import streams
from tendershare.sources.dataset import Dataset
from tendershare.sources.schemas import ESTABLISHMENTS
from tendershare.sources.warehouse import Warehouse
from tendershare.streaming.contracts import (
    track_daily_series,
    track_participation,
    track_revenue_alerts,
    track_versions,
    read_tracked_versions,
)
from tendershare.streaming.landing import append_shards
from tests import plain_csv
from tests.compare import assert_same_rows, connect_duckdb
from tests.samples import (
    REGISTRY_SCHEMA,
    make_arrow_table,
    contract,
    make_dataframe,
    land,
)


class CrashAfterCommit(Warehouse):
    """Warehouse that, when armed, fails after its next commit, before the batch's other writes and Spark's commit."""

    is_armed = False

    def _write(self, *args):
        n_rows = super()._write(*args)
        if self.is_armed:
            self.is_armed = False
            raise RuntimeError("made-up outage")
        return n_rows


def run_stream_with_outage(warehouse, write_part, run_stream):
    """Stream three input parts: stop cleanly after the first, fail mid-batch on the second, restart with the third."""
    write_part(0)
    run_stream()
    write_part(1)
    warehouse.is_armed = True
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        run_stream()
    write_part(2)
    return run_stream()


def test_polling_stream_updates_daily_totals_for_late_contract(
    spark, warehouse, tmp_path
):
    (tmp_path / "contracts.parquet").mkdir()
    supplier_id = "00000001000107"
    registry_df = make_dataframe(
        spark, REGISTRY_SCHEMA, [(supplier_id, None, "SP", None, None)]
    )
    stream_df = normalize_contracts(
        Dataset(spark, str(tmp_path)).stream_table("contracts")
    )
    query = track_daily_series(
        stream_df, registry_df, warehouse, interval="100 milliseconds"
    )
    try:
        for index, day in enumerate(["2026-01-05", "2026-05-01", "2026-01-05"]):
            pq.write_table(
                make_arrow_table("contracts", [contract(index, supplier_id, 10, day)]),
                tmp_path / "next",
            )
            (tmp_path / "next").rename(
                tmp_path / "contracts.parquet" / f"{index}.parquet"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        warehouse.read_table("live_daily_series"),
        [(date(2026, 1, 5), 2, 20), (date(2026, 5, 1), 1, 10)],
    )


@pytest.mark.parametrize(
    "track", [track_versions, track_participation, track_revenue_alerts]
)
def test_small_batch_does_not_scan_full_history(
    spark, warehouse, tmp_path, monkeypatch, configured, track
):
    (tmp_path / "contracts.parquet").mkdir()
    supplier_ids = [f"{n:014d}" for n in range(300)]
    read_row_counts = []
    original_read = Warehouse._read
    suppliers_df = distinct_suppliers(
        make_dataframe(
            spark,
            REGISTRY_SCHEMA,
            [(cnpj, None, "SP", None, None) for cnpj in supplier_ids],
        )
    )

    def process_batch(name, rows):
        pq.write_table(
            make_arrow_table("contracts", rows),
            tmp_path / "contracts.parquet" / f"{name}.parquet",
        )
        stream_df = normalize_contracts(
            Dataset(spark, str(tmp_path)).stream_table("contracts")
        )
        with configured({"spark.sql.shuffle.partitions": "2"}):
            query = (
                track(stream_df, warehouse)
                if track is track_versions
                else track(stream_df, suppliers_df, warehouse)
            )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsUpdated

    def read_and_count_rows(*args):
        read_row_counts.append(original_read(*args).count())
        return original_read(*args)

    process_batch(
        "history",
        [
            contract(n, supplier_ids[n % 300], 10, f"{2020 + n // 300}-05-01")
            for n in range(1800)
        ],
    )
    monkeypatch.setattr(Warehouse, "_read", read_and_count_rows)
    assert (
        process_batch(
            "correction",
            [contract(0, supplier_ids[0], 99_000, "2020-05-01", version=2)],
        )
        == 1
    )
    assert sum(read_row_counts) < 150


def test_directory_count_and_commit_size_stay_bounded_across_batches(
    spark, warehouse, tmp_path, configured
):
    (tmp_path / "contracts.parquet").mkdir()
    for n in range(50):
        rows = [
            contract(n + 1, "0" * 14, 10, "2026-05-01"),
            contract(0, "0" * 14, 7, "2026-05-01", version=n % 5 + 1),
        ]
        pq.write_table(
            make_arrow_table("contracts", rows),
            tmp_path / "contracts.parquet" / f"{n}.parquet",
        )
    stream_df = normalize_contracts(
        Dataset(spark, str(tmp_path)).stream_table("contracts", files_per_batch=1)
    )
    with configured({"spark.sql.shuffle.partitions": "1"}):
        query = track_versions(stream_df, warehouse)
    query.awaitTermination()
    assert [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ] == [2] * 50
    assert (
        read_tracked_versions(warehouse).count() == 51
        and len(warehouse.locations("contract_versions")) < 10
    )
    commits = list(
        (tmp_path / "warehouse" / "contract_versions" / "_commits").glob("*.json")
    )
    assert (
        len(commits) == 50 and max(commit.stat().st_size for commit in commits) < 3000
    )


def test_each_shard_is_appended_exactly_once(spark, awkward_dir, tmp_path):
    files = plain_csv.read_packed_files(awkward_dir)
    warehouse = CrashAfterCommit(spark, str(tmp_path / "warehouse"))

    def write_part(part):
        land(tmp_path / "landing", dict(list(files.items())[part::3]))

    def run_stream():
        append_shards(
            str(tmp_path / "landing"), warehouse, files_per_batch=2
        ).awaitTermination()

    run_stream_with_outage(warehouse, write_part, run_stream)
    expected = [
        tuple(row.values()) for row in plain_csv.parse_table_rows(files, ESTABLISHMENTS)
    ]
    assert_same_rows(warehouse.read_table("establishments"), expected)


@pytest.mark.parametrize("tables", ["typical_dir", "empty_dir"])
def test_shard_summary(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = plain_csv.parse_table_rows(
        plain_csv.read_packed_files(data_dir), ESTABLISHMENTS
    )
    total_counts = Counter((row["file_name"], row["uf"]) for row in rows)
    active_counts = Counter(
        (row["file_name"], row["uf"])
        for row in rows
        if (row["status_code"] or "").strip(" ") == "1"
    )
    assert_same_rows(
        streams.stream_shard_append(spark, data_dir),
        [(*key, n, active_counts[key]) for key, n in total_counts.items()],
    )
