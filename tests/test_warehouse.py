from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from tendershare.errors import MissingTableError, TenderShareError
from tendershare.queries import matching
from tendershare.session import materialize, new_scratch_path
from tendershare.sources.folders import Journal
from tendershare.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.samples import make_dataframe


def test_replace_table_supports_reading_from_target_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "a folder"))
    assert warehouse.replace_table(spark.range(3), "t") == 3
    original_df = warehouse.read_table("t")
    assert (
        warehouse.replace_table(
            original_df.filter("id > 0").selectExpr("id * 10 AS id"), "t"
        )
        == 2
    )
    assert_same_rows(warehouse.read_table("t"), zip([10, 20]))
    assert_same_rows(original_df, zip(range(3)))


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace_table(spark.range(3), "t")
    with pytest.raises(Exception, match="lost"):
        warehouse.replace_table(
            spark.range(0, 100, 1, 4).selectExpr(
                "IF(id = 99, raise_error('lost'), id) AS id"
            ),
            "t",
        )
    assert warehouse.version("t") == 1
    assert_same_rows(warehouse.read_table("t"), zip(range(3)))


def test_append_resolves_columns_by_position_and_keeps_duplicates(spark, warehouse):
    warehouse.append_table(
        make_dataframe(spark, "a string, b string", [("1", "2")]), "t", position=0
    )
    warehouse.append_table(
        make_dataframe(spark, "b string, a string", [("1", "2"), ("3", None)]),
        "t",
        position=1,
    )
    assert_same_rows(
        warehouse.read_table("t").select("a", "b"),
        [("1", "2"), ("1", "2"), ("3", None)],
    )
    assert warehouse.read_table("t", after_version=1).count() == 2
    assert warehouse.read_table("t", after_version=2).count() == 0
    assert warehouse.position("t") == 1


def test_small_appends_are_compacted_automatically(spark, warehouse):
    folder_counts = []
    for row_id in range(66):
        assert warehouse.append_table(spark.range(row_id, row_id + 1, 1, 1), "t") == 1
        folder_counts.append(len(warehouse.locations("t")))
    assert max(folder_counts) == 14 and folder_counts[-1] == 3
    assert_same_rows(warehouse.read_table("t"), zip(range(66)))


def test_replace_partitions_overwrites_only_specified_partitions(spark, warehouse):
    partition_expr = expr("string(id % 3)")
    warehouse.replace_table(spark.range(6), "t", partition_expr)
    original_files = sorted(warehouse.read_table("t", ["0"]).inputFiles())
    warehouse.replace_partitions(spark.range(10, 11), "t", partition_expr, ["1", "2"])
    assert_same_rows(warehouse.read_table("t"), zip([0, 3, 10]))
    assert sorted(warehouse.read_table("t", ["0"]).inputFiles()) == original_files


def test_compaction_keeps_rows_and_position_and_leaves_old_folders_stale(
    spark, warehouse
):
    for position in range(3):
        warehouse.append_table(spark.range(2), "t", position=position)
    original_locations = warehouse.locations("t")
    assert not warehouse.stale_folders("t")
    assert warehouse.compact("t") == 6
    assert (
        len(warehouse.read_table("t").inputFiles()) == 1
        and warehouse.position("t") == 2
    )
    assert warehouse.stale_folders("t") == sorted(original_locations)


def test_missing_table_error_includes_table_names(spark, warehouse, tmp_path):
    with pytest.raises(MissingTableError, match="absent"):
        warehouse.read_table("absent")
    (tmp_path / "companies.parquet").touch()
    with pytest.raises(MissingTableError, match="establishments, tax_options"):
        matching.active_mei(spark, str(tmp_path))


def test_journal_rejects_duplicate_entry_number(warehouse):
    for entry_number in range(1, 12):
        journal = Journal(warehouse.folder, "log")
        assert len(journal) == entry_number - 1
        journal.add(entry_number, {"n": entry_number})
    with pytest.raises(FileExistsError):
        journal.add(11, {})
    assert journal.entry(11) == {"n": 11}


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(0, 1, 1, 1), "probe").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_checkpoint_dir_is_required_outside_local_mode(tmp_path, monkeypatch):
    def make_stub_session(master):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf={}, sparkContext=context)

    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert Path(new_scratch_path(make_stub_session("local[2]"), "x")).is_relative_to(
        tmp_path
    )
    with pytest.raises(TenderShareError, match="spark.checkpoint.dir"):
        new_scratch_path(make_stub_session("yarn"), "x")
