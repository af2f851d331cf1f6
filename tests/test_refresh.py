"""End-to-end refresh tests. Expected tables are loaded without Spark and aggregated with the SQL statements."""

import hashlib
import io
import logging
import zipfile
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tendershare.errors import (
    CorruptInputError,
    EmptyTableError,
    MissingInputError,
    MissingTableError,
)
from tendershare.operators.kpis import KPI_TABLES
from tendershare.plans import publishing
from tendershare.plans.refresh import (
    TABLES,
    is_complete,
    refresh,
    summarize_refresh,
    read_run_log,
)
from tendershare.queries import analyses, audits, indicators, loading, matching, runs
from tendershare.queries.sql import load_statement
from tendershare.sources.schemas import SHARD_KINDS
from tendershare.sources.warehouse import Warehouse
from tests import plain_csv, samples
from tests.compare import assert_same_rows, connect_duckdb

AS_OF = date(2026, 5, 10)


def expected_tables(
    files: dict[str, bytes], data_dir: str, output_dir: Path
) -> dict[str, list[dict]]:
    def run_query(source_dir, name):
        return (
            connect_duckdb(source_dir)
            .sql(load_statement(name))
            .to_arrow_table()
            .to_pylist()
        )

    def is_in_window(published_at):
        try:
            return (
                date(2025, 11, 7)
                <= date.fromisoformat((published_at or "")[:10])
                <= AS_OF
            )
        except ValueError:
            return False

    tables = {
        kind.table: plain_csv.parse_table_rows(files, kind) for kind in SHARD_KINDS
    }
    tables["contracts"] = [
        samples.contract(
            *map(
                row.get,
                ("numero_controle", "ni_fornecedor", "valor_global", "data_publicacao"),
            ),
            tipopessoa=row["tipo_pessoa"],
            orgaoentidade={
                "cnpj": row["orgao_cnpj"],
                "razaosocial": row["orgao_razao"],
            },
            valor_global=row["valor_global"],
        )
        for row in run_query(data_dir, "land_contract_pages")
        if is_in_window(row["data_publicacao"])
    ]
    dataset_dir = samples.write_dataset(output_dir, tables)
    return tables | {
        name: run_query(dataset_dir, name) for name in TABLES if name not in tables
    }


def expected_summary(tables: dict[str, list[dict]]) -> list[tuple]:
    def sum_value_column(name):
        column = (
            "valor_total"
            if name in KPI_TABLES
            else "valor_global" if "contracts" in name else None
        )
        return column and float(sum(row[column] or 0 for row in tables[name]))

    return [(name, len(rows), sum_value_column(name)) for name, rows in tables.items()]


def read_archive_members(data_dir: str) -> dict[str, dict[str, bytes] | None]:
    def extract_members(content):
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            return {name: archive.read(name) for name in archive.namelist()}
        except Exception:
            return None

    return {
        name: extract_members(data)
        for name, data in plain_csv.read_packed_files(
            data_dir, "registry_archives"
        ).items()
    }


@pytest.mark.parametrize("tables", ["typical_dir", "awkward_dir"])
class TestDeliveredInputs:
    @pytest.fixture
    def data_dir(self, request, tables):
        return request.getfixturevalue(tables)

    def test_refresh(self, spark, data_dir, tmp_path):
        expected = expected_tables(
            plain_csv.read_packed_files(data_dir), data_dir, tmp_path
        )
        assert expected["mei_contracts"]
        assert_same_rows(
            runs.monthly_refresh(spark, data_dir), expected_summary(expected)
        )

    def test_restart(self, spark, data_dir, tmp_path):
        tables = expected_tables(
            plain_csv.read_packed_files(data_dir), data_dir, tmp_path
        )
        (totals,) = tables["kpi_participation"]
        expected = [
            ("valid", None, None, totals["contratos_total"], totals["valor_total"]),
            ("mei", None, None, totals["contratos_mei"], totals["valor_mei"]),
        ]
        for kpi, table_name, key_col, label_col in [
            ("state", "kpi_by_state", "uf", None),
            ("activity", "kpi_top_activities", "cnae_codigo", "cnae_descricao"),
            ("agency", "kpi_top_agencies", "orgao_cnpj", "orgao_razao"),
            ("day", "kpi_daily_series", "dia", None),
        ]:
            for row in tables[table_name]:
                group = row[key_col] and str(row[key_col]), row.get(label_col)
                expected.append((kpi, *group, row["qtd_contratos"], row["valor_total"]))
        assert_same_rows(runs.monthly_refresh_restart(spark, data_dir), expected)

    def test_archive_extraction(self, spark, data_dir):
        expected = []
        for archive, members in read_archive_members(data_dir).items():
            if members is None:
                expected.append((archive, None, "failed", None, None))
            for name, content in (members or {}).items():
                expected.append(
                    (
                        archive,
                        name,
                        "expanded",
                        len(content),
                        hashlib.sha256(content).hexdigest(),
                    )
                )
        assert_same_rows(loading.expand_registry_archives(spark, data_dir), expected)

    def test_first_run(self, spark, data_dir, tmp_path):
        archives = list(read_archive_members(data_dir).values())
        files = {
            name: content
            for members in archives
            for name, content in (members or {}).items()
        }
        tables = expected_tables(files, data_dir, tmp_path)
        n_failed = archives.count(None)
        metrics = (len(tables["active_mei"]), *tables["kpi_participation"][0].values())
        actual_df = runs.first_run_from_archives(spark, data_dir)
        assert_same_rows(actual_df, [(len(archives) - n_failed, n_failed, *metrics)])


@pytest.fixture
def folders(awkward_dir, tmp_path):
    landing_dir = samples.land(
        tmp_path / "landing", plain_csv.read_packed_files(awkward_dir)
    )
    return landing_dir, f"{awkward_dir}/contract_pages.parquet", str(tmp_path / "out")


def test_run_resumed_after_stop_and_failure_matches_fresh_run(
    spark, folders, monkeypatch
):
    warehouse = refresh(spark, *folders, AS_OF, stop_after="prepare")
    assert read_run_log(warehouse)[-1]["outcome"] == "unfinished"
    assert warehouse.version("active_mei") and not any(
        map(warehouse.version, KPI_TABLES)
    )

    def fail_after_partial_publish(warehouse):
        warehouse.replace_table(spark.range(1), "kpi_by_state")
        raise RuntimeError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="outage"):
        patch.setattr(publishing, "publish_kpis", fail_after_partial_publish)
        refresh(spark, *folders, AS_OF)
    assert (
        read_run_log(warehouse)[-1].items()
        >= {"outcome": "failed", "failed": ["publish KPIs"]}.items()
    )

    resumed_summary = summarize_refresh(refresh(spark, *folders, AS_OF)).collect()
    assert (
        read_run_log(warehouse)[-1].items()
        >= {"outcome": "succeeded", "n_run": 2}.items()
    )
    assert warehouse.version("companies") == warehouse.version("mei_contracts") == 1

    assert_same_rows(
        summarize_refresh(refresh(spark, *folders, AS_OF)), resumed_summary
    )
    assert warehouse.version("companies") == 2
    assert all("seconds" in entry for entry in read_run_log(warehouse)[1:])


def test_completed_steps_rerun_when_inputs_change(spark, folders):
    n_before = (
        refresh(spark, *folders, AS_OF, stop_after="load")
        .read_table("companies")
        .count()
    )
    Path(folders[0], "late.EMPRECSV").write_bytes(b"99;LATE")
    assert (
        refresh(spark, *folders, AS_OF, stop_after="load")
        .read_table("companies")
        .count()
        == n_before + 1
    )


def test_failed_import_aborts_run(spark, folders, tmp_path):
    with pytest.raises(MissingInputError):
        refresh(spark, str(tmp_path / "nothing"), *folders[1:], AS_OF)
    warehouse = Warehouse(spark, folders[2])
    assert read_run_log(warehouse)[-1]["outcome"] == "failed" and not warehouse.version(
        "active_mei"
    )


def test_month_without_contracts_produces_placeholders(spark, folders, tmp_path):
    pq.write_table(
        samples.make_arrow_table(
            "contract_pages", [samples.make_response(1, None, 204)]
        ),
        tmp_path / "none.parquet",
    )
    warehouse = refresh(
        spark, folders[0], str(tmp_path / "none.parquet"), folders[2], AS_OF
    )
    assert (
        publishing.read_report_manifest(warehouse, AS_OF)
        .where("is_placeholder")
        .count()
        == 5
    )

    warehouse.replace_table(
        warehouse.read_table("kpi_participation").limit(0), "kpi_participation"
    )
    with pytest.raises(EmptyTableError, match="kpi_participation"):
        publishing.publish_report(warehouse, AS_OF)


def test_report_error_lists_missing_kpi_tables(warehouse):
    with pytest.raises(MissingTableError, match=", ".join(KPI_TABLES)):
        publishing.publish_report(warehouse, AS_OF)


def test_refresh_fails_on_truncated_file_and_ignores_unrelated_file(
    spark, folders, tmp_path
):
    line = b'{"dataPublicacaoPncp": "2026-05-01", "_fornecedor_cnpj": null}\n'
    contracts_dir = tmp_path / "lines"
    samples.land(
        contracts_dir, {"a.jsonl": line + line[:20], "README.txt": b"not JSON"}
    )
    with pytest.raises(CorruptInputError, match="Refused a.jsonl for"):
        refresh(spark, folders[0], str(contracts_dir), folders[2], AS_OF)
    warehouse = Warehouse(spark, folders[2])
    assert not is_complete(warehouse) and not any(
        map(warehouse.version, ("contracts", *KPI_TABLES))
    )

    samples.land(contracts_dir, {"a.jsonl": line + line.replace(b"2026", b"2020")})
    assert is_complete(
        refresh(spark, folders[0], str(contracts_dir), folders[2], AS_OF)
    )
    assert_same_rows(
        warehouse.read_table("contracts").select("other_fields"),
        [('{"_fornecedor_cnpj":null}',)],
    )


def test_refresh_logs_metrics_and_queries_match_stored_tables(spark, folders, caplog):
    output_dir, as_of = folders[2], date(2026, 5, 12)
    caplog.set_level(logging.INFO, "tendershare")
    read_table = refresh(spark, *folders, as_of, codes=["2"]).read_table
    n_raw, n_valid, n_matched = (
        read_table(name).count()
        for name in ("contracts", "valid_contracts", "mei_contracts")
    )
    assert f"{n_valid} of {n_raw} contracts have a valid supplier id" in caplog.text
    assert (
        f"{n_raw}, 'contratos_validos': {n_valid}, 'contratos_mei': {n_matched}, 'pct_contratos'"
        in caplog.text
    )
    assert (
        "five rows:\n{'cnpj'" in caplog.text
        and "largest states:\n{'position': 1" in caplog.text
    )

    assert_same_rows(matching.active_mei(spark, output_dir), read_table("active_mei"))
    assert matching.mei_contracts(spark, output_dir).count() == n_matched > 0
    assert (
        indicators.kpi_participation(spark, output_dir).first().contratos_mei
        == n_matched
    )
    get_exclusion_reasons = audits.contract_exclusion_reasons
    assert_same_rows(
        get_exclusion_reasons(spark, output_dir),
        get_exclusion_reasons(spark, output_dir, codes=["2"]),
    )
    trend_df = analyses.daily_trend(spark, output_dir)
    assert max(row.dia for row in trend_df.collect()) == as_of
    assert all("/current_contracts/" in path for path in trend_df.inputFiles())


def test_stored_runs_are_queried_with_their_own_settings(spark, awkward_dir, tmp_path):
    tables = expected_tables(
        plain_csv.read_packed_files(awkward_dir), awkward_dir, tmp_path
    )
    settings = ((date(2026, 4, 12), 90, ("2", "1")), (AS_OF, 184, ("1",)))
    daily_pdf = runs.query_stored_runs(spark, awkward_dir, settings).toPandas()
    first_run = daily_pdf[daily_pdf.run_date != AS_OF]
    second_run = daily_pdf[daily_pdf.run_date == AS_OF]
    assert (
        list(first_run.position) == list(range(1, 92))
        and set(first_run.status_codes) == {"1,2"}
        and len(second_run) == 185
    )
    assert (
        first_run.mei_ativos.min()
        > second_run.mei_ativos.max()
        == len(tables["active_mei"])
    )
    for column in ("contratos_mei", "contratos_total", "valor_mei", "valor_total"):
        assert second_run[column].sum() == pytest.approx(
            tables["kpi_participation"][0][column]
        )
