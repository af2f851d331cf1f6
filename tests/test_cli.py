"""Tests for the CLI, using a synthetic batch with one company."""

import json

from tendershare.cli import main
from tests.samples import make_establishment_line, make_zip


def test_end_to_end_from_archives_and_jsonl_to_csv_export(spark, tmp_path, capsys):
    archives, registry, warehouse, out = (
        str(tmp_path / name) for name in ("archives", "registry", "warehouse", "out")
    )
    # In this batch the status field is at position 4, and 02 means active.
    establishment = make_establishment_line(
        "1", "1", "7", status="2", name="02", cnae="0111301", uf="SP"
    )
    (tmp_path / "archives").mkdir()
    (tmp_path / "archives" / "batch.zip").write_bytes(
        make_zip(
            ("EMPRECSV", b"1;ANA"),
            ("SIMPLES", b"1;;;;S"),
            ("ESTABELE", establishment.encode()),
        )
    )
    contract = {
        "tipoPessoa": "PJ",
        "niFornecedor": "00000001000107",
        "valorGlobal": 10.5,
    }
    (tmp_path / "contracts.jsonl").write_text(
        json.dumps(contract | {"dataPublicacaoPncp": "2026-05-01"}) + "\n"
    )

    assert (
        main(
            [
                "--quiet",
                "expand",
                "--archives",
                archives,
                "--registry",
                registry,
                "--warehouse",
                warehouse,
            ]
        )
        == 0
    )
    assert main(["--quiet", "status", "--warehouse", warehouse]) == 1
    input_args = [
        "--registry",
        registry,
        "--contracts",
        str(tmp_path / "contracts.jsonl"),
        "--as-of",
        "2026-05-10",
    ]
    assert (
        main(
            [
                "refresh",
                *input_args,
                "--warehouse",
                warehouse,
                "--status-position",
                "4",
                "--status-codes",
                "02",
            ]
        )
        == 0
    )
    assert main(["--quiet", "status", "--warehouse", warehouse]) == 0
    assert (
        main(
            [
                "--quiet",
                "table",
                "kpi_by_state",
                "--warehouse",
                warehouse,
                "--out",
                out,
                "--format",
                "csv",
            ]
        )
        == 0
    )
    (export_path,) = (tmp_path / "out").glob("*.csv")
    assert export_path.read_text().splitlines() == [
        "position,uf,qtd_contratos,valor_total",
        "1,SP,1,10.5",
    ]
    assert "kpi_participation" in capsys.readouterr().out
    assert main(["--quiet", "query", "competitor_ranking", "--data", warehouse]) == 0
    assert "00000001000107" in capsys.readouterr().out

    series_args = [
        "--quiet",
        "series",
        "--warehouse",
        warehouse,
        "--as-of",
        "2026-05-10",
    ]
    assert main(series_args) == 1
    assert (
        main(
            [
                "--quiet",
                "refresh",
                *input_args,
                "--warehouse",
                warehouse,
                "--dated",
                "--days-back",
                "9",
            ]
        )
        == 0
    )
    assert main([*series_args, "--out", str(tmp_path / "days"), "--format", "csv"]) == 0
    daily_rows = next((tmp_path / "days").glob("*.csv")).read_text().splitlines()[1:]
    assert daily_rows[0] == "2026-05-10,1,2026-05-01,1,0,0,1,0.0,10.5"
    assert [row.split(",")[2] for row in daily_rows] == [
        f"2026-05-{day:02d}" for day in range(1, 11)
    ]


def test_queries_can_be_listed_and_run(spark, typical_dir, capsys):
    assert main(["--quiet", "list"]) == 0
    assert "None" not in capsys.readouterr().out
    assert main(["--quiet", "query", "kpi_participation", "--data", typical_dir]) == 0
    assert "share_contratos" in capsys.readouterr().out


def test_missing_input_is_reported_without_traceback(spark, tmp_path, caplog):
    assert main(["--quiet", "query", "kpi_participation", "--data", str(tmp_path)]) == 1
    assert "Missing table(s)" in caplog.text


def test_as_of_is_accepted_only_by_queries_with_run_date(spark, typical_dir, capsys):
    assert (
        main(
            [
                "--quiet",
                "query",
                "report_cards",
                "--data",
                typical_dir,
                "--as-of",
                "2031-02-03",
            ]
        )
        == 0
    )
    assert "03/02/2031" in capsys.readouterr().out
    assert (
        main(
            [
                "--quiet",
                "query",
                "kpi_by_state",
                "--data",
                typical_dir,
                "--as-of",
                "2031-02-03",
            ]
        )
        == 1
    )
