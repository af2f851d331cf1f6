"""Test KPIs end to end, from registry to report, on a synthetic dataset small enough to verify by hand."""

from datetime import date

import pytest

from tendershare.operators import kpis, ranking, reports
from tendershare.operators.contracts import (
    mei_contracts,
    filter_publication_window,
    valid_contracts,
)
from tendershare.operators.registry import active_mei
from tendershare.operators.totals import aggregate_totals
from tendershare.operators.unions import union_shards, union_shards_by_name
from tests import samples
from tests.compare import assert_same_rows
from tests.samples import contract, make_dataframe, table

AS_OF = date(2026, 5, 10)
A, B = (
    {"cnpj": f"00000000000{n}00", "razaosocial": f"Órgão {name}"}
    for n, name in ((1, "A"), (2, "B"))
)
FIRMS = [
    ("1", "JOÃO ALVES", "S", "1", "7", "1", "0111301", "SP"),
    ("2", "MARIA; DOCES", " s ", "0001", "22", " 1 ", "9999999", "RJ"),
    ("3", 'ACME "SUL"', "N", "0001", "33", "1", "0111301", "MG"),
    ("4", "ANA LIMA", "S", "0001", "44", "2", "0111301", "BA"),
    ("5", None, "S", "0001", "55", "1", "0111301", "PR"),
]


def rows(df):
    return [tuple(row) for row in df.collect()]


@pytest.fixture(scope="module")
def sources(spark):
    columns = (
        "cnpj_root",
        "legal_name",
        "mei_option",
        "cnpj_order",
        "cnpj_check",
        "status_code",
        "cnae_code",
        "uf",
    )
    firms = [dict(zip(columns, firm)) for firm in FIRMS]
    companies = [
        {**firm, "cnpj_root": firm["cnpj_root"].zfill(8)}
        for firm in firms
        if firm["legal_name"]
    ]
    tables = {"companies": companies, "establishments": firms, "tax_options": firms}
    return [table(spark, name, records) for name, records in tables.items()]


@pytest.fixture(scope="module")
def raw(spark):
    return samples.contracts(
        spark,
        contract(1, "00.000.001/0001-07", 100, "2026-05-01T10:00:00", orgaoentidade=A),
        contract(
            2,
            "00000001000107",
            None,
            "2026-05-01T23:30:00",
            orgaoentidade=B,
            tipopessoa="pj",
        ),
        contract(3, "00000002000122", 300, "2026-05-03T09:00:00", orgaoentidade=A),
        contract(4, "00000003000133", 500, "2026-05-03T09:00:00", orgaoentidade=A),
        contract(5, "00000004000144", 100, "2026-05-04T09:00:00", orgaoentidade=B),
        contract(
            6,
            "12345678901",
            50,
            "2026-05-04T09:00:00",
            orgaoentidade=B,
            tipopessoa="PF",
        ),
        contract(7, "123", 70, "2026-05-04T09:00:00", orgaoentidade=B),
        contract(
            8,
            "00000001000107",
            90,
            "2026-05-04T09:00:00",
            orgaoentidade=B,
            tipopessoa=None,
        ),
    )


@pytest.fixture(scope="module")
def match(spark, raw):
    cnaes_df = table(
        spark, "cnaes", [{"codigo": "0111301", "descricao": "Cultivo de arroz"}]
    )
    return lambda registry_df: (
        valid_contracts(raw),
        mei_contracts(valid_contracts(raw), registry_df, cnaes_df),
    )


def test_active_mei_registry(sources):
    assert_same_rows(
        active_mei(*sources),
        [
            ("00000001000107", "JOÃO ALVES", "SP", None, "0111301", "1", "S"),
            ("00000002000122", "MARIA; DOCES", "RJ", None, "9999999", " 1 ", "S"),
        ],
    )


def test_kpi_values(sources, raw, match):
    valid_df, mei_df = match(active_mei(*sources))
    tables = kpis.build_kpi_tables(valid_df, mei_df)
    assert rows(tables["kpi_participation"]) == [(3, 5, 0.6, 400.0, 1000.0, 0.4)]
    assert rows(tables["kpi_by_state"]) == [(1, "RJ", 1, 300.0), (2, "SP", 2, 100.0)]
    assert rows(tables["kpi_top_activities"]) == [
        (1, "9999999", "9999999", 1, 300.0),
        (2, "0111301", "Cultivo de arroz", 2, 100.0),
    ]
    assert rows(tables["kpi_top_agencies"]) == [
        (1, *A.values(), 2, 400.0),
        (2, *B.values(), 1, 0.0),
    ]
    daily_df = ranking.sort_by(tables["kpi_daily_series"], "dia")
    assert rows(daily_df) == [
        (date(2026, 5, 1), 2, 100.0),
        (date(2026, 5, 3), 1, 300.0),
    ]
    assert rows(kpis.match_funnel(raw, tables["kpi_participation"])) == [
        (8, 5, 3, 60.0, 40.0, 0.0004)
    ]
    assert_same_rows(
        kpis.supplier_revenue(mei_df),
        [
            ("00000001000107", "JOÃO ALVES", 2, 100.0, 50.0),
            ("00000002000122", "MARIA; DOCES", 1, 300.0, 300.0),
        ],
    )


def test_active_status_codes_are_configurable(sources, match):
    assert rows(kpis.kpi_participation(*match(active_mei(*sources, codes=["2"])))) == [
        (1, 5, 0.2, 100.0, 1000.0, 0.1)
    ]


def test_duplicate_registry_rows_fan_out_with_and_without_preaggregation(sources, raw):
    registry_df = union_shards([active_mei(*sources)] * 2)
    valid_df = valid_contracts(raw)
    for contracts_df in (valid_df, aggregate_totals(valid_df, "fornecedor_cnpj")):
        participation_df = kpis.kpi_participation(
            contracts_df, mei_contracts(contracts_df, registry_df)
        )
        assert (
            rows(participation_df)
            == rows(kpis.compute_participation(contracts_df, registry_df))
            == [(6, 5, 1.2, 800, 1000, 0.8)]
        )


def test_report_sections(sources, match):
    sections = reports.report_sections(
        kpis.build_kpi_tables(*match(active_mei(*sources))), AS_OF
    )
    assert rows(sections["cards"]) == [
        (1, "share_by_count", "60.00%", "3 de 5 contratos", "10/05/2026"),
        (2, "share_by_value", "40.00%", "R$ 400.00 de R$ 1.0 mil", "10/05/2026"),
        (3, "mei_value", "R$ 400.00", None, "10/05/2026"),
        (4, "mei_count", "3", None, "10/05/2026"),
    ]
    assert rows(sections["states"]) == [
        (1, "SP", 100.0, 0.0001, "R$ 100.00"),
        (2, "RJ", 300.0, 0.0003, "R$ 300.00"),
    ]


def test_report_shows_zeros_and_placeholders_without_matches(sources, match):
    tables = kpis.build_kpi_tables(*match(active_mei(*sources, codes=["8"])))
    assert rows(tables["kpi_participation"]) == [(0, 5, 0.0, None, 1000.0, None)]
    sections = reports.report_sections(tables, AS_OF)
    assert [card.value for card in sections["cards"].collect()] == [
        "0.0000%",
        "0.0000%",
        "R$ 0.00",
        "0",
    ]
    assert [
        row.is_placeholder for row in reports.report_manifest(sections, AS_OF).collect()
    ] == [False] + [True] * 5


def test_publication_window_bounds_are_inclusive(spark):
    days = [
        "2025-11-06T23:59:59",
        "2025-11-07",
        "2026-05-10T23:30:00-03:00",
        "2026-05-11",
        "2026-02-30",
        None,
    ]
    filtered_df = filter_publication_window(
        samples.contracts(spark, *(contract(1, day=day) for day in days)), AS_OF
    )
    assert rows(filtered_df.select("data_publicacao")) == list(zip(days[1:3]))


def test_ties_are_broken_by_ascending_key_with_nulls_last(spark):
    tied_df = make_dataframe(
        spark,
        "key string, value int",
        [(None, 1), *((f"{n:02d}", 1) for n in range(50, -1, -1))],
    )
    assert rows(ranking.top_k(tied_df, "value", 50, ["key"])) == [
        (n + 1, f"{n:02d}", 1) for n in range(50)
    ]
    assert rows(ranking.preview(tied_df, 2, ["key"])) == [("00", 1), ("01", 1)]
    assert ranking.sort_by(tied_df, "key").tail(1)[0].key is None


def test_union_by_position_and_by_name(spark):
    left_df = make_dataframe(spark, "a int, b int", [(1, 2)])
    right_df = make_dataframe(spark, "b int, c int", [(3, 4)])
    assert rows(union_shards([left_df, right_df, right_df])) == [(1, 2), (3, 4), (3, 4)]
    assert rows(union_shards_by_name([left_df, right_df])) == [
        (1, 2, None),
        (None, 3, 4),
    ]
