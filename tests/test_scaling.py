"""Tests for the physical plan properties needed to run at scale. The skewed data is synthetic."""

import re
from itertools import product

import pytest

from tendershare.operators import contracts, names, registry
from tendershare.plans.contracts import store_mei_contracts
from tendershare.queries import analyses, audits, indicators, matching, report
from tendershare.queries.inputs import Inputs
from tests.compare import assert_same_rows
from tests.samples import make_dataframe, table

LARGE_INPUT_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def largest_task_share(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = (
        df.selectExpr("spark_partition_id() AS task", "hash(*) AS uses_every_column")
        .toPandas()
        .task
    )
    return partition_ids.value_counts(normalize=True).max()


@pytest.fixture(scope="module")
def registry_tables(spark):
    """Build skewed registry tables where a third of the establishments belong to company 0."""
    companies_df = spark.range(20_000).selectExpr(
        "string(id) AS cnpj_root", "md5(string(id)) AS legal_name", "'S' AS mei_option"
    )
    establishments_df = spark.range(0, 20_000, 1, 16).selectExpr(
        "string(IF(id % 3 = 0, 0, id)) AS cnpj_root",
        "string(IF(id % 3 = 0, id DIV 3, 0)) AS cnpj_order",
        "'0' AS cnpj_check",
        "'1' AS status_code",
        "'SP' AS uf",
        "md5(string(id)) AS municipality_code",
        "'0111301' AS cnae_code",
    )
    return (
        companies_df.drop("mei_option"),
        establishments_df,
        companies_df.drop("legal_name"),
    )


@pytest.fixture(scope="module")
def skewed_contracts(spark):
    """Build skewed contracts where a third of the rows belong to one supplier."""
    return spark.range(0, 60_000, 1, 16).selectExpr(
        "md5(string(id)) AS numero_controle",
        "id AS atualizado_em",
        "lpad(IF(id % 3 = 0, 0, id % 20000), 8, '0') || '000000' AS fornecedor_cnpj",
    )


def test_skewed_company_key_is_split_across_tasks(registry_tables, configured):
    with configured(LARGE_INPUT_CONFIG):
        assert largest_task_share(registry.active_mei(*registry_tables)) < 0.1
        assert (
            largest_task_share(registry.active_mei_with_counts(*registry_tables)) < 0.1
        )


@pytest.mark.parametrize(
    "match", [contracts.mei_contracts, contracts.current_contracts]
)
def test_skewed_supplier_key_is_split_across_tasks(
    registry_tables, skewed_contracts, configured, match
):
    with configured(LARGE_INPUT_CONFIG):
        assert (
            largest_task_share(
                match(skewed_contracts, registry.active_mei(*registry_tables))
            )
            < 0.1
        )


def test_naive_join_with_aggregate_remains_skewed(
    registry_tables, skewed_contracts, configured
):
    suppliers_df = registry.distinct_suppliers(
        registry.active_mei_with_counts(*registry_tables)
    )
    with configured(LARGE_INPUT_CONFIG):
        joined_df = skewed_contracts.join(
            suppliers_df.withColumnRenamed("cnpj", "fornecedor_cnpj"),
            "fornecedor_cnpj",
            "left",
        )
        assert largest_task_share(joined_df) > 0.33


def test_null_supplier_keys_do_not_cause_skew(
    registry_tables, skewed_contracts, configured
):
    suppliers_df = registry.distinct_suppliers(
        registry.active_mei_with_counts(*registry_tables)
    )
    null_skewed_df = skewed_contracts.replace(
        {"0" * 14: None}, subset="fornecedor_cnpj"
    )
    with configured(LARGE_INPUT_CONFIG | {"spark.sql.adaptive.enabled": "false"}):
        assert (
            largest_task_share(contracts.flag_mei(null_skewed_df, suppliers_df)) < 0.1
        )


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (indicators.kpi_participation, 5),
        (indicators.kpi_by_state, 6),
        (indicators.supplier_revenue, 6),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_supplier_totals_are_joined_without_extra_shuffles(
    spark, typical_dir, configured, capsys, query, n_shuffles
):
    with configured(LARGE_INPUT_CONFIG):
        assert (
            get_query_plan(query(spark, typical_dir), capsys).count(
                "Arguments: hashpartitioning"
            )
            <= n_shuffles
        )


def test_query_leaves_session_config_unchanged(spark, typical_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    matching.valid_contracts(session, typical_dir).collect()
    assert session.conf.getAll == original_conf


def test_matching_against_a_large_stored_registry(
    spark, warehouse, registry_tables, skewed_contracts
):
    registry_df = registry.active_mei(*registry_tables)
    n_matches = store_mei_contracts(
        warehouse,
        skewed_contracts,
        registry_df.union(registry_df),
        table(spark, "cnaes", []),
    )
    assert (
        n_matches
        == 2 * contracts.mei_contracts(skewed_contracts, registry_df).count()
        > 0
    )


@pytest.mark.parametrize(
    ("n_registered", "n_key_joins"),
    [(3, 1), (81, 2)],
    ids=["few registered", "many registered"],
)
def test_fuzzy_match_blocking_keys_are_never_broadcast(
    spark, capsys, n_registered, n_key_joins
):
    # Synthetic names with a common suffix and a pairwise edit distance of at least three.
    similar_names = [
        "".join(prefix) + " COMERCIO DE ALIMENTOS"
        for prefix in product(["AAA", "BBB", "CCC"], repeat=4)
    ]
    misspelled_rows = [
        (f"c{n}", "PJ", None, name[1:]) for n, name in enumerate(similar_names)
    ]
    contracts_df = make_dataframe(
        spark,
        "numero_controle string, tipo_pessoa string, fornecedor_cnpj string, nome_fornecedor string",
        misspelled_rows,
    )
    registry_df = make_dataframe(
        spark,
        "cnpj string, razao_social string",
        [(f"s{n}", similar_names[n]) for n in range(n_registered)],
    )
    actual_df = names.recover_suppliers_by_name(contracts_df, registry_df)
    actual_df.explain()
    key_joins = re.findall(r"(\w+Join) .*\bkey#\d+L\], Inner", capsys.readouterr().out)
    assert key_joins == ["SortMergeJoin"] * n_key_joins
    assert_same_rows(actual_df, [(f"c{n}", f"s{n}", 1) for n in range(n_registered)])


def test_contracts_are_partially_deduplicated_before_shuffle(
    spark, typical_dir, capsys
):
    assert re.search(
        r"row_number\(\), 1, Partial",
        get_query_plan(Inputs(spark, typical_dir).current, capsys),
    )


def test_unused_columns_and_nested_fields_are_pruned(spark, typical_dir, capsys):
    participation_plan = get_query_plan(
        indicators.kpi_participation(spark, typical_dir), capsys
    )
    assert (
        participation_plan.count(
            "ReadSchema: struct<tipopessoa:string,nifornecedor:string,valorglobal:decimal(20,4)>"
        )
        == 1
    )
    assert "ReadSchema: struct<cnpj_root:string>" in participation_plan
    flows_plan = get_query_plan(analyses.state_trade_flows(spark, typical_dir), capsys)
    assert (
        "unidadeorgao:struct<ufsigla:string>>" in flows_plan
        and "objetocontrato" not in flows_plan
    )


def test_publication_window_filter_is_pushed_down(spark, typical_dir, capsys):
    plan = get_query_plan(matching.publication_window(spark, typical_dir), capsys)
    assert (
        "GreaterThanOrEqual(datapublicacaopncp,2025-11-07), LessThan(datapublicacaopncp,2026-05-11)"
        in plan
    )


def test_rankings_avoid_global_sort(spark, typical_dir, capsys):
    assert "TakeOrderedAndProject" in get_query_plan(
        indicators.kpi_top_agencies(spark, typical_dir), capsys
    )


@pytest.mark.parametrize(
    "query",
    [
        indicators.match_funnel,
        report.report_cards,
        report.report_activities,
        audits.participation_by_status,
        audits.participation_at_signing,
        analyses.contracts_in_force,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    spark, typical_dir, configured, capsys, query
):
    with configured(LARGE_INPUT_CONFIG):
        assert not re.search(
            "Python|InArrow|Cartesian|Broadcast",
            get_query_plan(query(spark, typical_dir), capsys),
        )
