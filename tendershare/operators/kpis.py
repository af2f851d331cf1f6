"""Headline KPIs. Inputs named ``valid`` and ``mei`` may be contracts or pre-aggregated totals."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr, lit

from tendershare.functions.measures import MILLION
from tendershare.operators.ranking import with_row_number, build_sort_order, top_k
from tendershare.operators.registry import count_registry_rows_by
from tendershare.operators.totals import (
    cast_to_double,
    weighted_participation_measures,
    aggregate_totals,
    with_shares,
)
from tendershare.operators.unions import union_shards, union_shards_by_name

# Default number of rows in the activity and agency rankings.
RANKING_LENGTH = 50

KPI_TABLES = (
    "kpi_participation",
    "kpi_by_state",
    "kpi_top_activities",
    "kpi_top_agencies",
    "kpi_daily_series",
)
# The only columns of a matched contract that the five KPIs require.
KPI_COLUMNS = (
    "dia",
    "valor_global",
    "orgao_cnpj",
    "orgao_razao",
    "mei_uf",
    "mei_cnae",
    "mei_cnae_descricao",
)


def combine_totals(*totals: DataFrame) -> DataFrame:
    """Combine single-row aggregates into one row, using a union and aggregation to avoid a cross join."""
    unioned = union_shards_by_name(totals)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))


def kpi_participation(valid: DataFrame, mei: DataFrame) -> DataFrame:
    """Return one row with the count and value of MEI and all valid contracts, and the MEI share of each measure."""
    mei_totals = aggregate_totals(mei).toDF("contratos_mei", "valor_mei")
    overall_totals = aggregate_totals(valid).toDF("contratos_total", "valor_total")
    return with_shares(combine_totals(mei_totals, overall_totals))


def compute_participation(valid: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute ``kpi_participation`` without stored matches, in one pass with one shuffle of each side's totals."""
    supplier_totals = aggregate_totals(valid, expr("fornecedor_cnpj AS cnpj")).join(
        count_registry_rows_by(registry, "cnpj"), "cnpj", "left"
    )
    return with_shares(supplier_totals.agg(*weighted_participation_measures()))


def kpi_by_state(mei: DataFrame) -> DataFrame:
    """Return the contract count and value for each supplier state, ranked by value."""
    state_totals = aggregate_totals(mei, expr("mei_uf AS uf"))
    return cast_to_double(
        with_row_number(state_totals, build_sort_order("valor_total", True, ["uf"])),
        "valor_total",
    )


def kpi_top_activities(mei: DataFrame, k: int = RANKING_LENGTH) -> DataFrame:
    """Return the top ``k`` activities by contract value."""
    activity_totals = aggregate_totals(
        mei,
        expr("mei_cnae AS cnae_codigo"),
        expr("mei_cnae_descricao AS cnae_descricao"),
    )
    return cast_to_double(
        top_k(activity_totals, "valor_total", k, ["cnae_codigo", "cnae_descricao"]),
        "valor_total",
    )


def kpi_top_agencies(mei: DataFrame, k: int = RANKING_LENGTH) -> DataFrame:
    """Return the top ``k`` agencies by contract value. Different spellings of an agency's name get separate rows."""
    agency_keys = ["orgao_cnpj", "orgao_razao"]
    return cast_to_double(
        top_k(aggregate_totals(mei, *agency_keys), "valor_total", k, agency_keys),
        "valor_total",
    )


def kpi_daily_series(mei: DataFrame) -> DataFrame:
    """Return the count and value per publication date with contracts, sorted by date with unparseable dates last."""
    return (
        cast_to_double(aggregate_totals(mei, "dia"), "valor_total")
        .repartition(1)
        .sortWithinPartitions(asc_nulls_last("dia"))
    )


def build_kpi_tables(valid: DataFrame, mei: DataFrame) -> dict[str, DataFrame]:
    """Build all five KPI tables, keyed by table name."""
    tables = (
        kpi_participation(valid, mei),
        kpi_by_state(mei),
        kpi_top_activities(mei),
        kpi_top_agencies(mei),
        kpi_daily_series(mei),
    )
    return dict(zip(KPI_TABLES, tables))


def stack_kpis(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the five KPI tables into one long-format table, which makes runs easy to compare."""
    null_sql = "string(NULL)"
    measures = ("qtd_contratos", "valor_total")
    return union_shards(
        [
            tables["kpi_participation"].selectExpr(
                "'valid'", null_sql, null_sql, "contratos_total", "valor_total"
            ),
            tables["kpi_participation"].selectExpr(
                "'mei'", null_sql, null_sql, "contratos_mei", "valor_mei"
            ),
            tables["kpi_by_state"].selectExpr("'state'", "uf", null_sql, *measures),
            tables["kpi_top_activities"].selectExpr(
                "'activity'", "cnae_codigo", "cnae_descricao", *measures
            ),
            tables["kpi_top_agencies"].selectExpr(
                "'agency'", "orgao_cnpj", "orgao_razao", *measures
            ),
            tables["kpi_daily_series"].selectExpr(
                "'day'", "string(dia)", null_sql, *measures
            ),
        ]
    ).toDF("kpi", "group_code", "group_name", *measures)


def match_funnel(raw: DataFrame, participation: DataFrame) -> DataFrame:
    """Return one row with the raw, valid and matched contract counts, MEI percentages and MEI value in millions."""
    return combine_totals(
        raw.selectExpr("count(*) AS contratos_raw"), participation
    ).selectExpr(
        "contratos_raw",
        "contratos_total AS contratos_validos",
        "contratos_mei",
        "share_contratos * 100 AS pct_contratos",
        "share_valor * 100 AS pct_valor",
        f"valor_mei / {MILLION} AS valor_mei_milhoes",
    )


def supplier_revenue(mei: DataFrame) -> DataFrame:
    """Return the total and average contract value by supplier CNPJ and registered name."""
    revenue = cast_to_double(
        aggregate_totals(mei, "fornecedor_cnpj", "mei_razao_social"), "valor_total"
    )
    return revenue.selectExpr("*", "valor_total / qtd_contratos AS valor_medio")


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count ``n_rows`` and, if it has contract values, their sum ``valor_total``."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        value_column = next(
            (
                column
                for column in ("valor_global", "valor_total")
                if column in df.columns
            ),
            None,
        )
        total_sql = (
            f"coalesce(sum(CAST({value_column} AS decimal(38,4))), 0)"
            if value_column
            else "NULL"
        )
        return df.select(lit(name), expr("count(*)"), expr(f"double({total_sql})"))

    return union_shards(summarize_table(name, df) for name, df in tables.items()).toDF(
        "table_name", "n_rows", "valor_total"
    )
