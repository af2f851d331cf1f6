"""Datasets for the report's cards and charts, built only from the small KPI tables."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, zeroifnull

from tendershare.functions.labels import (
    activity_label,
    agency_label,
    clamp_share,
    format_brl,
    format_count,
    format_percent,
)
from tendershare.functions.measures import MILLION
from tendershare.operators.ranking import with_row_number, top_k_ascending
from tendershare.operators.unions import union_shards

SECTIONS = ("cards", "share_slices", "states", "daily", "activities", "agencies")

# Number of bars in each chart.
STATES_SHOWN = 10
ACTIVITIES_SHOWN = 15
AGENCIES_SHOWN = 15


def report_cards(participation: DataFrame, as_of: date) -> DataFrame:
    """Format the four headline KPIs as display text."""
    shares = {
        name: format_percent(col(name)) for name in ("share_contratos", "share_valor")
    }
    return (
        _with_display_labels(participation)
        .withColumns(shares)
        .selectExpr(
            """stack(4,
                1, 'share_by_count', share_contratos, contratos_mei || ' de ' || contratos_total || ' contratos',
                2, 'share_by_value', share_valor, valor_mei || ' de ' || valor_total,
                3, 'mei_value', valor_mei, NULL,
                4, 'mei_count', contratos_mei, NULL
            ) AS (position, card, value, detail)""",
            f"'{as_of:%d/%m/%Y}' AS generated_on",
        )
    )


def report_share_slices(participation: DataFrame) -> DataFrame:
    """Build two slices each for the count and value pie charts. Returns no rows if both shares are zero."""
    pie_charts = _with_display_labels(
        participation.filter("share_contratos != 0 OR share_valor != 0")
    ).selectExpr(
        """stack(2,
            'count', share_contratos, contratos_total || ' contratos', contratos_mei || ' com MEI',
            'value', share_valor, valor_total, valor_mei
        ) AS (basis, true_share, total_label, mei_label)"""
    )
    return (
        pie_charts.withColumn("drawn", clamp_share(col("true_share")))
        .withColumn("label", format_percent(col("drawn")))
        .selectExpr(
            "basis",
            "stack(2, 'MEI', drawn, label, 'Outros', 1 - drawn, NULL) AS (slice, share, share_label)",
            "total_label",
            "mei_label",
        )
    )


def report_states(by_state: DataFrame, k: int = STATES_SHOWN) -> DataFrame:
    """Build bar chart data for the top ``k`` supplier states."""
    return _build_bar_chart_data(by_state, k, col("uf"))


def report_daily(daily_series: DataFrame) -> DataFrame:
    """Return the daily value in millions, excluding the null-date group because it cannot be charted."""
    daily_values = daily_series.filter("dia IS NOT NULL").selectExpr(
        "dia", f"valor_total / {MILLION} AS valor_milhoes"
    )
    return with_row_number(daily_values, [col("dia")])


def report_activities(
    top_activities: DataFrame, k: int = ACTIVITIES_SHOWN
) -> DataFrame:
    """Build bar chart data for the top ``k`` activities."""
    code = col("cnae_codigo")
    return _build_bar_chart_data(
        top_activities,
        k,
        code,
        activity_label(col("cnae_descricao"), code).alias("label"),
    )


def report_agencies(top_agencies: DataFrame, k: int = AGENCIES_SHOWN) -> DataFrame:
    """Build bar chart data for the top ``k`` buying agencies."""
    return _build_bar_chart_data(
        top_agencies,
        k,
        col("orgao_cnpj"),
        agency_label(col("orgao_razao")).alias("label"),
    )


def report_sections(kpis: Mapping[str, DataFrame], as_of: date) -> dict[str, DataFrame]:
    """Build all six report datasets, keyed by section name."""
    datasets = (
        report_cards(kpis["kpi_participation"], as_of),
        report_share_slices(kpis["kpi_participation"]),
        report_states(kpis["kpi_by_state"]),
        report_daily(kpis["kpi_daily_series"]),
        report_activities(kpis["kpi_top_activities"]),
        report_agencies(kpis["kpi_top_agencies"]),
    )
    return dict(zip(SECTIONS, datasets))


def report_manifest(sections: Mapping[str, DataFrame], as_of: date) -> DataFrame:
    """Summarize each section: its row count, the total value shown, and whether it is empty and needs a placeholder."""

    def summarize_section(position: int, name: str, df: DataFrame) -> DataFrame:
        value_exprs = {
            "valor_total": "valor_total",
            "valor_milhoes": f"valor_milhoes * {MILLION}",
        }
        value_expr = next(
            (expr for column, expr in value_exprs.items() if column in df.columns),
            "NULL",
        )
        return df.selectExpr(
            f"{position} AS position",
            f"'{name}' AS section",
            "count(*) AS n_rows",
            "count(*) = 0 AS is_placeholder",
            f"double(sum(CAST({value_expr} AS decimal(38,4)))) AS valor_shown",
            f"DATE'{as_of}' AS generated_on",
        )

    return union_shards(
        summarize_section(position, name, sections[name])
        for position, name in enumerate(SECTIONS, 1)
    )


def _with_display_labels(participation: DataFrame) -> DataFrame:
    counts = {
        name: format_count(zeroifnull(name))
        for name in ("contratos_mei", "contratos_total")
    }
    amounts = {name: format_brl(col(name)) for name in ("valor_mei", "valor_total")}
    return participation.withColumns(counts | amounts)


def _build_bar_chart_data(ranked: DataFrame, k: int, *label_cols: Column) -> DataFrame:
    value = col("valor_total")
    return top_k_ascending(ranked, k).select(
        "position",
        *label_cols,
        value,
        (value / MILLION).alias("valor_milhoes"),
        format_brl(value).alias("valor_label"),
    )
