"""MEI participation broken down by status code, date, buyer and location.

Inputs named ``current`` are rows of ``current_contracts``.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, explode, expr, greatest, lit

from tendershare.functions.dates import registry_date
from tendershare.functions.identifiers import extract_cnpj_root
from tendershare.functions.measures import safe_share
from tendershare.operators.contracts import WINDOW_DAYS, filter_published_between
from tendershare.operators.joins import skew_safe_join
from tendershare.operators.registry import (
    count_registry_rows_by,
    distinct_suppliers,
    with_padded_root,
)
from tendershare.operators.totals import (
    cast_to_double,
    contract_measures,
    weighted_participation_measures,
    participation_measures,
    aggregate_totals,
    with_shares,
)

_SUM_COLUMNS = ("contratos_mei", "contratos_total", "valor_mei", "valor_total")


def participation_by_status(
    valid: DataFrame, all_status_registry: DataFrame
) -> DataFrame:
    """Compute participation for each establishment status code as if that code meant active."""
    by_supplier = aggregate_totals(valid, expr("fornecedor_cnpj AS cnpj"))
    registry_counts = count_registry_rows_by(
        all_status_registry, expr("trim(situacao_cadastral) AS status_code"), "cnpj"
    )
    by_status = (
        skew_safe_join(registry_counts, by_supplier, "cnpj", "left")
        .groupBy("status_code")
        .agg(
            expr("sum(copies) AS registry_rows"),
            expr("coalesce(sum(copies * qtd_contratos), 0) AS contratos_mei"),
            expr("double(coalesce(sum(copies * valor_total), 0)) AS valor_mei"),
        )
    )
    overall = (
        aggregate_totals(by_supplier)
        .selectExpr("struct(qtd_contratos, coalesce(valor_total, 0) AS valor_total)")
        .scalar()
    )
    return by_status.withColumn("overall", overall).select(
        *by_status.columns,
        safe_share(col("contratos_mei"), col("overall.qtd_contratos")).alias(
            "share_contratos"
        ),
        safe_share(col("valor_mei"), col("overall.valor_total")).alias("share_valor"),
    )


def participation_by_run_date(
    valid: DataFrame,
    registry: DataFrame,
    run_dates: Sequence[date],
    lookback_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Compute the participation KPI over each run date's lookback window.

    The windows overlap, so contracts are scanned once and pre-aggregated by day before being exploded into windows.
    """
    in_range = filter_published_between(
        valid, min(run_dates) - timedelta(lookback_days), max(run_dates)
    )
    registry_counts = count_registry_rows_by(registry, expr("cnpj AS fornecedor_cnpj"))
    daily_totals = (
        skew_safe_join(in_range, registry_counts, "fornecedor_cnpj", "left")
        .groupBy("dia", "copies")
        .agg(*contract_measures())
        .withColumn("run_date", explode(lit(sorted(set(run_dates)))))
        .filter(f"datediff(run_date, dia) BETWEEN 0 AND {lookback_days:d}")
    )
    date_spine = valid.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(run_dates))).alias("run_date")
    )
    by_run_date = daily_totals.unionByName(
        date_spine, allowMissingColumns=True
    ).groupBy("run_date")
    return with_shares(by_run_date.agg(*weighted_participation_measures()))


def participation_deduplicated(
    as_collected: DataFrame, current: DataFrame
) -> DataFrame:
    """Return the participation KPI both as collected and after deduplicating contracts."""
    deduplicated = current.agg(*participation_measures()).selectExpr(
        "'deduplicated' AS basis",
        "contratos_mei",
        "contratos_total",
        "IF(contratos_mei > 0, valor_mei, NULL) AS valor_mei",
        "IF(contratos_total > 0, valor_total, NULL) AS valor_total",
    )
    return as_collected.selectExpr("'as_collected' AS basis", "*").unionByName(
        with_shares(deduplicated)
    )


def mei_periods(tax_options: DataFrame) -> DataFrame:
    """Return the non-overlapping date ranges in which each company root was an MEI. Both bounds are inclusive."""
    # Deduplicating by start date bounds each root's window partition to one row per calendar day.
    declared_periods = (
        with_padded_root(tax_options)
        .groupBy("cnpj_root", registry_date(col("mei_start")).alias("started"))
        .agg(
            F.max(coalesce(registry_date(col("mei_end")), lit(date.max))).alias(
                "mei_until"
            )
        )
        .filter("cnpj_root IS NOT NULL AND started <= mei_until")
    )
    preceding = (
        Window.partitionBy("cnpj_root")
        .orderBy("started")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_date = greatest("started", date_add(F.max("mei_until").over(preceding), 1))
    return declared_periods.select(
        "cnpj_root", start_date.alias("mei_from"), "mei_until"
    ).filter("mei_from <= mei_until")


def participation_at_signing(current: DataFrame, tax_options: DataFrame) -> DataFrame:
    """Aggregate contracts by the supplier's MEI status on the signing date and its current MEI status."""
    # Collect one array per root to avoid join fan-out. Periods are disjoint, so it has at most one entry per day.
    by_root = mei_periods(tax_options).groupBy("cnpj_root")
    periods = by_root.agg(expr("collect_list(struct(mei_from, mei_until)) AS periods"))
    contracts_with_root = current.withColumn(
        "cnpj_root", extract_cnpj_root(col("fornecedor_cnpj"))
    )
    was_mei = "exists(periods, p -> data_assinatura BETWEEN p.mei_from AND p.mei_until) IS TRUE AS mei_at_signing"
    totals = (
        skew_safe_join(contracts_with_root, periods, "cnpj_root", "left")
        .selectExpr(was_mei, "is_mei AS mei_now", "fornecedor_cnpj", "valor_global")
        .groupBy("mei_at_signing", "mei_now")
        .agg(
            *contract_measures(), expr("count(DISTINCT fornecedor_cnpj) AS n_suppliers")
        )
    )
    return totals.selectExpr(
        "mei_at_signing",
        "mei_now",
        "qtd_contratos",
        "n_suppliers",
        "double(valor_total) AS valor_total",
        "qtd_contratos / sum(qtd_contratos) OVER () AS share_contratos",
    )


def participation_by_government_level(current: DataFrame) -> DataFrame:
    """Compute participation by government level and branch, with subtotals. Pre-aggregates before the cube."""
    base_totals = current.groupBy("esfera", "poder").agg(*participation_measures())
    cube = base_totals.cube("esfera", "poder").agg(
        expr(
            "elt(int(grouping_id()) + 1, 'level_branch', 'level', 'branch', 'all') AS breakdown"
        ),
        *(expr(f"sum({name}) AS {name}") for name in _SUM_COLUMNS),
    )
    return with_shares(cube.selectExpr("breakdown", "esfera", "poder", *_SUM_COLUMNS))


def agency_mei_share(current: DataFrame) -> DataFrame:
    """Return each agency's most frequent name and the share of its procurement awarded to micro-entrepreneurs."""
    # Pre-aggregate by name variant and by MEI supplier in a single pass, so large agencies do not cause skew.
    # Suppliers are only counted, so their amounts are nulled out before the shuffle.
    partial_totals = (
        current.filter("orgao_cnpj IS NOT NULL")
        .withColumn(
            "by_name", expr("explode(IF(is_mei, array(true, false), array(true)))")
        )
        .selectExpr(
            "orgao_cnpj",
            "by_name",
            "IF(by_name, orgao_razao, fornecedor_cnpj) AS label",
            "by_name AND is_mei AS is_mei",
            "IF(by_name, valor_global, NULL) AS valor_global",
        )
        .groupBy("orgao_cnpj", "by_name", "label")
        .agg(*participation_measures())
    )
    most_frequent_name = "min(IF(by_name AND label IS NOT NULL, struct(-contratos_total, label), NULL)).label"
    totals = partial_totals.groupBy("orgao_cnpj").agg(
        expr(f"{most_frequent_name} AS orgao_razao"),
        expr("count(IF(by_name, NULL, label)) AS n_mei_suppliers"),
        *(
            expr(f"sum(IF(by_name, {measure}, 0)) AS {measure}")
            for measure in _SUM_COLUMNS
        ),
    )
    return with_shares(totals).selectExpr(
        "orgao_cnpj",
        "orgao_razao",
        "contratos_mei",
        "contratos_total",
        "n_mei_suppliers",
        "valor_mei",
        "valor_total",
        "share_contratos",
        "share_valor",
    )


def municipality_reach(latest_valid: DataFrame, registry: DataFrame) -> DataFrame:
    """Count the registered micro-entrepreneurs in each municipality and how many of them hold a contract."""
    by_supplier = aggregate_totals(latest_valid, expr("fornecedor_cnpj AS cnpj"))
    by_municipality = (
        distinct_suppliers(registry)
        .join(by_supplier, "cnpj", "left")
        .groupBy("uf", "municipio")
        .agg(
            expr("count(*) AS n_registered"),
            expr("count(qtd_contratos) AS n_contracted"),
            expr("count(qtd_contratos) / count(*) AS reach"),
            expr("coalesce(sum(qtd_contratos), 0) AS qtd_contratos"),
            expr("coalesce(sum(valor_total), 0) AS valor_total"),
        )
    )
    return cast_to_double(by_municipality, "valor_total")
