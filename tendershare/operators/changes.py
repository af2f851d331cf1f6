"""Change detection between two contract collections or two registry batches."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, element_at, expr, lit

from tendershare.functions.measures import safe_share
from tendershare.operators.contracts import (
    WINDOW_DAYS,
    get_latest_versions,
    valid_contracts,
)
from tendershare.operators.registry import LOCATION_ACTIVITY_COLUMNS, distinct_suppliers
from tendershare.operators.totals import aggregate_totals

BRIDGE_STEPS = ("previous", "window", "added", "corrected", "withdrawn", "registry")


def detect_refetch_changes(
    stored: DataFrame, refetched: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the contracts that a refetch of a date range shows as added, withdrawn, corrected or stale."""
    changed = _compare_collections(stored, refetched, start_date, end_date).filter(
        "change_type IS NOT NULL"
    )
    return changed.selectExpr(
        "numero_controle",
        "change_type",
        "old.valor_global AS valor_old",
        "new.valor_global AS valor_new",
        "IF(old IS NULL OR new IS NULL, NULL, NOT old.ni_fornecedor <=> new.ni_fornecedor) AS supplier_changed",
    )


def participation_change_bridge(
    collections: tuple[DataFrame, DataFrame],
    registries: tuple[DataFrame, DataFrame],
    run_dates: tuple[date, date],
    refetch_range: tuple[date, date],
) -> DataFrame:
    """Reconcile two runs by computing MEI participation after each of ``BRIDGE_STEPS``.

    Each tuple is ordered (earlier, later). A contract's old and new versions each apply to a range of steps, so they
    are aggregated by supplier and step range before being joined to the registries.
    """
    versions = _compare_collections(*collections, *refetch_range).selectExpr("""stack(2,
            old, 1, CASE change_type WHEN 'corrected' THEN 3 WHEN 'withdrawn' THEN 4 ELSE 6 END,
            new, CASE change_type WHEN 'added' THEN 3 WHEN 'corrected' THEN 4 END, 6
        ) AS (version, first_step, last_step)""")
    valid = valid_contracts(
        versions.filter("first_step IS NOT NULL").select(
            "version.*", "first_step", "last_step"
        )
    )
    window_flags = (
        expr(f"datediff(DATE'{run_date}', dia) BETWEEN 0 AND {WINDOW_DAYS}")
        for run_date in run_dates
    )
    group_keys = (
        expr("fornecedor_cnpj AS cnpj"),
        "first_step",
        "last_step",
        array(*window_flags).alias("in_window"),
    )
    supplier_totals = aggregate_totals(valid, *group_keys)
    for flag_name, registry in zip(("was_mei", "is_mei"), registries):
        supplier_totals = supplier_totals.join(
            registry.groupBy("cnpj").agg(lit(True).alias(flag_name)), "cnpj", "left"
        )
    exploded = supplier_totals.selectExpr(
        "*", "explode(sequence(first_step, last_step)) AS position"
    )
    all_steps = valid.sparkSession.range(1, len(BRIDGE_STEPS) + 1).selectExpr(
        "int(id) AS position"
    )
    step_rows = exploded.filter("in_window[int(position > 1)]").unionByName(
        all_steps, allowMissingColumns=True
    )
    step_totals = (
        step_rows.withColumn("is_mei", expr("IF(position = 6, is_mei, was_mei)"))
        .groupBy("position")
        .agg(
            expr("zeroifnull(sum(IF(is_mei, qtd_contratos, NULL))) AS contratos_mei"),
            expr("zeroifnull(sum(qtd_contratos)) AS contratos_total"),
            expr("zeroifnull(sum(IF(is_mei, valor_total, NULL))) AS part"),
            expr("zeroifnull(sum(valor_total)) AS whole"),
        )
    )
    return step_totals.select(
        "position",
        element_at(lit(list(BRIDGE_STEPS)), col("position")).alias("step"),
        "contratos_mei",
        "contratos_total",
        expr("double(part) AS valor_mei"),
        expr("double(whole) AS valor_total"),
        safe_share(col("part"), col("whole")).alias("share_valor"),
        expr(
            "contratos_mei - lag(contratos_mei) OVER (ORDER BY position) AS delta_contratos_mei"
        ),
        expr("double(part - lag(part) OVER (ORDER BY position)) AS delta_valor_mei"),
    )


def _compare_collections(
    stored: DataFrame, refetched: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each contract's latest ``old`` and ``new`` versions and its ``change_type`` (null if unchanged)."""

    def select_latest_struct(contracts: DataFrame, alias: str) -> DataFrame:
        version_sql = f"struct(atualizado_em, dia, ni_fornecedor, fornecedor_cnpj, valor_global) AS {alias}"
        return get_latest_versions(contracts).selectExpr("numero_controle", version_sql)

    change_type_sql = f"""CASE
        WHEN old IS NULL THEN 'added'
        WHEN new IS NULL AND old.dia BETWEEN DATE'{start_date}' AND DATE'{end_date}' THEN 'withdrawn'
        WHEN new.atualizado_em > old.atualizado_em THEN 'corrected'
        WHEN new.atualizado_em < old.atualizado_em THEN 'stale'
    END AS change_type"""
    return (
        select_latest_struct(stored, "old")
        .join(select_latest_struct(refetched, "new"), "numero_controle", "full")
        .selectExpr("*", change_type_sql)
    )


def compare_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of contracts, or pre-aggregated totals, by ``dia``. A side missing a day shows zeros."""
    unioned = (
        aggregate_totals(before, "dia")
        .toDF("dia", "qtd_before", "valor_before")
        .unionByName(aggregate_totals(after, "dia"), allowMissingColumns=True)
    )
    return unioned.groupBy("dia").agg(
        expr("coalesce(sum(qtd_before), 0) AS qtd_before"),
        expr("double(coalesce(sum(valor_before), 0)) AS valor_before"),
        expr("coalesce(sum(qtd_contratos), 0) AS qtd_contratos"),
        expr("double(coalesce(sum(valor_total), 0)) AS valor_total"),
    )


def init_scd2_history(registry: DataFrame, batch_date: date) -> DataFrame:
    """Build an SCD Type 2 history with one current row per supplier, valid from ``batch_date``."""
    return distinct_suppliers(registry).selectExpr(
        "cnpj",
        f"DATE'{batch_date}' AS valid_from",
        "date(NULL) AS valid_to",
        "true AS is_current",
        *LOCATION_ACTIVITY_COLUMNS,
    )


def merge_scd2_history(
    current_rows: DataFrame, registry: DataFrame, batch_date: date
) -> DataFrame:
    """Merge a batch into the current SCD Type 2 rows, closing changed or removed rows and inserting new versions.

    Unchanged rows are kept. A row opened on the same batch date is replaced rather than closed, which avoids
    zero-length validity periods.
    """
    attributes_sql = f"struct({', '.join(LOCATION_ACTIVITY_COLUMNS)})"
    date_literal = f"DATE'{batch_date}'"
    joined = current_rows.selectExpr(
        "cnpj", "valid_from AS since", f"{attributes_sql} AS old"
    ).join(
        distinct_suppliers(registry).selectExpr("cnpj", f"{attributes_sql} AS new"),
        "cnpj",
        "full",
    )
    periods_sql = f"""stack(2,
        since, IF(old <=> new, NULL, {date_literal}), old,
        {date_literal}, NULL, IF(old <=> new, NULL, new)
    ) AS (valid_from, valid_to, state)"""
    return (
        joined.selectExpr("cnpj", periods_sql)
        .filter("state IS NOT NULL AND NOT valid_from <=> valid_to")
        .selectExpr(
            "cnpj",
            "valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
            "state.*",
        )
    )


def registry_churn_by_state(
    before: DataFrame, after: DataFrame, latest_valid: DataFrame
) -> DataFrame:
    """Count suppliers that entered, left or moved between two registries by state, with the restated contract value."""
    unioned = before.selectExpr("cnpj", "uf", "false AS is_new").union(
        after.selectExpr("cnpj", "uf", "true")
    )
    suppliers = (
        unioned.filter("cnpj IS NOT NULL")
        .groupBy("cnpj")
        .agg(
            expr("any(NOT is_new) AS was_listed"),
            expr("any(is_new) AS is_listed"),
            expr("min(IF(is_new, NULL, uf)) AS old_uf"),
            expr("min(IF(is_new, uf, NULL)) AS new_uf"),
        )
        .join(
            aggregate_totals(latest_valid, expr("fornecedor_cnpj AS cnpj")),
            "cnpj",
            "left",
        )
    )
    supplier_snapshots = suppliers.selectExpr(
        "stack(2, false, was_listed, old_uf, true, is_listed, new_uf) AS (is_new, is_seen, uf)",
        "was_listed != is_listed AS is_alone",
        "was_listed AND is_listed AND NOT old_uf <=> new_uf AS has_moved",
        "coalesce(valor_total, 0) AS value",
    )
    return (
        supplier_snapshots.filter("is_seen")
        .groupBy("uf")
        .agg(
            expr("count_if(NOT is_new) AS n_before"),
            expr("count_if(is_new) AS n_after"),
            expr("count_if(is_alone AND is_new) AS n_entered"),
            expr("count_if(is_alone AND NOT is_new) AS n_left"),
            expr("count_if(has_moved AND is_new) AS n_moved_in"),
            expr("count_if(has_moved AND NOT is_new) AS n_moved_out"),
            expr("double(sum(IF(is_alone AND is_new, value, 0))) AS valor_entered"),
            expr("double(sum(IF(is_alone AND NOT is_new, value, 0))) AS valor_left"),
        )
    )
