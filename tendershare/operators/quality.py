"""Data quality checks for issues that cause contracts to be excluded from the KPIs or double-counted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, inline, lit, struct, when

from tendershare.functions.evaluation import with_pushdown_barrier
from tendershare.functions.identifiers import (
    LEGAL_ENTITY,
    NATURAL_PERSON,
    has_person_type,
    extract_cnpj_root,
    with_check_digits,
)
from tendershare.operators.joins import skew_safe_join
from tendershare.operators.registry import (
    ACTIVE_CODES,
    has_status,
    count_by_root,
    with_cnpj,
    with_padded_root,
)
from tendershare.operators.totals import cast_to_double, aggregate_totals
from tendershare.operators.unions import union_shards

# Referential integrity: the table in which each registry table's roots should exist.
_PARENT_TABLES = {
    "companies": "establishments",
    "establishments": "companies",
    "tax_options": "companies",
}
_FINGERPRINT_EXCLUDED_COLUMNS = (
    "cnpj",
    "cnpj_root",
    "cnpj_order",
    "cnpj_check",
    "file_name",
)
# Per-key expressions over ``copies`` and ``conflicts``, summed to get each table's audit metrics.
_KEY_COUNTS = {
    "n_rows": "copies",
    "null_key_rows": "IF(key IS NULL, copies, 0)",
    "distinct_keys": "int(key IS NOT NULL)",
    "repeated_keys": "int(key IS NOT NULL AND copies > 1)",
    "conflicting_keys": "int(key IS NOT NULL AND conflicts)",
}


def registry_key_audit(
    companies: DataFrame, establishments: DataFrame, tax_options: DataFrame
) -> DataFrame:
    """Count the null, duplicate, conflicting and orphaned keys in each registry table.

    The three tables are unioned and aggregated by key, then pivoted to one row per root with columns named
    ``<table>_<metric>``. This detects orphans without a join.
    """
    unioned = union_shards(
        [
            _fingerprint_rows("companies", companies, "cnpj_root"),
            _fingerprint_rows("establishments", with_cnpj(establishments), "cnpj"),
            _fingerprint_rows("tax_options", tax_options, "cnpj_root"),
        ]
    )
    per_key = unioned.groupBy("source", "cnpj_root", "key").agg(
        F.expr("count(*) AS copies"),
        F.expr("min(fingerprint) != max(fingerprint) AS conflicts"),
    )
    per_root = per_key.groupBy("cnpj_root").agg(
        *(
            F.expr(f"sum(IF(source = '{table}', {expr}, 0)) AS {table}_{metric}")
            for table in _PARENT_TABLES
            for metric, expr in _KEY_COUNTS.items()
        )
    )
    audits = per_root.agg(
        array(*map(_aggregate_table_audit, _PARENT_TABLES)).alias("audits")
    )
    return audits.select(inline("audits"))


def _fingerprint_rows(table: str, df: DataFrame, key_col: str) -> DataFrame:
    """Project each row to its source table, root, key and a 64-bit hash of its content columns."""
    hash_inputs = (
        f"{column}, {column} IS NULL"
        for column in df.columns
        if column not in _FINGERPRINT_EXCLUDED_COLUMNS
    )
    fingerprint = f"xxhash64({', '.join(['0', *hash_inputs])}) AS fingerprint"
    return with_padded_root(df).selectExpr(
        f"'{table}' AS source", "cnpj_root", f"{key_col} AS key", fingerprint
    )


def _aggregate_table_audit(table: str) -> Column:
    """Aggregate the per-root counts into a struct of audit metrics for one table."""
    metrics = {metric: f"{table}_{metric}" for metric in _KEY_COUNTS}
    metrics["orphan_rows"] = (
        f"IF(cnpj_root IS NOT NULL AND {_PARENT_TABLES[table]}_n_rows = 0, {table}_n_rows, 0)"
    )
    sums = (
        F.expr(f"coalesce(sum({expr}), 0) AS {metric}")
        for metric, expr in metrics.items()
    )
    return struct(lit(table).alias("table_name"), *sums)


def contract_exclusion_reasons(
    contracts: DataFrame,
    companies: DataFrame,
    establishments: DataFrame,
    tax_options: DataFrame,
    codes: Sequence[str] = ACTIVE_CODES,
) -> DataFrame:
    """Aggregate contract count and value by the first applicable exclusion reason, or ``matched`` if none applies.

    Each input is first aggregated to one row per id or root, so registry duplicates cannot cause join fan-out.
    """
    by_supplier = aggregate_totals(
        contracts,
        _invalid_supplier_reason().alias("unusable"),
        F.expr("fornecedor_cnpj AS cnpj"),
    )
    is_active = bool_or(has_status(codes).eqNullSafe(True)).alias("is_active")
    statuses = with_cnpj(establishments).groupBy("cnpj").agg(is_active)
    root_counts = count_by_root(companies, tax_options)
    enriched = by_supplier.join(statuses, "cnpj", "left").withColumn(
        "cnpj_root", extract_cnpj_root(col("cnpj"))
    )
    reason = """CASE
        WHEN unusable IS NOT NULL THEN unusable
        WHEN is_active IS NULL THEN 'unknown_establishment'
        WHEN coalesce(n_companies, 0) = 0 THEN 'no_company'
        WHEN n_options = 0 THEN 'not_mei'
        WHEN NOT is_active THEN 'inactive'
        ELSE 'matched'
    END AS reason"""
    return cast_to_double(
        aggregate_totals(
            skew_safe_join(enriched, root_counts, "cnpj_root", "left"), F.expr(reason)
        ),
        "valor_total",
    )


def supplier_check_digit_audit(valid: DataFrame, registry: DataFrame) -> DataFrame:
    """Find supplier ids with invalid check digits and flag whether the corrected id belongs to an active MEI."""
    invalid_ids = (
        aggregate_totals(valid, "fornecedor_cnpj")
        .withColumn(
            "corrected_cnpj",
            with_pushdown_barrier(with_check_digits(col("fornecedor_cnpj"))),
        )
        .filter("corrected_cnpj != fornecedor_cnpj")
    )
    registry_ids = registry.selectExpr(
        "cnpj AS corrected_cnpj", "true AS is_listed"
    ).distinct()
    return invalid_ids.join(registry_ids, "corrected_cnpj", "left").selectExpr(
        "fornecedor_cnpj",
        "corrected_cnpj",
        "qtd_contratos",
        "double(valor_total) AS valor_total",
        "is_listed IS NOT NULL AS corrected_is_mei",
    )


def agency_data_quality(contracts: DataFrame) -> DataFrame:
    """Count each agency's records with a missing or invalid supplier, value or publication date."""
    person_type = col("tipo_pessoa")
    error_flags = {
        "bad_supplier": person_type.isNull()
        | (
            has_person_type(person_type, LEGAL_ENTITY)
            & F.expr("fornecedor_cnpj IS NULL")
        ),
        "bad_value": F.expr("(valor_global > 0) IS NOT TRUE"),
        "bad_day": F.expr("dia IS NULL"),
    }
    metrics = {
        "n_rows": "count(*)",
        **{f"n_{flag}": f"count_if({flag})" for flag in error_flags},
        "n_clean": f"count_if(NOT ({' OR '.join(error_flags)}))",
    }
    # Pre-aggregate by contract and by name in a single pass, so large agencies do not cause skew.
    agency, contract, name = map(col, ("orgao_cnpj", "numero_controle", "orgao_razao"))
    partial_totals = (
        contracts.withColumns(error_flags)
        .groupingSets([[agency, contract], [agency, name]], agency, contract, name)
        .agg(
            F.expr("grouping(numero_controle) = 1 AS by_name"),
            *(F.expr(f"{expr} AS {metric}") for metric, expr in metrics.items()),
        )
    )
    totals = partial_totals.groupBy("orgao_cnpj").agg(
        F.expr("count(numero_controle) AS n_contracts"),
        F.expr("count(orgao_razao) AS n_names"),
        *(F.expr(f"sum(IF(by_name, {metric}, 0)) AS {metric}") for metric in metrics),
    )
    return totals.selectExpr(
        "orgao_cnpj",
        "n_rows",
        "n_contracts",
        "n_names",
        *list(metrics)[1:],
        "n_clean / n_rows AS clean_share",
    )


def _invalid_supplier_reason() -> Column:
    person_type = col("tipo_pessoa")
    return (
        when(
            has_person_type(person_type, LEGAL_ENTITY),
            F.expr("IF(fornecedor_cnpj IS NULL, 'invalid_id', NULL)"),
        )
        .when(has_person_type(person_type, NATURAL_PERSON), "natural_person")
        .otherwise("other_type")
    )
