"""Normalize collected contract records and match them to micro-entrepreneurs (MEI).

This module builds two views of the data. *As collected* (``valid_contracts``, ``mei_contracts``) counts every record,
including duplicates and superseded versions, and feeds the headline KPIs. *Current* (``current_contracts``) is
deduplicated to the latest version of each contract and feeds the detailed analyses.
"""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tendershare.functions.dates import publication_day
from tendershare.functions.identifiers import supplier_cnpj
from tendershare.operators.joins import skew_safe_join
from tendershare.operators.ranking import top_k_per_group
from tendershare.operators.registry import distinct_suppliers
from tendershare.operators.totals import weight_totals

# Lookback window from the run date, in days (about six months).
WINDOW_DAYS = 184

_COLUMN_ALIASES = {
    "numerocontrolepncp": "numero_controle",
    "dataatualizacao": "atualizado_em",
    "datapublicacaopncp": "data_publicacao",
    "dataassinatura": "data_assinatura",
    "datavigenciainicio": "vigencia_inicio",
    "datavigenciafim": "vigencia_fim",
    "tipopessoa": "tipo_pessoa",
    "nifornecedor": "ni_fornecedor",
    "nomerazaosocialfornecedor": "nome_fornecedor",
    "valorglobal": "valor_global",
    "objetocontrato": "objeto",
}
_SUPPLIER_ALIASES = {
    "uf": "mei_uf",
    "municipio": "mei_municipio",
    "cnae_principal": "mei_cnae",
}
_SUPPLIER_COLUMNS = [f"{name} AS {alias}" for name, alias in _SUPPLIER_ALIASES.items()]


def normalize_contracts(records: DataFrame) -> DataFrame:
    """Flatten portal records into the schema that the other operators expect.

    Keeps all fields under shorter names and adds the publication date ``dia`` and ``fornecedor_cnpj``.
    """
    flattened = flatten_agency_fields(records)
    alias_exprs = (
        f"`{name}` AS `{_COLUMN_ALIASES.get(name.lower(), name)}`"
        for name in flattened.columns
    )
    renamed = flattened.selectExpr(
        *alias_exprs, "categoriaprocesso.nome AS categoria"
    ).drop("categoriaprocesso")
    return with_supplier_cnpj(
        renamed.withColumn("dia", publication_day(col("data_publicacao")))
    )


def flatten_agency_fields(records: DataFrame) -> DataFrame:
    """Flatten the buying agency and unit structs into top-level columns."""
    return records.selectExpr(
        "* EXCEPT (orgaoentidade, unidadeorgao)",
        "orgaoentidade.cnpj AS orgao_cnpj",
        "orgaoentidade.razaosocial AS orgao_razao",
        "orgaoentidade.esferaid AS esfera",
        "orgaoentidade.poderid AS poder",
        "unidadeorgao.ufsigla AS orgao_uf",
        "unidadeorgao.codigounidade AS unidade",
    )


def with_supplier_cnpj(contracts: DataFrame) -> DataFrame:
    """Add the cleaned supplier id ``fornecedor_cnpj``, overwriting the column if it exists."""
    return contracts.withColumn(
        "fornecedor_cnpj", supplier_cnpj(col("tipo_pessoa"), col("ni_fornecedor"))
    )


def valid_contracts(contracts: DataFrame) -> DataFrame:
    """Return contracts whose supplier is a legal entity with a 14-digit CNPJ, across all levels of government."""
    return contracts.filter("fornecedor_cnpj IS NOT NULL")


def filter_published_between(
    contracts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return contracts published between ``start_date`` and ``end_date``, inclusive."""
    # The string predicate is implied by the date predicate, but only the former enables Parquet row group skipping.
    return contracts.filter(
        f"data_publicacao >= '{start_date}' AND data_publicacao < '{end_date + timedelta(1)}' "
        f"AND dia BETWEEN DATE'{start_date}' AND DATE'{end_date}'"
    )


def filter_publication_window(
    contracts: DataFrame, as_of: date, lookback_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return contracts published from ``lookback_days`` days before ``as_of`` through ``as_of``."""
    return filter_published_between(contracts, as_of - timedelta(lookback_days), as_of)


def mei_contracts(
    valid: DataFrame,
    registry: DataFrame,
    cnaes: DataFrame | None = None,
    join: Callable = skew_safe_join,
) -> DataFrame:
    """Join valid contracts, or pre-aggregated totals, to every registry row with the same full 14-digit CNPJ.

    If ``cnaes`` is given, the supplier's activity description is added. Input aggregated to one row per supplier has
    no hot keys, so it can use ``join=DataFrame.join`` to save a shuffle.
    """
    suppliers = registry.selectExpr(
        "cnpj AS fornecedor_cnpj",
        "razao_social AS mei_razao_social",
        *_SUPPLIER_COLUMNS,
    )
    enriched_suppliers = (
        suppliers if cnaes is None else with_activity_description(suppliers, cnaes)
    )
    return join(valid, enriched_suppliers, "fornecedor_cnpj")


def aggregate_mei_contracts(
    valid: DataFrame, registry_counts: DataFrame, join: Callable = skew_safe_join
) -> DataFrame:
    """Return totals equivalent to ``mei_contracts``, weighted by the registry's ``copies`` to avoid join fan-out."""
    column_mapping = {"cnpj": "fornecedor_cnpj", **_SUPPLIER_ALIASES}
    return weight_totals(
        join(
            valid, registry_counts.withColumnsRenamed(column_mapping), "fornecedor_cnpj"
        ),
        "copies",
    )


def with_activity_description(df: DataFrame, cnaes: DataFrame) -> DataFrame:
    """Add ``mei_cnae_descricao`` by exact lookup of ``mei_cnae``, falling back to the code itself."""
    joined = skew_safe_join(
        df, cnaes.selectExpr("codigo AS mei_cnae", "descricao"), "mei_cnae", "left"
    )
    return joined.selectExpr(
        *df.columns, "coalesce(descricao, mei_cnae) AS mei_cnae_descricao"
    )


def get_latest_versions(
    df: DataFrame, key: str = "numero_controle", version: str = "atualizado_em"
) -> DataFrame:
    """Return the row with the highest ``version`` for each key. Duplicates are pruned map-side, before the shuffle."""
    return top_k_per_group(df, [key], [desc(version)], 1).drop("position")


def flag_mei(contracts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Add ``is_mei`` and the supplier's location and activity from ``distinct_suppliers``, preserving the row count."""
    mei_lookup = suppliers.selectExpr(
        "cnpj AS supplier_key", "cnpj AS mei_cnpj", *_SUPPLIER_COLUMNS
    )
    # Salt null supplier ids with distinct, non-matching join keys so that they do not skew into one task.
    salted = contracts.selectExpr(
        "*", "coalesce(fornecedor_cnpj, 'none of ' || numero_controle) AS supplier_key"
    )
    joined = skew_safe_join(salted, mei_lookup, "supplier_key", "left")
    return joined.selectExpr(
        "* EXCEPT (supplier_key, mei_cnpj)", "mei_cnpj IS NOT NULL AS is_mei"
    )


def current_contracts(contracts: DataFrame, registry: DataFrame) -> DataFrame:
    """Deduplicate contracts to their latest version, keep those with a valid supplier, and add the MEI flag."""
    return flag_mei(
        valid_contracts(get_latest_versions(contracts)), distinct_suppliers(registry)
    )
