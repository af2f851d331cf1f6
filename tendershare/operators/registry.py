"""The registry of active micro-entrepreneurs, built from companies, establishments and tax options."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tendershare.functions.identifiers import compose_cnpj, normalize_root
from tendershare.operators.joins import skew_safe_join
from tendershare.operators.ranking import top_k

# The tax-option flag that identifies a micro-entrepreneur, and the establishment status codes treated as active.
MEI_FLAG = "S"
ACTIVE_CODES = ("1",)

LOCATION_ACTIVITY_COLUMNS = ("uf", "municipio", "cnae_principal")


def has_mei_option(flag: str = MEI_FLAG) -> Column:
    """Return whether the normalized ``mei_option`` equals ``flag``, or null if the option is null."""
    return expr("upper(trim(mei_option))") == flag


def has_status(codes: Sequence[str] = ACTIVE_CODES) -> Column:
    """Return whether the trimmed ``status_code`` is in ``codes``. Compares strings, so ``01`` does not match ``1``."""
    return expr("trim(status_code)").isin(*codes)


def filter_mei_option(tax_options: DataFrame, flag: str = MEI_FLAG) -> DataFrame:
    """Keep the tax options whose ``mei_option``, trimmed and uppercased, equals ``flag``."""
    return tax_options.filter(has_mei_option(flag))


def filter_status(
    establishments: DataFrame, codes: Sequence[str] = ACTIVE_CODES
) -> DataFrame:
    """Keep the establishments whose status code is in ``codes``."""
    return establishments.filter(has_status(codes))


def with_padded_root(df: DataFrame) -> DataFrame:
    """Normalize ``cnpj_root`` to the padded form used as the join key between registry tables."""
    return df.withColumn("cnpj_root", normalize_root(col("cnpj_root")))


def with_cnpj(establishments: DataFrame) -> DataFrame:
    """Add each establishment's full id, ``cnpj``."""
    return establishments.withColumn(
        "cnpj", compose_cnpj(*map(col, ("cnpj_root", "cnpj_order", "cnpj_check")))
    )


def join_companies(tax_options: DataFrame, companies: DataFrame) -> DataFrame:
    """Join tax options to companies on the padded root, dropping unmatched rows on either side."""
    return skew_safe_join(
        with_padded_root(tax_options), with_padded_root(companies), "cnpj_root"
    )


def join_establishments(companies: DataFrame, establishments: DataFrame) -> DataFrame:
    """Join companies to their establishments. ``cnpj_root`` must already be padded in ``companies``."""
    return skew_safe_join(with_padded_root(establishments), companies, "cnpj_root")


def active_mei(
    companies: DataFrame,
    establishments: DataFrame,
    tax_options: DataFrame,
    codes: Sequence[str] | None = ACTIVE_CODES,
) -> DataFrame:
    """Return one row per active establishment of a company with the MEI option; ``codes=None`` keeps every status.

    Nothing is deduplicated: duplicate rows in any of the three tables produce duplicates in the result.
    """
    mei_companies = join_companies(
        filter_mei_option(tax_options).selectExpr("cnpj_root"), companies
    )
    legal_names = mei_companies.selectExpr("cnpj_root", "legal_name AS razao_social")
    return _join_active_establishments(legal_names, establishments, codes).selectExpr(
        "*", f"'{MEI_FLAG}' AS flag_mei"
    )


def active_mei_with_counts(
    companies: DataFrame,
    establishments: DataFrame,
    tax_options: DataFrame,
    codes: Sequence[str] | None = ACTIVE_CODES,
) -> DataFrame:
    """Like ``active_mei``, but omit names and return each establishment row once, with its row count as ``copies``.

    Companies and tax options are counted per root instead of joined, so their duplicates cannot cause join fan-out.
    """
    root_counts = count_by_root(companies, tax_options).selectExpr(
        "cnpj_root", "n_companies * n_options AS copies"
    )
    return _join_active_establishments(
        root_counts.filter("copies > 0"), establishments, codes
    )


def count_by_root(companies: DataFrame, tax_options: DataFrame) -> DataFrame:
    """Count company rows (``n_companies``) and tax options with the MEI flag (``n_options``) per padded root."""
    tagged_roots = companies.selectExpr("cnpj_root", "true AS is_company").union(
        filter_mei_option(tax_options).selectExpr("cnpj_root", "false")
    )
    counts = expr("count_if(is_company) AS n_companies"), expr(
        "count_if(NOT is_company) AS n_options"
    )
    return with_padded_root(tagged_roots).groupBy("cnpj_root").agg(*counts)


def _join_active_establishments(
    companies: DataFrame, establishments: DataFrame, codes: Sequence[str] | None
) -> DataFrame:
    filtered = establishments if codes is None else filter_status(establishments, codes)
    return with_cnpj(join_establishments(companies, filtered)).selectExpr(
        "cnpj",
        *companies.columns[1:],
        "uf",
        "municipality_code AS municipio",
        "cnae_code AS cnae_principal",
        "status_code AS situacao_cadastral",
    )


def count_registry_rows_by(registry: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``active_mei`` rows per key as ``copies``. Accepts ``active_mei`` or ``active_mei_with_counts`` output."""
    return registry.groupBy(*keys).agg(
        expr(f"sum({'copies' if 'copies' in registry.columns else 1}) AS copies")
    )


def distinct_suppliers(registry: DataFrame) -> DataFrame:
    """Deduplicate the registry by non-null ``cnpj``, taking the minimum state, municipality and activity."""
    min_exprs = (expr(f"min({name}) AS {name}") for name in LOCATION_ACTIVITY_COLUMNS)
    return registry.filter("cnpj IS NOT NULL").groupBy("cnpj").agg(*min_exprs)


def registry_by_state(registry: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` states with the most registry rows."""
    return top_k(
        count_registry_rows_by(registry, "uf").toDF("uf", "total"), "total", k, ["uf"]
    )
