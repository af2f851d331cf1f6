"""Shared aggregate measures: contract count, contract value and MEI participation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tendershare.functions.measures import safe_share

PARTICIPATION_COLUMNS = (
    "contratos_mei",
    "contratos_total",
    "share_contratos",
    "valor_mei",
    "valor_total",
    "share_valor",
)


def contract_measures() -> list[Column]:
    """Return aggregates for ``qtd_contratos`` and the exact ``valor_total``. Null values are counted and add 0."""
    return [
        F.expr("count(*) AS qtd_contratos"),
        F.expr("sum(coalesce(valor_global, 0)) AS valor_total"),
    ]


def participation_measures() -> list[Column]:
    """Return aggregates for the count and exact value of all contracts and of those flagged ``is_mei``."""
    return [
        F.expr("count_if(is_mei) AS contratos_mei"),
        F.expr("count(*) AS contratos_total"),
        F.expr("coalesce(sum(IF(is_mei, valor_global, NULL)), 0) AS valor_mei"),
        F.expr("coalesce(sum(valor_global), 0) AS valor_total"),
    ]


def weighted_participation_measures() -> list[Column]:
    """Return participation aggregates for pre-aggregated totals, weighting the MEI measures by ``copies``.

    ``copies`` is the number of matching registry rows, or null if unmatched. A value summed over no rows is null.
    """
    return [
        F.expr("coalesce(sum(copies * qtd_contratos), 0) AS contratos_mei"),
        F.expr("coalesce(sum(qtd_contratos), 0) AS contratos_total"),
        F.expr("sum(copies * valor_total) AS valor_mei"),
        F.expr("sum(valor_total) AS valor_total"),
    ]


def aggregate_totals(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate ``qtd_contratos`` and ``valor_total`` by ``keys``. With no keys and empty input, the value is null.

    ``df`` may hold contracts or pre-aggregated totals. This lets callers aggregate to one row per supplier
    before a join, which removes both the bulk of the shuffle and its hot keys.
    """
    if "qtd_contratos" not in df.columns:
        return df.groupBy(*keys).agg(*contract_measures())
    return df.groupBy(*keys).agg(
        F.expr("coalesce(sum(qtd_contratos), 0) AS qtd_contratos"),
        F.expr("sum(valor_total) AS valor_total"),
    )


def weight_totals(df: DataFrame, weight_col: str) -> DataFrame:
    """Multiply each row's count and value by ``weight_col``. Accepts contracts or pre-aggregated totals."""
    count, value = (
        ("qtd_contratos", "valor_total")
        if "qtd_contratos" in df.columns
        else ("1L", "valor_global")
    )
    measures = {
        "qtd_contratos": f"{weight_col} * {count}",
        "valor_total": f"{weight_col} * coalesce({value}, 0)",
    }
    return df.withColumns({name: F.expr(expr) for name, expr in measures.items()})


def with_shares(totals: DataFrame) -> DataFrame:
    """Add the MEI count and value shares and cast the values to double. Participation columns are placed last."""
    shares = {
        "share_contratos": safe_share(col("contratos_mei"), col("contratos_total")),
        "share_valor": safe_share(col("valor_mei"), col("valor_total")),
    }
    other_cols = [name for name in totals.columns if name not in PARTICIPATION_COLUMNS]
    return cast_to_double(
        totals.withColumns(shares), "valor_mei", "valor_total"
    ).selectExpr(*other_cols, *PARTICIPATION_COLUMNS)


def cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    """Cast ``columns`` to double. Exact sums can lose precision, so apply this after all aggregation and ranking."""
    return df.selectExpr(
        *(
            f"double({name}) AS {name}" if name in columns else name
            for name in df.columns
        )
    )
