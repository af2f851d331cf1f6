"""Red-flag checks on contracts with micro-entrepreneurs (MEI)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tendershare.functions.dates import registry_date
from tendershare.operators.joins import skew_safe_join
from tendershare.operators.registry import with_cnpj
from tendershare.operators.totals import aggregate_totals

# Maximum revenue allowed for a micro-entrepreneur per calendar year, in reais.
REVENUE_CEILING = 81_000


def revenue_alerts(earnings: DataFrame, ceiling: float = REVENUE_CEILING) -> DataFrame:
    """Return the totals for each supplier and year above the ceiling, with the date it was first exceeded.

    ``earnings`` holds dated contracts of positive value, or pre-aggregated totals. Rows are aggregated by day first,
    so each running-total window has at most 366 rows regardless of how many contracts a supplier has.
    """
    daily_totals = aggregate_totals(
        earnings, "fornecedor_cnpj", expr("year(dia) AS ano"), "dia"
    )
    running_totals = daily_totals.selectExpr(
        "*",
        "sum(valor_total) OVER (PARTITION BY fornecedor_cnpj, ano ORDER BY dia) AS so_far",
    )
    yearly_totals = running_totals.groupBy("fornecedor_cnpj", "ano").agg(
        expr(f"min(IF(so_far > {ceiling}, dia, NULL)) AS crossed_on"),
        expr("sum(qtd_contratos) AS qtd_contratos"),
        expr("double(sum(valor_total)) AS valor_total"),
    )
    return yearly_totals.filter("crossed_on IS NOT NULL")


def find_new_supplier_awards(
    mei: DataFrame, establishments: DataFrame, min_age_days: int = 90
) -> DataFrame:
    """Return contracts signed before the supplier's opening date or less than ``min_age_days`` after it.

    If a CNPJ has several opening dates, the earliest is used so that registry conflicts do not cause false positives.
    """
    opening_dates = with_cnpj(establishments).groupBy(expr("cnpj AS fornecedor_cnpj"))
    opening_dates = opening_dates.agg(
        F.min(registry_date(col("opened_on"))).alias("opened_on")
    )
    with_supplier_age = skew_safe_join(
        mei, opening_dates, "fornecedor_cnpj"
    ).selectExpr(
        "numero_controle",
        "fornecedor_cnpj",
        "orgao_cnpj",
        "valor_global",
        "opened_on",
        "data_assinatura",
        "datediff(data_assinatura, opened_on) AS age_days",
    )
    return with_supplier_age.filter(f"age_days < {min_age_days:d}")


def find_split_purchases(
    mei: DataFrame, limit: float = 50_000, period_days: int = 30
) -> DataFrame:
    """Find agency-supplier pairs whose contracts are each within ``limit`` but sum above it in a rolling window.

    This pattern suggests that a purchase was split to avoid a tender. Returns one row per pair, for the window with
    the highest total value. Contracts are aggregated by day first, so a pair's window has at most one row per day.
    """
    pair_keys = ("orgao_cnpj", "fornecedor_cnpj")
    within_limit = mei.filter(f"valor_global > 0 AND valor_global <= {limit}").dropna(
        subset=["orgao_cnpj", "data_assinatura"]
    )
    window_sql = f"OVER (PARTITION BY {', '.join(pair_keys)} ORDER BY data_assinatura RANGE {period_days - 1:d} PRECEDING)"
    rolling_totals = aggregate_totals(
        within_limit, *pair_keys, "data_assinatura"
    ).selectExpr(
        *pair_keys,
        f"min(data_assinatura) {window_sql} AS first_signed",
        "data_assinatura AS last_signed",
        f"sum(qtd_contratos) {window_sql} AS qtd_contratos",
        f"sum(valor_total) {window_sql} AS valor_total",
    )
    peak_expr = expr(
        "max(struct(valor_total, last_signed, first_signed, qtd_contratos)) AS peak"
    )
    peaks = (
        rolling_totals.filter(f"valor_total > {limit}")
        .groupBy(*pair_keys)
        .agg(peak_expr)
        .select(*pair_keys, "peak.*")
    )
    return peaks.selectExpr(
        *pair_keys,
        "first_signed",
        "last_signed",
        "qtd_contratos",
        "double(valor_total) AS valor_total",
    )
