"""Contract time series. All window functions run on rows pre-aggregated by day or month."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tendershare.functions.measures import safe_share
from tendershare.operators.contracts import WINDOW_DAYS
from tendershare.operators.totals import participation_measures, aggregate_totals

TREND_DAYS = 7


def build_date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return a ``dia`` column with one row per day from ``start`` to ``end``, inclusive."""
    return spark.range(0, (end - start).days + 1, 1, 1).selectExpr(
        f"date_add(DATE'{start}', int(id)) AS dia"
    )


def fill_missing_days(df: DataFrame, start: date, end: date) -> DataFrame:
    """Sum all other columns by ``dia`` within the date range, filling missing days with zeros."""
    sums = (
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in df.columns
        if name != "dia"
    )
    in_range = df.filter(f"dia BETWEEN DATE'{start}' AND DATE'{end}'")
    return (
        in_range.unionByName(build_date_spine(df.sparkSession, start, end), True)
        .groupBy("dia")
        .agg(*sums)
    )


def daily_trend(
    current_df: DataFrame, as_of: date, days_back: int = WINDOW_DAYS
) -> DataFrame:
    """Return daily MEI totals for the lookback window, with a running total and rolling 7-day average and share."""
    start = as_of - timedelta(days_back)
    daily = fill_missing_days(
        current_df.groupBy("dia").agg(*participation_measures()),
        start - timedelta(TREND_DAYS - 1),
        as_of,
    )
    window = f"OVER (ORDER BY dia ROWS {TREND_DAYS - 1} PRECEDING)"
    return daily.select(
        "dia",
        expr("contratos_mei AS qtd_mei"),
        expr("double(valor_mei) AS valor_mei"),
        expr(
            f"double(sum(IF(dia >= DATE'{start}', valor_mei, 0)) OVER (ORDER BY dia)) AS valor_acumulado"
        ),
        expr(f"double(sum(valor_mei) {window}) / {TREND_DAYS} AS valor_media_7d"),
        safe_share(
            expr(f"sum(contratos_mei) {window}"), expr(f"sum(contratos_total) {window}")
        ).alias("share_7d"),
    ).filter(f"dia >= DATE'{start}'")


def supplier_cohorts(mei_df: DataFrame) -> DataFrame:
    """Compute monthly supplier retention, with cohorts defined by the month of the first contract."""
    monthly = aggregate_totals(
        mei_df.filter("dia IS NOT NULL"),
        "fornecedor_cnpj",
        expr("trunc(dia, 'month') AS month"),
    )
    cohort_activity = (
        monthly.selectExpr(
            "*", "min(month) OVER (PARTITION BY fornecedor_cnpj) AS cohort_month"
        )
        .groupBy(
            "cohort_month",
            expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(
            expr("count(*) AS n_active"),
            expr("double(sum(valor_total)) AS valor_total"),
        )
    )
    # All of a cohort's suppliers are active in its first month, so the maximum active count is the cohort size.
    cohorts = cohort_activity.selectExpr(
        "*", "max(n_active) OVER (PARTITION BY cohort_month) AS cohort_size"
    )
    return cohorts.selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "n_active",
        "n_active / cohort_size AS retention",
        "valor_total",
    )


def contracts_in_force(
    mei_df: DataFrame, as_of: date, days_back: int = WINDOW_DAYS
) -> DataFrame:
    """Return the active contract count, distinct supplier count and total value for each day of the lookback window.

    Uses a sweep line instead of exploding intervals into days. Each interval emits a positive delta on its first day
    and a negative delta the day after its last, and a running sum gives the daily totals. To avoid double counting,
    a supplier is added only for days that its earlier intervals do not cover.
    """
    start = as_of - timedelta(days_back)
    intervals = aggregate_totals(
        mei_df.filter("vigencia_inicio IS NOT NULL"),
        "fornecedor_cnpj",
        expr(f"greatest(vigencia_inicio, DATE'{start}') AS opens"),
        expr(f"date_add(least(vigencia_fim, DATE'{as_of}'), 1) AS closes"),
    ).filter("opens < closes")
    # Clipping to the lookback window bounds the partition size: at most one row per supplier and pair of days.
    prior_rows = "PARTITION BY fornecedor_cnpj ORDER BY opens, closes ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    deltas = intervals.selectExpr(
        "*",
        f"least(closes, greatest(opens, max(closes) OVER ({prior_rows}))) AS uncovered",
    )
    deltas = deltas.selectExpr("""stack(3,
            opens, qtd_contratos, 0, valor_total,
            uncovered, 0L, 1, NULL,
            closes, -qtd_contratos, -1, -valor_total
        ) AS (dia, qtd_contratos, n_suppliers, valor_total)""")
    return fill_missing_days(deltas, start, as_of).selectExpr(
        "dia",
        "sum(qtd_contratos) OVER (ORDER BY dia) AS qtd_contratos",
        "sum(n_suppliers) OVER (ORDER BY dia) AS n_suppliers",
        "double(sum(valor_total) OVER (ORDER BY dia)) AS valor_total",
    )
