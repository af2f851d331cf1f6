"""Forecasts daily contract counts as recent volume multiplied by a day-of-week seasonal factor."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, lit

from tendershare.operators.timelines import fill_missing_days
from tendershare.session import materialize

# Half-lives in days. Volume drifts from month to month, while weekly seasonality is nearly constant.
_VOLUME_HALF_LIFE, _RHYTHM_HALF_LIFE = 28, 182


def daily_contracts_forecast(
    mei: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Return the actual and forecast count for each day from ``cutoff``, forecasting only from days before it."""
    counts = materialize(
        mei.groupBy("dia").agg(expr("count(*) AS qtd_contratos")), "days"
    )
    start_date = (
        counts.filter("year(dia) > 0").agg(least(F.min("dia"), lit(cutoff))).first()[0]
    )
    daily_counts = fill_missing_days(
        counts, start_date, cutoff + timedelta(horizon_days - 1)
    )
    # Round ages down to whole weeks so that all days of a week have the same weight.
    with_age = daily_counts.selectExpr(
        "*",
        f"IF(dia < DATE'{cutoff}', (datediff(DATE'{cutoff}', dia) - 1) DIV 7 * 7, NULL) AS age",
    )

    def build_ewma_sql(half_life: int, window_spec: str = "") -> str:
        weight = f"pow(0.5, age / {half_life})"
        return f"try_divide(sum(qtd_contratos * {weight}) OVER ({window_spec}), sum({weight}) OVER ({window_spec}))"

    seasonality = f"try_divide({build_ewma_sql(_RHYTHM_HALF_LIFE, 'PARTITION BY weekday(dia)')}, {build_ewma_sql(_RHYTHM_HALF_LIFE)})"
    forecast = f"coalesce({build_ewma_sql(_VOLUME_HALF_LIFE)} * coalesce({seasonality}, 1), 0) AS forecast"
    return with_age.selectExpr("dia", "qtd_contratos", forecast).filter(
        f"dia >= DATE'{cutoff}'"
    )
