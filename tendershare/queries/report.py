"""Datasets for each card and chart in the report, computed directly from the input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tendershare.operators import reports
from tendershare.queries import indicators
from tendershare.queries.inputs import Inputs


def report_cards(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the four headline KPIs, formatted for display."""
    as_of = as_of or Inputs(spark, data_dir).run_date
    return reports.report_cards(indicators.kpi_participation(spark, data_dir), as_of)


def report_share_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pie chart data comparing micro-entrepreneurs with all other suppliers, by count and by value."""
    return reports.report_share_slices(indicators.kpi_participation(spark, data_dir))


def report_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the top 10 supplier states."""
    return reports.report_states(indicators.kpi_by_state(spark, data_dir))


def report_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line chart data for the daily contract value."""
    return reports.report_daily(indicators.kpi_daily_series(spark, data_dir))


def report_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the top 15 activities."""
    return reports.report_activities(indicators.kpi_top_activities(spark, data_dir))


def report_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the top 15 buying agencies."""
    return reports.report_agencies(indicators.kpi_top_agencies(spark, data_dir))
