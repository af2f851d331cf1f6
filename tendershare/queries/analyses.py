"""Buyer, geographic, market and trend analyses. Contracts are deduplicated to their latest version."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tendershare.operators import alerts, markets, participation, rivals, timelines
from tendershare.queries.inputs import Inputs


def participation_by_government_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MEI share by level and branch of government, with subtotals."""
    return participation.participation_by_government_level(
        Inputs(spark, data_dir).current
    )


def agency_mei_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each agency's procurement awarded to micro-entrepreneurs."""
    return participation.agency_mei_share(Inputs(spark, data_dir).current)


def municipality_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the micro-entrepreneurs with government contracts in each municipality."""
    inputs = Inputs(spark, data_dir)
    return participation.municipality_reach(inputs.latest_valid, inputs.registry)


def state_trade_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each state's purchases from in-state and out-of-state micro-entrepreneurs."""
    return markets.state_trade_flows(Inputs(spark, data_dir).current_mei)


def activity_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up MEI contracts to every level of the activity classification."""
    return markets.activity_hierarchy_totals(Inputs(spark, data_dir).current_mei)


def competitor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten micro-entrepreneurs per activity and state."""
    return markets.competitor_ranking(Inputs(spark, data_dir).current_mei)


def direct_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each micro-entrepreneur's top five competitors by buyer overlap within the same activity and state."""
    return rivals.direct_competitors(Inputs(spark, data_dir).current_mei)


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated MEI contract value is among the suppliers in each activity."""
    return markets.market_concentration(Inputs(spark, data_dir).current_mei)


def contract_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find MEI contracts far above their activity's median value. A few data entry errors can skew the KPIs."""
    return markets.contract_value_outliers(Inputs(spark, data_dir).current_mei)


def young_supplier_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts awarded to MEI businesses that opened less than 90 days before signing."""
    inputs = Inputs(spark, data_dir)
    return alerts.find_new_supplier_awards(
        inputs.current_mei, inputs.read_table("establishments")
    )


def split_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of small contracts between the same agency and MEI that add up to a large purchase."""
    return alerts.find_split_purchases(Inputs(spark, data_dir).current_mei)


def daily_trend(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Aggregate MEI contracts by day over the last six months, with cumulative and seven-day rolling metrics."""
    inputs = Inputs(spark, data_dir)
    return timelines.daily_trend(inputs.current, as_of or inputs.run_date)


def supplier_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention of MEI suppliers, grouped into cohorts by the month of their first contract."""
    return timelines.supplier_cohorts(Inputs(spark, data_dir).current_mei)


def contracts_in_force(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Count the MEI contracts in force and their suppliers for each day of the last six months."""
    inputs = Inputs(spark, data_dir)
    return timelines.contracts_in_force(inputs.current_mei, as_of or inputs.run_date)


def local_supply_opportunities(
    spark: SparkSession, data_dir: str, max_value: float = alerts.REVENUE_CEILING
) -> DataFrame:
    """Compare small non-MEI contracts with the available local micro-entrepreneurs, by state and activity."""
    inputs = Inputs(spark, data_dir)
    return markets.local_supply_opportunities(
        inputs.current, inputs.registry, inputs.read_table("establishments"), max_value
    )
