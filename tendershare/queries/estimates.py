"""Approximate aggregates and ML models. Models train on contracts before a cutoff date and score later ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tendershare.models import forecast, predictions, recommendations, segments
from tendershare.operators import sketches
from tendershare.queries.inputs import Inputs, create_scratch_warehouse

# The cutoff is the first day of the month this many months before the run date.
SCORED_MONTHS, FORECAST_MONTHS = 2, 1


def approx_distinct_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a supplier sketch per month and buyer state, then estimate distinct supplier counts from the sketches."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.replace_table(
        sketches.supplier_sketches(Inputs(spark, data_dir).current), "supplier_sketches"
    )
    return sketches.approx_distinct_suppliers(warehouse.read_table("supplier_sketches"))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate contract value quantiles per buyer state for MEI and non-MEI suppliers."""
    return sketches.approx_value_quantiles(Inputs(spark, data_dir).current)


def approx_frequent_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suppliers that each account for at least 0.2% of valid contract records."""
    return sketches.frequent_suppliers(Inputs(spark, data_dir).valid)


def mei_award_model(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Predict the probability of an MEI award for each recent contract, to identify opportunities for MEIs."""
    inputs = Inputs(spark, data_dir)
    return predictions.mei_award_model(
        inputs.current, _get_cutoff_date(as_of or inputs.run_date)
    )


def activity_from_object_model(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Predict each recent contract's economic activity from its description."""
    inputs = Inputs(spark, data_dir)
    return predictions.activity_from_object_model(
        inputs.current_mei, _get_cutoff_date(as_of or inputs.run_date)
    )


def contract_value_model(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Predict each recent contract's value from its description and buyer, for use as a reference price."""
    inputs = Inputs(spark, data_dir)
    return predictions.contract_value_model(
        inputs.latest_valid, _get_cutoff_date(as_of or inputs.run_date)
    )


def supplier_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster micro-entrepreneurs with contracts into five segments."""
    return segments.supplier_segments(Inputs(spark, data_dir).current_mei)


def agency_recommendations(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Recommend ten new agencies to each micro-entrepreneur."""
    inputs = Inputs(spark, data_dir)
    return recommendations.agency_recommendations(
        inputs.current_mei, _get_cutoff_date(as_of or inputs.run_date)
    )


def daily_contracts_forecast(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Forecast daily MEI contract counts for four weeks and return them with the actual counts."""
    inputs = Inputs(spark, data_dir)
    return forecast.daily_contracts_forecast(
        inputs.current_mei, _get_cutoff_date(as_of or inputs.run_date, FORECAST_MONTHS)
    )


def _get_cutoff_date(as_of: date, months_back: int = SCORED_MONTHS) -> date:
    year, month = divmod(12 * as_of.year + as_of.month - 1 - months_back, 12)
    return date(year, month + 1, 1)
