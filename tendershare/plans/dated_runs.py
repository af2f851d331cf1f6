"""Refresh runs stored by run date under one output directory, each with its own warehouse and settings."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tendershare.errors import MissingRunError
from tendershare.operators.ranking import with_row_number
from tendershare.operators.timelines import fill_missing_days
from tendershare.operators.totals import cast_to_double, aggregate_totals
from tendershare.plans.refresh import is_complete, read_run_log
from tendershare.sources.warehouse import Warehouse


def get_run_folder(out_dir: str, as_of: date) -> str:
    """Return the date-specific output path to pass to ``refresh``, so runs for other dates are not overwritten."""
    return f"{out_dir.rstrip('/')}/run-{as_of}"


def open_completed_run(spark: SparkSession, out_dir: str, as_of: date) -> Warehouse:
    """Return the warehouse for a run date. Raises ``MissingRunError`` if the run is missing or incomplete."""
    warehouse = Warehouse(spark, get_run_folder(out_dir, as_of))
    if not is_complete(warehouse):
        raise MissingRunError(f"{out_dir} has no finished run of {as_of}")
    return warehouse


def read_run_daily_series(spark: SparkSession, out_dir: str, as_of: date) -> DataFrame:
    """Return daily valid and MEI contract totals over a run's lookback window, in date order and with its settings."""
    warehouse = open_completed_run(spark, out_dir, as_of)
    settings = read_run_log(warehouse)[0]
    valid_df = aggregate_totals(warehouse.read_table("valid_contracts"), "dia").toDF(
        "dia", "contratos_total", "valor_total"
    )
    mei_df = aggregate_totals(warehouse.read_table("mei_contracts"), "dia").toDF(
        "dia", "contratos_mei", "valor_mei"
    )
    daily = fill_missing_days(
        valid_df.unionByName(mei_df, allowMissingColumns=True),
        as_of - timedelta(settings["days_back"]),
        as_of,
    )
    return with_row_number(
        cast_to_double(daily, "valor_mei", "valor_total"), [col("dia")]
    ).select(
        lit(as_of).alias("run_date"),
        "position",
        "dia",
        lit(",".join(sorted(settings["codes"]))).alias("status_codes"),
        lit(warehouse.read_table("active_mei").count())
        .cast("long")
        .alias("mei_ativos"),
        *("contratos_mei", "contratos_total", "valor_mei", "valor_total"),
    )
