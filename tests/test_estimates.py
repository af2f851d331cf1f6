"""Test approximate aggregations against exact results and evaluate models on held-out contracts."""

import math
from datetime import date
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from tendershare.models import forecast, predictions, recommendations
from tendershare.queries import estimates
from tendershare.queries.inputs import Inputs
from tendershare.queries.sql import load_statement
from tendershare.session import materialize
from tests.compare import connect_duckdb
from tests.samples import make_dataframe

TRAINING_CUTOFF = date(2026, 3, 1)
FORECAST_START = date(2026, 4, 1)
CUTOFF = pd.Timestamp(TRAINING_CUTOFF)
ESTIMATE_QUERIES = [
    estimates.approx_distinct_suppliers,
    estimates.approx_value_quantiles,
    estimates.mei_award_model,
    estimates.activity_from_object_model,
    estimates.contract_value_model,
    estimates.supplier_segments,
    estimates.agency_recommendations,
]


@cache
def current(data_dir: str) -> pd.DataFrame:
    contracts_pdf = (
        connect_duckdb(data_dir).sql(load_statement("current_contracts")).df()
    )
    return contracts_pdf.astype({"dia": "datetime64[s]", "valor_global": float})


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir):
    return materialize(Inputs(spark, awkward_dir).current, "awkward")


def test_approx_distinct_suppliers_are_within_five_percent(spark, data_dir):
    contracts_pdf = current(data_dir).dropna(subset=["dia", "orgao_uf"])
    months = contracts_pdf.dia.map(lambda day: date(day.year, day.month, 1))
    expected = {}
    for breakdown, by_month, by_state in [
        ("month_state", 1, 1),
        ("month", 1, 0),
        ("state", 0, 1),
        ("all", 0, 0),
    ]:
        keyed_pdf = contracts_pdf.assign(
            month=months if by_month else "",
            state=contracts_pdf.orgao_uf if by_state else "",
        )
        for (month, state), group in keyed_pdf.groupby(["month", "state"]):
            supplier_counts = (
                group.fornecedor_cnpj.nunique(),
                group.fornecedor_cnpj[group.is_mei].nunique(),
            )
            expected[breakdown, month or None, state or None] = (
                len(group),
                *supplier_counts,
            )
    actual = {
        row[:3]: row[3:]
        for row in estimates.approx_distinct_suppliers(spark, data_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for key, (n, *supplier_counts) in expected.items():
        assert actual[key] == (
            n,
            *(
                pytest.approx(count, rel=0.05, abs=2) if count else 0
                for count in supplier_counts
            ),
        )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = (
        current(data_dir)
        .dropna(subset="valor_global")
        .fillna({"orgao_uf": ""})
        .groupby(["orgao_uf", "is_mei"])
    )
    actual = estimates.approx_value_quantiles(spark, data_dir).collect()
    assert len(actual) == groups.ngroups
    for row in actual:
        values = sorted(groups.get_group((row.orgao_uf or "", row.is_mei)).valor_global)
        n = len(values)
        assert row[2:5] == (n, values[0], values[-1])
        for q, estimate in zip((0.25, 0.5, 0.75, 0.9, 0.99), row[5:]):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n) + 1, n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_award_model_meets_auc_and_calibration_thresholds(spark, data_dir):
    scored = estimates.mei_award_model(spark, data_dir).toPandas()
    holdout = current(data_dir).query("dia >= @CUTOFF")
    assert sorted(zip(scored.numero_controle, scored.is_mei)) == sorted(
        zip(holdout.numero_controle, holdout.is_mei)
    )
    n_pos = scored.is_mei.sum()
    n_neg = (~scored.is_mei).sum()
    area_under_roc = (
        scored.probability.rank()[scored.is_mei].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert area_under_roc >= 0.72
    assert scored.probability.mean() == pytest.approx(scored.is_mei.mean(), abs=0.06)


def test_activity_model_meets_accuracy_threshold(spark, data_dir):
    scored = estimates.activity_from_object_model(spark, data_dir).toPandas()
    assert (scored.division == scored.predicted_division).mean() >= (
        0.65 if len(scored) >= 2000 else 0.45
    )


def test_value_model_beats_geometric_mean_baseline(spark, data_dir):
    scored = estimates.contract_value_model(spark, data_dir).toPandas()
    actual = np.log(scored.valor_global.astype(float))
    baseline = np.log(
        current(data_dir).query("dia < @CUTOFF and valor_global > 0").valor_global
    ).mean()
    assert np.linalg.norm(
        np.log(scored.predicted_valor) - actual
    ) <= 0.97 * np.linalg.norm(baseline - actual)


def test_supplier_segments_have_low_within_cluster_variance(spark, data_dir):
    suppliers = (
        estimates.supplier_segments(spark, data_dir)
        .toPandas()
        .sort_values("fornecedor_cnpj")
    )
    by_supplier = current(data_dir).query("is_mei").groupby("fornecedor_cnpj")
    features = np.column_stack(
        [
            by_supplier.size(),
            by_supplier.valor_global.sum(),
            by_supplier.orgao_cnpj.nunique(),
        ]
    )
    assert suppliers[
        ["qtd_contratos", "valor_total", "n_agencies"]
    ].to_numpy() == pytest.approx(features)
    points = np.log1p(features.clip(0))
    points, segment_ids = (points - points.mean(0)) / points.std(
        0
    ), suppliers.segment.to_numpy()
    assert set(segment_ids) == set(range(5))
    centroids = np.array([points[segment_ids == n].mean(0) for n in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == segment_ids).mean() >= 0.95
    assert ((points - centroids[segment_ids]) ** 2).sum() <= 0.35 * (points**2).sum()


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    sales = current(data_dir).query("is_mei").dropna(subset=["dia", "orgao_cnpj"])
    history = sales[sales.dia < CUTOFF].drop_duplicates(
        ["fornecedor_cnpj", "orgao_cnpj"]
    )
    holdout = set(
        sales.loc[sales.dia >= CUTOFF, ["fornecedor_cnpj", "orgao_cnpj"]].itertuples(
            index=False, name=None
        )
    )
    popular_agencies = (
        history.groupby("orgao_cnpj")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    seen_agencies = history.groupby("fornecedor_cnpj").orgao_cnpj.agg(set)
    actual = (
        estimates.agency_recommendations(spark, data_dir)
        .toPandas()
        .sort_values("position")
    )
    assert set(actual.fornecedor_cnpj) == set(seen_agencies.index)
    hits = baseline_hits = 0
    for supplier, group in actual.groupby("fornecedor_cnpj"):
        candidates = [
            agency
            for agency in popular_agencies
            if agency not in seen_agencies[supplier]
        ]
        assert (
            list(group.position) == list(range(1, 11))
            and group.score.is_monotonic_decreasing
        )
        assert len(set(group.orgao_cnpj).intersection(candidates)) == 10
        hits += sum((supplier, agency) in holdout for agency in group.orgao_cnpj)
        baseline_hits += sum(
            (supplier, agency) in holdout for agency in candidates[:10]
        )
    assert hits > baseline_hits


def test_forecast_beats_trailing_mean_baseline(spark, data_dir):
    forecast_pdf = (
        estimates.daily_contracts_forecast(spark, data_dir)
        .toPandas()
        .sort_values("dia")
    )
    counts = current(data_dir).query("is_mei").groupby("dia").size()
    history, holdout = np.split(
        counts.reindex(
            pd.date_range("2026-03-04", periods=56), fill_value=0
        ).to_numpy(),
        2,
    )
    assert list(forecast_pdf.qtd_contratos) == list(holdout)
    max_mae_ratio = 0.6 if holdout.sum() >= 500 else 1
    assert (
        abs(forecast_pdf.forecast - holdout).mean()
        <= max_mae_ratio * abs(history.mean() - holdout).mean()
    )


@pytest.mark.parametrize("query", ESTIMATE_QUERIES, ids=lambda query: query.__name__)
def test_estimates_are_non_null_for_edge_cases_and_empty_for_empty_input(
    spark, awkward_dir, empty_dir, query
):
    result = query(spark, awkward_dir).toPandas()
    assert len(result) and result.iloc[:, -1].notna().all()
    assert query(spark, empty_dir).isEmpty()


def test_forecast_without_history_is_zero(spark, empty_dir):
    assert [
        row[1:]
        for row in estimates.daily_contracts_forecast(spark, empty_dir).collect()
    ] == [(0, 0.0)] * 28


@pytest.mark.parametrize(
    ("model", "outcome", "altered"),
    [
        (predictions.mei_award_model, "is_mei", "NOT is_mei"),
        (
            predictions.activity_from_object_model,
            "mei_cnae",
            "translate(mei_cnae, '04', '99')",
        ),
        (predictions.contract_value_model, "valor_global", "valor_global * 7"),
        (recommendations.agency_recommendations, "orgao_cnpj", "'another'"),
        (forecast.daily_contracts_forecast, "dia", "dia + 1"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(awkward, model, outcome, altered):
    def predict(contracts_df):
        return sorted(row[-1] for row in model(contracts_df, TRAINING_CUTOFF).collect())

    perturbed_df = awkward.withColumn(
        outcome, expr(f"IF(dia >= DATE'{TRAINING_CUTOFF}', {altered}, {outcome})")
    )
    assert predict(perturbed_df) == pytest.approx(predict(awkward))


@pytest.mark.parametrize(
    ("model", "expected"),
    [
        (predictions.mei_award_model, 0.5),
        (predictions.activity_from_object_model, None),
        (predictions.contract_value_model, None),
    ],
)
def test_models_return_default_predictions_without_training_data(
    awkward, model, expected
):
    holdout_df = awkward.where(col("dia") >= FORECAST_START)
    assert {row[-1] for row in model(holdout_df, TRAINING_CUTOFF).collect()} == {
        expected
    }


def test_activity_model_uses_rarest_term_in_large_vocabulary(spark):
    def make_filler_text(start):
        return " ".join(
            str(n).translate(str.maketrans("0123456789", "abcdefghij"))
            for n in range(start, 70_000, 2)
        )

    train_date = date(2026, 1, 1)
    examples = [("10", make_filler_text(0)), ("20", make_filler_text(1))] * 2 + [
        ("10", ""),
        ("20", "zither"),
    ]
    rows = [
        (str(n), f"{division}00000", text, train_date)
        for n, (division, text) in enumerate(examples)
    ]
    rows += [(text, "1000000", text, TRAINING_CUTOFF) for text in ("Zither", "unheard")]
    mei_df = make_dataframe(
        spark, "numero_controle string, mei_cnae string, objeto string, dia date", rows
    )
    actual = predictions.activity_from_object_model(mei_df, TRAINING_CUTOFF).collect()
    assert {row.numero_controle: row.predicted_division for row in actual} == {
        "Zither": "20",
        "unheard": "10",
    }


def test_forecast_uses_four_year_old_history(spark):
    def forecast_first_day(*extra_days):
        days = [*pd.date_range("2026-01-01", "2026-03-31").date, *extra_days]
        mei_df = make_dataframe(spark, "dia date", list(zip(days)))
        return (
            forecast.daily_contracts_forecast(mei_df, FORECAST_START)
            .orderBy("dia")
            .first()
            .forecast
        )

    same_weekday = date(2022, 3, 30)
    assert forecast_first_day(*[same_weekday] * 5000) > 1.2 * forecast_first_day(
        same_weekday
    )


def test_convergence_failure_is_logged(awkward, monkeypatch, caplog):
    predictions.mei_award_model(awkward, TRAINING_CUTOFF)
    assert "not converged" not in caplog.text
    monkeypatch.setitem(predictions._SOLVER_PARAMS, "maxIter", 1)
    predictions.mei_award_model(awkward, TRAINING_CUTOFF)
    assert "not converged" in caplog.text
