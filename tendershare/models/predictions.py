"""Predicts a new contract's supplier type, business activity and value from its description and buyer."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    exp,
    explode,
    explode_outer,
    expr,
    lit,
    size,
    unwrap_udt,
)

from tendershare.functions.text import words
from tendershare.models.features import BUYER_FIELDS, split_by_day, with_features
from tendershare.operators.joins import skew_safe_join
from tendershare.operators.markets import ACTIVITY_TIERS, IS_CLASSIFIED
from tendershare.session import materialize

log = logging.getLogger(__name__)

# Ridge penalties, expressed as pseudo-observations that shrink a coefficient toward zero. Rare tokens, such as a
# small agency, have little influence, and the penalty weakens as the training set grows.
_AWARD_PRIOR, _VALUE_PRIOR = 8.0, 15.0
# The tolerance is the stopping criterion. Spark also requires an iteration limit; reaching it logs a warning.
_SOLVER_PARAMS = {"standardization": False, "maxIter": 10_000, "tol": 1e-3}
_WORD_SMOOTHING = 0.3


def mei_award_model(current: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability that a micro-entrepreneur wins each contract from ``cutoff`` on (logistic regression)."""
    featurized = with_features(current, *BUYER_FIELDS, "floor(2 * ln(valor_global))")
    split = split_by_day(featurized, "double(is_mei)", cutoff, "is_mei")
    if split.is_trivial:
        scored = split.scored.withColumn(
            "probability", lit(split.only_label if split.n_training else 0.5)
        )
    else:
        model = _fit(
            LogisticRegression(
                regParam=_AWARD_PRIOR / split.n_training, **_SOLVER_PARAMS
            ),
            split.training,
        )
        scored = _with_margin(split.scored, model).selectExpr(
            "*", "1 / (1 + exp(-margin)) AS probability"
        )
    return scored.select("numero_controle", "is_mei", "probability")


def activity_from_object_model(mei: DataFrame, cutoff: date) -> DataFrame:
    """Predict the activity division of each contract from ``cutoff`` on, using its description (naive Bayes)."""
    division = f"left(mei_cnae, {ACTIVITY_TIERS['division']})"
    split = split_by_day(
        mei.filter(IS_CLASSIFIED).withColumn("features", words(col("objeto"))),
        division,
        cutoff,
    )
    if split.is_trivial:
        scored = split.scored.withColumn(
            "predicted", lit(split.only_label).cast("string")
        )
    else:
        scored = _predict_naive_bayes(split.training, split.scored)
    return scored.selectExpr(
        "numero_controle", "label AS division", "predicted AS predicted_division"
    )


def contract_value_model(latest_valid: DataFrame, cutoff: date) -> DataFrame:
    """Predict the value of each priced contract from ``cutoff`` on (ridge regression on the log value)."""
    featurized = with_features(latest_valid.filter("valor_global > 0"), *BUYER_FIELDS)
    split = split_by_day(featurized, "ln(valor_global)", cutoff, "valor_global")
    if split.is_trivial:
        scored = split.scored
        log_value = lit(split.only_label).cast("double")
    else:
        estimator = LinearRegression(
            regParam=_VALUE_PRIOR / split.n_training, solver="l-bfgs", **_SOLVER_PARAMS
        )
        scored = _with_margin(split.scored, _fit(estimator, split.training))
        # Clamp the prediction so that even a very long description yields a valid contract value.
        log_value = expr("least(greatest(margin, ln(1e-4)), ln(1e16))")
    return scored.select(
        "numero_controle", "valor_global", exp(log_value).alias("predicted_valor")
    )


def _predict_naive_bayes(training: DataFrame, test: DataFrame) -> DataFrame:
    """Return the most likely label of each test contract as ``predicted``, breaking ties by the smallest label.

    Word counts stay in a DataFrame, so the vocabulary size is unbounded. Only per-division totals (at most 100 rows)
    are collected. Log-likelihoods are summed as decimals, so identical texts get the same prediction in any row order.
    """
    postings = training.select("label", explode("features").alias("word"))
    counts = materialize(postings.groupBy("word", "label").count(), "words")
    vocab_size = max(counts.select("word").distinct().count(), 1)
    label_totals = (
        training.groupBy("label").agg(count("*"), F.sum(size("features"))).collect()
    )

    # A word's log-likelihood gain for a label, relative to a word never seen with that label.
    gain = expr(
        f"struct(label AS candidate, CAST(log1p(count / {_WORD_SMOOTHING}D) AS decimal(18,12)) AS gain)"
    )
    word_gains = counts.groupBy("word").agg(collect_list(gain).alias("gains"))
    occurrences = test.select(
        "numero_controle", "label", explode_outer("features").alias("word")
    )
    contract_gains = (
        skew_safe_join(occurrences, word_gains, "word", "left")
        .selectExpr(
            "numero_controle", "label", "posexplode_outer(gains) AS (number, found)"
        )
        .groupBy(
            "numero_controle",
            "label",
            expr("coalesce(found.candidate, '') AS candidate"),
        )
        .agg(expr("sum(found.gain) AS gain"), expr("count_if(number = 0) AS n_known"))
        .groupBy("numero_controle", "label")
        .agg(
            expr("map_from_entries(collect_list(struct(candidate, gain))) AS gains"),
            expr("sum(n_known) AS n_known"),
        )
    )
    costs = (
        f"struct(n_known * ln({n_words / _WORD_SMOOTHING + vocab_size}D) - ln({n_rows}) "
        f"- zeroifnull(gains['{label}']) AS cost, '{label}' AS label)"
        for label, n_rows, n_words in label_totals
    )
    return contract_gains.selectExpr(
        "numero_controle",
        "label",
        f"array_min(array({', '.join(costs)})).label AS predicted",
    )


def _fit(estimator: LinearRegression | LogisticRegression, training: DataFrame):
    model = estimator.fit(training)
    if model.summary.totalIterations >= estimator.getMaxIter():
        log.warning(
            "%s has not converged in %d iterations",
            type(estimator).__name__,
            estimator.getMaxIter(),
        )
    return model


def _with_margin(
    df: DataFrame, model: LinearRegressionModel | LogisticRegressionModel
) -> DataFrame:
    """Add a linear model's ``margin``.

    Only the coefficients are sent to executors. The fitted model references its session through its training summary,
    which Spark 4.1 cannot serialize.
    """
    terms = ElementwiseProduct(
        scalingVec=model.coefficients, inputCol="features", outputCol="terms"
    ).transform(df)
    margin = aggregate(
        unwrap_udt("terms")["values"],
        lit(model.intercept),
        lambda acc, term: acc + term,
    )
    return terms.withColumn("margin", margin)
