"""Segments micro-entrepreneurs by contract count, total value and number of agencies."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tendershare.operators.totals import cast_to_double, contract_measures
from tendershare.session import materialize

_FEATURE_COLUMNS = ("qtd_contratos", "valor_total", "n_agencies")


def supplier_segments(mei: DataFrame, n_segments: int = 5, seed: int = 7) -> DataFrame:
    """Return each supplier's metrics and k-means segment, numbered from the smallest suppliers to the largest.

    The metrics are heavy-tailed, so they are log-transformed and standardized before clustering.
    """
    agency_count = expr("count(DISTINCT orgao_cnpj) AS n_agencies")
    metrics = mei.groupBy("fornecedor_cnpj").agg(*contract_measures(), agency_count)
    suppliers = materialize(cast_to_double(metrics, "valor_total"), "suppliers")
    log_exprs = [f"log1p(greatest({column}, 0))" for column in _FEATURE_COLUMNS]
    stats = suppliers.selectExpr(
        *(
            f"struct(avg({x}), IF(min({x}) < max({x}), stddev_pop({x}), 0))"
            for x in log_exprs
        )
    )
    scaled_exprs = [
        f"({x} - {mean!r}D) / {stddev!r}D"
        for x, (mean, stddev) in zip(log_exprs, stats.first())
        if stddev
    ]
    if not scaled_exprs:
        return suppliers.withColumn("segment", lit(0))
    featurized = suppliers.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(scaled_exprs)})"))
    )
    model = KMeans(k=n_segments, seed=seed, maxIter=100, tol=5e-3).fit(featurized)
    sort_keys = [
        (centroid.sum(), cluster)
        for cluster, centroid in enumerate(model.clusterCenters())
    ]
    segment = lit([sorted(sort_keys).index(key) for key in sort_keys])[
        col("prediction")
    ]
    return model.transform(featurized).select(
        *suppliers.columns, segment.alias("segment")
    )
