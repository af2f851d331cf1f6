"""Sparse feature vectors for contracts, and a time-based train/test split."""

from datetime import date
from typing import NamedTuple

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr

from tendershare.functions.text import words
from tendershare.session import materialize

BUYER_FIELDS = ("categoria", "esfera", "poder", "orgao_uf", "orgao_cnpj")


class TrainTestSplit(NamedTuple):
    """Train and test rows with ``label`` and ``features``, the training count, and the training label if constant."""

    training: DataFrame
    scored: DataFrame
    n_training: int
    only_label: object

    @property
    def is_trivial(self) -> bool:
        """Whether the training set is empty or has only one distinct label."""
        return not self.n_training or self.only_label is not None


def with_features(
    contracts: DataFrame, *fields: str, n_features: int = 1 << 15
) -> DataFrame:
    """Add ``features``: a binary bag of words of the full description, plus the value of each field or SQL expression.

    Feature hashing needs no pass over the data and bounds the model size regardless of the vocabulary.
    """
    field_tokens = ", ".join(
        f"concat_ws('=', '{index}', {field})" for index, field in enumerate(fields)
    )
    tokenized = contracts.withColumn(
        "tokens", concat(words(col("objeto")), expr(f"array({field_tokens})"))
    )
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=n_features, binary=True
    ).transform(tokenized)


def split_by_day(
    contracts: DataFrame, label: str, cutoff: date, *extra_columns: str
) -> TrainTestSplit:
    """Split contracts into training (published before ``cutoff``) and test sets, dropping those with no date."""
    dated = contracts.filter("dia IS NOT NULL")
    examples = materialize(
        dated.selectExpr(
            "numero_controle", "dia", "features", f"{label} AS label", *extra_columns
        ),
        "examples",
    )
    training = examples.filter(f"dia < DATE'{cutoff}'").select("label", "features")
    summary = training.selectExpr(
        "count(*)", "IF(min(label) = max(label), min(label), NULL)"
    ).first()
    return TrainTestSplit(training, examples.filter(f"dia >= DATE'{cutoff}'"), *summary)
