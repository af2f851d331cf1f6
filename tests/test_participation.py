"""Test the MEI share per agency. All agencies, suppliers and amounts are synthetic."""

from decimal import Decimal

from tendershare.operators.participation import agency_mei_share
from tests.samples import make_dataframe

CURRENT_CONTRACTS_SCHEMA = "orgao_cnpj string, orgao_razao string, fornecedor_cnpj string, is_mei boolean, valor_global decimal(20,4)"


def count_shuffled_records(plan) -> int:
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_records(children.apply(i)) for i in range(children.size())
    )
    return child_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


def test_agency_share_handles_nulls_duplicates_and_tied_names(spark):
    rows = [
        ("a", "Town", "1", True, Decimal(10)),
        ("a", "Town", "1", True, Decimal(10)),
        ("a", "TOWN", "1", True, None),
        ("a", "TOWN", "2", False, Decimal(75)),
        ("a", None, "3", True, Decimal(5)),
        ("b", None, "1", True, None),
        ("c", "", "2", False, Decimal(4)),
        ("d", "1", "1", True, Decimal(2)),
        ("d", "1", None, True, Decimal(2)),
        ("e", "Port", "4", None, Decimal(3)),
        (None, "Nobody", "1", True, Decimal(9)),
    ]
    assert sorted(
        map(
            tuple,
            agency_mei_share(
                make_dataframe(spark, CURRENT_CONTRACTS_SCHEMA, rows)
            ).collect(),
        )
    ) == [
        ("a", "TOWN", 4, 5, 2, 25.0, 100.0, 0.8, 0.25),
        ("b", None, 1, 1, 1, 0.0, 0.0, 1.0, 0.0),
        ("c", "", 0, 1, 0, 0.0, 4.0, 0.0, 0.0),
        ("d", "1", 2, 2, 1, 4.0, 4.0, 1.0, 1.0),
        ("e", "Port", 0, 1, 0, 0.0, 3.0, 0.0, 0.0),
    ]


def test_only_mei_suppliers_add_extra_shuffle_records(spark, configured):
    contracts_df = spark.range(0, 1000, 1, 2).selectExpr(
        "string(id) AS orgao_cnpj",
        "'Town' AS orgao_razao",
        "string(id) AS fornecedor_cnpj",
        "id < 10 AS is_mei",
        "decimal(id) AS valor_global",
    )
    with configured({"spark.sql.adaptive.enabled": "false"}):
        shares_df = agency_mei_share(contracts_df)
        assert len(shares_df.collect()) == 1000
        assert (
            0
            < count_shuffled_records(shares_df._jdf.queryExecution().executedPlan())
            <= 2 * (1000 + 10)
        )
