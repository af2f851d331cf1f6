"""Test incremental table updates. All contracts and suppliers are synthetic."""

from datetime import date

import pytest

from tendershare.errors import TenderShareError
from tendershare.operators.registry import distinct_suppliers
from tendershare.plans import incremental
from tendershare.plans.ledger import ContractChangeLog
from tests.compare import assert_same_rows
from tests.samples import REGISTRY_SCHEMA, contract, contracts, make_dataframe

MEI, OTHER = "00000001000107", "00000002000122"
MARCH, APRIL, MAY, JUNE = (date(2026, month, 1) for month in (3, 4, 5, 6))


def make_registry(spark, **state_by_cnpj):
    return make_dataframe(
        spark,
        REGISTRY_SCHEMA,
        [(cnpj, None, uf, None, None) for cnpj, uf in state_by_cnpj.items()],
    )


def test_upsert_keeps_latest_version_and_writes_only_changed_rows(spark, warehouse):
    def upsert(*rows):
        change_log = incremental.upsert_contracts(warehouse, contracts(spark, *rows))
        return change_log.current().select("numero_controle", "valor_global", "action")

    upsert(
        *(
            contract(contract_id, value=1, version=5)
            for contract_id in ("later", "equal", "older", "absent")
        )
    )
    batch = [
        contract("later", version=6),
        contract("equal", value=2, version=5),
        contract("older", value=2, version=4),
    ]
    batch += [contract("new", value=2, version=1), contract("new", value=3, version=2)]
    unchanged = [("equal", 1, "kept"), ("older", 1, "kept"), ("absent", 1, "kept")]
    assert_same_rows(
        upsert(*batch), [("later", None, "updated"), ("new", 3, "inserted"), *unchanged]
    )
    assert warehouse.read_table("latest_contracts", after_version=1).count() == 2
    assert_same_rows(
        upsert(*batch), [("later", None, "kept"), ("new", 3, "kept"), *unchanged]
    )
    assert_same_rows(
        upsert(contract("later", value=9, version=7)),
        [("later", 9, "updated"), ("new", 3, "kept"), *unchanged],
    )


def test_failed_merge_preserves_existing_data(spark, warehouse):
    change_log = incremental.upsert_contracts(
        warehouse, contracts(spark, contract(1, value=1))
    )
    updates_df = contracts(spark, contract(1, value=2, version=2)).repartition(2)
    with pytest.raises(Exception, match="made-up outage"):
        change_log.merge(
            updates_df.selectExpr(
                "* EXCEPT (objeto)",
                "nvl(objeto, raise_error('made-up outage')) AS objeto",
            )
        )
    assert_same_rows(change_log.current().select("valor_global"), [(1,)])


def test_daily_series_applies_corrections_and_recovers_from_failure(
    spark, warehouse, monkeypatch
):
    suppliers_df = distinct_suppliers(make_registry(spark, **{MEI: "SP"}))

    def apply_batch(*rows):
        return incremental.update_daily_series(
            warehouse, contracts(spark, *rows), suppliers_df
        )

    initial_batch = [
        contract(1, MEI, 10, "2026-03-01"),
        contract(2, MEI, 20, "2026-04-01"),
        contract(3, MEI, 30, "2026-05-01"),
    ]
    assert_same_rows(
        apply_batch(*initial_batch, contract(4, OTHER, 40)),
        [(MARCH, 1, 10), (APRIL, 1, 20), (MAY, 1, 30)],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ContractChangeLog, "update_totals", lambda *_: 1 / 0)
        apply_batch(
            contract(1, "bad", 10, "2026-03-01", 2), contract(2, MEI, 20, "?", 2)
        )
    change_log = ContractChangeLog(warehouse, "daily_contributions")
    assert change_log.compact("daily_totals") == 6
    corrections = [
        contract(3, MEI, 35, "2026-05-01", 2),
        contract(4, MEI, None, "2026-05-01", 2),
    ]
    for _ in range(2):
        assert_same_rows(apply_batch(*corrections), [(None, 1, 20), (MAY, 2, 35)])
        assert change_log.compact("daily_totals") == 4
    assert_same_rows(
        apply_batch(contract(3, MEI, 1, "2026-05-01", 3)), [(None, 1, 20), (MAY, 2, 1)]
    )


def test_replacing_date_range_rewrites_only_affected_month_partitions(spark, warehouse):
    days = [
        "2026-03-31",
        "2026-04-09",
        "2026-04-10",
        "2026-05-05",
        "2026-06-01",
        "2026-06-02",
        None,
    ]
    incremental.store_history(
        warehouse, contracts(spark, *(contract("old", day=day) for day in days))
    )
    unaffected_files = sorted(
        warehouse.read_table("contract_history", ["2026-03", "undated"]).inputFiles()
    )
    refetched_df = contracts(
        spark, *(contract("new", day=day) for day in [days[1], days[2], days[2], None])
    )
    for _ in range(2):
        incremental.replace_history_days(
            warehouse, refetched_df, date(2026, 4, 10), JUNE
        )
        assert_same_rows(
            warehouse.read_table("contract_history").select(
                "numero_controle", "data_publicacao"
            ),
            [("old", day) for day in days[:2] + days[5:]] + [("new", "2026-04-10")] * 2,
        )
    assert (
        sorted(
            warehouse.read_table(
                "contract_history", ["2026-03", "undated"]
            ).inputFiles()
        )
        == unaffected_files
    )


def test_registry_scd2_history_over_three_batches(spark, warehouse):
    incremental.merge_registry_batch(
        warehouse, make_registry(spark, stays=None, moves="SP", returns="BA"), MARCH
    )
    incremental.merge_registry_batch(
        warehouse, make_registry(spark, stays=None, moves="MG"), APRIL
    )
    for _ in range(2):
        incremental.merge_registry_batch(
            warehouse, make_registry(spark, stays=None, moves="RJ"), APRIL
        )
    incremental.merge_registry_batch(
        warehouse, make_registry(spark, stays=None, moves="RJ", returns="BA"), MAY
    )
    assert_same_rows(
        warehouse.read_table("registry_history").select(
            "cnpj", "valid_from", "valid_to", "is_current", "uf"
        ),
        [
            ("stays", MARCH, None, True, None),
            ("moves", MARCH, APRIL, False, "SP"),
            ("moves", APRIL, None, True, "RJ"),
            ("returns", MARCH, APRIL, False, "BA"),
            ("returns", MAY, None, True, "BA"),
        ],
    )
    with pytest.raises(TenderShareError, match="later than 2026-04-01"):
        incremental.merge_registry_batch(warehouse, make_registry(spark), APRIL)


def test_backfill_rerun_overwrites_only_requested_date(spark, warehouse):
    valid_df = contracts(spark, contract(1, MEI, 10, "2026-04-01"))
    incremental.backfill_participation(
        warehouse, valid_df, make_registry(spark), [MARCH, APRIL, MAY]
    )
    incremental.backfill_participation(
        warehouse, valid_df, make_registry(spark, **{MEI: "SP"}), [MAY]
    )
    assert_same_rows(
        warehouse.read_table("participation_history"),
        [
            (MARCH, 0, 0, 0.0, None, None, None),
            (APRIL, 0, 1, 0.0, None, 10.0, None),
            (MAY, 1, 1, 1.0, 10.0, 10.0, 1.0),
        ],
    )
