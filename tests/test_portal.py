"""Tests for landing and staging the portal's JSON. All responses are synthetic; some are intentionally malformed."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tendershare.errors import MissingInputError
from tendershare.functions.documents import is_json_object, parse_object
from tendershare.operators.load_audits import contract_field_inventory
from tendershare.plans import portal_fields
from tendershare.plans.contracts import land_contracts, stage_contracts
from tendershare.queries import basics, loading, runs
from tendershare.sources import portal
from tendershare.sources.landing import resolve_filesystem
from tests.compare import assert_same_rows
from tests.samples import REGISTRY_SCHEMA, make_dataframe, make_response, table

VALID_JSON_OBJECTS = [
    "{}",
    ' {"a": 1}\r',
    '{"a": "text"}',
    '{"a": 1, "a": 2}',
    '{"b": {"c": [1, {"d": null}]}}',
    '{\n"a":\n1}',
]
INVALID_JSON_OBJECTS = [
    *(
        None,
        "",
        "null",
        "1",
        '"{}"',
        "[]",
        "[{}]",
        "<html>",
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1} x',
        "{} {}",
        "{},{}",
    ),
    *(
        "{}]}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"b": {"c": NaN}}',
        '{"a": 1,}',
        '{"b": "\\x"}',
        '{"b": "\t"}',
        '{"a": 01}',
    ),
    *(
        '{"numeroControlePNCP":"2"}],"x":[1',
        '{"data":[{"valorGlobal":5}]}],"x":[1',
        '1],"items":[{}',
        '{},{}],"x":[1',
    ),
]


def read_landed_text(warehouse):
    (table_dir,) = warehouse.locations("landed_contracts")
    return "".join(
        path.read_text("utf-8")
        for path in sorted(Path(resolve_filesystem(table_dir)[1]).glob("part-*"))
    )


def test_json_validation_accepts_only_a_single_complete_object(spark):
    input_df = make_dataframe(
        spark, "text string", list(zip(VALID_JSON_OBJECTS + INVALID_JSON_OBJECTS))
    )
    text_col = col("text")
    parsed_col = parse_object(text_col, "struct<a: int, b: struct<c: int>>")
    actual_df = input_df.select(
        text_col, is_json_object(text_col), parsed_col.isNotNull()
    )
    assert_same_rows(
        actual_df,
        [
            (text, text in VALID_JSON_OBJECTS, text in VALID_JSON_OBJECTS)
            for text in VALID_JSON_OBJECTS + INVALID_JSON_OBJECTS
        ],
    )


def test_landing_preserves_all_fields(spark, warehouse):
    full_record = {
        "tipoPessoa": "pj",
        "niFornecedor": "00.000.001/0001-07",
        "a": None,
        "b": {"ç": [1.5, True, "São\nJoão"]},
    }
    pages = [
        make_response(
            1,
            [
                full_record,
                {},
                None,
                7,
                {"tipoPessoa": "PJ", "niFornecedor": 12345678000195},
            ],
        )
    ]
    assert land_contracts(warehouse, table(spark, "contract_pages", pages)) == 3
    text = read_landed_text(warehouse)
    assert "São" in text
    assert [json.loads(line) for line in text.splitlines()] == [
        {**item, "_fornecedor_cnpj": cnpj, "_response_id": 1, "_position": position}
        for position, item, cnpj in [
            (1, full_record, "00000001000107"),
            (2, {}, None),
            (5, {"tipoPessoa": "PJ", "niFornecedor": 12345678000195}, "12345678000195"),
        ]
    ]


def test_landing_overwrites_existing_metadata_fields(spark, warehouse):
    source_fields = {
        "a": [{"_position": 9}, "],"],
        "b": '\\",\n\u2028"_position":{',
        "c": {"_fornecedor_cnpj": None},
        "d": 1.5,
    }
    items = [
        {"_position": [1, {"x": 2}], **source_fields, "_fornecedor_cnpj": "stale"},
        {"_response_id": 8},
    ]
    land_contracts(warehouse, table(spark, "contract_pages", [make_response(1, items)]))
    expected = [
        json.dumps(
            {
                **preserved_fields,
                "_fornecedor_cnpj": None,
                "_response_id": 1,
                "_position": position,
            }
        )
        for position, preserved_fields in enumerate([source_fields, {}], 1)
    ]
    decode_pairs = json.JSONDecoder(object_pairs_hook=tuple).decode
    assert list(
        map(decode_pairs, read_landed_text(warehouse).rstrip("\n").split("\n"))
    ) == list(map(decode_pairs, expected))


@pytest.mark.parametrize(
    ("written", "value"),
    [
        ("1234567890123456.12345", "1234567890123456.1235"),
        ("0.00005", "0.0001"),
        ("-2.5e3", "-2500"),
        ('"n/a"', None),
    ],
)
def test_staging_parses_decimals_without_floating_point_error(
    spark, warehouse, written, value
):
    body = f'{{"data": [{{"valorGlobal": {written}, "orgaoEntidade": 5, "dataAssinatura": "?", "tipoPessoa": "PJ"}}]}}'
    land_contracts(warehouse, table(spark, "contract_pages", [make_response(1, body)]))
    stage_contracts(warehouse, *warehouse.locations("landed_contracts"))
    staged_df = warehouse.read_table("contracts").select("valor_global", "tipo_pessoa")
    assert_same_rows(staged_df, [(value and Decimal(value), "PJ")])


@pytest.mark.parametrize(
    "beside", ['"a": 1', '"objetoContrato": "LOTE1"', '"a": 1, "a": "\\" 2.5"']
)
def test_decimal_parsing_is_independent_of_sibling_fields(spark, warehouse, beside):
    values = "1234567890.00004999", "1234567890123456.1234"
    items = ", ".join(f'{{{beside}, "valorGlobal": {value}}}' for value in values)
    land_contracts(
        warehouse,
        table(spark, "contract_pages", [make_response(1, f'{{"data": [{items}]}}')]),
    )
    stage_contracts(warehouse, *warehouse.locations("landed_contracts"))
    expected = map(Decimal, ("1234567890.0000", "1234567890123456.1234"))
    assert_same_rows(
        warehouse.read_table("contracts").select("valor_global"), zip(expected)
    )


def test_landing_rejects_malformed_response_bodies(spark, warehouse):
    invalid_numbers = ("01", "1.", "-", "1e", "+1", ".5", "1 2", "1, 2: 3")
    bodies = [
        *INVALID_JSON_OBJECTS,
        *(f'{{"data": [{{"valorGlobal": {number}}}]}}' for number in invalid_numbers),
        '{"data": 1.5}',
    ]
    pages_df = table(
        spark, "contract_pages", [make_response(*page) for page in enumerate(bodies)]
    )
    assert land_contracts(warehouse, pages_df) == 0
    assert warehouse.read_table("failed_responses").count() == len(bodies)


def test_staging_preserves_unmapped_values_in_other_fields(warehouse, tmp_path):
    unmapped_fields = {
        "novo": [0.1, {"a": None}],
        "valorGlobal": "n/a",
        "unidadeOrgao": {"ufSigla": "SP", "nome": "Sede"},
    }
    mapped_fields = {
        "tipoPessoa": "PJ",
        "objetoContrato": None,
        "orgaoEntidade": {"cnpj": "1"},
    }
    (tmp_path / "a.jsonl").write_text(json.dumps(mapped_fields | unmapped_fields))
    stage_contracts(warehouse, str(tmp_path / "a.jsonl"))
    staged_df = warehouse.read_table("contracts")
    assert (
        "document" not in staged_df.columns
        and json.loads(staged_df.first().other_fields) == unmapped_fields
    )


def test_failed_responses_are_reported(spark, warehouse, caplog):
    responses = [
        ([], 200),
        (None, 204),
        ("Tamanho", 400),
        ('{"data": [{}', 200),
        ("{}", 500),
        (None, None),
        ("?", 400),
    ]
    pages = [
        make_response(response_id, body, status)
        for response_id, (body, status) in enumerate(responses)
    ]
    assert land_contracts(warehouse, table(spark, "contract_pages", pages)) == 0
    assert_same_rows(
        warehouse.read_table("failed_responses").select("response_id"),
        zip([3, 4, 5, 6]),
    )
    assert "4 responses failed" in caplog.text


def test_landing_filters_by_publication_date_range(spark, warehouse):
    dates = [
        "2025-11-06",
        "2025-11-07",
        "2026-05-10T23:30:00-03:00",
        "2026-05-11",
        "2026-02-30",
        None,
    ]
    pages_df = table(
        spark,
        "contract_pages",
        [make_response(1, [{"dataPublicacaoPncp": day} for day in dates])],
    )
    land_contracts(warehouse, pages_df, (date(2025, 11, 7), date(2026, 5, 10)))
    assert [
        json.loads(line)["dataPublicacaoPncp"]
        for line in read_landed_text(warehouse).splitlines()
    ] == dates[1:3]


def test_reads_pages_from_json_files(spark, tmp_path):
    (tmp_path / "1.json").write_text(
        json.dumps({"data": [{"a": 1}, {"a": 2}]}, indent=2)
    )
    (tmp_path / "2.json").write_text('{"data": null}')
    actual_df = portal.read_contract_pages(portal.read_responses(spark, str(tmp_path)))
    assert_same_rows(
        actual_df.select("position", "document"), [(1, '{"a":1}'), (2, '{"a":2}')]
    )


def test_file_with_malformed_line_is_rejected_and_logged(warehouse, tmp_path, caplog):
    line = '{"tipoPessoa": "PJ", "niFornecedor": "00000001000107", "fornecedor_cnpj": "stale", "unknown": [1]}'
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "good 1+1 100%.jsonl").write_text(f"{line}\r\n\n")
    (tmp_path / "in" / "cut.jsonl").write_text(f"{line}\n{line[:-1]}")
    assert stage_contracts(warehouse, str(tmp_path / "in")) == 1
    staged_df = warehouse.read_table("contracts").select(
        "file_name", "fornecedor_cnpj", "other_fields"
    )
    assert_same_rows(
        staged_df,
        [
            (
                "good 1+1 100%.jsonl",
                "00000001000107",
                '{"fornecedor_cnpj":"stale","unknown":[1]}',
            )
        ],
    )
    assert "Refused cut.jsonl" in caplog.text
    with pytest.raises(Exception, match="Not one complete JSON object"):
        stage_contracts(warehouse, str(tmp_path / "in"), refuse_broken_files=False)
    assert warehouse.read_table("contracts").count() == 1


def test_same_named_files_in_different_directories_are_validated_separately(
    spark, tmp_path
):
    for month, text in [("april", "{"), ("may", "{}")]:
        (tmp_path / month).mkdir()
        (tmp_path / month / "contracts.jsonl").write_text(text)
    actual_df = portal.read_contracts(spark, str(tmp_path), skip_broken_files=True)
    assert_same_rows(actual_df.select("file_name"), [("may/contracts.jsonl",)])
    assert (
        portal.read_json_lines(spark, f"{tmp_path}/may/contracts.jsonl")
        .first()
        .file_name
        == "contracts.jsonl"
    )


def test_readers_match_staging_and_landing_output(spark, awkward_dir):
    staged_df = loading.stage_contracts(spark, awkward_dir).drop("file_name")
    assert_same_rows(
        basics.read_contracts(spark, awkward_dir).select(*staged_df.columns), staged_df
    )
    landed_df = loading.land_contract_pages(spark, awkward_dir).select(
        "response_id", "position", "numero_controle"
    )
    page_rows = basics.read_contract_pages(spark, awkward_dir).collect()
    assert_same_rows(
        [
            (*row[:2], json.loads(row.document)["numeroControlePNCP"])
            for row in page_rows
        ],
        landed_df,
    )


def test_schema_can_be_inferred(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text('{"valorGlobal": 1.25, "novo": true}\n')
    assert portal.read_contracts(
        spark, str(tmp_path / "a.jsonl")
    ).first().valorGlobal == Decimal("1.25")
    assert (
        portal.read_contracts(spark, str(tmp_path), infer_schema=True).first().novo
        is True
    )


@pytest.mark.parametrize("read", [portal.read_json_lines, portal.read_responses])
def test_missing_input_raises(spark, tmp_path, read):
    with pytest.raises(MissingInputError, match="nothing"):
        read(spark, str(tmp_path / "nothing"))


def test_field_inventory_counts_a_path_once_per_line(spark):
    lines = [
        '{"a": 1, "a": {"b": "1"}, "a.b": "2"}',
        '{"A": [{"hidden": 1}], "a": {"b": null}}',
        '{"a": NaN}',
        "[1]",
    ]
    actual_df = contract_field_inventory(
        make_dataframe(
            spark, "file_name string, document string", [("f", line) for line in lines]
        )
    )
    expected = [
        ("a", "object", 2, 1),
        ("a.b", "string", 1, 1),
        ("a.b", "null", 1, 1),
        ("A", "array", 1, 1),
    ]
    assert_same_rows(actual_df, expected)


def test_field_inventory_handles_deep_nesting_and_skips_malformed_json(
    spark, monkeypatch
):
    lines = [
        "[" * 50_000,
        '{"a":' * 50_000,
        None,
        ' {"": ' + '{"k\\":1":' * 7 + "true" + "}" * 8,
    ]
    documents_df = make_dataframe(
        spark, "file_name string, document string", [("f", line) for line in lines]
    )
    monkeypatch.setattr(type(documents_df), "mapInArrow", None)
    expected = [
        ('.k":1' * depth, "object" if depth < 7 else "boolean", 1, 1)
        for depth in range(8)
    ]
    assert_same_rows(contract_field_inventory(documents_df), expected)


def test_portal_fields_propagate_as_typed_columns_to_all_contract_tables(
    spark, warehouse, tmp_path
):
    matched_record = {
        "tipoPessoa": "PJ",
        "niFornecedor": 12345678000195,
        "n": {"x y": 1.5},
        "mixed": {"a": 1},
        "blank": "",
    }
    unmatched_record = {
        "n": {"x y": 2, "ok": True},
        "mixed": 3,
        "blank": 4,
        "list": [],
        "never": None,
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "cut.jsonl").write_text('{"refused": 1}\n{')
    registry_df = make_dataframe(
        spark, REGISTRY_SCHEMA, [("12345678000195", None, "SP", None, None)]
    )

    def load_and_compute_stats():
        portal_fields.carry_portal_fields(
            warehouse, str(tmp_path / "in"), registry_df, table(spark, "cnaes", [])
        )
        return portal_fields.compute_field_stats(warehouse)

    assert load_and_compute_stats().collect() == []
    (tmp_path / "in" / "a.jsonl").write_text(
        f"{json.dumps(matched_record)}\n{json.dumps(unmatched_record)}"
    )
    fields = [
        ("tipoPessoa", "string", (1, None), (1, None)),
        ("niFornecedor", "number", (1, 12345678000195.0), (1, 12345678000195.0)),
        ("n", "object", (2, None), (1, None)),
        ("n.x y", "number", (2, 3.5), (1, 1.5)),
        ("n.ok", "boolean", (1, None), (0, None)),
        ("mixed", "string", (2, None), (1, None)),
        ("blank", "string", (2, None), (1, None)),
        ("list", "array", (1, None), (0, None)),
        ("never", "string", (0, None), (0, None)),
    ]
    expected = [
        ("contracts", path, json_type, *staged_stats)
        for path, json_type, staged_stats, _ in fields
    ]
    expected += [
        (f"{prefix}_contracts", *field[:2], *field[3])
        for prefix in ("valid", "mei")
        for field in fields
    ]
    assert_same_rows(load_and_compute_stats(), expected)


def test_propagated_field_stats_match_staged_columns(spark, typical_dir):
    expected_df = loading.stage_contracts(spark, typical_dir).selectExpr(
        "count(valor_global)", "double(sum(valor_global))"
    )
    stats_df = runs.carry_portal_fields(spark, typical_dir).filter(
        "table_name = 'contracts'"
    )
    assert_same_rows(
        stats_df.filter("field_path = 'valorGlobal'").select("n_filled", "number_sum"),
        expected_df,
    )
