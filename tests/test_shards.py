"""Tests for reading registry files. All file contents are synthetic; some are intentionally malformed."""

import csv
import io
import random
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tendershare.errors import MissingInputError
from tendershare.plans.registry import audit_landing, import_shards
from tendershare.queries import basics, loading
from tendershare.sources import blocks, shards
from tendershare.sources.landing import encode_file_name, decode_file_name, list_files
from tendershare.sources.schemas import (
    CNAES,
    COMPANIES,
    ESTABLISHMENTS,
    SHARD_KINDS,
    TAX_OPTIONS,
)
from tests import plain_csv
from tests.compare import assert_same_rows
from tests.samples import land

ENCODINGS = (
    ("ISO-8859-1", ""),
    ("UTF-8", ""),
    ("UTF-8", "\ufeff"),
    ("UTF-16LE", "\ufeff"),
    ("UTF-16BE", "\ufeff"),
)
IMPORTS = [
    (loading.import_companies, COMPANIES),
    (loading.import_establishments, ESTABLISHMENTS),
    (loading.import_tax_options, TAX_OPTIONS),
    (loading.import_cnaes, CNAES),
    (basics.read_companies, COMPANIES),
    (basics.read_establishments, ESTABLISHMENTS),
    (basics.read_tax_options, TAX_OPTIONS),
    (basics.read_cnaes, CNAES),
    (basics.apply_layout, COMPANIES),
]


@settings(max_examples=400, deadline=None, database=None)
@given(
    pieces=st.lists(
        st.sampled_from(['"', '"', ";", "\n", "\r\n", "a", "é", "\\", " "]), max_size=40
    ),
    encoding=st.sampled_from(ENCODINGS),
    block_bytes=st.sampled_from([2, 6, 16, 1000]),
)
def test_block_reader_splits_records_like_sequential_reader(
    pieces, encoding, block_bytes
):
    (encoding, bom), text = encoding, "".join(pieces) + 'x"\n'
    content = (bom + text).encode(encoding)
    file = pa.BufferReader(content)
    in_quotes = False
    field_counts = []
    for start in range(0, len(content), block_bytes):
        field_counts += blocks.read_records(
            file, start, start + block_bytes, encoding, in_quotes
        )[1].tolist()
        in_quotes = blocks.compute_quote_states(
            blocks.read_text(file, start, start + block_bytes, encoding), in_quotes
        )[-1]
    assert field_counts == [
        len(record) for record in plain_csv.parse_records(content, encoding)[0]
    ]


@pytest.mark.parametrize("block_bytes", [14, 500, shards.BLOCK_BYTES])
def test_block_size_does_not_change_the_records(spark, tmp_path, block_bytes):
    rng, files = random.Random(5), {}
    for index, (encoding, bom) in enumerate(ENCODINGS):
        fields = [
            "",
            '""',
            "JOÃO",
            " 007 ",
            '"A;B"',
            '"SAY ""HI"""',
            '"END\\"',
            '"\n;\n"',
            '"1;2;3\r\n4;5;6\n\n7"',
        ]
        if encoding != "ISO-8859-1":
            # In UTF-16, these characters contain the byte values of a line feed, a quote and a delimiter.
            fields.append("\u0a05\u0100\u010a\u2222\u3b3b\U0001f60a")
        lines = [
            ";".join(rng.choices(fields, k=rng.choice([3, 3, 3, 2, 4, 0])))
            for _ in range(150)
        ]
        files[f"{index}.csv"] = (bom + rng.choice(["\n", "\r\n"]).join(lines)).encode(
            encoding
        )
    actual_df = shards.scan_records(
        spark, list_files(spark, land(tmp_path, files)), range(4), None, block_bytes
    )
    expected = [
        (
            name,
            width,
            len(record),
            *(value or None for value in (record + [""] * 3)[:4]),
        )
        for name, (records, width) in (
            (name, plain_csv.parse_records(content)) for name, content in files.items()
        )
        for record in records
    ]
    assert_same_rows(actual_df.drop("rejected_text"), expected)


def test_fields_are_split_and_unquoted_with_from_csv(spark, tmp_path, capsys):
    rng = random.Random(6)
    alphabet = '""; \t\r\n\\#é%0\x00\uffff'
    rows = [
        ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(4000)
    ]
    buffer = io.StringIO()
    for quoting in (csv.QUOTE_ALL, csv.QUOTE_MINIMAL):
        csv.writer(buffer, delimiter=";", quoting=quoting).writerows(rows)
    actual_df = shards.read_positional_csv(
        spark, land(tmp_path, {"f": buffer.getvalue().encode()}), "*", encoding=None
    )
    assert_same_rows(
        actual_df.drop("file_name"),
        [[value or None for value in row] for row in rows * 2],
    )
    actual_df.explain()
    assert "from_csv" in capsys.readouterr().out


def test_large_file_is_split_across_tasks(spark, tmp_path):
    files = list_files(spark, land(tmp_path, {"big": b'"1";"two\nlines"\n' * 20_000}))
    records_df = shards.scan_records(spark, files, [1], None, 4096).selectExpr(
        "spark_partition_id() AS task", "_c1"
    )
    partition_sizes = [
        row["count"]
        for row in records_df.filter("_c1 = 'two\nlines'")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 12_000


def test_record_can_span_multiple_blocks(spark, tmp_path):
    long_name = "linha;\n" * 200_000
    files = list_files(
        spark,
        land(
            tmp_path, {"f": f'1;a\n2;"{long_name}"\n3;{"x" * 900_000}\n4;b\rc'.encode()}
        ),
    )
    actual_df = shards.accepted(
        shards.scan_records(spark, files, [0, 1], None, 100_000)
    )
    assert_same_rows(
        actual_df.drop("file_name"),
        [("1", "a"), ("2", long_name), ("3", "x" * 900_000), ("4", "b\rc")],
    )


def test_unbalanced_quote_does_not_corrupt_other_records(spark, tmp_path):
    land(
        tmp_path,
        {"f": b'1;PIZZA 12" LTDA\n"2";"CANO 1/2" LTDA"\n3;ok\n4;"never closed'},
    )
    assert_same_rows(
        shards.read_positional_csv(spark, str(tmp_path), "*").select("_c0"), zip("1234")
    )


def test_shards_with_fewer_columns_are_padded_with_nulls(spark, tmp_path):
    land(
        tmp_path,
        {"a.csv": b"1;2\n3;4\n5;6;7\n", "b.csv": b"1;2\n3;4;5\n", "c.txt": b"no"},
    )
    actual_df = shards.read_positional_csv(spark, str(tmp_path), "*.csv")
    assert_same_rows(
        actual_df,
        [
            ("a.csv", "1", "2", None),
            ("a.csv", "3", "4", None),
            ("b.csv", "3", "4", "5"),
        ],
    )
    assert shards.apply_layout(actual_df, {2: "last", 0: "first"}).columns == [
        "file_name",
        "last",
        "first",
    ]


@pytest.mark.parametrize("block_bytes", [8, shards.BLOCK_BYTES])
def test_encoding_detection_scans_entire_file(spark, tmp_path, block_bytes):
    files = {
        "empty": b"",
        "ascii": b"a\n" * 9,
        "late utf8": b"a\n" * 9 + "é".encode(),
        "late latin": "\ufeffé\n".encode() + b"a\n" * 9 + b"\xe9",
        "mark only": "\ufeff".encode(),
        "wide": "\ufeffé\n\U0001f60a\nabc".encode("utf-16-be"),
        "cut": "\ufeffabc\ndef".encode("utf-16-le")[:-1],
    }
    actual_df = shards.detect_encodings(
        spark, list_files(spark, land(tmp_path, files)), block_bytes
    )
    assert_same_rows(
        actual_df.drop("path"),
        [
            ("empty", "ISO-8859-1", 0, 0, 0),
            ("ascii", "ISO-8859-1", 18, 18, 0),
            ("late utf8", "UTF-8", 20, 19, 1),
            ("late latin", "ISO-8859-1", 25, 25, 6),
            ("mark only", "UTF-8", 3, 0, 0),
            ("wide", "UTF-16BE", 18, 7, 2),
            ("cut", "UTF-16LE", 15, None, None),
        ],
    )


@pytest.mark.parametrize(
    "kind", [COMPANIES, ESTABLISHMENTS, TAX_OPTIONS], ids=lambda kind: kind.table
)
def test_missing_input_error_includes_file_pattern(warehouse, tmp_path, kind):
    with pytest.raises(MissingInputError, match=kind.pattern.strip("*")):
        import_shards(
            warehouse, land(tmp_path, {kind.pattern.strip("*").lower(): b"1;2"}), kind
        )


def test_activity_lookup_is_optional(warehouse, tmp_path, caplog):
    assert import_shards(warehouse, land(tmp_path, {"Cnaes.zip": b"1;2"}), CNAES) == 0
    assert warehouse.read_table("cnaes").columns == ["codigo", "descricao"]
    assert "No cnaes file" in caplog.text


def test_rejected_records_are_quarantined(warehouse, tmp_path):
    audit_df = audit_landing(
        warehouse, land(tmp_path, {"SIMPLES": b'1;2\n3;4\n5;6\n"a\nb"\r\n7;8;9\n7;8;9'})
    )
    assert_same_rows(audit_df, [("SIMPLES", "tax_options", 2, 6, 3, 1, 2)])
    assert_same_rows(
        warehouse.read_table("rejected_records"),
        [
            ("SIMPLES", "too few fields", 2, 1, '"a\nb"', 1),
            ("SIMPLES", "too many fields", 2, 3, "7;8;9", 2),
        ],
    )


@given(
    st.text(max_size=300)
    | st.sampled_from(["..", "../x", "_a", ".b", "a@@1", "%41", "." * 401])
)
@settings(database=None)
def test_file_name_encoding_round_trips_without_hidden_segments(name):
    path = encode_file_name(name)
    assert decode_file_name(f"folder/{path}") == name
    assert all(
        0 < len(segment) < 240 and segment[0] not in "._" for segment in path.split("/")
    )


@pytest.mark.parametrize("tables", ["typical_dir", "awkward_dir"])
class TestDeliveredFiles:
    @pytest.fixture
    def data_dir(self, request, tables):
        return request.getfixturevalue(tables)

    @pytest.mark.parametrize(
        ("query", "kind"), IMPORTS, ids=[query.__name__ for query, _ in IMPORTS]
    )
    def test_import(self, spark, data_dir, query, kind):
        actual_df = query(spark, data_dir)
        expected = plain_csv.parse_table_rows(
            plain_csv.read_packed_files(data_dir), kind
        )
        assert expected
        assert_same_rows(
            actual_df,
            [tuple(row[column] for column in actual_df.columns) for row in expected],
        )

    def test_optional_lookup(self, spark, data_dir):
        assert_same_rows(
            basics.optional_dimension(spark, data_dir),
            basics.read_cnaes(spark, data_dir),
        )
        assert basics.optional_dimension(spark, data_dir, "*MUNICCSV*").isEmpty()

    def test_layout_profile(self, spark, data_dir):
        all_columns_kind = replace(
            ESTABLISHMENTS, layout={position: position for position in range(30)}
        )
        rows = plain_csv.parse_table_rows(
            plain_csv.read_packed_files(data_dir), all_columns_kind
        )
        expected = []
        for position in range(30):
            value_counts = Counter(row[position] for row in rows if row[position])
            n_numeric = sum(
                n
                for value, n in value_counts.items()
                if value.isascii() and value.isdigit()
            )
            max_length_and_mode = max(map(len, value_counts), default=None), min(
                value_counts, key=lambda v: (-value_counts[v], v), default=None
            )
            name = ESTABLISHMENTS.layout.get(position)
            expected.append(
                (
                    position,
                    name,
                    len(rows),
                    value_counts.total(),
                    n_numeric,
                    len(value_counts),
                    *max_length_and_mode,
                )
            )
        assert_same_rows(
            loading.establishment_layout_profile(spark, data_dir), expected
        )

    def test_encodings_of_all_files(self, spark, data_dir):
        expected = [
            (name, plain_csv.detect_encoding(data))
            for name, data in plain_csv.read_packed_files(data_dir).items()
        ]
        assert_same_rows(
            basics.detect_encodings(spark, data_dir).select("file_name", "encoding"),
            expected,
        )

    def test_establishment_shard_encodings(self, spark, data_dir):
        expected = [
            (
                name,
                plain_csv.detect_encoding(content),
                len(content),
                len(text),
                sum(ord(c) > 127 for c in text),
            )
            for name, content in plain_csv.read_packed_files(data_dir).items()
            if "ESTABELE" in name
            for text in [plain_csv.decode_content(content)]
        ]
        assert_same_rows(loading.detect_shard_encodings(spark, data_dir), expected)

    def test_audit(self, spark, data_dir):
        expected = []
        for name, content in plain_csv.read_packed_files(data_dir).items():
            if kind := next((kind for kind in SHARD_KINDS if kind.matches(name)), None):
                records, width = plain_csv.parse_records(content, kind.encoding)
                width_comparisons = [
                    (len(record) > width) - (len(record) < width) for record in records
                ]
                expected.append(
                    (
                        name,
                        kind.table,
                        width,
                        len(records),
                        *map(width_comparisons.count, (0, -1, 1)),
                    )
                )
            else:
                expected.append((name, "ignored", *[None] * 5))
        assert_same_rows(loading.registry_load_audit(spark, data_dir), expected)
