"""Builders for small test inputs. All companies, agencies, IDs, contacts and data corruption are synthetic."""

import io
import json
import random
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tendershare.operators.contracts import normalize_contracts
from tendershare.sources.landing import encode_file_name
from tendershare.sources.schemas import CONTRACT_FIELDS, TABLES

REGISTRY_SCHEMA = "cnpj string, razao_social string, uf string, municipio string, cnae_principal string"


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are filled with nulls."""
    ddl = (
        TABLES[name]
        .replace("timestamp_ntz", "timestamp")
        .translate(str.maketrans("<>", "()", ":"))
    )
    with duckdb.connect() as connection:
        connection.execute(f"CREATE TABLE shape ({ddl})")
        return pa.Table.from_pylist(
            rows, connection.sql("FROM shape").to_arrow_table().schema
        )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def make_dataframe(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the given schema, passing the rows to Spark as a single Arrow table."""
    names = [field.split()[0] for field in schema.split(", ")]
    return spark.createDataFrame(
        pa.table({n: [row[i] for row in rows] for i, n in enumerate(names)}), schema
    )


def write_dataset(folder: Path, tables: dict[str, list[dict]]) -> str:
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def land(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        path = folder / encode_file_name(name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(folder)


def contract(
    contract_id, supplier=None, value=None, day="2026-05-01", version=1, **fields
) -> dict:
    return {
        "numerocontrolepncp": str(contract_id),
        "dataatualizacao": datetime(2026, 1, 1) + timedelta(hours=version),
        "datapublicacaopncp": day,
        "tipopessoa": "PJ",
        "nifornecedor": supplier,
        "valorglobal": None if value is None else Decimal(str(value)),
        **fields,
    }


def contracts(spark: SparkSession, *rows: dict) -> DataFrame:
    return normalize_contracts(table(spark, "contracts", list(rows)))


def make_response(
    response_id: int,
    body,
    status: int | None = 200,
    run_id: int = 1,
    page_size: int = 500,
) -> dict:
    return {
        "response_id": response_id,
        "run_id": run_id,
        "fetched_at": datetime(2026, 5, 10),
        "data_inicial": "20251107",
        "data_final": "20260510",
        "pagina": response_id,
        "tamanho_pagina": page_size,
        "http_status": status,
        "body": json.dumps({"data": body}) if isinstance(body, list) else body,
    }


def make_establishment_line(
    root, order="0001", check="00", status="1", name="", cnae="", uf="", width=30
) -> str:
    fields = {0: root, 1: order, 2: check, 3: status, 4: name, 11: cnae, 19: uf}
    return ";".join(_quote_field(fields.get(position)) for position in range(width))


def make_zip(*members: tuple[str, bytes], method: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables from low-cardinality values so nulls, ties, duplicates and conflicts are common."""
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def random_cnpj_root(company_id: int) -> str | None:
        return pick(
            *[f"{company_id:08d}"] * 8,
            str(company_id),
            str(company_id),
            f"{company_id:08d}7",
            f"{company_id} ",
            None,
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, len(rows) // 10)

    def random_name() -> str | None:
        letters = list(
            pick(
                "JOÃO ALVES DA CONCEIÇÃO",
                'Maria; Doces "Finos"',
                "ANA LIMA",
                " Oficina São Jorge 12 ",
            )
        )
        for _ in range(pick(0, 0, 1, 2)):
            pos = rng.randrange(len(letters))
            letters[pos : pos + pick(0, 1)] = pick("", "X", "é")
        return pick(*["".join(letters)] * 9, None)

    def make_establishment(company_id: int) -> dict:
        return {
            "cnpj_root": random_cnpj_root(company_id),
            "cnpj_order": pick(*["0001"] * 6, "1", "0002", None),
            "cnpj_check": pick(*[f"{company_id:02d}"] * 9, None),
            "status_code": pick(*["1"] * 8, " 1 ", "01", "2", "", None),
            "trade_name": pick(None, None, "Loja\r\nNova", "Fim\\"),
            "opened_on": pick(
                "20200101", "20251015", "20260201", "00000000", "20250230", None
            ),
            "cnae_code": pick(
                *["0111301"] * 6,
                "0111302",
                "0121101",
                "4711302",
                "111301",
                "0111301\n",
                None,
            ),
            "uf": pick(*["SP"] * 6, "RJ", "sp", "É", None),
            "municipality_code": pick("0001", "0002", None),
            "phone": pick(
                None, "", "(11) 0000-0000", "1100000000", f"11 {rng.randrange(60)}"
            ),
            "email": pick(
                None,
                " ",
                "1100000000",
                f" Loja{rng.randrange(60)}@example.org",
                f"loja{company_id}@example.org",
            ),
        }

    def make_tax_option(company_id: int) -> dict:
        dates = (
            "00000000",
            None,
            "20250230",
            "20240101",
            "20251201",
            "20260115",
            "20260301",
            "2026011",
        )
        option = pick(*["S"] * 6, "s", " S ", "SIM", "N", "", None)
        return {
            "cnpj_root": random_cnpj_root(company_id),
            "mei_option": option,
            "mei_start": pick(*dates),
            "mei_end": pick(*dates),
        }

    def random_date() -> date | None:
        boundary_dates = (
            date(2025, 11, 6),
            date(2025, 11, 7),
            date(2026, 1, 15),
            date(2026, 5, 10),
            date(2026, 5, 11),
        )
        return pick(
            *[date(2025, 9, 1) + timedelta(rng.randrange(280))] * 9,
            pick(*boundary_dates),
            None,
        )

    def make_contract_row(contract_id: int, version: int) -> dict:
        company_id = pick(1, rng.randrange(70), rng.randrange(70))
        published_date = random_date()
        cnpj = f"{company_id:08d}0001{company_id:02d}"
        formatted_cnpj = f"00.000.{company_id:03d}/0001-{company_id:02d}"
        agency = {
            "cnpj": pick(
                *(f"{rng.randrange(n):014d}" for n in (2, 4, 30)),
                "00000001000101",
                None,
            ),
            "razaosocial": pick(
                "Órgão A", " Órgão A\t", "\u00a0" + "Secretaria " * 7, "Órgão B", None
            ),
            "poderid": pick("E", "L", None),
            "esferaid": pick("F", "M", None),
        }
        invalid_dates = ("2026-02-30", "10/05/2026", "2026-05", "", None)
        return contract(
            contract_id,
            pick(
                *[cnpj] * 8,
                formatted_cnpj,
                formatted_cnpj,
                cnpj[1:],
                "0" * 14,
                "１" * 14,
                "",
                None,
            ),
            pick(
                *[rng.randrange(1, 9) * 100] * 8,
                Decimal(rng.randrange(10**9)) / 10**4,
                81000,
                25000,
                0,
                -50,
                None,
            ),
            pick(
                *[f"{published_date}T23:30:00-03:00"] * 12,
                str(published_date),
                *invalid_dates,
            ),
            version,
            tipopessoa=pick(*["PJ"] * 12, "pj", "Pj", " PJ", "PF", "pf", "PE", None),
            nomerazaosocialfornecedor=random_name(),
            dataassinatura=random_date(),
            datavigenciainicio=random_date(),
            datavigenciafim=pick(random_date(), random_date(), date(2125, 1, 1)),
            objetocontrato=pick(
                "Compra de pães", "COMPRA DE PÃES", "Reparo\nde portões", "", None
            ),
            categoriaprocesso=pick({"nome": "Compras"}, {"nome": None}, None),
            orgaoentidade=pick(*[agency] * 9, None),
            unidadeorgao=pick(
                {"ufsigla": "SP"}, {"ufsigla": "RJ"}, {"ufsigla": None}, None
            ),
        )

    def make_contract_versions(contract_ids: range) -> list[dict]:
        return add_duplicates(
            [
                make_contract_row(n, v)
                for n in contract_ids
                for v in rng.sample(range(4), pick(1, 1, 1, 2, 3))
            ]
        )

    def to_api_document(row: dict) -> dict:
        fields = {field: row[field.lower()] for field in CONTRACT_FIELDS}
        fields["valorGlobal"] = row["valorglobal"] and float(row["valorglobal"]) or None
        fields["orgaoEntidade"] = row["orgaoentidade"] and {
            "cnpj": row["orgaoentidade"]["cnpj"],
            "razaoSocial": row["orgaoentidade"]["razaosocial"],
        }
        unknown_fields = {"extra": {"list": [{"a": 1}], "deep": {"flag": True}}}
        fields |= pick({}, {}, {"niFornecedor": 12345678000195}, unknown_fields)
        payload = {
            field: value
            for field, value in fields.items()
            if value is not None or pick(True, False)
        }
        return json.loads(json.dumps(payload, default=str))

    def make_registry_rows(make_row) -> list[dict]:
        return add_duplicates(
            [
                make_row(company_id)
                for company_id in [*range(60), *rng.sample(range(64), 12)]
            ]
        )

    tables = {
        "companies": make_registry_rows(
            lambda company_id: {
                "cnpj_root": random_cnpj_root(company_id),
                "legal_name": random_name(),
            }
        ),
        "establishments": make_registry_rows(make_establishment),
        "establishments_prior": make_registry_rows(make_establishment),
        "tax_options": make_registry_rows(make_tax_option),
        "tax_options_prior": make_registry_rows(make_tax_option),
        "cnaes": [
            {"codigo": "0111301", "descricao": " Cultivo de arroz" + ", milho" * 9},
            {"codigo": "0111302", "descricao": " \u00a0"},
            {"codigo": "0121101", "descricao": None},
        ],
        "contracts": make_contract_versions(range(900)),
        "contracts_refetch": make_contract_versions(range(700, 1000)),
    }
    documents = [to_api_document(row) for row in make_contract_versions(range(200))]
    pages = [documents[start : start + 40] for start in range(0, len(documents), 30)]
    edge_case_responses = [
        (json.dumps({"data": pages[0]}, indent=1, ensure_ascii=False), 200),
        (json.dumps({"data": pages[1]})[:-2], 200),
        (json.dumps({"data": pages[2]}) + "{}", 200),
        (json.dumps({"data": pages[3]}), 500),
        *(
            (body, 200)
            for body in (
                '{"data": null}',
                '{"data": []}',
                "{}",
                "[]",
                "<html>",
                "",
                None,
            )
        ),
        *(
            (json.dumps({"data": data}), 200)
            for data in ([None], [7, documents[0], "x", [], documents[1]], "none")
        ),
        ('{"mensagem": "TAMANHO inválido"}', 400),
        (None, 400),
        (None, 204),
        (None, None),
    ]
    tables["contract_pages"] = [
        make_response(response_id, body, status, rng.randrange(9), pick(500, 50))
        for response_id, (body, status) in enumerate(
            [*((page, 200) for page in pages), *edge_case_responses]
        )
    ]
    file_names = ("a.jsonl", "_b 1+1.jsonl.gz", "dir/ç%41.jsonl", "", "ç." * 90)
    lines = [
        (pick(*file_names), json.dumps(document, ensure_ascii=pick(True, False)))
        for document in documents
    ]
    lines += [
        ("a.jsonl", ""),
        ("a.jsonl", " \t"),
        ("a.jsonl", "{\n}"),
        ("cut", lines[0][1]),
        ("cut", lines[1][1][:-1]),
    ]
    lines += [("list", "[{}]"), ("twice", "{} {}"), ("quotes", "{'a': 1}")]
    tables["contract_lines"] = [
        {"line_id": n, "file_name": f, "json_text": text}
        for n, (f, text) in enumerate(lines)
    ]
    files = _to_registry_files(tables)
    tables["registry_files"] = [
        {"file_name": file_name, "content": content}
        for file_name, content in files.items()
    ]
    archives = [make_zip(member) for member in files.items()]
    archives += [archives[0][:-9], b"<html>Not found</html>", make_zip()]
    tables["registry_archives"] = [
        {"archive_name": f"{n}.zip", "content": data} for n, data in enumerate(archives)
    ]
    return tables


def _to_registry_files(tables: dict[str, list[dict]]) -> dict[str, bytes]:
    def to_csv_lines(name: str, *columns: str) -> list[str]:
        return [
            ";".join(_quote_field(row.get(column)) for column in columns)
            for row in tables[name]
        ]

    columns = (
        "cnpj_root",
        "cnpj_order",
        "cnpj_check",
        "status_code",
        "trade_name",
        "cnae_code",
        "uf",
    )
    establishments = [
        make_establishment_line(*map(row.get, columns))
        for row in tables["establishments"]
    ]
    encodings = (
        ("latin-1", ""),
        ("utf-8", ""),
        ("utf-8", "\ufeff"),
        ("utf-16-le", "\ufeff"),
        ("utf-16-be", "\ufeff"),
    )
    return {
        "0.EMPRECSV": "\n".join(
            [*to_csv_lines("companies", "cnpj_root", "legal_name", ""), "", "short"]
        ).encode("latin-1"),
        "_sub/1 ç.EMPRECSV": b"1;A\n2;B;C\n",
        "ç." * 90 + "EMPRECSV": b"3;LONG NAME",
        "empty.EMPRECSV": b"",
        "0.SIMPLES.CSV": "\r\n".join(
            to_csv_lines("tax_options", "cnpj_root", "", "", "", "mei_option")
        ).encode("latin-1"),
        "0.cnaeCSV": "\n".join(
            to_csv_lines("cnaes", "codigo", "descricao") + ["0111302;Outra"]
        ).encode("latin-1"),
        "Cnaes.zip": make_zip(("ignored", b"1;2")),
        "LEIAME.txt": b"a;b",
        "empty.ESTABELE": b"",
        **{
            f"{n}.ESTABELE": (
                bom + "\r\n".join([*establishments[n::5], "too;few", ""])
            ).encode(encoding)
            for n, (encoding, bom) in enumerate(encodings)
        },
    }


def _quote_field(value: str | None) -> str:
    return "" if value is None else '"' + value.replace('"', '""') + '"'
