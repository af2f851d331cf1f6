"""Schemas for all inputs. IDs and codes are always strings, to preserve leading zeros."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase

LATIN_1 = "ISO-8859-1"


@dataclass(frozen=True)
class ShardKind:
    """File name pattern and column layout for one kind of headerless registry file."""

    table: str
    pattern: str
    layout: Mapping[int, str]
    encoding: str | None = LATIN_1
    excluded: str | None = None
    # Lookup tables are optional and are stored without the source file name.
    is_lookup: bool = False

    def matches(self, file_name: str) -> bool:
        return fnmatchcase(file_name, self.pattern) and not (
            self.excluded and fnmatchcase(file_name, self.excluded)
        )

    def moved(self, column: str, position: int) -> "ShardKind":
        """Return a copy that reads ``column``, if present, from ``position``, swapping it with any column there."""
        swap = {old: position for old, name in self.layout.items() if name == column}
        swap |= {new: old for old, new in swap.items()}
        return replace(
            self, layout={swap.get(old, old): name for old, name in self.layout.items()}
        )


# The registry publisher's file names and zero-based field positions. Establishment files have no fixed
# encoding, so it is detected per file.
COMPANIES = ShardKind(
    "companies",
    "*EMPRECSV*",
    {
        0: "cnpj_root",
        1: "legal_name",
        2: "legal_nature",
        3: "owner_role",
        4: "share_capital",
        5: "size_code",
        6: "public_owner",
    },
)
ESTABLISHMENTS = ShardKind(
    "establishments",
    "*ESTABELE*",
    {
        0: "cnpj_root",
        1: "cnpj_order",
        2: "cnpj_check",
        3: "status_code",
        4: "trade_name",
        10: "opened_on",
        11: "cnae_code",
        12: "secondary_cnaes",
        19: "uf",
        20: "municipality_code",
        22: "phone",
        27: "email",
    },
    encoding=None,
)
TAX_OPTIONS = ShardKind(
    "tax_options",
    "*SIMPLES*",
    {
        0: "cnpj_root",
        1: "simples_option",
        2: "simples_start",
        3: "simples_end",
        4: "mei_option",
        5: "mei_start",
        6: "mei_end",
    },
)
CNAES = ShardKind(
    "cnaes",
    "*[Cc][Nn][Aa][Ee]*",
    {0: "codigo", 1: "descricao"},
    excluded="*.zip",
    is_lookup=True,
)
SHARD_KINDS = (COMPANIES, ESTABLISHMENTS, TAX_OPTIONS, CNAES)

# Contract fields, named as in the procurement portal's responses.
CONTRACT_FIELDS = {
    "numeroControlePNCP": "string",
    "dataAtualizacao": "timestamp_ntz",
    "dataPublicacaoPncp": "string",
    "dataAssinatura": "date",
    "dataVigenciaInicio": "date",
    "dataVigenciaFim": "date",
    "tipoPessoa": "string",
    "niFornecedor": "string",
    "nomeRazaoSocialFornecedor": "string",
    "valorGlobal": "decimal(20,4)",
    "objetoContrato": "string",
    "categoriaProcesso": "struct<nome: string>",
    "orgaoEntidade": "struct<cnpj: string, razaoSocial: string, poderId: string, esferaId: string>",
    "unidadeOrgao": "struct<ufSigla: string, codigoUnidade: string>",
}


def build_string_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{name} string" for name in columns)


_CONTRACTS_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in CONTRACT_FIELDS.items()
).lower()

TABLES = {
    **{kind.table: build_string_schema(kind.layout.values()) for kind in SHARD_KINDS},
    "establishments_prior": build_string_schema(
        (
            "cnpj_root",
            "cnpj_order",
            "cnpj_check",
            "status_code",
            "cnae_code",
            "uf",
            "municipality_code",
        )
    ),
    "tax_options_prior": build_string_schema(
        ("cnpj_root", "simples_option", "mei_option")
    ),
    "contracts": _CONTRACTS_SCHEMA,
    "contracts_refetch": _CONTRACTS_SCHEMA,
    "contract_pages": (
        "response_id bigint, run_id bigint, fetched_at timestamp_ntz, data_inicial string, data_final string, "
        "pagina int, tamanho_pagina int, http_status int, body string"
    ),
    "contract_lines": "line_id bigint, file_name string, json_text string",
    "registry_files": "file_name string, content binary",
    "registry_archives": "archive_name string, content binary",
}
