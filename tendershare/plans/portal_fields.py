"""Contract tables with an inferred schema: one typed column per portal field, including undeclared fields."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    from_json,
    inline,
    lit,
    regexp_replace,
    struct,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StructType

from tendershare.functions.identifiers import supplier_cnpj
from tendershare.operators.unions import union_shards
from tendershare.plans import contracts
from tendershare.plans.refresh import CONTRACT_TABLES
from tendershare.session import new_scratch_path
from tendershare.sources import portal
from tendershare.sources.warehouse import Warehouse

_FIELD_STATS_TYPE = "array<struct<field_path: string, kind: string, n_filled: bigint, number_sum: double>>"


def carry_portal_fields(
    warehouse: Warehouse, landing_dir: str, registry: DataFrame, cnaes: DataFrame
) -> None:
    """Overwrite the staged, valid and matched tables, preserving every source field under its original name.

    Mixed-type and all-null fields become strings. Malformed files are quarantined as in ``stage_contracts``.
    """
    lines = contracts.read_loadable_lines(warehouse, landing_dir)
    supplier = from_json(
        "document", portal.contract_schema(["tipoPessoa", "niFornecedor"])
    )
    record = from_json("document", _infer_schema(lines)).withField(
        "file_name", col("file_name")
    )
    record = record.withField(
        "fornecedor_cnpj", supplier_cnpj(supplier.tipoPessoa, supplier.niFornecedor)
    )
    warehouse.replace_table(lines.select(inline(array(record))), "contracts")
    contracts.store_valid_contracts(warehouse, warehouse.read_table("contracts"))
    contracts.store_mei_contracts(
        warehouse, warehouse.read_table("contracts"), registry, cnaes
    )


def compute_field_stats(warehouse: Warehouse) -> DataFrame:
    """Return each source field's type, non-null count and sum (if numeric) per ``carry_portal_fields`` table."""
    source_schema = (
        warehouse.read_table("contracts").drop("file_name", "fornecedor_cnpj").schema
    )
    stats = (
        array(*_build_field_stats_columns(source_schema, ()))
        .cast(_FIELD_STATS_TYPE)
        .alias("figures")
    )
    table_stats = (
        warehouse.read_table(name).agg(lit(name).alias("table_name"), stats)
        for name in CONTRACT_TABLES
    )
    return union_shards(table_stats).select("table_name", inline("figures"))


def _infer_schema(lines: DataFrame) -> StructType:
    """Infer the JSON schema from a copy with empty strings replaced by a space, as Spark infers them as null."""
    scratch_path = new_scratch_path(lines.sparkSession, "lines")
    lines.select(regexp_replace("document", r'""(?!\s*:)', '" "')).write.text(
        scratch_path
    )
    return lines.sparkSession.read.json(scratch_path, lineSep="\n").schema


def _build_field_stats_columns(
    schema: StructType, parent_path: tuple[str, ...]
) -> Iterator[Column]:
    for field in schema:
        path, is_numeric = (*parent_path, field.name), isinstance(
            field.dataType, NumericType
        )
        column = col(".".join(f"`{name.replace('`', '``')}`" for name in path))
        type_name = (
            "number"
            if is_numeric
            else field.dataType.typeName().replace("struct", "object")
        )
        total = (
            zeroifnull(F.sum(column.cast("double")))
            if is_numeric
            else lit(None).cast("double")
        )
        yield struct(lit(".".join(path)), lit(type_name), count(column), total)
        if type_name == "object":
            yield from _build_field_stats_columns(field.dataType, path)
