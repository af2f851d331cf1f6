"""Read the procurement portal's paginated JSON responses, and write and read the landed JSON Lines files."""

import re
from collections.abc import Iterable, Sequence
from datetime import date
from urllib.parse import quote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    posexplode,
    raise_error,
    struct,
    to_json,
    when,
)

from tendershare.errors import MissingInputError, TenderShareError
from tendershare.functions.dates import publication_day
from tendershare.functions.documents import (
    is_json_object,
    extract_objects,
    parse_object,
    set_fields,
)
from tendershare.functions.evaluation import with_pushdown_barrier
from tendershare.functions.identifiers import supplier_cnpj
from tendershare.session import ensure_min_partitions
from tendershare.sources.folders import Folder
from tendershare.sources.landing import (
    CONTINUATION,
    PART_SEPARATOR,
    LandedFile,
    list_files,
)
from tendershare.sources.schemas import CONTRACT_FIELDS, TABLES
from tendershare.sources.warehouse import Warehouse

# Portal status codes for a page of data, the end of the data, and an invalid parameter. A 400 response containing
# the Portuguese word for "size" means the requested page size is too large.
HTTP_OK = 200
HTTP_NO_CONTENT = 204
HTTP_BAD_REQUEST = 400
PAGE_SIZE_KEYWORD = "tamanho"

FORMATS = RESPONSE_LOG, PAGES, LINES = ".parquet", ".json", ".jsonl"

# Lineage fields added during landing to trace each contract back to its source response.
ORIGIN_FIELDS = {"_response_id": "bigint", "_position": "int"}

# Dates and timestamps are parsed as strings and cast afterwards, so an invalid value nulls only its own field.
_TEMPORAL_FIELDS = {
    name: dtype
    for name, dtype in CONTRACT_FIELDS.items()
    if dtype in ("date", "timestamp_ntz")
}


def detect_input_format(files: Sequence[LandedFile]) -> str:
    """Detect which of ``FORMATS`` the files use from their extensions. Other files, such as a README, are ignored."""
    formats = [
        suffix
        for suffix in FORMATS
        if any(file.file_name.endswith(suffix) for file in files)
    ]
    if len(formats) > 1:
        raise TenderShareError(
            f"The contracts are a mix of {' and '.join(formats)} files; give each a folder of its own"
        )
    return formats[0] if formats else ""


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read saved portal responses, with at least the columns ``response_id``, ``http_status`` and ``body``.

    ``path`` is either the collector's Parquet request log or a folder of ``.json`` files with one page per file.
    """
    suffix = detect_input_format(list_files(spark, path))
    reader = spark.read.option("pathGlobFilter", f"*{suffix}")
    if suffix == RESPONSE_LOG:
        return ensure_min_partitions(
            reader.schema(TABLES["contract_pages"]).parquet(str(path))
        )
    if suffix != PAGES:
        raise MissingInputError(
            f"No portal responses ({RESPONSE_LOG} or {PAGES}) in {path}"
        )
    bodies = reader.text(str(path), wholetext=True, recursiveFileLookup=True).toDF(
        "body"
    )
    return bodies.selectExpr(
        "xxhash64(body) AS response_id", f"{HTTP_OK} AS http_status", "body"
    )


def extract_page_documents() -> Column:
    """Extract contracts as JSON strings (null for non-objects). Returns null if the response is not a valid page."""
    return when(col("http_status") == HTTP_OK, extract_objects(col("body"), "data"))


def is_size_refusal() -> Column:
    """Check whether the portal rejected the page size. The collector retries these requests, so no data is lost."""
    return expr(
        f"(http_status = {HTTP_BAD_REQUEST} AND body RLIKE '(?i){PAGE_SIZE_KEYWORD}') IS TRUE"
    )


def is_failure(is_readable: Column) -> Column:
    """Check whether a response is anything other than a readable page, the end of the data or a page size error."""
    return ~(
        col("http_status").eqNullSafe(HTTP_NO_CONTENT) | is_size_refusal() | is_readable
    )


def failed_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that were never received, reported an error, or cannot be parsed."""
    # Validating a page is much cheaper than extracting its contracts, so extraction is only a fallback for edge cases.
    is_page = col("http_status").eqNullSafe(HTTP_OK) & is_json_object(
        col("body"), "struct<data: array<struct<>>>"
    )
    flagged = responses.withColumn(
        "has_failed",
        with_pushdown_barrier(
            is_failure(is_page | extract_page_documents().isNotNull())
        ),
    )
    return flagged.filter("has_failed").drop("has_failed")


def read_contract_pages(responses: DataFrame) -> DataFrame:
    """Explode valid pages into one row per contract: ``response_id``, 1-based ``position`` and JSON ``document``."""
    pages = responses.filter(f"http_status = {HTTP_OK}")
    documents = pages.select(
        "response_id", posexplode(extract_page_documents()).alias("index", "document")
    )
    return documents.filter("document IS NOT NULL").selectExpr(
        "response_id", "index + 1 AS position", "document"
    )


def contract_schema(field_names: Iterable[str]) -> str:
    """Build the DDL struct type for parsing the given fields of a landed contract from JSON."""
    field_types = (
        CONTRACT_FIELDS | dict.fromkeys(_TEMPORAL_FIELDS, "string") | ORIGIN_FIELDS
    )
    return (
        f"struct<{', '.join(f'{name}: {field_types[name]}' for name in field_names)}>"
    )


def to_json_lines(
    contracts: DataFrame, date_range: tuple[date, date] | None = None
) -> DataFrame:
    """Convert ``read_contract_pages`` output to JSON lines, adding the normalized supplier ID and lineage fields.

    ``date_range`` filters contracts by publication date. Fields added by a previous landing are overwritten.
    """
    schema = contract_schema(["tipoPessoa", "niFornecedor", "dataPublicacaoPncp"])
    parsed = contracts.withColumn(
        "contract", with_pushdown_barrier(from_json("document", schema))
    ).selectExpr("*", "contract.*")
    if date_range:
        parsed = parsed.filter(
            publication_day(col("dataPublicacaoPncp")).between(*date_range)
        )
    added_fields = {
        "_fornecedor_cnpj": supplier_cnpj(col("tipoPessoa"), col("niFornecedor")),
        "_response_id": col("response_id"),
        "_position": col("position"),
    }
    return parsed.select(set_fields(col("document"), added_fields).alias("document"))


def write_contracts_jsonl(
    records: DataFrame, warehouse: Warehouse, table: str = "landed_contracts"
) -> int:
    """Overwrite a JSON Lines table with typed records, using the portal's field names plus ``_fornecedor_cnpj``."""
    cast_exprs = {
        field.lower(): f"CAST({field} AS {dtype}) AS {field}"
        for field, dtype in CONTRACT_FIELDS.items()
    }
    renamed = records.selectExpr(
        *(cast_exprs.get(column.lower(), f"`{column}`") for column in records.columns)
    )
    enriched = renamed.withColumn(
        "_fornecedor_cnpj", supplier_cnpj(col("tipoPessoa"), col("niFornecedor"))
    )
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    lines = enriched.select(to_json(struct("*"), options).alias("document"))
    return warehouse.replace_table(lines, table, file_format="text")


def read_json_lines(spark: SparkSession, path: str, suffix: str = "") -> DataFrame:
    """Read the non-blank lines of a JSON Lines file or folder as ``document``, with a folder-relative ``file_name``."""
    files = list_files(spark, path)
    if not files:
        raise MissingInputError(f"No landed contracts in {path}")
    reader = spark.read.option("pathGlobFilter", f"*{suffix}{{,{PART_SEPARATOR}*}}")
    lines = reader.text(str(path), lineSep="\n", recursiveFileLookup=True).filter(
        r"value RLIKE '\\S'"
    )
    root = Folder(spark, path).uri
    depth = urlsplit(quote(root, safe="/:")).path.count("/") - (files[0].path == root)
    return lines.select(
        _source_file_name(depth).alias("file_name"), expr("value AS document")
    )


def _source_file_name(depth: int) -> Column:
    """Return the original name of a row's source file, with the first ``depth`` folders stripped from its path."""
    relative_path = f"regexp_replace(_metadata.file_path, '^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/', '')"
    # Spark URL-encodes the path and the name on disk is already encoded, so decode twice. A "+" is always literal.
    stored_name = f"replace(url_decode(replace({relative_path}, '+', '%2B')), '{CONTINUATION}', '')"
    encoded_name = f"substring_index({stored_name}, '{PART_SEPARATOR}', 1)"
    return expr(
        f"coalesce(try_url_decode(replace({encoded_name}, '+', '%2B')), {encoded_name})"
    )


def find_malformed_files(lines: DataFrame) -> DataFrame:
    """The files with lines that are not one complete JSON object: ``file_name`` and ``n_broken_lines``."""
    malformed_lines = lines.filter(~is_json_object(col("document")))
    return malformed_lines.groupBy("file_name").agg(expr("count(*) AS n_broken_lines"))


def parse_contracts(lines: DataFrame) -> DataFrame:
    """Add the portal and lineage fields as typed columns. A line that is not a JSON object fails the job.

    ``document`` is retained so that fields outside the known schema are not lost.
    """
    field_names = [*CONTRACT_FIELDS, *ORIGIN_FIELDS]
    document = col("document")
    parse_error = raise_error(concat(lit("Not one complete JSON object: "), document))
    parsed = lines.withColumn(
        "contract",
        with_pushdown_barrier(
            coalesce(parse_object(document, contract_schema(field_names)), parse_error)
        ),
    )
    field_exprs = (
        (
            f"try_cast(contract.{n} AS {_TEMPORAL_FIELDS[n]}) AS {n}"
            if n in _TEMPORAL_FIELDS
            else f"contract.{n}"
        )
        for n in field_names
    )
    return parsed.selectExpr(*lines.columns, *field_exprs)


def with_other_fields(parsed: DataFrame) -> DataFrame:
    """Replace ``document`` in ``parse_contracts`` output with ``other_fields``, a JSON object of the unparsed data.

    This covers unknown fields, known fields with a type mismatch, and known structs with unknown nested
    fields. A document with duplicate keys is kept in full.
    """

    def is_parsed_expr(name: str) -> str:
        nested_fields = ", ".join(
            f"'{field}'"
            for field in re.findall(r"(\w+):", CONTRACT_FIELDS.get(name, ""))
        )
        keys = "map_keys(try_variant_get(value, '$', 'map<string, variant>'))"
        return (
            f"forall({keys}, member -> member IN ({nested_fields}))"
            if nested_fields
            else f"{name} IS NOT NULL"
        )

    known_fields = CONTRACT_FIELDS | ORIGIN_FIELDS
    cases = (
        f"WHEN '{name}' THEN is_variant_null(value) OR {is_parsed_expr(name)}"
        for name in known_fields
    )
    all_fields = (
        "try_variant_get(try_parse_json(document), '$', 'map<string, variant>')"
    )
    other_fields = f"map_filter({all_fields}, (key, value) -> (CASE key {' '.join(cases)} END) IS NOT TRUE)"
    return parsed.selectExpr(
        "* EXCEPT (document)",
        f"coalesce(to_json({other_fields}), document) AS other_fields",
    )


def read_contracts(
    spark: SparkSession,
    path: str,
    infer_schema: bool = False,
    skip_broken_files: bool = False,
) -> DataFrame:
    """Read JSON Lines contracts. A malformed line fails the job unless ``skip_broken_files`` drops its whole file.

    ``infer_schema`` creates a column for every field found. It costs an extra pass and always fails on malformed lines.
    """
    lines = read_json_lines(spark, path)
    if infer_schema:
        return spark.read.json(
            str(path),
            mode="FAILFAST",
            lineSep="\n",
            prefersDecimal=True,
            recursiveFileLookup=True,
        )
    return parse_contracts(
        lines.join(find_malformed_files(lines), "file_name", "left_anti")
        if skip_broken_files
        else lines
    )
