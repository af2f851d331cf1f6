"""Queries that run individual pipeline steps over full input tables, for tracing a metric back to its source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tendershare.functions import dates, identifiers, labels, measures
from tendershare.operators import contracts, kpis, ranking, registry, unions
from tendershare.operators.totals import cast_to_double, aggregate_totals
from tendershare.plans import registry as registry_jobs
from tendershare.queries.inputs import Inputs, create_scratch_warehouse
from tendershare.sources import portal, registry_files, shards
from tendershare.sources.landing import list_files
from tendershare.sources.schemas import CNAES, COMPANIES, ESTABLISHMENTS, TAX_OPTIONS

# Reading and writing


def read_positional_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the company shards as positional columns, without applying a layout."""
    landing_dir = _unpack_registry_files(spark, data_dir, COMPANIES.pattern)
    return shards.read_positional_csv(
        spark, landing_dir, COMPANIES.pattern, len(COMPANIES.layout)
    )


def apply_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and name the two company shard columns that the registry needs."""
    return shards.apply_layout(
        read_positional_csv(spark, data_dir), {0: "cnpj_root", 1: "legal_name"}
    )


def read_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed company shards without writing a table."""
    return registry_files.read_companies(
        spark, _unpack_registry_files(spark, data_dir, COMPANIES.pattern)
    )


def read_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all known columns of the landed establishment shards without writing a table."""
    return registry_files.read_establishments(
        spark, _unpack_registry_files(spark, data_dir, ESTABLISHMENTS.pattern)
    )


def read_tax_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed tax-option files without writing a table."""
    return registry_files.read_tax_options(
        spark, _unpack_registry_files(spark, data_dir, TAX_OPTIONS.pattern)
    )


def read_cnaes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed activity descriptions without writing a table."""
    return registry_files.read_cnaes(
        spark, _unpack_registry_files(spark, data_dir, CNAES.pattern)
    )


def optional_dimension(
    spark: SparkSession, data_dir: str, pattern: str = CNAES.pattern
) -> DataFrame:
    """Read a lookup table from the registry batch, or return an empty DataFrame if it is missing."""
    return registry_files.optional_dimension(
        spark,
        _unpack_registry_files(spark, data_dir, pattern),
        pattern,
        ["code", "description"],
    )


def detect_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the likely encoding of every landed file, including those that are always read as Latin-1."""
    return shards.detect_encodings(
        spark, list_files(spark, _unpack_registry_files(spark, data_dir))
    ).drop("path")


def read_zipped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read company records from the downloaded archives as positional columns."""
    archive_dir = Inputs(spark, data_dir).unpack("registry_archives")
    return registry_jobs.read_zipped_csv(
        spark, archive_dir, COMPANIES.pattern, len(COMPANIES.layout)
    )


def read_contract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the portal responses into one JSON string per contract."""
    return portal.read_contract_pages(Inputs(spark, data_dir).responses)


def write_contracts_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the contracts as JSON Lines and read them back."""
    warehouse = create_scratch_warehouse(spark)
    portal.write_contracts_jsonl(
        Inputs(spark, data_dir).read_table("contracts"), warehouse
    )
    return _normalize_parsed_contracts(
        portal.read_contracts(spark, *warehouse.locations("landed_contracts"))
    )


def read_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all known fields from the landed JSON Lines files, skipping malformed files."""
    landing_dir = Inputs(spark, data_dir).unpack("contract_lines")
    return _normalize_parsed_contracts(
        portal.read_contracts(spark, landing_dir, skip_broken_files=True)
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str = "companies"
) -> DataFrame:
    """Read an input table without transforming it."""
    return Inputs(spark, data_dir).read_table(name)


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prior batch's tax options, then overwrite them with the current batch's."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    for source_table in ("tax_options_prior", "tax_options"):
        warehouse.replace_table(inputs.read_table(source_table), "tax_options")
    return warehouse.read_table("tax_options")


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the prior and then the current batch of tax options to the same table."""
    warehouse = create_scratch_warehouse(spark)
    for batch in _read_tax_option_batches(spark, data_dir):
        warehouse.append_table(batch, "tax_options")
    return warehouse.read_table("tax_options")


def union_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both batches of tax options by column position."""
    return unions.union_shards(_read_tax_option_batches(spark, data_dir))


def union_shards_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both batches of establishments by column name, with nulls for columns missing from the prior batch."""
    inputs = Inputs(spark, data_dir)
    return unions.union_shards_by_name(
        map(inputs.read_table, ("establishments", "establishments_prior"))
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each loaded table."""
    inputs = Inputs(spark, data_dir)
    tables = {
        name: inputs.read_table(name)
        for name in (*registry_jobs.REGISTRY_SOURCES, "cnaes")
    }
    return kpis.table_counts(tables | {"contracts": inputs.contracts})


# Building the registry


def normalize_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's raw and padded CNPJ root."""
    padded = identifiers.normalize_root(col("cnpj_root"))
    return read_table(spark, data_dir, "companies").select(
        "cnpj_root", padded.alias("padded_root")
    )


def compose_cnpj(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each establishment's full CNPJ and its three components."""
    establishments = registry.with_cnpj(read_table(spark, data_dir, "establishments"))
    return establishments.select("cnpj_root", "cnpj_order", "cnpj_check", "cnpj")


def filter_mei_option(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter tax options to rows with the MEI flag set."""
    return registry.filter_mei_option(read_table(spark, data_dir, "tax_options"))


def filter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter establishments to those with an active status code."""
    return registry.filter_status(read_table(spark, data_dir, "establishments"))


def join_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all tax options to companies to add the legal name."""
    companies, _, tax_options = Inputs(spark, data_dir).registry_tables
    return registry.join_companies(tax_options, companies).select(
        "cnpj_root", "legal_name", "mei_option"
    )


def join_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined registry tables before the MEI and status filters are applied."""
    companies = join_companies(spark, data_dir)
    joined = registry.join_establishments(
        companies, read_table(spark, data_dir, "establishments")
    )
    return joined.select(
        *companies.columns, "cnpj_order", "cnpj_check", "status_code", "uf"
    )


def describe_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active micro-entrepreneur with its activity description."""
    inputs = Inputs(spark, data_dir)
    suppliers = inputs.named_registry.selectExpr("cnpj", "cnae_principal AS mei_cnae")
    return contracts.with_activity_description(suppliers, inputs.read_table("cnaes"))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the registry."""
    registry_df = Inputs(spark, data_dir).named_registry
    return ranking.preview(registry_df, order_by=registry_df.columns)


# Cleaning contracts


def digits_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's supplier ID before and after stripping non-digit characters."""
    return _select_contract_columns(
        spark,
        data_dir,
        "nifornecedor",
        identifiers.digits_only(col("nifornecedor")).alias("digits"),
    )


def supplier_cnpj(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct supplier type and raw ID with its normalized CNPJ and row count."""
    grouped = read_table(spark, data_dir, "contracts").groupBy(
        "tipopessoa", "nifornecedor"
    )
    normalized_cnpj = identifiers.supplier_cnpj(col("tipopessoa"), col("nifornecedor"))
    return grouped.agg(
        normalized_cnpj.alias("fornecedor_cnpj"), expr("count(*) AS n_rows")
    )


def with_supplier_cnpj(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with its normalized supplier ID, which is null for records excluded from the KPIs."""
    records = Inputs(spark, data_dir).contracts
    return records.select(
        "numero_controle", "tipo_pessoa", "ni_fornecedor", "fornecedor_cnpj"
    )


def publication_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw publication timestamp and the date parsed from it."""
    published_at = col("datapublicacaopncp")
    return _select_contract_columns(
        spark, data_dir, published_at, dates.publication_day(published_at).alias("dia")
    )


def agency_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each record's buying agency and unit into top-level columns."""
    return contracts.flatten_agency_fields(
        _select_contract_columns(spark, data_dir, "orgaoentidade", "unidadeorgao")
    )


# Totals, rankings and labels over all valid contracts, regardless of MEI status


def combine_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total value of all records alongside those of the valid records."""
    inputs = Inputs(spark, data_dir)
    raw_totals = aggregate_totals(inputs.contracts).toDF("contratos_raw", "valor_raw")
    valid_totals = aggregate_totals(inputs.valid).toDF("contratos_total", "valor_total")
    return cast_to_double(
        kpis.combine_totals(raw_totals, valid_totals), "valor_raw", "valor_total"
    )


def sort_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all suppliers by total contract value, descending."""
    suppliers = Inputs(spark, data_dir).valid_by_supplier
    return cast_to_double(
        ranking.sort_by(suppliers, "valor_total", True, ["fornecedor_cnpj"]),
        "valor_total",
    )


def top_k(
    spark: SparkSession, data_dir: str, k: int = kpis.RANKING_LENGTH
) -> DataFrame:
    """Return the top ``k`` suppliers by total contract value."""
    suppliers = Inputs(spark, data_dir).valid_by_supplier
    return cast_to_double(
        ranking.top_k(suppliers, "valor_total", k, ["fornecedor_cnpj"]), "valor_total"
    )


def top_k_ascending(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return the top ``k`` suppliers in ascending order, for a horizontal bar chart."""
    return ranking.top_k_ascending(top_k(spark, data_dir, k), k)


def safe_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each agency's contract value that has a valid supplier ID and so counts toward the KPIs."""
    valid_value = expr("sum(IF(fornecedor_cnpj IS NULL, 0, valor_global))")
    share = measures.safe_share(valid_value, F.sum("valor_global"))
    return (
        Inputs(spark, data_dir)
        .contracts.groupBy("orgao_cnpj")
        .agg(share.alias("share"))
    )


def format_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the ``safe_share`` values as percentage labels."""
    return safe_share(spark, data_dir).withColumn(
        "label", labels.format_percent(col("share"))
    )


def clamp_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp the ``safe_share`` values for display in a pie chart."""
    return safe_share(spark, data_dir).withColumn(
        "drawn", labels.clamp_share(col("share"))
    )


def format_brl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each record's value as a BRL currency label."""
    return _select_contract_columns(
        spark,
        data_dir,
        "valorglobal",
        labels.format_brl(col("valorglobal")).alias("label"),
    )


def format_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each supplier's contract count for display."""
    label = labels.format_count(col("qtd_contratos")).alias("label")
    return Inputs(spark, data_dir).valid_by_supplier.select(
        "fornecedor_cnpj", "qtd_contratos", label
    )


def activity_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart label for each active micro-entrepreneur's activity."""
    label = labels.activity_label(col("mei_cnae_descricao"), col("mei_cnae"))
    return describe_activity(spark, data_dir).select(
        "cnpj", "mei_cnae", label.alias("label")
    )


def agency_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart label for each distinct agency ID and name."""
    agency_names = (
        Inputs(spark, data_dir).contracts.select("orgao_cnpj", "orgao_razao").distinct()
    )
    return agency_names.withColumn("label", labels.agency_label(col("orgao_razao")))


def _unpack_registry_files(
    spark: SparkSession, data_dir: str, pattern: str = "*"
) -> str:
    return Inputs(spark, data_dir).unpack("registry_files", pattern)


def _normalize_parsed_contracts(parsed: DataFrame) -> DataFrame:
    return contracts.normalize_contracts(
        parsed.drop("file_name", "document", *portal.ORIGIN_FIELDS)
    )


def _read_tax_option_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    prior = read_table(spark, data_dir, "tax_options_prior")
    return [prior, read_table(spark, data_dir, "tax_options").select(*prior.columns)]


def _select_contract_columns(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return read_table(spark, data_dir, "contracts").select(
        "numerocontrolepncp", *columns
    )
