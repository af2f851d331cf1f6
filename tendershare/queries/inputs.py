"""Standard views of the input directory and default dates shared by the predefined queries."""

from datetime import date
from fnmatch import translate
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tendershare.operators import contracts, registry
from tendershare.operators.totals import aggregate_totals
from tendershare.plans.refresh import read_run_log
from tendershare.plans.registry import REGISTRY_SOURCES
from tendershare.session import new_scratch_path, ensure_min_partitions
from tendershare.sources.dataset import Dataset
from tendershare.sources.landing import land_files, land_lines
from tendershare.sources.warehouse import Warehouse

# Dates of the current and prior registry batches. RUN_DATE is also the default when no run date is recorded.
RUN_DATE = date(2026, 5, 10)
PRIOR_BATCH_DATE = date(2026, 4, 12)
# Publication date range covered by ``contracts_refetch``.
REFETCHED_DAYS = (date(2026, 4, 1), date(2026, 6, 1))


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch space."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


class Inputs(Dataset):
    """Views over an input directory. They are lazily evaluated, so a query reads only the columns it uses."""

    @cached_property
    def _refreshed_with(self) -> dict:
        """Parameters of the latest refresh, or an empty dict if none has run."""
        return next(iter(read_run_log(self._stored)), {})

    @property
    def run_date(self) -> date:
        """The as-of date of the dataset."""
        return date.fromisoformat(self._refreshed_with.get("as_of", str(RUN_DATE)))

    @property
    def status_codes(self) -> tuple[str, ...]:
        """Status codes treated as active in this dataset."""
        return tuple(self._refreshed_with.get("codes", registry.ACTIVE_CODES))

    @cached_property
    def registry_tables(self) -> list[DataFrame]:
        """The companies, establishments and tax options tables."""
        self.require(*REGISTRY_SOURCES)
        return [self.read_table(name) for name in REGISTRY_SOURCES]

    @cached_property
    def named_registry(self) -> DataFrame:
        """Active micro-entrepreneurs. Reuses the table written by a refresh, which may use different status codes."""
        if self.is_stored("active_mei"):
            return self.read_table("active_mei")
        return registry.active_mei(*self.registry_tables)

    @cached_property
    def registry(self) -> DataFrame:
        """Active micro-entrepreneurs for queries that do not need names, with duplicate counts in ``copies``."""
        if self.is_stored("active_mei"):
            return self.named_registry.selectExpr("*", "1L AS copies")
        return registry.active_mei_with_counts(*self.registry_tables)

    @cached_property
    def prior_registry(self) -> DataFrame:
        """``registry`` as of the prior batch."""
        tables = map(
            self.read_table, ("companies", "establishments_prior", "tax_options_prior")
        )
        return registry.active_mei_with_counts(*tables, self.status_codes)

    @cached_property
    def responses(self) -> DataFrame:
        """Portal responses, partitioned so that parsing uses all cores."""
        return ensure_min_partitions(self.read_table("contract_pages"))

    @cached_property
    def contracts(self) -> DataFrame:
        """Normalized contract records. Records staged by a refresh are already flattened."""
        records = self.read_table("contracts")
        return (
            records
            if "numero_controle" in records.columns
            else contracts.normalize_contracts(records)
        )

    @cached_property
    def refetched(self) -> DataFrame:
        """Normalized contract records from the next collection run."""
        return contracts.normalize_contracts(self.read_table("contracts_refetch"))

    @cached_property
    def valid(self) -> DataFrame:
        """Records with a valid supplier ID, including duplicates and superseded versions."""
        return contracts.valid_contracts(self.contracts)

    @cached_property
    def valid_by_supplier(self) -> DataFrame:
        """Count and total value of valid records per supplier."""
        return aggregate_totals(self.valid, "fornecedor_cnpj")

    @cached_property
    def matched(self) -> DataFrame:
        """MEI contract counts and values, for aggregating by contract attributes."""
        return contracts.aggregate_mei_contracts(
            self.valid, registry.count_registry_rows_by(self.registry, "cnpj")
        )

    @cached_property
    def matched_by_supplier(self) -> DataFrame:
        """MEI contract counts and values, for aggregating by supplier attributes. Pre-aggregated before the join."""
        return contracts.aggregate_mei_contracts(
            self.valid_by_supplier, self.registry, join=DataFrame.join
        )

    @cached_property
    def latest_valid(self) -> DataFrame:
        """The latest version of each contract, if its supplier ID is valid."""
        if self.is_stored("current_contracts"):
            return self.current.drop("is_mei", "mei_uf", "mei_municipio", "mei_cnae")
        return contracts.valid_contracts(contracts.get_latest_versions(self.contracts))

    @cached_property
    def current(self) -> DataFrame:
        """``latest_valid`` with an ``is_mei`` flag. Reuses the table written by a refresh, if present."""
        if self.is_stored("current_contracts"):
            return self.read_table("current_contracts")
        return contracts.current_contracts(self.contracts, self.registry)

    @cached_property
    def current_mei(self) -> DataFrame:
        """``current`` filtered to contracts awarded to micro-entrepreneurs."""
        return self.current.filter("is_mei")

    def unpack(self, name: str, pattern: str = "*") -> str:
        """Extract the raw files matching ``pattern`` from table ``name`` into a new directory and return its path."""
        raw_df = self.read_table(name).withColumnRenamed("archive_name", "file_name")
        matching_df = raw_df.filter(col("file_name").rlike(translate(pattern)))
        landing_dir = new_scratch_path(self.spark, name)
        return (
            land_lines(matching_df, landing_dir)
            if name == "contract_lines"
            else land_files(ensure_min_partitions(matching_df), landing_dir)
        )
