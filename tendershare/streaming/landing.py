"""Streaming ingestion of raw portal responses and registry shards."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, struct, when
from pyspark.sql.streaming import StreamingQuery

from tendershare.functions.identifiers import supplier_cnpj
from tendershare.sources import portal
from tendershare.sources.dataset import MAX_FILE_AGE
from tendershare.sources.landing import LandedFile, decode_file_name
from tendershare.sources.registry_files import read_shards
from tendershare.sources.schemas import ESTABLISHMENTS, ShardKind
from tendershare.sources.warehouse import Warehouse
from tendershare.streaming.sink import computed, start

# Fields that, together with the normalized supplier ID, uniquely identify a contract version.
_VERSION_FIELDS = {
    "numeroControlePNCP": "numero_controle",
    "dataAtualizacao": "data_atualizacao",
    "dataPublicacaoPncp": "data_publicacao",
    "valorGlobal": "valor_global",
}
CONTRACT_VERSION_COLUMNS = (*_VERSION_FIELDS.values(), "fornecedor_cnpj")


def land_pages(
    responses: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated contract versions to ``landed_versions`` and failed responses to ``set_aside_responses``.

    Both outputs share one stream, so each response is parsed once. Only a version's five key columns are kept in state.
    Duplicates within a page are dropped before the shuffle, so each version is shuffled at most once per response.
    """
    fields = [*_VERSION_FIELDS, "tipoPessoa", "niFornecedor"]
    deduplicated_df = (
        responses.withColumn("documents", portal.extract_page_documents())
        .withColumn(
            "failure",
            when(
                portal.is_failure(expr("documents IS NOT NULL")),
                struct(*responses.columns),
            ),
        )
        .selectExpr("failure", "explode_outer(array_distinct(documents)) AS document")
        .filter("failure IS NOT NULL OR document IS NOT NULL")
        .withColumn("contract", from_json("document", portal.contract_schema(fields)))
        .withColumn(
            "fornecedor_cnpj",
            supplier_cnpj(col("contract.tipoPessoa"), col("contract.niFornecedor")),
        )
        .selectExpr(
            *(f"contract.{field} AS {name}" for field, name in _VERSION_FIELDS.items()),
            "fornecedor_cnpj",
            "document",
            "failure",
            "failure.response_id AS failed_id",
        )
        .dropDuplicates([*CONTRACT_VERSION_COLUMNS, "failed_id"])
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with computed(batch) as cached_df:
            outputs = {
                "landed_versions": cached_df.filter("failure IS NULL").select(
                    *CONTRACT_VERSION_COLUMNS, "document"
                ),
                "set_aside_responses": cached_df.filter("failure IS NOT NULL").select(
                    "failure.*"
                ),
            }
            for table, output_df in outputs.items():
                if warehouse.position(table) < batch_id:
                    warehouse.append_table(output_df, table, position=batch_id)

    return start(deduplicated_df, warehouse, "landed_versions", write_batch, interval)


def append_shards(
    landing_dir: str,
    warehouse: Warehouse,
    kind: ShardKind = ESTABLISHMENTS,
    files_per_batch: int = 10_000,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the records of each new shard in ``landing_dir`` to ``kind.table``, exactly once.

    The stream contains only the paths and sizes of new files. Their contents are read in blocks, as in a batch import.
    """
    files_df = (
        warehouse.spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=MAX_FILE_AGE,
        )
        .load(str(landing_dir))
        .select("path", "length")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if warehouse.position(kind.table) < batch_id:
            new_files = (
                LandedFile(row.path, decode_file_name(row.path), row.length)
                for row in batch.collect()
            )
            shard_files = [file for file in new_files if kind.matches(file.file_name)]
            warehouse.append_table(
                read_shards(warehouse.spark, shard_files, kind),
                kind.table,
                position=batch_id,
            )

    if not warehouse.version(kind.table):
        warehouse.replace_table(read_shards(warehouse.spark, [], kind), kind.table)
    return start(files_df, warehouse, kind.table, write_batch, interval)
