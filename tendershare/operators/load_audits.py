"""Data quality audits for raw inputs: file load completeness, collection coverage and JSON schema profiling."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, get, lit, sha2, when

from tendershare.functions.dates import registry_date
from tendershare.functions.documents import is_json_object, json_shape
from tendershare.functions.evaluation import with_pushdown_barrier
from tendershare.operators.joins import skew_safe_join
from tendershare.operators.timelines import fill_missing_days
from tendershare.operators.unions import union_shards
from tendershare.session import materialize
from tendershare.sources.portal import (
    HTTP_NO_CONTENT,
    is_failure,
    is_size_refusal,
    extract_page_documents,
)

# Extracts the members of the ``json_shape`` object in ``value``. Duplicate keys keep their last occurrence.
_MEMBERS = """transform(
    filter(entries, (entry, at) -> NOT array_contains(slice(entries.key, at + 2, size(entries)), entry.key)),
    entry -> struct(concat_ws('.', field_path, entry.key) AS field_path, entry.value AS value)
)"""
_JSON_TYPE = """CASE left(value, 1) WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN '' THEN 'string'
    WHEN '0' THEN 'number' ELSE IF(value IS NULL, 'null', 'boolean') END"""
_HAS_MEMBERS = "(startswith(value, '{') AND value != '{}') IS TRUE"
_LEVELS_PER_PASS = 3


def record_outcomes(records: DataFrame) -> DataFrame:
    """Count scanned records per file, with one row for all accepted records and one per distinct rejected text."""
    outcome_sql = "CASE WHEN n_fields < width THEN 'short' WHEN n_fields > width THEN 'long' ELSE 'accepted' END AS outcome"
    grouped = records.groupBy(
        "file_name", "width", "n_fields", F.expr(outcome_sql), "rejected_text"
    )
    return grouped.agg(F.expr("count(*) AS n_records"))


def rejected_records(outcomes: DataFrame) -> DataFrame:
    """Return each rejected record's text with its source file, rejection reason and occurrence count in that file."""
    reason_sql = "IF(outcome = 'short', 'too few fields', 'too many fields') AS reason"
    rejected = outcomes.filter("outcome != 'accepted'")
    return rejected.selectExpr(
        "file_name", reason_sql, "width", "n_fields", "rejected_text", "n_records"
    )


def registry_load_audit(files: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count the records in each file (``file_name``, ``kind``), in total and by load outcome."""
    count_exprs = {
        "n_records": "sum(n_records)",
        **{
            f"n_{outcome}": f"sum(IF(outcome = '{outcome}', n_records, 0))"
            for outcome in ("accepted", "short", "long")
        },
    }
    return (
        files.unionByName(outcomes, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.expr("max(kind) AS kind"),
            F.expr("max(width) AS width"),
            *(
                F.expr(
                    f"IF(max(kind) = 'ignored', NULL, coalesce({expr}, 0)) AS {name}"
                )
                for name, expr in count_exprs.items()
            ),
        )
    )


def layout_profile(records: DataFrame, layout: Mapping[int, str]) -> DataFrame:
    """Profile each field position of headerless records, labelled with its ``column_name`` from ``layout``.

    The files carry no schema, so this profile is what reveals schema drift. If the publisher moves a field, it may
    show up as a status column with thousands of distinct values or a numeric state column.
    """
    fields_sql = ", ".join(
        column for column in records.columns if column != "file_name"
    )
    values = records.selectExpr(f"posexplode(array({fields_sql})) AS (position, value)")
    values = values.groupBy("position", "value").count()
    column_names = lit(
        [layout.get(position) for position in range(len(records.columns))]
    ).cast("array<string>")
    return values.groupBy("position").agg(
        get(column_names, "position").alias("column_name"),
        F.expr("sum(count) AS n_records"),
        F.expr("sum(IF(value IS NULL, 0, count)) AS n_filled"),
        F.expr(r"sum(IF(value RLIKE '^[0-9]+\\z', count, 0)) AS n_numeric"),
        F.expr("count(value) AS n_distinct"),
        F.expr("max(length(value)) AS max_length"),
        F.expr(
            "min(IF(value IS NULL, NULL, struct(-count, value))).value AS most_common"
        ),
    )


def collection_run_audit(responses: DataFrame) -> DataFrame:
    """Summarize each collection run: response counts by type, completion status, and records vs. distinct contracts.

    Each response is exploded to one row per contract, or a single row if it has none. Response-level metrics are
    counted on the first row only.
    """
    documents = col("documents")
    classified = responses.withColumn("documents", extract_page_documents()).select(
        "run_id",
        "tamanho_pagina",
        F.expr("array_size(documents) > 0 AS is_data_page"),
        F.expr(
            f"(http_status = {HTTP_NO_CONTENT} OR array_size(documents) = 0) IS TRUE AS is_end"
        ),
        is_size_refusal().alias("is_size_refusal"),
        is_failure(documents.isNotNull()).alias("is_failure"),
        F.expr(
            "transform(documents, d -> from_json(d, 'numeroControlePNCP string')) AS contracts"
        ),
    )
    is_first_row = "coalesce(index, 0) = 0"
    per_contract = (
        classified.selectExpr(
            "* EXCEPT (contracts)", "posexplode_outer(contracts) AS (index, contract)"
        )
        .groupBy("run_id", F.expr("contract.numeroControlePNCP AS numero_controle"))
        .agg(
            F.expr(f"count_if({is_first_row}) AS n_responses"),
            F.expr(f"count_if({is_first_row} AND is_data_page) AS n_data_pages"),
            F.expr("count_if(is_size_refusal) AS n_size_refusals"),
            F.expr("count_if(is_failure) AS n_failures"),
            F.expr("min(tamanho_pagina) AS min_page_size"),
            F.expr("count(contract) AS n_records"),
            F.expr("any(is_end) AS is_complete"),
        )
    )
    response_count_columns = (
        "n_responses",
        "n_data_pages",
        "n_size_refusals",
        "n_failures",
    )
    return per_contract.groupBy("run_id").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in response_count_columns),
        F.expr("min(min_page_size) AS min_page_size"),
        F.expr("sum(n_records) AS n_records"),
        F.expr("count(numero_controle) AS n_contracts"),
        F.expr("any(is_complete) AS is_complete"),
    )


def collection_coverage(
    responses: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count the runs that requested each publication date in the range, and how many of them completed.

    A date without a complete run may be missing contracts and should be refetched.
    """
    is_end = col("http_status").eqNullSafe(HTTP_NO_CONTENT) | array_size(
        extract_page_documents()
    ).eqNullSafe(0)
    runs = (
        responses.withColumn("is_end", is_end)
        .groupBy(
            "run_id",
            *(
                registry_date(col(name)).alias(name)
                for name in ("data_inicial", "data_final")
            ),
        )
        .agg(F.expr("int(any(is_end)) AS complete"))
        .filter(f"data_inicial <= data_final AND data_final >= DATE'{start_date}'")
    )
    deltas = runs.selectExpr(
        f"stack(2, greatest(data_inicial, DATE'{start_date}'), 1, complete, data_final + 1, -1, -complete) "
        "AS (dia, runs, complete)"
    )
    return fill_missing_days(deltas, start_date, end_date).selectExpr(
        "dia",
        "sum(runs) OVER (ORDER BY dia) AS n_runs",
        "sum(complete) OVER (ORDER BY dia) AS n_complete_runs",
        "sum(complete) OVER (ORDER BY dia) > 0 AS is_covered",
    )


def contract_field_inventory(lines: DataFrame) -> DataFrame:
    """Count the lines and files containing each combination of field path and JSON type. Arrays are not traversed.

    Lines are first reduced to their JSON shapes, which have low cardinality. The shapes are then flattened level by
    level until no nested objects remain.
    """
    document = col("document")
    shapes = lines.select(
        "file_name",
        with_pushdown_barrier(
            when(is_json_object(document), json_shape(document))
        ).alias("shape"),
    )
    shape_counts = materialize(
        shapes.filter("shape IS NOT NULL").groupBy("file_name", "shape").count(),
        "shapes",
    )
    shape_counts = shape_counts.withColumn("shape_id", sha2("shape", 256))
    field_dfs = []
    pending = shape_counts.selectExpr(
        "shape_id", "string(NULL) AS field_path", "shape AS value"
    ).distinct()
    while not field_dfs or not pending.isEmpty():
        for _ in range(_LEVELS_PER_PASS):
            pending = _explode_objects(pending)
        fields = materialize(pending.filter("field_path IS NOT NULL"), "fields")
        field_dfs.append(
            fields.selectExpr("shape_id", "field_path", f"{_JSON_TYPE} AS json_type")
        )
        pending = fields.filter(_HAS_MEMBERS)
    occurrences = skew_safe_join(
        shape_counts, union_shards(field_dfs).distinct(), "shape_id"
    )
    return occurrences.groupBy("field_path", "json_type").agg(
        F.expr("sum(count) AS n_lines"), F.expr("count(DISTINCT file_name) AS n_files")
    )


def _explode_objects(fields: DataFrame) -> DataFrame:
    """Explode each JSON object into one row per member, keeping the parent row as an empty object."""
    entries_sql = f"IF({_HAS_MEMBERS}, map_entries(from_json(value, 'map<string, string>')), array()) AS entries"
    parent_sql = f"struct(field_path, IF({_HAS_MEMBERS}, '{{}}', value) AS value)"
    return fields.selectExpr("*", entries_sql).selectExpr(
        "shape_id", f"inline(array_append({_MEMBERS}, {parent_sql}))"
    )
