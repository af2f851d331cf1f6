"""Queries that run each operator on a directory's ``documents`` table. Large outputs are reported as SHA-256 digests."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tendershare.llm import (
    byte_bpe,
    language_id,
    pii,
    pii_patterns,
    secret_scan,
    toxicity,
)
from tendershare.llm.decontamination import find_contamination
from tendershare.llm.exact_dedup import find_exact_duplicates
from tendershare.llm.jaccard_join import find_near_duplicates
from tendershare.llm.pii_examples import make_examples
from tendershare.llm.substring_dedup import remove_repeated_words
from tendershare.llm.suffix_dedup import remove_repeated_bytes

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` Parquet table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_tokenizer(tokenizer_dir: str | None = None) -> byte_bpe.Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return byte_bpe.Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def held_out() -> Column:
    """Flag the 25% of documents held out from language ID training. Rows with a null ID are not held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components, linking pairs with 3-word shingle Jaccard similarity >= 0.9."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex PII match counts by kind and all PII spans, including model predictions."""
    docs = read_table(spark, data_dir, "documents")
    detections = pii.find_personal_data(docs, pii.fit_pii(make_examples(docs)))
    regex_spans = F.filter("spans", lambda span: span.by_pattern)
    return detections.select(
        "doc_id", *_span_report(regex_spans, col("spans"), pii_patterns.KINDS)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plaintext secret counts by kind and the spans of all secrets, including encoded ones."""
    detections = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    plaintext_spans = F.filter("secrets", lambda secret: size(secret.encodings) == 0)
    return detections.select(
        "doc_id",
        *_span_report(plaintext_spans, col("secrets"), secret_scan.KINDS),
        "complete",
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``labels`` and predict each document's severity: 0 non-toxic, 1 toxic, 2 toxic and low quality."""
    docs = read_table(spark, data_dir, "documents")
    grades = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic * if(quality = 0, 2, 1) AS grade"
    )
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, grades))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token IDs and decoded text."""
    encoded = byte_bpe.round_trip(
        read_table(spark, data_dir, "documents"), load_tokenizer(tokenizer_dir)
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once in the corpus and return per-document statistics."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_length=400
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training split, predict each document's language and flag documents that match no known language."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language_id.identify_languages(
        docs, language_id.fit_languages(docs.filter(~held_out()))
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "rejected")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with ``benchmark`` items and list matches as ``item:start:end`` in word offsets."""
    contamination = find_contamination(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    return contamination.selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(matches)) AS n_items",
        "coalesce(array_max(matches.similarity), 0D) AS similarity",
        "array_join(transform(matches, m -> concat_ws(':', m.item_id, m.start, m.end)), ',') AS matches",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case, and the document retained from that group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word sequences, keeping the first occurrence, and return per-document statistics."""
    deduplicated = remove_repeated_words(
        read_table(spark, data_dir, "documents"), min_words=20
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256"
    )


def _span_report(
    base_spans: Column, all_spans: Column, kinds: tuple[str, ...]
) -> list[Column]:
    """Build columns for the per-kind counts and digest of the regex-matched spans, plus all spans as a string."""

    def serialize(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [
        *map(count, kinds),
        sha2(serialize(base_spans), 256).alias("base_sha256"),
        serialize(all_spans).alias("spans"),
    ]
