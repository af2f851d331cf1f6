"""Clean and tokenise a directory's ``documents`` table into training data: ``python corpus_pipeline.py DATA OUT``.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. The four filter stages
return the retained rows unchanged, with all columns. The first stage drops texts that are null, empty or contain no
letters; the second drops duplicate rows. Nulls in other columns are preserved, and empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tendershare.llm import byte_bpe, corpus, language_id
from tendershare.llm.decontamination import drop_contaminated
from tendershare.llm.exact_dedup import drop_exact_duplicates
from tendershare.llm.jaccard_join import drop_near_duplicates
from tendershare.llm.queries import held_out, load_tokenizer, read_table
from tendershare.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose text does not closely match any of the corpus's labelled languages."""
    return language_id.drop_unknown_languages(
        docs, language_id.fit_languages(docs.filter(~held_out()))
    )


def keep_one_exact_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id per connected component of near-duplicates (five-word shingle Jaccard similarity >= 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``data_dir``."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode texts as packed little-endian 32-bit token ids, with SHA-256 digests of the ids and the decoded bytes."""
    digests = (
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
    return byte_bpe.round_trip(docs, load_tokenizer()).selectExpr(
        "doc_id", "n_tokens", *digests, "packed_ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents. Each result is written under ``spark.checkpoint.dir`` and reread."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = corpus.checkpoint(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and tokenise a corpus."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.out)
