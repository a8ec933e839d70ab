"""Queries that run each corpus operator on a folder of tables with default parameters.

Output files are written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.llm import (
    decontamination,
    licenses,
    packing,
    passages,
    quality,
    simhash,
    token_files,
    warc,
)
from lacuna.llm.corpus import Corpus, is_held_out
from lacuna.llm.tokenizer import Vocabulary
from lacuna.storage.scratch import new_folder

VOCABULARY_FILE = "byte_bpe_50k.json"


def token_file_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the corpus through token files and return each document's offset, token count and checksum."""
    folder = new_folder(spark, "tokens")
    token_files.write_token_files(
        Corpus(spark, sf_dir).documents,
        folder,
        Vocabulary.load(VOCABULARY_FILE, end_id=2),
    )
    tokens_df = token_files.read_token_files(spark, folder)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license family and the notices that identify it."""
    documents = Corpus(spark, sf_dir).documents
    return licenses.scan_licenses(documents, licenses.train_license_model(documents))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are exact or near duplicates of text in an earlier document."""
    return passages.find_repeated_passages(Corpus(spark, sf_dir).documents)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the ``held_out`` documents' labels."""
    corpus = Corpus(spark, sf_dir)
    model = quality.train_quality_model(corpus.documents, corpus.training_labels)
    scored_df = quality.score_documents(corpus.documents, model)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces_df = packing.pack_documents(
        Corpus(spark, sf_dir).documents, Vocabulary.load(VOCABULARY_FILE, end_id=0)
    )
    return pieces_df.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the pages through a WARC archive and return each page's payload size, digest and record type."""
    folder = new_folder(spark, "warc")
    records_df = warc.read_records(
        warc.write_archive(Corpus(spark, sf_dir).pages, folder), folder
    )
    metadata_df = records_df.withColumn(
        "payload_bytes", F.octet_length("payload").cast("long")
    ).drop("payload", "url")
    resolved_df = warc.resolve_revisits(metadata_df, "payload_bytes").withColumn(
        "refers_to", F.col("response_page_id")
    )
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its connected component of near duplicates."""
    groups_df = simhash.near_duplicate_groups(Corpus(spark, sf_dir).documents)
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the matched item and the amount of overlap."""
    corpus = Corpus(spark, sf_dir)
    return decontamination.find_contamination(corpus.documents, corpus.benchmark)
