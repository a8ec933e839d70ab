"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the document schema, so a
stage can be run, inspected or rerun independently. Null text is treated as empty, rows with null or
duplicate ids are evaluated on their own text, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.llm import credentials, decontamination, packing, quality, simhash
from lacuna.llm.corpus import Corpus
from lacuna.llm.queries import VOCABULARY_FILE
from lacuna.llm.tokenizer import Vocabulary
from lacuna.storage.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on ``sf_dir``. Keep all rows if there are no labels."""
    corpus = Corpus(spark, sf_dir)
    return quality.drop_low_quality_documents(
        docs, quality.train_quality_model(corpus.documents, corpus.training_labels)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id in each cluster linked by a Hamming distance of at most 4."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return decontamination.drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. No rows are dropped, and documents without secrets are unchanged."""
    return credentials.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each chunk's token ids, checksum and position."""
    chunks = packing.pack_documents(docs, Vocabulary.load(VOCABULARY_FILE, end_id=0))
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
