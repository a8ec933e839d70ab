"""Near-duplicate document detection using SimHash (Charikar, STOC 2002) and vantage-point tree search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lacuna.llm.arrays import sizes_to_offsets
from lacuna.llm.batches import map_text_batches
from lacuna.llm.clusters import clusters
from lacuna.llm.documents import KEY_TYPE, document_key, whole_text, join_decisions
from lacuna.llm.vantage_trees import SHARD_SIZE, find_near_links
from lacuna.operators.lookup import lookup
from lacuna.storage.scratch import materialize
from lacuna.storage.sizes import repartition_for_parallelism

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of UTF-8 text: the bitwise strict majority of its XXH64 shingle hashes.

    The text is split on ASCII whitespace, A-Z are lowercased, and each shingle's words are joined with
    spaces. Every occurrence of a shingle is counted. A text shorter than ``shingle_words`` words forms
    a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    normalized = b" ".join(words)
    shingle_size = min(shingle_words, len(words))
    word_offsets = sizes_to_offsets(np.fromiter(map(len, words), int, len(words)) + 1)
    spans = zip(word_offsets.tolist(), (word_offsets[shingle_size:] - 1).tolist())
    hashes = np.array(
        [xxh64_intdigest(normalized[start:end], _SEED) for start, end in spans], ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2).tobytes())


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (as a signed long) and ``component_id`` for each row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. The search is exact. Fingerprints are
    deduplicated first, so exact duplicates generate no extra pairs.

    Null or blank text has fingerprint zero and is matched like any other. Every row gets a result based on
    its own text, even if its id is null or duplicated. A component with only null ids has a null
    ``component_id``. Empty input produces empty output. Other columns are ignored.
    """
    groups_df = _with_representatives(docs, shingle_words, max_distance, shard_size)
    return groups_df.selectExpr(
        "key.doc_id", "fingerprint", "representative.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept (nulls last). Ties are broken by text hash, then by the other columns.
    """
    groups_df = _with_representatives(docs, shingle_words, max_distance, shard_size)
    key_stats_df = groups_df.groupBy("key").agg(
        F.expr("bool_or(key = representative) AS stays"), F.count("*").alias("rows")
    )
    decisions_df = materialize(
        key_stats_df.filter("NOT stays OR rows > 1").drop("rows")
    )
    deduped_df = join_decisions(docs, decisions_df.select("key"), "left_anti").select(
        "row"
    )
    duplicate_keys_df = decisions_df.filter("stays").select("key")
    if not duplicate_keys_df.isEmpty():
        first_row = F.min_by("row", F.col("row").cast("string")).alias("row")
        deduped_df = deduped_df.union(
            join_decisions(docs, duplicate_keys_df, "left_semi")
            .groupBy("key")
            .agg(first_row)
            .select("row")
        )
    return deduped_df.select("row.*")


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and the key of its group's ``representative``."""
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "shingle_words must be positive, and max_distance from 0 to 63"
        )

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        return [
            batch["key"],
            np.array([simhash(text, shingle_words) for text in texts], np.uint64).view(
                np.int64
            ),
        ]

    texts_df = repartition_for_parallelism(docs.select(document_key(), whole_text()))
    fingerprints_df = materialize(
        map_text_batches(
            texts_df, fingerprint_batch, f"key {KEY_TYPE}, fingerprint long"
        )
    )
    min_key_nulls_last = F.expr(
        "min(struct(key.doc_id IS NULL AS unnamed, key)) AS first"
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(min_key_nulls_last)
    )
    components_df = clusters(
        find_near_links(distinct_df, max_distance, shard_size)
    ).withColumnRenamed("node", "fingerprint")
    members_df = materialize(distinct_df.join(components_df, "fingerprint"))
    leaders_df = lookup(
        members_df,
        members_df.groupBy("component").agg(F.min("first").alias("leader")),
        ["component"],
    )
    with_leader_df = distinct_df.join(
        leaders_df.select("fingerprint", "leader"), "fingerprint", "left"
    )
    representatives_df = with_leader_df.selectExpr(
        "fingerprint", "coalesce(leader, first).key AS representative"
    )
    return lookup(fingerprints_df, materialize(representatives_df), ["fingerprint"])
