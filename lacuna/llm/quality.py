"""Document quality classifier: logistic regression on hashed word n-grams, trained with FTRL."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.llm.arrays import changes
from lacuna.llm.batches import slice_texts_by_bytes, limit_arrow_batch_size
from lacuna.llm.documents import document_id, whole_text
from lacuna.llm.ftrl import Ftrl, SparseRows, probabilities
from lacuna.llm.words import hash_ngrams, tokenize
from lacuna.storage.scratch import materialize
from lacuna.storage.sizes import repartition_for_parallelism

THRESHOLD = 0.7

_HASH_BITS = 18
_INTERCEPT = 1 << _HASH_BITS
_FEATURE_COUNT = _INTERCEPT + 1
_REPEATED_WORD = 1
_OPTIMIZER = Ftrl(rate=5.0, smoothing=1.0, l1=0.2, l2=0.001)
_EXAMPLES_PER_TASK = 1000
_EPOCHS_PER_ROUND = 3


@dataclass(frozen=True)
class QualityModel:
    """Trained classifier with one weight per feature. ``weights`` is None if the training set was empty."""

    weights: np.ndarray | None

    def score(self, text: Column) -> Column:
        """Return the probability that a non-null text is high quality. An untrained model always returns 1."""
        weights = self.weights
        if weights is None:
            return F.lit(1.0)

        @F.arrow_udf("double")
        def score_udf(texts: pa.Array) -> pa.Array:
            logits = [
                extract_hashed_features(texts[chunk]).dot(weights)
                for chunk in slice_texts_by_bytes(texts)
            ]
            return pa.array(probabilities(np.concatenate(logits, dtype=float))[:, 1])

        # Mark as nondeterministic so Catalyst neither duplicates the call nor pushes a filter on it below a repartition.
        return score_udf.asNondeterministic()(text)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, rounds: int = 2
) -> QualityModel:
    """Train on the text of up to ``max_examples`` documents with a ``quality`` label of 1 (high) or 0 (low).

    Examples are sampled and sharded by a hash of their id. In each round, every shard is trained from the
    same optimizer state and the resulting states are averaged (McDonald et al., NAACL 2010).

    Labels with a null field or no matching document are ignored, and multiple labels for one id are
    averaged. If an id has multiple texts, the lexicographically largest is used. Other columns are ignored.
    """
    texts_df = docs.select(document_id(), whole_text())
    valid_labels_df = labels.select(
        document_id(), F.col("quality").cast("double")
    ).dropna()
    targets_df = valid_labels_df.groupBy("doc_id").agg(F.avg("quality").alias("target"))
    matched_df = targets_df.join(texts_df.select("doc_id").distinct(), "doc_id")
    sampled_df = materialize(
        matched_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    shard_count = -(-sampled_df.count() // _EXAMPLES_PER_TASK)
    if not shard_count:
        return QualityModel(None)

    labelled_df = (
        texts_df.join(F.broadcast(sampled_df), "doc_id")
        .groupBy("doc_id", "target")
        .agg(F.max("text").alias("text"))
    )
    examples_df = materialize(
        labelled_df.withColumn(
            "shard", F.pmod(F.xxhash64("doc_id"), F.lit(shard_count))
        )
    )
    state = Ftrl.initial_state(_FEATURE_COUNT, class_count=2)
    for _ in range(rounds):
        state = _train_round(examples_df, state)
    return QualityModel(_OPTIMIZER.weights(state))


def score_documents(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0) per row.

    The score depends only on the full text, with null treated as empty. Rows with null or duplicate ids
    are scored too. Empty input produces empty output. Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts_df = repartition_for_parallelism(docs.select(document_id(), whole_text()))
    scored_df = texts_df.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality_documents(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that :func:`score_documents` classifies as high quality, preserving all columns."""
    limit_arrow_batch_size(docs.sparkSession)
    return repartition_for_parallelism(docs).filter(
        model.score(whole_text()) >= threshold
    )


def extract_hashed_features(texts: pa.Array) -> SparseRows:
    """Extract hashed unigram and bigram features, L2-normalized by taking the square root of relative frequencies.

    Runs of symbols also count as words. A word that repeats the previous one is replaced with a sentinel
    token, so that weights learned for repetition generalize to words not seen in training.
    """
    words = tokenize(texts.to_pylist(), symbols=True)
    tokens = np.where(changes(words.hashes, words.owners), words.hashes, _REPEATED_WORD)
    row_indices = [np.arange(len(texts))]
    feature_indices = [np.full(len(texts), _INTERCEPT)]
    for ngram_size in (1, 2):
        starts, hashes = hash_ngrams(tokens, words.owners, ngram_size)
        row_indices.append(words.owners[starts])
        feature_indices.append((hashes >> (64 - _HASH_BITS)).view(np.int64))
    counts = SparseRows.counting(
        np.concatenate(row_indices), np.concatenate(feature_indices), len(texts)
    )
    ngrams_per_text = np.maximum(2 * np.diff(words.word_offsets) - 1, 1)
    frequencies = counts.values / np.repeat(ngrams_per_text, np.diff(counts.offsets))
    return replace(
        counts,
        values=np.sqrt(
            np.where(counts.features < _INTERCEPT, frequencies, 1), dtype=np.float32
        ),
    )


def _train_round(examples_df: DataFrame, state: np.ndarray) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        texts = shard["text"]
        targets = shard["target"].to_numpy().astype(np.float32)
        rows = [
            row
            for chunk in slice_texts_by_bytes(texts)
            for row in extract_hashed_features(texts[chunk]).examples()
        ]
        updated_state = _OPTIMIZER.learn(
            state, rows, np.column_stack([1 - targets, targets]), _EPOCHS_PER_ROUND
        )
        return pa.table({"state": [updated_state.tobytes()]})

    shard_states = (
        examples_df.groupBy("shard").applyInArrow(train_shard, "state binary").collect()
    )
    return np.mean(
        [np.frombuffer(row.state, state.dtype) for row in shard_states], axis=0
    ).reshape(state.shape)
