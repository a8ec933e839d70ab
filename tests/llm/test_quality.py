"""Test FTRL updates against the published formula and the quality classifier on held-out labels."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lacuna.llm.ftrl import Ftrl
from lacuna.llm.quality import (
    extract_hashed_features,
    drop_low_quality_documents,
    score_documents,
    train_quality_model,
)
from lacuna.llm.queries import quality_scores
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.support import frame, read_table, collect_row_counts, write_table

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_repetitive_text(seed):
    """Generate synthetic low-quality text by repeating each of a few words many times."""
    return " ".join(word for word in generate_words(4, seed) for _ in range(20))


EXAMPLES = [
    (
        doc_id,
        generate_text(80, doc_id) if doc_id % 3 else generate_repetitive_text(doc_id),
    )
    for doc_id in range(90)
]
TRUE_LABELS = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(90)]


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(
        documents(spark, EXAMPLES), frame(spark, LABEL_SCHEMA, TRUE_LABELS)
    )


def test_ftrl_updates_match_published_formula():
    optimizer = Ftrl(rate=0.5, smoothing=1.0, l1=0.1, l2=0.2)
    value = 2.0
    z = 0.0
    n = 0.0
    for _ in range(6):
        weight = (
            0.0
            if abs(z) <= 0.1
            else -(z - math.copysign(0.1, z)) / ((1 + math.sqrt(n)) / 0.5 + 0.2)
        )
        gradient = (1 / (1 + math.exp(-weight * value)) - 1) * value
        z = z + gradient - (math.sqrt(n + gradient**2) - math.sqrt(n)) / 0.5 * weight
        n = n + gradient**2
    example = np.array([1, 2]), np.array([value, 0.01])
    state = optimizer.learn(
        Ftrl.initial_state(3, 2), [example], np.array([[0, 1]]), epochs=5
    )
    assert optimizer.weights(state).ravel().tolist() == [0, pytest.approx(weight), 0]


def test_features_are_independent_of_other_rows_in_batch():
    texts = ["echo echo", "echo!! then more", "", "echo"]
    for text, (features, values) in zip(
        texts, extract_hashed_features(pa.array(texts)).examples()
    ):
        expected = extract_hashed_features(pa.array([text]))
        assert (features.tolist(), values.tolist()) == (
            expected.features.tolist(),
            expected.values.tolist(),
        )


def test_rejects_repeated_unseen_words_and_trailing_repetition(spark, model):
    rows = [
        (1, generate_text(80, "new")),
        (2, "unheard " * 40 + "of " * 40),
        (3, generate_text(80, "new") + " unheard" * 3000),
    ]
    assert collect_row_counts(
        drop_low_quality_documents(documents(spark, rows), model), "doc_id"
    ) == Counter([(1,)])


def test_scores_all_edge_case_rows(awkward, model):
    scored_rows = score_documents(awkward, model).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )
    filtered_df = drop_low_quality_documents(awkward, model)
    assert filtered_df.columns == awkward.columns and filtered_df.count() == sum(
        row.predicted for row in scored_rows
    )


def test_training_on_edge_case_labels_is_independent_of_partitioning(spark, awkward):
    rows = [
        (1, 0),
        (2, None),
        (None, 1),
        (4, 1),
        (4, 0),
        (5, 1),
        (99, 0),
        (2**63 - 1, 1),
    ]
    labels_df = with_conflicting_columns(frame(spark, LABEL_SCHEMA, rows))
    weights, repartitioned_weights = (
        train_quality_model(df, labels_df).weights
        for df in (awkward, awkward.repartition(3))
    )
    assert weights.any() and np.array_equal(weights, repartitioned_weights)


def test_model_trained_without_labels_keeps_all_documents(
    spark, awkward, no_documents, model
):
    untrained_model = train_quality_model(awkward, frame(spark, LABEL_SCHEMA, []))
    assert (
        drop_low_quality_documents(awkward, untrained_model).count() == awkward.count()
    )
    assert score_documents(no_documents, model).isEmpty()


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    flipped_labels = [
        (doc_id, label ^ (zlib.crc32(str(doc_id).encode()) % 4 == 2))
        for doc_id, label in TRUE_LABELS
    ]
    results = []
    for name, labels in [("true", TRUE_LABELS), ("flipped", flipped_labels)]:
        write_table(tmp_path / name / "documents.parquet", DOCUMENT_SCHEMA, EXAMPLES)
        write_table(tmp_path / name / "labels.parquet", LABEL_SCHEMA, labels)
        results.append(collect_row_counts(quality_scores(spark, str(tmp_path / name))))
    assert flipped_labels != TRUE_LABELS and results[0] == results[1]


def test_query_is_accurate_on_held_out_labels(spark, sample):
    labels = {label.doc_id: label.quality for label in read_table(sample, "labels")}
    held_out = [
        row
        for row in quality_scores(spark, sample).collect()
        if row.held_out and row.doc_id in labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out
                    if labels[row.doc_id] == label
                ]
            )
            >= 0.9
        )
