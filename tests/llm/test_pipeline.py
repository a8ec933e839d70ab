"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from lacuna.storage.scratch import materialize
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    generate_text,
    get_reference_token_ids,
)
from tests.support import collect_row_counts, write_table

BENCHMARK_ITEM = generate_text(20, "item")
# A fake credential.
SECRET = "9f2c4e7a1b8d3f60c5a7e9b2d4f6a8c0"
CLEAN_DOCS = [(doc_id, generate_text(120, doc_id), "web") for doc_id in range(40)]
LOW_QUALITY_DOCS = [
    (100 + i, generate_text(120, f"junk{i}").replace(" ", "### "), "web")
    for i in range(20)
]
INJECTED_DOCS = [
    (200, CLEAN_DOCS[0][1], "mirror"),
    (201, CLEAN_DOCS[1][1].replace(" ", "\n").replace("a", "A"), "mirror"),
    (
        202,
        f"{generate_text(100, 'before')} {BENCHMARK_ITEM} {generate_text(100, 'after')}",
        "web",
    ),
    (203, f"{generate_text(150, 'code')} token={SECRET}", "web"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], 1) for row in CLEAN_DOCS[:30]] + [
        (row[0], 0) for row in LOW_QUALITY_DOCS[:15]
    ]
    write_table(
        corpus_dir / "documents.parquet",
        DOCUMENT_SCHEMA,
        CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS,
    )
    write_table(corpus_dir / "labels.parquet", "doc_id bigint, quality int", labels)
    write_table(
        corpus_dir / "benchmark.parquet",
        "item_id bigint, text string",
        [(1, BENCHMARK_ITEM)],
    )
    return str(corpus_dir)


def test_packed_sequences_reflect_all_filtering_and_redaction(spark, folder):
    expected_docs = [row[:2] for row in CLEAN_DOCS] + [
        (203, INJECTED_DOCS[-1][1].replace(SECRET, "<REDACTED>"))
    ]
    assert collect_row_counts(
        corpus_pipeline.run(spark, folder), "doc_id", "ids"
    ) == Counter(
        (doc_id, np.array(get_reference_token_ids(text, 0), "<u4").tobytes())
        for doc_id, text in expected_docs
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[:-1]).values())
def test_stage_returns_subset_of_input_and_preserves_schema(
    spark, folder, awkward, stage
):
    result_df = materialize(stage(spark, awkward, folder))
    assert result_df.dtypes == awkward.dtypes
    assert (
        Counter()
        < collect_row_counts(result_df, "doc_id", "text", "source")
        <= Counter(make_edge_case_rows())
    )


def test_final_stage_packs_edge_case_rows(spark, folder, awkward):
    assert corpus_pipeline.pack_sequences(spark, awkward, folder).filter(
        "piece = 0"
    ).count() == len(make_edge_case_rows())


def test_all_stages_handle_empty_input(spark, folder, no_documents):
    docs_df = no_documents
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder))
    assert docs_df.isEmpty()
