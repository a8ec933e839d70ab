"""Helpers for reading document columns and applying operator decisions to a document table.

A document has a ``doc_id`` and a ``text``. Operators select these two first, so other columns can
have any name. Functions that return the documents themselves preserve all their columns.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.llm.batches import limit_arrow_batch_size
from lacuna.llm.sparse_join import sparse_lookup
from lacuna.storage.scratch import materialize

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def whole_text(column: str = "text") -> Column:
    """Return the normalised text used by all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def document_key() -> Column:
    """Return the join key that links a decision to its document, even when ids are null or duplicated."""
    return F.struct(document_id(), F.xxhash64(whole_text()).alias("text_hash")).alias(
        "key"
    )


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Wrap each document in a ``row`` struct and join it to ``decisions``, which must have one row per ``key``."""
    return sparse_lookup(
        docs.select(document_key(), F.struct("*").alias("row")), decisions, ["key"], how
    )


def replace_spans(docs: DataFrame, spans: DataFrame, replacement: str) -> DataFrame:
    """Replace the ``spans`` for each document ``key`` with ``replacement``, and update ``n_chars`` if present.

    Spans have a ``start`` and an exclusive ``end`` in code points. Overlapping spans are merged.
    """

    @F.arrow_udf("string")
    def apply_replacements(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                text and _replace(text, text_spans, replacement)
                for text, text_spans in pairs
            ],
            pa.string(),
        )

    limit_arrow_batch_size(docs.sparkSession)
    joined = join_decisions(docs, materialize(spans.select("key", "spans")), "left")
    edited = joined.select(
        "row",
        apply_replacements(F.expr("IF(spans IS NULL, NULL, row.text)"), "spans").alias(
            "edited"
        ),
    )
    row = F.col("row").withField("text", F.coalesce("edited", "row.text"))
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        row = row.withField(
            "n_chars", F.coalesce(F.length("edited").cast(n_chars_type), "row.n_chars")
        )
    return edited.select(row.alias("row")).select("row.*")


def _replace(text: str, spans: list[dict], replacement: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if start >= cursor:
            parts += text[cursor:start], replacement
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
