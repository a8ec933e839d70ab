"""Render one JSON document per request, returned inline if small and written to a file otherwise.

Documents are rendered in parallel, in chunks of bounded size. Only documents within the size limit
are assembled in memory; oversized documents are streamed to their files chunk by chunk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.operators.ordered import (
    partition_aggregate,
    with_window_columns,
    with_window_columns_unmaterialized,
    total,
)
from lacuna.storage.filesystem import FileSystem, format_display_path
from lacuna.storage.scratch import materialize
from lacuna.storage.text_files import (
    ROWS_PER_CHUNK,
    joined_in_order,
    path_segment,
    write_text_files,
)

_REQUEST_KEY = ["request_id"]


def render_documents(
    requests: DataFrame, rows: DataFrame, item_json: Column, folder: str, max_bytes: int
) -> DataFrame:
    """Render each request's ``rows`` as a list of ``item_json`` strings, ordered by ascending ``start_ts``.

    ``requests`` supplies the list's prefix (``before``), suffix (``after``) and a fallback document (``if_empty``).
    The result has each request's ``row_count``, ``first_start``, ``last_end``, ``size_bytes``, and either the
    inline ``document`` or, if it exceeds ``max_bytes``, a ``file_path`` under ``<folder>/<collection>/``.
    """
    relative_path = F.format_string(
        f"%s/%s-{uuid.uuid4().hex}.json", path_segment("collection_id"), "request_id"
    )
    chunks = materialize(
        _render_chunks(requests.withColumn("path", relative_path), rows, item_json)
    )
    with_size = with_window_columns_unmaterialized(
        chunks,
        _REQUEST_KEY,
        ["chunk_no"],
        size_bytes=partition_aggregate("sum", "_bytes"),
    )
    flagged = with_size.withColumn("_fits", F.col("size_bytes") <= max_bytes)

    folder = FileSystem(requests.sparkSession, folder).qualified(folder)
    oversized = flagged.filter("NOT _fits")
    if not oversized.isEmpty() and (
        failure := write_text_files(oversized, folder).first()
    ):
        raise OSError(f"could not write {folder}/{failure.path}: {failure.error}")

    documents = flagged.groupBy("request_id", "size_bytes", "path", "_fits").agg(
        F.expr("coalesce(sum(row_count), 0) AS row_count"),
        F.min("first_start").alias("first_start"),
        F.max_by("last_end", "chunk_no").alias("last_end"),
        joined_in_order("chunk_no", "IF(_fits, text, '')").alias("document"),
    )
    output_columns = {
        "document": F.expr("IF(_fits, document, NULL)"),
        "file_path": F.when(
            ~F.col("_fits"), F.concat(F.lit(f"{format_display_path(folder)}/"), "path")
        ),
    }
    return documents.withColumns(output_columns).drop("path", "_fits")


def _render_chunks(
    requests: DataFrame, rows: DataFrame, item_json: Column
) -> DataFrame:
    item_chunks = (
        with_window_columns(
            rows,
            _REQUEST_KEY,
            ["start_ts"],
            _nth=total("1"),
            _rows=partition_aggregate("sum", "1"),
        )
        .withColumn("_item", item_json)
        .groupBy("request_id", F.expr(f"(_nth - 1) div {ROWS_PER_CHUNK} AS chunk_no"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("start_ts").alias("first_start"),
            F.max_by("end_ts", "_nth").alias("last_end"),
            F.expr("bool_or(_nth = _rows) AS _is_last"),
            joined_in_order("_nth", "IF(_nth = 1, _item, ',' || _item)").alias(
                "_items"
            ),
        )
    )
    text_expr = "coalesce(IF(chunk_no = 0, before, '') || _items || IF(_is_last, after, ''), if_empty) AS text"
    chunks = requests.join(item_chunks, _REQUEST_KEY, "left").selectExpr(
        "request_id",
        "path",
        "chunk_no",
        "row_count",
        "first_start",
        "last_end",
        text_expr,
    )
    return chunks.withColumn("_bytes", F.octet_length("text"))
