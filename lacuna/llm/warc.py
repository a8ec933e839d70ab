"""Store web pages as WARC records in seekable Zstandard bundles.

A bundle groups its records into independent frames and ends with a seek table, so reading one record
decompresses only one frame. Each bundle also embeds an index from record id to frame and offset. The
folder's ``index`` Parquet table combines the indexes of all bundles and serves as the archive's manifest.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.llm.batches import split_batches, rows_to_columns, map_partitions, rows_of
from lacuna.llm.documents import whole_text
from lacuna.llm.seekable import SeekableReader, SeekableWriter
from lacuna.llm.sparse_join import sparse_lookup
from lacuna.llm.warc_records import (
    RECORD_SCHEMA,
    Record,
    parse_page,
    record_id,
    serialize_warcinfo,
    serialize_page,
)
from lacuna.operators.lookup import lookup
from lacuna.storage.filesystem import FileSystem, create_shared_folder
from lacuna.storage.scratch import materialize
from lacuna.storage.sizes import repartition_for_parallelism
from lacuna.storage.task_files import resolve_filesystem

_INDEX_SCHEMA = (
    "file string, record_id string, page_id long, frame int, offset long, length long"
)
_FRAMES_PER_READ = 32


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    revisit_bytes: int = 100,
    frame_bytes: int = 256 * 1024,
    bundle_bytes: int = 256 * 1024 * 1024,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new ``folder`` and return the index.

    Payloads of at least ``revisit_bytes`` are deduplicated: the page with the smallest id is stored as a
    response and the others as revisits of it. Records are dated ``captured_at``, which defaults to now.
    Each task attempt writes unique file names, and only the successful attempt's files are indexed.

    Null html becomes an empty payload, and frames grow to fit oversized payloads. A null or empty url
    becomes ``about:blank``, and characters not allowed in a header are percent-encoded. Null ids are ignored
    when choosing the smallest. Rows with the same id and payload are all written, with the same record type
    and record id. Empty input produces no bundles. Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = create_shared_folder(spark, folder)
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        fs, root = resolve_filesystem(folder)
        rows = chain.from_iterable(map(rows_of, split_batches(batches)))
        for part, first_row in enumerate(rows):
            file_name = f"pages-{TaskContext.get().partitionId():07d}-{part:05d}-{uuid.uuid4().hex[:12]}.warc.zst"
            with fs.open_output_stream(
                f"{root}/{file_name}", compression=None
            ) as stream:
                writer, entries = (
                    SeekableWriter(stream, frame_bytes, compression_level),
                    [],
                )
                writer.add(serialize_warcinfo(file_name, date))
                for page_id, url, digest, size, original_page_id, payload in chain(
                    [first_row], rows
                ):
                    warc_id = record_id(page_id, digest)
                    content = (
                        payload
                        if original_page_id is None
                        else record_id(original_page_id, digest)
                    )
                    record = serialize_page(
                        warc_id, page_id, url, date, digest, size, content
                    )
                    entries.append(
                        (file_name, warc_id, page_id, *writer.add(record), len(record))
                    )
                    if stream.tell() >= bundle_bytes:
                        break
                writer.finish(
                    json.dumps(
                        {warc_id: location for _, warc_id, _, *location in entries}
                    ).encode()
                )
            yield rows_to_columns(entries)

    map_partitions(
        _with_revisit_targets(pages, revisit_bytes), write_partition, _INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: each ``record_id`` and ``page_id`` with its file, frame, offset in the frame and length."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the :class:`Record` for each row of ``index``. Filter the index first to read only the frames needed."""
    spark = index.sparkSession
    folder = FileSystem(spark, folder).qualified(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        fs, root = resolve_filesystem(folder)
        for file_name, file_rows in groupby(
            chain.from_iterable(map(rows_of, batches)), itemgetter(0)
        ):
            with fs.open_input_file(f"{root}/{file_name}") as stream:
                reader = SeekableReader(stream)
                for frame_number, frame_rows in groupby(file_rows, itemgetter(1)):
                    frame = reader.frame(frame_number)
                    yield rows_to_columns(
                        parse_page(frame[offset : offset + length])
                        for _, _, offset, length in frame_rows
                    )

    # Set the partition count explicitly so AQE does not coalesce: index rows are small but expensive to process.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    locations = index.select("file", "frame", "offset", "length")
    partitioned = locations.repartition(
        num_partitions, "file", F.expr(f"frame div {_FRAMES_PER_READ}")
    )
    return map_partitions(
        partitioned.sortWithinPartitions(*locations.columns),
        read_partition,
        RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response in ``records``, and add ``response_page_id``."""
    records = materialize(records)
    revisits = records.filter("refers_to IS NOT NULL").drop(*columns)
    responses = records.filter("refers_to IS NULL")
    targets = responses.selectExpr(
        "record_id AS refers_to", "page_id AS response_page_id", *columns
    )
    referenced = targets.join(
        revisits.select("refers_to").distinct(), "refers_to"
    ).dropDuplicates(["refers_to"])
    resolved = lookup(revisits, materialize(referenced), ["refers_to"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def find_record(bundle_file: pa.NativeFile, warc_id: str) -> Record | None:
    """Look up a record by id using the bundle's embedded index instead of the archive index."""
    reader = SeekableReader(bundle_file)
    if (location := json.loads(reader.attachment()).get(warc_id)) is None:
        return None
    frame_number, offset, length = location
    return parse_page(reader.frame(frame_number)[offset : offset + length])


def _with_revisit_targets(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Return pages with their payload in ``text`` or, for duplicates, the id of the ``original`` page."""
    payloads = pages.select(
        F.col("page_id").cast("long"), whole_text("url"), whole_text("html")
    )
    hashed = payloads.withColumns(
        {"digest": F.sha2("html", 256), "size": F.octet_length("html")}
    )
    duplicates = (
        hashed.filter(F.col("size") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = sparse_lookup(
        repartition_for_parallelism(hashed),
        materialize(duplicates.drop("copies")),
        ["digest"],
        "left",
    )
    return joined.withColumn(
        "original", F.expr("IF(first <=> page_id, NULL, first)")
    ).selectExpr(
        "page_id",
        "url",
        "digest",
        "size",
        "original",
        "binary(IF(original IS NULL, html, '')) AS text",
    )
