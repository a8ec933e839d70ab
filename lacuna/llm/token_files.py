"""Read and write a tokenized corpus as files of patched frame-of-reference (PFOR) blocks.

Each file contains the encoded blocks, an index of their byte offsets, a document table, and a trailer
with the section sizes. This allows any range of token ids to be read without decoding the whole file.
The folder's ``manifest`` is a Parquet table listing each file and its token offset in the corpus.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lacuna.llm.arrays import sizes_to_offsets, slice_by_size
from lacuna.llm.batches import split_batches, estimate_task_count, map_partitions
from lacuna.llm.documents import document_id, whole_text
from lacuna.llm.patched_blocks import BLOCK_VALUES, decode_blocks, encode_blocks
from lacuna.llm.tokenizer import (
    ENCODER_BATCH_BYTES,
    TOKEN_ID_DTYPE,
    Encoder,
    Vocabulary,
    id_column,
)
from lacuna.storage.filesystem import FileSystem, create_shared_folder
from lacuna.storage.task_files import resolve_filesystem

_MAGIC = b"PFORIDS1"
_TRAILER_FORMAT = "<qq8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<i8")]
)
_BLOCK_START_DTYPE = np.dtype("<i8")
_TOKENS_PER_READ = 1 << 19


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    percentile: float = 90,
    tokens_per_file: int = 1 << 24,
) -> DataFrame:
    """Tokenize the documents, write them to a new ``folder`` in ascending ``doc_id`` order, and return the manifest.

    Each block's bit width fits ``percentile`` percent of its token ids. The writer rolls over to a new file
    shortly after reaching ``tokens_per_file`` tokens, but never splits a document across files. Each task
    attempt writes unique file names, and the manifest lists only the files from successful attempts.

    Null or empty text is encoded as just the end-of-document token. Every row is written as a document:
    null ids sort first, and duplicate ids are ordered by text hash. Empty input produces no token files.
    Other columns are ignored.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    folder = create_shared_folder(docs.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        fs, root = resolve_filesystem(folder)
        encoder = Encoder(vocabulary)
        partition_id = TaskContext.get().partitionId()
        encoded_batches = (
            (batch["doc_id"], *encoder.encode(batch["text"]))
            for batch in split_batches(batches, ENCODER_BATCH_BYTES)
        )
        for file_index, first_batch in enumerate(encoded_batches):
            file_name = f"tokens-{partition_id:07d}-{file_index:05d}-{uuid.uuid4().hex[:12]}.pfor"
            with fs.open_output_stream(f"{root}/{file_name}") as stream:
                writer = TokenFileWriter(stream, percentile)
                for encoded_batch in chain([first_batch], encoded_batches):
                    writer.add(*encoded_batch)
                    if writer.n_tokens >= tokens_per_file:
                        break
                writer.finish()
                file_size = stream.tell()
            yield [[file_name], [writer.n_tokens], [file_size]]

    # The row number avoids skew by letting many identical rows be split across range partitions.
    sort_columns = ["doc_id", "text_hash", "row_number"]
    texts_df = docs.select(document_id(), whole_text())
    keyed_df = texts_df.withColumns(
        {"text_hash": F.xxhash64("text"), "row_number": F.monotonically_increasing_id()}
    )
    sorted_df = keyed_df.repartitionByRange(
        estimate_task_count(docs), *sort_columns
    ).sortWithinPartitions(*sort_columns)
    files_df = map_partitions(
        sorted_df.select(*texts_df.columns),
        write_partition,
        "file string, n_tokens long, n_bytes long",
    )
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("file"))
    files_df.withColumn("start", cumulative_tokens - F.col("n_tokens")).write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: one row per ``file``, with its ``n_tokens``, ``n_bytes`` and ``start`` token offset."""
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of packed little-endian unsigned 32-bit integers.
    """
    folder = FileSystem(spark, folder).qualified(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        fs, root = resolve_filesystem(folder)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as stream:
                reader = TokenFile(stream)
                for chunk in slice_by_size(
                    reader.documents["n_tokens"], _TOKENS_PER_READ
                ):
                    documents, offsets = (
                        reader.documents[chunk],
                        reader.offsets[chunk.start : chunk.stop + 1],
                    )
                    doc_ids = pa.array(
                        documents["doc_id"].copy(), mask=documents["id_is_null"].copy()
                    )
                    token_ids = id_column(
                        reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    yield [
                        doc_ids,
                        entry["start"] + offsets[:-1],
                        np.diff(offsets),
                        token_ids,
                    ]

    manifest_df = read_manifest(spark, folder)
    repartitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return map_partitions(
        repartitioned_df,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


class TokenFileWriter:
    """Appends documents to a token file, buffering only the token ids that do not yet fill a block."""

    def __init__(self, stream: pa.NativeFile, percentile: float):
        self.n_tokens = 0
        self._stream = stream
        self._percentile = percentile
        self._pending = np.empty(0, TOKEN_ID_DTYPE)
        self._block_sizes: list[np.ndarray] = []
        self._documents: list[np.ndarray] = []

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray
    ) -> None:
        columns = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
            token_counts,
        ]
        self._documents.append(np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE))
        self.n_tokens += len(token_ids)
        buffered_ids = np.concatenate([self._pending, token_ids])
        full_blocks, self._pending = np.split(
            buffered_ids, [len(buffered_ids) // BLOCK_VALUES * BLOCK_VALUES]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        self._write_blocks(
            np.pad(self._pending, (0, -len(self._pending) % BLOCK_VALUES), mode="edge")
        )
        block_offsets = sizes_to_offsets(np.concatenate(self._block_sizes)).astype(
            _BLOCK_START_DTYPE
        )
        documents = np.concatenate(self._documents)
        trailer = struct.pack(
            _TRAILER_FORMAT, len(block_offsets), len(documents), _MAGIC
        )
        self._stream.write(block_offsets.tobytes() + documents.tobytes() + trailer)

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        if len(token_ids):
            data, block_sizes = encode_blocks(token_ids, self._percentile)
            self._stream.write(data)
            self._block_sizes.append(block_sizes)


class TokenFile:
    """Random-access reader for a token file. ``documents[i]`` spans tokens ``[offsets[i], offsets[i + 1])``."""

    def __init__(self, stream: pa.NativeFile):
        trailer_offset = stream.size() - _TRAILER_BYTES
        offset_count, document_count, magic = struct.unpack(
            _TRAILER_FORMAT, stream.read_at(_TRAILER_BYTES, trailer_offset)
        )
        if magic != _MAGIC:
            raise ValueError("not a token file, or one that was cut short")
        index_bytes = offset_count * _BLOCK_START_DTYPE.itemsize
        footer_bytes = index_bytes + document_count * _DOCUMENT_DTYPE.itemsize
        footer = stream.read_at(footer_bytes, trailer_offset - footer_bytes)
        self._stream = stream
        self._block_starts = np.frombuffer(footer, _BLOCK_START_DTYPE, offset_count)
        self.documents = np.frombuffer(
            footer, _DOCUMENT_DTYPE, document_count, index_bytes
        )
        self.offsets = sizes_to_offsets(self.documents["n_tokens"])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``, fetching only the blocks that contain them."""
        if not 0 <= start < stop <= self.offsets[-1]:
            raise IndexError(
                f"no ids from {start} to {stop} in a file of {self.offsets[-1]}"
            )
        block_offsets = self._block_starts[
            start // BLOCK_VALUES : -(-stop // BLOCK_VALUES) + 1
        ]
        data = self._stream.read_at(
            int(block_offsets[-1] - block_offsets[0]), int(block_offsets[0])
        )
        return decode_blocks(data, block_offsets[:-1] - block_offsets[0])[
            start % BLOCK_VALUES :
        ][: stop - start]
