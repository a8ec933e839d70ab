"""Test WARC archives with round trips, a standard decoder and reference SQL. All pages are synthetic."""

import io
from collections import Counter

import pyarrow as pa
import pytest
import zstandard

from lacuna.llm.queries import archived_pages
from lacuna.llm.seekable import SeekableReader
from lacuna.llm.warc import find_record, read_records, resolve_revisits, write_archive
from lacuna.llm.warc_records import parse_page
from tests.llm.texts import generate_text, with_conflicting_columns
from tests.support import frame, collect_row_counts, run_reference_sql, write_table

PAGE_SCHEMA = "page_id bigint, url string, html string"
EDGE_CASE_PAGES = [
    *[
        (page_id, f"https://example.org/{page_id}", "é" * 50)
        for page_id in (7, 3, 3, 9, 9, None)
    ],
    *[(page_id, "https://example.org/short", "x" * 99) for page_id in (10, 11)],
    *[(None, "https://example.org/nameless", "n" * 200)] * 2,
    (12, None, None),
    (13, "", ""),
    (
        14,
        "https://example.org/ü x\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0😀",
    ),
    (14, "https://example.org/long", generate_text(200_000, "very long")),
]


@pytest.fixture(scope="module")
def bundle(spark, tmp_path_factory):
    """Return the bytes and index of a multi-frame archive file."""
    archive_dir = tmp_path_factory.mktemp("archive")
    pages_df = frame(
        spark,
        PAGE_SCHEMA,
        [
            (page_id, f"https://example.org/{page_id}", generate_text(60, page_id))
            for page_id in range(50)
        ],
    )
    index = (
        write_archive(pages_df.coalesce(1), str(archive_dir), frame_bytes=4000)
        .orderBy("page_id")
        .collect()
    )
    return (archive_dir / index[0].file).read_bytes(), index


def test_edge_case_pages_round_trip(spark, tmp_path, either_layout):
    pages_df = with_conflicting_columns(frame(spark, PAGE_SCHEMA, EDGE_CASE_PAGES))
    index_df = write_archive(pages_df, str(tmp_path), frame_bytes=1000, bundle_bytes=1)
    records_df = resolve_revisits(read_records(index_df, str(tmp_path)), "payload")
    assert collect_row_counts(records_df, "page_id", "payload") == Counter(
        (row[0], (row[2] or "").encode()) for row in EDGE_CASE_PAGES
    )
    assert (
        "https://example.org/%C3%BC%20x%0D%0AWARC-Type:%20forged",
    ) in collect_row_counts(records_df, "url")


def test_standard_zstd_decoder_reads_archive_as_single_warc_file(bundle):
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(bundle[0]), read_across_frames=True)
        .read()
    )
    assert (
        decompressed.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        and decompressed.count(b"WARC-Type: response\r\n") == 50
    )


def test_finds_record_by_id_when_other_frames_are_corrupted(bundle):
    content, index = bundle
    # Deliberately corrupt the first frame.
    corrupted = pa.BufferReader(content[:20] + bytes(50) + content[70:])
    assert 1 < SeekableReader(corrupted).frame_count < len(index)
    assert (
        find_record(corrupted, index[40].record_id).payload
        == generate_text(60, 40).encode()
    )
    assert find_record(corrupted, "urn:uuid:absent") is None
    with pytest.raises(zstandard.ZstdError):
        find_record(corrupted, index[0].record_id)


def test_rejects_corrupted_or_truncated_record(bundle):
    content, (entry, *_) = bundle
    record = SeekableReader(pa.BufferReader(content)).frame(entry.frame)[
        entry.offset :
    ][: entry.length]
    with pytest.raises(ValueError, match="digest"):
        parse_page(record[:-6] + b"??" + record[-4:])
    with pytest.raises(ValueError, match="whole"):
        parse_page(record[:-1])


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["awkward", "empty"])
def test_query_matches_reference_sql(spark, tmp_path, pages):
    write_table(tmp_path / "pages.parquet", PAGE_SCHEMA, pages)
    expected = Counter(
        tuple(vars(row).values()) for row in run_reference_sql(tmp_path, archived_pages)
    )
    assert collect_row_counts(archived_pages(spark, str(tmp_path))) == expected
