import base64
import hashlib
import io
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from priceflow.llm.queries import archived_pages
from priceflow.llm.warc import (
    list_archives,
    extract_page_id,
    read_archives,
    write_archives,
)
from priceflow.llm.warc_format import (
    FrameReader,
    WarcError,
    iter_archive_frames,
    format_record,
    parse_record,
    train_dictionary,
)
from tests.llm.corpus import (
    generate_text,
    read_rows,
    with_clashing_columns,
    write_tables,
)
from tests.support import collect_sorted_rows, get_sample_dir

HEADER_FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2025-06-30T00:00:00Z",
    "WARC-Target-URI": "https://example.org/",
}
RECORD = format_record(HEADER_FIELDS, b"hello")


def sha1(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


# These records are intentionally malformed.
@pytest.mark.parametrize(
    ("old", "new", "fault"),
    [
        (b"WARC/1.1", b"HTTP/1.1", "no WARC header"),
        (b"WARC-Date: ", b"WARC-Date ", "no field"),
        (b"WARC-Record-ID", b"Other", "lacks warc-record-id"),
        (b"2025-06-30T", b"30 June ", "date"),
        (b"Content-Length: 5", b"Content-Length: 4", "length"),
        (b"hello\r\n\r\n", b"hello", "length"),
        (b"hello", b"jello", "block doesn't match"),
        (
            b"WARC-Block-Digest: sha1:",
            b"WARC-Payload-Digest: sha1:A",
            "payload doesn't match",
        ),
    ],
)
def test_rejects_malformed_records(old, new, fault):
    assert parse_record(RECORD)[2] == b"hello"
    with pytest.raises(WarcError, match=fault):
        parse_record(RECORD.replace(old, new))


def test_reads_archives_with_compressed_uncompressed_or_no_dictionary():
    dictionary = train_dictionary([RECORD], 4096)
    compressed_dict_frame, *frames = iter_archive_frames([RECORD] * 2, dictionary, 3)
    raw_dict_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    )
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    assert compressed_dict_frame.startswith(b"\x5d\x2a\x4d\x18")
    for archive in (
        [compressed_dict_frame, *frames],
        [raw_dict_frame, frames[0], extension_frame, frames[1]],
        [zstandard.compress(RECORD)] * 2,
    ):
        assert list(FrameReader(io.BytesIO(b"".join(archive)), 1 << 20)) == [RECORD] * 2
    with pytest.raises(WarcError, match="cannot be decoded"):
        list(FrameReader(io.BytesIO(frames[0]), 1 << 20))


def test_corrupt_records_raise_in_strict_mode_and_are_reported_otherwise(
    spark, tmp_path
):
    # Intentionally corrupt the second record and truncate the archive.
    frames = [
        zstandard.compress(record)
        for record in (RECORD, RECORD.replace(b"hello", b"hi"), RECORD, RECORD)
    ]
    (tmp_path / "cut off.warc.zst").write_bytes(b"".join(frames)[:-5])
    archives = list_archives(spark, str(tmp_path))
    actual = collect_sorted_rows(
        read_archives(archives, strict=False), "offset", "payload", "error IS NULL"
    )
    offsets = [sum(map(len, frames[:count])) for count in range(4)]
    assert actual == list(zip(offsets, [b"hello", None] * 2, [True, False] * 2))
    with pytest.raises(PythonException, match="stated length"):
        read_archives(archives).collect()


def test_reads_archives_from_content_column(spark, tmp_path):
    (tmp_path / "two.warc.zst").write_bytes(
        b"".join(iter_archive_frames([RECORD] * 2, train_dictionary([RECORD], 4096), 3))
    )
    archives = list_archives(spark, str(tmp_path)).selectExpr(
        "'unknown://host/two' AS path", "content"
    )
    edge_case_df = spark.createDataFrame(
        [("unknown://host/null", None), ("unknown://host/empty", b""), (None, b"x")]
    )
    records = read_archives(archives.union(edge_case_df), content_column="content")
    assert (
        collect_sorted_rows(records, "path", "payload")
        == [("unknown://host/two", b"hello")] * 2
    )


def test_edge_case_pages_round_trip_with_archive_rollover(spark, tmp_path):
    rows = [
        (1, None, None),
        (2, "a b\r\nWARC-Type: x", ""),
        (-3, "é", "\r\n\r\nWARC/1.1\r\n"),
    ]
    rows += [(4, "", generate_text(1, 400_000))]
    rows += [
        (5, "u", "copy"),
        (5, "u", "copy"),
        (6, "v", "copy"),
        (6, "v", "copy"),
        (6, "w", "other"),
    ]
    pages = spark.createDataFrame(
        [*rows, (None, "u", "x")], "page_id bigint, url string, html string"
    )
    output_dir = str(tmp_path / "my out")
    archives = write_archives(
        with_clashing_columns(pages), output_dir, revisit_min_bytes=1, archive_bytes=1
    )
    assert collect_sorted_rows(archives, "records") == [(1,)] * len(rows)
    records = read_archives(archives).withColumns(
        {"page_id": extract_page_id("record_id"), "to": extract_page_id("refers_to")}
    )
    assert collect_sorted_rows(
        records, "page_id", "target_uri", "string(payload)", "to"
    ) == [
        (*rows[2], None),
        (1, "about:blank", "", None),
        (2, "a%20b%0D%0AWARC-Type:%20x", "", None),
        (4, "about:blank", rows[3][2], None),
        *[(5, "u", "copy", None)] * 2,
        *[(6, "v", "", 5)] * 2,
        (6, "w", "other", None),
    ]
    with pytest.raises(FileExistsError):
        write_archives(pages, output_dir)


def test_sample_pages_and_duplicates_round_trip(spark, tmp_path):
    htmls = [row["html"] for row in read_rows(get_sample_dir("sf0.01"), "pages")]
    htmls += [None, "", *[htmls[7]] * 120]
    data_dir = write_tables(
        tmp_path, pages=[(page_id, "u", html) for page_id, html in enumerate(htmls)]
    )
    first_ids = [
        [candidate or "" for candidate in htmls].index(html or "") for html in htmls
    ]
    types_and_refs = [
        ("revisit", first_id) if first_id < page_id else ("response", None)
        for page_id, first_id in enumerate(first_ids)
    ]
    assert collect_sorted_rows(archived_pages(spark, data_dir)) == [
        (page_id, len((html or "").encode()), sha1(html), *types_and_refs[page_id])
        for page_id, html in enumerate(htmls)
    ]
