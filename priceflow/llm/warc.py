"""Read and write Zstandard-compressed WARC archives.

Tasks stream files through PyArrow, so archives can be any size and stored on any file system that PyArrow supports and
all executors can access. For file systems that only Spark supports, Spark can pass whole files to the reader instead.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from priceflow.llm.texts import (
    DOC_KEY,
    as_bytes,
    split_batches_by_bytes,
    key_columns,
    get_shuffle_partitions,
)
from priceflow.llm.warc_format import (
    FrameReader,
    WarcError,
    iter_archive_frames,
    format_record,
    compute_labelled_digest,
    parse_record,
    train_dictionary,
)
from priceflow.operators.joins import join_lookup
from priceflow.sources import files
from priceflow.sources.scratch import materialize

SUFFIX = ".warc.zst"

_BATCH_BYTES = 1 << 22
_DICTIONARY_BYTES = 1 << 15
_SAMPLES, _SAMPLE_BYTES = 128, 1 << 13
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "target_uri": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id written by `write_archives`. Other record ids return null."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")


def _format_target_uri(url: str | None) -> str:
    return _INVALID_HEADER_CHARS.sub(
        lambda match: quote(match[0]), url or "about:blank"
    )


def _build_page_record(page: dict, date: str) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:page:{page['doc_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Payload-Digest": compute_labelled_digest(page["body"]),
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(page["body"])
    if not page["original"]:
        return format_record(fields, http_header + page["body"])
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<urn:page:{page['original']['doc_id']}>",
        "WARC-Refers-To-Target-URI": _format_target_uri(page["original"]["url"]),
        "WARC-Refers-To-Date": date,
    }
    return format_record(fields | revisit_fields, http_header)


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages that duplicate the payload of a page with a lower id. The lowest-id page is their `original`."""
    digests = pages.where(F.length("body") >= min_bytes).select(
        *DOC_KEY, "url", F.sha2("body", 256).alias("digest")
    )
    digests = materialize(digests)
    originals = digests.groupBy("digest").agg(
        F.min(F.struct("doc_id", "url")).alias("original"), F.count("*").alias("n")
    )
    duplicates = join_lookup(digests, originals.where("n > 1"), ["digest"], "inner")
    return (
        duplicates.where("doc_id != original.doc_id")
        .select(*DOC_KEY, "original")
        .distinct()
    )


def _write_partition(
    records: Iterator[bytes], folder: str, archive_bytes: int, level: int
) -> Iterator[dict]:
    """Write each archive to a temporary file and rename it once complete. Task retries reuse the same final names."""
    file_system, root = FileSystem.from_uri(folder)
    sample_records = list(islice(records, _SAMPLES))
    if not sample_records:
        return
    dictionary = train_dictionary(
        [record[:_SAMPLE_BYTES] for record in sample_records], _DICTIONARY_BYTES
    )
    file_system.create_dir(root)
    records = chain(sample_records, records)
    for archive_index, first_record in enumerate(records):
        file_name = (
            f"part-{TaskContext.get().partitionId():05}-{archive_index:05}{SUFFIX}"
        )
        temp_path = f"{root}/_{uuid.uuid4().hex}.unfinished"
        size = 0
        num_frames = 0
        with file_system.open_output_stream(temp_path, None, _BATCH_BYTES) as stream:
            for frame in iter_archive_frames(
                chain([first_record], records), dictionary, level
            ):
                size, num_frames = size + stream.write(frame), num_frames + 1
                if size >= archive_bytes and num_frames > 1:
                    break
        file_system.move(temp_path, f"{root}/{file_name}")
        yield {
            "path": f"{folder}/{file_name}",
            "records": num_frames - 1,
            "bytes": size,
        }


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    captured_at: datetime | None = None,
    revisit_min_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    level: int = 3,
) -> DataFrame:
    """Write one record per page to a new folder, and return each archive's `path`, `records` and `bytes`.

    Payloads of at least `revisit_min_bytes` are deduplicated: the page with the lowest id gets a response record, and
    the others get revisit records that refer to it and have no payload. `captured_at` defaults to the current time.

    Null payloads are written as empty. Null or empty URLs become `about:blank`, and spaces and control characters in
    URLs are percent-encoded. Duplicate rows each get a record, all of the same type. Rows with a null id are skipped,
    other columns are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    folder_uri = files.qualify_path(spark, folder).rstrip("/")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_page_record(page, date)
            for batch in split_batches_by_bytes(batches, _BATCH_BYTES)
            for page in batch.to_pylist()
        )
        for archive in _write_partition(records, folder_uri, archive_bytes, level):
            yield pa.RecordBatch.from_pylist([archive])

    docs = pages.where(F.col(id_column).isNotNull()).select(
        *key_columns(id_column, payload_column),
        F.make_valid_utf8(url_column).alias("url"),
        as_bytes(payload_column).alias("body"),
    )
    partitioned = docs.repartition(get_shuffle_partitions(docs), *DOC_KEY).join(
        _find_revisits(docs, revisit_min_bytes), DOC_KEY, "left"
    )
    return materialize(
        partitioned.sortWithinPartitions(DOC_KEY).mapInArrow(
            write, "path string, records bigint, bytes bigint"
        )
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the archives in a folder, with their `path` (a URI) and lazily read `content`."""
    options = {"pathGlobFilter": f"*{SUFFIX}", "recursiveFileLookup": "true"}
    return spark.read.load(folder, "binaryFile", **options).selectExpr(
        "_metadata.file_path AS path", "content"
    )


def _open_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, BinaryIO]]:
    """Yield each archive's path and a stream over its `content`, or over its file if that column is absent."""
    for batch in batches:
        for row_index, path in enumerate(batch["path"].to_pylist()):
            if "content" in batch.column_names:
                stream = pa.BufferReader(batch["content"][row_index].as_buffer())
            else:
                file_system, fs_path = FileSystem.from_uri(path)
                stream = file_system.open_input_stream(fs_path, None, _BATCH_BYTES)
            with stream:
                yield path, stream


def _read_archive_rows(
    path: str, stream: BinaryIO, max_record_bytes: int
) -> Iterator[dict]:
    reader = FrameReader(stream, max_record_bytes)
    try:
        for record in reader:
            try:
                fields, http_header, payload = parse_record(record)
            except WarcError as error:
                yield {"path": path, "offset": reader.offset, "error": str(error)}
                continue
            row = {
                "path": path,
                "offset": reader.offset,
                "http_head": http_header.decode("latin-1"),
            }
            yield row | {
                column: fields.get(name) for column, name in _FIELD_COLUMNS.items()
            } | {"payload": payload}
    except WarcError as error:
        yield {"path": path, "offset": reader.offset, "error": str(error)}


def read_archives(
    archives: DataFrame,
    *,
    content_column: str | None = None,
    strict: bool = True,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Read the archives in the `path` column into records: main fields, `http_head`, `payload` and frame `offset`.

    Frame checksums, mandatory fields, lengths and digests are all validated. With `strict`, any error fails the job.
    Otherwise it produces a row with `error` set: an invalid record is skipped, and a corrupt frame causes the rest of
    its archive to be skipped.

    If `content_column` is set (see `list_archives`), bytes are read from that column and no file is opened. This works
    on any file system Spark can read, but tasks then hold whole archives in memory, and each must be under 2 GB.

    Null paths are ignored, duplicate paths are read once per row, and empty files or null content yield no records.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for path, stream in _open_archives(batches):
            for row in _read_archive_rows(path, stream, max_record_bytes):
                if strict and "error" in row:
                    raise WarcError("{path}, at byte {offset}: {error}".format(**row))
                rows.append(row)
                size += len(row.get("payload", b"")) + 1024
                if size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    archives_with_path = archives.where("path IS NOT NULL")
    if content_column:
        sources = archives_with_path.select(
            "path", as_bytes(content_column).alias("content")
        )
    else:
        sources = archives_with_path.select("path").repartition(
            get_shuffle_partitions(archives)
        )
    return sources.mapInArrow(read, from_arrow_schema(_RECORD_SCHEMA))
