"""WARC record serialization, parsing and Zstandard framing.

Per the IIPC specification "Zstandard Compression for WARC Files", an archive may begin with a skippable
frame containing its dictionary, optionally compressed. Each record follows in a separate frame.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

import zstandard

_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_SKIPPABLE_HEADER_FORMAT = "<II"
_MAX_DICTIONARY_BYTES = 1 << 23
_READ_BYTES = 1 << 13

_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_TYPES_WITHOUT_TARGET_URI = ("warcinfo", "metadata")
_FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)")
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_DATE_PATTERN = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
)


class WarcError(ValueError):
    """Raised for a malformed archive or record."""


def compute_labelled_digest(data: bytes) -> str:
    return (
        "sha1:"
        + base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()
    )


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the content length and block digest to its header fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [_VERSIONS[-1], *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join((header.encode(), _BLANK_LINE, block, _BLANK_LINE))


def _check_digest(expected_digest: str | None, data: bytes, part_name: str) -> None:
    algorithm, _, value = (expected_digest or "").partition(":")
    if algorithm.lower() in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm.lower(), data, usedforsecurity=False).digest()
        if value.upper().rstrip("=") not in (
            base64.b32encode(digest).decode().rstrip("="),
            digest.hex().upper(),
        ):
            raise WarcError(f"the {part_name} doesn't match its digest")


def parse_record(record: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """Validate a record and return its fields (keyed by lowercase name), HTTP header (if any) and payload."""
    header, separator, remainder = record.partition(_BLANK_LINE)
    version, *lines = _LINE_FOLD_PATTERN.sub(
        " ", header.decode(errors="replace")
    ).split("\r\n")
    if version not in _VERSIONS or not separator:
        raise WarcError("the record has no WARC header")
    matches = list(map(_FIELD_PATTERN.fullmatch, lines))
    if not all(matches):
        raise WarcError("a header line is no field")
    fields = {match[1].lower(): match[2].strip(" \t") for match in matches}
    required_fields = (
        _MANDATORY_FIELDS
        if fields.get("warc-type") in _TYPES_WITHOUT_TARGET_URI
        else (*_MANDATORY_FIELDS, "warc-target-uri")
    )
    if missing := [name for name in required_fields if not fields.get(name)]:
        raise WarcError(f"the header lacks {', '.join(missing)}")
    if not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise WarcError("the date is not in ISO 8601 form")
    block = remainder.removesuffix(_BLANK_LINE)
    if len(block) == len(remainder) or (
        fields["content-length"].lstrip("0") or "0"
    ) != str(len(block)):
        raise WarcError("the block doesn't have the stated length")
    _check_digest(fields.get("warc-block-digest"), block, "block")

    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http_header, _, payload = (
        block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
    )
    if (
        fields["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & fields.keys()
    ):
        _check_digest(fields.get("warc-payload-digest"), payload, "payload")
    return fields, http_header, payload


def train_dictionary(samples: list[bytes], size: int) -> zstandard.ZstdCompressionDict:
    """Train a compression dictionary, repeating the samples if there are too few for the trainer."""
    return zstandard.train_dictionary(
        size, samples * -(-8 // len(samples)), k=256, d=8, f=18, split_point=1.0
    )


def iter_archive_frames(
    records: Iterable[bytes], dictionary: zstandard.ZstdCompressionDict, level: int
) -> Iterator[bytes]:
    """Yield the dictionary frame, then one frame per record."""
    compressed_dictionary = zstandard.ZstdCompressor(
        level, write_checksum=True
    ).compress(dictionary.as_bytes())
    yield struct.pack(
        _SKIPPABLE_HEADER_FORMAT, _DICTIONARY_MAGIC, len(compressed_dictionary)
    ) + compressed_dictionary
    yield from map(
        zstandard.ZstdCompressor(level, dictionary, write_checksum=True).compress,
        records,
    )


class FrameReader:
    """Streams an archive's decompressed frames one at a time. `offset` is the byte offset of the current frame."""

    def __init__(self, stream: BinaryIO, max_frame_bytes: int):
        self._stream = stream
        self._max_frame_bytes = max_frame_bytes
        self._unread = b""
        self._position = 0
        self.offset = 0

    def _read(self, size: int) -> bytes:
        if len(self._unread) < size:
            self._unread += self._stream.read(size - len(self._unread))
        data, self._unread = self._unread[:size], self._unread[size:]
        self._position += len(data)
        return data

    def _read_exactly(self, size: int) -> bytes:
        data = self._read(size)
        if len(data) < size:
            raise WarcError("the archive ends inside a frame")
        return data

    def _decode(self, decompressor: zstandard.ZstdDecompressor, prefix: bytes) -> bytes:
        decoder = decompressor.decompressobj()
        chunks = []
        size = 0
        while not decoder.eof:
            data = prefix + self._read(_READ_BYTES)
            prefix = b""
            if not data:
                raise WarcError("the archive ends inside a frame")
            chunks.append(decoder.decompress(data))
            size += len(chunks[-1])
            if size > self._max_frame_bytes:
                raise WarcError(
                    f"a record is larger than {self._max_frame_bytes} bytes"
                )
        self._unread = decoder.unused_data + self._unread
        self._position -= len(decoder.unused_data)
        return b"".join(chunks)

    def _load_dictionary(self, size: int) -> zstandard.ZstdDecompressor:
        if size > _MAX_DICTIONARY_BYTES:
            raise WarcError("the dictionary is too large")
        data = self._read_exactly(size)
        if data.startswith(zstandard.FRAME_HEADER):
            if zstandard.frame_content_size(data) > _MAX_DICTIONARY_BYTES:
                raise WarcError("the dictionary is too large")
            data = zstandard.decompress(data, _MAX_DICTIONARY_BYTES)
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(data))

    def __iter__(self) -> Iterator[bytes]:
        decompressor = zstandard.ZstdDecompressor()
        try:
            while first_byte := self._read(1):
                self.offset = self._position - 1
                header = first_byte + self._read_exactly(7)
                magic, size = struct.unpack(_SKIPPABLE_HEADER_FORMAT, header)
                if magic == _DICTIONARY_MAGIC and not self.offset:
                    decompressor = self._load_dictionary(size)
                elif magic in _SKIPPABLE_MAGICS:
                    for bytes_skipped in range(0, size, _READ_BYTES):
                        self._read_exactly(min(_READ_BYTES, size - bytes_skipped))
                else:
                    yield self._decode(decompressor, header)
        except zstandard.ZstdError as error:
            raise WarcError(f"a frame cannot be decoded: {error}") from error
