"""Read legacy ARC web archives (versions 1 and 2).

An ARC file is a sequence of records. Each has a space-delimited header line, a body whose byte
length is given by the last header field, and a trailing line feed. The first record describes the
file and declares the version, which determines the header fields.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame

from shopstrata.llm.tasks import Batches, iter_tuples, map_rows, slice_batches
from shopstrata.operators.frames import project

# Header patterns by version. Old crawlers left spaces in URLs, so the IP address and date delimit the URL.
_COMMON_FIELDS = rb"(?P<url>\w+:.*?) (?P<ip_address>[0-9a-fA-F.:-]+) (?P<date>\d{12}(?:\d\d)?) (?P<mime_type>\S+)"
_VERSION_2_FIELDS = (
    rb" (?P<result_code>\S+) (?P<checksum>\S+) (?P<location>\S+) \d+ \S+"
)
_LENGTH = rb" (?P<length>\d{1,18})\r?\n"
HEADER_LINES = {
    1: re.compile(_COMMON_FIELDS + _LENGTH),
    2: re.compile(_COMMON_FIELDS + _VERSION_2_FIELDS + _LENGTH),
}
_VERSION_PREFIXES = {b"1 ": 1, b"2 ": 2}
_HTTP_HEADERS = re.compile(rb"HTTP/\d.*?\n\r?\n", re.DOTALL)
_GZIP_MAGIC = b"\x1f\x8b"
_INFLATE_BYTES = 1 << 12
_READ_BYTES = 1 << 20

_FIELDS = (
    "url",
    "ip_address",
    "date",
    "mime_type",
    "result_code",
    "checksum",
    "location",
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "version": pa.int32(),
        **dict.fromkeys(_FIELDS, pa.string()),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def opened(content: bytes) -> BinaryIO:
    """Open content as a binary stream, decompressing it if it is gzipped (including multi-member gzip)."""
    buffer = io.BytesIO(content)
    return gzip.GzipFile(fileobj=buffer) if content.startswith(_GZIP_MAGIC) else buffer


def read_block(file: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot trigger a huge allocation."""
    chunks = []
    while length > 0 and (chunk := file.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _valid_prefix_length(content: bytes) -> int:
    """Return the offset of the first corrupt or truncated gzip member, or the full length if there is none."""
    valid_length = 0 if content.startswith(_GZIP_MAGIC) else len(content)
    while valid_length < len(content):
        decompressor = zlib.decompressobj(wbits=31)
        offset = valid_length
        try:
            while not decompressor.eof and offset < len(content):
                decompressor.decompress(content[offset : offset + _INFLATE_BYTES])
                offset = min(offset + _INFLATE_BYTES, len(content))
        except zlib.error:
            break
        if not decompressor.eof:
            break
        valid_length = offset - len(decompressor.unused_data)
    return valid_length


def _decode_header_field(field: bytes | None) -> str | None:
    """Decode a header field, percent-encoding spaces, control and non-ASCII bytes. A dash becomes null."""
    if field in (None, b"-"):
        return None
    return re.sub(rb"[^!-~]", lambda match: b"%%%02X" % match[0][0], field).decode()


def parse_arc(content: bytes) -> Iterator[tuple]:
    """Yield the records of one ARC file, without its path. Every non-separator byte belongs to a record."""
    valid_length = _valid_prefix_length(content)
    file, offset, version, skipped = opened(content[:valid_length]), 0, 1, bytearray()

    def make_unreadable_record(payload: bytes) -> tuple:
        return (
            offset,
            version,
            *[None] * len(_FIELDS),
            b"",
            bytes(payload),
            "unreadable",
        )

    while line := file.readline():
        if line.startswith(b"filedesc:"):
            version_prefix = file.read(2)
            file.seek(-len(version_prefix), io.SEEK_CUR)
            version = _VERSION_PREFIXES.get(version_prefix, version)
        if not (header := HEADER_LINES[version].match(line)):
            skipped += line
            continue
        if skipped.strip():
            yield make_unreadable_record(skipped)
        offset, skipped = offset + len(skipped), bytearray()
        block = read_block(file, int(header["length"]))
        http_match = _HTTP_HEADERS.match(block)
        http_end, fields = http_match.end() if http_match else 0, header.groupdict()
        problem = "truncated" if len(block) < int(header["length"]) else None
        yield offset, version, *(
            _decode_header_field(fields.get(name)) for name in _FIELDS
        ), block[:http_end], block[http_end:], problem
        offset += len(line) + len(block)
    if skipped.strip():
        yield make_unreadable_record(skipped)
    offset += len(skipped)
    if valid_length < len(content):
        yield make_unreadable_record(content[valid_length:])


def _parse_files(batches: Batches) -> Iterator[tuple]:
    for batch in slice_batches(batches, "content"):
        for path, content in iter_tuples(batch, "path", "content"):
            yield from ((path, *record) for record in parse_arc(content))


def select_file_contents(archives: DataFrame) -> DataFrame:
    """Select ``path`` and ``content``, replacing nulls with empty values."""
    return project(
        archives, path="coalesce(path, '')", content="coalesce(content, X'')"
    )


def read_arc(archives: DataFrame) -> DataFrame:
    """Parse ARC records from a DataFrame with ``binaryFile``-style ``path`` and ``content`` columns.

    Files may be uncompressed or gzipped. Each record contains ``path``, its uncompressed ``offset``,
    ``version``, the header fields, and the body split into ``http_headers`` and ``payload``.
    ``problem`` is ``truncated`` if the file ends early, or ``unreadable`` for bytes with no valid
    header line. Null or empty files produce no records, duplicate rows produce duplicate records,
    and other columns are ignored. Each task holds one file in memory at a time and decompresses
    it record by record.
    """
    return map_rows(select_file_contents(archives), _parse_files, _RECORD_SCHEMA)
