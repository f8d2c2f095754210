"""Convert ARC archives to WARC 1.1 (ISO 28500), and read WARC files.

ARC has no record ids, types or digests and uses a different date format, so these fields are derived.
Record ids depend only on the source, so converting an archive again produces the same records.
"""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shopstrata.files import Folder
from shopstrata.functions.sql import literal
from shopstrata.llm.arc import opened, read_arc, read_block, select_file_contents
from shopstrata.llm.tasks import Batches, iter_tuples, map_rows, slice_batches
from shopstrata.operators.frames import derive, project, summarize
from shopstrata.operators.joins import lookup_join
from shopstrata.runtime import ScratchSpace, materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_GZIP_LEVEL = 6
_VERSION_LINE = re.compile(rb"\s*WARC/\d\.\d+\r\n")
_HTTP_HEADERS = re.compile(rb".*?\n\r?\n", re.DOTALL)

# Maps column names to header fields. ARC fields with no WARC equivalent use an "ARC-" prefix.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "content_type": "Content-Type",
    "block_digest": "WARC-Block-Digest",
    "payload_digest": "WARC-Payload-Digest",
    "truncated": "WARC-Truncated",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "source": "ARC-Source",
    "mime_type": "ARC-Content-Type",
    "result_code": "ARC-Result-Code",
    "checksum": "ARC-Checksum",
    "location": "ARC-Location",
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("path", *HEADER_FIELDS), pa.string()),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
    }
)
_FILE_SUMMARY_SCHEMA = pa.schema(
    {"name": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)


def _with_warc_headers(records: DataFrame) -> DataFrame:
    """Add WARC header columns, such as record id, date, type and content type, to ARC records."""
    enriched = derive(
        records,
        name="sha1(concat_ws(' ', path, offset, url, date, crc32(http_headers), crc32(payload)))",
        record_type="""CASE WHEN problem = 'unreadable' THEN 'metadata'
            WHEN startswith(url, 'filedesc:') THEN 'warcinfo'
            WHEN length(http_headers) > 0 OR startswith(url, 'dns:') THEN 'response' ELSE 'resource' END""",
        captured="try_make_timestamp_ntz(left(date, 4), substr(date, 5, 2), substr(date, 7, 2),"
        " substr(date, 9, 2), substr(date, 11, 2), substr(date || '00', 13, 2))",
    )
    # Format the hash as a name-based UUID, setting the digits for version 5 and the standard variant.
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return derive(
        enriched,
        record_id=f"regexp_replace(name, '{uuid_pattern}', '<urn:uuid:$1-$2-5$3-8$4-$5>')",
        date=f"coalesce(replace(string(captured), ' ', 'T') || 'Z', '{_UNKNOWN_DATE}')",
        url="IF(record_type = 'warcinfo', NULL, url)",
        ip_address="IF(record_type = 'warcinfo', NULL, nullif(ip_address, '0.0.0.0'))",
        content_type="""IF(length(http_headers) > 0, 'application/http;msgtype=response',
            coalesce(nullif(mime_type, 'no-type'), 'application/octet-stream'))""",
        truncated="IF(problem = 'truncated', 'unspecified', NULL)",
        source="concat(url_encode(path), '#', offset)",
    ).drop("name", "captured")


def _find_revisits(
    records: DataFrame, min_bytes: int, order_by: str, scratch: ScratchSpace
) -> DataFrame:
    """Find responses with a duplicate payload and the ``original`` record each one refers to.

    Payloads are compared by SHA-256, since web crawls can contain files with SHA-1 collisions.
    """
    responses = records.filter(
        f"record_type = 'response' AND problem IS NULL AND length(payload) >= {min_bytes}"
    )
    capture_expr = f"struct({order_by} AS precedence, record_id, url, date)"
    captures = scratch.keep(
        project(
            responses,
            "record_id",
            content="unhex(sha2(payload, 256))",
            capture=capture_expr,
        )
    )
    groups = summarize(
        captures, ["content"], original="min(capture)", copies="count(*)"
    ).filter("copies > 1")
    duplicates = lookup_join(captures, groups, "content", "inner").filter(
        "record_id <> original.record_id"
    )
    return duplicates.select("record_id", "original").distinct()


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _serialize_record(record: dict) -> bytes:
    """Serialize a record as a separate gzip member, so that readers can seek to any record."""
    block = record["http_headers"] + (
        b"" if record["record_type"] == "revisit" else record["payload"]
    )
    record["block_digest"] = _digest(block)
    if record["record_type"] not in ("warcinfo", "metadata"):
        record["payload_digest"] = _digest(record["payload"])
    fields = [
        f"{field}: {record[name]}"
        for name, field in HEADER_FIELDS.items()
        if record.get(name)
    ]
    header = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}", "", ""])
    return gzip.compress(header.encode() + block + b"\r\n\r\n", _GZIP_LEVEL, mtime=0)


def _write_files(folder_uri: str, max_bytes: int, batches: Batches) -> Iterator[tuple]:
    """Write a sorted partition. File names and contents are deterministic, so task retries are idempotent."""
    rows = (
        row for batch in slice_batches(batches, "payload") for row in batch.to_pylist()
    )
    members = (
        _serialize_record(next(duplicates))
        for _, duplicates in groupby(rows, itemgetter("record_id"))
    )
    for file_index, first_member in zip(count(), members):
        fs, folder = FileSystem.from_uri(folder_uri)
        file_name = f"part-{TaskContext.get().partitionId():06}-{file_index:04}.warc.gz"
        temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
            n_records = n_bytes = 0
            for member in chain([first_member], members):
                n_records, n_bytes = n_records + 1, n_bytes + file.write(member)
                if n_bytes >= max_bytes:
                    break
        fs.move(temp_path, f"{folder}/{file_name}")
        yield file_name, n_records, n_bytes


def convert_to_warc(
    archives: DataFrame,
    out_dir: str,
    min_revisit_bytes: int = 1000,
    dedup_order_by: str = "date",
    max_file_bytes: int = 32 << 20,
) -> DataFrame:
    """Write the records of ARC files (see ``read_arc``) as ``*.warc.gz`` into a new folder.

    Returns each file's ``name``, ``n_records`` and ``n_bytes``. File descriptions map to ``warcinfo``,
    HTTP and DNS captures to ``response``, other captures to ``resource``, and unreadable bytes to
    ``metadata``. Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    the first by the SQL expression ``dedup_order_by``, then by record id, is kept, and the rest become
    ``revisit`` records with only their HTTP headers. Invalid dates default to the Unix epoch.

    Duplicate rows are converted once, null or empty files are skipped, and other columns are ignored.
    If there are no records, the folder is left empty. Records are partitioned by record id to avoid
    skew from large archives or frequent payloads.
    """
    folder = Folder(archives.sparkSession, out_dir)
    if folder.exists():
        raise FileExistsError(f"{out_dir} exists already")
    folder.create()
    records = _with_warc_headers(read_arc(archives))
    with ScratchSpace(archives.sparkSession) as scratch:
        revisits = _find_revisits(records, min_revisit_bytes, dedup_order_by, scratch)
        output_df = derive(
            records.repartition("record_id").join(revisits, "record_id", "left"),
            record_type="IF(original IS NULL, record_type, 'revisit')",
            profile=f"IF(original IS NULL, NULL, {literal(_REVISIT_PROFILE)})",
            refers_to="original.record_id",
            refers_to_url="original.url",
            refers_to_date="original.date",
        )
        output_df = output_df.select(
            *(name for name in _RECORD_SCHEMA.names if name in output_df.columns)
        )
        write_partition = partial(_write_files, folder.uri, max_file_bytes)
        return materialize(
            map_rows(
                output_df.sortWithinPartitions("record_id"),
                write_partition,
                _FILE_SUMMARY_SCHEMA,
            )
        )


def _read_record(file: BinaryIO) -> tuple:
    """Read a record's header fields, HTTP headers and payload. Its version line must already be consumed."""
    header = bytearray()
    while (line := file.readline()) != b"\r\n":
        if not line:
            raise ValueError("its header has no end")
        header += line
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("content-length", 0))
    expected_digest = fields.get("warc-block-digest", "")
    block = read_block(file, length)
    if (
        len(block) != length
        or re.fullmatch("sha1:[A-Z2-7]{32}", expected_digest)
        and expected_digest != _digest(block)
    ):
        raise ValueError("its block differs from the declared length or digest")
    http_match = fields.get("content-type", "").startswith(
        "application/http"
    ) and _HTTP_HEADERS.match(block)
    payload_start = http_match.end() if http_match else 0
    return (
        *(fields.get(name.lower()) for name in HEADER_FIELDS.values()),
        block[:payload_start],
        block[payload_start:],
    )


def parse_warc(path: str, content: bytes) -> Iterator[tuple]:
    """Yield the records of one WARC file. Raises ``ValueError`` on invalid framing or a block SHA-1 mismatch."""
    file, record_number = opened(content), 1
    try:
        for line in filter(bytes.strip, file):
            if not _VERSION_LINE.fullmatch(line):
                raise ValueError("it has no version line")
            yield path, *_read_record(file)
            record_number += 1
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(
            f"{path}: record {record_number} is damaged: {error}"
        ) from error


def _parse_files(batches: Batches) -> Iterator[tuple]:
    for batch in slice_batches(batches, "content"):
        for path, content in iter_tuples(batch, "path", "content"):
            yield from parse_warc(path, content)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of WARC files into ``path``, the ``HEADER_FIELDS``, ``http_headers`` and ``payload`` columns.

    Files may be uncompressed or gzipped. Each task holds one file at a time and decompresses it record
    by record. A corrupt file raises an error that includes its path.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return map_rows(select_file_contents(files), _parse_files, _RECORD_SCHEMA)
