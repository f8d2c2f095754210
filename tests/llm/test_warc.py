"""All archives in this file, including the corrupt ones, are synthetic test data."""

import base64
import gzip
import hashlib
import tracemalloc
import uuid
from functools import partial

import pytest

from shopstrata.llm.arc import parse_arc
from shopstrata.llm.warc import convert_to_warc, parse_warc, read_warc
from shopstrata.operators.frames import summary_frame

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
PAGE_BODY = bytes(range(256)) * 4
HEADER_LIKE_BODY = b"text\nhttp://inner.example/ 192.0.2.9 19990101000000 text/html 3\nabc\nWARC/1.1\r\n\r\n"


def record(header: bytes, block: bytes) -> bytes:
    return b"%s %d\n%s\n" % (header, len(block), block)


ARC_V1_RECORDS = [
    record(
        b"filedesc://one.arc 0.0.0.0 19960923142103 text/plain",
        b"1 0 Test\nURL IP-address\n",
    ),
    record(
        b"http://a.example/caf\xe9 x 192.0.2.1 19970406023000 text/html",
        HTTP_HEADER + PAGE_BODY,
    ),
    record(
        b"http://b.example/ 192.0.2.2 199611041421 text/html",
        HTTP_HEADER + HEADER_LIKE_BODY,
    ),
    record(b"ftp://c.example/f 192.0.2.3 19960230000000 no-type", b""),
]
ARC_V2_RECORDS = [
    record(
        b"filedesc://two.arc 0.0.0.0 19980923142103 text/plain 200 - - 0 two.arc",
        b"2 0 Test\nURL\n",
    ),
    record(
        b"http://d.example/ 192.0.2.4 19981104142103 text/html 200 abc - 99 two.arc",
        HTTP_HEADER + PAGE_BODY,
    ),
    record(
        b"http://e.example/ 192.0.2.5 19981104142104 text/html 302 - /new 99 two.arc",
        HTTP_HEADER + HEADER_LIKE_BODY,
    ),
]


def convert_and_read_warc(spark, output_dir, files, **options):
    archives_df = summary_frame(
        spark,
        [(*file, 1) for file in files],
        "path string, content binary, record_id int",
    )
    manifest = convert_to_warc(archives_df, str(output_dir), **options).collect()
    assert {(row.name, row.n_bytes) for row in manifest} == {
        (f.name, f.stat().st_size) for f in output_dir.iterdir()
    }
    return read_warc(spark, str(output_dir)).drop("path").orderBy("record_id").collect()


def test_converts_arc_v1_and_v2_to_equivalent_warc_records(spark, tmp_path):
    files = [
        ("one.arc", b"".join(ARC_V1_RECORDS)),
        ("two.arc.gz", b"".join(map(gzip.compress, ARC_V2_RECORDS))),
    ]
    rows = convert_and_read_warc(
        spark,
        tmp_path / "first run",
        [*files, files[0], (None, None), ("empty.arc", b"")],
    )
    assert [row.record_type for row in rows if not row.url] == ["warcinfo"] * 2
    assert {uuid.UUID(row.record_id[1:-1]).version for row in rows} == {5}
    ftp, a, b, d, e = sorted((row for row in rows if row.url), key=lambda row: row.url)

    assert (a.url, a.record_type, a.date) == (
        "http://a.example/caf%E9%20x",
        "response",
        "1997-04-06T02:30:00Z",
    )
    assert (a.ip_address, a.http_headers, a.payload) == (
        "192.0.2.1",
        HTTP_HEADER,
        PAGE_BODY,
    )
    assert (
        a.payload_digest
        == "sha1:" + base64.b32encode(hashlib.sha1(PAGE_BODY).digest()).decode()
    )
    assert (d.record_type, d.refers_to, d.refers_to_date) == (
        "revisit",
        a.record_id,
        a.date,
    )
    assert (d.http_headers, d.payload, d.payload_digest, d.checksum) == (
        HTTP_HEADER,
        b"",
        a.payload_digest,
        "abc",
    )
    assert (b.date, b.payload, e.payload) == (
        "1996-11-04T14:21:00Z",
        HEADER_LIKE_BODY,
        HEADER_LIKE_BODY,
    )
    assert (e.record_type, e.result_code, e.location) == ("response", "302", "/new")
    assert (ftp.record_type, ftp.date, ftp.payload) == (
        "resource",
        "1970-01-01T00:00:00Z",
        b"",
    )

    assert (
        convert_and_read_warc(spark, tmp_path / "second", files[::-1], max_file_bytes=1)
        == rows
    )
    assert len(list((tmp_path / "second").iterdir())) == len(rows)


def test_preserves_large_and_corrupt_records(spark, tmp_path):
    large_record = record(
        b"http://f.example/ 192.0.2.6 20000101000000 text/html",
        HTTP_HEADER + PAGE_BODY * 10_000,
    )
    content = (
        ARC_V1_RECORDS[0] + b"stray bytes\n" + large_record + ARC_V1_RECORDS[1][:-25]
    )
    rows = convert_and_read_warc(spark, tmp_path / "out", [("torn.arc", content)])
    assert {
        (row.record_type, row.truncated, bytes(row.payload))
        for row in rows
        if row.record_type != "warcinfo"
    } == {
        ("metadata", None, b"\nstray bytes\n"),
        ("response", None, PAGE_BODY * 10_000),
        ("response", "unspecified", PAGE_BODY[:-24]),
    }


def test_truncated_gzip_member_does_not_affect_earlier_records():
    members = list(map(gzip.compress, ARC_V1_RECORDS))
    records = list(parse_arc(b"".join(members)[:-9]))
    assert [error for *_, error in records] == [None, None, None, "unreadable"]
    assert records[-1][-2] == members[-1][:-9]


def test_empty_input_yields_no_records_and_existing_output_dir_is_rejected(
    spark, tmp_path
):
    assert convert_and_read_warc(spark, tmp_path / "out", []) == []
    with pytest.raises(FileExistsError):
        convert_and_read_warc(spark, tmp_path / "out", [])


@pytest.mark.parametrize(
    "content",
    [
        b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc",
        b"WARC/1.1\r\nContent-Length: -40\r\n\r\n",
        b"WARC/1.1\r\nContent-Length: many\r\n\r\n",
        b"WARC/1.1\r\nContent-Length: 0\r\n",
        gzip.compress(b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", mtime=0)[
            :-5
        ],
        gzip.compress(
            b"WARC/1.1\r\nContent-Length: 999999999999999\r\n\r\nabc", mtime=0
        ),
        b"WARC/1.1\r\nContent-Length: 1\r\n\r\nabc\r\n\r\n",
        b"WARC/1.1\r\nWARC-Block-Digest: sha1:"
        + b"A" * 32
        + b"\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n",
    ],
)
def test_corrupt_warc_raises_error_with_file_name(content):
    with pytest.raises(ValueError, match="bad.warc"):
        list(parse_warc("bad.warc", content))


@pytest.mark.parametrize("stored", [bytes, gzip.compress])
def test_concatenated_archives_report_correct_versions_and_offsets(stored):
    records = [*ARC_V1_RECORDS, *ARC_V2_RECORDS, *ARC_V1_RECORDS]
    actual = [
        (offset, version)
        for offset, version, *_ in parse_arc(b"".join(map(stored, records)))
    ]
    assert actual == [
        (len(b"".join(records[:n])), 1 + (entry in ARC_V2_RECORDS))
        for n, entry in enumerate(records)
    ]


@pytest.mark.parametrize(
    "parse, frame",
    [
        (
            parse_arc,
            partial(record, b"http://f.example/ 192.0.2.6 20000101000000 text/html"),
        ),
        (
            partial(parse_warc, "big"),
            lambda block: b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s"
            % (len(block), block),
        ),
    ],
)
def test_gzip_input_is_streamed_with_bounded_memory(parse, frame):
    uncompressed = frame(PAGE_BODY * 100) * 500
    content = gzip.compress(uncompressed, 1)
    tracemalloc.start()
    try:
        assert sum(1 for _ in parse(content)) == 500
        assert tracemalloc.get_traced_memory()[1] < len(uncompressed) / 10
    finally:
        tracemalloc.stop()
