"""Tests for WARC conversion and reading. All archives, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib

import pytest

from shutterkeep.llm.warc import convert_arc_to_warc, read_warc, resolve_revisits
from shutterkeep.llm.web_records import (
    iter_arc_records,
    to_warc_record,
    iter_warc_records,
)
from tests.support import snapshot_files, collect_sorted_rows

HTTP_RESPONSE_HEAD = b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\n"


def make_arc_record(url, block, date="19990102030405", version=1, length=None):
    v2_fields = " 200 5d41402a - 0 crawl.arc" if version == 2 else ""
    header = f"{url} 192.0.2.1 {date} text/html{v2_fields} {len(block) if length is None else length}"
    return header.encode("latin-1") + b"\n" + block + b"\n"


def make_arc_file_header(version=1):
    return make_arc_record(
        "filedesc://crawl.arc", b"%d 0 Made up\nURL ...\n" % version, version=version
    )


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture
def convert(stressed, tmp_path):
    def run_conversion(files, **options):
        for name, content in files.items():
            (tmp_path / "arc" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "arc" / name).write_bytes(content)
        report_df = convert_arc_to_warc(
            stressed, f"{tmp_path}/arc", f"{tmp_path}/warc", **options
        )
        return report_df, read_warc(stressed, f"{tmp_path}/warc")

    return run_conversion


def test_converts_arc_v2_record_to_warc():
    content = make_arc_file_header(2) + make_arc_record(
        "http://h/a b\xe9", HTTP_RESPONSE_HEAD + b"hello", "199901020304", version=2
    )
    _, arc_record = iter_arc_records(io.BytesIO(content))
    [(fields, block)] = iter_warc_records(
        io.BytesIO(to_warc_record(arc_record, "/crawl.arc"))
    )
    assert block == HTTP_RESPONSE_HEAD + b"hello"
    assert fields.pop("warc-record-id").startswith("<urn:uuid:")
    assert fields == {
        "warc-type": "response",
        "warc-date": "1999-01-02T03:04:00Z",
        "warc-target-uri": "http://h/a%20b%E9",
        "warc-ip-address": "192.0.2.1",
        "warc-block-digest": f"sha1:{digest(block)}",
        "warc-payload-digest": "sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N",
        "content-type": "application/http; msgtype=response",
        "content-length": str(len(block)),
        "arc-status": "200",
        "arc-checksum": "5d41402a",
    }


def test_conversion_preserves_v1_and_v2_payloads(convert, tmp_path):
    payloads = [
        b"",
        make_arc_record("http://fake/", b"\r\n\r\nWARC/1.1\r\n"),
        bytes(range(256)) * 20_000,
    ]
    v1_records = [
        make_arc_file_header(),
        *(
            make_arc_record(f"http://h/{n}", HTTP_RESPONSE_HEAD + body)
            for n, body in enumerate(payloads)
        ),
    ]
    v2_records = [
        make_arc_file_header(2),
        make_arc_record("dns:h", b"A", version=2),
        make_arc_record("ftp://h/f", b"B", version=2),
    ]
    files = {
        "a.arc.gz": b"".join(map(gzip.compress, v1_records)),
        "deep/b.arc": b"".join(v2_records),
    }
    _, records_df = convert(files)
    captures_df = records_df.filter("record_type != 'warcinfo'")
    assert collect_sorted_rows(
        captures_df, "target_uri", "record_type", "payload", "payload_digest", "problem"
    ) == [
        ("dns:h", "response", b"A", digest(b"A"), None),
        ("ftp://h/f", "resource", b"B", digest(b"B"), None),
        *(
            (f"http://h/{n}", "response", p, digest(p), None)
            for n, p in enumerate(payloads)
        ),
    ]
    assert records_df.select("record_id").distinct().count() == 7

    warc_files = snapshot_files(tmp_path / "warc")
    first_gzip_member = zlib.decompressobj(31).decompress(
        warc_files["a.arc.gz.warc.gz"]
    )
    assert [
        fields["warc-type"]
        for fields, _ in iter_warc_records(io.BytesIO(first_gzip_member))
    ] == ["warcinfo"]
    convert(files)
    assert snapshot_files(tmp_path / "warc") == warc_files


def test_duplicate_payloads_become_revisits_of_earliest_capture(convert):
    late_date = "20050101000000"
    early_date = "20010101000000"
    files = {
        "a.arc": make_arc_record(
            "http://late/", HTTP_RESPONSE_HEAD + b"same", late_date
        )
        * 2
        + make_arc_record("http://x/", HTTP_RESPONSE_HEAD) * 2,
        "b.arc": make_arc_record(
            "http://early/", b"HTTP/1.1 200 OK\n\nsame", early_date
        )
        * 2,
    }
    report_df, records_df = convert(files, min_revisit_bytes=1)
    identity_columns = ["record_id", "record_type", "refers_to"]
    assert collect_sorted_rows(report_df, *identity_columns) == collect_sorted_rows(
        records_df, *identity_columns
    )
    resolved_df = resolve_revisits(records_df, "target_uri")
    columns = [
        "target_uri",
        "record_type",
        "payload",
        "payload_bytes",
        "original.target_uri",
    ]
    assert collect_sorted_rows(resolved_df, *columns) == [
        ("http://early/", "response", b"same", 4, None),
        ("http://early/", "revisit", b"", 4, "http://early/"),
        *[("http://late/", "revisit", b"", 4, "http://early/")] * 2,
        *[("http://x/", "response", b"", 0, None)] * 2,
    ]
    assert (
        convert(files, min_revisit_bytes=None)[0]
        .filter("record_type = 'revisit'")
        .isEmpty()
    )


def test_reports_corrupt_records_and_converts_the_rest(convert):
    files = {
        "a.arc": b"no header\nat all\n"
        + make_arc_record("http://sound/", b"1")
        + make_arc_record("http://no-date/", b"2", "19991399000000")
        + make_arc_record("http://cut/", b"3", length=10**15),
        "b.arc.gz": gzip.compress(make_arc_record("http://zipped/", b"4"))
        + gzip.compress(b"x" * 99)[:12],
        "empty.arc": b"",
    }
    report_df, records_df = convert(files)
    assert collect_sorted_rows(report_df, "target_uri", "problem") == [
        (None, "bad compression"),
        *[(None, "bad header")] * 2,
        ("http://cut/", "truncated"),
        ("http://sound/", None),
        ("http://zipped/", None),
    ]
    assert collect_sorted_rows(records_df, "target_uri", "fields.warc-truncated") == [
        ("http://cut/", "unspecified"),
        ("http://sound/", None),
        ("http://zipped/", None),
    ]


def test_read_warc_detects_digest_mismatch_and_truncation(spark, tmp_path):
    [arc_record] = iter_arc_records(
        io.BytesIO(make_arc_record("http://h/", HTTP_RESPONSE_HEAD + b"hello"))
    )
    valid_record = to_warc_record(arc_record, "/a.arc")
    (tmp_path / "a.warc").write_bytes(
        valid_record + valid_record.replace(b"hello", b"jello") + valid_record[:-9]
    )
    assert collect_sorted_rows(read_warc(spark, str(tmp_path)), "problem") == [
        (None,),
        ("the last record is cut off",),
        ("wrong block digest",),
    ]


def test_empty_input_produces_no_records(convert):
    report_df, records_df = convert({})
    assert report_df.isEmpty() and records_df.isEmpty()
