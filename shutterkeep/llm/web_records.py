"""ARC and WARC parsing and serialization, for tasks that each stream a single file.

ARC follows "Arc File Format" (1996), versions 1 and 2, and WARC follows ISO 28500:2017.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple

from shutterkeep.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Old crawlers left spaces in URLs and content types, so the date and the length anchor the match.
_ARC_COMMON_FIELDS = (
    r"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip>\S+) (?P<date>\d{14}|\d{12}) (?P<mime>.*?)"
)
_ARC_V2_FIELDS = r" (?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+"
_ARC_HEADERS = {
    1: re.compile(rf"{_ARC_COMMON_FIELDS} (?P<length>\d{{1,18}})", re.ASCII),
    2: re.compile(
        rf"{_ARC_COMMON_FIELDS}{_ARC_V2_FIELDS} (?P<length>\d{{1,18}})", re.ASCII
    ),
}
_MAX_HEADER_BYTES = 1 << 16
_READ_BYTES = 1 << 20


class ArcRecord(NamedTuple):
    """A record at ``offset`` in the decompressed file, or a corrupt span if ``header`` is None."""

    offset: int
    version: int
    header: dict[str, str] | None
    block: bytes = b""
    problem: str | None = None

    @property
    def record_type(self) -> str:
        """The equivalent WARC record type, before deduplication."""
        if self.header["url"].startswith("filedesc:"):
            return "warcinfo"
        is_response = self.block.startswith(b"HTTP/") or self.header["url"].startswith(
            "dns:"
        )
        return "response" if is_response else "resource"

    @property
    def target_uri(self) -> str:
        """The URL, with characters that would break a header line percent-encoded."""
        return re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: f"%{ord(match[0]):02X}",
            self.header["url"],
        )

    def record_id(self, path: str) -> str:
        """Return a deterministic record ID that is stable across conversions of the same file."""
        name = f"{path}#{self.offset} {self.header['date']} {self.header['url']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def open_decompressed(source: BinaryIO) -> BinaryIO:
    """Return a decompressed stream, detecting gzip by magic bytes rather than file extension."""
    buffered = io.BufferedReader(source, _READ_BYTES)
    return (
        gzip.GzipFile(fileobj=buffered)
        if buffered.peek(2)[:2] == b"\x1f\x8b"
        else buffered
    )


def iter_arc_records(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield records by their declared lengths, using the ARC version of the latest file header.

    After a malformed header, parsing resumes at the next valid one.
    """
    version, offset, resyncing = 1, 0, False
    try:
        while line := stream.readline(_MAX_HEADER_BYTES):
            start, offset = offset, offset + len(line)
            if not line.strip():
                continue
            is_file_header = line.startswith(b"filedesc:")
            header = _parse_arc_header(line, (2, 1) if is_file_header else (version,))
            if header is None:
                if not resyncing:
                    yield ArcRecord(start, version, None, problem="bad header")
                resyncing = True
                continue
            block = _read_up_to(stream, int(header["length"]))
            offset, resyncing = offset + len(block), False
            if is_file_header:
                version = 2 if block.startswith(b"2 ") else 1
            error = "truncated" if len(block) < int(header["length"]) else None
            yield ArcRecord(start, version, header, block, error)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield ArcRecord(offset, version, None, problem="bad compression")


def to_warc_record(
    record: ArcRecord, path: str, original: Mapping[str, str] | None = None
) -> bytes:
    """Serialize an ARC record as WARC. With ``original``, emit a revisit record with no payload."""
    http_headers, payload = split_http(record.block)
    block = record.block if original is None else http_headers
    header = record.header
    fields = {
        "WARC-Type": record.record_type if original is None else "revisit",
        "WARC-Record-ID": record.record_id(path),
        "WARC-Date": header["date"],
        "WARC-Block-Digest": f"sha1:{sha1_digest(block)}",
        "Content-Type": (
            "application/http; msgtype=response"
            if http_headers
            else _media_type(header)
        ),
    }
    if record.record_type != "warcinfo":
        fields["WARC-Target-URI"] = record.target_uri
        fields["WARC-Payload-Digest"] = f"sha1:{sha1_digest(payload)}"
        if header["ip"] not in ("-", "0", "0.0.0.0"):
            fields["WARC-IP-Address"] = header["ip"]
        for name in ("status", "checksum", "location"):
            if header.get(name, "-") != "-":
                fields[f"ARC-{name.title()}"] = header[name]
    if original is not None:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = original["record_id"]
        fields["WARC-Refers-To-Target-URI"] = original["target_uri"]
        fields["WARC-Refers-To-Date"] = original["date"]
    if record.problem == "truncated":
        fields["WARC-Truncated"] = "unspecified"
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def iter_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (names lowercased) and block. Raise ValueError on corruption."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t":
                fields[name] = f"{fields.get(name, '')} {line.strip()}"
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                fields[name] = value.strip(" \t")
        length = int(fields.get("content-length", ""))
        block = _read_up_to(stream, length)
        if len(block) < length:
            raise ValueError("the last record is cut off")
        yield fields, block


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its status line and headers, and its payload.

    A block that is not an HTTP response is treated entirely as payload.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = re.search(rb"\n\r?\n", block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, the convention in web archives."""
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def _parse_arc_header(line: bytes, versions: tuple[int, ...]) -> dict[str, str] | None:
    """Parse a header line, or return None if it is malformed.

    The date is converted to WARC format, and non-ASCII bytes are percent-encoded.
    """
    text = re.sub(
        rb"[\x80-\xff]", lambda byte: b"%%%02X" % byte[0][0], line.strip()
    ).decode()
    for version in versions:
        if match := _ARC_HEADERS[version].fullmatch(text):
            digits = match["date"].ljust(14, "0")
            try:
                date = datetime(
                    int(digits[:4]), *map(int, re.findall("..", digits[4:]))
                )
            except ValueError:
                return None
            return match.groupdict() | {"date": f"{date.isoformat()}Z"}
    return None


def _media_type(header: Mapping[str, str]) -> str:
    is_valid = re.fullmatch(r"[!-~]+/[ -~]+", header["mime"])
    return header["mime"] if is_valid else "application/octet-stream"


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot force a huge allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
