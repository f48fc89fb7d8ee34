"""Reader and writer for WARC files (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.archives.files import (
    DECOMPRESSION_ERRORS,
    MAX_LINE_BYTES,
    read_up_to,
    read_records,
    write_records,
)
from tillhouse.llm.archives.http import split_response

# Maps column names to WARC header field names.
WARC_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip": "WARC-IP-Address",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "profile": "WARC-Profile",
    "truncated": "WARC-Truncated",
    "content_type": "Content-Type",
}
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
_WARCINFO_BLOCK = b"software: tillhouse\r\nformat: WARC File Format 1.1\r\n"
_READ_COLUMNS = (
    "payload_digest string, http_head binary, payload binary, problem string"
)


def write_warc(records: DataFrame, destination: str) -> DataFrame:
    """Write ``records`` to a new folder, one ``.warc.gz`` per partition, and return the files written.

    ``records`` must have ``http_head``, ``payload`` and ``payload_digest`` (hex SHA-1), and may have any column
    in :data:`WARC_HEADER_FIELDS`. Null fields are omitted. Every file begins with a ``warcinfo`` record.
    """
    columns = [name for name in WARC_HEADER_FIELDS if name in records.columns]
    projected = records.select(*columns, "payload_digest", "http_head", "payload")
    return write_records(projected, destination, ".warc.gz", _serialize_file)


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``location`` into a schema that :func:`write_warc` accepts.

    ``problem`` is null, or one of ``truncated``, ``bad digest``, ``bad header`` and ``bad compression``.
    """
    header_schema = ", ".join(f"{name} string" for name in WARC_HEADER_FIELDS)
    return read_records(
        spark,
        location,
        "*.{warc,warc.gz}",
        parse_warc,
        f"{header_schema}, {_READ_COLUMNS}",
    )


def parse_warc(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records in a WARC stream. After a malformed record, parsing resumes at the next version line."""
    skipping = False
    try:
        while line := stream.readline(MAX_LINE_BYTES):
            fields = _read_header_fields(stream) if line.startswith(b"WARC/") else {}
            if fields.get("content-length", "").isdecimal():
                skipping = False
                yield _parse_record(
                    fields, read_up_to(stream, int(fields["content-length"]))
                )
            elif line.strip() and not skipping:
                skipping = True
                yield {"problem": "bad header"}
    except DECOMPRESSION_ERRORS:
        yield {"problem": "bad compression"}


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while (
        line := stream.readline(MAX_LINE_BYTES).rstrip(b"\r\n").decode(errors="replace")
    ):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields


def _parse_record(fields: Mapping[str, str], block: bytes) -> dict:
    row = {
        column: fields.get(name.lower()) for column, name in WARC_HEADER_FIELDS.items()
    }
    is_http = (row["content_type"] or "").startswith("application/http")
    row["http_head"], row["payload"] = (
        split_response(block) if is_http else (b"", block)
    )
    row["payload_digest"] = _digest_to_hex(fields.get("warc-payload-digest", ""))
    if len(block) < int(fields["content-length"]):
        row["problem"] = "truncated"
    elif _digest_to_hex(fields.get("warc-block-digest", "")) not in (
        None,
        hashlib.sha1(block).hexdigest(),
    ):
        row["problem"] = "bad digest"
    return row


def _digest_to_hex(header_value: str) -> str | None:
    """Convert a ``sha1:``-prefixed Base32 or hex digest to lowercase hex. Return ``None`` for other formats."""
    if match := re.fullmatch(
        "SHA1:(?:([A-Z2-7]{32})|([0-9A-F]{40}))", header_value.upper()
    ):
        return base64.b32decode(match[1]).hex() if match[1] else match[2].lower()
    return None


def _serialize_file(name: str, rows: Iterator[dict]) -> Iterator[bytes]:
    first = next(rows)
    warcinfo_fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {first.get("record_id")}').urn}>",
        "WARC-Date": first.get("date"),
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    yield _serialize_record(warcinfo_fields, _WARCINFO_BLOCK)
    for row in chain([first], rows):
        fields = {
            field: row.get(column) for column, field in WARC_HEADER_FIELDS.items()
        }
        fields["WARC-Payload-Digest"] = row["payload_digest"] and _format_sha1_digest(
            bytes.fromhex(row["payload_digest"])
        )
        yield _serialize_record(
            fields, (row["http_head"] or b"") + (row["payload"] or b"")
        )


def _serialize_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": _format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": str(len(block)),
    }
    lines = (
        f"{name}: {_CONTROL_CHAR_PATTERN.sub(_escape_control_char, value)}\r\n"
        for name, value in fields.items()
        if value is not None
    )
    return b"".join(
        [b"WARC/1.1\r\n", "".join(lines).encode(), b"\r\n", block, b"\r\n\r\n"]
    )


def _escape_control_char(control: re.Match) -> str:
    return quote(control[0])


def _format_sha1_digest(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()
