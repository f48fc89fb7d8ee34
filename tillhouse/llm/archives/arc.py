"""Reader for ARC, the web archive format that preceded WARC.

Each record has a space-delimited header line whose last field is the length of the block that follows.
The first record is the file header, and its block gives the version, which determines the header fields.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.archives.files import (
    DECOMPRESSION_ERRORS,
    MAX_LINE_BYTES,
    read_up_to,
    read_records,
)
from tillhouse.llm.archives.http import split_response

# Old crawlers wrote unescaped spaces in URLs and content types, so the pattern anchors on the date.
_HEADER_PREFIX_PATTERN = (
    rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<content_type>.*?)"
)
_V2_FIELDS_PATTERN = rb" (?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+) (?P<origin>\S+)"
_LENGTH_PATTERN = rb" (?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX_PATTERN + _LENGTH_PATTERN),
    2: re.compile(_HEADER_PREFIX_PATTERN + _V2_FIELDS_PATTERN + _LENGTH_PATTERN),
}
_FILEDESC_PREFIX = b"filedesc:"
_NULL_MARKER = b"-"

_ARC_SCHEMA = (
    "position long, version int, url string, ip string, date string, content_type string, status string, "
    "checksum string, location string, http_head binary, payload binary, problem string"
)


def read_arc(spark: SparkSession, location: str) -> DataFrame:
    """Read captures from the version 1 or 2 ``.arc`` and ``.arc.gz`` files at ``location``.

    ``position`` is the uncompressed byte offset, and a field written as ``-`` is null. Corrupt data does
    not fail the job and is reported in ``problem``:

    - ``truncated``: the file ends before the declared length, and the row holds the partial content;
    - ``bad header``: lines were skipped from this position to the next valid header;
    - ``bad compression``: the rest of the file cannot be decompressed.
    """
    return read_records(spark, location, "*.{arc,arc.gz}", parse_arc, _ARC_SCHEMA)


def parse_arc(stream: BinaryIO) -> Iterator[dict]:
    """Yield the captures in an ARC stream, which may contain several concatenated files."""
    version, position, skipping = 1, 0, False
    try:
        while line := stream.readline(MAX_LINE_BYTES):
            start, position = position, position + len(line)
            # The version 1 pattern extracts the length from a filedesc header of either version.
            header = _HEADER_PATTERNS[
                1 if line.startswith(_FILEDESC_PREFIX) else version
            ].fullmatch(line)
            if not header:
                if line.strip() and not skipping:
                    skipping = True
                    yield {"position": start, "problem": "bad header"}
                continue
            block = read_up_to(stream, int(header["length"]))
            position, skipping = position + len(block), False
            if line.startswith(_FILEDESC_PREFIX):
                version = 2 if block.startswith(b"2 ") else 1
            else:
                yield {"position": start, "version": version} | _parse_capture(
                    header, block
                )
    except DECOMPRESSION_ERRORS:
        yield {"position": position, "problem": "bad compression"}


def _parse_capture(header: re.Match, block: bytes) -> dict:
    fields = {
        name: value.decode(errors="replace")
        for name, value in header.groupdict().items()
        if value != _NULL_MARKER
    }
    http_head, payload = split_response(block)
    problem = "truncated" if len(block) < int(header["length"]) else None
    return fields | {"http_head": http_head, "payload": payload, "problem": problem}
