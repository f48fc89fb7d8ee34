"""Tests for ARC-to-WARC conversion and WARC reading. All archives, valid or corrupt, are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import NO_BROADCASTS, index_by_key, settings
from tillhouse.errors import ConcurrentWriteError
from tillhouse.llm.archives.arc import parse_arc, read_arc
from tillhouse.llm.archives.conversion import convert_to_warc
from tillhouse.llm.archives.warc import parse_warc, read_warc

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# This payload mimics ARC and WARC headers, so parsers must rely on the declared length to find its end.
ADVERSARIAL_PAYLOAD = (
    b"\nhttp://x.example/ 1.2.3.4 20010101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n\xff\x00"
    * 30
)


def record(
    url: str,
    block: bytes,
    date: str = "19961104142103",
    version: int = 1,
    kind: str = "text/html",
) -> bytes:
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def description(version: int) -> bytes:
    return record(
        "filedesc://old.arc",
        f"{version} 0 Example\nfield names\n".encode(),
        version=version,
    )


def test_parses_version_specific_fields_in_concatenated_files():
    v1_file = description(1) + record(
        "http://a.example/a b",
        HTTP_HEADER + ADVERSARIAL_PAYLOAD,
        kind="text/html; charset=x",
    )
    v2_file = description(2) + record("dns:b.example", b"", "20010203", version=2)
    v1_row, v2_row = parse_arc(io.BytesIO(v1_file + v2_file))
    assert (v1_row["url"], v1_row["content_type"], v1_row["version"]) == (
        "http://a.example/a b",
        "text/html; charset=x",
        1,
    )
    assert (v1_row["http_head"], v1_row["payload"], v1_row["position"]) == (
        HTTP_HEADER,
        ADVERSARIAL_PAYLOAD,
        len(description(1)),
    )
    assert (
        v2_row["status"],
        v2_row["content_type"],
        v2_row["payload"],
        v2_row["version"],
    ) == ("200", "text/html", b"", 2)


def test_reports_corrupt_records_and_continues_parsing():
    valid_record = record("http://a.example/", HTTP_HEADER + b"fine")
    rows = parse_arc(
        io.BytesIO(
            description(1)
            + b"not a header\nnor this\n"
            + valid_record
            + valid_record[:-3]
        )
    )
    assert [row["problem"] for row in rows] == ["bad header", None, "truncated"]
    truncated = gzip.GzipFile(
        fileobj=io.BytesIO(
            gzip.compress(description(1) + valid_record)
            + gzip.compress(valid_record)[:-20]
        )
    )
    assert [row["problem"] for row in parse_arc(truncated)] == [None, "bad compression"]


@pytest.mark.parametrize("session", [{}, NO_BROADCASTS])
def test_conversion_preserves_captures_and_deduplicates_large_payloads(
    spark, tmp_path, session
):
    source = tmp_path / "old files"
    target = tmp_path / "new files"
    source.mkdir()
    v1_records = [
        record(
            "http://later.example/", HTTP_HEADER + ADVERSARIAL_PAYLOAD, "20000101000000"
        ),
        record("http://s1.example/", HTTP_HEADER + b"s"),
        b"junk\n",
        record("ftp://c.example", ADVERSARIAL_PAYLOAD)[:-9],
    ]
    v2_records = [
        record(
            "http://first.example/a b", HTTP_HEADER + ADVERSARIAL_PAYLOAD, version=2
        ),
        record("http://s2.example/", HTTP_HEADER + b"s", "19991231", version=2),
        record("-", b"", "20011399000000", version=2, kind="no-type"),
    ]
    (source / "1.arc").write_bytes(b"".join([description(1), *v1_records]))
    (source / "2.arc.gz").write_bytes(
        b"".join(map(gzip.compress, [description(2), *v2_records]))
    )

    captures = with_conflicting_columns(
        read_arc(spark, str(source)).withColumnRenamed("position", "at"), "content"
    )
    with settings(spark, session):
        conversion = convert_to_warc(
            captures.withColumn("position", captures["at"]), str(target)
        )
    assert sorted(row.problem for row in conversion.damage.collect()) == [
        "bad header",
        "truncated",
    ]
    assert conversion.files.count() == len(list(target.iterdir()))

    rows_by_url = index_by_key(
        read_warc(spark, str(target)).filter("record_type <> 'warcinfo'"), "url"
    )
    assert {
        url: (row.record_type, row.date, row.payload, row.truncated)
        for url, row in rows_by_url.items()
    } == {
        "http://first.example/a%20b": (
            "response",
            "1996-11-04T14:21:03Z",
            ADVERSARIAL_PAYLOAD,
            None,
        ),
        "http://later.example/": ("revisit", "2000-01-01T00:00:00Z", b"", None),
        "http://s1.example/": ("response", "1996-11-04T14:21:03Z", b"s", None),
        "http://s2.example/": ("response", "1999-12-31T00:00:00Z", b"s", None),
        "about:blank": ("resource", "1970-01-01T00:00:00Z", b"", None),
        "ftp://c.example": (
            "resource",
            "1996-11-04T14:21:03Z",
            ADVERSARIAL_PAYLOAD[:-8],
            "unspecified",
        ),
    }
    original = rows_by_url["http://first.example/a%20b"]
    revisit = rows_by_url["http://later.example/"]
    assert (revisit.refers_to, revisit.refers_to_url, revisit.http_head) == (
        original.record_id,
        original.url,
        HTTP_HEADER,
    )
    assert (
        revisit.payload_digest
        == original.payload_digest
        == hashlib.sha1(ADVERSARIAL_PAYLOAD).hexdigest()
    )
    source_location = (
        captures.filter("url LIKE '%first%'").selectExpr("file || '#' || at").first()[0]
    )
    assert (
        original.record_id == f"<{uuid.uuid5(uuid.NAMESPACE_URL, source_location).urn}>"
    )
    assert not any(row.problem for row in rows_by_url.values())


def test_each_record_is_a_gzip_member_and_digests_detect_corruption(spark, tmp_path):
    large = record("http://a.example/", HTTP_HEADER + ADVERSARIAL_PAYLOAD * 3000)
    duplicate = record("http://b.example/", HTTP_HEADER + b"body")
    (tmp_path / "a.arc").write_bytes(description(1) + duplicate + duplicate + large)
    convert_to_warc(read_arc(spark, str(tmp_path)), str(tmp_path / "warc"))
    (warc_file,) = (tmp_path / "warc").iterdir()

    remaining, members = warc_file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert len(members) == 4 and all(
        member.startswith(b"WARC/1.1\r\n") for member in members
    )
    assert (
        b"WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(b"body").digest())
        in members[1]
    )
    assert (
        members[1].endswith(b"\r\n\r\n" + HTTP_HEADER + b"body\r\n\r\n")
        and members[1] != members[2]
    )
    corrupted = (
        members[1].replace(b"body", b"b0dy")
        + b"junk\r\n"
        + members[2]
        + members[3][:-10]
    )
    problems = [row.get("problem") for row in parse_warc(io.BytesIO(corrupted))]
    assert problems == ["bad digest", "bad header", None, "truncated"]


def test_empty_input_gives_empty_output_and_non_empty_target_is_rejected(
    spark, tmp_path
):
    conversion = convert_to_warc(read_arc(spark, str(tmp_path)), str(tmp_path / "warc"))
    assert (
        conversion.files.isEmpty()
        and read_warc(spark, str(tmp_path / "warc")).isEmpty()
    )
    with pytest.raises(ConcurrentWriteError):
        convert_to_warc(read_arc(spark, str(tmp_path)), str(tmp_path))
