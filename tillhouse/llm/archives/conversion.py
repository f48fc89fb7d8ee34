"""Conversion of legacy ARC archives to WARC, with deduplication of large payloads."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.archives.warc import IDENTICAL_PAYLOAD_PROFILE, write_warc
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

# Below this size, replacing a payload with a revisit record saves little space.
MIN_REVISIT_BYTES = 1000
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


class ConversionResult(NamedTuple):
    """The WARC ``files`` written, and each corrupt record's ``file``, ``position`` and ``problem`` in ``damage``."""

    files: DataFrame
    damage: DataFrame


def convert_to_warc(
    captures: DataFrame,
    destination: str,
    revisit_bytes: int = MIN_REVISIT_BYTES,
    precedence: Column | None = None,
) -> ConversionResult:
    """Write the ``captures`` returned by ``read_arc`` to a new folder as WARC records.

    HTTP captures become ``response`` records and all others ``resource`` records. Record ids are
    deterministic UUIDs derived from the capture's file and position. Identical HTTP payloads of at least
    ``revisit_bytes`` are deduplicated: the one with the lowest ``precedence`` (earliest by default, nulls
    last, ties broken by id) stays a response. The rest become ``revisit`` records with only their HTTP headers.

    Duplicate captures each get a record. Empty payloads are valid, a missing URL becomes ``about:blank``
    and an invalid date becomes the Unix epoch. Truncated captures are written and flagged; other corrupt
    records are only reported. Extra columns are ignored, and empty input produces an empty folder.
    """
    records = _to_warc_records(
        captures, F.col("date") if precedence is None else precedence
    )
    digest = F.col("payload_digest")
    can_deduplicate = (
        (F.col("record_type") == "response")
        & F.isnull("problem")
        & (F.length("payload") >= revisit_bytes)
    )
    records = records.withColumn(
        "content", F.when(can_deduplicate, digest).otherwise(F.col("record_id"))
    )

    original = F.struct(
        F.isnull("precedence"), "precedence", "record_id", "url", "date"
    ).alias("original")
    capture_index = materialize(
        records.select("file", "position", "problem", "content", original), "captures"
    )
    originals = capture_index.groupBy("content").agg(
        F.min("original").alias("original"), F.count("*").alias("captures")
    )
    originals = materialize(
        originals.filter(F.col("captures") > 1).drop("captures"), "originals"
    )

    joined = lookup(
        records.filter(F.isnotnull("payload")),
        originals,
        ["content"],
        skewed_like=capture_index,
    )
    is_revisit = F.col("original.record_id") != F.col("record_id")
    revisit_columns = {
        "record_type": F.when(is_revisit, "revisit").otherwise(F.col("record_type")),
        "refers_to": F.when(is_revisit, F.col("original.record_id")),
        "refers_to_url": F.when(is_revisit, F.col("original.url")),
        "refers_to_date": F.when(is_revisit, F.col("original.date")),
        "profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
    }
    files = write_warc(joined.withColumns(revisit_columns), destination)
    return ConversionResult(
        files,
        capture_index.filter(F.isnotnull("problem")).select(
            "file", "position", "problem"
        ),
    )


def _to_warc_records(captures: DataFrame, precedence: Column) -> DataFrame:
    is_http = F.length("http_head") > 0
    resource_content_type = F.coalesce(
        F.nullif("content_type", F.lit("no-type")), F.lit("application/octet-stream")
    )
    return captures.select(
        "file",
        "position",
        "problem",
        precedence.alias("precedence"),
        F.when(is_http, "response").otherwise("resource").alias("record_type"),
        _uuid5_record_id(F.concat_ws("#", "file", "position")).alias("record_id"),
        _to_warc_date(F.col("date")).alias("date"),
        F.coalesce(
            F.replace("url", F.lit(" "), F.lit("%20")), F.lit("about:blank")
        ).alias("url"),
        F.nullif("ip", F.lit("0.0.0.0")).alias("ip"),
        F.when(F.col("problem") == "truncated", "unspecified").alias("truncated"),
        F.when(is_http, "application/http; msgtype=response")
        .otherwise(resource_content_type)
        .alias("content_type"),
        F.sha1("payload").alias("payload_digest"),
        "http_head",
        "payload",
    )


def _uuid5_record_id(name: Column) -> Column:
    """Return the UUIDv5 of ``name`` in the URL namespace, formatted as a WARC record id."""
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    parts = (
        digest.substr(1, 8),
        digest.substr(9, 4),
        digest.substr(14, 3),
        variant,
        digest.substr(18, 3),
    )
    return F.format_string(
        "<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts, digest.substr(21, 12)
    )


def _to_warc_date(arc_date: Column) -> Column:
    """Convert an ARC date to WARC format. ARC dates are UTC and may omit the time or include fractional seconds."""
    iso_date = F.regexp_replace(
        F.rpad(arc_date, 14, "0"), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    return F.when(F.isnotnull(iso_date.try_cast("timestamp")), iso_date).otherwise(
        _UNKNOWN_DATE
    )
