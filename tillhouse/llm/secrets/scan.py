"""Secret scanning for documents: regexes extract candidates, and a random forest filters out false positives."""

from __future__ import annotations

from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.common.batches import struct_array, make_text_udf
from tillhouse.llm.common.documents import with_struct_fields, with_updated_text
from tillhouse.llm.secrets.candidates import Candidate, find_candidate_spans
from tillhouse.llm.secrets.features import build_corpus_dictionary
from tillhouse.llm.secrets.forest import SecretModel, train_secret_model
from tillhouse.llm.secrets.starter import generate_starter_findings

MIN_PROBABILITY = 0.5
REDACTION = "[REDACTED]"

_CANDIDATE_BATCH_SIZE = 4096
_FINDING_TYPE = pa.struct(
    {"start": pa.int32(), "length": pa.int32(), "probability": pa.float64()}
)
_RESULT_SCHEMA = "candidates long, secrets array<struct<start: int, length: int, probability: double>>, redacted string"


def fit_secret_model(
    docs: DataFrame, reviewed_df: DataFrame | None = None
) -> SecretModel:
    """Train a model on the starter findings and any in ``reviewed_df``, using a dictionary built from ``docs``."""
    dictionary = build_corpus_dictionary(docs)
    findings = generate_starter_findings(docs.sparkSession, dictionary)
    if reviewed_df is not None:
        findings = findings.unionByName(reviewed_df.select(*findings.columns))
    return train_secret_model(findings, dictionary)


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str | None = "source",
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Scan the full ``text`` of each document, adding ``candidates`` (a count), ``secrets`` and ``redacted``.

    Each secret has a ``start`` (zero-based character offset), a ``length`` and a ``probability`` of at least
    ``min_probability``; overlapping secrets are merged. ``redacted`` is the text with each secret replaced,
    or null if there are none. ``path_col`` optionally names the column holding the document's path.

    A null text or path is treated as empty. Rows are scanned independently, including duplicates. Input columns
    are preserved unless they share a name with an output column. Empty input produces an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scan_udf = make_text_udf(
        docs.sparkSession,
        lambda *columns: _scan_batch(*columns, broadcast_model.value, min_probability),
        _RESULT_SCHEMA,
    )
    doc_path = (F.col(path_col) if path_col else F.lit(None)).cast("string")
    return with_struct_fields(docs, scan_udf("text", doc_path))


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str | None = "source",
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Redact the secrets found by :func:`scan_secrets` and update ``n_chars``, keeping every row of ``docs``."""
    doc_path = (F.col(path_col) if path_col else F.lit(None)).alias("path")
    scanned_df = scan_secrets(
        docs.select(F.struct("*").alias("row"), "text", doc_path),
        model,
        "path",
        min_probability,
    )
    return with_updated_text(scanned_df, F.col("redacted")).select("row.*")


def _scan_batch(
    text_array: pa.Array,
    path_array: pa.Array,
    model: SecretModel,
    min_probability: float,
) -> pa.StructArray:
    texts = text_array.fill_null("").to_pylist()
    paths = path_array.to_pylist()
    spans = [find_candidate_spans(text) for text in texts]
    candidates = (
        Candidate.at(texts[row], *span, paths[row])
        for row, doc_spans in enumerate(spans)
        for span in doc_spans
    )
    probabilities = chain.from_iterable(
        map(model.probabilities, batched(candidates, _CANDIDATE_BATCH_SIZE))
    )

    secrets = []
    for doc_spans in spans:
        scored_spans = [(*span, next(probabilities)) for span in doc_spans]
        secrets.append(
            _merged(
                [
                    scored_span
                    for scored_span in scored_spans
                    if scored_span[2] >= min_probability
                ]
            )
        )
    return struct_array(
        candidates=pa.array(map(len, spans), pa.int64()),
        secrets=pa.array(
            [
                [(start, end - start, p) for start, end, p in doc_secrets]
                for doc_secrets in secrets
            ],
            pa.list_(_FINDING_TYPE),
        ),
        redacted=pa.array(map(_redact_text, texts, secrets), pa.string()),
    )


def _merged(secrets: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
    merged: list[tuple[int, int, float]] = []
    for start, end, probability in secrets:
        if merged and start < merged[-1][1]:
            start, prev_end, prev_probability = merged.pop()
            end = max(end, prev_end)
            probability = max(probability, prev_probability)
        merged.append((start, end, probability))
    return merged


def _redact_text(text: str, secrets: list[tuple[int, int, float]]) -> str | None:
    if not secrets:
        return None
    starts, ends, _ = zip(*secrets, strict=True)
    return REDACTION.join(
        text[start:end] for start, end in zip((0, *ends), (*starts, None), strict=True)
    )
