"""Regex-based extraction of candidate credentials. Favours recall, so most candidates are false positives."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

CONTEXT_CHARS = 48

# Suffixes of identifiers that credentials are typically assigned to.
_CREDENTIAL_NAME_PATTERN = re.compile(
    r"""(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|auth)["']?[ \t]*$""",
    re.IGNORECASE,
)
_ASSIGNMENT_PATTERN = re.compile(r"[=:][=>]?[ \t]*")
_VALUE_PATTERN = re.compile(r""""([^\s"]{6,})"|'([^\s']{6,})'|([^\s"',;]{6,})""")
_URL_PASSWORD_PATTERN = re.compile(r"://[^\s:/@]{1,128}:([^\s/@]{3,256})@")
_PRIVATE_KEY_PATTERN = re.compile(
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*((?:[^-]++|-(?!----))*+)-----END"
)
_LONG_TOKEN_PATTERN = re.compile(
    r"[A-Za-z0-9_+/-]{16,}+(?:\.[A-Za-z0-9_-]{16,}+)*={0,2}"
)


class Candidate(NamedTuple):
    """A ``candidate`` string with the context ``before`` and ``after`` it, and the ``path`` of its document."""

    candidate: str
    before: str
    after: str
    path: str

    @classmethod
    def at(cls, text: str, start: int, end: int, path: str | None) -> Candidate:
        before = text[max(start - CONTEXT_CHARS, 0) : start]
        after = text[end : end + CONTEXT_CHARS]
        return cls(text[start:end], before, after, path or "")


def find_candidate_spans(text: str) -> list[tuple[int, int]]:
    """Return the sorted spans of all candidate credentials in ``text``. Spans may be nested.

    Candidates are long key-like tokens, values assigned to names like ``password``, passwords in
    URLs, and the bodies of private keys.
    """
    spans = {
        *_find_assigned_value_spans(text),
        *(match.span() for match in _LONG_TOKEN_PATTERN.finditer(text)),
    }
    spans.update(
        match.span(1)
        for pattern in (_URL_PASSWORD_PATTERN, _PRIVATE_KEY_PATTERN)
        for match in pattern.finditer(text)
    )
    return sorted(span for span in spans if span[0] < span[1])


def _find_assigned_value_spans(text: str) -> Iterator[tuple[int, int]]:
    position = 0
    while assignment := _ASSIGNMENT_PATTERN.search(text, position):
        position = assignment.end()
        is_credential = _CREDENTIAL_NAME_PATTERN.search(
            text, max(assignment.start() - 24, 0), assignment.start()
        )
        if is_credential and (value := _VALUE_PATTERN.match(text, position)):
            yield value.span(value.lastindex)
            position = value.end()
