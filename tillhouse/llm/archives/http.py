"""Parsing of HTTP responses stored in archive records."""

from __future__ import annotations

import re

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")


def split_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its headers, including the trailing blank line, and its payload.

    Any other block is returned entirely as payload.
    """
    separator = (
        _HEADER_END_PATTERN.search(block) if block.startswith(b"HTTP/") else None
    )
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (b"", block)
    )
