"""The first stage of the SentencePiece transducer: character normalisation and whitespace escaping.

It is deterministic and unweighted, so composing it with a text is equivalent to running it on that text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import NormalizerSpec

SPACE_MARK = "\u2581"
_REPEATED_SPACES_PATTERN = re.compile("  +")


class Normaliser:
    """Applies a model's character map, longest match first, followed by its whitespace rules."""

    def __init__(self, spec: NormalizerSpec):
        self._spec = spec
        self._rules = dict(_parse_charsmap(spec.precompiled_charsmap))
        self._longest: dict[str, int] = {}
        for source in sorted(self._rules, key=len):
            self._longest[source[0]] = len(source)
        # A match can only start at a character with its own rule, or just before the second character of a longer rule.
        single_chars = re.escape(
            "".join(sorted(source for source in self._rules if len(source) == 1))
        )
        second_chars = re.escape(
            "".join(sorted({source[1] for source in self._rules if len(source) > 1}))
        )
        self._rule_start = re.compile(
            f"[{single_chars}\0]|.(?=[{second_chars}\0])", re.DOTALL
        )

    def __call__(self, text: str) -> str:
        if not text:
            return ""
        text = self._mapped(text) if self._rules else text
        if self._spec.remove_extra_whitespaces:
            text = _REPEATED_SPACES_PATTERN.sub(" ", text).lstrip(" ")
        if self._spec.add_dummy_prefix:
            text = " " + text
        text = text.replace(" ", SPACE_MARK)
        return text.rstrip(SPACE_MARK) if self._spec.remove_extra_whitespaces else text

    def _mapped(self, text: str) -> str:
        parts, position = [], 0
        while match := self._rule_start.search(text, position):
            start = match.start()
            candidates = (
                text[start : start + size]
                for size in range(self._longest.get(text[start], 0), 1, -1)
            )
            source = next(
                (source for source in candidates if source in self._rules), text[start]
            )
            parts += text[position:start], self._rules.get(source, source)
            position = start + len(source)
        return "".join([*parts, text[position:]])


def _parse_charsmap(charsmap: bytes) -> Iterator[tuple[str, str]]:
    """Yield the rules of a character map, which is stored as a double-array trie followed by the replacements."""
    if not charsmap:
        return
    trie_size = int.from_bytes(charsmap[:4], "little")
    units = np.frombuffer(charsmap, "<u4", trie_size // 4, 4).astype(np.int64)
    replacements = charsmap[4 + trie_size :]
    labels = units & 0x800000FF
    has_leaf = units >> 8 & 1
    offsets = units >> 10 << (units >> 6 & 8)
    alphabet = np.arange(1, 256)
    stack = [(b"", offsets[0])]
    while stack:
        prefix, base = stack.pop()
        for byte in alphabet[labels[base ^ alphabet] == alphabet].tolist():
            source = prefix + bytes([byte])
            child_base = base ^ byte ^ offsets[base ^ byte]
            if has_leaf[base ^ byte]:
                start = units[child_base] & 0x7FFFFFFF
                yield source.decode(), replacements[
                    start : replacements.index(0, start)
                ].decode()
            stack.append((source, child_base))
