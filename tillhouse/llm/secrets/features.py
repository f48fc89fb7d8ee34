"""Features for classifying candidate credentials: length, character transitions, words, path and context."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.common.batches import (
    Batches,
    binary_array,
    split_batches,
    map_batches,
    get_bytes_and_offsets,
)
from tillhouse.llm.secrets.candidates import Candidate

DICTIONARY_WORDS = 50_000
_SHORTEST_WORD, _LONGEST_WORD = 3, 12
_TEXT_BATCH_BYTES = 1 << 22

# Keywords that appear near credentials, near benign random strings, and inside placeholders.
CREDENTIAL_WORDS = frozenset(
    "access api apikey auth authorization bearer credential credentials key pass passphrase passwd password "
    "private pwd secret token".split()
)
BENIGN_WORDS = frozenset(
    "build checksum commit digest etag fingerprint hash id image integrity md order public request revision sha "
    "trace uuid version".split()
)
PLACEHOLDER_WORDS = frozenset(
    "change changeme default dummy enter environ example getenv here insert none null placeholder redacted "
    "replace required sample string test todo your".split()
)
# Path keywords that indicate configuration files and example files.
_CONFIG_PATH_WORDS = frozenset(
    "cfg conf config credentials deploy env ini prod secrets settings yaml yml".split()
)
_EXAMPLE_PATH_WORDS = frozenset(
    "doc docs example examples fixtures lock md readme sample spec test tests".split()
)
# Key prefixes of widely used services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "eyJ",
    "ghp_",
    "gho_",
    "github_pat_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
)

_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_TRAILING_ASSIGNMENT_PATTERN = re.compile(r"""[=:>][ \t]*["']?$""")
_CHAR_CLASSES = bytes(
    ord(
        "a"
        if char.islower()
        else "A" if char.isupper() else "0" if char.isdigit() else "."
    )
    for char in (bytes([byte]) for byte in range(256))
)
_LOWERCASE_TABLE = np.array(
    [ord(chr(byte).lower()) if bytes([byte]).isalpha() else 32 for byte in range(256)],
    np.uint8,
)


def build_corpus_dictionary(
    docs: DataFrame, size: int = DICTIONARY_WORDS
) -> frozenset[str]:
    """Return the ``size`` most frequent lowercased ASCII words that occur more than once in the ``text`` column."""

    def count_words(batches: Batches) -> Batches:
        for chunk in split_batches(batches, limit=_TEXT_BATCH_BYTES):
            data, offsets = get_bytes_and_offsets(chunk["text"])
            words = pc.ascii_split_whitespace(
                binary_array(_LOWERCASE_TABLE[data], offsets).view(pa.string())
            ).flatten()
            words, counts = words.value_counts().flatten()
            lengths = pc.binary_length(words).to_numpy()
            has_valid_length = pa.array(
                (lengths >= _SHORTEST_WORD) & (lengths <= _LONGEST_WORD)
            )
            yield pa.record_batch({"word": words, "uses": counts}).filter(
                has_valid_length
            )

    counts = map_batches(docs.select("text"), count_words, "word string, uses long")
    totals = (
        counts.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .filter(F.col("uses") > 1)
    )
    return frozenset(
        totals.orderBy(F.desc("uses"), "word").limit(size).toArrow()["word"].to_pylist()
    )


def extract_features(candidate: Candidate, dictionary: Collection[str]) -> list[float]:
    """Return the random forest's feature vector for a candidate, which must be non-empty."""
    value = candidate.candidate
    return [
        len(value),
        *_transitions(value),
        _dictionary_coverage(value.lower(), dictionary),
        not PLACEHOLDER_WORDS.isdisjoint(_words(value)) or "EXAMPLE" in value,
        value.startswith(KEY_PREFIXES),
        *(
            not keywords.isdisjoint(_words(candidate.path))
            for keywords in (_CONFIG_PATH_WORDS, _EXAMPLE_PATH_WORDS)
        ),
        *_extract_context_features(candidate),
    ]


def _transitions(value: str) -> list[float]:
    """Compute character-class, transition, entropy and hex features.

    Generated strings switch character class frequently; words, numbers and filler do not.
    """
    data = value.encode(errors="replace")
    classes = data.translate(_CHAR_CLASSES)
    size = len(data)
    counts = Counter(data).values()
    return [
        *(classes.count(char_class) / size for char_class in b"aA0."),
        sum(a != b for a, b in pairwise(classes)) / size,
        sum(0 <= b - a <= 1 for a, b in pairwise(data)) / size,
        -sum(count / size * math.log2(count / size) for count in counts),
        not data.strip(b"0123456789abcdefABCDEF"),
    ]


def _dictionary_coverage(value: str, dictionary: Collection[str]) -> float:
    """Return the fraction of characters in ``value`` covered by words in ``dictionary``."""
    covered = covered_end = 0
    for start in range(len(value)):
        for end in range(
            min(start + _LONGEST_WORD, len(value)),
            max(start + _SHORTEST_WORD - 1, covered_end),
            -1,
        ):
            if value[start:end] in dictionary:
                covered = covered + end - max(start, covered_end)
                covered_end = end
                break
    return covered / len(value)


def _extract_context_features(candidate: Candidate) -> list[float]:
    preceding_words = _words(candidate.before)[::-1]
    return [
        *(
            _keyword_proximity(preceding_words, keywords)
            for keywords in (CREDENTIAL_WORDS, BENIGN_WORDS)
        ),
        _keyword_proximity(_words(candidate.after), CREDENTIAL_WORDS),
        bool(_TRAILING_ASSIGNMENT_PATTERN.search(candidate.before[-8:])),
        candidate.before.endswith(":") and candidate.after.startswith("@"),
    ]


def _keyword_proximity(words: list[str], keywords: Collection[str]) -> float:
    return next(
        (1 / distance for distance, word in enumerate(words, 1) if word in keywords),
        0.0,
    )


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]
