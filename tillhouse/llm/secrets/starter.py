"""Synthetic labelled findings to bootstrap training on a corpus that has no reviewed findings yet.

Credentials and common false positives are randomly generated and embedded among words from the corpus.
None of them is real. Reviewed findings can supplement or replace this data.
"""

from __future__ import annotations

import random
import string
import uuid
from collections.abc import Collection, Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.secrets.candidates import Candidate, find_candidate_spans
from tillhouse.llm.secrets.features import (
    CREDENTIAL_WORDS,
    BENIGN_WORDS,
    KEY_PREFIXES,
    PLACEHOLDER_WORDS,
)
from tillhouse.operators.frames import create_local_dataframe

NUM_STARTER_FINDINGS = 12_000

_HEX = "0123456789abcdef"
_UPPER_ALPHANUMERIC = string.ascii_uppercase + string.digits
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"

# Credential variable names, assignment syntaxes and file paths to sample from.
_CREDENTIAL_NAMES = (
    "password passwd pwd db_password secret client_secret secret_key token auth_token access_token api_key apiKey "
    "access_key private_key"
).split()
_ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    '{}="{}"',
    "{}: {}",
    "{} = '{}'",
    '"{}": "{}",',
)
_PATHS = (
    "",
    "",
    "web",
    "forum",
    ".env",
    "deploy/prod.yaml",
    "src/app.py",
    "docs/readme.md",
    "tests/test_app.py",
)


def generate_starter_findings(
    spark: SparkSession,
    dictionary: Collection[str],
    num_findings: int = NUM_STARTER_FINDINGS,
    seed: int = 0,
) -> DataFrame:
    """Generate ``num_findings`` labelled findings with the schema that ``train_secret_model`` expects."""
    rows = islice(_SnippetGenerator(dictionary, seed).findings(), num_findings)
    return create_local_dataframe(
        spark,
        rows,
        "candidate string, before string, after string, path string, is_secret boolean",
    )


class _SnippetGenerator:
    """Generates snippets as (template, value) pairs, where the template has one ``{}`` for the value."""

    def __init__(self, dictionary: Collection[str], seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice
        self._vocabulary = sorted(
            ({*dictionary} | BENIGN_WORDS) - CREDENTIAL_WORDS - PLACEHOLDER_WORDS
        )

    def findings(self) -> Iterator[tuple]:
        """Yield each scanner candidate that overlaps a generated value, with its ground-truth label."""
        while True:
            is_secret = self._random.random() < 0.4
            template, value = self._credential() if is_secret else self._look_alike()
            prefix, suffix = template.split("{}")
            left_context = f"{self._words(8, ' ')}{self._pick(' \n')}{prefix}"
            text = f"{left_context}{value}{suffix}{self._pick([' ', ' ', '\n', '. ', '!! '])}{self._words(8, ' ')}"
            if self._random.random() < 0.1 and not value.startswith(KEY_PREFIXES):
                text = text.upper()
            for start, end in find_candidate_spans(text):
                if start < len(left_context) + len(value) and end > len(left_context):
                    yield (
                        *Candidate.at(text, start, end, self._pick(_PATHS)),
                        is_secret,
                    )

    def _credential(self) -> tuple[str, str]:
        match self._random.randrange(10):
            case 0 | 1:
                return self._anywhere(), self._pick(KEY_PREFIXES[:2]) + self._drawn(
                    _UPPER_ALPHANUMERIC[: self._pick([26, 36])], 16
                )
            case 2:
                return self._anywhere(), self._pick(KEY_PREFIXES[2:]) + self._drawn(
                    _ALPHANUMERIC, 20, 80
                )
            case 3:
                return (
                    self._pick([self._assigned(_CREDENTIAL_NAMES), self._in_url()]),
                    self._chosen_password(),
                )
            case 4:
                return (
                    self._pick(
                        [
                            "Authorization: Bearer {}",
                            "the api key is {}",
                            self._in_url(),
                        ]
                    ),
                    self._generated(),
                )
            case 5:
                body = "\n".join(
                    self._drawn(_BASE64, 64) for _ in range(self._random.randint(1, 3))
                )
                return (
                    "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----",
                    body,
                )
            case _:
                return self._assigned(_CREDENTIAL_NAMES), self._generated()

    def _look_alike(self) -> tuple[str, str]:
        match self._random.randrange(12):
            case 0 | 1:
                name = self._pick(sorted(BENIGN_WORDS))
                return (
                    self._pick([self._assigned([name]), name + " {}"]),
                    self._generated(),
                )
            case 2:
                identifier = str(
                    uuid.UUID(int=self._random.getrandbits(128), version=4)
                )
                return self._in_prose(), self._pick(
                    [identifier, self._drawn(_HEX, self._pick([32, 40, 64]))]
                )
            case 3:
                return self._in_prose(), self._drawn(string.digits, 16, 20)
            case 4 | 5:
                return (
                    self._pick(
                        [self._assigned(_CREDENTIAL_NAMES)] * 3 + [self._in_url()]
                    ),
                    self._placeholder(),
                )
            case 6:
                prefix = self._pick(KEY_PREFIXES)
                return self._anywhere(), prefix + self._pick(
                    [self._drawn(_UPPER_ALPHANUMERIC, 9) + "EXAMPLE", self._filler(16)]
                )
            case 7:
                return self._in_prose(), self._words(
                    self._random.randint(3, 6), self._pick("/_-")
                )
            case 8:
                return self._in_prose(), self._drawn(string.ascii_lowercase, 16, 28)
            case _:
                apply_case = self._pick(
                    [str.lower, str.lower, str.capitalize, str.title, str.upper]
                )
                return self._in_prose(), apply_case(
                    self._words(self._random.randint(2, 5), " ")
                ).replace(" ", "")

    def _placeholder(self) -> str:
        name = self._pick(_CREDENTIAL_NAMES)
        word = self._pick(sorted(PLACEHOLDER_WORDS))
        variants = (
            f"{word}_{name}_here",
            f"<{word}-{name}>",
            f"${{{name.upper()}}}",
            f"settings.{name}",
            word,
        )
        return self._pick(
            [*variants, f"{word}_{name}".upper(), self._filler(6), self._filler(6)]
        )

    def _filler(self, min_length: int) -> str:
        return (self._pick(["x", "X", "*", "0", "1234567890"]) * 40)[
            : self._random.randint(min_length, 40)
        ]

    def _generated(self) -> str:
        return self._drawn(
            self._pick(
                [_HEX, _HEX, _ALPHANUMERIC, _BASE64, _UPPER_ALPHANUMERIC.lower()]
            ),
            10,
            64,
        )

    def _chosen_password(self) -> str:
        apply_case = self._pick([str.lower, str.capitalize])
        return (
            apply_case(self._words(1, ""))
            + self._drawn(string.digits, 1, 4)
            + self._drawn("!#$%", 0, 1)
        )

    def _assigned(self, names: list[str]) -> str:
        return self._pick(_ASSIGNMENT_TEMPLATES).format(self._pick(names), "{}")

    def _anywhere(self) -> str:
        return self._pick(
            ["{}", "{}", self._assigned([*_CREDENTIAL_NAMES, "access_key_id"])]
        )

    def _in_prose(self) -> str:
        return self._pick(
            ["{}"] * 4
            + [
                f"{self._pick(_CREDENTIAL_NAMES)} {self._words(self._random.randint(1, 3), ' ')} {{}}"
            ]
        )

    def _in_url(self) -> str:
        return f"postgres://{self._words(1, '')}:{{}}@db.example.com"

    def _drawn(self, alphabet: str, min_length: int, max_length: int = 0) -> str:
        return "".join(
            self._random.choices(
                alphabet,
                k=self._random.randint(min_length, max(min_length, max_length)),
            )
        )

    def _words(self, count: int, separator: str) -> str:
        return separator.join(self._random.choices(self._vocabulary, k=count))
