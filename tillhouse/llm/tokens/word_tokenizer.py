"""Token ids from a ``tokenizers`` file, with each distinct word of a chunk encoded only once."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.common.arrays import lengths_to_offsets
from tillhouse.llm.common.batches import (
    binary_array,
    list_array,
    slices,
    get_bytes_and_offsets,
)
from tillhouse.llm.tokens.merges import MergeTable

_TOKENIZE_BATCH_SIZE = 1 << 16
# For these letters, Unicode normalisation changes nothing and lower-casing needs no context.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿА-я]{1,32}$"
_PROBE_TEXT = "It's  the 3rd\tO'Neil's CAFÉ,\r\n(naïve)... é ́a ΟΔΟΣ. a-b_c 12.5% 東京 €.x ×. 'll'd!! Май camelCase"

_OTHER, _BLANK, _LETTER, _PUNCTUATION = range(4)
# In UTF-8 the accented Latin-1 letters begin with this byte, as do only the two signs named here.
_LATIN_LEAD = 0xC3
_LATIN_SIGNS = tuple(sign.encode()[1] for sign in "×÷")


def _classify_byte(byte: int) -> int:
    character = bytes([byte])
    if character.isspace():
        return _BLANK
    return (
        _LETTER
        if character.isalpha()
        else _PUNCTUATION if 32 < byte < 127 and not character.isdigit() else _OTHER
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class WordTokenizer:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, only faster.

    A byte-level BPE tokenizer that lower-cases, drops white space and marks the ends of words encodes
    every word on its own. Any other tokenizer, which a probe reveals, gets whole texts, as do texts that
    spell a special token.
    """

    def __init__(self, serialised: bytes):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(serialised)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        vocabulary = self._tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [number for token, number in vocabulary.items() if token.endswith(suffix)]
        ] = True

        self._merges = MergeTable(json.loads(serialised)["model"]) if suffix else None
        probe = pa.array([_PROBE_TEXT])
        if not np.array_equal(self.encode(probe)[0], self._tokenized(probe).values):
            self._merges = None

    @property
    def works_by_word(self) -> bool:
        return self._merges is not None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, null being empty, and the offsets that delimit them."""
        data, offsets = get_bytes_and_offsets(texts)
        cuts = (
            self._word_bounds(data, offsets)
            if self.works_by_word
            else np.unique(offsets)
        )
        spans = binary_array(data, cuts).view(pa.string())
        ids = (
            self._ids_of_words(pc.ascii_rtrim_whitespace(spans))
            if self.works_by_word
            else self._tokenized(spans)
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(cuts, offsets)
        ].astype(np.int64)

    def _word_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Words start after white space, and where ASCII punctuation follows a Latin letter."""
        content = data.tobytes()
        kinds = np.frombuffer(content.translate(_BYTE_CLASSES), np.uint8)
        ends_letter = kinds == _LETTER
        accented = np.flatnonzero(data[:-1] == _LATIN_LEAD) + 1
        ends_letter[accented] = ~np.isin(data[accented], _LATIN_SIGNS)
        is_bound = np.zeros(len(data) + 1, bool)
        is_bound[1:-1] = (kinds[:-1] == _BLANK) | ends_letter[:-1] & (
            kinds[1:] == _PUNCTUATION
        )
        for token in self._special:
            end = 0
            while (place := content.find(token, end)) >= 0:
                text = np.searchsorted(offsets, place, "right")
                end = offsets[text]
                is_bound[offsets[text - 1] : end] = False
        is_bound[offsets] = True
        return np.flatnonzero(is_bound)

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary
        is_plain = pc.match_substring_regex(distinct, _PLAIN_WORD_PATTERN)
        plain = list_array(
            *self._merges.encode(
                *get_bytes_and_offsets(pc.utf8_lower(distinct.filter(is_plain)))
            )
        )
        both = pa.concat_arrays(
            [self._tokenized(distinct.filter(pc.invert(is_plain))), plain]
        )
        places = pc.inverse_permutation(pc.sort_indices(is_plain).cast(pa.int32()))
        return both.take(places.take(encoded.indices))

    def _tokenized(self, texts: pa.Array) -> pa.ListArray:
        lists = []
        for part in slices(get_bytes_and_offsets(texts)[1], _TOKENIZE_BATCH_SIZE):
            spelled = [
                text.decode(errors="replace")
                for text in texts[part].view(pa.binary()).to_pylist()
            ]
            lists += (
                each.ids
                for each in self._tokenizer.encode_batch_fast(
                    spelled, add_special_tokens=False
                )
            )
        return list_array(
            np.fromiter(chain.from_iterable(lists), np.int32),
            lengths_to_offsets(list(map(len, lists))),
        )


@lru_cache(maxsize=1)
def tokenizer_of(serialised: bytes) -> WordTokenizer:
    """The loaded tokenizer, kept from task to task."""
    return WordTokenizer(serialised)
