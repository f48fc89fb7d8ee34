"""Bounded edit distance (Levenshtein) checks for pairs of strings."""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.common.arrays import lengths_to_offsets

_MAX_BATCH_CELLS = 1 << 21
_MAX_BATCH_CHARS = 5 << 18
_MAX_BATCH_MASK_BYTES = 1 << 24
_MIN_PAIRS_FOR_WORD_ARRAY = 400
_PAIRS_PER_MASKED_LINE = 4
# A byte-aligned 64-bit read yields at least this many bits from any bit offset within its first byte.
_MASK_BITS = 57


@dataclass(frozen=True)
class EditThreshold:
    """Match threshold that allows one edit per ``chars_per_edit`` characters of the shorter line.

    Very short lines, where a single edit can change the meaning, therefore only match exact duplicates.
    The allowed number of edits grows with line length and is unbounded unless ``max_edits`` is set.
    """

    max_edits: int | None = None
    chars_per_edit: int = 16

    def __post_init__(self) -> None:
        if (self.max_edits or 0) < 0 or self.chars_per_edit < 2:
            raise ValueError(
                "max_edits must not be negative, and chars_per_edit must be at least 2"
            )

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the number of edits allowed for pairs whose shorter lines have the given ``lengths``."""
        edits = lengths // self.chars_per_edit
        return edits if self.max_edits is None else np.minimum(edits, self.max_edits)


def within_edits(a: str, b: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between ``a`` and ``b`` is at most ``limit``.

    Uses Hyyrö's banded variant (2003) of Myers' bit-parallel algorithm. Each column of the distance matrix
    is stored as bit vectors of its positive and negative vertical deltas (``vp``, ``vn``), covering only the
    ``2 * limit + 1`` rows around the diagonal. The band moves down one row per column. As in the paper,
    ``hp`` and ``hn`` are the horizontal deltas, and ``d0`` marks the diagonal deltas that are zero.
    """
    if len(a) < len(b):
        a, b = b, a
    distance = len(a) - len(b)
    if distance > limit:
        return False
    a, b = _strip_common_affixes(a, b)

    band_mask = (1 << 2 * limit + 1) - 1
    final_diagonal = 1 << limit + distance
    vn = (1 << limit) - 1
    vp = band_mask & ~vn
    # Maps each character of ``a`` to the last row it appeared in and its match mask in the band at that row.
    char_masks: dict[str, tuple[int, int]] = {}
    for row in range(len(b) + limit):
        if row < len(a):
            last_row, bits = char_masks.get(a[row], (row, 0))
            char_masks[a[row]] = row, bits >> row - last_row | 1 << 2 * limit
        if row < limit:
            continue
        last_row, bits = char_masks.get(b[row - limit], (row, 0))
        eq = bits >> row - last_row
        d0 = (((eq & vp) + vp) ^ vp | eq | vn) & band_mask
        if not d0 & final_diagonal and (distance := distance + 1) > limit:
            return False
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vp = (hn | ~(d0 >> 1 | hp)) & band_mask
        vn = d0 >> 1 & hp
    return True


def pairs_within_edits(
    longer: list[str], shorter: list[str], limits: np.ndarray
) -> np.ndarray:
    """Evaluate :func:`within_edits` for a batch of pairs of similar length.

    The length difference within a pair must not exceed its limit. Each band only needs the ``limit + 1``
    diagonals from which the final diagonal is still reachable. Comparison is fastest when pairs that share
    the same longer line are adjacent.
    """
    if len(limits) < 2:
        return np.fromiter(map(within_edits, longer, shorter, limits.tolist()), bool)
    lines = set(longer)
    max_length = max(map(len, lines))
    if (
        len(limits)
        >= max(_MIN_PAIRS_FOR_WORD_ARRAY, _PAIRS_PER_MASKED_LINE * len(lines))
        and limits.max() < _MASK_BITS
    ):
        if (
            len(lines) * len(set().union(*lines)) + 8 * len(set(shorter))
        ) * max_length <= _MAX_BATCH_MASK_BYTES:
            return _match_with_bitmasks(longer, shorter, limits)
    elif len(limits) * max_length <= _MAX_BATCH_CHARS:
        return _match_with_packed_bands(longer, shorter, limits)
    halves = slice(len(limits) // 2), slice(len(limits) // 2, None)
    return np.concatenate(
        [
            pairs_within_edits(longer[half], shorter[half], limits[half])
            for half in halves
        ]
    )


def _match_with_bitmasks(
    longer: list[str], shorter: list[str], limits: np.ndarray
) -> np.ndarray:
    """Match pairs with recurring lines, encoding each line once and pruning pairs that exceed their edit limit."""
    (longer, long_ids), (shorter, short_ids) = _factorize_lines(
        longer
    ), _factorize_lines(shorter)
    long_lengths, short_lengths = (
        np.fromiter(map(len, lines), np.int64) for lines in (longer, shorter)
    )
    length_diff = long_lengths[long_ids] - short_lengths[short_ids]
    num_cols = max(1, short_lengths.max())
    upper_width = (limits - length_diff) // 2
    masks, line_offsets, char_offsets = _build_position_masks(
        longer, num_cols + _MASK_BITS
    )
    chars = _to_padded_matrix(shorter, num_cols)

    pair_ids = np.arange(len(limits))
    edits_left = limits - length_diff
    starts = line_offsets[long_ids] - upper_width
    final_bit = (upper_width + length_diff).astype(np.uint64)
    vn = ((1 << upper_width) - 1).astype(np.uint64)
    vp = ~vn
    for start_col in range(0, num_cols, 32):
        block = chars[start_col : start_col + 32]
        final_diagonal = 1 << final_bit
        d0_counts = np.zeros_like(final_bit)
        for column, offsets in enumerate(
            char_offsets.take(block, mode="clip"), start_col
        ):
            bit_offsets = (offsets + column).take(short_ids) + starts
            eq = masks.take(bit_offsets >> 3) >> (bit_offsets & 7).view(np.uint64)
            d0 = ((eq & vp) + vp) ^ vp | eq | vn
            d0_counts += d0 & final_diagonal
            hp, d0_shifted = vn | ~(d0 | vp), d0 >> 1
            vp = d0 & vp | ~(d0_shifted | hp)
            vn = d0_shifted & hp
        edits_left -= len(block) - (d0_counts >> final_bit).view(np.int64)
        if not len(active := np.flatnonzero(edits_left >= 0)):
            return np.zeros(len(limits), bool)
        state = pair_ids, edits_left, starts, short_ids, final_bit, vp, vn
        pair_ids, edits_left, starts, short_ids, final_bit, vp, vn = (
            array.take(active) for array in state
        )
    return np.bincount(pair_ids, minlength=len(limits)) > 0


def _build_position_masks(
    lines: list[str], width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a position bitmask per line and character, stored as overlapping 64-bit words, one per byte offset.

    Returns the masks, the bit offsets by line and the bit offsets by code point. A mask starts at the sum of
    its two offsets. The last code point offset also covers all larger code points.
    """
    codes = _to_padded_matrix(lines, width)
    mask_bytes = width // 8 + 16
    is_present = np.append(np.bincount(codes.ravel()) > 0, False)
    char_offsets = 8 * mask_bytes * np.cumsum(is_present) * is_present
    line_bytes = mask_bytes * (np.count_nonzero(is_present) + 1)
    line_offsets = 8 * line_bytes * np.arange(len(lines)) + 32
    bits = np.zeros(line_bytes * len(lines) + 7, np.uint8)
    for bit in range(8):
        bits[
            char_offsets[codes[bit::8]]
            + line_offsets
            + np.arange(bit, width, 8)[:, None]
            >> 3
        ] |= (1 << bit)
    return (
        np.ndarray(len(bits) - 7, "<u8", bits, strides=1).copy(),
        line_offsets,
        char_offsets,
    )


def _factorize_lines(lines: list[str]) -> tuple[list[str], np.ndarray]:
    """Return the distinct ``lines`` and each input line's index into them."""
    line_to_index = {line: index for index, line in enumerate(dict.fromkeys(lines))}
    return list(line_to_index), np.fromiter(map(line_to_index.get, lines), np.int64)


def _match_with_packed_bands(
    longer: list[str], shorter: list[str], limits: np.ndarray
) -> np.ndarray:
    """Match all pairs at once by packing their bands into adjacent lanes, each with a carry bit at the top.

    Uses an array of machine words when there are many narrow bands, and a single Python integer otherwise.
    """
    length_diff = np.array(
        [len(a) - len(b) for a, b in zip(longer, shorter, strict=True)]
    )
    upper_width = (limits - length_diff) // 2
    num_cols = max(1, *map(len, shorter))
    lane_bits = (max(int(limits.max()) + 1, num_cols.bit_length()) // 8 + 1) * 8
    if use_words := lane_bits <= 64 and len(limits) >= _MIN_PAIRS_FOR_WORD_ARRAY:
        lane_bits = 1 << (lane_bits - 1).bit_length()
    # A common suffix does not change the edit distance, so all strings are right-padded to the same length.
    # The left padding can be any character, because reaching it costs as much as skipping it.
    padded = [
        " " * padding + line
        for padding, line in zip(upper_width.tolist(), longer, strict=True)
    ]
    diagonals = sliding_window_view(
        _to_padded_matrix(padded, num_cols + lane_bits), lane_bits, axis=0
    )[:num_cols].transpose(2, 0, 1)
    chars = _to_padded_matrix(shorter, num_cols)

    def to_bit_vector(lanes: np.ndarray) -> np.ndarray | int:
        return (
            lanes.ravel().view(f"<u{lane_bits // 8}")
            if use_words
            else int.from_bytes(lanes.tobytes(), "little")
        )

    def pack_bits(bits: np.ndarray) -> np.ndarray | int:
        return to_bit_vector(
            np.packbits(
                np.broadcast_to(bits, (len(limits), lane_bits)), bitorder="little"
            )
        )

    bit = np.arange(lane_bits)
    band_mask = pack_bits(bit < lane_bits - 1)
    carry_mask = pack_bits(bit == lane_bits - 1)
    final_diagonal = pack_bits(bit == (upper_width + length_diff)[:, None])
    vn = pack_bits(bit < upper_width[:, None])
    vp, d0_counts = band_mask ^ vn, 0
    step = max(1, _MAX_BATCH_CELLS // (len(limits) * lane_bits))
    for start in range(0, num_cols, step):
        for column in _build_equality_bits(
            diagonals[:, start : start + step], chars[start : start + step]
        ):
            eq = to_bit_vector(column)
            d0 = (((eq & vp) + vp) ^ vp | eq | vn) & band_mask
            d0_counts += (
                (d0 & final_diagonal) + band_mask & carry_mask
            ) >> lane_bits - 1
            hp = vn | band_mask ^ (d0 | vp)
            d0_shifted = d0 >> 1 & band_mask
            vp = d0 & vp | band_mask ^ (d0_shifted | hp)
            vn = d0_shifted & hp
    if not use_words:
        counts = np.frombuffer(
            d0_counts.to_bytes(len(limits) * lane_bits // 8, "little"),
            f"V{lane_bits // 8}",
        )
        d0_counts = [int.from_bytes(count, "little") for count in counts.tolist()]
    return length_diff + num_cols - np.array(d0_counts, np.int64) <= limits


def to_code_points(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``lines`` and the offsets that delimit each line."""
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    return codes, lengths_to_offsets(np.fromiter(map(len, lines), np.int64))


def _to_padded_matrix(lines: list[str], width: int) -> np.ndarray:
    """Encode each line as a column of code points, zero-padded to ``width``, using the smallest dtype that fits."""
    codes = np.array(lines, f"U{width}").view(np.uint32).reshape(len(lines), width)
    return np.ascontiguousarray(codes.astype(np.min_scalar_type(codes.max())).T)


def _build_equality_bits(diagonals: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """Build a packed bitmask per column and pair, marking the ``diagonals`` that match the column's character."""
    planes = np.zeros(diagonals[::8].shape, np.uint8)
    eq = np.empty(planes.shape, bool)
    for bit in reversed(range(8)):
        planes += planes
        planes |= np.equal(diagonals[bit::8], chars, out=eq).view(np.uint8)
    return np.stack(planes, axis=-1)


def _strip_common_affixes(longer: str, shorter: str) -> tuple[str, str]:
    prefix_len = bisect_left(
        range(len(shorter)),
        True,
        key=lambda end: not longer.startswith(shorter[: end + 1]),
    )
    suffix_len = bisect_left(
        range(len(shorter) - prefix_len),
        True,
        key=lambda size: not longer.endswith(shorter[-size - 1 :]),
    )
    return (
        longer[prefix_len : len(longer) - suffix_len],
        shorter[prefix_len : len(shorter) - suffix_len],
    )
