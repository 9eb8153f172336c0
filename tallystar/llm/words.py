"""Tokenize and hash batches of text directly on their UTF-8 bytes.

A word is a sequence of letters and digits. All non-ASCII characters count as letters, except those in the common
punctuation and symbol blocks. Chinese and Japanese are written without spaces, so each of their characters is a word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallystar.llm.batches import bounds_to_segment_ids, ranges

_BLOCK_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(_BLOCK_BYTES + 1)], np.uint64
)
# The multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class Words(NamedTuple):
    """A tokenized batch of texts.

    Text ``i`` is ``data[offsets[i]:offsets[i + 1]]`` and contains the words at indices ``bounds[i]:bounds[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return bounds_to_segment_ids(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_bytes(self.data, self.starts, self.ends)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes and the offsets that delimit each text."""
    _, offsets, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(offsets, offset_dtype)[
        texts.offset : texts.offset + len(texts) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_lowercase_words(texts: pa.Array) -> Words:
    """Lowercase the texts and split them into words."""
    return split_words(pc.utf8_lower(texts))


def split_words(texts: pa.Array) -> Words:
    """Split the texts into words, preserving case. ``texts`` must not contain nulls."""
    data, offsets = get_utf8_buffers(texts)
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (
        ((data | 0x20) - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )

    lead_offsets = np.flatnonzero(data >= 0xC2)
    first = data[lead_offsets]
    second = data[lead_offsets + 1]
    # U+0080 to U+00BF and U+2000 to U+303F contain symbols, and U+FF00 to U+FF3F contains full-width punctuation.
    is_symbol = (
        (first == 0xE2)
        | ((first == 0xE3) & (second == 0x80))
        | ((first == 0xEF) & (second == 0xBC))
    )
    in_word[lead_offsets[first == 0xC2, None] + [1, 2]] = False
    in_word[lead_offsets[is_symbol, None] + [1, 2, 3]] = False

    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    is_boundary[lead_offsets[(first >= 0xE3) & (first <= 0xE9), None] + [0, 3]] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range in ``data``. Ranges may have any length."""
    padded = np.concatenate([data, np.zeros(_BLOCK_BYTES, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, _BLOCK_BYTES)])
    multi_block = np.flatnonzero(lengths > _BLOCK_BYTES)
    if len(multi_block):
        counts = (lengths[multi_block] - 1) // _BLOCK_BYTES
        range_ids = np.repeat(multi_block, counts)
        offsets = _BLOCK_BYTES * ranges(np.ones_like(counts), counts)
        tail = (
            blocks[starts[range_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - offsets, _BLOCK_BYTES)]
        )
        hashes[multi_block] += np.add.reduceat(
            mix64(tail + offsets.astype(np.uint64) * _GOLDEN),
            np.cumsum(counts) - counts,
        )
    return hashes


def hash_ranges_polynomial(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each range of ``hashes``, using prefix sums so overlaps add no cost."""
    powers = np.cumprod(np.full(len(hashes) + 1, _GOLDEN))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1])])
    return mix64(
        (sums[ends] - sums[starts])
        * np.cumprod(np.full_like(powers, pow(int(_GOLDEN), -1, 2**64)))[starts]
    )
