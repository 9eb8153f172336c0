"""Language-independent text statistics covering length, character classes and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tallystar.llm.batches import bounds_to_segment_ids, find_run_starts
from tallystar.llm.words import hash_bytes, hash_ranges_polynomial, split_words

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".?",
    "commas": b",;:",
    "symbols": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (
                i
                for i, class_bytes in enumerate(_BYTE_CLASSES.values(), 1)
                if byte in class_bytes
            ),
            0,
        )
        for byte in range(0x100)
    ],
    np.uint8,
)
_NGRAM_LENGTHS = (1, 2, 5)

STATISTIC_NAMES = (
    "log_words",
    "brevity",
    "word_length",
    "short_words",
    "doubled_words",
    *(f"repeated_{length}_grams" for length in _NGRAM_LENGTHS),
    "repeated_lines",
    *_BYTE_CLASSES,
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text in ``STATISTIC_NAMES`` order. Fractions are square-rooted to spread out small values."""
    words, num_texts = split_words(texts), len(texts)
    text_ids = words.texts
    hashes = words.hashes()
    word_lengths = words.ends - words.starts
    word_counts = np.diff(words.bounds)

    def average_per_word(
        word_text_ids: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(word_text_ids, values, num_texts) / np.maximum(
            word_counts, 1
        )

    fractions = [
        average_per_word(text_ids[word_lengths <= 3]),
        average_per_word(
            text_ids[1:][(hashes[1:] == hashes[:-1]) & (np.diff(text_ids) == 0)]
        ),
    ]
    for length in _NGRAM_LENGTHS:
        starts = np.flatnonzero(
            np.arange(len(text_ids)) + length <= words.bounds[text_ids + 1]
        )
        fractions.append(
            _duplicate_fraction(
                hash_ranges_polynomial(hashes, starts, starts + length),
                text_ids[starts],
                num_texts,
            )
        )

    line_bounds = np.union1d(
        words.offsets, np.flatnonzero(words.data == ord("\n"))[:, None] + [0, 1]
    )
    is_line = words.data[line_bounds[:-1]] != ord("\n")
    starts = line_bounds[:-1][is_line]
    ends = line_bounds[1:][is_line]
    line_text_ids = np.searchsorted(words.offsets, starts, "right") - 1
    fractions.append(
        _duplicate_fraction(
            hash_bytes(words.data, starts, ends), line_text_ids, num_texts
        )
    )

    num_classes = 1 + len(_BYTE_CLASSES)
    class_counts = np.bincount(
        bounds_to_segment_ids(words.offsets) * num_classes
        + _BYTE_CLASS_LOOKUP[words.data],
        minlength=num_texts * num_classes,
    )
    fractions += list(
        class_counts.reshape(num_texts, num_classes).T[1:]
        / np.maximum(np.diff(words.offsets), 1)
    )
    length_features = [
        np.log1p(word_counts),
        1 / np.sqrt(1 + word_counts),
        np.log1p(average_per_word(text_ids, word_lengths)),
    ]
    return np.column_stack([*length_features, *np.sqrt(fractions)]).astype(np.float32)


def _duplicate_fraction(
    hashes: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return the fraction of each text's hashes that duplicate an earlier hash in the same text."""
    keys = np.sort((text_ids << 44) | (hashes >> 20).view(np.int64))
    totals = np.bincount(text_ids, minlength=num_texts)
    return (
        totals - np.bincount(keys[find_run_starts(keys)] >> 44, minlength=num_texts)
    ) / np.maximum(totals, 1)
