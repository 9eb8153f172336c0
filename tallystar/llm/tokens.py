"""Turning texts into token ids inside a task."""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from tallystar.llm.words import get_utf8_buffers

TOKEN_ID_DTYPE = np.dtype("<u4")
CACHE_BYTES = 64 * 2**20

_BYTES_PER_ENTRY = 120
_PIECES_PER_CALL = 4096

# The kinds of the characters of one or two bytes. Nothing is assumed about longer ones.
_VISIBLE, _LETTER = 1, 2
_CHAR_CLASS_LOOKUP = np.array(
    [
        _VISIBLE * (not c.isspace()) + _LETTER * c.isalpha()
        for c in map(chr, range(0x800))
    ],
    np.uint8,
)
_BYTE_CLASS_LOOKUP = np.pad(_CHAR_CLASS_LOOKUP[:0x80], (0, 0x80))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """The worker's encoder for a tokenizer given as JSON. It outlives the task, and so does what it has cached."""
    return Encoder(definition)


class Encoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, as little-endian 32-bit integers.

    A byte-level tokenizer always starts a new token where white space follows a visible character, and where
    punctuation follows a letter. Texts are cut there, and each distinct piece is encoded only once, which is many times
    faster. Other tokenizers get whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._openers = _openers(self._tokenizer)
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text. No text may be null."""
        if not self._openers.any():
            return list(self._encode_each(texts.to_pylist()))
        data, offsets = get_utf8_buffers(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[1:-1] = _classify_bytes(data)[:-1] & self._openers.take(data[1:])
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        pieces = pa.LargeStringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
        )
        pieces = pieces.dictionary_encode()
        ids = pa.array(
            self._recall(pieces.dictionary.to_numpy(False).tolist()), pa.large_binary()
        ).take(pieces.indices)
        bounds = np.frombuffer(ids.buffers()[1], np.int64)[
            np.searchsorted(cuts, offsets)
        ]
        return pa.Array.from_buffers(
            ids.type, len(texts), [None, pa.py_buffer(bounds), ids.buffers()[2]]
        ).to_pylist()

    def _recall(self, pieces: list[str]) -> list[bytes]:
        if self._known_bytes > CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        found = list(map(self._known.get, pieces))
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(
            new, self._encode_each([pieces[i] for i in new]), strict=True
        ):
            found[i] = self._known[pieces[i]] = ids
            self._known_bytes += len(pieces[i]) + len(ids) + _BYTES_PER_ENTRY
        return found

    def _encode_each(self, texts: list[str]) -> Iterator[bytes]:
        for some in batched(texts, _PIECES_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            ):
                yield np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()


def _openers(tokenizer: Tokenizer) -> np.ndarray:
    """Per byte, the kind of character after which it is sure to start a token. All zero if that is not known."""
    openers = np.zeros(0x100, np.uint8)
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    if (
        isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added
        )
    ):
        openers[list(string.whitespace.encode())] = _VISIBLE
        openers[list(string.punctuation.encode())] = _LETTER
        openers[[byte for token in added for byte in token.content.encode()]] = 0
    return openers


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """For each byte, the kind of the character that ends with it."""
    kinds = _BYTE_CLASS_LOOKUP.take(data)
    leads = np.flatnonzero((data >= 0xC2) & (data <= 0xDF))
    kinds[leads + 1] = _CHAR_CLASS_LOOKUP[
        (data[leads].astype(np.intp) & 0x1F) << 6 | data[leads + 1] & 0x3F
    ]
    return kinds
