"""Test the byte-level helpers against pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm.batches import split_batches, rebatch_by_key
from tallystar.llm.words import hash_ranges_polynomial, split_words

TEXTS = st.lists(st.text("aZ09é_ .\n«—。，中あ", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_split_words_matches_regex_and_hashes_are_one_to_one(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    expected = [
        (i, word)
        for i, text in enumerate(texts)
        for word in re.findall("[aZ09é]+|[中あ]", text)
    ]
    assert list(zip(words.texts, actual, strict=True)) == expected
    assert (
        len(set(zip(actual, words.hashes(), strict=True)))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_ngram_hash_is_position_independent_and_order_sensitive():
    hashes = split_words(pa.array(["a b c x a b c b a"])).hashes()
    first_hash, second_hash, reversed_hash = hash_ranges_polynomial(
        hashes, np.array([0, 4, 6]), np.array([3, 7, 9])
    )
    assert first_hash == second_hash != reversed_hash


def test_split_batches_preserves_rows_without_truncating_text():
    texts = ["a" * 300, None, "b", "c" * 10, *["d"] * 9]
    batches = list(
        split_batches(
            [pa.record_batch({"text": texts}), pa.record_batch({"text": texts})[:0]],
            256,
        )
    )
    assert len(batches) > 3 and [
        text for batch in batches for text in batch["text"].to_pylist()
    ] == [t or "" for t in texts]


def test_invalid_utf8_bytes_are_replaced_with_question_marks():
    # The malformed text is synthetic.
    texts = pa.array([b"caf\xe9 \xe3\x80", "é".encode()]).view(pa.string())
    (batch,) = split_batches([pa.record_batch({"text": texts})])
    assert batch["text"].to_pylist() == ["caf? ??", "é"]


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
def test_rebatch_by_key_does_not_split_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    key_batches = [table["key"].to_pylist() for table in rebatch_by_key(batches, "key")]
    assert sum(key_batches, []) == sorted(keys) and sum(
        len(set(batch)) for batch in key_batches
    ) == len(set(keys))
