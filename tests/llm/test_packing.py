"""Sequence packing tests that verify an exact round trip through the tokenizer."""

import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallystar.llm import queries
from tallystar.llm.packing import (
    PackingConfig,
    get_default_tokenizer_path,
    pack_documents,
    build_padded_sequences,
)
from tallystar.llm.tokens import Encoder
from tests.duck import fetch
from tests.llm.made_up import documents, edge_case_rows, with_clashing_columns

FRAGMENTS = [
    *"aZ9é×中 \n\t\r.,'<|\x1c\x00\x85\xa0́ 🙂",
    "'s",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
]


def encode_token_bytes(tokenizer: Tokenizer, text: str | None) -> bytes:
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
    ).tobytes()


def sequence_lengths(pieces) -> list[int]:
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return sorted(lengths.values())


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_default_tokenizer_path())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(name):
    tokenizer_json = Path(get_default_tokenizer_path()).with_name(name).read_text()
    encoder = Encoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_token_ids_match(texts):
        assert encoder.encode(pa.array(texts)) == [
            encode_token_bytes(reference_tokenizer, text)[:-4] for text in texts
        ]

    assert_token_ids_match()


def test_sample_is_packed_losslessly_with_little_padding(spark, sample_dir, tokenizer):
    token_bytes = {
        doc_id: encode_token_bytes(tokenizer, text)
        for doc_id, text in fetch(sample_dir, "SELECT doc_id, text FROM documents")
    }
    pieces = sorted(queries.packed_pieces(spark, sample_dir).collect())
    packed_counts = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (start, 4 * doc_tokens) == (
            packed_counts[doc_id],
            len(token_bytes[doc_id]),
        )
        assert checksum == zlib.crc32(
            token_bytes[doc_id][4 * start : 4 * (start + length)]
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(data) // 4 for doc_id, data in token_bytes.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)


def test_preserves_all_edge_case_tokens_across_partitions(spark, tokenizer):
    docs = with_clashing_columns(documents(spark, edge_case_rows())).repartition(20)
    pieces = pack_documents(
        docs, packing=PackingConfig(length=100, open_windows=2)
    ).collect()

    def explode_tokens(doc_id, start: int, token_bytes: bytes) -> list[tuple]:
        return [
            (doc_id or 0, *pair)
            for pair in enumerate(np.frombuffer(token_bytes, "<u4").tolist(), start)
        ]

    expected = [
        token
        for doc_id, text in edge_case_rows()
        for token in explode_tokens(doc_id, 0, encode_token_bytes(tokenizer, text))
    ]
    assert sorted(
        token for p in pieces for token in explode_tokens(p.doc_id, p.start, p.ids)
    ) == sorted(expected)
    assert max(sequence_lengths(pieces)) == 100


def test_best_fit_closes_fullest_window_and_merges_remaining_windows(spark):
    sizes = [6, 7, 2, 5, 4, 3]
    docs = documents(
        spark, [(n, " a" * (size - 1)) for n, size in enumerate(sizes)]
    ).coalesce(1)
    extra_docs = documents(spark, [(6, " a")]).coalesce(1)
    pieces_df = pack_documents(
        docs.union(extra_docs),
        packing=PackingConfig(length=10, open_windows=2, max_gap=10),
    )
    doc_ids_by_sequence = (
        pieces_df.groupBy("sequence_id").agg({"doc_id": "collect_set"}).collect()
    )
    assert sorted(sorted(ids) for _, ids in doc_ids_by_sequence) == [
        [0, 4],
        [1, 2],
        [3, 5, 6],
    ]


@pytest.mark.parametrize(
    "words, expected", [(2, [257, 257, 1, 0, 0, 0, 0, 0]), (3, [257, 257, 257, 1])]
)
def test_sequence_is_padded_unless_length_is_power_of_two(spark, words, expected):
    pieces_df = pack_documents(
        documents(spark, [(1, " a" * words)]), packing=PackingConfig(length=8)
    )
    (sequence,) = build_padded_sequences(pieces_df, 8).collect()
    assert (np.frombuffer(sequence.ids, "<u4").tolist(), sequence.offsets) == (
        expected,
        [0],
    )


def test_empty_corpus(spark):
    assert pack_documents(documents(spark, [])).collect() == []
