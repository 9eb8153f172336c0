"""Tests for substring deduplication against a sequential reference implementation."""

import random
import re
from itertools import islice

from tallystar.llm import queries
from tallystar.llm.substring_dedup import remove_repeated_spans
from tests.duck import fetch
from tests.llm.made_up import (
    documents,
    sort_rows,
    edge_case_rows,
    prose,
    with_clashing_columns,
)


def split_sentence(sentence: str) -> list[str]:
    words = list(re.finditer(r"[^\W_]+", sentence))
    boundaries = [0]
    for word, next_word in zip(words, words[1:]):
        word_bytes = word[0].encode().lower()
        if (
            len(words) > 30
            and (len(word_bytes) + word_bytes[0] + word_bytes[-1]) % 3 == 0
        ):
            boundaries.append(next_word.start())
    return [
        sentence[start:end] for start, end in zip(boundaries, [*boundaries[1:], None])
    ]


def tokenize_sentences(text: str) -> list[tuple[str, list[str]]]:
    words = list(re.finditer(r"[^\W_]+", text))
    delimiters = (
        re.match(r"(?s).*(?:[.!?].*\s|\n.*\s|\n)", text[a.end() : b.start()])
        for a, b in zip(words, words[1:])
    )
    boundaries = [
        0,
        *(
            word.end() + delimiter.end()
            for word, delimiter in zip(words, delimiters)
            if delimiter
        ),
        len(text),
    ]
    segments = [
        segment
        for start, end in zip(boundaries, boundaries[1:])
        for segment in split_sentence(text[start:end])
    ]
    return [
        (segment, re.findall(r"[^\W_]+", segment.encode().lower().decode()))
        for segment in segments
    ]


def compute_spans(word_counts: list[int]) -> list[tuple[int, int]]:
    def has_min_words(start: int, end: int) -> bool:
        return sum(word_counts[start:end]) >= (20 if end - start >= 3 else 30)

    spans = set()
    for boundary in range(len(word_counts) + 1):
        spans.update(
            islice(
                (
                    (boundary, end)
                    for end in range(boundary, len(word_counts) + 1)
                    if has_min_words(boundary, end)
                ),
                1,
            )
        )
        spans.update(
            islice(
                (
                    (start, boundary)
                    for start in range(boundary, -1, -1)
                    if has_min_words(start, boundary)
                ),
                1,
            )
        )
    return sorted(spans)


def reference_dedup(rows: list[tuple]) -> list[tuple]:
    first_doc_ids, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        sentences, seen_in_doc, removed_indices = (
            tokenize_sentences(text or ""),
            set(),
            set(),
        )
        for start, end in compute_spans([len(words) for _, words in sentences]):
            span = tuple(word for _, words in sentences[start:end] for word in words)
            if first_doc_ids.setdefault(span, doc_id) != doc_id or span in seen_in_doc:
                removed_indices.update(range(start, end))
            seen_in_doc.add(span)
        results.append(
            (
                doc_id,
                text
                and "".join(
                    segment
                    for i, (segment, _) in enumerate(sentences)
                    if i not in removed_indices
                ),
            )
        )
    return results


def test_sample_matches_reference(spark, sample_dir):
    actual = queries.texts_without_repeats(spark, sample_dir).collect()
    expected = reference_dedup(fetch(sample_dir, "SELECT doc_id, text FROM documents"))
    assert sort_rows(row[:2] for row in actual) == sort_rows(expected) and any(
        row.removed_chars for row in actual
    )


def test_deduplicates_passages_and_preserves_short_or_unique_sentences(spark):
    passage = prose("passage", 6)
    long_sentence = prose("rambling", 1, length=70)
    footer = "Yes. No. Share this page."
    chinese = "".join(chr(0x4E00 + n) + "。" * (n % 12 == 11) for n in range(36))
    texts = [
        f"{prose(0)} {passage} {long_sentence}\n{chinese}{footer}",
        f"Été. {passage.upper()}\n{prose(1)} {footer}",
        f"It went on and {long_sentence} {prose(2)}",
        f"{prose(3, 3)} {prose(4)} {prose(3, 3)}",
        f"前言。{chinese}结束。",
        *[f"{prose(5, 2, length=25)} The. End."] * 2,
    ]
    actual = (
        remove_repeated_spans(documents(spark, reversed(list(enumerate(texts)))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        texts[0],
        f"Été. {prose(1)} {footer}",
        f"{split_sentence(f'It went on and {long_sentence}')[0]}{prose(2)}",
        f"{prose(3, 3)} {prose(4)} ",
        "前言。结束。",
        texts[5],
        "",
    ]
    assert (actual[1].removed_chars, actual[1].removed_spans) == (
        len(passage) + 1,
        [(7, 8 + len(passage))],
    )


def test_edge_cases_and_heavily_duplicated_passage_match_reference(spark, as_if_large):
    rng = random.Random(3)
    sentence_pool = [prose(n, 1, length=2 + 3 * n) for n in range(6)]
    texts = [
        " ".join(rng.choices(sentence_pool, k=9))
        + f"\n{prose('hot', 4)}" * (n % 3 == 0)
        for n in range(150)
    ]
    rows = [
        *enumerate(texts),
        *edge_case_rows(),
        (None, texts[0]),
        (-1, prose("long", 7000)[5000:90_000]),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduped_df = remove_repeated_spans(docs)
    assert deduped_df.columns == [*docs.columns, "removed_chars", "removed_spans"]
    assert sort_rows(row[:2] for row in deduped_df.collect()) == sort_rows(
        reference_dedup(rows)
    )


def test_empty_corpus(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
