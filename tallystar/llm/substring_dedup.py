"""Substring deduplication using a sliding window of sentences.

Each span of consecutive sentences is hashed, and the hashes are joined across the corpus. The first occurrence of a
span is kept; the sentences covered by later occurrences are removed. Based on Raffel et al., "Exploring the Limits
of Transfer Learning with a Unified Text-to-Text Transformer" (2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    get,
    length,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from tallystar.llm.batches import find_run_starts, split_batches
from tallystar.llm.corpus import (
    prepare_for_python_workers,
    doc_id_sort_key,
    row_as_struct,
)
from tallystar.llm.words import Words, hash_ranges_polynomial, split_words
from tallystar.operators.frames import make_unique_column_name
from tallystar.operators.joins import lookup_join
from tallystar.operators.sieve import may_be_listed
from tallystar.runtime import checkpoint, stage, temporary_stages

_SPANS_SCHEMA = "span long, rank long, version int, start int, end int, is_echo boolean"
_REMOVED_SPANS_TYPE = "array<struct<start:int,end:int>>"
# Full-width full stop, exclamation mark and question mark, which end a sentence without trailing whitespace.
_FULLWIDTH_TERMINATORS = "。！？"
_WORDS_PER_DIVISION = 3


@dataclass(frozen=True)
class SpanConfig:
    """Length settings for the spans that start and end at each sentence.

    Attributes:
        sentences: target number of sentences per span.
        min_words: a span is extended until it has this many words, because short spans repeat by chance.
        enough_words: a span ends early at this many words, so that passages of a few long sentences are detected.
        run_on_words: sentences with more words than this are split at content-defined word boundaries. This detects
            duplicate passages that start inside a run-on sentence or have no punctuation.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30
    run_on_words: int = 30


def remove_repeated_spans(
    docs: DataFrame, rule: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove duplicate sentence spans from ``text``, keeping the first occurrence of each. No rows are dropped.

    Adds ``removed_chars`` and ``removed_spans`` (half-open byte ranges in the original UTF-8 text). A sentence ends
    at a line break, or at ``.``, ``!`` or ``?`` followed by whitespace. Spans are compared by a 64-bit hash of their
    words, ignoring punctuation, whitespace and ASCII case.

    The first occurrence is the earliest one in the lowest ``doc_id``, with nulls last. Rows that share an id count as
    one document and rank equally, so duplicate rows get the same result. Null texts, empty texts and texts too short
    for a span are unchanged. Long texts are not truncated. A later duplicate of an entire text becomes empty. An empty
    corpus returns no rows. Other columns are passed through unless an output column has the same name.
    """
    # The text hash distinguishes different texts that share an id, so their removal ranges are not mixed.
    join_keys = [doc_id_sort_key().alias("rank"), F.hash("text").alias("version")]
    with temporary_stages():
        texts = prepare_for_python_workers(docs.select(*join_keys, "text"))
        removal_ranges = checkpoint(
            _cuts(
                stage(
                    texts.mapInArrow(partial(_extract_spans, rule=rule), _SPANS_SCHEMA)
                )
            )
        )
    joined = docs.select(*join_keys, row_as_struct(docs)).join(
        removal_ranges, ["rank", "version"], "left"
    )
    ranges_col = make_unique_column_name("_cuts", docs)
    deduplicated_text = when(
        size(ranges_col) > 0, _remove_spans(col("text"), col(ranges_col))
    ).otherwise(col("text"))
    output_columns = {
        "text": deduplicated_text,
        "removed_chars": zeroifnull(length("text") - length(deduplicated_text)).cast(
            "long"
        ),
        "removed_spans": col(ranges_col),
    }
    return (
        joined.select(
            "row.*",
            coalesce("cuts", array().cast(_REMOVED_SPANS_TYPE)).alias(ranges_col),
        )
        .withColumns(output_columns)
        .drop(ranges_col)
    )


def _cuts(spans: DataFrame) -> DataFrame:
    """Return the merged byte ranges to remove per document. Frequent spans are pre-aggregated per task and salted."""
    span_counts = spans.groupBy("span").agg(
        F.min("rank").alias("first_rank"), count("*").alias("occurrences")
    )
    repeated_spans = stage(span_counts.where("occurrences > 1").drop("occurrences"))
    candidates = spans.where(may_be_listed(repeated_spans.select("span")))
    duplicates = lookup_join(candidates, repeated_spans, ["span"], "inner").where(
        "rank > first_rank OR is_echo"
    )
    ranges = duplicates.groupBy("rank", "version").agg(
        sort_array(collect_set(struct("start", "end"))).alias("ranges")
    )
    return ranges.select("rank", "version", _merged(col("ranges")).alias("cuts"))


def _merged(ranges: Column) -> Column:
    """Merge adjacent or overlapping ranges. Assumes they are sorted by start and have non-decreasing ends."""
    starts = F.filter(
        ranges, lambda span, i: (i == 0) | (get(ranges, i - 1)["end"] < span["start"])
    )["start"]
    last_index = size(ranges) - 1
    ends = F.filter(
        ranges,
        lambda span, i: (i == last_index) | (span["end"] < get(ranges, i + 1)["start"]),
    )["end"]
    return arrays_zip(starts, ends).cast(_REMOVED_SPANS_TYPE)


def _remove_spans(text: Column, ranges: Column) -> Column:
    def concat_remaining_segments(text_bytes: Column) -> Column:
        starts = array_prepend(ranges["end"], 0)
        ends = array_append(ranges["start"], octet_length(text_bytes))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return array_join(segments, "")

    return transform(array(text.cast("binary")), concat_remaining_segments)[0]


def _extract_spans(
    batches: Iterator[pa.RecordBatch], rule: SpanConfig
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per span. ``is_echo`` flags a duplicate of an earlier span in the same text."""
    for batch in split_batches(batches):
        words = split_words(pc.ascii_lower(batch["text"]))
        first_words, start_offsets = _find_sentence_starts(words, rule.run_on_words)
        sentence_text_ids = np.searchsorted(words.bounds, first_words, "right") - 1
        bounds = np.append(first_words, len(words.starts))
        start, end = _find_span_ranges(bounds, sentence_text_ids, rule)
        text_ids = sentence_text_ids[start]

        hashes = hash_ranges_polynomial(
            words.hashes(), bounds[start], bounds[end]
        ).view(np.int64)
        order = np.argsort(hashes, kind="stable")
        is_duplicate = np.zeros(len(order), bool)
        is_duplicate[order[1:]] = (np.diff(hashes[order]) == 0) & (
            np.diff(text_ids[order]) == 0
        )
        end_offsets = np.minimum(
            np.append(start_offsets, len(words.data))[end], words.offsets[text_ids + 1]
        )
        yield pa.record_batch(
            {
                "span": hashes,
                "rank": batch["rank"].take(text_ids),
                "version": batch["version"].take(text_ids),
                "start": (start_offsets[start] - words.offsets[text_ids]).astype(
                    np.int32
                ),
                "end": (end_offsets - words.offsets[text_ids]).astype(np.int32),
                "is_echo": is_duplicate,
            }
        )


def _find_span_ranges(
    bounds: np.ndarray, text_ids: np.ndarray, rule: SpanConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shortest spans starting and ending at each sentence, as sorted half-open sentence ranges within a text."""
    num_bounds = len(bounds)
    indices = np.arange(len(bounds))
    span_ends = np.minimum(
        indices + rule.sentences, np.searchsorted(bounds, bounds + rule.enough_words)
    )
    span_ends = np.maximum(span_ends, np.searchsorted(bounds, bounds + rule.min_words))
    start = np.append(indices, np.searchsorted(span_ends, indices, "right") - 1)
    end = np.append(span_ends, indices)
    range_keys = np.sort((start * num_bounds + end)[(start >= 0) & (end < num_bounds)])
    start, end = np.divmod(range_keys[find_run_starts(range_keys)], num_bounds)
    is_same_text = text_ids[start] == text_ids[end - 1]
    return start[is_same_text], end[is_same_text]


def _find_sentence_starts(
    words: Words, run_on_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sentence's starting word index and byte offset. Whitespace belongs to the preceding sentence."""
    data = words.data
    start_offsets = np.full(len(words.starts) + 1, -1)
    terminator_offsets = np.flatnonzero(
        (data == ord("."))
        | (data == ord("!"))
        | (data == ord("?"))
        | (data == ord("\n"))
    )
    next_words = np.searchsorted(words.starts, terminator_offsets)
    whitespace_offsets = np.concatenate([[-1], np.flatnonzero(data <= ord(" "))])
    last_whitespace = whitespace_offsets[
        np.searchsorted(
            whitespace_offsets, np.append(words.starts, len(data))[next_words]
        )
        - 1
    ]
    has_whitespace = last_whitespace >= terminator_offsets
    start_offsets[next_words[has_whitespace]] = last_whitespace[has_whitespace] + 1

    lead_byte_offsets = np.flatnonzero(data >= 0xE3)
    for terminator in _FULLWIDTH_TERMINATORS:
        terminator_offsets = lead_byte_offsets[
            (
                data[lead_byte_offsets[:, None] + [0, 1, 2]]
                == list(terminator.encode())
            ).all(axis=1)
        ]
        np.maximum.at(
            start_offsets,
            np.searchsorted(words.starts, terminator_offsets),
            terminator_offsets + 3,
        )

    has_words = np.diff(words.bounds) > 0
    start_offsets[words.bounds[:-1][has_words]] = words.offsets[:-1][has_words]

    sentence_lengths = np.diff(
        np.flatnonzero(start_offsets[:-1] >= 0), append=len(words.starts)
    )
    split_candidates = np.flatnonzero(
        np.repeat(sentence_lengths > run_on_words, sentence_lengths)
        & (start_offsets[:-1] < 0)
    )
    prev_starts = words.starts[split_candidates - 1]
    prev_ends = words.ends[split_candidates - 1]
    split_points = split_candidates[
        (prev_ends - prev_starts + data[prev_starts] + data[prev_ends - 1])
        % _WORDS_PER_DIVISION
        == 0
    ]
    start_offsets[split_points] = words.starts[split_points]
    first_words = np.flatnonzero(start_offsets[:-1] >= 0)
    return first_words, start_offsets[first_words]
