"""Rule-based quality filtering using only built-in Spark functions.

A document must pass two checks. The base rules reject texts that are too short or too repetitive. The text is then
compared with trusted documents: its unigrams and bigrams are hashed into buckets, and the mean of
``log P(bucket | trusted) - log P(bucket | corpus)`` must reach a threshold. This is the importance weight of Xie et
al., "Data Selection for Language Models via Importance Resampling" (2023), with a threshold in place of resampling.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallystar.llm.corpus import with_struct_fields
from tallystar.runtime import run_concurrently, spread

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
# N-gram tokenisation splits punctuation from adjacent words and preserves case.
TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"

# Log ratios are stored as fixed-point integers, so sums are exact and filter decisions cannot depend on rounding error.
_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and parameters for the quality filter.

    Attributes:
        min_words: minimum word count to pass the base rules.
        window: length in words of the sliding window used to detect repetition.
        max_repeat_percent: maximum percentage of words in repeated windows to pass the base rules.
        buckets: number of hash buckets in each of the two multinomials.
        prior_per_bucket: average pseudocount per bucket added to the trusted counts, distributed as in the corpus.
            With few trusted documents this shrinks the log ratios to zero, so noise does not cause rejections.
        min_log_ratio: minimum mean log ratio to keep a document, in nats per n-gram.
    """

    min_words: int = 10
    window: int = 5
    max_repeat_percent: int = 20
    buckets: int = 2**14
    prior_per_bucket: float = 2.0
    min_log_ratio: float = -0.2


def apply_quality_rules(
    docs: DataFrame, trusted_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate every row of ``docs`` against the base rules and ``trusted_docs``. Only bucket counts are shuffled.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and
    ``log_ratio``. A null or empty text has zero counts and a log ratio of 0, and fails the base rules. Long texts are
    not truncated. Duplicate rows are each counted and evaluated. The log ratio threshold is inclusive. With no trusted
    text every log ratio is 0, so only the base rules apply. An empty corpus returns no rows. Other columns are
    preserved unless an output column overwrites them.
    """
    weights = fit_log_ratios(docs, trusted_docs, rules)
    text = coalesce("text", lit(""))
    metrics_df = with_struct_fields(spread(docs), _base_rule_counts(text, rules.window))
    metrics_df = with_struct_fields(
        metrics_df, struct(_mean_ngram_weight(text, weights).alias("log_ratio"))
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | is_repetitive
    passes_filter = ~base_failed & (col("log_ratio") >= rules.min_log_ratio)
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_filter})


def fit_log_ratios(
    docs: DataFrame, trusted_docs: DataFrame, rules: QualityRules = QualityRules()
) -> list[int]:
    """Estimate each bucket's log-likelihood ratio, in thousandths of a nat, from all n-grams in both DataFrames."""
    count_jobs = [
        partial(_count_ngrams_per_bucket, df, rules.buckets)
        for df in (docs, trusted_docs)
    ]
    corpus_counts, trusted_counts = run_concurrently(docs.sparkSession, count_jobs)
    corpus_total = sum(corpus_counts.values()) + rules.buckets
    trusted_total = sum(trusted_counts.values())
    prior = rules.prior_per_bucket * rules.buckets
    weights = []
    for bucket in range(rules.buckets):
        corpus_prob = (corpus_counts.get(bucket, 0) + 1) / corpus_total
        trusted_prob = (trusted_counts.get(bucket, 0) + prior * corpus_prob) / (
            trusted_total + prior
        )
        weights.append(round(_UNITS_PER_NAT * math.log(trusted_prob / corpus_prob)))
    return weights


def _count_ngrams_per_bucket(df: DataFrame, buckets: int) -> dict[int, int]:
    ngrams = spread(df.select("text")).select(
        explode(_ngram_hashes(col("text"))).alias("gram")
    )
    return dict(ngrams.groupBy(pmod("gram", lit(buckets))).count().collect())


def _mean_ngram_weight(text: Column, weights: Sequence[int]) -> Column:
    weight_lookup = from_json(lit(json.dumps(weights)), "array<int>")

    def mean_weight(ngrams: Column) -> Column:
        zero = lit(0).cast("long")
        total = aggregate(
            ngrams,
            zero,
            lambda acc, ngram: acc + weight_lookup[pmod(ngram, lit(len(weights)))],
        )
        return total / greatest(size(ngrams), lit(1)) / _UNITS_PER_NAT

    return _bind_once(_ngram_hashes(text), mean_weight)


def _ngram_hashes(text: Column) -> Column:
    """Hash every unigram and bigram in the text."""
    token_hashes = transform(
        regexp_extract_all(text, lit(TOKEN_PATTERN), 0), lambda token: F.hash(token)
    )
    return _bind_once(
        token_hashes,
        lambda hashes: concat(hashes, _map_sliding_windows(hashes, 2, F.hash)),
    )


def _base_rule_counts(text: Column, window_size: int) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": _bind_once(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words, window_size),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return _bind_once(regexp_extract_all(text, lit(WORD_PATTERN), 0), build_counts)


def _count_repeated_words(words: Column, window_size: int) -> Column:
    """Count the words covered by a sliding window that occurs more than once. Windows are compared by 64-bit hash."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (get(sorted_windows, i - 1)["key"] == entry["key"]) | (
                get(sorted_windows, i + 1)["key"] == entry["key"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(window_size))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeats(keys: Column) -> Column:
        sorted_windows = sort_array(
            transform(keys, lambda key, i: struct(key.alias("key"), i.alias("start")))
        )
        return when(_count_duplicates(keys) == 0, 0).otherwise(
            _bind_once(
                _bind_once(sorted_windows, find_duplicate_starts), count_covered_words
            )
        )

    hashes = transform(words, lambda word: xxhash64(word))
    return _bind_once(
        _bind_once(
            hashes, lambda values: _map_sliding_windows(values, window_size, xxhash64)
        ),
        count_repeats,
    )


def _map_sliding_windows(
    values: Column, window_size: int, func: Callable[..., Column]
) -> Column:
    """Apply ``func`` to each sliding window of ``window_size`` consecutive values."""
    first_values = F.slice(values, 1, greatest(size(values) - window_size + 1, lit(0)))
    return transform(
        first_values,
        lambda first, i: func(
            first, *(values[i + offset] for offset in range(1, window_size))
        ),
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it for each array element."""
    return transform(array(value), lambda bound: func(bound))[0]
