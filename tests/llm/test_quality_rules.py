"""Tests for rule-based quality filtering. The junk texts are synthetic."""

import math
import re
from collections import Counter

import pytest

from tallystar.llm import queries, sql
from tallystar.llm.quality_rules import QualityRules, apply_quality_rules
from tallystar.runtime import stage
from tests.duck import assert_matches, fetch
from tests.llm.made_up import documents, edge_case_rows, prose, with_clashing_columns

COUNTS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_sample_counts_match_sql_and_verdicts_match_labels(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )
    verdicts_df = stage(verdicts_df)
    assert_matches(verdicts_df.select(COUNTS), sample_dir, sql.BASE_RULE_COUNTS_SQL)
    assert verdicts_df.where("base_failed AND kept").isEmpty()
    kept_by_id = dict(
        verdicts_df.where("NOT base_failed").select("doc_id", "kept").collect()
    )
    is_correct = [
        kept_by_id[i] == label
        for i, label in fetch(sample_dir, "SELECT doc_id, quality FROM labels")
        if i in kept_by_id
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_edge_case_counts_match_sql_and_only_base_rules_apply_without_trusted_docs(
    spark, tmp_path
):
    five_gram = "a b c d e "
    edge_case_texts = [
        five_gram * 2,
        "w " * 6,
        "w " * 5,
        "a\n\na\n \n \na \na",
        "#*$%&|<>!?",
        "a b c",
    ]
    boundary_texts = [
        five_gram + " ".join(map(str, range(filler_count))) + " " + five_gram
        for filler_count in (40, 39)
    ]
    docs = documents(
        spark, [*enumerate(boundary_texts + edge_case_texts), *edge_case_rows()]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    verdicts_df = stage(apply_quality_rules(with_clashing_columns(docs), docs.limit(0)))
    assert_matches(verdicts_df.select(COUNTS), tmp_path, sql.BASE_RULE_COUNTS_SQL)
    rows = verdicts_df.collect()
    assert all(
        row.log_ratio == 0
        and row.kept != row.base_failed
        and row["_fields"] == "_fields"
        for row in rows
    )
    assert [row.doc_id for row in rows if row.doc_id in (0, 1) and row.kept] == [0]


def test_log_ratio_matches_multinomial_likelihood_ratio(spark):
    def extract_ngrams(text: str) -> list:
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return [*tokens, *zip(tokens, tokens[1:], strict=False)]

    texts = ["the cat sat, the cat ran", "the dog sat", "BUY!! BUY!! now"]
    rules = QualityRules(prior_per_bucket=0.001)
    raw_counts, trusted_counts = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (texts, texts[:2])
    )
    prior = rules.prior_per_bucket * rules.buckets

    def compute_log_ratio(ngram) -> float:
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + rules.buckets)
        return math.log(
            (trusted_counts[ngram] + prior * raw_prob)
            / (trusted_counts.total() + prior)
            / raw_prob
        )

    docs = documents(spark, enumerate(texts))
    actual = (
        apply_quality_rules(docs, docs.where("doc_id < 2"), rules)
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        sum(map(compute_log_ratio, extract_ngrams(text))) / len(extract_ngrams(text))
        for text in texts
    ]
    assert [row.log_ratio for row in actual] == pytest.approx(expected, abs=1e-3)


def test_rejects_junk_that_passes_base_rules_and_keeps_unseen_prose(spark):
    junk = [
        prose(n).replace(" ", " | ") if n % 2 else prose(n).upper().replace(" ", "!! ")
        for n in range(200, 230)
    ]
    docs = documents(spark, enumerate([*(prose(n, 30) for n in range(200)), *junk]))
    verdicts_df = apply_quality_rules(docs, docs.where("doc_id < 100"))
    assert {
        row.doc_id
        for row in verdicts_df.where("NOT kept AND NOT base_failed").collect()
    } == set(range(200, 230))


def test_empty_corpus(spark):
    assert (
        apply_quality_rules(documents(spark, []), documents(spark, [])).collect() == []
    )
