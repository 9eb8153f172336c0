"""Run all business queries as one report and reconcile their results across sources."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallystar.functions.money import TOTAL_TYPE, total
from tallystar.operators.compare import count_multiset_differences
from tallystar.operators.frames import fill_missing_labels, union_with_label
from tallystar.operators.star import Flat, LineSource, Star
from tallystar.plans.questions.answers import QUESTIONS, source_per_question
from tallystar.runtime import checkpoint, run_concurrently, stage
from tallystar.sources.store import Snapshot, Store

# Each comparison already queries its sources in parallel. More concurrency would only accumulate plans and broadcasts.
MAX_CONCURRENT_COMPARISONS = 3


def publish_answers(source: LineSource, store: Store) -> Snapshot:
    """Write each result to a table named after its question and publish them together, replacing the previous report."""
    draft, source = store.rebuild(), source.prepared()

    def write_result(name: str) -> None:
        draft.write(name, QUESTIONS[name].answer(source))

    run_concurrently(store.spark, [partial(write_result, name) for name in QUESTIONS])
    return draft.publish()


def control_totals(report: Snapshot) -> DataFrame:
    """Return the row count and control column sum of each question's published result."""
    control_values = {
        name: report.read(name).select(
            col(question.control_column).cast(TOTAL_TYPE).alias("value")
        )
        for name, question in QUESTIONS.items()
    }
    totals = union_with_label(control_values, "question").groupBy("question")
    totals = totals.agg(count("*").alias("row_count"), total("value").alias("total"))
    return fill_missing_labels(totals, "question", QUESTIONS, ["row_count"])


def compare_answers(baselines: Mapping[str, DataFrame], star: Star) -> DataFrame:
    """Count the total and unmatched rows in the flat and star schema results, per baseline and question."""
    spark = star.fact.sparkSession
    sources = [star.prepared(), *map(Flat, baselines.values())]
    star_sources, *baseline_sources = run_concurrently(
        spark, [partial(source_per_question, source) for source in sources]
    )

    def compare_results(name: str) -> DataFrame:
        query = QUESTIONS[name].answer_in_any_order
        flat_results = {
            baseline: query(flat_sources[name])
            for baseline, flat_sources in zip(baselines, baseline_sources, strict=True)
        }
        star_result = query(star_sources[name])
        if QUESTIONS[name].can_skip_sort:
            # Unsorted results are co-partitioned, so without staging each task would hold every source's aggregates.
            star_result = stage(star_result)
        return checkpoint(count_multiset_differences(flat_results, star_result))

    differences = []
    for batch in batched(QUESTIONS, MAX_CONCURRENT_COMPARISONS):
        differences += run_concurrently(
            spark, [partial(compare_results, name) for name in batch]
        )
    return union_with_label(
        dict(zip(QUESTIONS, differences, strict=True)), "question"
    ).selectExpr(
        "baseline",
        "question",
        "baseline_rows AS flat_rows",
        "other_rows AS star_rows",
        "baseline_only AS flat_only",
        "other_only AS star_only",
    )
