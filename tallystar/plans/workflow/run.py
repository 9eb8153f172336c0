"""Pipeline stages: load, validate, report on the raw table, run diagnostics, build the star schema and report on it.

Each stage publishes atomically to its own store under the target and overwrites the output of any previous run, so
an interrupted pipeline can be recovered by rerunning it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallystar.operators.star import Flat
from tallystar.plans.ingest.headers import CsvFormat
from tallystar.plans.ingest.load import load_csv
from tallystar.plans.quality.diagnostics import diagnose
from tallystar.plans.quality.validation import (
    Expectations,
    publish_checks,
    require_valid,
)
from tallystar.plans.questions.report import publish_answers
from tallystar.plans.warehouse.build import ProgressCallback, build_star
from tallystar.retail import ORDER_LINES, RETAIL
from tallystar.runtime import run_concurrently
from tallystar.sources.store import Store

STAGES = ("raw", "validation", "flat_answers", "diagnostics", "star", "star_answers")


def run_pipeline(
    csv_lines_df: DataFrame,
    target: Store,
    expectations: Expectations = Expectations(),
    strict: bool = False,
    csv_format: CsvFormat = CsvFormat(),
    progress: ProgressCallback | None = None,
) -> None:
    """Run all ``STAGES``, writing each to ``target.child(stage)`` and calling ``progress`` as each one completes.

    Invalid lines are quarantined and failed checks are recorded. With ``strict``, either aborts the run instead.
    """

    def run_stage(stage: str, job):
        result = job(target.child(stage))
        if progress:
            progress(stage)
        return result

    raw_snapshot = run_stage(
        "raw",
        lambda store: load_csv(csv_lines_df, ORDER_LINES, store, strict, csv_format),
    )
    lines_df = raw_snapshot.read(ORDER_LINES.name)
    reports = run_stage(
        "validation",
        lambda store: publish_checks(raw_snapshot.store, store, expectations),
    )
    if strict:
        require_valid(reports)

    # These three stages only read the raw table, so they can run concurrently.
    *_, star = run_concurrently(
        target.spark,
        [
            lambda: run_stage(
                "flat_answers", lambda store: publish_answers(Flat(lines_df), store)
            ),
            lambda: run_stage("diagnostics", lambda store: diagnose(lines_df, store)),
            lambda: run_stage(
                "star", lambda store: build_star(lines_df, RETAIL, store, strict)
            ),
        ],
    )
    run_stage("star_answers", lambda store: publish_answers(star, store))
