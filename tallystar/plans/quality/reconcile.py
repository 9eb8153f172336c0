"""Reconcile an import that used inferred types against the table reloaded with the declared schema."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tallystar.functions.money import TOTAL_TYPE

_COMPARED_COLUMNS = ("sales", "discount")


def _aggregate_by_row_id(lines: DataFrame, side: str) -> DataFrame:
    """Aggregate to one row per id so duplicates cannot fan out in the join. The measures only matter for unique ids."""
    measures = (
        F.max(col(name).cast("decimal(18,4)")).alias(name) for name in _COMPARED_COLUMNS
    )
    return lines.groupBy("row_id").agg(
        struct(count("*").alias("copies"), *measures).alias(side)
    )


def reconcile(
    trial_df: DataFrame,
    reloaded_df: DataFrame,
    discount_threshold: Decimal = Decimal("0.5"),
) -> DataFrame:
    """Classify each trial row id as ``missing``, ``repeated``, ``damaged`` or ``intact``, and report value differences.

    ``filter_flipped`` flags the lines whose discount exceeds ``discount_threshold`` in only one of the two tables.
    """
    trial = col("trial")
    reloaded = col("reloaded")
    is_comparable = (trial["copies"] == 1) & (reloaded["copies"] == 1)
    status = (
        when(reloaded.isNull(), "missing")
        .when(~is_comparable, "repeated")
        .when(trial == reloaded, "intact")
        .otherwise("damaged")
    )
    passes_filter = [
        (side["discount"] > discount_threshold).eqNullSafe(True)
        for side in (trial, reloaded)
    ]
    return (
        _aggregate_by_row_id(trial_df.dropna(subset=["row_id"]), "trial")
        .join(_aggregate_by_row_id(reloaded_df, "reloaded"), "row_id", "left")
        .select(
            "row_id",
            status.alias("status"),
            *(
                when(is_comparable, trial[name] - reloaded[name])
                .cast(TOTAL_TYPE)
                .alias(f"{name}_error")
                for name in _COMPARED_COLUMNS
            ),
            when(is_comparable, passes_filter[0] != passes_filter[1]).alias(
                "filter_flipped"
            ),
        )
    )
