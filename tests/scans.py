"""Count how many times a job scans a table."""

from collections.abc import Callable

from pyspark.sql import DataFrame


def with_scan_count(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented DataFrame with the same rows and a function that returns its current scan count."""
    row_count = df.count()
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count
