"""Split and regroup Arrow batches so that a task's memory usage does not grow with its input size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are about 20x the size of the input text. At this batch size they mostly fit in the CPU cache.
BATCH_BYTES = 2**18
_BYTES_PER_ROW = 64


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of about ``target_bytes`` of ``text``.

    Null texts become empty strings, and invalid UTF-8 bytes become ``?``.
    """
    for batch in batches:
        row_bytes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + _BYTES_PER_ROW
        )
        starts = find_run_starts((np.cumsum(row_bytes) - row_bytes) // target_bytes)
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=False):
            chunk = batch.slice(start, end - start)
            yield chunk.set_column(
                chunk.schema.get_field_index("text"),
                "text",
                _sanitize_utf8(chunk["text"].fill_null("")),
            )


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace each invalid byte with ``?``, preserving byte offsets. Spark strings may contain invalid UTF-8."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        escaped = (
            data.decode(errors="surrogateescape")
            for data in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array([text.encode(errors="replace") for text in escaped], texts.type)
    return texts


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by an integer ``key`` so that all rows with the same key are in one table."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_run_start = find_run_starts(batch[key].to_numpy())[-1]
        if last_run_start or (
            pending_batches and pending_batches[-1][key][0] != batch[key][0]
        ):
            yield pa.Table.from_batches(
                [*pending_batches, batch.slice(0, last_run_start)]
            )
            pending_batches = []
        pending_batches.append(batch.slice(last_run_start))
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each position, given the boundaries of consecutive segments."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
