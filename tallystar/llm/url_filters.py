"""Point-in-time filtering of web captures against blocklists and allowlists, using only built-in Spark functions.

Each list entry blocks, allows or removes a pattern from its effective time onward. A pattern is a domain, which also
matches its subdomains, with an optional prefix of path segments, as in ``example.com/forum``. Entries are converted to
validity intervals, and each capture is joined, as of its fetch time, to the intervals of all matching patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    explode,
    expr,
    least,
    length,
    lit,
    lower,
    max_by,
    regexp_count,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tallystar.llm.corpus import row_as_struct, with_struct_fields
from tallystar.operators.frames import make_unique_column_name
from tallystar.operators.joins import lookup_join
from tallystar.operators.ordering import add_window_columns
from tallystar.operators.sieve import may_be_listed
from tallystar.runtime import stage

# Ordered from lowest to highest priority.
ACTIONS = ("remove", "allow", "block")
# Captures the host and path of a URL. Scheme, user, port, query and fragment are all optional.
URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::[^/?#]*)?(/[^?#\s]*)?"

_CAPTURE_KEY = ["url", "moment"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert ``(list_name, pattern, action, effective_at)`` entries to validity intervals.

    Returns ``(list_name, pattern, action, valid_from, valid_to)``. An interval ends, exclusively, at the next entry for
    the same list and pattern; the last has a null ``valid_to``. Entries with the same timestamp are deduplicated,
    keeping the strictest action. Entries without a timestamp, host or known action are ignored. A null list name is
    treated as a list of its own.
    """
    changes = entries.select(
        "list_name",
        _build_pattern(
            _host_labels(col("pattern")), _path_segments(col("pattern"))
        ).alias("pattern"),
        col("effective_at").cast("timestamp").alias("valid_from"),
        _action_priority(lower("action")).alias("strictness"),
    ).where(
        "valid_from IS NOT NULL AND strictness > 0 AND pattern != '' AND NOT startswith(pattern, '/')"
    )
    action = element_at(lit(list(ACTIONS)), F.max("strictness").cast("int")).alias(
        "action"
    )
    changes = changes.groupBy("list_name", "pattern", "valid_from").agg(action)
    intervals = add_window_columns(
        changes,
        ["list_name", "pattern"],
        ["valid_from"],
        following={"valid_to": "valid_from"},
    )
    return intervals.where("action != 'remove'").select(
        "list_name", "pattern", "action", "valid_from", "valid_to"
    )


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each capture by matching its ``url`` against the list ``entries`` in effect at ``fetched_at``.

    Adds ``kept``, ``verdict`` (``block``, ``allow`` or ``unlisted``), the number of ``active_entries``, and the
    ``list_name``, ``pattern`` and ``valid_from`` of the best match. The longest path takes precedence, then the longest
    domain, then block over allow, then the list name that sorts last.

    Hosts are matched case-insensitively and paths case-sensitively, with no length limit. Captures without a host or
    timestamp get the verdict ``unknown`` and are kept. Duplicate rows are preserved. Empty ``entries`` leaves captures
    unlisted, and empty ``captures`` returns no rows. Other columns pass through unless an output column replaces them.
    """
    fetch_time = unix_micros(col("fetched_at").cast("timestamp")).alias("moment")
    active = _as_of_join(
        captures.select("url", fetch_time), stage(build_validity_intervals(entries))
    )
    depth = regexp_count("pattern", lit("/"))
    precedence = struct(
        depth, length("pattern"), _action_priority(col("action")), "list_name"
    )
    best_match = max_by(
        struct("action", "list_name", "pattern", "valid_from"), precedence
    )
    matches = stage(
        active.groupBy(*_CAPTURE_KEY).agg(
            best_match.alias("entry"), count("*").alias("entries")
        )
    )

    is_unknown = (
        col("moment").isNull()
        | col("url").isNull()
        | (size(_host_labels(col("url"))) == 0)
    )
    verdict = coalesce(
        "entry.action", when(is_unknown, "unknown").otherwise("unlisted")
    )
    fields = struct(
        (verdict != "block").alias("kept"),
        verdict.alias("verdict"),
        zeroifnull("entries").alias("active_entries"),
        *(
            col("entry")[name].alias(name)
            for name in ("list_name", "pattern", "valid_from")
        ),
    )
    temp_col = make_unique_column_name("_judged", captures)
    joined = lookup_join(
        captures.select("url", fetch_time, row_as_struct(captures)),
        matches,
        _CAPTURE_KEY,
    )
    return with_struct_fields(
        joined.select("row.*", fields.alias(temp_col)), col(temp_col)
    ).drop(temp_col)


def _as_of_join(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each distinct ``(url, moment)`` to every matching interval that is valid at that time.

    Each pattern's history is split into as many equal-width time buckets as it has intervals, and the join key is
    pattern and bucket. This limits fan-out to a few intervals per capture, even for patterns that change often or match
    many captures.
    """
    start_time = unix_micros("valid_from")
    fetch_time = col("moment")
    history = intervals.groupBy("pattern").agg(
        F.min(start_time), F.max(start_time), count("*")
    )
    history = stage(history.toDF("pattern", "earliest", "latest", "periods"))
    buckets = sequence(
        _time_bucket(start_time),
        _time_bucket(coalesce(unix_micros("valid_to") - 1, "latest")),
    )
    bucketed = lookup_join(intervals, history, ["pattern"], "inner").withColumn(
        "period", explode(buckets)
    )

    patterns = _generate_candidate_patterns(
        captures.dropna().distinct(), history
    ).where(may_be_listed(history.select("pattern")))
    matched = lookup_join(stage(patterns), history, ["pattern"], "inner").where(
        fetch_time >= col("earliest")
    )
    matched = stage(
        matched.select(
            *_CAPTURE_KEY, "pattern", _time_bucket(fetch_time).alias("period")
        )
    )
    joined = lookup_join(
        matched,
        stage(bucketed.select(*intervals.columns, "period")),
        ["pattern", "period"],
        "inner",
    )
    return joined.where(
        (start_time <= fetch_time)
        & (col("valid_to").isNull() | (fetch_time < unix_micros("valid_to")))
    )


def _time_bucket(epoch_micros: Column) -> Column:
    width = expr("(latest - earliest) div periods + 1")
    return call_function(
        "div", least(epoch_micros, col("latest")) - col("earliest"), width
    )


def _generate_candidate_patterns(
    captures: DataFrame, listed_patterns: DataFrame
) -> DataFrame:
    """Explode each URL into the patterns that match it, up to the largest listed label and segment counts."""
    sizes = (
        coalesce(F.max(size(extract(col("pattern")))), lit(1))
        for extract in (_host_labels, _path_segments)
    )
    max_labels, max_segments = listed_patterns.agg(*sizes).first()
    parts = captures.withColumns(
        {"labels": _host_labels(col("url")), "segments": _path_segments(col("url"))}
    )
    widths = sequence(lit(1), least(size("labels"), lit(max_labels)))
    depths = sequence(lit(0), least(size("segments"), lit(max_segments)))
    parts = parts.where("size(labels) > 0").withColumn("width", explode(widths))
    parts = parts.withColumn("depth", explode(depths))
    pattern = _build_pattern(
        F.slice("labels", -col("width"), col("width")),
        F.slice("segments", 1, col("depth")),
    )
    return parts.select(*_CAPTURE_KEY, pattern.alias("pattern"))


def _host_labels(url: Column) -> Column:
    return array_remove(split(lower(regexp_extract(url, URL_PATTERN, 1)), r"\."), "")


def _path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, URL_PATTERN, 2), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _action_priority(action: Column) -> Column:
    return array_position(lit(list(ACTIONS)), action)
