"""Test the as-of join against a per-capture replay of list changes. All URLs and lists are synthetic."""

import random
import re

from pyspark.sql.functions import timestamp_seconds, unix_seconds

from tallystar.llm.url_filters import ACTIONS, filter_captures, build_validity_intervals
from tallystar.operators.frames import create_local_df
from tests.llm.made_up import sort_rows, with_clashing_columns


def make_captures_df(spark, rows):
    df = create_local_df(spark, rows, "url string, second long")
    return df.withColumn("fetched_at", timestamp_seconds("second"))


def entries(spark, rows):
    df = create_local_df(
        spark,
        rows,
        "list_name string, pattern string, action string, effective_at long",
    )
    return df.withColumn("effective_at", timestamp_seconds("effective_at"))


def replay_changes(url: str, fetched_at: int, changes: list[tuple]) -> tuple:
    host, _, path = url.partition("/")
    sorted_changes = sorted(
        changes, key=lambda change: (change[3], ACTIONS.index(change[2]))
    )
    state = {
        (name, pattern): action
        for name, pattern, action, ts in sorted_changes
        if ts <= fetched_at
    }
    active = [
        (pattern.count("/"), len(pattern), action, name, pattern)
        for (name, pattern), action in state.items()
        if action != "remove"
        and f".{host}".endswith("." + pattern.partition("/")[0])
        and f"/{path}/".startswith("".join(pattern.partition("/")[1:]) + "/")
    ]
    return (
        url,
        fetched_at,
        len(active),
        *max(active, default=(0, 0, "unlisted", None, None))[2:],
    )


def test_as_of_join_matches_replay_with_skewed_patterns(spark, as_if_large):
    rng = random.Random(2)
    hosts = ["hot.test"] * 3 + [
        "a.hot.test",
        "b.a.hot.test",
        "shot.test",
        "cold.example",
    ]

    def random_url() -> str:
        return rng.choice(hosts) + rng.choice(["", "", "/x", "/x/y", "/xy"])

    changes = [
        (rng.choice("pq"), random_url(), rng.choice(ACTIONS), rng.randrange(20, 120))
        for _ in range(300)
    ]
    captures = [(random_url(), rng.randrange(140)) for _ in range(600)]
    result_df = filter_captures(
        make_captures_df(spark, captures), entries(spark, changes)
    )
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )
    actual = result_df.select(
        "url", "second", "active_entries", "verdict", "list_name", "pattern"
    ).collect()
    assert sort_rows(actual) == sort_rows(
        replay_changes(*capture, changes) for capture in captures
    )


def test_builds_half_open_intervals_and_ignores_invalid_entries(spark):
    rows = [
        ("p", "HTTP://A.test./x/", "Block", 1),
        ("p", "a.test/x", "remove", 5),
        ("p", "a.test/x", "allow", 9),
    ]
    rows += [
        ("p", "a.test/x", "remove", 9),
        (None, "a.test", "block", 2),
        (None, "a.test", "block", 2),
    ]
    rows += [("p", None, "block", 3), ("p", "/x", "block", 3)]
    rows += [("p", "a.test/x", "?", 3), ("p", "a.test", "block", None)]
    bounds = [unix_seconds(name) for name in ("valid_from", "valid_to")]
    assert sort_rows(
        build_validity_intervals(entries(spark, rows))
        .select("pattern", "action", *bounds)
        .collect()
    ) == [
        ("a.test", "block", 2, None),
        ("a.test/x", "allow", 9, None),
        ("a.test/x", "block", 1, 5),
    ]


def test_filter_captures_handles_edge_cases(spark):
    expected = [
        ("HTTPS://user:made-up@WWW.Bad.test.:8080/a?b#c", 5, "block"),
        ("http://bad.test@good.test/bad.test?bad.test", 5, "unlisted"),
        ("http://" + "a." * 20_000 + "bad.test" + "/b" * 20_000, 5, "block"),
        ("http://[::1]/", 5, "block"),
        *[("http://bad.test", 4, "unlisted")] * 2,
        *[
            (url, second, "unknown")
            for url, second in [
                ("http://bad.test", None),
                (None, 5),
                ("", 5),
                ("/x", 5),
            ]
        ],
    ]
    entries_df = entries(
        spark, [("p", "bad.test", "block", 5), ("p", "[::1]", "block", 5)]
    )
    captures_df = with_clashing_columns(
        make_captures_df(spark, [row[:2] for row in expected])
    )
    actual = filter_captures(captures_df, with_clashing_columns(entries_df)).collect()
    assert sort_rows((row.url, row.second, row.verdict) for row in actual) == sort_rows(
        expected
    )
    assert all(
        row.kept == (row.verdict != "block") and row.moment == "moment"
        for row in actual
    )


def test_empty_tables(spark):
    assert (
        filter_captures(make_captures_df(spark, [("a.test", 1)]), entries(spark, []))
        .first()
        .verdict
        == "unlisted"
    )
    assert (
        filter_captures(
            make_captures_df(spark, []), entries(spark, [("p", "a.test", "block", 1)])
        ).collect()
        == []
    )
