"""Test the generic operators against brute-force results, with skewed keys and multiple partitions."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tallystar.functions.nulls import ascending_sort_keys
from tallystar.operators import codes, cooccurrence, dependencies, sieve
from tallystar.operators.compare import build_table_inventory
from tallystar.operators.components import connected_components
from tallystar.operators.frames import create_local_df
from tallystar.operators.joins import Lookup, find_hot_keys, lookup_join, apply_lookups
from tallystar.operators.levels import aggregate_by_level
from tallystar.operators.ordering import add_sequential_key, add_window_columns
from tallystar.runtime import checkpoint, get_shuffle_partitions


def largest_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how, null_safe):
    keys = [1] * 1000 + [None] * 1000 + [2] * 600 + list(range(3, 40))
    names = {key: f"name {key}" for key in [None, *range(1, 50, 2)]}
    df = create_local_df(spark, enumerate(keys), "id int, key int")
    lookup_df = create_local_df(spark, names.items(), "key int, name string")
    joined_df = apply_lookups(df, [Lookup(lookup_df, ["key"], how, null_safe)])

    matches = {
        n: names[key]
        for n, key in enumerate(keys)
        if key in names and (null_safe or key is not None)
    }
    expected_ids = {
        "left": range(len(keys)),
        "left_anti": sorted(set(range(len(keys))) - set(matches)),
    }.get(how, matches)
    expected = [
        (n, keys[n], *([] if "_" in how else [matches.get(n)])) for n in expected_ids
    ]
    assert (
        sorted(
            map(tuple, joined_df.select("id", "key", *joined_df.columns[2:]).collect())
        )
        == expected
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(30_000).select(
        "id", when(col("id") < 15_000, 7).otherwise(col("id")).alias("key")
    )
    lookup_df = spark.range(30_000).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    assert largest_partition_fraction(df.join(lookup_df, "key")) > 0.5
    assert (
        largest_partition_fraction(lookup_join(df, lookup_df, ["key"], "inner")) < 0.25
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_hot_key_threshold_is_half_a_partition_regardless_of_partitioning(
    spark, as_if_large, partitions
):
    threshold = 100
    keys = [None, -1, -2, -3] * threshold + [-4, -5, -6, -7] * (threshold - 1)
    keys += range(2 * threshold * get_shuffle_partitions(spark) - len(keys))
    df = create_local_df(spark, enumerate(keys), "id int, key int").repartition(
        partitions
    )
    hot_keys, hot_ids = find_hot_keys(
        df, [Lookup(df.select(name).distinct(), [name]) for name in ("key", "id")]
    )
    expected = (
        create_local_df(spark, [(key,) for key in keys[:4]], "key int")
        .select(xxhash64("key"))
        .collect()
    )
    assert (sorted(hot_keys), hot_ids) == (
        sorted(key_hash for (key_hash,) in expected),
        [],
    )


def test_lookup_join_broadcasts_small_table_without_shuffle(spark):
    joined_df = lookup_join(
        spark.range(10**9), spark.range(10).withColumn("name", lit("x")), ["id"]
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("partitions", [1, 7])
def test_sequential_keys_follow_sort_order_regardless_of_partitioning(
    spark, as_if_large, partitions
):
    names = [*sorted(["", "Z", "a", "é", "～", "📦", *map(str, range(200))]), None]
    df = create_local_df(
        spark,
        [(name,) for name in random.Random(1).sample(names, len(names))],
        "name string",
    )
    keyed_df = add_sequential_key(
        df.repartition(partitions), ascending_sort_keys("name"), "key", start=2**40
    )
    assert sorted(map(tuple, keyed_df.collect())) == list(enumerate(names, 2**40))


def test_window_columns_are_correct_when_skewed_group_spans_partitions(
    spark, as_if_large
):
    rng = random.Random(2)
    sizes = {"hot": 400, None: 150, "single": 1, **{f"g{n}": 5 for n in range(20)}}
    groups = {
        group: [rng.choice([None, -3, 5, 8]) for _ in range(size)]
        for group, size in sizes.items()
    }
    rows = [
        (group, time, value)
        for group, values in groups.items()
        for time, value in enumerate(values)
    ]
    result_df = add_window_columns(
        create_local_df(
            spark, rng.sample(rows, len(rows)), "group string, time int, value int"
        ),
        ["group"],
        ["time"],
        number="place",
        totals={"total": "value"},
        previous={"before": "value"},
        following={"after": "value"},
    )
    expected = {
        (group, time): (
            time + 1,
            total,
            [None, *values][time],
            [*values, None][time + 1],
        )
        for group, values in groups.items()
        for time, total in enumerate(accumulate(value or 0 for value in values))
    }
    actual = result_df.withColumn("task", spark_partition_id()).collect()
    assert {
        (row.group, row.time): (row.place, row.total, row.before, row.after)
        for row in actual
    } == expected
    assert len(actual) == len(rows)
    assert len({row.task for row in actual if row.group == "hot"}) > 1


def test_aggregate_by_level_counts_distinct_ids_per_group(spark):
    rows = [
        ("n", "a", "o1", 1),
        ("n", "a", "o1", 2),
        ("n", "b", "o1", 4),
        ("s", None, "o2", 8),
        ("s", "a", None, 16),
    ]
    df = create_local_df(
        spark, rows, "area string, shop string, order string, amount int"
    )
    totals_df = aggregate_by_level(
        df,
        {"all": [], "area": ["area"], "shop": ["shop"]},
        ["amount"],
        {"orders": "order"},
    )
    assert set(map(tuple, totals_df.collect())) == {
        ("all", None, None, 31, 2),
        ("area", "n", None, 7, 1),
        ("area", "s", None, 24, 1),
        ("shop", None, "a", 19, 1),
        ("shop", None, "b", 4, 1),
        ("shop", None, None, 8, 1),
    }


def test_connected_components_handles_long_paths_stars_and_cycles(spark):
    shuffled_nodes = random.Random(3).sample(range(1000, 1100), 100)
    paths = [list(range(150)), shuffled_nodes, [2000, 2001, 2002, 2000]]
    edges = [edge for path in paths for edge in zip(path, path[1:])]
    edges += [(3500, node) for node in range(3000, 3400)] + [
        (4000, 4000),
        (1, 0),
        (5000, None),
    ]
    roots_df = connected_components(create_local_df(spark, edges, "a int, b int"))
    components = [*map(set, paths), {3500, *range(3000, 3400)}]
    assert sorted(map(tuple, roots_df.collect())) == sorted(
        (n, min(c)) for c in components for n in c if n != min(c)
    )


@pytest.mark.parametrize("min_baskets", [1, 3, 4])
def test_frequent_pairs_match_brute_force_counts(spark, min_baskets):
    rng = random.Random(4)
    sizes = [150, 150, 90, 40, 40, 17, 17, 16, *(rng.randint(1, 6) for _ in range(150))]
    baskets = [
        sorted(rng.sample(range(160 if size > 17 else 30), size)) for size in sizes
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = create_local_df(
        spark, rows + rows[:50] + [(None, 1), (999, None)], "basket int, item int"
    )

    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in sorted(pair_counts.items())
        if n >= min_baskets
    ]
    actual = sorted(
        cooccurrence.find_frequent_pairs(df, "basket", "item", min_baskets).collect()
    )
    assert [row[:5] for row in actual] == expected
    assert [row.lift for row in actual] == pytest.approx(
        [n * len(baskets) / a / b for _, _, n, a, b in expected]
    )


def test_frequent_pairs_count_large_baskets_without_enumerating_their_pairs(spark):
    items_df = spark.range(60_000).select(col("id").alias("item"))
    df = items_df.select(
        explode(array(lit(-1), lit(-2), floor(col("item") / 2))).alias("basket"), "item"
    )
    pairs_df = cooccurrence.find_frequent_pairs(df, "basket", "item", 3)
    assert pairs_df.groupBy(
        "pair_baskets", col("item_b") - col("item_a")
    ).count().collect() == [(3, 1, 30_000)]


def test_duplicate_table_detection_compares_rows_as_multisets(spark):
    nan = (float("nan"), "x")
    blank = (1.0, "")
    null = (1.0, None)
    table_rows = {
        "a": [nan, nan, blank],
        "b": [blank, nan, nan],
        "c": [nan, blank, blank],
        "d": [nan, nan, null],
    }
    tables = {
        name: create_local_df(spark, rows, "number double, word string")
        for name, rows in table_rows.items()
    }
    tables["reordered"] = tables["a"].select("word", "number")
    tables["retyped"] = tables["a"].withColumn("number", col("number").cast("float"))
    inventory = build_table_inventory(tables).collect()
    duplicates = defaultdict(lambda: None, a="b", b="a", reordered="a")
    assert inventory == [(name, 2, 3, 2, duplicates[name]) for name in sorted(tables)]


@pytest.mark.parametrize("words", [1, sieve.MAX_WORDS])
def test_prefiltered_joins_are_exact_regardless_of_bitmap_saturation(
    spark, as_if_large, monkeypatch, words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    df = spark.range(300).selectExpr("id", "CAST(nullif(id % 100, 1) AS INT) AS key")
    keys_df = spark.range(0, 100, 3).toDF("key")
    matched_ids = {n for n in range(300) if n % 100 % 3 == 0}
    assert {
        row.id for row in sieve.semi_join(df, keys_df, ["key"]).collect()
    } == matched_ids
    assert sorted(
        row.id for row in sieve.anti_join(df, keys_df, ["key"]).collect()
    ) == sorted({*range(300)} - matched_ids)


def test_infrequent_pairs_from_large_baskets_are_pruned_before_checkpoint(
    spark, monkeypatch
):
    grid_size, checkpoints = 31, []
    # Items are grid points and baskets are lines with three slopes, so any two baskets share at most one item.
    slope_points = product(range(3), range(grid_size), range(grid_size))
    rows = [
        (slope * grid_size + (y + slope * x) % grid_size, x * grid_size + y)
        for slope, x, y in slope_points
    ]
    rows += [(basket, item) for basket in (0, 40, 80) for item in (-1, -2)]
    monkeypatch.setattr(
        cooccurrence,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    pairs = cooccurrence.find_frequent_pairs(
        create_local_df(spark, rows, "basket int, item int"), "basket", "item", 3
    ).collect()
    assert (-2, -1, 3) in [row[:3] for row in pairs] and len(pairs) <= 3
    assert max(df.count() for df in checkpoints) < 20


@pytest.mark.parametrize("hashes", [codes.MAX_HASHES, 2])
def test_dependency_metrics_are_exact_despite_hash_collisions(
    spark, monkeypatch, hashes
):
    monkeypatch.setattr(codes, "MAX_HASHES", hashes)
    rng = random.Random(3)
    sizes = {"a": 400, "b": 300, "c": 200, "d": 150, "e": 3}
    rows = [
        [
            rng.choice([None, "", *map(str, rng.sample(range(n), 3))])
            for n in sizes.values()
        ]
        for _ in range(600)
    ]
    rows = [dict(zip("abcdef", [*row, None], strict=True)) for row in rows + rows[:50]]
    column_pairs = [*product("abcdef", "abcf"), ("a", "b")]
    expected = []
    for a, b in column_pairs:
        per_key = defaultdict(Counter)
        for row in rows:
            if None not in (row[a], row[b]):
                per_key[row[a]][row[b]] += 1
        total = sum(counts.total() for counts in per_key.values())
        violating_keys = sum(len(counts) > 1 for counts in per_key.values())
        consistent_rows = sum(max(counts.values()) for counts in per_key.values())
        expected.append(
            (
                a,
                b,
                total,
                len(per_key),
                violating_keys,
                total - consistent_rows,
                not violating_keys,
            )
        )
    df = create_local_df(
        spark,
        [row.values() for row in rows],
        ", ".join(f"{name} string" for name in "abcdef"),
    )
    assert sorted(
        dependencies.measure_dependencies(df, column_pairs).collect()
    ) == sorted(expected)


def capture_repartitioned_rows(df, column_pairs, monkeypatch):
    """Run ``measure_dependencies`` and return the result of its last ``repartition`` call."""
    captured_dfs = []
    repartition = type(df).repartition

    def repartition_spy(input_df, *args):
        captured_dfs.append(repartition(input_df, *args))
        return captured_dfs[-1]

    with monkeypatch.context() as patch:
        patch.setattr(type(df), "repartition", repartition_spy)
        dependencies.measure_dependencies(df, column_pairs)
    return captured_dfs[-1]


def test_mutual_dependencies_shuffle_each_row_once_without_string_values(
    spark, monkeypatch
):
    df = spark.range(1000).selectExpr(
        "repeat(md5(string(id)), 9) AS a", "repeat(md5(string(id % 200)), 9) AS b"
    )
    shuffled_rows = capture_repartitioned_rows(
        df, [("a", "b"), ("b", "a")], monkeypatch
    ).collect()
    assert (
        len(shuffled_rows) == 1000
        and max(len(repr(tuple(row))) for row in shuffled_rows) < 50
    )


def test_dependency_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(dependencies, "COMBINATIONS_PER_TASK", 500)
    for size in (4000, 16_000):
        df = spark.range(size).selectExpr("IF(id % 4 = 0, 0, id) AS a", "id % 100 AS b")
        shuffled_df = capture_repartitioned_rows(df, [("a", "b")], monkeypatch)
        assert (
            shuffled_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            <= 500
        )
