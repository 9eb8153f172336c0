"""Tests for building the star schema and merging the change feed into it."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import DateType, IntegerType, LongType

from tallystar.operators import joins
from tallystar.operators.calendar import CALENDAR
from tallystar.operators.constraints import ConstraintError, enforce
from tallystar.operators.dimensions import (
    build_natural_key_dimension,
    number_members,
    build_surrogate_key_dimension,
)
from tallystar.operators.frames import create_local_df
from tallystar.operators.star import PARTITION_YEAR
from tallystar.plans.sql import loadable
from tallystar.plans.warehouse import build, feed, queries, sql
from tallystar.plans.warehouse.build import (
    QUARANTINED_LINES,
    build_star,
    copy_star,
    build_constraint_checks,
)
from tallystar.plans.warehouse.catalog import (
    build_and_register,
    compute_relationship_stats,
    register_star,
)
from tallystar.plans.warehouse.recovery import RECOVERED_LINES, recover_lines
from tallystar.plans.warehouse.screening import screen_lines
from tallystar.retail import (
    CUSTOMER,
    FACT,
    LINE_FEED,
    LOCATION,
    ORDER_LINES,
    PRODUCT,
    RETAIL,
)
from tallystar.runtime import stage
from tallystar.schema import Field, StarModel, Table, text
from tallystar.sources.sinks import build_quarantine_table
from tallystar.sources.tables import (
    read_with_declared_schema,
    read_mart,
    read_order_lines,
)
from tests.duck import assert_matches
from tests.made_up import make_df, line, message
from tests.scans import with_scan_count

REFERENCE_SQL = {
    queries.build_star_warehouse: sql.LOADABLE_FACT,
    queries.quarantine_impact: sql.QUARANTINE_IMPACT_BY_REASON,
    queries.sink_replace_table: sql.STORED_COLUMNS,
    queries.recover_quarantined_lines: sql.RECOVERED_LINES,
    queries.sink_insert_select: sql.INSERTED_FACT,
    queries.sink_rebuild_warehouse: sql.REBUILT_MART_ROW_COUNTS,
    queries.dim_customer: sql.CUSTOMER_DIMENSION,
    queries.dim_product: sql.PRODUCT_DIMENSION,
    queries.dim_location: sql.LOCATION_DIMENSION,
    queries.dim_shipping: sql.SHIPPING_DIMENSION,
    queries.dim_date: sql.CALENDAR,
    queries.surrogate_keys: sql.ORDER_KEYS,
    queries.fact_sales: sql.LOADABLE_FACT,
    queries.fact_null_safe_lookup: sql.NULL_SAFE_KEYS,
    queries.star_to_flat_extract: sql.FLAT_EXTRACT,
    queries.merge_product_dimension: sql.EXTENDED_PRODUCTS,
    queries.customer_history: sql.CUSTOMER_VERSIONS,
}

KEYS = [table.primary_key for table in RETAIL.surrogate]


class SimulatedFailure(Exception):
    pass


def stop(*_):
    raise SimulatedFailure


def content(store) -> dict[str, list]:
    snapshot = store.current()
    return {
        name: sorted(snapshot.read(name).collect(), key=repr)
        for name in snapshot.tables
    }


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


def test_star_and_quarantine_contain_all_source_lines(spark, store, awkward_dir):
    star = build_star(read_order_lines(spark, awkward_dir), RETAIL, store)
    loadable_sql = f"SELECT * FROM {loadable('order_lines')}"
    assert_matches(star.lines(*ORDER_LINES.columns), awkward_dir, loadable_sql)
    quarantine_df = (
        store.read(QUARANTINED_LINES).where("size(reasons) > 0").drop("reasons")
    )
    assert_matches(
        quarantine_df,
        awkward_dir,
        f"SELECT * FROM order_lines EXCEPT ALL {loadable_sql}",
    )
    for table in (*RETAIL.dimensions, CALENDAR):
        assert store.read(table.name).schema == table.schema
    single_year_plan = (
        star.in_years("order_date", [2014])
        .fact._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert f"PartitionFilters: [isnotnull({PARTITION_YEAR}" in single_year_plan


def test_rejected_failed_and_interrupted_builds_preserve_previous_snapshot(
    spark, store, monkeypatch
):
    build_star(make_df(spark, [line(1)]), RETAIL, store, strict=True)
    before = content(store)

    invalid_df = make_df(
        spark, [line(1), line(1), line(2, segment="Other"), line(3, city=None)]
    )
    with pytest.raises(ConstraintError) as exc_info:
        build_star(invalid_df, RETAIL, store, strict=True)
    assert exc_info.value.violations == {
        "dim_customer primary key (customer_id)": 1,
        "fact_sales primary key (row_id)": 1,
        "order_lines not null": 1,
    }

    lines_df = make_df(spark, [line(1), line(2, city="Braga")])
    with pytest.raises(SimulatedFailure):
        build_star(lines_df, RETAIL, store, progress=stop)
    with monkeypatch.context() as patch, pytest.raises(
        ConstraintError, match=r"not null \(location_key\): 1"
    ):
        patch.setattr(
            build,
            "number_members",
            lambda members, table: number_members(members, table).limit(1),
        )
        build_star(lines_df, RETAIL, store)
    assert content(store) == before

    build_star(lines_df, RETAIL, store)
    assert sorted(
        store.read(LOCATION.name).select("location_key", "city").collect()
    ) == [(1, "Braga"), (2, "Porto")]


def test_build_star_supports_custom_model(spark, store):
    trips = Table(
        "trips",
        (
            Field("trip", LongType()),
            Field("day", DateType()),
            text("stop"),
            text("note"),
        ),
    )
    stops = Table(
        "dim_stop",
        (Field("stop_key", LongType()), text("stop")),
        True,
        "stop_key",
        ("stop",),
    )
    fact_fields = (
        *trips.pick("trip", "note"),
        Field("day_key", IntegerType()),
        *stops.pick("stop_key"),
    )
    fact = Table("fact_trips", fact_fields, True, "trip")
    model = StarModel(trips, fact, (), (stops,), CALENDAR, {"day": "day_key"}, "day")
    rows = [(1, date(999, 12, 31), "Quay", "late"), (2, date(1000, 1, 2), "Hill", "")]
    star = build_star(create_local_df(spark, rows, trips.schema), model, store)
    assert sorted(star.lines(*trips.columns).collect()) == rows
    assert store.read(CALENDAR.name).count() == 3


def test_dimensions_report_excluded_members(spark):
    incomplete_line = line(4, customer_id="C2", segment=None, state=None)
    lines_df = make_df(
        spark,
        [line(1), line(2, segment="Other"), line(3, customer_id="C2"), incomplete_line],
    )
    customers = build_natural_key_dimension(lines_df, CUSTOMER)
    assert customers.members.collect() == [("C2", "Ana", "Household")]
    assert sorted(customers.left_out.collect()) == [
        ("C1", "Ana", "Household", 1),
        ("C1", "Ana", "Other", 1),
    ]
    assert build_surrogate_key_dimension(lines_df, LOCATION).left_out.collect() == [
        ("Lusia", None, "Porto", "Heartland", "West", 1)
    ]
    with pytest.raises(
        ConstraintError,
        match=r"not null \(segment\): 1; dim_customer primary key \(customer_id\): 2",
    ):
        build_natural_key_dimension(lines_df, CUSTOMER, strict=True)


def test_sample_feed_merge_matches_reference_sql(spark, sample_dir):
    merged_df = queries.merge_feed_into_star(spark, sample_dir)
    assert_matches(merged_df.drop(*KEYS), sample_dir, sql.MERGED_FACT_WITHOUT_KEYS)


def test_merge_preserves_existing_keys_assigns_unused_keys_and_is_idempotent(
    spark, store, awkward_dir
):
    mart = read_mart(spark, awkward_dir)
    messages_df = read_with_declared_schema(spark, awkward_dir, LINE_FEED)
    copy_star(mart, store)
    before = content(store)
    merged_star = feed.merge_feed(messages_df, store)
    columns = [*FACT.columns[:5], "product_id", "city", "ship_mode", *FACT.columns[8:]]
    assert_matches(
        merged_star.with_unmatched().lines(*columns),
        awkward_dir,
        sql.MERGED_FACT_WITHOUT_KEYS,
    )

    after = content(store)
    for table in RETAIL.dimensions:
        assert set(before[table.name]) < set(after[table.name])
    for table in RETAIL.surrogate:
        new_keys = {row[0] for row in set(after[table.name]) - set(before[table.name])}
        assert not new_keys & {row[table.primary_key] for row in before[FACT.name]}
    incomplete_messages = {
        row
        for row in messages_df.collect()
        if None in tuple(row) and not row.is_cancelled
    }
    assert after[feed.QUARANTINED_MESSAGES.name] == sorted(
        incomplete_messages, key=repr
    )

    feed.merge_feed(messages_df, store)
    assert content(store) == after


def test_sequential_merges_into_existing_star(spark, store, monkeypatch):
    lines_df = make_df(
        spark,
        [line(1, order_date="2012-01-01"), line(2, order_date="2013-01-01"), line(3)],
    )
    build_star(lines_df, RETAIL, store)
    partition_2012_files = {
        path for path in store.read(FACT.name).inputFiles() if "=2012/" in path
    }
    cross_partition_update = message(
        1,
        2,
        minute=5,
        order_date="2015-01-01",
        ship_date="2015-01-09",
        customer_id="C2",
    )
    first_batch_df = make_df(
        spark,
        [cross_partition_update, message(2, 3, minute=5, is_cancelled=True)],
        LINE_FEED,
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(feed, "enforce", stop)
        feed.merge_feed(first_batch_df, store)
    assert (store.read(FACT.name).count(), store.read(CUSTOMER.name).count()) == (3, 1)

    feed.merge_feed(first_batch_df, store)
    star = feed.merge_feed(
        make_df(spark, [message(3, 2, minute=4), message(4, 3, minute=4)], LINE_FEED),
        store,
    )
    assert sorted(star.lines("row_id", "order_date").collect()) == [
        (1, date(2012, 1, 1)),
        (2, date(2015, 1, 1)),
    ]
    assert partition_2012_files < set(star.fact.inputFiles())
    enforce(build_constraint_checks(star))


def test_updates_in_all_partitions_preserve_fact_files_until_compaction(spark, store):
    order_dates = [f"{year}-01-01" for year in range(2011, 2015)]
    build_and_register(
        make_df(
            spark, [line(n, order_date=day) for n, day in enumerate(order_dates * 2)]
        ),
        RETAIL,
        store,
        "shop",
    )
    original_files = set(store.read(FACT.name).inputFiles())
    updates = [
        message(n, n, order_date=day, sales=1) for n, day in enumerate(order_dates)
    ]
    feed.merge_feed(make_df(spark, updates, LINE_FEED), store)
    assert original_files < set(store.read(FACT.name).inputFiles())

    revenue_sql = "SELECT sum(sales) FROM shop.fact_sales JOIN shop.dim_product USING (product_key)"
    assert spark.sql(revenue_sql).first()[0] == 800
    register_star(store, RETAIL, "shop")
    assert spark.sql(revenue_sql).first()[0] == 404 and not store.current().is_patched(
        FACT.name
    )
    assert spark.sql(
        "SELECT link FROM shop.relationships WHERE NOT is_active"
    ).collect() == [("ship_date_key",)]


def test_append_facts_enforces_primary_and_foreign_keys(spark, store):
    existing_df = build_star(make_df(spark, [line(1)]), RETAIL, store).fact
    valid_df = existing_df.withColumn("row_id", lit(2))
    orphan_df = existing_df.withColumns(
        {"row_id": lit(3), "ship_date_key": lit(0), "product_key": lit(9)}
    )
    incoming_df = existing_df.union(valid_df).union(orphan_df)
    with pytest.raises(ConstraintError) as exc_info:
        build.append_facts(incoming_df, RETAIL, store, strict=True)
    rules = [
        "foreign key (product_key)",
        "foreign key (ship_date_key)",
        "primary key (row_id)",
    ]
    assert (
        exc_info.value.violations == {f"fact_sales {rule}": 1 for rule in rules}
        and store.current().version == 1
    )

    assert sorted(
        row.row_id
        for row in build.append_facts(
            incoming_df, RETAIL, store, batch=7
        ).fact.collect()
    ) == [1, 2]
    quarantined_rows = (
        store.read(build_quarantine_table(FACT).name)
        .select("batch", "row_id", "broken_rules")
        .collect()
    )
    assert sorted(quarantined_rows) == [
        (7, 1, "row_id"),
        (7, 3, "ship_date_key,product_key"),
    ]


def test_constraint_checks_scan_fact_table_three_times(spark, store):
    star = build_star(make_df(spark, [line(1)]), RETAIL, store)
    fact_df, scan_count = with_scan_count(star.fact)
    enforce(build_constraint_checks(replace(star, fact=fact_df)))
    expected_scans = (
        3  # One each for nulls, the primary key and all foreign keys combined
    )
    assert scan_count() == expected_scans


def test_valid_lines_are_not_shuffled_when_bad_keys_cannot_be_broadcast(
    spark, awkward_dir, as_if_large
):
    loadable_df = screen_lines(read_order_lines(spark, awkward_dir), RETAIL).loadable
    assert "Exchange" not in loadable_df._jdf.queryExecution().executedPlan().toString()


def test_recovery_preserves_loadable_lines_and_rerun_recovers_nothing(spark, store):
    rows = [
        line(1),
        line(2, segment=None),
        line(3),
        line(3, category=None),
        line(4, city=None),
    ]
    rows += [line(5, order_id="B", ship_mode=mode) for mode in ("Air", "Sea")] + [
        line(6, order_id="B", ship_mode=None)
    ]
    result = recover_lines(make_df(spark, rows), store)
    recovered_df = result.read(RECOVERED_LINES).select(
        "row_id", "source_lines", "filled_values"
    )
    assert sorted(recovered_df.collect()) == [(2, 1, 1), (3, 2, 1)]
    assert sorted(row.row_id for row in result.read(QUARANTINED_LINES).collect()) == [
        4,
        5,
        5,
        6,
    ]
    before = content(store)
    recover_lines(stage(result.read(ORDER_LINES.name)), store)
    assert content(store) == before | {RECOVERED_LINES: []}


def test_precomputed_bad_keys_skip_screening_and_produce_same_output(spark, store):
    rows = [
        line(1),
        line(2),
        line(2),
        line(None),
        line(3, customer_id=None),
        line(4, customer_id="C2"),
    ]
    lines_df, scan_count = with_scan_count(
        make_df(spark, [*rows, line(5, customer_id="C2", segment="Other")])
    )
    screening = screen_lines(lines_df, RETAIL)
    screening_scans = scan_count()
    build_star(lines_df, RETAIL, store)
    expected = content(store)
    scans_before_rebuild = scan_count()
    full_build_scans = scans_before_rebuild - screening_scans
    build_star(lines_df, RETAIL, store, bad_keys=screening.bad_keys)
    assert (
        content(store) == expected
        and scan_count() - scans_before_rebuild == full_build_scans - screening_scans
    )

    build_star(screening.loadable, RETAIL, store, bad_keys={})
    with pytest.raises(ConstraintError, match=r"fact_sales primary key \(row_id\): 1"):
        build_star(lines_df, RETAIL, store, bad_keys={})
    assert content(store) == expected | {QUARANTINED_LINES: []}


def test_relationship_stats_match_join_semantics_for_null_duplicate_and_missing_keys(
    spark, store
):
    def collect_stats() -> dict[str, tuple]:
        return {
            row.link: row[3:]
            for row in compute_relationship_stats(spark, RETAIL, "odd").collect()
        }

    draft = store.rebuild()
    for table in RETAIL.tables:
        draft.create(table)
    draft.publish()
    register_star(store, RETAIL, "odd")
    empty_stats = dict.fromkeys(RETAIL.links, (0, 0, 0, 0))
    assert collect_stats() == empty_stats

    customer_sales = [("C1", 10), ("C1", None), ("C2", 1), ("C9", 100), (None, 1000)]
    fact_rows = [
        dict.fromkeys(FACT.columns) | {"customer_id": key, "sales": sales}
        for key, sales in customer_sales
    ]
    draft = store.revise()
    draft.write(
        FACT.name,
        create_local_df(spark, [row.values() for row in fact_rows], FACT.schema),
    )
    draft.write(
        CUSTOMER.name,
        make_df(
            spark,
            [line(1, customer_id=c) for c in ("C1", "C2", "C2", "C3", None)],
            CUSTOMER,
        ),
    )
    draft.publish()
    register_star(store, RETAIL, "odd")
    assert collect_stats() == empty_stats | {"customer_id": (5, 3, 4, 12)}
    plan = (
        compute_relationship_stats(spark, RETAIL, "odd")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("Join ") == 1


@pytest.mark.parametrize("size", [0, 80])
def test_build_salts_same_keys_as_skew_detection_without_extra_scan(
    spark, store, as_if_large, monkeypatch, size
):
    products = (
        ["hot"] * 16
        + ["just hot"] * 5
        + ["not quite"] * 4
        + [f"P{n}" for n in range(55)]
    )
    valid_lines = [
        line(n, product_id=product) for n, product in enumerate(products[:size])
    ]
    incomplete_lines = [line(n, product_id=None) for n in range(100, 120)] + [
        line(None, product_id="not quite")
    ] * 2
    lines_df, scan_count = with_scan_count(
        make_df(spark, valid_lines + incomplete_lines)
    )
    salted_keys, original_salted = {}, joins._salted

    def record_salted_keys(rows, step, hot_keys):
        salted_keys[step.on[0]] = sorted(hot_keys)
        return original_salted(rows, step, hot_keys)

    monkeypatch.setattr(joins, "_salted", record_salted_keys)
    star = build_star(lines_df, RETAIL, store, bad_keys={})
    max_scans = (
        3  # One each for the dimension members, the fact table and the quarantine table
    )
    assert scan_count() <= max_scans
    assert (star.fact.count(), store.read(QUARANTINED_LINES).count()) == (
        size,
        len(incomplete_lines),
    )
    (detected_keys,) = joins.find_hot_keys(
        make_df(spark, valid_lines),
        [joins.Lookup(star.read(PRODUCT), PRODUCT.attributes)],
    )
    assert salted_keys.get("product_id", []) == sorted(detected_keys) and len(
        detected_keys
    ) == (2 if size else 0)
