"""Test publishing, table schemas and constraints, and scratch storage."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr

from tallystar.operators.constraints import ConstraintError
from tallystar.operators.frames import create_local_df
from tallystar.retail import CUSTOMER, ORDER_LINES
from tallystar.runtime import (
    run_concurrently,
    new_scratch_path,
    spread,
    stage,
    temporary_stages,
)
from tallystar.sources.sinks import insert_into, build_quarantine_table, replace_table
from tallystar.sources.store import NotPublishedError
from tests.made_up import INFERRED_ORDER_LINES, make_df, line


def test_draft_is_visible_to_readers_only_after_publish(spark, store):
    with pytest.raises(NotPublishedError):
        store.read("a")
    first_version = store.publish({"a": spark.range(1), "b": spark.range(1)})
    draft = store.rebuild()
    draft.write("a", spark.range(2))
    assert store.read("a").count() == 1
    draft.publish()
    assert (store.read("a").count(), first_version.read("a").count()) == (2, 1)
    assert list(store.current().tables) == ["a"]


def test_second_concurrent_writer_fails_to_publish(spark, store):
    drafts = [store.rebuild(), store.rebuild()]
    for size, draft in enumerate(drafts, 1):
        draft.write("a", spark.range(size))
    drafts[0].publish()
    with pytest.raises(FileExistsError):
        drafts[1].publish()
    assert store.read("a").count() == 1


def test_unused_folders_excludes_active_drafts_and_deletes_nothing(spark, store):
    store.publish({"a": spark.range(1)})
    store.publish({"a": spark.range(2)})
    draft = store.revise()
    draft.append("a", spark.range(3))
    draft.publish()
    store.revise().append("a", spark.range(4))
    (unused_dir,) = map(Path, store.unused_folders())
    assert unused_dir.name.startswith("0000000001-") and unused_dir.exists()
    assert store.read("a").count() == 5


def test_replace_table_overwrites_schema(store):
    replace_table(store, INFERRED_ORDER_LINES)
    replaced_df = replace_table(store, ORDER_LINES)
    assert replaced_df.schema == ORDER_LINES.schema and replaced_df.isEmpty()


@pytest.mark.parametrize(
    "row, rule",
    [
        (("C1", "Again", "Studio"), "dim_customer primary key (customer_id)"),
        (("C2", None, "Studio"), "dim_customer not null (customer_name)"),
        (("C" * 21, "Bo", "Studio"), "dim_customer type (customer_id)"),
        (("C2", "Ana", "Studio"), "dim_customer unique (customer_name)"),
    ],
)
def test_insert_violating_constraint_leaves_table_unchanged(spark, store, row, rule):
    table = replace(CUSTOMER, unique=("customer_name",))
    replace_table(store, table, make_df(spark, [line(1)]))
    with pytest.raises(ConstraintError) as exc_info:
        insert_into(
            store,
            table,
            create_local_df(spark, [row], "a string, b string, c string"),
            by_position=True,
        )
    assert exc_info.value.violations == {rule: 1}
    assert store.read(table.name).collect() == [("C1", "Ana", "Household")]


def test_lossy_casts_raise_with_column_names_or_are_quarantined(spark, store):
    lines_df = make_df(spark, [line(1), line(2, order_id="A" * 50), line(3), line(4)])
    lossy_cols = {
        "quantity": expr("IF(row_id = 3, 2.9D, 2D)"),
        "sales": expr("float(IF(row_id = 4, 0.00001, 0.1))"),
    }
    with pytest.raises(ConstraintError) as exc_info:
        replace_table(store, ORDER_LINES, lines_df.withColumns(lossy_cols))
    assert exc_info.value.violations == {
        f"order_lines type ({name})": 1 for name in ("order_id", "quantity", "sales")
    }

    assert [
        row.row_id
        for row in replace_table(
            store, ORDER_LINES, lines_df.withColumns(lossy_cols), False
        ).collect()
    ] == [1]
    quarantined_rows = (
        store.read(build_quarantine_table(ORDER_LINES).name).orderBy("row_id").collect()
    )
    assert [row.broken_rules for row in quarantined_rows] == [
        "order_id",
        "quantity",
        "sales",
    ]
    assert '"quantity":2.9' in quarantined_rows[1].offered


def test_patch_upserts_and_deletes_rows_without_rewriting_files(spark, store):
    def to_df(*rows):
        return create_local_df(spark, rows, "name string, id long")

    original_files = set(
        store.publish({"a": to_df(("old", 1), ("old", 2), ("old", 3))})
        .read("a")
        .inputFiles()
    )
    for upserts, deletes in [
        (to_df(("new", 1), ("new", 4)), to_df(("", 2), ("", 3))),
        (to_df(("newer", 1)), None),
    ]:
        draft = store.revise()
        draft.patch("a", "id", upserts, deletes)
        draft.publish()
    draft = store.revise()
    draft.append("a", to_df(("back", 2)))
    assert sorted(draft.publish().read("a").collect()) == [
        ("back", 2),
        ("new", 4),
        ("newer", 1),
    ]
    assert (
        original_files < set(store.read("a").inputFiles())
        and not store.unused_folders()
    )


def test_conform_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="customer_name, segment"):
        CUSTOMER.conform(create_local_df(spark, [], "customer_id string"))


def test_stage_writes_to_shared_checkpoint_dir(spark):
    files = stage(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "anything")


def test_spread_repartitions_single_row_group_but_not_large_input(spark):
    single_file_df = stage(
        spark.range(0, 200_000, 1, 1).selectExpr("md5(CAST(id AS STRING)) AS text")
    )
    nonempty_partitions = (
        spread(single_file_df).selectExpr("spark_partition_id()").distinct().count()
    )
    assert nonempty_partitions >= min(spark.sparkContext.defaultParallelism, 8)
    large_df = spark.range(10**12)
    assert spread(large_df) is large_df


def test_temporary_stages_deletes_only_its_own_files_on_exit(spark):
    def exists(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    retained_df = stage(spark.range(3))
    with temporary_stages():
        (temporary_df,) = run_concurrently(spark, [lambda: stage(retained_df)])
        assert exists(temporary_df)
    assert exists(retained_df) and not exists(temporary_df)


def test_run_concurrently_raises_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]
