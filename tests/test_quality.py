"""Test validation, diagnostics and misspelling detection. The misspelt names are synthetic test data."""

import random
from collections import defaultdict

import pytest

from tallystar.operators.frames import create_local_df
from tallystar.operators.profiling import compare_schema
from tallystar.plans.quality import queries, spelling, sql
from tallystar.plans.quality.diagnostics import diagnose
from tallystar.plans.quality.inventory import DISCOUNTS, audit_layer
from tallystar.plans.quality.proposal import propose_star
from tallystar.plans.quality.spelling import repair_spellings, suggest_spellings
from tallystar.plans.quality.validation import (
    Expectations,
    ValidationError,
    require_passed,
    validate,
)
from tallystar.retail import (
    CUSTOMER,
    DECIMAL_COLUMNS,
    LOCATION,
    ORDER_LINES,
    PRODUCT,
    SHIPPING,
)
from tallystar.runtime import stage
from tallystar.sources.tables import read_order_lines
from tests.duck import assert_matches, fetch
from tests.made_up import make_df, line, write_data_folder, write_table
from tests.scans import with_scan_count

REFERENCE_SQL = {
    queries.validate_raw_load: sql.LOAD_VALIDATION_RESULTS,
    queries.check_schema: sql.STORED_AND_DECLARED_TYPES,
    queries.check_value_domain: sql.DISCOUNT_DOMAINS,
    queries.check_row_count: sql.ROW_COUNTS,
    queries.check_date_range: sql.DATE_RANGES,
    queries.check_missing_dates: sql.MISSING_DATES,
    queries.check_table_inventory: sql.TABLE_INVENTORY,
    queries.check_type_loss: sql.CAST_LOSS,
    queries.reconcile_reimport: sql.REIMPORT_RECONCILIATION,
    queries.diagnose_model: sql.MODEL_FINDINGS,
    queries.diag_columns: sql.COLUMN_DESCRIPTIONS,
    queries.diag_grain: sql.GRAIN,
    queries.diag_customer_conflicts: sql.CUSTOMER_CONFLICTS,
    queries.diag_multi_location_customers: sql.MULTI_LOCATION_CUSTOMERS,
    queries.diag_product_conflicts: sql.PRODUCT_CONFLICTS,
    queries.diag_order_conflicts: sql.ORDER_CONFLICTS,
    queries.diag_null_profile: sql.LOOKUP_NULLS,
    queries.diag_spelling_variants: sql.SPELLING_VARIANTS,
    queries.discover_dependencies: sql.DEPENDENCIES,
    queries.constraint_not_null: sql.NULLS_PER_COLUMN,
    queries.constraint_primary_key: sql.PRIMARY_KEY_VIOLATIONS,
    queries.constraint_unique: sql.REPEATED_ORDER_PRODUCTS,
    queries.constraint_foreign_key: sql.FOREIGN_KEY_VIOLATIONS,
}

SORTED_BY = {
    queries.check_value_domain: ["table_name", "discount"],
    queries.check_table_inventory: ["table_name"],
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches(
        query(spark, data_dir), data_dir, REFERENCE_SQL[query], SORTED_BY.get(query)
    )


def test_cardinality_estimates_are_within_tolerance(spark, data_dir):
    estimates = sorted(queries.approx_column_cardinality(spark, data_dir).collect())
    exact = sorted(fetch(data_dir, sql.EXACT_CARDINALITY))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    assert [row[2] for row in estimates] == pytest.approx(
        [row[2] for row in exact], rel=0.03
    )


def test_require_passed_raises_on_failed_validation(spark):
    tables = {"loaded": make_df(spark, [line(1, order_date="2012-05-01"), line(2)])}
    require_passed(
        validate(
            tables, Expectations(first_year=2012, row_count=3, row_count_tolerance=0.4)
        )
    )
    with pytest.raises(ValidationError, match="volume_ok=False"):
        require_passed(validate(tables, Expectations(first_year=2012, row_count=3)))
    with pytest.raises(ValidationError, match="period_ok=False"):
        require_passed(validate(tables))


def test_extra_and_missing_columns_fail_schema_check(spark):
    stored_df = create_local_df(
        spark, [], "customer_id string, segment int, extra string"
    )
    results = {
        row.column_name: row.passed
        for row in compare_schema(stored_df, CUSTOMER).collect()
    }
    assert results == {
        "customer_id": True,
        "segment": False,
        "extra": False,
        "customer_name": False,
    }


def get_proposed_tables(proposal_df) -> set:
    tables = defaultdict(set)
    for row in proposal_df.collect():
        tables[row.table_name, row.table_kind].add(row.column_name)
    return {(kind, frozenset(columns)) for (_, kind), columns in tables.items()}


def test_proposed_star_schema_matches_retail_model(spark, sample_dir):
    proposal_df = queries.propose_star_model(spark, sample_dir)
    assert get_proposed_tables(proposal_df) == {
        ("fact", frozenset(["row_id", "quantity", *DECIMAL_COLUMNS])),
        ("degenerate", frozenset(["order_id"])),
        ("calendar", frozenset(["order_date", "ship_date"])),
        ("natural_key", frozenset(CUSTOMER.columns)),
        ("surrogate_key", frozenset(PRODUCT.attributes)),
        ("surrogate_key", frozenset(LOCATION.attributes)),
        ("junk", frozenset(SHIPPING.attributes)),
    }
    roles = {row.column_name: row.role for row in proposal_df.collect()}
    assert (roles["row_id"], roles["customer_id"], roles["quantity"]) == (
        "grain",
        "key",
        "measure",
    )


def test_proposed_star_schema_is_inferred_from_data_not_column_names(spark):
    rng = random.Random(5)
    shops = [rng.randrange(40) for _ in range(2000)]
    rows = [
        (f"t{n}", shop, f"town {shop % 9}", rng.choice("xy"), None, rng.random())
        for n, shop in enumerate(shops)
    ]
    tickets_df = create_local_df(
        spark, rows, "a string, b int, c string, d string, e string, f double"
    )
    assert get_proposed_tables(propose_star(tickets_df)) == {
        ("fact", frozenset("af")),
        ("natural_key", frozenset("bc")),
        ("junk", frozenset("de")),
    }


def test_misspellings_are_matched_within_scope_and_repaired(spark):
    customers = [
        *[("C1", "Joana Simões")] * 3,
        *[
            ("C1", name)
            for name in (
                "Joana Simoes",
                "Jona Simões",
                "Joanna Simões",
                "Jaona Simões",
                "Rui Matos",
                None,
            )
        ],
        ("C1", "Joana Sinões"),
        *[("C2", "rUI  mATOS")] * 5,
        ("C2", "Rui Matos"),
        ("C3", "Rui Mato"),
        (None, "Rui Matoss"),
    ]
    rows = [
        line(0, customer_id=customer_id, customer_name=name)
        for customer_id, name in customers
    ]
    products = [
        "Crème Größe 2",
        "Crème Größe 2",
        "CRÈME GRÖSSE 2",
        "Cre\u0300me Größe 2",
        "Crème Größe 21",
    ]
    rows += [
        line(0, customer_id="C4", product_id="P2", product_name=name)
        for name in products
    ]
    rows += [
        line(0, customer_id="C4", city=city)
        for city in ["Prto", "Porta", "Braga", "Braga", "Brag", ""]
    ]
    rows += [line(0, customer_id="C4", city="Prto", state="South")]
    lines_df = make_df(spark, rows)

    suggestions_df = suggest_spellings(lines_df)
    assert sorted(
        suggestions_df.select("spelling", "suggestion", "difference").collect()
    ) == [
        ("CRÈME GRÖSSE 2", "Crème Größe 2", "typing"),
        ("Cre\u0300me Größe 2", "Crème Größe 2", "typing"),
        ("Jaona Simões", "Joana Simões", "typo"),
        ("Joana Simoes", "Joana Simões", "typo"),
        ("Joana Sinões", "Joana Simões", "typo"),
        ("Joanna Simões", "Joana Simões", "typo"),
        ("Jona Simões", "Joana Simões", "typo"),
        ("Prto", "Porto", "typo"),
        ("rUI  mATOS", "Rui Matos", "typing"),
    ]
    repaired = repair_spellings(lines_df, suggestions_df).collect()
    assert len(repaired) == len(rows)
    assert {row.customer_name for row in repaired if row.customer_id == "C1"} == {
        "Joana Simões",
        "Rui Matos",
        None,
    }
    assert [row.state for row in repaired if row.city == "Prto"] == ["South"]


def test_spelling_edit_candidates_are_not_broadcast(spark, monkeypatch):
    plans = []

    def capture_plan_and_stage(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df)

    monkeypatch.setattr(spelling, "stage", capture_plan_and_stage)
    names = ["Oak Desk", "Oak Desk", "Oak Dsk"]
    lines_df = make_df(
        spark,
        [
            line(0, product_id=f"P{n}", product_name=name)
            for n in range(20)
            for name in names
        ],
    )
    suggestions_df = capture_plan_and_stage(suggest_spellings(lines_df))
    assert (
        suggestions_df.select("spelling", "suggestion").collect()
        == [("Oak Dsk", "Oak Desk")] * 20
    )
    candidate_plan, result_plan = plans[-2:]
    assert (
        "Generate" in candidate_plan
        and "Join" in candidate_plan
        and "Broadcast" not in candidate_plan + result_plan
    )


def test_spelling_repair_merges_dimension_members_and_preserves_other_data(
    spark, sample_dir
):
    before = read_order_lines(spark, sample_dir).collect()
    after = queries.repair_misspelt_lines(spark, sample_dir).collect()

    def distinct(rows, columns) -> set:
        return {tuple(row[name] for name in columns) for row in rows}

    assert len(after) == len(before)
    assert distinct(after, ["row_id", "customer_id", "sales"]) == distinct(
        before, ["row_id", "customer_id", "sales"]
    )
    for columns in (CUSTOMER.columns, PRODUCT.attributes, LOCATION.attributes):
        assert len(distinct(after, columns)) < len(distinct(before, columns))


def test_match_and_repair_queries_choose_best_supported_spelling(spark, tmp_path):
    rows = [line(n, country="USA") for n in range(1000)] + [line(0, country="Usa")]
    rows += [
        line(0, customer_id="C2", customer_name=name)
        for name in ["Bo Iskzar"] * 9 + ["Bo Iskozar"]
    ]
    rows += [line(0, customer_id="C3", customer_name="Eva Iskozar")]
    rows += [line(0, customer_id="C4", city="BRAGA")] * 30
    rows += [line(0, customer_id=f"D{n}", city="Braga") for n in range(3)]
    rows += [
        line(0, customer_id="C5", customer_name=name)
        for name in ["RUI MATOS"] * 40 + ["Rui Matos"]
    ]
    rows += [
        line(0, product_id="P2", product_name=name)
        for name in ["Oak  Desk"] * 40 + ["Oak Desk"]
    ]
    data_dir = write_data_folder(tmp_path, order_lines=rows)
    suggestions = (
        queries.match_misspelt_members(spark, data_dir)
        .select("spelling", "suggestion")
        .collect()
    )
    assert sorted(suggestions) == [
        ("BRAGA", "Braga"),
        ("Bo Iskzar", "Bo Iskozar"),
        ("Oak  Desk", "Oak Desk"),
        ("RUI MATOS", "Rui Matos"),
        ("Usa", "USA"),
    ]
    repaired = queries.repair_misspelt_lines(spark, data_dir).collect()
    assert {(row.country, row.city) for row in repaired} == {
        ("USA", "Porto"),
        ("Lusia", "Porto"),
        ("Lusia", "Braga"),
    }


def test_audit_detects_unexpected_table_regardless_of_name(spark, store, tmp_path):
    layer_dir = tmp_path / "layer"
    write_table(
        layer_dir / "order_lines.parquet",
        [line(1), line(2, discount="0.25")],
        ORDER_LINES,
    )
    write_table(layer_dir / "customers.parquet", [line(1)], CUSTOMER)
    require_passed(audit_layer(str(layer_dir), store))

    write_table(
        layer_dir / "Copy of (2).parquet",
        [line(2), line(3, ship_date=None), line(3)],
        ORDER_LINES,
    )
    inventory_df = audit_layer(str(layer_dir), store, row_count=3)
    assert sorted(inventory_df.collect()) == [
        ("Copy of (2)", "stray", 3, 0, 1, True, False, 1, 1, False),
        ("customers", "other", 1, *[None] * 6, True),
        ("order_lines", "expected", 2, 0, 2, False, True, 2, 0, True),
    ]
    assert store.read(DISCOUNTS).count() == 3
    with pytest.raises(ValidationError, match="role=stray"):
        require_passed(inventory_df)


def test_diagnose_scans_order_lines_once_per_key(spark, store):
    rows = [
        line(1),
        line(2, segment="Other", city=None),
        line(3, customer_id="X"),
        line(4, customer_id="X"),
    ]
    lines_df, get_scan_count = with_scan_count(make_df(spark, rows))
    findings = dict(
        diagnose(lines_df, store).read("findings").select("finding", "found").collect()
    )
    assert (findings["customer_conflicts"], findings["multi_location_customers"]) == (
        1,
        1,
    )
    assert get_scan_count() == len(["row_id", "customer_id", "product_id", "order_id"])
