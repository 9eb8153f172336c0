"""Test CSV ingestion. All malformed lines are synthetic."""

import gzip
from datetime import date
from decimal import Decimal

import pytest

from tallystar.operators.constraints import ConstraintError
from tallystar.plans.ingest import queries, sql
from tallystar.plans.ingest.headers import CsvFormat
from tallystar.plans.ingest.load import (
    REJECTED_LINES,
    accepted_lines,
    load_csv,
    rejected_lines,
)
from tallystar.retail import ORDER_LINES
from tallystar.sources.csv_files import EXPORT_LINES, read_csv_folder
from tallystar.sources.sinks import replace_table
from tallystar.sources.tables import read_with_declared_schema
from tallystar.streaming.csv_load import watch_csv_folder
from tests.duck import assert_matches
from tests.made_up import (
    INFERRED_ORDER_LINES,
    HEADER,
    csv_line,
    make_df,
    line,
    make_numbered_lines,
)
from tests.settings import configured

REFERENCE_SQL = {
    queries.load_raw_from_csv: sql.LOADED_LINES,
    queries.ingest_typed_csv: sql.ACCEPTED_LINES,
    queries.ingest_rejected_lines: sql.REJECTED_LINES,
    queries.ingest_normalize_headers: sql.HEADER_FIELDS,
    queries.ingest_conform_columns: sql.FILE_CONFORMANCE,
    queries.profile_csv_precision: sql.NUMERIC_PRECISION,
    queries.constraint_type_bounds: sql.INVALID_VALUE_COUNTS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


def test_every_data_line_is_loaded_or_quarantined(spark, store, awkward_dir):
    lines_df = read_with_declared_schema(spark, awkward_dir, EXPORT_LINES)
    raw = load_csv(lines_df, ORDER_LINES, store)
    assert_matches(raw.read(REJECTED_LINES.name), awkward_dir, sql.REJECTED_LINES)
    assert (
        sum(raw.read(name).count() for name in raw.tables)
        == lines_df.where("line_no > 1").count()
    )


def test_load_overwrites_wrong_schema_and_strict_failure_preserves_table(spark, store):
    valid_lines = [
        HEADER,
        *(csv_line(n, sales=7) for n in range(100)),
        csv_line(100, sales="2309.65"),
    ]
    expected = [*(line(n, sales=7) for n in range(100)), line(100, sales="2309.65")]
    replace_table(store, INFERRED_ORDER_LINES)
    for _ in range(2):
        load_csv(
            make_df(spark, make_numbered_lines({"a.csv": valid_lines}), EXPORT_LINES),
            ORDER_LINES,
            store,
            strict=True,
        )
    invalid_batch = make_numbered_lines(
        {"b.csv": [HEADER, csv_line(1), csv_line(2, discount="20%"), ""]}
    )
    with pytest.raises(ConstraintError) as exc_info:
        load_csv(
            make_df(spark, invalid_batch, EXPORT_LINES), ORDER_LINES, store, strict=True
        )
    assert exc_info.value.violations == {
        "lines rejected for shape": 1,
        "lines rejected for value discount": 1,
    }
    assert [
        row.asDict() for row in store.read(ORDER_LINES.name).orderBy("row_id").collect()
    ] == expected


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "big one+%.csv": [f"line {n} é" if n % 7 else "" for n in range(1, 900)],
        "b.csv.gz": ["h", "a\rb"],
    }
    (tmp_path / "big one+%.csv").write_bytes(
        "\r\n".join(files["big one+%.csv"]).encode()
    )
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"h\na\rb\n"))
    (tmp_path / "notes.txt").write_text("not an export")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines = (
            read_csv_folder(spark, str(tmp_path)).select(EXPORT_LINES.columns).collect()
        )
    assert sorted(lines) == sorted(
        tuple(row.values()) for row in make_numbered_lines(files)
    )


def test_supports_custom_encoding_date_format_and_header_mapping(spark, tmp_path):
    localized_line = csv_line(
        1, city="Évora", order_date="31/12/2014", ship_date="02/01/2015"
    )
    (tmp_path / "a.csv").write_bytes(
        f"{HEADER.replace('City', 'MUNICÍPIO')}\n{localized_line}\n{csv_line(2)}".encode(
            "latin-1"
        )
    )
    csv_format = CsvFormat("dd/MM/yyyy", renames={"Município": "city"})
    (row,) = accepted_lines(
        read_csv_folder(spark, str(tmp_path), "ISO-8859-1"), ORDER_LINES, csv_format
    ).collect()
    assert (row.city, row.ship_date, row.discount) == (
        "Évora",
        date(2015, 1, 2),
        Decimal("0.1"),
    )


def test_loads_csv_files_recursively_and_reports_hidden_files(spark, store, tmp_path):
    visible_files = [
        "a.csv",
        "b.Csv",
        "2014/d.csv",
        "day=1/x.csv",
        "day=2/x.csv",
        "_day=3/deep er/x.CSV",
    ]
    hidden_files = ["_c.csv", ".d.csv", "_old/2013/e.csv", "2014/_f.csv"]
    input_dir = tmp_path / "_exports"
    for row_id, name in enumerate(visible_files + hidden_files):
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_text(f"{HEADER}\n{csv_line(row_id)}\n")

    with pytest.raises(ConstraintError, match="lines rejected for hidden file: 4"):
        load_csv(
            read_csv_folder(spark, str(input_dir)), ORDER_LINES, store, strict=True
        )
    load_csv(read_csv_folder(spark, str(input_dir)), ORDER_LINES, store)
    for _ in range(2):
        watch_csv_folder(str(input_dir), store.child("watched")).awaitTermination()
    for target in (store, store.child("watched")):
        assert sorted(
            row.row_id for row in target.read(ORDER_LINES.name).collect()
        ) == list(range(len(visible_files)))
        rejected_rows = (
            target.read(REJECTED_LINES.name).select("file_name", "reason").collect()
        )
        assert sorted(rejected_rows) == [
            (name, "hidden file") for name in sorted(hidden_files)
        ]


def test_raises_when_directory_has_no_csv_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv_folder(spark, str(tmp_path))


def test_filtering_rejected_lines_does_not_reparse_csv(spark, sample_dir):
    rejected_df = rejected_lines(
        read_with_declared_schema(spark, sample_dir, EXPORT_LINES), ORDER_LINES
    )
    header_and_data_parse_count = 2
    plan = rejected_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == header_and_data_parse_count
