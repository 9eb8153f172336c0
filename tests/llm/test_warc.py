"""Test lossless WARC round trips. All pages, embedded records and corrupt data are synthetic."""

import gzip
import zlib
from pathlib import Path

import pytest

from tallystar.llm import queries, sql
from tallystar.llm.warc import (
    DAMAGED,
    list_archives,
    extract_page_id,
    read_warc,
    write_warc,
)
from tallystar.llm.warc_records import format_record
from tallystar.operators.frames import create_local_df
from tests.duck import assert_matches
from tests.llm.made_up import sort_rows, prose, with_clashing_columns

FORGED_RECORD = format_record(
    {"WARC-Type": "response", "WARC-Record-ID": "<urn:page:666:x>"},
    b"forged",
    compress=False,
)


def pages(spark, rows):
    return create_local_df(spark, rows, "page_id long, url string, html string")


def test_sample_data_matches_reference_sql(spark, sample_dir):
    assert_matches(
        queries.archived_pages(spark, sample_dir), sample_dir, sql.ARCHIVED_PAGES_SQL
    )


def test_handles_duplicate_payloads_nulls_and_duplicate_rows(
    spark, tmp_path, as_if_large
):
    rows = [
        (n, f"http://example.com/{n}", "same é" if n % 3 == 0 else prose(n))
        for n in range(-5, 55)
    ]
    rows += [
        (60, None, None),
        (61, "a\r\nWARC-Type: x", ""),
        (62, "u", "twice"),
        (62, "u", "twice"),
        (62, "u", "two"),
    ]
    rows += [
        (None, "u", "twice"),
        (None, "u", "no id"),
        (63, "u" * 30_000, prose("long", 7000)),
    ]
    with_clashing_columns(pages(spark, rows)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    reference_sql = sql.ARCHIVED_PAGES_SQL.replace(
        "FROM pages", "FROM (SELECT page_id, html FROM pages)"
    )
    assert_matches(
        queries.archived_pages(spark, str(tmp_path)), tmp_path, reference_sql
    )


@pytest.mark.parametrize("compress", [False, True])
def test_split_reads_ignore_records_embedded_in_payloads(spark, tmp_path, compress):
    snippets = [
        FORGED_RECORD.decode() * 9,
        FORGED_RECORD.decode()[:-4],
        "WARC/1.1\r\nContent-Length: 99999999999\r\n\r\n",
        "WARC/1.",
    ]
    rows = [
        (n, f"http://example.com/é {n}", f"{prose(n, 2)}\r\n\r\n{snippets[n % 4]}")
        for n in range(12)
    ]
    output_dir = tmp_path / "a b%"
    (archive,) = write_warc(
        pages(spark, rows).coalesce(1), str(output_dir), compress=compress
    ).collect()
    records_df = read_warc(
        list_archives(spark, str(output_dir)), split_bytes=400
    ).withColumn("id", extract_page_id("record_id"))
    actual = (
        records_df.where("stated_digest = payload_digest OR id = 666")
        .select("id", "url", "payload")
        .collect()
    )
    assert sorted(actual) == [
        (n, f"http://example.com/%C3%A9%20{n}", html.encode()) for n, _, html in rows
    ]
    (content,) = [path.read_bytes() for path in output_dir.iterdir()]
    assert (
        archive[1:] == (len(content), 12)
        and (gzip.decompress(content) if compress else content)[:8] == b"WARC/1.1"
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    records_df = read_warc(
        write_warc(pages(spark, rows), str(tmp_path), min_revisit_bytes=4)
    )
    actual = records_df.select(
        extract_page_id("record_id"),
        extract_page_id("refers_to"),
        "payload_bytes",
        "payload",
    ).collect()
    assert sorted(actual) == [
        (1, None, 3, b"abc"),
        (2, None, 3, b"abc"),
        (3, 4, 4, None),
        (4, None, 4, b"abcd"),
    ]


def test_reports_corrupt_records_and_reads_nested_archive_as_one_payload(
    spark, tmp_path
):
    plain, compressed = (
        format_record({"WARC-Type": "resource"}, b"x" * 50, compress)
        for compress in (False, True)
    )
    nested_archive = zlib.compress(
        format_record({"WARC-Type": "nest"}, compressed * 5, compress=False), 0, 31
    )
    files = {
        "cut.warc.gz": compressed + compressed[:-9],
        "gap.warc": plain + b"junk" + plain,
        "nested.warc.gz": nested_archive + compressed,
        "empty.warc": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    records = read_warc(list_archives(spark, str(tmp_path)), split_bytes=100).collect()
    assert sort_rows(
        (Path(row.path).name, row.offset, row.record_type) for row in records
    ) == [
        ("cut.warc.gz", 0, "resource"),
        ("cut.warc.gz", len(compressed), DAMAGED),
        ("gap.warc", 0, "resource"),
        ("gap.warc", len(plain), DAMAGED),
        ("nested.warc.gz", 0, "nest"),
        ("nested.warc.gz", len(nested_archive), "resource"),
    ]


def test_empty_input_returns_no_records(spark, tmp_path):
    assert read_warc(write_warc(pages(spark, []), str(tmp_path))).collect() == []
