"""Write web pages as WARC archives and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each task therefore only
lists the *candidate* records in its split, along with the offset where the next record would start. The real records
are those reachable from the start of the file by following these offsets. They are found by pointer jumping, first
within each split and then across splits, using a number of joins logarithmic in the file size.

Tasks open archives with ``pyarrow.fs``, which supports shared file systems, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from hashlib import sha1
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    regexp_extract,
    sequence,
    unhex,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallystar.llm.batches import split_batches
from tallystar.llm.corpus import prepare_for_python_workers
from tallystar.llm.warc_records import (
    BLANK_LINE,
    WarcRecord,
    ArchiveChunk,
    content_length,
    format_digest,
    format_record,
    parse_fields,
)
from tallystar.operators.joins import lookup_join
from tallystar.operators.sieve import anti_join
from tallystar.runtime import distribute_package, stage
from tallystar.sources.files import Files

SPLIT_BYTES = 4 * 2**20
DAMAGED = "damaged"
# Standard WARC profile URI for revisit records with an unchanged payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BYTES_PER_TASK = 128 * 2**20
_MIN_PAGE_ID = -(2**63)
_RECORD_KEY = ["path", "offset"]
_RECORDS_SCHEMA = pa.schema(
    [("path", pa.string()), ("offset", pa.int64())]
    + [
        (name, pa.string())
        for name in (
            "record_type",
            "record_id",
            "url",
            "date",
            "refers_to",
            "stated_digest",
        )
    ]
    + [
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to new files and return ``(path, size, records)`` per file.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response
    and the others as revisits that refer to it. Null ids sort lowest, and rows tied for the largest are all responses.
    Null html becomes an empty payload, a null URL becomes ``about:blank``, and invalid URL characters are
    percent-encoded. Other columns are ignored. Empty input writes no files. Each file is committed atomically, even
    when a task is retried.
    """
    target = f"{Files(pages.sparkSession, output_dir).uri}/{uuid4().hex}"
    stamp = (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    page_id = col("page_id").cast("long")
    text = coalesce("html", lit(""))
    rank = coalesce(page_id, lit(_MIN_PAGE_ID)).alias("rank")
    keyed = pages.select(
        rank, xxhash64(text).alias("version"), page_id, "url", text.alias("text")
    )

    payload_columns = {"digest": unhex(F.sha1("text")), "size": octet_length("text")}
    digests = stage(
        keyed.withColumns(payload_columns)
        .drop("text")
        .where(col("size") >= min_revisit_bytes)
    )
    duplicates = digests.groupBy("digest").agg(
        F.max("rank").alias("refers_to"), F.min("rank").alias("lowest")
    )
    duplicates = stage(duplicates.where("lowest < refers_to").drop("lowest"))
    revisits = stage(
        lookup_join(digests, duplicates, ["digest"], "inner").where("rank < refers_to")
    )
    responses = anti_join(
        prepare_for_python_workers(keyed),
        revisits.select("rank", "version").distinct(),
        ["rank", "version"],
    )
    records = responses.unionByName(revisits, allowMissingColumns=True).drop(
        "rank", "version"
    )
    write_partition = partial(
        _write_file, target=target, stamp=stamp, compress=compress
    )
    return stage(
        records.mapInArrow(write_partition, "path string, size long, records long")
    )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``.warc`` and ``.warc.gz`` files in a directory as ``(path, size)``."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return reader.load(input_dir).select("path", col("length").alias("size"))


def read_warc(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the files listed in ``archives`` by ``path`` and ``size``, returning one row per WARC record.

    Each row has ``path``, ``offset``, ``record_type``, ``record_id``, ``url``, ``date``, ``refers_to``,
    ``stated_digest``, and the ``payload`` with its computed ``payload_digest`` and ``payload_bytes``. Revisits have no
    payload and report the declared digest and size of the original. If a file is corrupt or truncated, the records
    before that point are followed by one row of type ``damaged``. Empty files produce no rows, and a file listed twice
    is read once.
    """
    distribute_package(archives.sparkSession)
    files = stage(archives.select("path", "size").where("size > 0").distinct())
    total_size, max_size = files.agg(
        zeroifnull(F.sum("size")), zeroifnull(F.max("size"))
    ).first()
    parallelism = archives.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1 + total_size // _BYTES_PER_TASK,
        min(parallelism, math.ceil(total_size / split_bytes)),
    )

    starts = sequence(lit(0), col("size") - 1, lit(split_bytes))
    splits = files.select("path", explode(starts).alias("offset")).repartition(
        num_partitions
    )
    scan_candidates = partial(_scan_candidate_offsets, split_bytes=split_bytes)
    candidates = stage(
        splits.mapInArrow(scan_candidates, "path string, offset long, target long")
    )
    file_starts = files.select("path", lit(0).cast("long").alias("offset"))
    offsets = _find_reachable_offsets(
        file_starts, candidates, max(max_size - 1, 0) // split_bytes
    ).repartition(num_partitions)
    return offsets.mapInArrow(
        partial(_read_records, split_bytes=split_bytes),
        from_arrow_schema(_RECORDS_SCHEMA),
    )


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by ``write_warc``."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _find_reachable_offsets(
    reachable: DataFrame, candidates: DataFrame, hops: int
) -> DataFrame:
    """Return the offsets within ``hops`` of those in ``reachable``, doubling the pointer distance each iteration."""
    targets = (
        candidates.select("path", col("target").alias("offset"))
        .union(reachable)
        .distinct()
    )
    pointers = candidates.join(targets, _RECORD_KEY, "left_semi")
    for _ in range(hops.bit_length()):
        pointers = stage(pointers)
        reachable = stage(
            reachable.union(
                reachable.join(pointers, _RECORD_KEY).select("path", "target")
            )
        )
        next_hops = pointers.select(
            "path", col("offset").alias("target"), col("target").alias("further")
        )
        pointers = pointers.join(next_hops, ["path", "target"]).select(
            *_RECORD_KEY, col("further").alias("target")
        )
    return reachable


def _scan_candidate_offsets(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate whose record chain exits its split, with the first offset it reaches beyond the split."""
    for path, _, end, chunk in _read_splits(batches, split_bytes):
        links = sorted(
            (pos, record.successor)
            for pos in chunk.magic_offsets()
            if (record := chunk.record_at(pos))
        )
        offsets, targets = np.array(links, np.int64).reshape(-1, 2).T
        for _ in range(len(links).bit_length()):
            indices = np.minimum(np.searchsorted(offsets, targets), len(links) - 1)
            targets = np.where(offsets[indices] == targets, targets[indices], targets)
        exits_split = targets >= end
        paths = pa.repeat(path, int(exits_split.sum()))
        yield pa.record_batch(
            {
                "path": paths,
                "offset": offsets[exits_split],
                "target": targets[exits_split],
            }
        )


def _read_records(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Read all records that start in each split, given the offset of its first record."""
    for path, offset, end, chunk in _read_splits(batches, split_bytes):
        rows, buffered_bytes = [], 0
        while offset < end:
            record = chunk.record_at(offset)
            rows.append(
                {"path": path, "offset": offset}
                | (_record_to_row(record) if record else {"record_type": DAMAGED})
            )
            offset, buffered_bytes = (
                (record.successor, buffered_bytes + len(record.block))
                if record
                else (end, buffered_bytes)
            )
            if offset >= end or buffered_bytes > SPLIT_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                rows, buffered_bytes = [], 0


def _read_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[tuple[str, int, int, ArchiveChunk]]:
    """For each ``(path, offset)``, read from the offset to the end of its split."""
    for batch in batches:
        for path, offset in zip(
            batch["path"].to_pylist(), batch["offset"].to_pylist(), strict=True
        ):
            fs, fs_path = _resolve_file_system(path)
            with fs.open_input_file(fs_path) as file:
                end = min((offset // split_bytes + 1) * split_bytes, file.size())
                yield path, offset, end, ArchiveChunk(file, offset, end)


def _record_to_row(record: WarcRecord) -> dict:
    fields = record.fields
    payload = record.block
    http_fields = {}
    if fields.get("content-type", "").startswith("application/http"):
        header, _, payload = payload.partition(BLANK_LINE)
        http_fields = parse_fields(header)
    row = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
        "stated_digest": fields.get("warc-payload-digest"),
    }
    if row["record_type"] == "revisit":
        return row | {
            "payload_digest": row["stated_digest"],
            "payload_bytes": content_length(http_fields),
        }
    digest = format_digest(sha1(payload).digest())
    return row | {
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }


def _write_file(
    batches: Iterator[pa.RecordBatch], target: str, stamp: str, compress: bool
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden temporary file unique to this task attempt, then move it to its final path."""
    pages = chain.from_iterable(batch.to_pylist() for batch in split_batches(batches))
    if (first_page := next(pages, None)) is None:
        return
    path = f"{target}-{TaskContext.get().partitionId():06d}.warc" + ".gz" * compress
    fs, fs_path = _resolve_file_system(path)
    output_dir = fs_path.rpartition("/")[0]
    size = 0
    count = 0
    fs.create_dir(output_dir)
    temp_path = f"{output_dir}/.{uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None, buffer_size=2**20) as file:
        for page in chain([first_page], pages):
            size, count = (
                size
                + file.write(format_record(*_build_page_record(page, stamp), compress)),
                count + 1,
            )
    fs.move(temp_path, fs_path)
    yield pa.record_batch({"path": [path], "size": [size], "records": [count]})


def _build_page_record(page: dict, stamp: str) -> tuple[dict[str, str], bytes]:
    is_revisit = page["refers_to"] is not None
    payload = page["text"].encode()
    digest = format_digest(page["digest"] if is_revisit else sha1(payload).digest())
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_record_id(page["page_id"], digest),
        "WARC-Date": stamp,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="!#$%&'()*+,/:;=?@[]"
        ),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(page["refers_to"], digest),
        }
    size = page["size"] if is_revisit else len(payload)
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
    return fields, header.encode() + BLANK_LINE + payload


def _format_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'unknown' if page_id is None else page_id}:{digest}>"


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path, which is not percent-encoded, to a file system and a path within it."""
    if local_match := re.fullmatch(r"(?:file:)?(?://)?(/.*)", path):
        return LocalFileSystem(), local_match[1]
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))
