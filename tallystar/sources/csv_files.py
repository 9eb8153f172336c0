"""Read CSV files as a DataFrame of numbered text lines, the input format of every load.

Folders are read recursively, and files are identified by their relative paths. Large files are split across tasks like
any other text input, so no file has to fit in a single task. Multiline records are not supported.
"""

from __future__ import annotations

import re
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    decode,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
    when,
)
from pyspark.sql.types import LongType

from tallystar.operators.frames import create_local_df
from tallystar.operators.joins import lookup_join
from tallystar.runtime import stage
from tallystar.schema import Field, Table, text
from tallystar.sources.files import ANY_FILE_AGE, FILES_PER_BATCH, Files

# Line 1 of each file is its header. An unreadable file is represented by one row with line_no 0 and null text.
EXPORT_LINES = Table(
    "export_lines", (text("file_name"), Field("line_no", LongType()), text("line_text"))
)

_CSV_SUFFIX_GLOB = ".[cC][sS][vV]{,.[gG][zZ],.[bB][zZ]2}"
# Name prefixes that Spark may treat as hidden or metadata files and skip.
_HIDDEN_NAME_GLOB = "[_.]*"
_TEXT_OPTIONS = {
    "lineSep": "\n",
    "pathGlobFilter": f"*{_CSV_SUFFIX_GLOB}",
    "recursiveFileLookup": "true",
}
_SCHEME_AND_HOST = r"^[^/]*(?://[^/]*)?"
_IS_HEADER = "is_header"


def read_csv_folder(
    spark: SparkSession, folder: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read a folder's CSV files as numbered lines, adding the ``find_hidden_files`` rows for the load to report.

    ``encoding`` is UTF-8, ISO-8859-1 or US-ASCII. Raises ``FileNotFoundError`` if the folder has no CSV files, since
    loading it would overwrite a table with an empty one.
    """
    files = Files(spark, folder)
    if not any(
        files.has(f"{prefix}*{_CSV_SUFFIX_GLOB}") for prefix in _list_depth_globs(files)
    ):
        raise FileNotFoundError(f"{folder} holds no CSV files")
    lines_df = _with_file_metadata(
        spark.read.options(**_TEXT_OPTIONS).text(folder), files, encoding
    )
    # Spark recomputes file splits for every plan from the current cluster size. Round-trip through an RDD to pin them.
    pinned_df = DataFrame(
        spark._jsparkSession.createDataFrame(
            lines_df._jdf.rdd(), lines_df._jdf.schema()
        ),
        spark,
    )
    return union_hidden_files(number_lines(pinned_df), find_hidden_files(spark, folder))


def stream_csv_folder(
    spark: SparkSession,
    folder: str,
    encoding: str = "UTF-8",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream lines from CSV files as they arrive. Each micro-batch has whole files and still needs ``number_lines``."""
    reader = spark.readStream.options(
        **_TEXT_OPTIONS, maxFilesPerTrigger=files_per_batch, maxFileAge=ANY_FILE_AGE
    )
    return _with_file_metadata(reader.text(folder), Files(spark, folder), encoding)


def find_hidden_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a line 0 row for each CSV file that Spark skips because a path component starts with ``_`` or ``.``."""
    files, paths = Files(spark, folder), set()
    for depth, prefix in enumerate(_list_depth_globs(files)):
        paths.update(files.paths(f"{prefix}{_HIDDEN_NAME_GLOB}{_CSV_SUFFIX_GLOB}"))
        for dir_depth in range(depth):
            paths.update(
                files.paths(
                    f"{'*/' * dir_depth}{_HIDDEN_NAME_GLOB}{'/*' * (depth - dir_depth)}{_CSV_SUFFIX_GLOB}"
                )
            )
    hidden_rows = [
        (path, 0, None)
        for path in sorted(paths)
        if re.search(r"(^|/)(\.|_[^=/]*(/|$))", path)
    ]
    return create_local_df(spark, hidden_rows, EXPORT_LINES.schema)


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Number each file's lines by their position within a split, offset by the line counts of earlier splits.

    The splits must be identical in every scan. A first pass keeps only each split's line count, offset and header (if
    any), so the full text is neither copied nor shuffled.
    """
    indexed_df = lines_df.withColumn("position", monotonically_increasing_id())
    split_keys = ["file_name", "split_start"]
    # Including collect_set makes Spark use hash aggregation. Otherwise it would sort all the text.
    header = when(
        array_contains(collect_set("split_start"), 0), min_by("line_text", "position")
    ).alias("top")
    agg_exprs = F.max("position").alias("last"), F.count("*").alias("size"), header
    running_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    splits_df = stage(
        indexed_df.groupBy(*split_keys)
        .agg(*agg_exprs)
        .withColumn("shift", running_count - col("last"))
    )

    headers_df = splits_df.where("split_start = 0").selectExpr(
        "file_name", "1L AS line_no", "top AS line_text"
    )
    joined_df = lookup_join(
        indexed_df, splits_df.select(*split_keys, "shift"), split_keys, "inner"
    )
    return union_headers(
        headers_df,
        joined_df.selectExpr("file_name", "position + shift AS line_no", "line_text"),
    )


def union_headers(headers_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Union headers and data lines with an ``is_header`` flag, so that filtering on it scans only one input."""
    data_df = lines_df.where("line_no != 1")
    return headers_df.withColumn(_IS_HEADER, lit(True)).unionByName(
        data_df.withColumn(_IS_HEADER, lit(False))
    )


def union_hidden_files(numbered_df: DataFrame, hidden_files_df: DataFrame) -> DataFrame:
    """Union the output of ``number_lines`` with rows from ``find_hidden_files``."""
    return numbered_df.unionByName(hidden_files_df.withColumn(_IS_HEADER, lit(False)))


def is_header(lines_df: DataFrame) -> Column:
    """Return a predicate that matches the first line of each file."""
    return col(_IS_HEADER) if _IS_HEADER in lines_df.columns else col("line_no") == 1


def _list_depth_globs(files: Files) -> list[str]:
    """Return a glob prefix for each non-empty directory depth."""
    return list(
        takewhile(
            lambda prefix: files.has(f"{prefix}*"), ("*/" * depth for depth in count())
        )
    )


def _with_file_metadata(raw_df: DataFrame, folder: Files, encoding: str) -> DataFrame:
    line = (
        col("value")
        if encoding.upper() == "UTF-8"
        else decode(col("value").cast("binary"), encoding)
    )
    depth = re.sub(_SCHEME_AND_HOST, "", folder.uri).rstrip("/").count("/")
    relative_path = regexp_replace(
        "_metadata.file_path", f"{_SCHEME_AND_HOST}(?:/[^/]+){{{depth}}}/", ""
    )
    return raw_df.select(
        # Paths are percent-encoded but "+" is literal, so escape it before decoding.
        url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
    )
