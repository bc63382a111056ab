"""Parse sales records from CSV exports delivered as a table of raw lines."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    explode,
    expr,
    lit,
    ltrim,
    translate,
    when,
    xxhash64,
)

from rinkledger.functions.csv_text import (
    BYTE_ORDER_MARK,
    split_fields,
    to_number,
    to_whole_number,
)
from rinkledger.operators.joins import (
    BYTES_PER_FIELD,
    broadcast_if_small,
    broadcast_within_limit,
    null_safe_join,
    estimate_size_bytes,
)
from rinkledger.sources.schemas import SALES_SCHEMA
from rinkledger.storage.workspace import materialize_measured

LOADED = "loaded"
MALFORMED = "malformed"


def parse_exports(lines: DataFrame, sales_type: str = "double") -> DataFrame:
    """Parse raw export lines into `line_id`, `file_id`, `line`, `status` and the typed sales columns.

    Each file's header is the line with the lowest `line_id`, and columns are mapped by name. Empty lines and
    repeated headers are skipped. A line with invalid quoting, or with a different field count than its
    header, is marked malformed and its sales columns are null.
    """
    is_well_formed = array_size("fields") == col("width")
    raw_columns = {
        name: expr(f"nullif(get(fields, {name}_index), '')") for name in SALES_SCHEMA
    }
    return (
        _join_file_layouts(lines)
        .filter("line <> '' AND line <> header")
        # Use explode to split each line only once; a plain expression would be inlined into every downstream filter.
        .withColumn("fields", explode(array(split_fields(col("line")))))
        .withColumns(
            {
                "status": when(is_well_formed, LOADED).otherwise(MALFORMED),
                "fields": when(is_well_formed, col("fields")),
            }
        )
        .select(
            "line_id",
            "file_id",
            "line",
            "status",
            *_cast_sales_columns(raw_columns, sales_type),
        )
    )


def parse_valid_records(lines: DataFrame, sales_type: str = "double") -> DataFrame:
    """Parse raw export lines and return the well-formed records with their `line_id`."""
    return (
        parse_exports(lines, sales_type)
        .filter(col("status") == LOADED)
        .select("line_id", *SALES_SCHEMA)
    )


def _join_file_layouts(lines: DataFrame) -> DataFrame:
    """Join each line to its file's column layout.

    Headers are located using only the two ID columns, and many files share a header, so the lookup holds just two
    numbers per file. Line text is never sorted, and is not shuffled for up to a few hundred thousand files.
    """
    header_ids = broadcast_if_small(
        lines.groupBy("file_id")
        .agg(F.min("line_id").alias("line_id"))
        .select("line_id")
    )
    # Collect file IDs per header in bounded ID ranges, so a single pass measures the size of both lookup tables.
    file_headers = lines.join(header_ids, "line_id", "left_semi").selectExpr(
        "file_id", "line AS header", "file_id >> 12 AS run"
    )
    headers = _with_layout(
        file_headers.groupBy("header", "run").agg(
            collect_list("file_id").alias("files")
        )
    )
    headers, metrics = materialize_measured(
        headers,
        size=estimate_size_bytes(headers),
        files=expr("coalesce(sum(size(files)), 0)"),
    )
    file_to_layout = headers.selectExpr("explode(files) AS file_id", "layout")
    file_to_layout = broadcast_within_limit(
        file_to_layout, 2 * BYTES_PER_FIELD * metrics["files"]
    )
    layouts = broadcast_within_limit(headers.drop("files"), metrics["size"])
    return null_safe_join(
        null_safe_join(lines, file_to_layout, ["file_id"]), layouts, ["layout"]
    )


def _with_layout(headers: DataFrame) -> DataFrame:
    """Add a `layout` ID, the field count and the index of each sales column (-1 if missing) to each header."""
    # The expected column names are ASCII, so ASCII lowercasing is sufficient and avoids loading Unicode case tables.
    normalized_header = translate(
        ltrim("header", lit(BYTE_ORDER_MARK)),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    index_exprs = [
        f"int(array_position(names, '{name.lower()}')) - 1 AS {name}_index"
        for name in SALES_SCHEMA
    ]
    parsed_headers = headers.withColumns(
        {"layout": xxhash64("header", "run"), "names": split_fields(normalized_header)}
    )
    return parsed_headers.selectExpr(
        "layout", "files", "header", "array_size(names) AS width", *index_exprs
    )


def _cast_sales_columns(
    raw_columns: Mapping[str, Column], sales_type: str
) -> list[Column]:
    converters = {
        "string": lambda column: column,
        "int": to_whole_number,
        "double": lambda column: to_number(column, sales_type),
    }
    return [
        converters[dtype](raw_columns[name]).alias(name)
        for name, dtype in SALES_SCHEMA.items()
    ]
