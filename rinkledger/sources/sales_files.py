"""Read sales records from CSV files, each with its own header."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
)

from rinkledger.functions.csv_text import BYTE_ORDER_MARK, to_double, to_whole_number
from rinkledger.sources.parquet import uri_to_literal_path
from rinkledger.sources.sales_csv import LOADED, MALFORMED
from rinkledger.sources.schemas import SALES_SCHEMA, SchemaError, to_ddl

_HEADER_PATTERN = (
    f'(?i)(?:^{BYTE_ORDER_MARK}?|,)"?(?:{"|".join(SALES_SCHEMA)})"?(?:,|$)'
)
# Spark reads unquoted empty fields as `nullValue`. Use a sentinel, because the default would also turn "" into null.
_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "nullValue": "\0no text\0",
    "emptyValue": "",
}


def parse_sales_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse a CSV file, or all files under a directory, into `file`, `status`, `raw` and the typed sales columns.

    Columns are mapped by each file's header, ignoring case and order. Missing columns are null and extra columns are
    dropped. Quoted fields may contain commas, quotes and line breaks, and `""` is an empty string, not null. A record
    with the wrong field count is marked malformed: its text is kept in `raw` and its sales columns are null.

    Quoted line breaks make the files unsplittable, so each file is read by one task. In files with CRLF line
    endings, Spark normalizes a quoted CRLF to LF.
    """
    parsed_dfs = [
        _parse_csv_files(spark, files, header)
        for header, files in _group_files_by_header(spark, path).items()
    ]
    empty_df = spark.createDataFrame(
        [],
        to_ddl({"file": "string", "status": "string", "raw": "string", **SALES_SCHEMA}),
    ).limit(0)
    return reduce(DataFrame.union, parsed_dfs, empty_df)


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Return the well-formed records from `parse_sales_files`."""
    return (
        parse_sales_files(spark, path)
        .filter(col("status") == LOADED)
        .select(*SALES_SCHEMA)
    )


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group non-empty files by header line. Like a file listing, this collects one row per file to the driver."""
    lines = spark.read.text(path, recursiveFileLookup=True).filter(
        col("_metadata.file_block_start") == 0
    )
    # Null out lines that cannot be headers so they aggregate into one row per file.
    numbered_lines = lines.filter(~col("value").isin("", BYTE_ORDER_MARK)).select(
        col("_metadata.file_path").alias("file"),
        when(col("value").rlike(_HEADER_PATTERN), col("value")).alias("header"),
        monotonically_increasing_id().alias("number"),
    )
    candidates = numbered_lines.groupBy("file", "header").agg(
        F.min("number").alias("number")
    )
    files_by_header = defaultdict(list)
    for file, header in sorted(
        candidates.groupBy("file").agg(min_by("header", "number")).collect()
    ):
        if header is None:
            raise SchemaError(
                f"{file}: the first line names none of the columns {', '.join(SALES_SCHEMA)}"
            )
        files_by_header[header.removeprefix(BYTE_ORDER_MARK)].append(
            uri_to_literal_path(file)
        )
    return files_by_header


def _parse_csv_files(
    spark: SparkSession, files: Sequence[str], header: str
) -> DataFrame:
    column_names = [name.lower() for name in next(csv.reader([header], strict=True))]
    schema = to_ddl(
        dict.fromkeys(
            [*(f"field_{index}" for index in range(len(column_names))), "raw"], "string"
        )
    )
    records = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, columnNameOfCorruptRecord="raw")
        .csv(list(files))
    )
    is_well_formed = isnull("raw")
    converters = {
        "string": lambda column: column,
        "int": to_whole_number,
        "double": to_double,
    }

    def get_raw_column(name: str) -> Column:
        field = (
            col(f"field_{column_names.index(name)}")
            if name in column_names
            else lit(None).cast("string")
        )
        return when(is_well_formed, field)

    return records.select(
        col("_metadata.file_path").alias("file"),
        when(is_well_formed, LOADED).otherwise(MALFORMED).alias("status"),
        "raw",
        *(
            converters[dtype](get_raw_column(name.lower())).alias(name)
            for name, dtype in SALES_SCHEMA.items()
        ),
    )
