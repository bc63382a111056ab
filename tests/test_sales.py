import csv
import io
import logging
import random
import re
from unittest import mock

import pytest
from pyspark.errors import PySparkException

from rinkledger.plans import legacy, sales
from rinkledger.sources import sales_csv
from rinkledger.sources.sales_csv import parse_exports
from rinkledger.storage.tables import open_table
from tests.support import executed_plan, make_df, collect_sorted_rows, write_tables

SALES_RECORDS = [
    ("Alpha", 1999, 9.0, 20.0),
    ("Alpha", 2000, 1.25, 3.0),
    ("Alpha", 2000, 0.5, 1.1),
    ("Alpha", 2005, None, 7.0),
    ("Alpha", 2009, 1.005, 4.004),
    ("Alpha", 2009, None, 1.0),
    ("Beta, Inc.", 2004, 2.5, 19.0),
    ("Beta, Inc.", 2010, 8.0, 9.0),
    ("Gamma", None, 50.0, 60.0),
    (None, 2003, 0.1, 0.2),
]


def records(rows):
    return [
        dict(zip(("Publisher", "Year", "EU_Sales", "Global_Sales"), row))
        for row in rows
    ]


def make_raw_line_rows(*lines):
    return [
        {"line_id": line_id, "file_id": 1, "line": line}
        for line_id, line in enumerate(lines)
    ]


def test_publisher_totals_are_exact_and_sorted_descending(spark, tmp_path):
    totals = sales.publisher_totals(
        spark, write_tables(tmp_path, game_sales=records(SALES_RECORDS))
    )
    assert [tuple(row) for row in totals.collect()] == [
        ("Alpha", 2.755),
        ("Beta, Inc.", 2.5),
        (None, 0.1),
    ]


def test_top_publisher_breaks_ties_by_name_without_floating_point_error(
    spark, tmp_path
):
    tied_rows = [
        ("B", 2000, 0.1, 0),
        ("B", 2000, 0.2, 0),
        ("A", 2000, 0.3, 0),
        (None, 2000, 0.3, 0),
    ]
    assert collect_sorted_rows(
        sales.top_publisher(
            spark, write_tables(tmp_path, game_sales=records(tied_rows))
        )
    ) == [("A", 0.3)]


def test_global_totals_include_rows_with_null_eu_sales_except_in_legacy_job(
    spark, tmp_path, caplog
):
    lines = [
        ",".join("" if value is None else f'"{value}"' for value in row)
        for row in SALES_RECORDS
    ]
    exports = make_raw_line_rows("Publisher,Year,EU_Sales,Global_Sales", *lines)
    data_dir = write_tables(
        tmp_path, game_sales=records(SALES_RECORDS), game_sales_csv=exports
    )
    with caplog.at_level(logging.INFO, "rinkledger"):
        yearly_sales = sales.top_publisher_yearly_sales(spark, data_dir)
    assert [row[1:] for row in yearly_sales.collect()] == [
        (2000, 1.75, 4.1),
        (2005, None, 7.0),
        (2009, 1.01, 5.0),
    ]
    assert "Alpha" in caplog.text
    legacy_yearly_sales = legacy.legacy_top_publisher_yearly_sales(spark, data_dir)
    assert [row[1:] for row in legacy_yearly_sales.collect()] == [
        (2000, 1.75, 4.1),
        (2009, 1.01, 4.0),
    ]


def test_yearly_sales_are_empty_when_top_publisher_is_null(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        game_sales_csv=make_raw_line_rows(
            "Publisher,Year,EU_Sales", ",2001,2", "A,2001,1"
        ),
    )
    assert collect_sorted_rows(sales.top_publisher_yearly_sales(spark, data_dir)) == []


def test_parse_exports_handles_valid_and_malformed_lines(spark):
    # The malformed lines are synthetic test data.
    long_title = 'x""' * 50_000
    cases = [
        ('"A ""B"", C",2006.0, 1.5 ', ("loaded", 'A "B", C', 2006, 1.5)),
        (' pad\\ ,-7,"-.5"', ("loaded", " pad\\ ", -7, -0.5)),
        ('"""",N/A,"0,4"', ("loaded", '"', None, None)),
        ('"",2006.5,NaN', ("loaded", None, None, None)),
        (",2147483648,1e3", ("loaded", None, None, None)),
        (f'"{long_title}",,', ("loaded", 'x"' * 50_000, None, None)),
        ('"open,2006,1', ("malformed", None, None, None)),
        ('st"ray,2006,1', ("malformed", None, None, None)),
        ('"a"b,2006,1', ("malformed", None, None, None)),
        ("short,2006", ("malformed", None, None, None)),
        ("long,2006,1,", ("malformed", None, None, None)),
    ]
    header = 'NAME,"year",EU_Sales'
    parsed = parse_exports(
        make_df(
            spark,
            "game_sales_csv",
            make_raw_line_rows(header, "", header, *(line for line, _ in cases)),
        )
    )
    actual = [
        row[1:]
        for row in collect_sorted_rows(
            parsed, "line_id", "status", "Name", "Year", "EU_Sales"
        )
    ]
    assert actual == [expected for _, expected in cases]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_random_text_round_trips_through_csv_lines(spark, quoting):
    def format_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    rng = random.Random(5)
    rows = [
        ["".join(rng.choices('",\\ \t\n#é𝒜a', k=rng.randrange(6))) for _ in range(3)]
        for _ in range(3000)
    ]
    parsed = parse_exports(
        make_df(
            spark,
            "game_sales_csv",
            make_raw_line_rows("Name,Genre,Publisher", *map(format_csv_line, rows)),
        )
    )
    actual = [
        row[1:]
        for row in collect_sorted_rows(parsed, "line_id", "Name", "Genre", "Publisher")
    ]
    assert actual == [tuple(field or None for field in row) for row in rows]


def test_malformed_lines_are_stored_with_raw_text(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        game_sales_csv=make_raw_line_rows("Name,Year", "Fine,2001", "Cut off"),
    )
    sales.sales_csv_load(spark, data_dir, f"{tmp_path}/out")
    stored = open_table(spark, f"{tmp_path}/out/sales_lines").read()
    assert collect_sorted_rows(stored, "status", "Name", "line") == [
        ("loaded", "Fine", None),
        ("malformed", None, "Cut off"),
    ]


def test_upsert_is_idempotent(spark, rough_dir, tmp_path):
    first_run = collect_sorted_rows(
        sales.sales_upsert(spark, rough_dir, str(tmp_path)).fillna(0.0)
    )
    assert {row[-1] for row in first_run} == {"kept", "updated", "inserted"}
    assert (
        collect_sorted_rows(
            sales.sales_upsert(spark, rough_dir, str(tmp_path)).fillna(0.0)
        )
        == first_run
    )


def test_byte_order_mark_in_header_is_ignored(spark):
    parsed = parse_exports(
        make_df(
            spark,
            "game_sales_csv",
            make_raw_line_rows('\ufeff"Publisher",Year', "A,2001"),
        )
    )
    assert collect_sorted_rows(parsed, "Publisher", "Year") == [("A", 2001)]


def test_sales_value_overflow_raises_error(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        game_sales_csv=make_raw_line_rows(
            "Publisher,Year,EU_Sales", f"A,2001,{10**20}", "B,2001,1"
        ),
    )
    with pytest.raises(PySparkException, match="does not fit"):
        sales.top_publisher_yearly_sales(spark, data_dir)


def test_parsing_many_files_does_not_sort_or_shuffle_lines(spark, tmp_path):
    line_expr = (
        "if(id % 3 = 0, if(id % 2 = 0, 'Name,Year', 'Genre,Year'), 'x,2001') AS line"
    )
    spark.range(300_000).selectExpr(
        "id AS line_id", "id DIV 3 AS file_id", line_expr
    ).write.parquet(f"{tmp_path}/lines")
    with mock.patch.object(
        sales_csv, "materialize_measured", wraps=sales_csv.materialize_measured
    ) as materialize_spy:
        parsed = parse_exports(spark.read.parquet(f"{tmp_path}/lines"))
    # Check the header lookup plan below its join; above the join, only one line per file remains.
    header_plan = executed_plan(materialize_spy.call_args.args[0]).partition(
        "BroadcastHashJoin"
    )[2]
    for plan in (header_plan, executed_plan(parsed.filter("Year IS NULL"))):
        assert "FileScan" in plan and not re.search(r"Sort|\bExchange", plan)
    assert collect_sorted_rows(parsed.selectExpr("count(Name)", "count(Genre)")) == [
        (100_000, 100_000)
    ]


def test_publisher_name_normalization_groups_variants_and_preserves_accents(
    spark, tmp_path, as_if_large
):
    composed = "Caf\u00e9 Co"
    decomposed = "Cafe\u0301 Co"
    variants = [
        composed,
        decomposed,
        composed.upper(),
        f" {composed}".replace(" C", "  C"),
    ]
    names = [*variants, composed, "Cafe Co", "Solo", None, None]
    data_dir = write_tables(
        tmp_path, game_sales=[{"Publisher": name} for name in names]
    )
    actual = collect_sorted_rows(
        sales.publisher_name_variants(spark, data_dir),
        "Publisher",
        "main_spelling",
        "variants",
    )
    assert actual == sorted((name, composed, 4) for name in variants)
