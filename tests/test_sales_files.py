"""Tests for reading sales from CSV files. The malformed records are synthetic test data."""

import csv
import random

import pytest

from rinkledger.cli import main
from rinkledger.plans.sales import publisher_totals
from rinkledger.plans.sales_files import sales_files_report, sales_files_totals
from rinkledger.sources.sales_files import read_sales_csv
from rinkledger.sources.schemas import SchemaError
from rinkledger.storage.tables import open_table
from tests.support import collect_sorted_rows, write_tables

CSV_FILES = {
    "plain.csv": 'Name,Publisher,Year,EU_Sales\n"Two\nlines",A,2001,5.0\nOne,A,2001,1.005\nA,2001,1.2\nB,A,2001,9,9\n',
    "more [1]/100%.csv": '\ufeff"publisher",Global_Sales,eu_sales,YEAR\r\n"",1,2,2002\r\n,1,3,2002\r\nA,7,,2000\r\n',
    "header only.csv": "Publisher,Year\n",
    "empty.csv": "",
}
RECORDS = [
    ("A", 2001, 5.0),
    ("A", 2001, 1.005),
    ("", 2002, 2.0),
    (None, 2002, 3.0),
    ("A", 2000, None),
]


@pytest.fixture
def folder(tmp_path):
    for name, text in CSV_FILES.items():
        path = tmp_path / "exports" / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(text.encode())
    return f"{tmp_path}/exports"


def test_csv_totals_match_typed_table_totals(spark, tmp_path, folder):
    typed_dir = write_tables(
        tmp_path / "in",
        game_sales=[dict(zip(("Publisher", "Year", "EU_Sales"), r)) for r in RECORDS],
    )
    totals = [tuple(row) for row in sales_files_totals(spark, folder).collect()]
    assert totals == [
        tuple(row) for row in publisher_totals(spark, typed_dir).collect()
    ]
    assert totals == [("A", 6.005), (None, 3), ("", 2)]


def test_report_counts_valid_records_and_quarantines_malformed_records(
    spark, tmp_path, folder
):
    report = [
        tuple(row)
        for row in sales_files_report(spark, folder, f"{tmp_path}/out").collect()
    ]
    assert report == [("A", 2000, 1, None, 7.0, 5), ("A", 2001, 2, 6.01, None, 5)]
    malformed_df = (
        open_table(spark, f"{tmp_path}/out/sales_records")
        .read()
        .filter("status = 'malformed'")
    )
    assert collect_sorted_rows(malformed_df, "raw", "Publisher") == [
        ("A,2001,1.2", None),
        ("B,A,2001,9,9", None),
    ]


def test_cli_accepts_single_file(spark, tmp_path, folder):
    main(
        [
            "sales_files_report",
            f"{folder}/plain.csv",
            "--first-year",
            "2001",
            "--save",
            f"{tmp_path}/report",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/report")) == [
        ("A", 2001, 2, 6.01, None, 2)
    ]


@pytest.mark.parametrize("name", ["header only.csv", "empty.csv"])
def test_file_without_records_returns_empty_report(spark, folder, name):
    assert sales_files_report(spark, f"{folder}/{name}").collect() == []


def test_missing_header_raises_schema_error(spark, tmp_path):
    (tmp_path / "sales.csv").write_text("A,2001\nPublisher,Year\n")
    with pytest.raises(SchemaError, match="sales.csv"):
        read_sales_csv(spark, str(tmp_path))


@pytest.mark.parametrize(("year", "figure"), [("2006", "0.5"), ("2006.0", " 5.0E-1 ")])
def test_columns_are_resolved_by_name_and_cast(spark, tmp_path, year, figure):
    (tmp_path / "sales.csv").write_text(
        f'Rank,eu_sales,Publisher,Year\n1,{figure},"B, ""Q""",{year}\n2,N/A,,TBA\n'
    )
    sales_df = read_sales_csv(spark, str(tmp_path / "sales.csv"))
    assert collect_sorted_rows(sales_df, "Publisher", "Year", "EU_Sales", "Name") == [
        (None,) * 4,
        ('B, "Q"', 2006, 0.5, None),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_random_text_round_trips_through_csv_file(spark, tmp_path, line_end):
    rng = random.Random(6)
    texts = [
        None,
        *(
            "".join(rng.choices('",\\ \t\r\n#é𝒜a', k=rng.randrange(6)))
            for _ in range(500)
        ),
    ]
    rows = [(rng.choice(texts), year, rng.choice(texts)) for year in range(3000)]
    with open(tmp_path / "sales.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_NOTNULL, lineterminator=line_end)
        writer.writerows([("Name", "Year", "Publisher"), *rows])
    expected = [
        (year, *(text and text.replace(line_end, "\n") for text in (name, publisher)))
        for name, year, publisher in rows
    ]
    assert (
        collect_sorted_rows(
            read_sales_csv(spark, str(tmp_path)), "Year", "Name", "Publisher"
        )
        == expected
    )
