"""Video game sales jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rinkledger.plans.inputs import read_sales
from rinkledger.plans.reporting import log_top_publisher
from rinkledger.sales import audits, publishers, sketches
from rinkledger.sales.catalog import SalesCatalog
from rinkledger.sales.publishers import FIRST_YEAR, LAST_YEAR
from rinkledger.sources.parquet import read_table, table_fingerprint
from rinkledger.sources.sales_csv import MALFORMED, parse_valid_records, parse_exports
from rinkledger.storage.tables import Table
from rinkledger.storage.workspace import output_folder

# Enough precision and scale to sum the exported values without rounding.
_FIGURE_AS_WRITTEN = "decimal(38,18)"


def sales_in_period(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return the sales records for a period, excluding those with missing EU sales."""
    sales = read_table(spark, data_dir, "game_sales")
    return publishers.drop_missing_eu_sales(
        publishers.filter_by_period(sales, first_year, last_year)
    )


def publisher_totals(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return each publisher's total EU sales for a period, in descending order."""
    return publishers.publisher_totals(
        read_sales(spark, data_dir, first_year, last_year)
    )


def top_publisher(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return the publisher with the highest EU sales in a period."""
    return publisher_totals(spark, data_dir, first_year, last_year).limit(1)


def top_publisher_yearly_sales(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compute yearly EU and global totals for a period's top EU publisher from the raw CSV exports."""
    records = parse_valid_records(
        read_table(spark, data_dir, "game_sales_csv"), _FIGURE_AS_WRITTEN
    )
    yearly_totals = publishers.top_publisher_years(
        publishers.filter_by_period(records, first_year, last_year)
    )
    return log_top_publisher(yearly_totals, first_year, last_year)


def publisher_yearly_leaders(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    places: int = 3,
) -> DataFrame:
    """Return the top publishers by EU sales for each year of a period, with their market shares."""
    return publishers.yearly_leaders(
        read_sales(spark, data_dir, first_year, last_year), places
    )


def publisher_yearly_growth(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compute each publisher's yearly sales, year-over-year change and running total."""
    return publishers.yearly_growth(read_sales(spark, data_dir, first_year, last_year))


def approx_frequent_publishers(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find publishers that account for more than `min_share` of all records, with approximate counts."""
    return sketches.frequent_publishers(
        read_table(spark, data_dir, "game_sales", ["Publisher"]), min_share
    )


def sales_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales records with a missing title, a placeholder year or invalid sales values."""
    return audits.find_record_issues(read_table(spark, data_dir, "game_sales"))


def publisher_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name variants that split a publisher's totals, and map each to the most frequent spelling."""
    return audits.find_publisher_variants(
        read_table(spark, data_dir, "game_sales", ["Publisher", "EU_Sales"])
    )


def sales_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw CSV exports into typed records and quarantine malformed lines with their raw text.

    Rows go to the `status=loaded` and `status=malformed` partitions of the `sales_lines` table.
    Both are written in a single pass and committed atomically.
    """
    parsed_df = parse_exports(read_table(spark, data_dir, "game_sales_csv"))
    table = Table(
        spark, f"{output_folder(spark, output_dir)}/sales_lines", partition_by="status"
    )
    table.write(
        parsed_df.withColumn("line", when(col("status") == MALFORMED, col("line")))
    )
    return table.read().drop("line")


def sales_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int = 16,
) -> DataFrame:
    """Upsert new and updated records from the exports into the `sales` table, keyed by title and platform.

    Only affected partitions are rewritten. The partition count (`partitions`) is fixed by the first run.
    """
    catalog = SalesCatalog(
        spark, f"{output_folder(spark, output_dir)}/sales", partitions
    )
    catalog.load(
        read_table(spark, data_dir, "game_sales"),
        table_fingerprint(spark, data_dir, "game_sales"),
    )
    catalog.upsert(parse_valid_records(read_table(spark, data_dir, "game_sales_csv")))
    return catalog.records()
