"""Video game sales jobs that read CSV files directly. `path` can be a single file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit

from rinkledger.plans.reporting import log, log_top_publisher
from rinkledger.sales import publishers
from rinkledger.sales.publishers import FIRST_YEAR, LAST_YEAR
from rinkledger.sources.sales_csv import LOADED, MALFORMED
from rinkledger.sources.sales_files import parse_sales_files, read_sales_csv
from rinkledger.storage.tables import Table
from rinkledger.storage.workspace import output_folder


def sales_files_report(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Report yearly record counts and totals for a period's top EU publisher from CSV files.

    Records are written to `sales_records`. Malformed ones are quarantined in the `status=malformed` partition with
    their source file and raw text. `records_read` counts only the successfully parsed records.
    """
    table = Table(spark, f"{output_folder(spark, output_dir)}/sales_records", "status")
    observation = Observation()
    status_counts = (
        count_if(col("status") == status).alias(status)
        for status in (LOADED, MALFORMED)
    )
    table.write(parse_sales_files(spark, path).observe(observation, *status_counts))
    log.info(
        "%d records read, %d set aside",
        observation.get[LOADED],
        observation.get[MALFORMED],
    )
    sales = publishers.cast_sales_to_decimal(
        publishers.filter_by_period(table.read(), first_year, last_year)
    )
    yearly_totals = log_top_publisher(
        publishers.top_publisher_years(sales, "records"), first_year, last_year
    )
    return yearly_totals.withColumn(
        "records_read", lit(observation.get[LOADED]).cast("bigint")
    )


def sales_files_totals(
    spark: SparkSession,
    path: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Read CSV files and return each publisher's total EU sales for a period, in descending order."""
    sales = publishers.filter_by_period(
        read_sales_csv(spark, path), first_year, last_year
    )
    return publishers.publisher_totals(publishers.cast_sales_to_decimal(sales))
