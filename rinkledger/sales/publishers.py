"""Publisher totals and rankings.

Publisher names are matched exactly, and null publishers form their own group. Sums use exact decimals and
are cast to double only in the output. Every job partially aggregates by publisher before the shuffle, so
large publishers do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    inline,
    sort_array,
    struct,
    try_divide,
)

from rinkledger.functions.numbers import to_sales_decimal
from rinkledger.operators.joins import null_safe_join
from rinkledger.operators.ranking import top_n_per_group

FIRST_YEAR = 2000
LAST_YEAR = 2009
# Input columns required to compute the totals.
TOTALS_INPUT_COLUMNS = ("Publisher", "Year", "EU_Sales", "Global_Sales")


def filter_by_period(
    sales: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Keep records with a release year between `first_year` and `last_year`, inclusive."""
    return sales.filter(col("Year").between(first_year, last_year))


def cast_sales_to_decimal(sales: DataFrame) -> DataFrame:
    """Cast EU and global sales to the exact decimals that the functions below expect."""
    return sales.withColumns(
        {name: to_sales_decimal(name) for name in ("EU_Sales", "Global_Sales")}
    )


def drop_missing_eu_sales(sales: DataFrame) -> DataFrame:
    """Drop records where `EU_Sales` is null."""
    return sales.filter(col("EU_Sales").isNotNull())


def publisher_totals(sales: DataFrame) -> DataFrame:
    """Return total EU sales per publisher in descending order, breaking ties by name with nulls last."""
    totals = (
        drop_missing_eu_sales(sales)
        .groupBy("Publisher")
        .agg(F.sum("EU_Sales").alias("total"))
    )
    return _order_by_total_desc(totals).select(
        "Publisher", col("total").cast("double").alias("Total_EU_Sales")
    )


def yearly_totals(sales: DataFrame) -> DataFrame:
    """Compute record counts and exact EU and global totals per publisher and year. Supports streaming input."""
    return sales.groupBy("Publisher", "Year").agg(
        count("*").alias("records"),
        F.sum("EU_Sales").alias("EU_Total"),
        F.sum("Global_Sales").alias("Global_Total"),
    )


def round_totals(totals: DataFrame) -> DataFrame:
    """Round yearly totals half-up to two decimal places and cast them to double for output."""
    return totals.withColumns(
        {name: F.round(name, 2).cast("double") for name in ("EU_Total", "Global_Total")}
    )


def top_publisher_years(sales: DataFrame, *extra_columns: str) -> DataFrame:
    """Return yearly totals for the publisher with the highest EU sales, or no rows if that publisher is null.

    Each publisher's few yearly rows are collected into an array before ranking, so the input is scanned once.
    `extra_columns` lists additional `yearly_totals` columns to return.
    """
    years = sort_array(
        collect_list(struct("Year", *extra_columns, "EU_Total", "Global_Total"))
    )
    publishers = (
        yearly_totals(sales)
        .groupBy("Publisher")
        .agg(F.sum("EU_Total").alias("total"), years.alias("years"))
    )
    top_publisher = (
        _order_by_total_desc(publishers.filter("total IS NOT NULL"))
        .limit(1)
        .filter("Publisher IS NOT NULL")
    )
    return round_totals(top_publisher.select("Publisher", inline("years"))).orderBy(
        "Year"
    )


def yearly_leaders(sales: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the publishers in each year's `top_n` ranks by EU sales, with their market shares."""
    totals = yearly_totals(drop_missing_eu_sales(sales)).select(
        "Year", "Publisher", "EU_Total"
    )
    market_totals = totals.groupBy("Year").agg(
        F.sum("EU_Total").cast("double").alias("market")
    )
    return (
        null_safe_join(
            top_n_per_group(totals, ["Year"], [desc("EU_Total")], top_n),
            market_totals,
            ["Year"],
        )
        .withColumn("EU_Total", col("EU_Total").cast("double"))
        .select(
            "Year",
            "Publisher",
            "position",
            "EU_Total",
            try_divide("EU_Total", "market").alias("market_share"),
        )
    )


def yearly_growth(sales: DataFrame) -> DataFrame:
    """Return each publisher's yearly totals with the year-over-year change and running total of EU sales.

    The change is null if the publisher has no EU total for the immediately preceding year.
    """
    # Window partitions stay small because each publisher has one row per year.
    publisher_window = Window.partitionBy("Publisher").orderBy("Year")
    metrics = {
        "EU_Total": col("EU_Total"),
        "Global_Total": col("Global_Total"),
        "EU_Change": col("EU_Total")
        - F.max("EU_Total").over(publisher_window.rangeBetween(-1, -1)),
        "EU_Running": F.sum("EU_Total").over(publisher_window),
    }
    metric_columns = (
        metric.cast("double").alias(name) for name, metric in metrics.items()
    )
    return yearly_totals(sales).select("Publisher", "Year", *metric_columns)


def _order_by_total_desc(totals: DataFrame) -> DataFrame:
    return totals.orderBy(desc("total"), asc_nulls_last("Publisher"))
