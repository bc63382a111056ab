"""Data quality checks for issues that distort sales totals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count,
    explode,
    isnull,
    least,
    lit,
    min_by,
    regexp_replace,
    struct,
    trim,
)

from rinkledger.functions.numbers import to_sales_decimal
from rinkledger.functions.rules import get_matching_rule_names
from rinkledger.operators.joins import null_safe_join

REGION_COLUMNS = ("NA_Sales", "EU_Sales", "JP_Sales", "Other_Sales")
# Maximum combined error of five values that are each rounded to two decimal places.
SALES_TOLERANCE = Decimal("0.025")
EARLIEST_PLAUSIBLE_YEAR = 1970


def find_record_issues(sales: DataFrame) -> DataFrame:
    """Return one row per record and `issue`, with its global sales and the sum of its non-null regional sales."""
    regional_sales = [to_sales_decimal(name) for name in REGION_COLUMNS]
    global_sales = to_sales_decimal("Global_Sales")
    region_sum = sum(coalesce(amount, lit(0)) for amount in regional_sales)
    issue_rules = {
        "no_title": isnull("Name") | isnull("Platform"),
        "implausible_year": col("Year") < EARLIEST_PLAUSIBLE_YEAR,
        "negative_figure": least(*regional_sales, global_sales) < 0,
        "global_below_regions": global_sales < region_sum - SALES_TOLERANCE,
        # A null region could explain the excess. It makes this sum null, so the record is not flagged.
        "global_above_regions": global_sales > sum(regional_sales) + SALES_TOLERANCE,
    }
    return sales.select(
        "Name",
        "Platform",
        "Publisher",
        "Year",
        explode(get_matching_rule_names(issue_rules)).alias("issue"),
        region_sum.cast("double").alias("region_sum"),
        global_sales.cast("double").alias("Global_Sales"),
    )


def find_publisher_variants(sales: DataFrame) -> DataFrame:
    """Find publisher names that differ only in case, whitespace or Unicode form, splitting one publisher's totals.

    `main_spelling` is the variant with the most records. Ties are broken by ascending code point order.
    """
    normalized_name = trim(regexp_replace("Publisher", r"(?U)\s+", " "))
    variants = (
        sales.filter("Publisher IS NOT NULL")
        .groupBy("Publisher")
        .agg(
            count("*").alias("records"),
            F.sum(to_sales_decimal("EU_Sales")).cast("double").alias("EU_Total"),
        )
        .withColumn("firm", collate(normalized_name, "UNICODE_CI"))
    )
    canonical_name = min_by("Publisher", struct(-col("records"), "Publisher"))
    publishers = variants.groupBy("firm").agg(
        canonical_name.alias("main_spelling"), count("*").alias("variants")
    )
    return null_safe_join(variants, publishers.filter("variants > 1"), ["firm"]).drop(
        "firm"
    )
