"""Logging and console output helpers for jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rinkledger.storage.workspace import materialize_measured

log = logging.getLogger("rinkledger.report")


def log_row_count(df: DataFrame, label: str) -> DataFrame:
    """Log the row count, materializing `df` in the same pass so the input is read only once."""
    materialized_df, metrics = materialize_measured(df, size=count("*"))
    log.info("%d %s", metrics["size"], label)
    return materialized_df


def log_top_publisher(
    yearly_totals: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Log the top publisher's name and return its yearly totals sorted by year."""
    yearly_totals, metrics = materialize_measured(
        yearly_totals, name=F.max("Publisher")
    )
    log.info(
        "most EU sales from %d to %d: %s",
        first_year,
        last_year,
        metrics["name"] or "no named publisher",
    )
    return yearly_totals.orderBy("Year")


def print_record(record: Row) -> None:
    """Print a row on one line, using its first value as the title and omitting null fields."""
    (_, title), *fields = record.asDict().items()
    print(
        f"{title}: "
        + ", ".join(f"{name} {value}" for name, value in fields if value is not None)
    )
