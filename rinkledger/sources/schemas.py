"""Schema definitions and validation for the input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

SHOTS_SCHEMA = {
    "shotID": "bigint",
    "homeTeamCode": "string",
    "awayTeamCode": "string",
    "season": "int",
    "isPlayOffGame": "int",
    "game_id": "bigint",
    "time": "int",
    "period": "int",
    "team": "string",
    "location": "string",
    "event": "string",
    "homeTeamGoals": "int",
    "awayTeamGoals": "int",
    "homeTeamWon": "int",
    "shotType": "string",
}

SALES_SCHEMA = {
    "Name": "string",
    "Platform": "string",
    "Year": "int",
    "Genre": "string",
    "Publisher": "string",
    "NA_Sales": "double",
    "EU_Sales": "double",
    "JP_Sales": "double",
    "Other_Sales": "double",
    "Global_Sales": "double",
}

TABLE_SCHEMAS = {
    "shots": SHOTS_SCHEMA,
    "shot_corrections": {
        "correction_id": "bigint",
        "issued_at": "timestamp",
        "op": "string",
        "note": "string",
        **SHOTS_SCHEMA,
    },
    "shot_feed": {
        "msg_id": "bigint",
        "received_at": "timestamp",
        "shot_at": "timestamp",
        **SHOTS_SCHEMA,
    },
    "game_sales": SALES_SCHEMA,
    "game_sales_csv": {"line_id": "bigint", "file_id": "bigint", "line": "string"},
    "buildings": {
        "building_id": "bigint",
        "municipality": "string",
        "building_use": "string",
        "east_km": "double",
        "north_km": "double",
    },
    "documents": {"doc_id": "bigint", "text": "string"},
}

# Source types that can be losslessly upcast to the declared type.
_NARROWER_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "double": ("float",),
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def to_ddl(schema: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def enforce_schema(df: DataFrame, schema: Mapping[str, str], source: str) -> DataFrame:
    """Select and cast the columns in `schema`, or raise `SchemaError` with every mismatch before reading any rows."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in schema.items()
        if actual_types.get(name) not in (dtype, *_NARROWER_TYPES.get(dtype, ()))
    ]
    if mismatches:
        raise SchemaError(f"{source}: {'; '.join(mismatches)}")
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    )
