"""DuckDB reference queries for the sales jobs."""

from rinkledger.plans.inputs_sql import PERIOD_SALES_CTE
from rinkledger.sources.schemas import SALES_SCHEMA


def build_top_publisher_years_query(relation: str) -> str:
    """Build the top publisher's yearly totals query over a relation with `Publisher`, `Year`, `eu` and `worldwide`."""
    return f"""
SELECT Publisher, Year, round(sum(eu), 2)::DOUBLE AS EU_Total, round(sum(worldwide), 2)::DOUBLE AS Global_Total
FROM {relation}
WHERE Publisher = (
    SELECT Publisher FROM {relation} WHERE eu IS NOT NULL
    GROUP BY Publisher ORDER BY sum(eu) DESC, Publisher NULLS LAST LIMIT 1
)
GROUP BY ALL"""


def _cast_export_column(name: str, dtype: str, sales_type: str) -> str:
    field_expr = f"nullif(data[list_position(names, '{name.lower()}')], '')"
    if dtype == "string":
        return f"{field_expr} AS {name}"
    fraction_digit, target_type = (
        ("0", "INT") if dtype == "int" else ("[0-9]", sales_type)
    )
    pattern = f" *[+-]?([0-9]+|[0-9]+[.]{fraction_digit}*|[.]{fraction_digit}+) *"
    return f"if(regexp_full_match({field_expr}, '{pattern}'), TRY_CAST(trim({field_expr}) AS {target_type}), NULL) AS {name}"


def _build_export_ctes(sales_type: str) -> str:
    """Build the CTEs that parse raw CSV export lines into typed rows. The final CTE is `exports`."""
    columns = ",\n".join(
        _cast_export_column(name, dtype, sales_type)
        for name, dtype in SALES_SCHEMA.items()
    )
    return f"""
tokens AS (SELECT *, regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),') AS raw FROM game_sales_csv),
split AS (
    SELECT *, if(
        array_to_string(raw, '') = line || ',',
        [if(token[1] = '"', replace(token[2:-3], '""', '"'), token[:-2]) FOR token IN raw],
        NULL
    ) AS fields
    FROM tokens
),
headers AS (
    SELECT DISTINCT ON (file_id) file_id, line AS header, [lower(field) FOR field IN fields] AS names
    FROM split
    ORDER BY line_id
),
bound AS (
    SELECT line_id, file_id, names, if(len(fields) = len(names), fields, NULL) AS data
    FROM split JOIN headers USING (file_id)
    WHERE line NOT IN ('', header)
),
exports AS (SELECT line_id, file_id, if(data IS NULL, 'malformed', 'loaded') AS status, {columns} FROM bound)"""


SALES_IN_PERIOD = (
    "SELECT * FROM game_sales WHERE Year BETWEEN 2000 AND 2009 AND EU_Sales IS NOT NULL"
)

PUBLISHER_TOTALS = f"""
WITH {PERIOD_SALES_CTE}
SELECT Publisher, sum(eu)::DOUBLE AS Total_EU_Sales
FROM sales
WHERE eu IS NOT NULL
GROUP BY Publisher
ORDER BY sum(eu) DESC, Publisher NULLS LAST"""

TOP_PUBLISHER = f"{PUBLISHER_TOTALS} LIMIT 1"

TOP_PUBLISHER_YEARLY_SALES = f"""
WITH {_build_export_ctes("DECIMAL(38, 18)")},
sales AS (
    SELECT Publisher, Year, EU_Sales AS eu, Global_Sales AS worldwide FROM exports WHERE Year BETWEEN 2000 AND 2009
)
{build_top_publisher_years_query("sales")}"""

PUBLISHER_YEARLY_LEADERS = f"""
WITH {PERIOD_SALES_CTE},
totals AS (SELECT Year, Publisher, sum(eu) AS total FROM sales WHERE eu IS NOT NULL GROUP BY ALL)
SELECT Year, Publisher, (rank() OVER (PARTITION BY Year ORDER BY total DESC))::INT AS position,
       total::DOUBLE AS EU_Total,
       total::DOUBLE / nullif(sum(total) OVER (PARTITION BY Year), 0)::DOUBLE AS market_share
FROM totals
QUALIFY position <= 3"""

PUBLISHER_YEARLY_GROWTH = f"""
WITH {PERIOD_SALES_CTE},
totals AS (SELECT Publisher, Year, sum(eu) AS eu, sum(worldwide) AS worldwide FROM sales GROUP BY ALL)
SELECT Publisher, Year, eu::DOUBLE AS EU_Total, worldwide::DOUBLE AS Global_Total,
       if(lag(Year) OVER history = Year - 1, eu - lag(eu) OVER history, NULL)::DOUBLE AS EU_Change,
       (sum(eu) OVER history)::DOUBLE AS EU_Running
FROM totals
WINDOW history AS (PARTITION BY Publisher ORDER BY Year)"""

SALES_RECORD_AUDIT = """
WITH exact AS (SELECT Name, Platform, Publisher, Year, TRY_CAST(COLUMNS('_Sales$') AS DECIMAL(30, 6)) FROM game_sales),
summed AS (
    SELECT *, [NA_Sales, EU_Sales, JP_Sales, Other_Sales] AS regions, coalesce(list_sum(regions), 0) AS total
    FROM exact
),
issues AS (
    SELECT *, 'no_title' AS issue FROM summed WHERE Name IS NULL OR Platform IS NULL
    UNION ALL SELECT *, 'implausible_year' FROM summed WHERE Year < 1970
    UNION ALL SELECT *, 'negative_figure' FROM summed WHERE list_min(regions) < 0 OR Global_Sales < 0
    UNION ALL SELECT *, 'global_below_regions' FROM summed WHERE total - Global_Sales > 0.025
    UNION ALL SELECT *, 'global_above_regions' FROM summed
        WHERE list_count(regions) = 4 AND Global_Sales - total > 0.025
)
SELECT Name, Platform, Publisher, Year, issue, total::DOUBLE AS region_sum, Global_Sales::DOUBLE AS Global_Sales
FROM issues"""

SALES_CSV_LOAD = f"WITH {_build_export_ctes('DOUBLE')} SELECT * FROM exports"

SALES_UPSERT = f"""
WITH {_build_export_ctes("DOUBLE")},
latest AS (
    SELECT DISTINCT ON (Name, Platform) * EXCLUDE (line_id, file_id, status)
    FROM exports
    WHERE Name IS NOT NULL AND Platform IS NOT NULL
    ORDER BY line_id DESC
)
SELECT *, 'kept' AS action FROM game_sales ANTI JOIN latest USING (Name, Platform)
UNION ALL SELECT *, 'updated' FROM latest SEMI JOIN game_sales USING (Name, Platform)
UNION ALL SELECT *, 'inserted' FROM latest ANTI JOIN game_sales USING (Name, Platform)"""
