"""Reference SQL (DuckDB dialect) for row counts and the bound-parameter query."""

from __future__ import annotations

CATALOG_SQL: dict[str, str] = {
    "table_counts": """
        SELECT 'worker' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM worker
        UNION ALL SELECT 'bonus', CAST(count(*) AS BIGINT) FROM bonus
        UNION ALL SELECT 'title', CAST(count(*) AS BIGINT) FROM title""",
    "sql_parameters": """
        SELECT worker_id, first_name, last_name, salary, joining_date, department
        FROM worker WHERE salary > 300000""",
}
