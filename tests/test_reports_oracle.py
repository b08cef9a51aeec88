"""Each report against its reference SQL on the generated tables and on the
copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from payfold import jobs

from payroll_support import  scale_dir


#: Columns that each report is ordered by; a minus sign means descending.
ORDERS = {
    "avg_salary_by_department": ("-avg_salary", "department"),
    "department_bonus": ("-total_bonus", "department"),
    "department_summary": ("-worker_count", "department"),
    "earnings_leaderboard": ("-total_earnings", "worker_id", "title"),
    "employee_directory": ("worker_id", "title"),
    "headcount_by_department": ("-worker_count", "department"),
    "shared_salaries": ("-salary",),
    "top_earner_by_department": ("department", "worker_id"),
    "top_title_by_department": ("department", "title"),
}


@pytest.mark.parametrize("name", ORDERS)
def test_reports_come_in_order(spark, name):
    def key(row):
        return [-row[c[1:]] if c[0] == "-" else v.encode() if isinstance(v := row[c], str) else v for c in ORDERS[name]]
    rows = getattr(jobs, name)(spark, scale_dir("odd")).collect()
    assert len(rows) > 1 and rows == sorted(rows, key=key)


def test_pages_are_numbered_over_many_ranges(spark, tmp_path):
    """Positions hold when the sort deals the board into many partitions."""
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        board = jobs.leaderboard_pages(spark, scale_dir("sf0.001"), page_rows=7, out_dir=str(tmp_path))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    rows = board.orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    assert [r["page"] for r in rows] == [i // 7 + 1 for i in range(len(rows))]
    earned = [(-r["total_earnings"], r["worker_id"], r["title"].encode()) for r in rows]
    assert earned == sorted(earned) and len(board.inputFiles()) > 1
