"""The streamed dashboard against one over whole tables, with restarts and a repeated
micro-batch. All rows are made up for the test."""

from __future__ import annotations

import random
from datetime import timedelta

from pyspark.sql import functions as F

from payfold.functions.columns import rounded_ratio
from payfold.model import BONUS_SCHEMA, Payroll
from payfold.plans import changes, reports
from payfold.streaming.bonus import read_bonus_stream
from payfold.streaming.changes import CHANGE_SCHEMA, read_change_stream
from payfold.streaming.dashboard import DepartmentDashboard, both_feeds, run_dashboard

from test_change_stream import T0, feed, land, sorted_rows, stored_workers


def expected_departments(spark, worker, bonuses, rows):
    payroll = Payroll(worker, spark.createDataFrame(bonuses, BONUS_SCHEMA), worker.select(F.col("worker_id").alias("worker_ref_id")))
    after = changes.changed_payroll(payroll, spark.createDataFrame(rows, CHANGE_SCHEMA))
    return reports.department_overview(after.worker, after.bonus).select(
        "department", "worker_count", rounded_ratio("total_salary", "worker_count"), "total_bonus", "recipient_count",
        rounded_ratio("total_bonus", "worker_count"))


def test_dashboard_follows_both_streams(spark, tmp_path):
    rng = random.Random(8)
    worker, rows = stored_workers(spark), feed(8)
    bonuses = [(rng.randint(1, 12), rng.choice([-5, 10, 30]), T0 + timedelta(days=rng.randint(0, 9))) for _ in range(60)]
    paid, sent, state = (str(tmp_path / n) for n in ("bonus", "change", "state"))
    for low, high in ((0, 30), (30, 60)):
        spark.createDataFrame(bonuses[low:high], BONUS_SCHEMA).coalesce(1).write.mode("append").parquet(paid)
        land(spark, rows[:60] if low == 0 else rows[60:], sent, 1)
        dashboard = DepartmentDashboard(worker, state)  # a new start of the job
        run_dashboard(read_bonus_stream(spark, paid), read_change_stream(spark, sent), dashboard, str(tmp_path / "checkpoint"))
        seen = rows[:60] if low == 0 else rows
        assert sorted_rows(dashboard.departments(spark)) == sorted_rows(
            expected_departments(spark, worker, bonuses[:high], seen))


def test_a_repeated_micro_batch_counts_once(spark, tmp_path):
    worker = stored_workers(spark)
    dashboard = DepartmentDashboard(worker, str(tmp_path))
    assert dashboard.departments(spark).count() == 2
    bonus = spark.createDataFrame([(1, 10, T0), (1, 10, T0), (99, 5, T0)], BONUS_SCHEMA)
    batch = both_feeds(bonus, spark.createDataFrame([(1, T0, "update", 1, None, None, 7, None, "HR")], CHANGE_SCHEMA))
    for epoch in (0, 1, 1):
        dashboard(batch, epoch)
    rows = {r["department"]: r for r in dashboard.departments(spark).collect()}
    assert (rows["HR"]["total_bonus"], rows["HR"]["worker_count"], rows["HR"]["recipient_count"]) == (40, 5, 1)
    assert (rows["Ops"]["total_bonus"], rows["Ops"]["worker_count"]) == (0, 3)
