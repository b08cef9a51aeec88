"""The nightly run, department movements and name lists built from ranges. Small rows
are made up for the test."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from payfold import jobs
from payfold.model import WORKER_SCHEMA
from payfold.plans import changes, reports, uploads
from payfold.streaming.changes import CHANGE_SCHEMA

from payroll_support import assert_same_rows, duck, rows_of, scale_dir

T0 = datetime(2025, 1, 31, 9)
T1 = datetime(2025, 2, 1, 9)


def test_movements_of_each_kind(spark):
    worker = spark.createDataFrame([(1, "A", "B", 100, T0, "Ops"), (2, "C", "D", 50, T0, "HR")], WORKER_SCHEMA)
    feed = spark.createDataFrame([
        (1, T0, "update", 1, None, None, 120, None, "HR"),
        (2, T0, "delete", 2, None, None, None, None, None),
        (3, T1, "insert", 2, "E", "F", 70, T1, "Ops"),
        (3, T1, "insert", 2, "E", "F", 70, T1, "Ops"),
        (4, T1, "update", 1, "G", None, None, None, None),
        (5, T1, "delete", 9, None, None, None, None, None)], CHANGE_SCHEMA)
    got = changes.department_movements_by_month(changes.replay(worker, feed))
    assert sorted(rows_of(got)) == [
        ("2025-01", "HR", 0, 1, 1, 0, 70), ("2025-01", "Ops", 0, 0, 0, 1, -100),
        ("2025-02", "HR", 0, 0, 0, 0, 0), ("2025-02", "Ops", 1, 0, 0, 0, 70)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_movements_lead_from_the_stored_to_the_final_departments(spark, scale):
    path = scale_dir(scale)
    expected, found = Counter(), Counter()
    for row in jobs.apply_worker_changes(spark, path).collect():
        expected[row["department"], "workers"] += 1
        expected[row["department"], "salary"] += row["salary"]
    for department, workers, salary in duck(path, "SELECT department, count(*), sum(salary) FROM worker GROUP BY ALL")[1]:
        found[department, "workers"] += workers
        found[department, "salary"] += int(salary)
    for row in jobs.department_movements_by_month(spark, path).collect():
        found[row["department"], "workers"] += row["hires"] + row["moved_in"] - row["leavers"] - row["moved_out"]
        found[row["department"], "salary"] += row["salary_change"]
    assert {k: n for k, n in found.items() if n} == {k: n for k, n in expected.items() if n}


def test_nightly_run_publishes_what_the_single_jobs_give(spark, tmp_path):
    path, stage, out = scale_dir("sf0.001"), str(tmp_path / "stage"), str(tmp_path / "out")
    payroll, result = jobs._append(spark, path)
    for name, df in uploads.appended_payroll(payroll, result).tables().items():
        df.write.parquet(f"{stage}/{name}.parquet")
    spark.read.parquet(f"{path}/worker_change.parquet").write.parquet(f"{stage}/worker_change.parquet")
    worker = jobs.apply_worker_changes(spark, stage, str(tmp_path / "changed"))
    bonus = spark.read.parquet(str(tmp_path / "changed" / "bonus"))
    expected = Counter(), Counter(), Counter(), Counter()
    paid = Counter()
    for row in bonus.collect():
        paid[row["worker_ref_id"]] += row["bonus_amount"]
    for row in worker.collect():
        for total, n in zip(expected, (1, row["salary"], paid[row["worker_id"]], row["worker_id"] in paid)):
            total[row["department"]] += n
    got = rows_of(jobs.nightly_payroll_run(spark, path, out))
    assert_same_rows(got, [(d, *(t[d] for t in expected)) for d in expected[0]])

    version = f"{out}/version-1"
    assert spark.read.parquet(f"{version}/quarantine").count() == jobs.rejected_batch_lines(spark, path).count() > 0
    assert_same_rows(rows_of(spark.read.parquet(f"{version}/outcomes")), rows_of(jobs.change_outcomes(spark, stage)))


def test_shared_salary_names_keep_their_order_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(reports, "NAME_RANGE_BITS", 1)
    worker = spark.createDataFrame([(i, f"N{i}", "X", 10 if i % 3 else 20 + i, T0, "Ops") for i in range(-3, 12)], WORKER_SCHEMA)
    ids = [i for i in range(-3, 12) if i % 3]
    assert rows_of(reports.shared_salaries(worker)) == [(10, ", ".join(f"N{i} X" for i in ids), len(ids))]
