"""Properties that must hold whatever the data: results do not depend on the
number of shuffle partitions, department totals add up to company totals, and
cascading deletes leave no child row of a deleted worker."""

from __future__ import annotations

import pytest

from payfold import jobs
from payfold.model import read_payroll
from payfold.plans import changes, reports

from payroll_support import rows_of, scale_dir


@pytest.mark.parametrize("name", ["department_bonus", "employee_directory", "top_title_by_department",
                                  "salary_rank_in_department", "apply_worker_changes", "worker_change_history",
                                  "upload_violations"])
def test_results_do_not_depend_on_partitioning(spark, name, tmp_path):
    path = scale_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            kwargs = {"out_dir": str(tmp_path / n)} if name == "apply_worker_changes" else {}
            results.append(sorted(rows_of(getattr(jobs, name)(spark, path, **kwargs)), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_department_totals_add_up_to_company_totals(spark):
    p = read_payroll(spark, scale_dir("odd"))
    kpi = reports.company_kpis(p.worker, p.bonus).collect()[0]
    summary = reports.department_summary(p.worker).collect()
    assert sum(r["worker_count"] for r in summary) == kpi["total_workers"]
    matched = p.bonus.join(p.worker, p.bonus.worker_ref_id == p.worker.worker_id, "left_semi")
    matched_total = matched.groupBy().sum("bonus_amount").collect()[0][0]
    assert sum(r["total_bonus"] for r in reports.department_bonus(p.worker, p.bonus).collect()) == matched_total
    headcount = {r["department"]: r["worker_count"] for r in reports.headcount_by_department(p.worker).collect()}
    assert headcount == {r["department"]: r["worker_count"] for r in summary}


def test_cascade_leaves_no_rows_of_deleted_workers(spark):
    p = read_payroll(spark, scale_dir("odd"))
    feed = spark.read.parquet(f"{scale_dir('odd')}/worker_change.parquet")
    log = changes.replay(p.worker, feed)
    deleted = changes.deleted_workers(log)
    for child in (changes.cascade_delete(p.bonus, log), changes.cascade_delete(p.title, log)):
        assert child.join(deleted, child.worker_ref_id == deleted.worker_id, "left_semi").count() == 0
    kept = changes.cascade_delete(p.bonus, log).count()
    removed = p.bonus.join(deleted, p.bonus.worker_ref_id == deleted.worker_id, "left_semi").count()
    assert kept + removed == p.bonus.count()


def test_shared_salary_members_group_to_shared_salaries(spark):
    p = read_payroll(spark, scale_dir("odd"))
    members = reports.shared_salary_members(p.worker).groupBy("salary", "worker_count").count()
    assert sorted((r["salary"], r["worker_count"], r["count"]) for r in members.collect()) == \
        sorted((r["salary"], r["worker_count"], r["worker_count"]) for r in reports.shared_salaries(p.worker).collect())


def test_workers_without_title_are_the_defaulted_rows(spark):
    p = read_payroll(spark, scale_dir("odd"))
    defaulted = reports.employee_directory(p.worker, p.bonus, p.title).where("is_title_defaulted = 1")
    assert sorted(r["worker_id"] for r in defaulted.collect()) == \
        sorted(r["worker_id"] for r in reports.workers_without_title(p.worker, p.title).collect())
