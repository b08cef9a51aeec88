"""Physical plan properties the reports rely on at scale."""

from __future__ import annotations

import pytest

from payfold import jobs

from payroll_support import scale_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["top_earner_by_department", "top_title_by_department"])
def test_top_rows_are_cut_before_the_shuffle(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, scale_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_of(jobs.avg_salary_by_department(spark, scale_dir("sf0.001")))
    assert "ReadSchema: struct<salary:bigint,department:string>" in plan


@pytest.mark.parametrize("name", ["employee_directory", "department_bonus", "apply_worker_changes",
                                  "clean_worker_upload", "bonus_by_month"])
def test_no_python_evaluation(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, scale_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_department_bonus_has_no_expand(spark):
    assert "Expand" not in plan_of(jobs.department_bonus(spark, scale_dir("sf0.001")))


def test_worker_scanned_once_for_top_earners(spark):
    plan = plan_of(jobs.top_earner_by_department(spark, scale_dir("sf0.001")))
    assert plan.count("worker.parquet") == 1


def test_latest_title_is_cut_before_the_shuffle(spark):
    assert "WindowGroupLimit" in plan_of(jobs.current_title(spark, scale_dir("sf0.001")))


def test_directory_aggregates_children_before_joining(spark):
    plan = plan_of(jobs.employee_directory(spark, scale_dir("sf0.001")))
    assert "Expand" not in plan
    assert plan.count("partial_sum") >= 1 and plan.count("partial_count") >= 1


def test_carry_forward_spreads_a_key_over_slices(spark):
    from pyspark.sql import functions as F
    from payfold.operators.scan import carry_forward
    df = spark.createDataFrame([(1, 1, 10, None), (1, 2, 20, 5)], "k bigint, day int, id bigint, v bigint")
    plan = plan_of(carry_forward(df, ["k"], F.col("day"), ["id"], ["v"], inclusive=True))
    row_windows = [line for line in plan.splitlines() if "Window [" in line and "last(v#" in line]
    assert row_windows and all("windowspecdefinition(k#" in line and "_slice" in line for line in row_windows)


def test_bonus_rows_are_not_sorted_to_meet_their_workers(spark, monkeypatch):
    from payfold import session
    from payfold.plans.reports import bonus_before_joining
    worker = spark.sql("SELECT id AS worker_id, TIMESTAMP_NTZ '2020-01-02 00:00:00' AS joining_date FROM range(9)")
    bonus = spark.sql("SELECT id % 3 AS worker_ref_id, id AS bonus_amount, TIMESTAMP_NTZ '2020-01-01 00:00:00'"
                      " + make_dt_interval(id % 2) AS bonus_date FROM range(40)")
    monkeypatch.setattr(session, "BROADCAST_BYTES", 0)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        early = bonus_before_joining(worker, bonus)
        assert "ShuffledHashJoin" in plan_of(early) and "Sort" not in plan_of(early)
        assert sorted(r["bonus_amount"] for r in early.collect()) == list(range(0, 40, 2))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
