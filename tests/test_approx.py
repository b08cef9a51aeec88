"""Approximate reports stay within their stated error bounds, checked against
exact brute-force answers."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from payfold import jobs
from payfold.model import read_payroll
from payfold.plans import reports

from payroll_support import scale_dir


def test_salary_quantiles_within_rank_bound(spark):
    p = read_payroll(spark, scale_dir("sf0.01"))
    salaries = defaultdict(list)
    for r in p.worker.select("department", "salary").collect():
        salaries[r["department"]].append(r["salary"])
    for r in reports.approx_salary_quantiles(p.worker).collect():
        values = sorted(salaries[r["department"]])
        n = len(values)
        assert r["worker_count"] == n
        for q, got in ((0.5, r["p50_salary"]), (0.9, r["p90_salary"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions, (r["department"], got)
            assert min(abs(pos - target) for pos in positions) <= max(1, 0.01 * n)


def test_recipient_estimate_within_five_percent(spark):
    p = read_payroll(spark, scale_dir("sf0.01"))
    exact = Counter()
    dept = {r["worker_id"]: r["department"] for r in p.worker.select("worker_id", "department").collect()}
    for wid in {r[0] for r in p.bonus.select("worker_ref_id").distinct().collect()}:
        if wid in dept:
            exact[dept[wid]] += 1
    got = {r["department"]: r["approx_recipients"]
           for r in reports.approx_bonus_recipients_by_department(p.worker, p.bonus).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_heavy_workers_reported_by_share(spark):
    p = read_payroll(spark, scale_dir("sf0.01"))
    counts = Counter(r[0] for r in p.bonus.select("worker_ref_id").collect())
    total = sum(counts.values())
    got = {r["worker_ref_id"]: r["approx_rows"] for r in reports.approx_heavy_bonus_workers(p.bonus).collect()}
    assert {w for w, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[w] >= 0.005 * total for w in got)
    assert all(abs(got[w] - counts[w]) <= 0.001 * total for w in got)


def test_json_writer_keeps_nulls(spark, tmp_path):
    from payfold.plans.catalog import JSON_OPTIONS
    from payfold.sources.tables import write_json_folders
    df = spark.createDataFrame([(1, None, None)], "id bigint, name string, ts timestamp_ntz")
    records = write_json_folders(spark, {"t": df}, str(tmp_path), JSON_OPTIONS).collect()
    assert json.loads(records[0]["record"]) == {"id": 1, "name": None, "ts": None}


def test_export_formats_timestamps(spark, tmp_path):
    record = json.loads(jobs.export_tables(spark, scale_dir("sf0.001"), str(tmp_path))
                        .where("table_name = 'worker'").first()["record"])
    assert len(record["joining_date"]) == 19 and record["joining_date"][10] == " "


@pytest.mark.parametrize("months", [1, 12])
def test_recipients_of_any_span_come_from_monthly_sketches(spark, months):
    bonus = read_payroll(spark, scale_dir("sf0.01")).bonus
    paid = {(r[0].year * 12 + r[0].month - 1, r[1], r[2]): r[3] for r in bonus.groupBy(
        F.trunc("bonus_date", "month"), "worker_ref_id", "bonus_amount").count().collect()}
    first, last = min(m for m, *_ in paid), max(m for m, *_ in paid)
    rows = {r["last_month"]: r for r in reports.approx_recipients_by_span(reports.monthly_recipients(bonus), months).collect()}
    assert len(rows) == last - first + 1
    for m in range(first, last + 1):
        span = [(worker, amount * n) for (at, worker, amount), n in paid.items() if m - months < at <= m]
        row, exact = rows[f"{m // 12}-{m % 12 + 1:02}"], len({w for w, _ in span})
        assert abs(row["approx_recipients"] - exact) <= max(2, 0.05 * exact)
        assert row["total_bonus"] == sum(a for _, a in span)
