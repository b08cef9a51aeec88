"""Ad hoc SQL, user tables, JSON export and report bundles."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import AnalysisException

from payfold import jobs
from payfold.model import read_payroll
from payfold.plans import bundles, catalog, reports
from payfold.plans.catalog_sql import CATALOG_SQL
from payfold.sources.user_tables import UserTables

from payroll_support import assert_same_rows, duck, rows_of, scale_dir


@pytest.mark.parametrize("name", sorted(CATALOG_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog_query_matches_reference_sql(spark, name, scale):
    path = scale_dir(scale)
    result = getattr(jobs, name)(spark, path)
    cols, expected = duck(path, CATALOG_SQL[name])
    assert result.columns == cols
    assert_same_rows(rows_of(result), expected, name)


def test_parameter_binds_any_bound(spark):
    payroll = read_payroll(spark, scale_dir("sf0.001"))
    rows = catalog.salary_above(spark, payroll, 150000).collect()
    assert rows and all(r["salary"] > 150000 for r in rows)
    assert catalog.salary_above(spark, payroll, 10**12).count() == 0


def test_blank_statement_is_rejected(spark):
    with pytest.raises(ValueError):
        catalog.run_statement(spark, "   ")


def test_writes_report_their_rows_and_run_once(spark, tmp_path):
    spark.range(10).createOrReplaceTempView("ten")
    mine = UserTables(spark, str(tmp_path))
    mine.run("CREATE TABLE numbers AS SELECT id FROM ten WHERE id < 3")
    runs = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            runs.add(batch.num_rows)
            yield batch

    spark.range(7).mapInArrow(counted, "id long").createOrReplaceTempView("seven")
    assert [tuple(r) for r in mine.run("INSERT INTO numbers SELECT id FROM seven").collect()] == [(7,)]
    assert runs.value == 7
    assert mine.run("INSERT INTO numbers SELECT id FROM ten WHERE id > 99").first()["affected_rows"] == 0
    assert mine.run("DROP TABLE numbers").first()["affected_rows"] is None


def test_user_tables_outlive_their_session(spark, tmp_path):
    read_payroll(spark, scale_dir("sf0.001")).worker.createOrReplaceGlobalTempView("staff")
    first = UserTables(spark, str(tmp_path))
    first.run("CREATE TABLE pay AS SELECT department, sum(salary) AS total FROM global_temp.staff GROUP BY department")
    first.run("CREATE TABLE scrap AS SELECT 1 AS one, CAST(NULL AS STRING) AS nothing")
    later = UserTables(spark.newSession(), str(tmp_path))
    assert sorted(later.tables()) == ["pay", "scrap"]
    assert_same_rows(rows_of(later.tables()["pay"]), rows_of(first.tables()["pay"]))
    later.run("INSERT INTO pay VALUES ('Annex', 5)")
    later.run("DROP TABLE scrap")
    later.run("CREATE TABLE scrap AS SELECT 2 AS two")  # again, with other columns
    records = jobs.export_tables(spark, scale_dir("sf0.001"), str(tmp_path / "export"), str(tmp_path))
    assert records.where("table_name = 'pay' and record like '%Annex%'").count() == 1
    assert [json.loads(r["record"]) for r in records.where("table_name = 'scrap'").collect()] == [{"two": 2}]
    assert UserTables(spark.newSession(), str(tmp_path)).tables()["scrap"].columns == ["two"]


def test_failed_statement_leaves_no_table(spark, tmp_path):
    mine = UserTables(spark, str(tmp_path))
    before = spark.catalog.currentDatabase()
    with pytest.raises(AnalysisException):
        mine.run("CREATE TABLE broken AS SELECT nothing FROM nowhere")
    assert spark.catalog.currentDatabase() == before
    assert UserTables(spark, str(tmp_path)).tables() == {}


def test_bonus_round_refuses_whole_statements(spark, tmp_path):
    path = scale_dir("sf0.001")
    stored = read_payroll(spark, path)
    rows = {r["worker_id"]: r for r in jobs.pay_bonus_round(spark, path, out_dir=str(tmp_path)).collect()}
    known = {r[0] for r in stored.worker.select("worker_id").collect()}
    assert rows.keys() == known
    changed = {r[0] for r in spark.read.parquet(f"{path}/worker_change.parquet").select("worker_id").collect()}
    before = {}
    for worker, amount, _ in stored.bonus.collect():
        n, total = before.get(worker, (0, 0))
        before[worker] = n + 1, total + amount
    for i in known:
        n, total = before.get(i, (1, 1000))
        assert (rows[i]["bonus_rows"], rows[i]["total_bonus"]) == (n + (i in changed), total + 500 * (i in changed))
    first, second, third = spark.read.parquet(str(tmp_path / "statements")).orderBy("statement").collect()
    assert first["affected_rows"] == len(known - before.keys()) and third["affected_rows"] == len(known & changed)
    assert changed - known and second["affected_rows"] is None and "no worker has" in second["error"]


def test_bonus_rows_with_nulls_are_refused(spark):
    payroll = read_payroll(spark, scale_dir("sf0.001"))
    row = payroll.worker.limit(1).selectExpr("worker_id AS worker_ref_id", "CAST(NULL AS BIGINT) AS bonus_amount",
                                             "joining_date AS bonus_date")
    with pytest.raises(ValueError, match="NULL"):
        catalog.insert_bonuses(payroll, row)


def test_export_round_trips_every_row(spark):
    path = scale_dir("odd")
    records = jobs.export_tables(spark, path)
    for table in ("worker", "bonus", "title"):
        cols, expected = duck(path, f"SELECT * FROM {table}")
        got = [json.loads(r["record"]) for r in records.where(f"table_name = '{table}'").collect()]
        assert all(set(g) == set(cols) for g in got)
        decoded = [tuple(g[c] for c in cols) for g in got]
        as_text = [tuple(v.strftime("%Y-%m-%d %H:%M:%S") if hasattr(v, "strftime") else v for v in row)
                   for row in expected]
        assert_same_rows(decoded, as_text, table)


def test_export_keeps_nulls(spark):
    df = spark.createDataFrame([(1, None)], "id bigint, name string")
    record = json.loads(catalog.json_records(df).collect()[0]["record"])
    assert record == {"id": 1, "name": None}


def test_presets_equal_their_reports(spark):
    payroll = read_payroll(spark, scale_dir("sf0.001"))
    results = bundles.run_presets(payroll)
    assert list(results) == ["Q1", "Q2", "Q3", "Q4", "Q5", "Q6"]
    assert rows_of(results["Q5"][1]) == rows_of(reports.top_earner_by_department(payroll.worker, payroll.bonus))
    records = jobs.run_presets(spark, scale_dir("sf0.001"))
    for key, (_, df) in results.items():
        assert records.where(f"preset_id = '{key}'").count() == df.count()


def test_dashboard_parts_add_up(spark):
    payroll = read_payroll(spark, scale_dir("odd"))
    parts = bundles.dashboard_summary(payroll)
    kpi = parts["company_kpis"].collect()[0]
    summary = parts["department_summary"].collect()
    assert sum(r["worker_count"] for r in summary) == kpi["total_workers"]
    assert parts["earnings_leaderboard"].select("worker_id").distinct().count() == kpi["total_workers"]


def test_dashboard_reads_the_bonus_table_once(spark):
    """Later parts read the written totals and equal the reports over the full table."""
    payroll = read_payroll(spark, scale_dir("odd"))
    parts = bundles.dashboard_summary(payroll)
    assert not any(f.endswith("bonus.parquet") for part in parts.values() for f in part.inputFiles())
    assert rows_of(parts["company_kpis"]) == rows_of(reports.company_kpis(payroll.worker, payroll.bonus))
    assert rows_of(parts["department_bonus"]) == rows_of(reports.department_bonus(payroll.worker, payroll.bonus))
    assert rows_of(parts["earnings_leaderboard"]) == rows_of(
        reports.earnings_leaderboard(payroll.worker, payroll.bonus, payroll.title))
