"""Jobs that write tables: results read back from the written folders, and
re-running a load into the same folder (a resume after a stop) appends
nothing twice."""

from __future__ import annotations

import json
import os

from payfold import jobs
from payfold.model import read_payroll
from payfold.session import shared_root
from payfold.sources import tables

from payroll_support import scale_dir


def counts(df):
    return {r["table_name"]: tuple(r)[1:] for r in df.collect()}


def test_load_append_resumes_without_double_append(spark, tmp_path):
    path, out = scale_dir("odd"), str(tmp_path / "load")
    staged = os.listdir(shared_root(spark).removeprefix("file:"))
    first = counts(jobs.load_append(spark, path, out))
    again = counts(jobs.load_append(spark, path, out))
    assert first == again
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert not [f for f in os.listdir(shared_root(spark).removeprefix("file:")) if f.startswith("payfold-stage")
                and f not in staged]
    rejected = jobs.upload_batch_status(spark, path).where("NOT accepted").select("batch_id")
    assert quarantine.select("batch_id").distinct().count() == rejected.count()
    stored = read_payroll(spark, path)
    workers = tables.appended_tables(spark, stored, out).worker
    assert workers.groupBy("worker_id").count().where("count > 1").count() == 0


def test_load_append_after_partial_write(spark, tmp_path):
    path, out = scale_dir("sf0.01"), str(tmp_path / "load")
    expected = counts(jobs.load_append(spark, path, str(tmp_path / "reference")))
    # A stop after the worker folder was written but before the others.
    spark.read.parquet(str(tmp_path / "reference/worker/load_id=1")).limit(3).write.parquet(f"{out}/worker/load_id=1")
    assert counts(jobs.load_append(spark, path, out)) == expected


def test_load_replace_writes_all_three_tables(spark, tmp_path):
    path, out = scale_dir("sf0.01"), str(tmp_path / "replace")
    result = counts(jobs.load_replace(spark, path, out))
    for table in ("worker", "bonus", "title"):
        assert spark.read.parquet(f"{out}/version-1/{table}").count() == result[table][0]


def test_change_job_writes_new_tables(spark, tmp_path):
    path, out = scale_dir("odd"), str(tmp_path / "changes")
    workers = jobs.apply_worker_changes(spark, path, out)
    bonus = spark.read.parquet(f"{out}/bonus")
    assert workers.count() == spark.read.parquet(f"{out}/worker").count()
    outcomes = jobs.change_outcomes(spark, path)
    written = spark.read.parquet(f"{out}/outcomes")
    assert sorted(map(str, written.collect())) == sorted(map(str, outcomes.collect()))
    deleted = {r["worker_id"] for r in outcomes
               .where("op = 'delete' AND outcome = 'applied'").collect()}
    assert not {r["worker_ref_id"] for r in bonus.select("worker_ref_id").distinct().collect()} & deleted


def test_export_writes_one_folder_per_table(spark, tmp_path):
    path, out = scale_dir("sf0.001"), str(tmp_path / "export")
    records = jobs.export_tables(spark, path, out)
    payroll = read_payroll(spark, path)
    for name, df in payroll.tables().items():
        written = spark.read.text(f"{out}/{name}")
        assert written.count() == df.count()
        sample = json.loads(records.where(f"table_name = '{name}'").first()["record"])
        assert set(sample) == set(df.columns)


def test_json_records_are_compressed_in_files_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "RECORDS_PER_FILE", 2000)
    df = spark.range(0, 10_000, 1, 1).selectExpr("id AS a_rather_long_column_name", "CAST(NULL AS STRING) AS nothing")
    records = tables.write_json_folders(spark, {"t": df}, str(tmp_path), {"ignoreNullFields": "false"})
    files = list((tmp_path / "t").glob("part-*"))
    assert len(files) == 5 and all(f.suffix == ".gz" for f in files)
    assert sum(f.stat().st_size for f in files) * 5 < sum(len(r["record"]) for r in records.collect())
    assert {json.loads(r["record"])["a_rather_long_column_name"] for r in records.collect()} == set(range(10_000))
