"""Loads into a folder that already has some, and changes by condition."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from payfold import jobs
from payfold.model import read_payroll
from payfold.plans import catalog
from payfold.sources import tables

from payroll_support import assert_same_rows, rows_of, scale_dir


def counts(df):
    return {r["table_name"]: tuple(r)[1:] for r in df.collect()}


@pytest.fixture(scope="module")
def halves(spark, tmp_path_factory):
    """The stored tables with the earlier and with the later half of all batches."""
    path, roots = scale_dir("sf0.01"), []
    cut = spark.read.parquet(f"{path}/worker_upload.parquet").agg(F.percentile("batch_id", 0.5)).first()[0]
    for n, half in enumerate((F.col("batch_id") <= cut, F.col("batch_id") > cut)):
        roots.append(str(tmp_path_factory.mktemp(f"half{n}")))
        for t in ("worker", "bonus", "title"):
            spark.read.parquet(f"{path}/{t}.parquet").write.parquet(f"{roots[-1]}/{t}.parquet")
            spark.read.parquet(f"{path}/{t}_upload.parquet").where(half).write.parquet(f"{roots[-1]}/{t}_upload.parquet")
    return path, *roots


def test_loads_in_two_parts_equal_one_load(spark, tmp_path, halves):
    path, early, late = halves
    whole = counts(jobs.load_append(spark, path, str(tmp_path / "whole")))
    out = str(tmp_path / "parts")
    first = counts(jobs.load_append(spark, early, out))
    both = counts(jobs.load_append(spark, late, out))
    assert first["worker"][0] and both == whole
    assert counts(jobs.load_append(spark, early, out)) == whole
    workers = tables.appended_tables(spark, read_payroll(spark, path), out).worker
    assert workers.groupBy("worker_id").count().where("count > 1").count() == 0


def test_unfinished_version_and_invalid_reload_keep_the_last_one(spark, tmp_path):
    path, out = scale_dir("sf0.01"), str(tmp_path / "versions")
    stored = read_payroll(spark, path)
    tables.publish_version(stored, out, 5)
    stored.worker.limit(1).write.parquet(f"{out}/version-2/worker")
    current, source = tables.current_version(spark, out, stored)
    assert source == 5 and current.worker.count() == stored.worker.count()


def test_update_where_leaves_null_conditions_alone_and_checks_keys(spark):
    payroll = read_payroll(spark, scale_dir("sf0.001"))
    unknown = F.when(F.col("salary") > 200000, F.lit(None).cast("boolean")).otherwise(F.col("salary") < 50000)
    after, affected = catalog.update_where(payroll, unknown, {"salary": F.col("salary") + 1})
    assert affected == payroll.worker.where("salary < 50000").count()
    assert after.agg(F.sum("salary")).first()[0] == payroll.worker.agg(F.sum("salary")).first()[0] + affected
    for values in ({"salary": F.lit(None)}, {"worker_id": F.lit(7)}, {"worker_id": -F.col("worker_id") - 1}):
        with pytest.raises(ValueError):
            catalog.update_where(payroll, F.lit(True), values)


def test_delete_where_takes_bonus_and_title_rows_along(spark):
    payroll = read_payroll(spark, scale_dir("odd"))
    left, removed = catalog.delete_where(payroll, F.col("salary") < 80000)
    sums = removed.agg(F.count("worker_id"), F.sum("bonus_rows"), F.sum("title_rows")).first()
    assert sums[0]
    for before, after, n in zip(payroll.tables().values(), left.tables().values(), sums, strict=True):
        assert before.count() - after.count() == n


def test_saved_result_is_kept_and_grows(spark):
    path = scale_dir("sf0.01")
    for _ in range(2):
        saved = jobs.saved_query_result(spark, path)
        expected = read_payroll(spark, path).worker.where("salary > 100000 or salary < 50000")
        assert_same_rows(rows_of(saved), rows_of(expected))


def test_upload_diff_counts_only_stored_workers(spark):
    path = scale_dir("sf0.01")
    diff = jobs.upload_batch_diff(spark, path)
    accepted = jobs.upload_batch_status(spark, path).where("accepted").select("batch_id")
    stored = read_payroll(spark, path).worker.select("worker_id")
    assert diff.count() and diff.join(accepted, "batch_id", "left_anti").count() == 0
    assert diff.join(stored, "worker_id", "left_anti").count() == 0
