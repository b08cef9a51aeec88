"""Published versions of the payroll tables: taking back, readers and spare folders."""

from __future__ import annotations

from dataclasses import replace

from payfold import jobs
from payfold.model import read_payroll
from payfold.plans import uploads
from payfold.sources import tables

from payroll_support import assert_same_rows, rows_of, scale_dir


def test_versions_are_taken_back_one_by_one(spark, tmp_path):
    stored, root = read_payroll(spark, scale_dir("sf0.001")), str(tmp_path)
    assert not tables.take_back_version(spark, root)

    def ids():
        payroll, source = tables.current_version(spark, root, stored)
        return sorted(r[0] for r in payroll.worker.select("worker_id").collect()), source

    before = ids()
    for n in (1, 2, 3):
        tables.publish_version(replace(stored, worker=stored.worker.where(f"worker_id < {n}")), root, source_batch_id=n)
    reader, _ = tables.current_version(spark, root, stored)
    assert tables.spare_versions(spark, root) == [f"{root}/version-1"]
    assert tables.take_back_version(spark, root) and ids() == ([0, 1], 2)
    assert reader.worker.count() == 3  # one that began earlier finishes on its version
    assert tables.take_back_version(spark, root) and ids() == ([0], 1)
    tables.publish_version(replace(stored, worker=stored.worker.limit(0)), root, source_batch_id=9)
    assert ids() == ([], 9)
    assert tables.take_back_version(spark, root) and ids() == ([0], 1)  # not what was taken back before
    while tables.take_back_version(spark, root):
        pass
    assert ids() == before


def test_undone_reload_leaves_the_valid_batch_before(spark, tmp_path):
    path = scale_dir("sf0.01")
    found = jobs.undo_reload(spark, path, str(tmp_path))
    raw = [spark.read.parquet(f"{path}/{t}_upload.parquet") for t in ("worker", "bonus", "title")]
    batches = uploads.Uploads.from_raw(*raw)
    valid = uploads.replacement_batches(batches, 1000)
    stored = read_payroll(spark, path)
    expected = uploads.batch_content(stored, batches, valid[-2]) if len(valid) > 1 else stored
    assert_same_rows(rows_of(found.select(*stored.worker.columns)), rows_of(expected.worker))
    totals = found.selectExpr("sum(bonus_rows)", "sum(title_rows)").first()
    assert tuple(totals) == (expected.bonus.count(), expected.title.count())
