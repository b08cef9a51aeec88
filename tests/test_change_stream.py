"""The worker change stream against the batch replay, with changes arriving
in order, late, replayed, and as delete-then-insert, over several
micro-batches and a restart. All rows are made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from payfold.model import WORKER_SCHEMA, Payroll
from payfold.plans import changes
from payfold.sources.tables import current_version
from payfold.streaming.changes import CHANGE_SCHEMA, WorkerChangeApplier, read_change_stream, run_worker_changes

T0 = datetime(2025, 1, 1, 9, 0)


def stored_workers(spark):
    rows = [(i, f"F{i}", f"L{i}", 1000 * i, T0, "Ops" if i % 2 else "HR") for i in range(1, 9)]
    return spark.createDataFrame(rows, WORKER_SCHEMA)


def feed(seed):
    rng = random.Random(seed)
    rows = []
    for cid in range(1, 121):
        op = rng.choice(["insert", "update", "update", "delete", "Update ", "bogus"])
        wid = rng.choice([1, 1, 1, 2, 3, 9, 10, 11])
        ts = T0 + timedelta(days=rng.randint(0, 30), hours=rng.randint(0, 23))
        full = op.strip().lower() == "insert" and rng.random() < 0.8
        rows.append((cid, ts, op, wid,
                     f"N{cid}" if full or rng.random() < 0.5 else None,
                     f"S{cid}" if full or rng.random() < 0.5 else None,
                     100 * cid if full or rng.random() < 0.5 else None,
                     ts if full else None,
                     rng.choice(["Ops", "HR", "Ops\t"]) if full or rng.random() < 0.3 else None))
    replays = [rows[i] for i in rng.sample(range(len(rows)), 10)]
    return rows + replays


def land(spark, rows, folder, pieces, contiguous=False):
    size = -(-len(rows) // pieces)
    for i in range(pieces):
        part = rows[i * size:(i + 1) * size] if contiguous else rows[i::pieces]
        spark.createDataFrame(part, CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_batch_replay(spark, tmp_path):
    worker = stored_workers(spark)
    rows = feed(5)
    source = str(tmp_path / "source")
    applier = WorkerChangeApplier(worker, str(tmp_path / "state"))
    checkpoint = str(tmp_path / "checkpoint")
    # First wave, then a restart with a second wave of later-sent changes.
    land(spark, rows[:70], source, 3)
    run_worker_changes(read_change_stream(spark, source, 1), applier, checkpoint)
    land(spark, rows[70:], source, 3)
    run_worker_changes(read_change_stream(spark, source, 1), applier, checkpoint)

    all_changes = spark.createDataFrame(rows, CHANGE_SCHEMA)
    expected = changes.apply_worker_changes(worker, all_changes)
    assert sorted_rows(applier.workers(spark)) == sorted_rows(expected)

    log = changes.replay(worker, all_changes)
    bonus = spark.createDataFrame([(i, 10, T0) for i in range(1, 12)], "worker_ref_id bigint, bonus_amount bigint, "
                                                                       "bonus_date timestamp_ntz")
    title = spark.createDataFrame([(i, "Lead", T0) for i in range(1, 12)], "worker_ref_id bigint, worker_title string, "
                                                                           "affected_from timestamp_ntz")
    applier.publish(Payroll(worker, bonus, title), str(tmp_path / "tables"))
    written, _ = current_version(spark, str(tmp_path / "tables"), Payroll(worker, bonus, title))
    assert sorted_rows(written.worker) == sorted_rows(expected)
    assert sorted_rows(written.bonus) == sorted_rows(changes.cascade_delete(bonus, log))
    assert sorted_rows(written.title) == sorted_rows(changes.cascade_delete(title, log))
    assert written.title.count() < title.count()


def test_stream_of_changes_in_time_order(spark, tmp_path):
    worker = stored_workers(spark)
    rows = sorted(feed(9)[:120], key=lambda r: (r[1], r[0]))
    rows = [(i + 1, *r[1:]) for i, r in enumerate(rows)]
    source = str(tmp_path / "source")
    applier = WorkerChangeApplier(worker, str(tmp_path / "state"))
    land(spark, rows, source, 4, contiguous=True)
    run_worker_changes(read_change_stream(spark, source, 1), applier, str(tmp_path / "checkpoint"))
    expected = changes.apply_worker_changes(worker, spark.createDataFrame(rows, CHANGE_SCHEMA))
    assert sorted_rows(applier.workers(spark)) == sorted_rows(expected)
