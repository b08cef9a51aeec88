"""Leaders over time, merged workers and net changes on small tables made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from payfold import jobs
from payfold.model import BONUS_SCHEMA, TITLE_SCHEMA, WORKER_SCHEMA, Payroll
from payfold.plans import changes, duplicates, leaders
from payfold.sources.tables import current_version
from payfold.streaming.changes import CHANGE_SCHEMA

from payroll_support import scale_dir
from test_change_stream import feed, sorted_rows, stored_workers

T0 = datetime(2024, 3, 1, 12)


def test_leaders_equal_a_day_by_day_count(spark):
    rng = random.Random(3)
    workers = [(i, f"F{i}", "L", rng.choice([100, 110, 120]), T0, rng.choice("AB")) for i in range(12)]
    bonuses = [(rng.randint(0, 13), rng.choice([-30, -10, 10, 10, 20]), T0 + timedelta(days=rng.randint(0, 40)))
               for _ in range(150)]
    expected = set()
    days = [None, *(T0.date() + timedelta(days=i) for i in range(41))]
    for department in "AB":
        open_spans = {}
        for day in [*days, "end"]:
            earned = {} if day == "end" else {
                w[0]: w[3] + sum(b[1] for b in bonuses if b[0] == w[0] and day and b[2].date() <= day)
                for w in workers if w[5] == department}
            ahead = {w for w, e in earned.items() if e == max(earned.values())}
            for w in [w for w in open_spans if w not in ahead]:
                start, earnings = open_spans.pop(w)
                expected.add((department, w, f"F{w} L", start, None if day == "end" else day, earnings))
            for w in ahead - open_spans.keys():
                open_spans[w] = (day, earned[w])
    history = leaders.top_earner_history(spark.createDataFrame(workers, WORKER_SCHEMA), spark.createDataFrame(bonuses, BONUS_SCHEMA))
    rows = [tuple(r) for r in history.collect()]
    assert len(rows) == len(set(rows)) > 10 and set(rows) == expected


def test_leaders_without_any_bonus(spark):
    history = leaders.top_earner_history(stored_workers(spark), spark.createDataFrame([], BONUS_SCHEMA))
    assert sorted_rows(history) == [("HR", 8, "F8 L8", None, None, 8000), ("Ops", 7, "F7 L7", None, None, 7000)]
    assert leaders.top_earner_history(spark.createDataFrame([], WORKER_SCHEMA), spark.createDataFrame([], BONUS_SCHEMA)).isEmpty()


def test_last_leaders_are_the_top_earners(spark):
    path = scale_dir("sf0.001")
    now = jobs.top_earner_history(spark, path).where("led_to IS NULL").select("department", "worker_id")
    assert sorted_rows(now) == sorted_rows(jobs.top_earner_by_department(spark, path).select("department", "worker_id"))


def test_merging_keeps_all_rows_and_is_done_once(spark, tmp_path):
    workers = [(5, "José ", "Ray", 1, T0, "A"), (3, "josé", "\tRAY\n", 2, T0, "B"), (9, "JOSÉ", "ray", 3, T0, "A"),
               (4, "Jose", "Ray", 4, T0, "A"), (6, "José", "Ray", 5, T0 + timedelta(1), "A")]
    bonuses = [(5, 10, T0), (5, 10, T0), (3, 10, T0), (4, 7, T0), (77, 1, T0)]
    payroll = Payroll(spark.createDataFrame(workers, WORKER_SCHEMA), spark.createDataFrame(bonuses, BONUS_SCHEMA),
                      spark.createDataFrame([(9, "Lead", T0)], TITLE_SCHEMA))
    merged, report = duplicates.merge_workers(payroll, duplicates.duplicate_workers(payroll.worker).checkpoint())
    assert sorted_rows(report) == [(5, 3, 2, 0), (9, 3, 0, 1)]
    assert sorted_rows(merged.worker) == sorted(w for w in workers if w[0] in (3, 4, 6))
    assert sorted_rows(merged.bonus) == [(3, 10, T0)] * 3 + [(4, 7, T0), (77, 1, T0)]
    assert sorted_rows(merged.title) == [(3, "Lead", T0)]
    assert duplicates.duplicate_workers(merged.worker).isEmpty()


def test_merged_tables_are_published_together(spark, tmp_path):
    path = scale_dir("odd")
    removed = jobs.merge_duplicate_workers(spark, path, out_dir=str(tmp_path / "first")).count()
    before = jobs.read_payroll(spark, path)
    after, _ = current_version(spark, str(tmp_path / "first"), before)
    assert removed > 0 and after.worker.count() == before.worker.count() - removed
    assert after.title.count() == before.title.count()
    assert after.bonus.selectExpr("count(*)", "sum(bonus_amount)").first() == before.bonus.selectExpr("count(*)", "sum(bonus_amount)").first()
    assert jobs.merge_duplicate_workers(spark, path, out_dir=str(tmp_path / "first")).isEmpty()


@pytest.mark.parametrize("seed", [5, 6])
def test_net_changes_do_what_the_feed_does(spark, seed):
    worker, rows = stored_workers(spark), spark.createDataFrame(feed(seed), CHANGE_SCHEMA)
    log = changes.replay(worker, rows)
    net = sorted_rows(changes.net_worker_changes(log).select("op", "worker_id", *changes.FIELDS))  # deletes sort first
    again = changes.replay(worker, spark.createDataFrame([(n, T0, *r) for n, r in enumerate(net)], CHANGE_SCHEMA))
    assert {r[0] for r in changes.change_outcomes(worker, rows, again).select("outcome").collect()} == {"applied"}
    assert sorted_rows(changes.apply_worker_changes(worker, rows, again)) == sorted_rows(changes.apply_worker_changes(worker, rows, log))
    stored_ids = {r["worker_id"] for r in worker.collect()}
    gone, gone_again = ({r[0] for r in changes.deleted_workers(x).collect()} & stored_ids for x in (log, again))
    assert gone == gone_again
    assert len(net) == len({r[:2] for r in net}) and any(None in r for r in net if r[0] == "update") or not any(r[0] == "update" for r in net)
