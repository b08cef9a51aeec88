"""The change feed against a brute-force replay, one change at a time."""

from __future__ import annotations

from collections import Counter

import pytest

from payfold import jobs

from payroll_support import assert_same_rows, duck, rows_of, scale_dir

FIELDS = ("first_name", "last_name", "salary", "joining_date", "department")


def simulate(path):
    _, stored = duck(path, "SELECT worker_id, first_name, last_name, salary, joining_date, department FROM worker")
    _, feed = duck(path, "SELECT DISTINCT ON (change_id) change_id, change_ts, op, worker_id, first_name, "
                         "last_name, salary, joining_date, department FROM worker_change")
    table = {r[0]: list(r[1:]) for r in stored}
    versions = [[r[0], *r[1:], None, None, None] for r in stored]
    open_version = {r[0]: versions[i] for i, r in enumerate(stored)}
    outcomes, deleted = [], set()
    for cid, ts, op, wid, *vals in sorted(feed, key=lambda r: (r[1], r[0])):
        op = op.strip(" ").lower()
        if op not in ("insert", "update", "delete"):
            outcomes.append((cid, ts, None, wid, "bad_op"))
            continue
        present = wid in table
        if op == "insert":
            if present:
                outcome = "duplicate_key"
            elif any(v is None for v in vals):
                outcome = "incomplete"
            else:
                outcome = "applied"
                table[wid] = list(vals)
        elif not present:
            outcome = "no_target"
        else:
            outcome = "applied"
            if op == "update":
                table[wid] = [n if n is not None else o for n, o in zip(vals, table[wid])]
            else:
                del table[wid]
                deleted.add(wid)
        outcomes.append((cid, ts, op, wid, outcome))
        if outcome == "applied":
            if wid in open_version:
                open_version.pop(wid)[-2] = ts
            if op != "delete":
                v = [wid, *table[wid], ts, None, cid]
                versions.append(v)
                open_version[wid] = v
    final = [(k, *v) for k, v in table.items()]
    return final, outcomes, deleted, versions


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def replayed(request):
    return request.param, simulate(scale_dir(request.param))


def test_apply_worker_changes(spark, replayed):
    scale, (final, _, _, _) = replayed
    result = jobs.apply_worker_changes(spark, scale_dir(scale))
    assert result.columns == ["worker_id", *FIELDS]
    assert_same_rows(rows_of(result), final, "apply")


def test_change_outcomes(spark, replayed):
    scale, (_, outcomes, _, _) = replayed
    result = jobs.change_outcomes(spark, scale_dir(scale))
    assert result.columns == ["change_id", "change_ts", "op", "worker_id", "outcome"]
    assert_same_rows(rows_of(result), outcomes, "outcomes")


def test_affected_row_counts(spark, replayed):
    scale, (_, outcomes, _, _) = replayed
    counts = Counter(o[2] for o in outcomes if o[4] == "applied")
    for op, job in (("insert", jobs.insert_rows), ("update", jobs.update_rows), ("delete", jobs.delete_rows)):
        assert job(spark, scale_dir(scale)).collect()[0]["affected_rows"] == counts[op]


def test_cascade_deletes(spark, replayed):
    scale, (_, _, deleted, _) = replayed
    path = scale_dir(scale)
    ids = ",".join(str(i) for i in deleted) or "NULL"
    for table, job in (("bonus", jobs.cascade_delete_bonus), ("title", jobs.cascade_delete_title)):
        _, expected = duck(path, f"SELECT * FROM {table} WHERE worker_ref_id NOT IN ({ids})")
        assert_same_rows(rows_of(job(spark, path)), expected, table)


def test_worker_change_history(spark, replayed):
    scale, (_, _, _, versions) = replayed
    result = jobs.worker_change_history(spark, scale_dir(scale))
    assert result.columns == ["worker_id", *FIELDS, "valid_from", "valid_to", "change_id"]
    assert_same_rows(rows_of(result), [tuple(v) for v in versions], "history")


def test_top_earner_after_changes_uses_new_values(spark, replayed):
    scale, (final, _, deleted, _) = replayed
    path = scale_dir(scale)
    rows = jobs.top_earner_after_changes(spark, path).collect()
    live = {r[0]: r for r in final}
    assert rows and all(r["worker_id"] in live and r["worker_id"] not in deleted for r in rows)
    assert all(live[r["worker_id"]][5] == r["department"] for r in rows)


def test_directory_after_changes_covers_the_changed_workers(spark, replayed):
    scale, (final, _, deleted, _) = replayed
    rows = jobs.directory_after_changes(spark, scale_dir(scale)).collect()
    assert {r["worker_id"] for r in rows} == {r[0] for r in final}
    live = {r[0]: r for r in final}
    assert all(r["salary"] == live[r["worker_id"]][3] and r["department"] == live[r["worker_id"]][5] for r in rows)
