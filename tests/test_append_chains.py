"""Ordered append over batches that depend on each other through shared new
worker ids, so the resolution needs several rounds; checked against a
batch-by-batch simulation. All rows are made up for the test."""

from __future__ import annotations

import random

import pytest

from payfold.plans import uploads
from payfold.model import upload_schema


def raw_frames(spark, workers, refs):
    """workers: (batch, line, id_text); refs: (table, batch, line, id_text)."""
    w = [(b, f"w{b}.csv", line, wid, "A", "B", "1000", "2020-01-01", "Ops") for b, line, wid in workers]
    bonus = [(b, f"b{b}.csv", line, rid, "10", "2020-01-01") for t, b, line, rid in refs if t == "bonus"]
    title = [(b, f"t{b}.csv", line, rid, "Lead", "2020-01-01") for t, b, line, rid in refs if t == "title"]
    return (spark.createDataFrame(w, upload_schema("worker")), spark.createDataFrame(bonus, upload_schema("bonus")),
            spark.createDataFrame(title, upload_schema("title")))


def simulate(stored, workers, refs):
    batches = sorted({b for b, _, _ in workers} | {b for _, b, _, _ in refs})
    current, accepted, found = set(stored), {}, set()
    for b in batches:
        ids = [(line, int(wid)) for bb, line, wid in workers if bb == b and wid.strip().lstrip("-").isdigit()]
        bad_lines = [(line,) for bb, line, wid in workers if bb == b and not wid.strip().lstrip("-").isdigit()]
        own = {}
        for _, i in ids:
            own[i] = own.get(i, 0) + 1
        v = {("worker", b, line, "not_null") for (line,) in bad_lines}
        v |= {("worker", b, line, "primary_key") for line, i in ids if own[i] > 1 or i in current}
        for t, bb, line, rid in refs:
            if bb == b and int(rid) not in current and int(rid) not in own:
                v.add((t, b, line, "foreign_key"))
        accepted[b] = not v
        found |= v
        if not v:
            current |= set(own)
    return accepted, found


def resolve(spark, stored, workers, refs):
    w, b, t = raw_frames(spark, workers, refs)
    stored_df = spark.createDataFrame([(i,) for i in stored], "worker_id bigint")
    result = uploads.resolve_append(stored_df, uploads.Uploads.from_raw(w, b, t))
    status = {r["batch_id"]: r["accepted"] for r in result.status.collect()}
    found = {(r["table_name"], r["batch_id"], r["line_no"], r["rule"]) for r in result.violations.collect()}
    return status, found


def test_chain_of_dependent_batches(spark):
    stored = [1, 2]
    workers = [
        (1, 2, "100"),           # new worker 100
        (2, 2, "200"),           # new worker 200; its bonus needs 100 from batch 1
        (3, 2, "100"),           # repeats 100: rejected once batch 1 is in
        (4, 2, "300"),           # needs 200 from batch 2
        (5, 2, "x"),             # invalid id: rejected; so 400 never arrives
        (5, 3, "400"),
        (6, 2, "500"),           # needs 400, which only the rejected batch 5 had
        (7, 2, "400"),           # 400 again: accepted, batch 5 was rejected
        (8, 2, "600"),           # needs 400 from batch 7
        (9, 2, "1"),             # stored id: rejected
        (10, 2, "700"), (10, 3, "700"),  # repeated within the batch
        (11, 2, "700"),          # accepted: batch 10 was rejected
    ]
    refs = [("bonus", 2, 2, "100"), ("title", 4, 2, "200"), ("bonus", 6, 2, "400"),
            ("bonus", 8, 2, "400"), ("title", 8, 3, "1"), ("bonus", 11, 2, "999")]
    status, found = resolve(spark, stored, workers, refs)
    expected_status, expected_found = simulate(stored, workers, refs)
    assert status == expected_status
    assert found == expected_found
    assert [b for b, ok in sorted(status.items()) if ok] == [1, 2, 4, 7, 8]


@pytest.mark.parametrize("seed", [3, 11, 29])
def test_random_dependency_webs(spark, seed):
    rng = random.Random(seed)
    stored = list(range(1, 20))
    pool = list(range(100, 130))
    workers, refs = [], []
    for b in range(1, 41):
        for line in range(2, 2 + rng.randint(0, 3)):
            workers.append((b, line, str(rng.choice(pool + stored[:2]))))
        for line in range(10, 10 + rng.randint(0, 3)):
            refs.append((rng.choice(["bonus", "title"]), b, line, str(rng.choice(pool + stored))))
    status, found = resolve(spark, stored, workers, refs)
    expected_status, expected_found = simulate(stored, workers, refs)
    assert status == expected_status
    assert found == expected_found


def test_chain_of_dependent_batches_settles(spark):
    workers = [(b, 2, str(100 + b)) for b in range(1, 6)]
    refs = [("bonus", b, 2, str(100 + b - 1)) for b in range(2, 6)]
    status, _ = resolve(spark, [1], workers, refs)
    assert all(status.values())
