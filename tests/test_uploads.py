"""Upload cleaning and checks against reference SQL, and the ordered append
against a brute-force batch-by-batch simulation."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from payfold import jobs
from payfold.plans.upload_sql import CLEAN_BONUS, CLEAN_TITLE, CLEAN_WORKER, UPLOAD_SQL

from payroll_support import assert_same_rows, duck, rows_of, scale_dir

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(UPLOAD_SQL))
def test_upload_query_matches_reference_sql(spark, name, scale):
    path = scale_dir(scale)
    result = getattr(jobs, name)(spark, path)
    cols, expected = duck(path, UPLOAD_SQL[name])
    assert result.columns == cols
    assert_same_rows(rows_of(result), expected, name)


def simulate_append(path):
    """Append batches one at a time, exactly as the rules read."""
    _, workers = duck(path, CLEAN_WORKER)
    _, bonuses = duck(path, CLEAN_BONUS)
    _, titles = duck(path, CLEAN_TITLE)
    _, stored = duck(path, "SELECT worker_id FROM worker")
    _, counts = duck(path, "SELECT (SELECT count(*) FROM worker), (SELECT count(*) FROM bonus), "
                           "(SELECT count(*) FROM title)")
    _, batch_rows = duck(path, "SELECT batch_id FROM worker_upload UNION SELECT batch_id FROM bonus_upload "
                               "UNION SELECT batch_id FROM title_upload")
    by_batch = defaultdict(lambda: {"worker": [], "bonus": [], "title": []})
    for r in workers:
        by_batch[r[0]]["worker"].append(r)
    for r in bonuses:
        by_batch[r[0]]["bonus"].append(r)
    for r in titles:
        by_batch[r[0]]["title"].append(r)

    current = {r[0] for r in stored}
    violations, accepted = [], {}
    appended = Counter()
    for b in sorted(r[0] for r in batch_rows):
        files = by_batch[b]
        found = []
        own_valid = Counter(r[3] for r in files["worker"] if None not in (r[3], r[6], r[7]))
        for r in files["worker"]:
            if None in (r[3], r[6], r[7]):
                found.append(("worker", b, r[1], r[2], "not_null"))
            elif own_valid[r[3]] > 1 or r[3] in current:
                found.append(("worker", b, r[1], r[2], "primary_key"))
        for table in ("bonus", "title"):
            for r in files[table]:
                needed = (r[3], r[4], r[5]) if table == "bonus" else (r[3], r[5])
                if None in needed:
                    found.append((table, b, r[1], r[2], "not_null"))
                elif r[3] not in current and r[3] not in own_valid:
                    found.append((table, b, r[1], r[2], "foreign_key"))
        accepted[b] = not found
        violations += found
        if not found:
            current |= set(own_valid)
            for t in ("worker", "bonus", "title"):
                appended[t] += len(files[t])
    stored_counts = dict(zip(("worker", "bonus", "title"), counts[0]))
    return violations, accepted, appended, stored_counts, by_batch


@pytest.fixture(scope="module", params=SCALES)
def simulated(request):
    return request.param, simulate_append(scale_dir(request.param))


def test_upload_violations_match_simulation(spark, simulated):
    scale, (violations, _, _, _, _) = simulated
    result = jobs.upload_violations(spark, scale_dir(scale))
    assert result.columns == ["table_name", "batch_id", "line_no", "upload_file", "rule"]
    assert_same_rows(rows_of(result), violations, "upload_violations")


def test_batch_status_matches_simulation(spark, simulated):
    scale, (violations, accepted, _, _, by_batch) = simulated
    rows = {r["batch_id"]: r for r in jobs.upload_batch_status(spark, scale_dir(scale)).collect()}
    assert set(rows) == set(accepted)
    rules = Counter((v[1], v[4]) for v in violations)
    for b, ok in accepted.items():
        r = rows[b]
        assert r["accepted"] == ok, b
        assert r["worker_lines"] == len(by_batch[b]["worker"])
        assert r["bonus_lines"] == len(by_batch[b]["bonus"])
        assert r["title_lines"] == len(by_batch[b]["title"])
        for rule in ("not_null", "primary_key", "foreign_key"):
            assert r[f"{rule}_lines"] == rules[(b, rule)]


def test_load_append_matches_simulation(spark, simulated):
    scale, (_, _, appended, stored_counts, _) = simulated
    rows = {r["table_name"]: r for r in jobs.load_append(spark, scale_dir(scale)).collect()}
    for t in ("worker", "bonus", "title"):
        assert rows[t]["appended_rows"] == appended[t]
        assert rows[t]["row_count"] == stored_counts[t] + appended[t]


def test_rejected_lines_match_simulation(spark, simulated):
    scale, (violations, accepted, _, _, by_batch) = simulated
    broke = defaultdict(set)
    for v in violations:
        broke[(v[0], v[1], v[2])].add(v[4])
    expected = []
    for b, ok in accepted.items():
        if ok:
            continue
        for t in ("worker", "bonus", "title"):
            for r in by_batch[b][t]:
                rules = [x for x in ("not_null", "primary_key", "foreign_key") if x in broke[(t, b, r[1])]]
                expected.append((t, b, r[1], ",".join(rules)))
    assert_same_rows(rows_of(jobs.rejected_batch_lines(spark, scale_dir(scale))), expected, "quarantine")


def test_directory_after_load_keeps_key_rules(spark):
    path = scale_dir("sf0.01")
    loaded = jobs.directory_after_load(spark, path)
    counts = {r["table_name"]: r["row_count"] for r in jobs.load_append(spark, path).collect()}
    workers = loaded.select("worker_id").distinct().count()
    assert workers == counts["worker"]
