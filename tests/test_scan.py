"""carry_forward against a brute-force per-key scan, with one hot key holding
most rows spread over many slices, NULL values and ties in the slice column."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from payfold.operators.scan import carry_forward


def brute(rows, inclusive, reverse):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, items in by_key.items():
        items.sort(key=lambda r: (r[1], r[2]), reverse=reverse)
        last = None
        for r in items:
            if inclusive and r[3] is not None:
                last = r[3]
            out[r[2]] = last
            if not inclusive and r[3] is not None:
                last = r[3]
    return out


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("reverse", [False, True])
def test_carry_forward_matches_brute_force(spark, inclusive, reverse):
    rng = random.Random(7)
    start = datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        key = 1 if rng.random() < 0.6 else rng.randint(2, 40)
        ts = start + timedelta(hours=rng.randint(0, 24 * 20))
        value = rng.choice([None, None, rng.randint(0, 1000)])
        rows.append((key, ts, i, value))
    df = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz, id bigint, v bigint")
    got = carry_forward(df, ["k"], F.unix_date(F.to_date("ts")), ["ts", "id"], ["v"],
                        inclusive=inclusive, reverse=reverse)
    result = {r["id"]: r["carried_v"] for r in got.collect()}
    assert result == brute(rows, inclusive, reverse)
