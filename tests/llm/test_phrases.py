"""Collocations against a brute-force count over small texts made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from payfold.llm import phrases

COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def brute_force(rows, longest, min_count, cover_percent, top):
    counts, words, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            run = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(run)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(run[i:i + k]) for i in range(len(run) - k + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                   if 100 * a >= cover_percent * f[p[i:i + k]]}
        ranked = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, words[lang], -score)
                  for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(4)
    stock = ["New", "york", "City", "the", "of", "é", "Ä", "a\xa0b", "on", "top"]
    made = [(r.choice(["en", "de", None, "und"]),
             "".join(r.choice(stock) + r.choice([" ", "  ", "\t", " ", ", ", ".\n", "\r"]) for _ in range(r.randint(1, 40))))
            for _ in range(150)]
    return [*made, made[0], ("en", None), ("en", ""), ("en", " \t\n.,"), ("xx", "once only"), ("en", "top of the " * 9000)]


@pytest.mark.parametrize(("longest", "min_count", "cover", "top"), [(3, 10, 50, 2000), (2, 3, 50, 7), (4, 25, 80, 40)])
def test_equals_brute_force(spark, rows, longest, min_count, cover, top):
    docs = spark.createDataFrame([(*x, i) for i, x in enumerate(rows)], "lang string, text string, n long").repartition(5)
    found = phrases.collocations(docs, longest, min_count, cover, top).select(*COLUMNS).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, longest, min_count, cover, top)


def test_counts_that_pass_64_bits_when_multiplied(spark, monkeypatch):
    big = 5_000_000_000
    counted = spark.createDataFrame(
        [("en", "", 9 * big), ("en", "a", 3 * big), ("en", "b", 2 * big), ("en", "a b", big + 1)],
        "lang string, phrase string, n long")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: counted)
    row = phrases.collocations(counted).first()
    assert row["score"] == 1_000_000 * (big + 1) ** 2 // (6 * big * big)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_reports_of_a_shard_come_in_small_batches(monkeypatch):
    monkeypatch.setattr(phrases, "ROWS_AT_ONCE", 100)
    text = " ".join(f"w{i}" for i in range(500))
    batch = pa.record_batch({"lang": ["en"], "text": [text], "tongue": [1]})
    sizes = [b.num_rows for b in phrases._local_reports(3, 0.0)(iter([batch]))]
    assert max(sizes) == 100 and sum(sizes) == 500 + 499 + 498


def test_rare_phrases_reach_spark_packed_and_not_row_by_row(spark, monkeypatch):
    passes, frame = [], type(spark.range(0))
    plain = frame.mapInArrow
    monkeypatch.setattr(frame, "mapInArrow", lambda df, run, *a, **b: passes.append(run) or plain(df, run, *a, **b))
    text = " ".join(f"w{i}" for i in range(5000))
    found = phrases.frequent_phrases(spark.createDataFrame([("en", text)], "lang string, text string"), 3, 1)
    assert found.count() == 5000 + 4999 + 4998 + 1
    batch = pa.record_batch({"lang": ["en"], "text": [text], "tongue": [1]})
    assert sum(b.num_rows for b in passes[0](iter([batch]))) < 100


def test_shards_that_end_by_their_bytes_count_all_phrases(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 10)
    batch = pa.record_batch({"lang": ["en", "de", "en"], "text": ["A  long\tword, a", " ", "a long"], "tongue": [1, 2, 1]})
    monkeypatch.setattr("payfold.llm.words.CHUNK_BYTES", 1)
    everything = type("Everything", (), {"value": np.full(1 << phrases.FILTER_BITS - 3, 255, np.uint8)})
    rows = [tuple(r.values()) for b in phrases._exact_counts(2, everything)(iter([batch])) for r in b.to_pylist()]
    assert sorted(rows) == [("en", "", 2), ("en", "", 4), ("en", "a", 1), ("en", "a", 2), ("en", "a long", 1), ("en", "a long", 1),
                            ("en", "long", 1), ("en", "long", 1), ("en", "long word", 1), ("en", "word", 1)]
