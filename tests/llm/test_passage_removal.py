"""Which words the removal of repeated passages takes, over texts made up here."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from payfold.llm import passages
from payfold.llm.passages import drop_repeated_passages

WORDS = [a + b + c for a in "bdfklmnprst" for b in "aeiou" for c in ("n", "ri", "so", "tu", "va")]


def sentences(seed: int, count: int, words: int) -> list[str]:
    r = random.Random(seed)
    return [" ".join(r.choices(WORDS, k=words)) + "." for _ in range(count)]


@pytest.fixture(scope="module")
def removed(spark):
    common = sentences(1, 2, 24)
    short = [line.rstrip(".") for line in sentences(2, 200, 3)]
    passage = " ".join(sentences(3, 6, 12))
    edited = passage.split()
    edited[40] = "changed"
    texts = [
        "\n".join(common), "\n".join([common[0], *short, common[1]]),          # 1: unique verse between common lines
        passage, f"{sentences(4, 1, 30)[0]}\n{passage}\n{sentences(5, 1, 30)[0]}",  # 3: a passage pasted into a text
        " ".join(edited),                                                     # 4: a near copy
        " ".join(sentences(6, 9, 11)),                                        # 5: nothing in common
        f"{common[0]}\nAnd so on\n{common[1]}",                               # 6: few words between two common lines
    ]
    rows = drop_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return texts, {r["doc_id"]: r for r in rows}


def test_unique_short_lines_between_common_lines_stay(removed):
    texts, rows = removed
    assert rows[1]["text"].split() == " ".join(texts[1].split("\n")[1:-1]).split()
    assert rows[1]["removed_words"] == 48


def test_passages_and_near_copies_go(removed):
    texts, rows = removed
    lines = texts[3].split("\n")
    assert rows[3]["text"].split() == f"{lines[0]} {lines[2]}".split() and rows[3]["kept_in"] == [2]
    assert rows[4]["text"] == "" and rows[6]["text"] == ""


def test_texts_without_repeats_stay_as_they_are(removed):
    texts, rows = removed
    for i in (0, 2, 5):
        assert rows[i]["text"] == texts[i] and rows[i]["removed_words"] == 0


def test_many_texts_are_hashed_at_once(monkeypatch):
    calls, plain = [], passages.word_hashes
    monkeypatch.setattr(passages, "word_hashes", lambda *a: calls.append(1) or plain(*a))
    texts = [" ".join(sentences(i, 3, 12)) for i in range(200)]
    n = len(texts)
    batch = pa.record_batch({"text": texts, "key": [[2]] * n, "keeper": [[0]] * n, "around": pa.array([[None]] * n, pa.list_(pa.binary())),
                             "_rest": [{"doc_id": i} for i in range(n)]})
    rows = [r for b in passages._cut_passages(20)(iter([batch])) for r in b.to_pylist()]
    assert [(r["text"], r["removed_words"], r["kept_in"]) for r in rows] == [(t, 0, []) for t in texts]
    assert len(calls) == 1


def test_texts_with_one_id_and_blank_ones_beside_copies(spark):
    passage = " ".join(sentences(7, 4, 12))
    own = sentences(8, 1, 30)[0]
    rows = [(1, passage), (2, f"  {passage}"), (2, " \n"), (2, ""), (2, None), (2, f" {own}\n{passage} "), (3, own)]
    found = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r["doc_id"], r["text"] or "", r["removed_words"], r["kept_in"]) for r in found) == sorted([
        (1, passage, 0, []), (2, "", 48, [1]), (2, " \n", 0, []), (2, "", 0, []), (2, "", 0, []), (2, f" {own}\n", 48, [1]),
        (3, "", 30, [2])])
