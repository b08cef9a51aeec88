"""Toxicity scores of small texts made up here: neutral words, and a few that only texts
labelled toxic have."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from payfold.llm.toxicity import fit, score, text_terms, toxicity_scores

NEUTRAL = [a + b for a in ("ba", "do", "ki", "lu", "me", "no", "pa") for b in ("ri", "so", "tu", "va", "xe")]
RUDE = ["grobian", "schurkel", "luntrich"]


def texts(seed: int, count: int) -> list[tuple[str, int]]:
    r, made = random.Random(seed), []
    for i in range(count):
        words, toxic = [r.choice(NEUTRAL) for _ in range(r.randint(20, 90))], i % 5 == 0
        for _ in range(3 * toxic):
            words.insert(r.randrange(len(words)), r.choice(RUDE).capitalize() + r.choice(["", "!", ","]))
        made.append((" ".join(words), int(toxic)))
    return made


@pytest.fixture(scope="module")
def tables(spark):
    rows = texts(1, 1500)
    docs = [(i, t, i, "x") for i, (t, _) in enumerate(rows)]
    odd = [(5000, None, 0, None), (5001, "", 0, None), (5002, "\n \t", 0, None), (None, "no id", 0, None),
           (5003, " ".join([NEUTRAL[3]] * 60_000 + RUDE), 0, None), docs[0]]
    labels = [(i, y) for i, (_, y) in enumerate(rows)] + [(None, 1), (7, None), (9999, 1)]
    return (spark.createDataFrame(docs + odd, "doc_id long, text string, score long, terms string"),
            spark.createDataFrame(labels, "doc_id long, toxic int"), rows)


def test_held_out_texts_are_told_apart(tables):
    from zlib import crc32
    docs, labels, truth = tables
    found = {r["doc_id"]: r for r in toxicity_scores(docs, labels).collect()}
    unseen = [i for i in range(len(truth)) if crc32(str(i).encode()) % 5 == 0]
    right = np.mean([found[i]["predicted"] == truth[i][1] for i in unseen])
    assert len(unseen) > 200 and right > 0.98
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_every_row_keeps_its_columns_and_odd_texts_score_low(tables):
    docs, labels, _ = tables
    rows = toxicity_scores(docs, labels).collect()
    assert len(rows) == docs.count()
    found = {r["doc_id"]: r for r in rows}
    assert found[5000]["score"] == found[5001]["score"] == found[5002]["score"] < 0.5
    assert found[0]["terms"] == "x"
    assert found[5003]["predicted"] == 1  # one rude passage at the end of a very long text


def test_without_labels_nothing_is_toxic(tables):
    docs, labels, _ = tables
    assert {r["predicted"] for r in toxicity_scores(docs, labels.limit(0)).collect()} == {0}
    assert toxicity_scores(docs.limit(0), labels).count() == 0


def test_terms_of_a_text_do_not_depend_on_its_neighbours():
    both = np.concatenate([t for t, _ in text_terms(pa.array(["One two, three", None, "four"]))])
    alone = np.concatenate([t for x in ("one two three", "four") for t, _ in text_terms(pa.array([x]))])
    assert both.tolist() == alone.tolist()


def test_weights_agree_with_a_plain_loop():
    """The same rule, weight by weight over a dictionary."""
    from payfold.llm import toxicity as t
    examples = [(x, y) for text, y in texts(3, 120) for x, _ in text_terms(pa.array([text]))]
    model = fit(iter(examples))
    pull, seen, bias = {}, {}, 1 << t.TERM_BITS

    def weight(i):
        z, free = pull.get(i, 0.0), 0.0 if i == bias else t.L1
        return 0.0 if abs(z) <= free else -(z - np.sign(z) * free) * t.ALPHA / (t.BETA + seen[i] ** 0.5)

    for terms, label in examples:
        at = [*terms.tolist(), bias]
        w = [weight(i) for i in at]
        error = 1 / (1 + np.exp(-sum(w))) - label
        for i, old in zip(at, w, strict=True):
            n = seen.get(i, 0.0)
            pull[i] = pull.get(i, 0.0) + error - ((n + error ** 2) ** 0.5 - n ** 0.5) / t.ALPHA * old
            seen[i] = n + error ** 2
    expected = {i: weight(i) for i in pull if i != bias and weight(i)}
    assert set(model.terms.tolist()) == set(expected)
    assert np.allclose(model.weights, [expected[i] for i in model.terms.tolist()])
    assert score(model, pa.array(["grobian schurkel luntrich"]))[0] > 0.5
