"""Toxicity scores by logistic regression over hashed words and word pairs.

The terms of a text are its words, their beginnings (so inflected forms of a word
share what is known about it), pairs of neighbouring words and pairs with one or two
words between. Weights are learnt online by FTRL-proximal: each term has its own
learning rate, and an L1 penalty keeps most weights at exactly zero, so the model that
travels to the tasks is a short table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payfold.llm.quality import held_out
from payfold.llm.words import distinct_sets, mix, text_chunks, word_hashes

#: Terms share 2 ** 20 weights, so the model has 12 MB at most; few of them are not zero.
TERM_BITS = 20
#: Bytes of a word that its beginning keeps.
BEGINNING = 7
#: Words between the two of a pair, at most.
MOST_SKIPPED = 2
#: Texts that the model learns from, at most; each is read whole, once.
LABELLED_TEXTS = 20_000
#: Strength of the learning rate, its smoothing, and the L1 penalty.
ALPHA, BETA, L1 = 1.0, 1.0, 3.0
#: Every byte that is no letter or digit, as white space: "Fool!" counts as "fool".
_BLANKS = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


class TermWeights(NamedTuple):
    terms: np.ndarray    # sorted numbers of the terms with a weight
    weights: np.ndarray
    bias: float


def _beginnings(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash of the first ``BEGINNING`` bytes of every word."""
    blank = np.flatnonzero(data == 32)
    last = np.searchsorted(blank, np.arange(len(data)), "right")
    begin = np.concatenate([[0], blank + 1])[last]
    begin = np.maximum(begin, np.repeat(offsets[:-1], np.diff(offsets)))
    keep = np.arange(len(data)) - begin < BEGINNING
    keep[blank] = True
    return word_hashes(data[keep], np.concatenate([[0], np.cumsum(keep)])[offsets])[0]


def text_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of texts: (distinct term numbers text by text, how many each text has)."""
    for _, data, offsets in text_chunks(texts):
        data = _BLANKS[data]
        words, _, first = word_hashes(data, offsets)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        terms, owners = [words, mix(_beginnings(data, offsets) + np.uint64(1))], [owner, owner]
        for gap in range(1, MOST_SKIPPED + 2):
            inside = owner[gap:] == owner[:-gap]
            terms.append(mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[inside])
            owners.append(owner[gap:][inside])
        terms, owner = np.concatenate(terms) >> np.uint64(64 - TERM_BITS), np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        yield distinct_sets(terms[order].astype(np.int32), np.bincount(owner, minlength=len(offsets) - 1))


def fit(examples: Iterable[tuple[np.ndarray, int]]) -> TermWeights:
    """Learn from (distinct terms of a text, its label of 0 or 1), one text after the other.

    Nothing is kept of a text but its effect on the weights. Without any example the
    model finds nothing toxic.
    """
    size = 1 << TERM_BITS
    # The last entry belongs to the bias, which every text has and no penalty shrinks.
    pull, seen = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        beyond = np.maximum(np.abs(pull[at]) - np.where(at == size, 0.0, L1), 0)
        return -np.sign(pull[at]) * beyond * ALPHA / (BETA + np.sqrt(seen[at]))

    for terms, label in examples:
        at = np.append(terms, size)
        w = weights(at)
        error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        pull[at] += error - (np.sqrt(seen[at] + error * error) - np.sqrt(seen[at])) / ALPHA * w
        seen[at] += error * error
    used = np.flatnonzero(np.abs(pull[:size]) > L1).astype(np.int32)
    return TermWeights(used, weights(used), float(weights(np.array([size]))[0]) if seen[size] else -35.0)


def score(model: TermWeights, texts: pa.Array) -> np.ndarray:
    """Chance from 0 to 1 that each text is toxic."""
    sums = [np.zeros(0)]
    for terms, counts in text_terms(texts):
        at = np.minimum(np.searchsorted(model.terms, terms), max(len(model.terms) - 1, 0))
        known = model.terms[at] == terms if len(model.terms) else np.zeros(len(terms), bool)
        owner = np.repeat(np.arange(len(counts)), counts)[known]
        sums.append(np.bincount(owner, model.weights[at[known]], minlength=len(counts)))
    return 1 / (1 + np.exp(-np.clip(np.concatenate(sums) + model.bias, -35, 35)))


def _labelled_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for terms, counts in text_terms(batch["text"]):
            part = batch.slice(at, len(counts))
            ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            yield pa.record_batch({"doc_id": part["doc_id"], "toxic": part["toxic"],
                                   "terms": pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32()))})
            at += len(counts)


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weights as rows; the bias has the term -1."""
    model = fit((terms.values.to_numpy(), label) for batch in batches
                for terms, label in zip(batch["terms"], batch["toxic"].to_pylist(), strict=True))
    yield pa.record_batch({"term": pa.array(np.append(np.int32(-1), model.terms), pa.int32()),
                           "weight": pa.array(np.append(model.bias, model.weights), pa.float64())})


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> TermWeights:
    """A model of ``labels.toxic`` from at most ``LABELLED_TEXTS`` documents that are not
    held out, taken and ordered by hash of doc_id. Rows with a null label or id don't count.

    Terms are found where the texts are; one task learns from them as they pass by, and
    the driver receives the weights that are not zero.
    """
    known = (labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out())
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_TEXTS))
    rows = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "text", "toxic")
            .mapInArrow(_labelled_terms, "doc_id long, toxic int, terms array<int>")
            .repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "terms")
            .mapInArrow(_learn, "term int, weight double").orderBy("term").toArrow())
    terms, weights = rows["term"].to_numpy(), rows["weight"].to_numpy()
    return TermWeights(terms[1:], weights[1:], float(weights[0]) if len(weights) else -35.0)


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (0 or 1).

    All other columns and repeated rows pass through; columns named like the two new ones
    are replaced. Null and empty texts get the score of a text without any known term.
    Without any usable label every score is close to 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_on_labels(docs, labels))
    packed = docs.drop("score", "predicted")
    packed = packed.select(F.struct(*packed.columns).alias("_row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"_row": batch["_row"], "score": score(model.value, batch["_row"].field("text"))})

    scored = packed.mapInArrow(run, f"_row {packed.schema['_row'].dataType.simpleString()}, score double")
    return scored.select("_row.*", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
