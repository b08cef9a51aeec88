"""Quality scores by nearest-neighbour voting in a latent semantic space.

Every text becomes a vector of term weights. A term is a word's shape (``Aa.`` for
``House.``, ``9`` for ``1984``, ``a$`` for ``cash$$$``), two shapes in a row, or a
word that repeats the one before, so a score follows how a text is written in any
language and not which words it uses.
The leading singular vectors of the labelled texts span the latent space. A text's
score is the mean label of its nearest labelled texts, weighted by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payfold.llm.words import mix, text_chunks, word_hashes

TERMS = 1 << 12
DIMENSIONS = 48
NEIGHBOURS = 25
#: Bounds what the driver gathers (4000 * 4096 weights, 65 MB) and the model that
#: it broadcasts (4000 * 48 + 4096 * 48 numbers, under 3 MB).
LABELLED_TEXTS = 4000


class NeighbourModel(NamedTuple):
    term_weight: np.ndarray   # rarity of each term
    projection: np.ndarray    # terms to latent dimensions
    vectors: np.ndarray       # labelled texts, of length 1
    labels: np.ndarray
    prior: float              # mean label: the score of texts that resemble none


def _shapes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text with each letter and digit as its class and repeats dropped."""
    kinds = data.copy()
    kinds[((data >= 97) & (data <= 122)) | (data >= 128)] = 97
    kinds[(data >= 65) & (data <= 90)] = 35  # apart from "a" also where words are lower-cased
    kinds[(data >= 48) & (data <= 57)] = 48
    kinds[data == 35] = 36
    keep = np.append(True, kinds[1:] != kinds[:-1])[:len(kinds)]
    keep[offsets[:-1][np.diff(offsets) > 0]] = True
    return kinds[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def term_weights(texts: pa.Array) -> np.ndarray:
    """One row of damped term counts for each text, a column for each hashed term."""
    rows = np.zeros((len(texts), TERMS), np.float32)
    for lo, data, offsets in text_chunks(texts):
        words, _, first = word_hashes(*_shapes(data, offsets))
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        pairs = mix(words[:-1] * np.uint64(3) + words[1:])
        spelled, _, _ = word_hashes(data, offsets)
        pairs[spelled[1:] == spelled[:-1]] = 1
        inside = owner[1:] == owner[:-1]
        cells = np.concatenate([owner * TERMS + (words % np.uint64(TERMS)).astype(np.int64),
                                owner[1:][inside] * TERMS + (pairs[inside] % np.uint64(TERMS)).astype(np.int64)])
        size = (len(offsets) - 1) * TERMS
        rows[lo:lo + len(offsets) - 1] = np.bincount(cells, minlength=size).reshape(-1, TERMS)
    share = rows / np.maximum(rows.sum(1, keepdims=True), 1)
    return np.sqrt(share)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def fit(weights: np.ndarray, labels: np.ndarray, seed: int = 7) -> NeighbourModel:
    """A model of texts given by their ``term_weights``, which are scaled in place,
    with ``labels`` of 0 or 1."""
    rarity = np.log((1 + len(weights)) / (1 + (weights > 0).sum(0))).astype(np.float32) + 1
    scaled = np.multiply(weights, rarity, out=weights)
    # Randomised range finder: two power passes give the leading singular vectors.
    basis = np.random.default_rng(seed).standard_normal((TERMS, DIMENSIONS + 16)).astype(np.float32)
    for _ in range(3):
        basis, _ = np.linalg.qr(scaled.T @ (scaled @ basis))
    _, _, turn = np.linalg.svd(scaled @ basis, full_matrices=False)
    projection = (basis @ turn.T[:, :DIMENSIONS]).astype(np.float32)
    return NeighbourModel(rarity, projection, _unit(scaled @ projection), labels.astype(np.float32),
                          float(labels.mean()) if len(labels) else 0.5)


def score(model: NeighbourModel, texts: pa.Array) -> np.ndarray:
    """Scores from 0 to 1 of all texts, by exact cosines with every labelled text."""
    found = np.full(len(texts), model.prior)
    k = min(NEIGHBOURS, len(model.labels))
    for lo in range(0, len(texts), 512):
        vectors = _unit((term_weights(texts[lo:lo + 512]) * model.term_weight) @ model.projection)
        cosine = vectors @ model.vectors.T
        if not k:
            continue
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, near, 1), 0).astype(np.float64) ** 4
        total = weight.sum(1)
        votes = (weight * model.labels[near]).sum(1) / np.maximum(total, 1e-12)
        found[lo:lo + 512] = np.where(total > 1e-6, votes, model.prior)
    return np.clip(found, 0, 1)


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> NeighbourModel:
    """A model of ``labels.quality`` from at most ``LABELLED_TEXTS`` documents that
    are not held out, taken by hash of doc_id. Rows with a null label or id don't count."""
    known = (labels.where("quality in (0, 1) and doc_id is not null").where(~held_out())
             .groupBy("doc_id").agg(F.max("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_TEXTS))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = term_weights(batch["text"])
            terms = [np.flatnonzero(r) for r in rows]
            yield pa.record_batch({"doc_id": batch["doc_id"], "quality": batch["quality"],
                                   "terms": pa.array([t.astype(np.uint16).tobytes() for t in terms], pa.binary()),
                                   "weights": pa.array([r[t].tobytes() for r, t in zip(rows, terms, strict=True)], pa.binary())})

    rows = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
            .mapInArrow(weigh, "doc_id long, quality int, terms binary, weights binary")
            .orderBy("doc_id", "terms", "weights").toArrow())
    weights = np.zeros((len(rows), TERMS), np.float32)
    for row, terms, values in zip(weights, rows["terms"].to_pylist(), rows["weights"].to_pylist(), strict=True):
        row[np.frombuffer(terms, np.uint16)] = np.frombuffer(values, np.float32)
    return fit(weights, rows["quality"].to_numpy())


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: better) and ``predicted`` (0 or 1).

    All other columns pass through; columns named like the two new ones are replaced. Null and empty texts get the score
    of an empty text: with nothing to compare, the mean label. Without any usable
    label every score is 0.5.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_on_labels(docs, labels))
    packed = docs.drop("score", "predicted")
    packed = packed.select(F.struct(*packed.columns).alias("_row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"_row": batch["_row"], "score": pa.array(score(model.value, batch["_row"].field("text")), pa.float64())})

    scored = packed.mapInArrow(run, f"_row {packed.schema['_row'].dataType.simpleString()}, score double")
    return scored.select("_row.*", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
