"""Near-duplicate vectors: links at a cosine threshold, and their components.

Vectors are turned so that their principal directions come first. A pair's product
is summed over the leading dimensions, and the norms of what is left of both vectors
bound the rest: most pairs stop there, as their cosine can no longer reach the
threshold. Vectors are sorted into tiles by the first coordinate, and tiles that lie
too far apart on it never meet. Equal vectors are compared once, and a pair of tiles
returns link counts and a spanning forest, so large groups cost no pair rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payfold.llm.components import connected_components
from payfold.session import cut_lineage

TILE = 8192
BLOCK = 1024
#: Dimensions summed before each look at the bound.
STEPS = (16, 32)
#: Allowance for rounding in the bounds; the final comparison has none.
SLACK = 1e-9


def usable(vector: str) -> Column:
    """True for vectors with finite components only."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _matrix(vectors: pa.Array | pd.Series, width: int) -> np.ndarray:
    """One row of length 1 for each vector, zero-padded to ``width``."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors, strict=True):
        row[:len(vector)] = vector
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _principal_directions(vectors: DataFrame, width: int) -> np.ndarray:
    """Columns by falling variance, from the sums of products over all vectors."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch["vector"].to_numpy(zero_copy_only=False), width)
            total += rows.T @ rows
        yield pa.record_batch({"cell": pa.array(np.arange(width * width)), "product": pa.array(total.ravel())})

    total = np.zeros(width * width)
    for cell, product in (vectors.select("vector").mapInArrow(products, "cell long, product double")
                          .groupBy("cell").agg(F.sum("product")).collect()):
        total[cell] = product
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


def _close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows whose cosine is at least ``threshold``."""
    done, product, left = 0, 0.0, None
    for step in (*STEPS, a.shape[1]):
        step = min(step, a.shape[1])
        if left is None:
            product = product + a[:, done:step] @ b[:, done:step].T
        else:
            product = product + np.einsum("ij,ij->i", a[left[0], done:step], b[left[1], done:step])
        done = step
        rest = [np.sqrt((x[:, done:] ** 2).sum(1)) for x in (a, b)]
        bound = np.outer(*rest) if left is None else rest[0][left[0]] * rest[1][left[1]]
        able = product + bound >= threshold - SLACK
        if left is not None:
            left, product = (left[0][able], left[1][able]), product[able]
        elif able.mean() < 0.1 or done == a.shape[1]:
            left = np.nonzero(able)
            product = product[left]
    exact = np.einsum("ij,ij->i", a[left[0]], b[left[1]]) >= threshold
    return left[0][exact], left[1][exact]


def _merge(component: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``component`` (each row's smallest known member) after linking rows a and b."""
    while True:
        low, high = np.minimum(component[a], component[b]), np.maximum(component[a], component[b])
        differ = low != high
        if not differ.any():
            return component
        a, b = a[differ], b[differ]
        np.minimum.at(component, high[differ], low[differ])
        while (component != component[component]).any():
            component = component[component]


def near_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other vectors at cosine ``threshold`` or more,
    ``component_id`` is the smallest vec_id reachable by links, and ``kept`` marks the
    vector that bears it. Vectors that are null, zero or empty or hold a null or
    non-finite component link with nothing. Shorter vectors are padded with zeros.
    Repeated rows of one vec_id count as one vector and all get its result.
    """
    rows = vectors.select("vec_id", "embedding").withColumn(
        "able", usable("embedding") & F.exists("embedding", lambda x: x != 0)).withColumn(
        "key", F.when(F.col("able"), F.struct(F.xxhash64("embedding").alias("a"), F.hash("embedding").alias("b"))))
    distinct = cut_lineage(
        rows.where("able").groupBy("key", "vec_id").agg(F.first("embedding").alias("vector"))
        .groupBy("key").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"),
                            F.first("vector").cast("array<double>").alias("vector")))
    width, count = distinct.agg(F.coalesce(F.max(F.size("vector")), F.lit(1)), F.count(F.lit(1))).first()
    turn = _principal_directions(distinct, width)
    links = cut_lineage(_tile_links(distinct, turn, -(-count // TILE), threshold))
    roots = connected_components(links.where("id <> linked").select("id", "linked"))
    known = (distinct.select("key", "id", "copies")
             .join(links.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
             .join(roots.withColumnRenamed("node", "id"), "id", "left")
             .withColumn("class", F.coalesce("root", "id")))
    lowest = known.groupBy("class").agg(F.min("id").alias("lowest"))
    known = known.join(lowest, "class").select(
        "key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "lowest")
    component = F.coalesce("lowest", "vec_id")
    return rows.select("vec_id", "key").join(known, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))


def _tile_links(distinct: DataFrame, turn: np.ndarray, tiles: int, threshold: float) -> DataFrame:
    """(id, n, linked): links of each vector in a pair of tiles, copies counted, and
    the smallest member of its component there."""
    width = len(turn)

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _matrix(batch["vector"].to_numpy(zero_copy_only=False), width) @ turn[:, 0]
            yield pa.record_batch({"id": batch["id"], "copies": batch["copies"], "vector": batch["vector"],
                                   "at": pa.array(at, pa.float64())})

    placed = cut_lineage(distinct.select("id", "copies", "vector").mapInArrow(
        leading, "id long, copies long, vector array<double>, at double"))
    cuts = np.unique(placed.approxQuantile("at", [i / tiles for i in range(1, tiles)], 0.1 / tiles)) if tiles > 1 else np.zeros(0)
    # Unit vectors at this cosine are at most so far apart, also on one coordinate.
    reach = np.sqrt(max(2 - 2 * threshold, 0)) + SLACK

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lows, highs = np.append(-np.inf, cuts), np.append(cuts, np.inf)
        for batch in batches:
            own = np.searchsorted(cuts, batch["at"].to_numpy(), "right")
            for tile in range(len(lows)):
                near = np.flatnonzero((lows[own] - highs[tile] <= reach) & (lows[tile] - highs[own] <= reach))
                rows = batch.take(pa.array(near))
                yield pa.record_batch({
                    "low": pa.array(np.minimum(own[near], tile)), "high": pa.array(np.maximum(own[near], tile)),
                    "own": pa.array(own[near]), "id": rows["id"], "copies": rows["copies"], "vector": rows["vector"]})

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        low, high = int(pair["low"].iloc[0]), int(pair["high"].iloc[0])
        pair = pair.sort_values("id", ignore_index=True)
        ids, copies, own = (pair[c].to_numpy() for c in ("id", "copies", "own"))
        rows = _matrix(pair["vector"], width) @ turn
        left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
        n, component = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for i in range(0, len(left), BLOCK):
            for j in range(i if low == high else 0, len(right), BLOCK):
                block = left[i:i + BLOCK], right[j:j + BLOCK]
                a, b = _close_pairs(rows[block[0]], rows[block[1]], threshold)
                a, b = block[0][a], block[1][b]
                if low == high and i == j:
                    a, b = a[a < b], b[a < b]
                n += np.bincount(a, copies[b], len(ids)).astype(np.int64) + np.bincount(b, copies[a], len(ids)).astype(np.int64)
                component = _merge(component, a, b)
        linked = np.flatnonzero(n)
        return pd.DataFrame({"id": ids[linked], "n": n[linked], "linked": ids[component[linked]]})

    return (placed.mapInArrow(deal, "low long, high long, own long, id long, copies long, vector array<double>")
            .groupBy("low", "high").applyInPandas(compare, "id long, n long, linked long"))
