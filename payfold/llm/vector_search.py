"""Exact top-k search by integer inner product, one term after another.

A term is a dimension, and its postings are the candidates' weights in it. Queries
and candidates meet in blocks: each query of a block adds its weight times the
postings of its non-zero terms into a dense array of scores, the best k of the block
are selected by partition, and the blocks' lists are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payfold.llm.near_vectors import usable
from payfold.session import cut_lineage

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 16384
#: Queries whose score arrays are filled together: they then stay near the CPU.
ROWS_AT_ONCE = 32
#: Below every score: the query's own row.
_OWN = -2**62


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best candidates of every query.

    ``vectors`` has vec_id and embedding; each component x counts as floor(scale * x).
    Queries are the rows where ``is_query`` holds, candidates all rows with another
    vec_id. Equal scores rank by vec_id. With fewer than ``k`` candidates a query
    gets them all. Vectors that are null or hold a null or non-finite component
    take no part. Missing components of shorter vectors count as 0. Of rows that
    repeat a vec_id only the smallest vector counts.
    """
    terms = cut_lineage(
        vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        .select("vec_id", is_query.alias("is_query"),
                F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("weights")))
    total, asking = terms.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    blocks, query_blocks = -(-total // CANDIDATE_BLOCK) or 1, -(-asking // QUERY_BLOCK) or 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    queries = terms.where("is_query").select(block(query_blocks).alias("q"), every(blocks).alias("c"), "vec_id", "weights")
    candidates = terms.select(every(query_blocks).alias("q"), block(blocks).alias("c"), "vec_id", "weights")

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        return best_of_block(asked, stored.sort_values("vec_id"), k)

    found = queries.groupBy("q", "c").cogroup(candidates.groupBy("q", "c")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _columns(rows: pd.Series, width: int) -> np.ndarray:
    """Postings: one array for each term, zero where a row lacks it."""
    weights = np.zeros((len(rows), width), np.int64)
    for row, values in zip(weights, rows, strict=True):
        row[:len(values)] = values
    return weights.T


def best_of_block(asked: pd.DataFrame, stored: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best of ``stored`` (sorted by vec_id) for each query in ``asked``."""
    width = max([1, *asked["weights"].map(len), *stored["weights"].map(len)])
    postings, queries = _columns(stored["weights"], width), _columns(asked["weights"], width).T
    ids, own = stored["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
    k = min(k, len(ids))
    if not k or not len(own):
        return pd.DataFrame({"query_id": own[:0], "vec_id": own[:0], "score": own[:0]})
    if int(abs(postings).max()) * int(abs(queries).max()) * width < 2**31:
        postings, queries = postings.astype(np.int32), queries.astype(np.int32)
    found = []
    for lo in range(0, len(own), ROWS_AT_ONCE):
        part = queries[lo:lo + ROWS_AT_ONCE]
        scores = np.zeros((len(part), len(ids)), part.dtype)
        for weights, into in zip(part, scores, strict=True):
            for term in np.flatnonzero(weights):
                into += weights[term] * postings[term]
        # Position breaks ties, so every key is different and the selection is exact.
        keys = scores.astype(np.int64) * len(ids) - np.arange(len(ids))
        at = np.searchsorted(ids, own[lo:lo + ROWS_AT_ONCE])
        mine = np.flatnonzero((at < len(ids)) & (ids[np.minimum(at, len(ids) - 1)] == own[lo:lo + ROWS_AT_ONCE]))
        keys[mine, at[mine]] = _OWN
        best = np.argpartition(-keys, k - 1, axis=1)[:, :k] if k < len(ids) else np.tile(np.arange(len(ids)), (len(part), 1))
        row = np.repeat(np.arange(len(part)), best.shape[1])
        best = best.ravel()
        valid = keys[row, best] != _OWN
        row, best = row[valid], best[valid]
        found.append(pd.DataFrame({"query_id": own[lo + row], "vec_id": ids[best], "score": scores[row, best].astype(np.int64)}))
    return pd.concat(found)
