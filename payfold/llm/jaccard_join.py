"""Exact similarity join of documents on the Jaccard index of their word n-grams.

Two documents link when their sets of n-grams share at least ``percent`` per cent
of their union. The join finds every link and returns each document's component:

1. Equal sets are one set from here on, however many documents have them.
2. A set of n grams can only link when one of its n - ceil(percent * n) + 1 rarest
   grams occurs in another set. Counting the grams that occur nowhere else drops
   nearly all unrelated sets. Grams travel as packed numbers, and each task sends
   a gram that it saw in several sets once, so a common passage is no hot key.
3. The rest fall into blocks of sets connected by rare grams. Every block (large
   ones as pairs of tiles) is stored as a prefix tree of sorted grams. One walk
   carries the overlap of all sets with the path so far, which sets with equal
   beginnings share, and leaves a subtree when its remaining length cannot lift any
   overlap to the needed size.
4. A block returns a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payfold.llm.components import connected_components
from payfold.llm.words import set_keys, shingle_sets
from payfold.session import broadcast_if_small, cut_lineage

#: Grams that one task counts, and sets that one prefix tree holds.
GRAMS_PER_PART = 2_000_000
SETS_PER_TILE = 2048
#: Documents whose grams a task holds at once.
DOCS_AT_ONCE = 1000


def similar_documents(docs: DataFrame, n: int = 4, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable by links, the document's own
    included. A text with fewer than ``n`` words has one gram, all its words. A
    null, empty or blank text has no gram and links with nothing, not even with
    another such text. Repeated rows are documents with equal texts. Other columns
    are ignored, and an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    members = cut_lineage(docs.mapInArrow(_summaries(n), "doc_id long, n_shingles long, set_key long"))
    sets = cut_lineage(_linkable_sets(docs, members, n, percent))
    links = _block_links(sets, percent)
    roots = connected_components(links)
    classed = (members.join(roots.select(F.col("node").alias("set_key"), "root"), "set_key", "left")
               .withColumn("class", F.coalesce("root", "set_key")))
    lowest = classed.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("lowest"))
    return classed.join(lowest, "class", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("doc_id")).alias("component_id"))


def _summaries(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts = shingle_sets(batch["text"], n)
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_shingles": pa.array(counts.astype(np.int64)),
                                   "set_key": pa.array(set_keys(values, counts))})
    return run


def _packed_grams(n: int, parts: int):
    """Each batch's grams, dealt by hash into ``parts``: grams of one set only, as
    runs of ``counts`` grams after each of ``keys``, and grams of several (``shared``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(lo, DOCS_AT_ONCE) for b in batches for lo in range(0, len(b), DOCS_AT_ONCE)):
            values, counts = shingle_sets(batch["text"], n)
            keys = set_keys(values, counts)
            _, first = np.unique(keys, return_index=True)
            once = np.zeros(len(keys), bool)
            once[first] = True
            values, owner = values[np.repeat(once, counts)], np.repeat(np.flatnonzero(once), counts[once])
            order = np.argsort(values)
            ordered = values[order]
            begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(values) else order
            alone = np.diff(np.append(begins, len(values))) == 1
            single = np.sort(order[begins[alone]])
            shared = ordered[begins[~alone]]
            rows = {"part": [], "keys": [], "counts": [], "grams": [], "shared": []}
            values, owner = values[single], owner[single]
            part, shared_part = values % np.uint64(parts), shared % np.uint64(parts)
            deal, shared_deal = np.argsort(part, kind="stable"), np.argsort(shared_part, kind="stable")
            grams, owner = (values[deal] >> np.uint64(32)).astype(np.uint32), owner[deal]
            marks = (shared[shared_deal] >> np.uint64(32)).astype(np.uint32)
            present = np.union1d(part, shared_part)
            ends = [np.searchsorted(x[d], present, side) for x, d in ((part, deal), (shared_part, shared_deal))
                    for side in ("left", "right")]
            for p, a, b, c, d in zip(present.tolist(), *(e.tolist() for e in ends), strict=True):
                own = owner[a:b]
                cuts = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if b > a else own
                rows["part"].append(p)
                rows["keys"].append(keys[own[cuts]].tobytes())
                rows["counts"].append(np.diff(np.append(cuts, b - a)).astype(np.uint32).tobytes() if b > a else b"")
                rows["grams"].append(grams[a:b].tobytes())
                rows["shared"].append(marks[c:d].tobytes())
            yield pa.record_batch({"part": pa.array(rows["part"], pa.int64()),
                                   **{c: pa.array(rows[c], pa.binary()) for c in ("keys", "counts", "grams", "shared")}})
    return run


def _deal_lone_grams(ranges: int):
    """Count the grams of a part that only one set has, and pack the counts of the
    sets in each of ``ranges``."""
    def run(part: pd.DataFrame) -> pd.DataFrame:
        keys, lone = _lone_grams(part)
        range_of = keys.view(np.uint64) % np.uint64(ranges)
        order = np.argsort(range_of, kind="stable")
        present, begins = np.unique(range_of[order], return_index=True)
        packed = [np.split(x[order], begins[1:]) for x in (keys, lone)] if len(keys) else ([], [])
        return pd.DataFrame({"range": present.astype(np.int64), "keys": [k.tobytes() for k in packed[0]],
                             "lone": [n.tobytes() for n in packed[1]]})
    return run


def _sum_lone_grams(packed: pd.DataFrame) -> pd.DataFrame:
    """(set_key, lone) of one range, over all parts."""
    keys, lone = (np.frombuffer(b"".join(packed[c]), kind) for c, kind in (("keys", np.int64), ("lone", np.uint32)))
    found, at = np.unique(keys, return_inverse=True)
    return pd.DataFrame({"set_key": found, "lone": np.bincount(at, lone, len(found)).astype(np.int64)})


def _lone_grams(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(sets, how many of the part's grams only this set has)."""
    joined = {c: np.frombuffer(b"".join(part[c]), kind) for c, kind in
              (("keys", np.int64), ("counts", np.uint32), ("grams", np.uint32), ("shared", np.uint32))}
    order = np.argsort(joined["grams"])
    grams, keys = joined["grams"][order], np.repeat(joined["keys"], joined["counts"])[order]
    if not len(grams):
        return keys, keys.astype(np.uint32)
    begins = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    low, high = np.minimum.reduceat(keys, begins), np.maximum.reduceat(keys, begins)
    lone = low[(low == high) & ~np.isin(grams[begins], joined["shared"])]
    found, times = np.unique(lone, return_counts=True)
    return found, times.astype(np.uint32)


def _linkable_sets(docs: DataFrame, members: DataFrame, n: int, percent: int) -> DataFrame:
    """(set_key, size, grams) of the sets that can link by the count of their lone grams."""
    spark = docs.sparkSession
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    parts = max(total // GRAMS_PER_PART + 1, 2 * spark.sparkContext.defaultParallelism)
    lone = (docs.select("text").mapInArrow(_packed_grams(n, parts),
                                           "part long, keys binary, counts binary, grams binary, shared binary")
            .groupBy("part").applyInPandas(_deal_lone_grams(parts), "range long, keys binary, lone binary")
            .groupBy("range").applyInPandas(_sum_lone_grams, "set_key long, lone long"))
    sets = (members.where("n_shingles > 0").groupBy("set_key")
            .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size")))
    alive = cut_lineage(
        sets.join(lone, "set_key", "left")
        .where(F.coalesce("lone", F.lit(0)) <= F.col("size") - F.ceil(F.col("size") * percent / 100))
        .select("doc_id", F.col("set_key").alias("wanted")))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts = shingle_sets(batch["text"], n)
            ends = np.concatenate([[0], np.cumsum(counts)])
            rows = pa.record_batch({
                "set_key": pa.array(set_keys(values, counts)), "size": pa.array(counts.astype(np.int64)),
                "grams": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))})
            # A doc_id that occurs with several texts brings them all; only the wanted set stays.
            yield rows.filter(pa.array(rows["set_key"].to_numpy() == batch["wanted"].to_numpy()))

    return (docs.join(broadcast_if_small(alive, row_bytes=16), "doc_id").select("text", "wanted")
            .mapInArrow(grams, "set_key long, size long, grams array<long>").dropDuplicates(["set_key"]))


def _block_links(sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): keys of linked sets, enough of them to connect every component."""
    grams = sets.select("set_key", F.explode("grams").alias("gram"))
    common = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    # Shared grams, rarest first. Lone grams come before them in the order, and use up the prefix.
    ordered = (grams.join(common, "gram").groupBy("set_key")
               .agg(F.sort_array(F.collect_list(F.struct("df", "gram"))).alias("shared")))
    ordered = cut_lineage(ordered.join(sets.select("set_key", "size"), "set_key").withColumn(
        "prefix", F.size("shared") - F.ceil(F.col("size") * percent / 100) + 1).where("prefix > 0")
        .select("set_key", "size", F.col("shared.gram").alias("grams"), F.col("prefix").cast("int").alias("prefix")))
    rare = ordered.select("set_key", F.explode(F.slice("grams", F.lit(1), F.col("prefix"))).alias("gram"))
    hubs = rare.groupBy("gram").agg(F.min("set_key").alias("hub"))
    blocks = connected_components(rare.join(hubs, "gram").select("set_key", "hub").distinct())
    sizes = blocks.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / SETS_PER_TILE).cast("int").alias("tiles")).where(
        F.count(F.lit(1)) > 1)
    own = F.pmod(F.hash("set_key"), F.col("tiles"))
    tiled = (ordered.join(blocks.withColumnRenamed("node", "set_key"), "set_key").join(sizes, "root")
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "set_key", "size", "grams"))

    def links(block: pd.DataFrame) -> pd.DataFrame:
        found = prefix_tree_links([np.asarray(g) for g in block["grams"]], block["size"].to_numpy(), percent)
        keys = block["set_key"].to_numpy()
        linked = np.flatnonzero(found != np.arange(len(found)))
        return pd.DataFrame({"a": keys[linked], "b": keys[found[linked]]})

    return tiled.groupBy("root", "low", "high").applyInPandas(links, "a long, b long")


def prefix_tree_links(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Component of every set (the index of one of its sets) under the links inside a block.

    ``sets`` holds the grams that may occur in other sets; ``sizes`` counts all of
    a set's grams. Sorted by common grams first, the sets are the leaves of a tree
    in which sets with equal beginnings share a path. An entry of the stack is a
    subtree: its range of leaves, its depth and every set's overlap with its path.
    """
    names, inverse, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(names), np.int64)
    rank[np.lexsort((names, -df))] = np.arange(len(names))
    paths = [np.sort(x) for x in np.split(rank[inverse], np.cumsum([len(s) for s in sets])[:-1])]
    order = np.array(sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes()))
    paths, sizes = [paths[i] for i in order], sizes[order].astype(np.int64)
    lengths = np.array([len(p) for p in paths])
    common = np.array([0, *map(_common_length, paths, paths[1:])])  # with the leaf before
    holders = np.repeat(np.arange(len(paths)), lengths)[np.argsort(np.concatenate(paths), kind="stable")]
    ends = np.concatenate([[0], np.cumsum(np.sort(-df) * -1)])

    component = np.arange(len(paths))
    stack = [(0, len(paths), 0, np.zeros(len(paths), np.int64))]
    while stack:
        lo, hi, depth, overlap = stack.pop()
        fork = int(common[lo + 1:hi].min()) if hi - lo > 1 else int(lengths[lo])
        longest, smallest = int(lengths[lo:hi].max()), int(sizes[lo:hi].min())
        needed = -(-percent * (smallest + sizes) // (100 + percent))
        while True:
            possible = overlap + (longest - depth) >= needed
            if hi - lo == 1:
                possible[lo] = False
            if depth == fork or not possible.any():
                break
            step = min(fork, depth + 64)
            run = [holders[ends[r]:ends[r + 1]] for r in paths[lo][depth:step]]
            overlap = overlap + np.bincount(np.concatenate(run), minlength=len(paths))
            depth = step
        if not possible.any():
            continue
        while lo < hi and lengths[lo] == depth:  # sets that end here
            linked = np.flatnonzero(100 * overlap >= percent * (sizes[lo] + sizes - overlap))
            groups = np.unique(component[linked])
            if len(groups) > 1:
                component[np.isin(component, groups)] = groups[0]
            lo += 1
        cuts = [lo, *(lo + 1 + np.flatnonzero(common[lo + 1:hi] == depth)).tolist(), hi]
        stack += [(a, b, depth, overlap) for a, b in zip(cuts, cuts[1:], strict=False) if a < b]
    found = np.empty(len(order), np.int64)
    found[order] = order[component]
    return found


def _common_length(a: np.ndarray, b: np.ndarray) -> int:
    m = min(len(a), len(b))
    differ = np.flatnonzero(a[:m] != b[:m])
    return int(differ[0]) if len(differ) else m
