"""Mixing text sources to target weights.

Each source is dealt into blocks of whole documents by hash. A source that must
give more words than it has repeats all its blocks, then adds a part of them.
The exact block quotas of all sources are split among the output shards by a tree
of multivariate hypergeometric draws: every node halves its shards and draws the
left half's blocks without replacement. So each shard gets a random sample of the
mix, and the shares over all shards are exact. Inside a shard, documents are in
random order. Draws depend on the seed and the documents only, so reruns agree.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payfold.session import cut_lineage

#: No document is taken more often than this.
MOST_REPEATS = 3
BLOCKS = 256


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixing_targets(sizes: list[int], weights: list[float], most: float = MOST_REPEATS) -> list[float]:
    """Words to take of each source: the total of ``sizes`` shared by ``weights``.
    A source gives at most ``most`` times its size; what exceeds that is shared
    again among the others by weight until no source is above."""
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        whole = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / whole > most * sizes[i]}
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else left * weights[i] / whole
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) in each shard (rows), as even in number as possible."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    size = int(quotas.sum()) * left // shards
    drawn, open_blocks, need = np.zeros_like(quotas), int(quotas.sum()), size
    for i, n in enumerate(quotas.tolist()):  # marginals of the multivariate draw, one source after another
        drawn[i] = random.hypergeometric(n, open_blocks - n, need) if need and n else 0
        open_blocks, need = open_blocks - n, need - int(drawn[i])
    return np.vstack([split_quotas(drawn, left, random), split_quotas(quotas - drawn, shards - left, random)])


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), shards: int = 8, seed: int = 11) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken, places, mark) for every row.

    Sources, ordered by code point with null last, get ``weights`` in turn. ``taken``
    is the document's words in the mix, repeats counted; ``places`` has a shard and
    a sort key for each time it is taken, and ``mark`` is a hash of id and text. Documents without words have size 0 and
    are in no shard. Repeated rows are documents of their own. Null texts are empty.
    An empty table gives an empty result. The driver sees one row for each source
    and for each of its ``BLOCKS`` blocks, never documents.
    """
    sized = cut_lineage(docs.select("doc_id", "source", word_count().alias("size"), F.xxhash64("doc_id", "text").alias("mark"))
                        .withColumn("block", F.pmod(F.xxhash64("mark", F.lit(seed)), F.lit(BLOCKS)).cast("int")))
    sums = sized.groupBy("source", "block").agg(F.sum("size").alias("words")).collect()
    names = sorted({r["source"] for r in sums}, key=lambda s: (s is None, s or ""))
    words = np.zeros((len(names), BLOCKS), np.int64)
    for r in sums:
        words[names.index(r["source"]), r["block"]] = r["words"]
    totals = words.sum(1)
    targets = mixing_targets(totals.tolist(), [weights[i % len(weights)] for i in range(len(names))])

    random = np.random.default_rng(seed)
    turns, cuts = [], []  # the blocks that each source gives, one after another
    for own, total, target in zip(words, totals.tolist(), targets, strict=True):
        passes, rest = divmod(target, total) if total else (0, 0.0)
        last, cut = [], None
        for block in random.permutation(BLOCKS).tolist() if rest else []:
            if own[block] <= rest:
                last.append(block)
                rest -= int(own[block])
            elif cut is None:
                cut = block
        turns.append([b for _ in range(int(passes)) for b in random.permutation(BLOCKS).tolist()] + last)
        cuts.append((cut, rest))
    quotas = np.array([len(t) + (cut is not None) for t, (cut, _) in zip(turns, cuts, strict=True)], np.int64)
    dealt = split_quotas(quotas, shards, random)

    rows = []
    for i, name in enumerate(names):
        places = random.permutation(np.repeat(np.arange(shards), dealt[:, i])).tolist()
        whole = [[] for _ in range(BLOCKS)]
        for place, block in zip(places, turns[i], strict=False):
            whole[block].append(place)
        cut, rest = cuts[i]
        rows += [(name, block, int(totals[i]), targets[i], whole[block], *((places[-1], rest) if block == cut else (None, None)))
                 for block in range(BLOCKS)]
    plan = docs.sparkSession.createDataFrame(
        rows, "source string, block int, source_size long, target double, whole array<int>, partial int, rest double")

    # One block of each source is taken in part: its documents in hash order while they fit.
    partial = (sized.join(plan.where("partial is not null"), _same_block(sized, plan))
               .select("mark", "doc_id", sized["source"], sized["block"], "size", "rest"))
    before = F.sum("size").over(Window.partitionBy("source", "block").orderBy("mark", "doc_id"))
    fits = (partial.withColumn("upto", before).where("upto - size / 2 <= rest").select("mark").distinct()
            .withColumn("fits", F.lit(True)))
    joined = (sized.join(plan, _same_block(sized, plan)).drop(plan["source"]).drop(plan["block"])
              .join(fits, "mark", "left"))
    shards_of = F.when(F.col("size") > 0, F.when(F.col("fits") & F.col("partial").isNotNull(), F.concat("whole", F.array("partial")))
                       .otherwise(F.col("whole"))).otherwise(F.array().cast("array<int>"))
    return joined.withColumn("shards", shards_of).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"),
        F.transform("shards", lambda s, i: F.struct(s.alias("shard"), F.xxhash64("mark", i, F.lit(seed)).alias("order")))
        .alias("places"), "mark")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), shards: int = 8, seed: int = 11) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with ``shard`` and
    ``shard_order``, by which a writer sorts each shard. Equal rows are taken alike."""
    docs = docs.drop("shard", "shard_order").withColumn("_mark", F.xxhash64("doc_id", "text"))
    places = (mix_sources(docs, weights, shards, seed).where(F.size("places") > 0)
              .select(F.col("doc_id").alias("_doc_id"), F.col("mark").alias("_mark"), "places").dropDuplicates(["_doc_id", "_mark"]))
    same = (docs["_mark"] == places["_mark"]) & docs["doc_id"].eqNullSafe(places["_doc_id"])
    return (docs.join(places, same).select(*(docs[c] for c in docs.columns if c != "_mark"), F.explode("places").alias("_place"))
            .withColumns({"shard": F.col("_place.shard"), "shard_order": F.col("_place.order")}).drop("_place"))


def _same_block(docs: DataFrame, plan: DataFrame) -> Column:
    return docs["source"].eqNullSafe(plan["source"]) & (docs["block"] == plan["block"])
