"""Dealing documents into shards of nearly equal bytes, equal texts together.

Groups of equal texts, in the order of their hash, are atomic. The smallest feasible
shard capacity comes from a binary search that fills shards greedily and counts them;
the shards are then cut at that capacity. The search runs on sums over ranges of the
hash, a few thousand numbers however large the corpus, and asks Spark for finer sums
only where a cut can fall. Everything that touches rows is a DataFrame expression.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payfold.session import cut_lineage

#: Bits of the hash that each finer level of sums adds.
LEVEL_BITS = 12
ROWS_PER_SLOT_RANGE = 50_000


class Span(NamedTuple):
    """Groups whose hash begins with ``prefix``: a range that a cut may divide
    further unless it is a single group."""
    prefix: int
    shift: int
    size: int
    groups: int

    @property
    def low(self) -> int:
        return self.prefix << self.shift


def _parts(ends: list[int], whole: list[bool] | None, capacity: int, most: int) -> list[int] | None:
    """Greedy shard ends, or ``None`` if ``most`` shards don't hold everything.
    Spans that aren't ``whole`` count as divisible anywhere; without it, none does."""
    at, found = 0, []
    while at < ends[-1]:
        i = bisect_right(ends, at + capacity)
        stop = ends[i - 1] if i else 0
        if whole and i < len(ends) and not whole[i]:
            stop = at + capacity
        if stop <= at or len(found) == most:
            return None
        found.append(at := stop)
    return found


def _least_capacity(ends: list[int], whole: list[bool] | None, shards: int, low: int) -> int:
    high = ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _parts(ends, whole, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return low


def _even_cuts(ends: list[int], capacity: int, shards: int) -> list[int]:
    """First span of every shard but the first: no shard exceeds ``capacity``, and
    each cut is as near to an equal share of the rest as that allows."""
    starts = [0, *ends[:-1]]
    latest = [len(ends)]  # the earliest span from which the last k shards can take the rest
    for _ in range(shards - 1):
        last = latest[-1]
        latest.append(bisect_left(starts, (starts[last] if last < len(starts) else ends[-1]) - capacity))
    cuts, first = [], 0
    for left in range(shards, 1, -1):
        at = starts[first] if first < len(starts) else ends[-1]
        ideal = at + (ends[-1] - at) / left
        stop = bisect_right(ends, at + capacity)
        near = bisect_left(starts, ideal)
        if near > first and near < len(starts) and ideal - starts[near - 1] < starts[near] - ideal:
            near -= 1
        cuts.append(first := min(max(near, latest[left - 1], first), stop))
    return cuts


def _cut_hashes(groups: DataFrame, shards: int) -> list[int]:
    """Lowest hash of every shard but the first."""
    def spans(shift: int, within: list[Span]) -> list[Span]:
        rows = groups
        if within:
            rows = rows.where(F.shiftright("group", within[0].shift).isin([s.prefix for s in within]))
        return [Span(*r[:1], shift, *r[1:3]) for r in rows.groupBy(F.shiftright("group", shift).alias("prefix"))
                .agg(F.sum("size"), F.count(F.lit(1))).collect()]

    shift = 64 - LEVEL_BITS
    table = sorted(spans(shift, []), key=lambda s: s.low)
    if not table or shards < 2:
        return []
    largest = groups.agg(F.max("size")).first()[0]
    while True:
        ends, whole = list(accumulate(s.size for s in table)), [s.groups == 1 for s in table]
        low = _least_capacity(ends, whole, shards, max(largest, -(-ends[-1] // shards)))
        high = _least_capacity(ends, None, shards, low)
        if low == high or all(whole):
            return [table[i].low if i < len(table) else 2**63 - 1 for i in _even_cuts(ends, high, shards)]
        # The k-th cut lies between the greedy ends of both bounds.
        coarse, fine = [0], [0]
        for _ in range(shards - 1):
            coarse.append(ends[max(bisect_right(ends, coarse[-1] + low) - 1, 0)])
            fine.append(min(fine[-1] + high, ends[-1]))
        open_spans = {i for a, b in zip(coarse[1:], fine[1:], strict=True)
                      for i in range(bisect_left(ends, min(a, b)), min(bisect_right(ends, b), len(ends) - 1) + 1) if not whole[i]}
        if not open_spans:
            open_spans = {i for i, w in enumerate(whole) if not w}
        coarsest = max(table[i].shift for i in open_spans)
        chosen = {i for i in open_spans if table[i].shift == coarsest}
        finer = spans(max(coarsest - LEVEL_BITS, 0), [table[i] for i in sorted(chosen)])
        table = sorted([s for i, s in enumerate(table) if i not in chosen] + finer, key=lambda s: s.low)


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for every row.

    ``size`` is the text's UTF-8 bytes plus 1 (null text: 1). Rows with equal texts
    share a shard, and the largest shard is as small as that allows; a group larger
    than an equal share has a shard of its own. ``slot`` numbers a shard's rows from
    0 without gaps. ``law`` is ``bytes``, and ``grown_shard``, of use only where
    shards can be added without moving rows, is null. Repeated rows get slots of
    their own, and a shard may stay empty when there are fewer texts than shards.
    """
    rows = cut_lineage(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("group")))
    groups = cut_lineage(rows.groupBy("group").agg(F.sum("size").alias("size")))
    total, count = groups.agg(F.sum("size"), F.count(F.lit(1))).first()
    own, left = [], total or 0
    for group, size in groups.orderBy(F.desc("size"), "group").limit(shards - 1).collect():
        if size * (shards - len(own)) <= left:
            break
        own.append(group)
        left -= size
    cuts = _cut_hashes(groups.where(~F.col("group").isin(own)) if own else groups, shards - len(own))

    shard = F.lit(len(own))
    for low in cuts:
        shard = shard + (F.col("group") >= low).cast("int")
    for i, group in enumerate(own):
        shard = F.when(F.col("group") == group, i).otherwise(shard)
    ranges = max(128, (count or 0) // ROWS_PER_SLOT_RANGE)
    placed = rows.withColumn("shard", shard.cast("int")).withColumn(
        "range", F.pmod(F.xxhash64("doc_id", "size"), F.lit(ranges)))
    before = (placed.groupBy("shard", "range").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "range", (F.sum("n").over(Window.partitionBy("shard").orderBy("range")) - F.col("n")).alias("before")))
    within = F.row_number().over(Window.partitionBy("shard", "range").orderBy("doc_id", "text_crc32", "size"))
    return placed.withColumn("within", within).join(before, ["shard", "range"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("before") + F.col("within") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
