"""Phrases whose words stand together more often than chance would put them there.

Phrases are counted in two passes over shards of the corpus, runs of whole texts whose
phrases a task counts in memory:

1. All phrases are counted by a 64-bit hash. Every shard deals its hashes and their counts
   into parts of the hash range, and each part adds up those of all shards. They travel as
   packed numbers: nearly all phrases are rare, and a row for each would cost many times
   the space and time of the texts.
2. Phrases that are frequent by their hash are counted again, now by their words.

The frequent hashes travel as a bitmap of fixed size. It can let a rare phrase through,
and so can a part, which compares 32 bits of each hash; the second pass drops them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payfold.llm.words import mix, text_chunks, word_hashes
from payfold.session import cut_lineage

#: Words of a shard, beyond its last text: bounds the memory of a task.
SHARD_WORDS = 1_000_000
#: Bytes of a shard whose text a task keeps, as words of some languages are long.
SHARD_BYTES = 16_000_000
#: Rows that a task hands to Spark at once, as both hold them in memory.
ROWS_AT_ONCE = 50_000
#: Text bytes for each part of the hash range, times the number of phrase lengths: bounds
#: the hashes that a task adds up at once.
BYTES_PER_PART = 32_000_000
#: The bitmap has 2 ** 27 bits, 16 MB. More candidates than bits cost time, not exactness.
FILTER_BITS = 27
#: Signs that end a piece; a phrase lies within one.
_PIECE_ENDS = np.arange(256, dtype=np.uint8)
_PIECE_ENDS[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = 10


def _runs(batch: pa.RecordBatch, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, list, np.ndarray]]:
    """For runs of texts: (first text, bytes, first byte of each word, phrases, text of
    each word), phrases being (keys, first words) for each length up to ``longest``."""
    tongues = batch["tongue"].to_numpy().view(np.uint64)
    for lo, data, offsets in text_chunks(batch["text"]):
        data = _PIECE_ENDS[data]
        words, starts, first = word_hashes(data, offsets)
        owner = np.repeat(np.arange(lo, lo + len(offsets) - 1), np.diff(first))
        piece = np.cumsum(data == 10)[starts] + owner if len(starts) else starts  # another number in each text too
        total, phrases = tongues[owner], []
        for k in range(1, longest + 1):
            if len(words) < k:
                break
            total = mix(total[:len(words) - k + 1] + words[k - 1:])
            whole = np.flatnonzero(piece[k - 1:] == piece[:len(words) - k + 1])
            phrases.append((total[whole], whole))
        yield lo, data, starts, phrases, owner


def _local_reports(longest: int, hidden_per_byte: float):
    """Pass 1: (key, n) of the phrases that each shard has more than ``hidden`` times, n
    being the occurrences beyond that."""
    def report(keys: list[np.ndarray], size: int) -> Iterator[pa.RecordBatch]:
        found, n = np.unique(np.concatenate(keys), return_counts=True)
        keys.clear()
        n = n - int(hidden_per_byte * size)
        found, n = found[n > 0].view(np.int64), n[n > 0]
        for lo in range(0, len(found), ROWS_AT_ONCE):
            yield pa.record_batch({"key": pa.array(found[lo:lo + ROWS_AT_ONCE]), "n": pa.array(n[lo:lo + ROWS_AT_ONCE], pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, words, size = [], 0, 0
        for batch in batches:
            for _, data, starts, phrases, _ in _runs(batch, longest):
                keys += [p[0] for p in phrases]
                words, size = words + len(starts), size + len(data)
                if words >= SHARD_WORDS:
                    yield from report(keys, size)
                    keys, words, size = [], 0, 0
        if keys:
            yield from report(keys, size)
    return run


def _packed_reports(longest: int, hidden_per_byte: float, min_count: int, part_bits: int):
    """The reports of all shards as (part, keys, counts): the first ``part_bits`` of a hash
    name its part, the next 32 are its key. Counts stop at ``min_count``, as no sum needs more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _local_reports(longest, hidden_per_byte)(batches):
            hashes = found["key"].to_numpy().view(np.uint64)
            parts, begins = np.unique(hashes >> np.uint64(64 - part_bits), return_index=True)  # hashes come in order
            keys = (hashes >> np.uint64(32 - part_bits)).astype(np.uint32)
            counts = np.minimum(found["n"].to_numpy(), min_count).astype(np.min_scalar_type(min_count))
            yield pa.record_batch({"part": pa.array(parts.astype(np.int64)), **{
                name: pa.array([x.tobytes() for x in np.split(packed, begins[1:])], pa.binary())
                for name, packed in (("keys", keys), ("counts", counts))}})
    return run


def _frequent_places(least: float, min_count: int, part_bits: int):
    """Places in the bitmap of a part's hashes that all reports together have ``least`` times."""
    def run(part: pd.DataFrame) -> pd.DataFrame:
        both = np.frombuffer(b"".join(part["keys"]), np.uint32).astype(np.uint64) << np.uint64(32)
        both |= np.frombuffer(b"".join(part["counts"]), np.min_scalar_type(min_count))
        both.sort()
        keys, counts = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
        begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        frequent = keys[begins[np.add.reduceat(counts, begins) >= least]]
        # The bits of the part and the key end to end, cut to the width of a place.
        places = (frequent << np.uint64(32 - part_bits) | np.uint64(part["part"].iloc[0]) << np.uint64(64 - part_bits)
                  ) >> np.uint64(64 - FILTER_BITS)
        return pd.DataFrame({"place": np.unique(places).astype(np.int64)})
    return run


def _spelled(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words in each range of bytes, in lower case and with one space between them."""
    sizes = ends - begins
    stops = np.cumsum(sizes)
    signs = data[np.arange(sizes.sum()) + np.repeat(begins - stops + sizes, sizes)]
    signs += 32 * ((signs >= 65) & (signs <= 90)).astype(np.uint8)
    blank = (signs == 32) | ((signs >= 9) & (signs <= 13))
    keep = ~blank
    keep[:-1] |= keep[1:]  # the last blank before a word
    keep[stops - 1] &= ~blank[stops - 1]  # but not before that of the next range
    signs[blank] = 32
    offsets = np.append(0, np.cumsum(keep)[stops - 1]).astype(np.int32)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(signs[keep]))


def _exact_counts(longest: int, candidates):
    """Pass 2: (lang, phrase, n) of every shard's candidates; the empty phrase counts all words."""
    def report(langs: list[str], texts: list[tuple], hits: list[list[tuple]]) -> Iterator[pa.RecordBatch]:
        data, starts, tongues = (np.concatenate(x) for x in zip(*texts, strict=True))
        names, (used, words) = pa.array(langs, pa.string()), np.unique(tongues, return_counts=True)
        yield pa.record_batch({"lang": names.take(pa.array(used)), "phrase": pa.array([""] * len(used)), "n": pa.array(words)})
        starts = np.append(starts, len(data))
        for k, found in enumerate(hits, 1):
            hashes, at = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (starts[:0], starts[:0])
            order = np.argsort(hashes)
            hashes = hashes[order]
            begins = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else order
            n, first = np.diff(np.append(begins, len(hashes))), at[order[begins]]
            for lo in range(0, len(first), ROWS_AT_ONCE):
                word = first[lo:lo + ROWS_AT_ONCE]
                yield pa.record_batch({"lang": names.take(pa.array(tongues[word])),
                                       "phrase": _spelled(data, starts[word], starts[word + k]),
                                       "n": pa.array(n[lo:lo + ROWS_AT_ONCE])})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = candidates.value
        known, texts, hits, words, size = {}, [], [[] for _ in range(longest)], 0, 0
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for lo, data, starts, phrases, owner in _runs(batch, longest):
                if not len(starts):
                    continue
                own = np.array([known.setdefault(lang, len(known)) for lang in langs[lo:owner[-1] + 1]])
                texts.append((data, starts + size, own[owner - lo]))
                for found, (hashes, at) in zip(hits, phrases, strict=False):
                    place = hashes >> np.uint64(64 - FILTER_BITS)
                    wanted = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    found.append((hashes[wanted], at[wanted] + words))
                words, size = words + len(starts), size + len(data)
                if words >= SHARD_WORDS or size >= SHARD_BYTES:
                    yield from report(list(known), texts, hits)
                    known, texts, hits, words, size = {}, [], [[] for _ in range(longest)], 0, 0
        if texts:
            yield from report(list(known), texts, hits)
    return run


def frequent_phrases(docs: DataFrame, longest: int = 3, min_count: int = 10) -> DataFrame:
    """(lang, phrase, n) of all phrases of up to ``longest`` words that a language has at
    least ``min_count`` times, and of the empty phrase, which counts its words.

    Half of the support of a small corpus is spread over the shards by their bytes: a shard
    stays silent about at most its share of it. A frequent phrase then has the other half in
    reports. In a larger one no share comes to a whole occurrence, and the reports lack none.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").withColumn("tongue", F.xxhash64("lang"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    hidden = min_count / 2 if size < 3 * min_count * SHARD_WORDS else 0
    part_bits = min(32, max(5, (longest * size // BYTES_PER_PART).bit_length()))
    blocks = (texts.mapInArrow(_packed_reports(longest, hidden / size, min_count, part_bits),
                               "part long, keys binary, counts binary")
              .groupBy("part").applyInPandas(_frequent_places(min_count - hidden, min_count, part_bits), "place long")
              .groupBy(F.shiftright("place", 15).alias("block"))
              .agg(F.bitmap_construct_agg(F.col("place").bitwiseAND(32767)).alias("bits")).toArrow())
    bits = np.zeros((1 << FILTER_BITS - 15, 4096), np.uint8)
    for block, part in zip(blocks["block"].to_pylist(), blocks["bits"].to_pylist(), strict=True):
        bits[block] = np.frombuffer(part, np.uint8)
    candidates = docs.sparkSession.sparkContext.broadcast(bits.ravel())
    return (texts.mapInArrow(_exact_counts(longest, candidates), "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("phrase") == "")))


def collocations(docs: DataFrame, longest: int = 3, min_count: int = 10, cover_percent: int = 50,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    Words are runs of characters other than spaces and tabs, with A-Z in lower case; the
    signs ``.,;:!?`` and line breaks end a piece, and a phrase lies within one. ``a`` counts
    the phrase. Cut in two at its weakest place, its parts occur ``l`` and ``r`` times, and
    ``score`` is a million times a * a / (l * r), rounded down. ``n`` counts the language's
    words. A phrase goes if a longer frequent one holds it in ``cover_percent`` of its
    occurrences or more. Ties rank by ``a``, then by the phrase's bytes.

    Null and empty texts have no words; a null language counts as ``und``; repeated rows
    count each time. Other columns play no part.
    """
    counted = cut_lineage(frequent_phrases(docs, longest, min_count))
    known = counted.where("phrase <> ''")
    words = F.split("phrase", " ")
    several = known.where(F.size(words) > 1).withColumnRenamed("n", "a")

    def part(begin, length):
        return F.array_join(F.slice(words, begin, length), " ")

    inner = (several.where(F.size(words) > 2)
             .select("lang", "a", "phrase", F.explode(F.sequence(F.lit(2), F.size(words) - 1)).alias("k"))
             .select("lang", "a", "phrase", "k", F.explode(F.sequence(F.lit(1), F.size(words) - F.col("k") + 1)).alias("at"))
             .groupBy("lang", part(F.col("at"), F.col("k")).alias("phrase")).agg(F.max("a").alias("longer")))
    left = several.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * cover_percent))
    cuts = (left.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
            .withColumn("before", part(F.lit(1), F.col("k"))).withColumn("after", part(F.col("k") + 1, F.size(words)))
            .join(known.select("lang", F.col("phrase").alias("before"), F.col("n").alias("l")), ["lang", "before"])
            .join(known.select("lang", F.col("phrase").alias("after"), F.col("n").alias("r")), ["lang", "after"]))
    # Products of counts pass 64 bits; decimals of 38 digits hold them exactly.
    wide = {c: F.col(c).cast("decimal(38,0)") for c in "alr"}
    score = F.call_function("div", wide["a"] * wide["a"] * F.lit(1_000_000).cast("decimal(38,0)"), wide["l"] * wide["r"])
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
            .join(counted.where("phrase = ''").select("lang", "n"), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
