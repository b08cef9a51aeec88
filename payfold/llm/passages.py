"""Removal of passages that repeat, exactly or nearly, in other documents.

Text is compared in lines (long ones are the paragraphs), in sentences (ended by
``.``, ``!``, ``?`` or a line break) and in anchors. Equal units meet by their hash.
Paragraphs with small edits meet by MinHash bands of their five-word shingles, are
verified by exact Jaccard index and clustered by connected components. Sentences find
copies that were pasted into the middle of another paragraph, where no paragraph
matches, and anchors those that begin or end inside a sentence.

An anchor is a run of 20 words with the smallest hash among 31 neighbouring runs, so
any 50 words that two documents share hold an anchor of both. From a repeated anchor on,
words go in both directions as long as they agree with the text of the anchor's keeper.

The document with the smallest doc_id keeps a passage; the others lose it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payfold.llm.components import connected_components
from payfold.llm.jaccard_join import prefix_tree_links
from payfold.llm.words import distinct_sets, mix, shingle_hashes, text_chunks, word_hashes
from payfold.session import broadcast_if_small, cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 80
#: 12 bands of 4 minima: a pair at similarity 0.8 shares a band with a chance of 99.8 %.
BANDS, ROWS = 12, 4
#: Paragraphs of a band that are compared at once with as many others.
PARAGRAPHS_PER_TILE = 2048
#: Shorter sentences say too little on their own; they go only between repeated ones, and
#: a passage ends where this many words in a row are not repeated.
LEAST_SENTENCE = 5
#: Shingles of a paragraph. A word added at one end of four still leaves a similarity of 0.8.
LEAST_PARAGRAPH = 4
#: Two texts with ANCHOR_WORDS + ANCHOR_WINDOW - 1 words in common share an anchor.
ANCHOR_WORDS, ANCHOR_WINDOW = 20, 31
#: Places, counted from an anchor, of the words before it and after it that a shared
#: passage can have beyond its first and last anchor, the nearest first.
_BEFORE = -np.arange(1, ANCHOR_WINDOW)
_AFTER = np.arange(ANCHOR_WORDS, ANCHOR_WORDS + ANCHOR_WINDOW - 1)
#: Anchors whose surroundings are compared at once.
ANCHORS_AT_ONCE = 4096
_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def drop_repeated_passages(docs: DataFrame, least_words: int = 20) -> DataFrame:
    """``docs`` without the passages that an earlier document has.

    Returns every row with all its columns, ``text`` shortened, and two more:
    ``removed_words`` and ``kept_in`` (sorted ids of the documents that keep a
    removed passage; empty if none). A passage is a run of repeated sentences and
    lines with ``least_words`` words or more, so short common phrases stay, or a
    repeated anchor with the equal words around it. No 50 words in a row of a text stay if an earlier document has them. A
    full copy of an earlier document ends as an empty text, however short it is. Null texts stay null.
    Columns named like the two new ones are replaced. Rows with one doc_id count as one document and never lose text to each other.
    """
    docs = docs.drop("removed_words", "kept_in")
    plain = docs.select("doc_id", "text")
    units = cut_lineage(plain.mapInArrow(_unit_and_anchor_keys, "doc_id long, key long"))
    paragraphs = cut_lineage(plain.mapInArrow(_paragraph_bands, "doc_id long, key long, bands array<long>"))
    same = paragraphs.select("doc_id", "key", F.col("key").alias("class")).join(
        _similar_paragraphs(plain, paragraphs), "key", "left").select("doc_id", "key", F.coalesce("root", "class").alias("class"))
    equal = cut_lineage(_later_copies(units.withColumn("class", F.col("key"))))
    around = cut_lineage(_keeper_surroundings(plain, equal))
    repeated = (equal.join(broadcast_if_small(around, row_bytes=300), "key", "left")
                .unionByName(_later_copies(same), allowMissingColumns=True))
    marks = repeated.groupBy("doc_id").agg(F.collect_set(F.struct("key", "keeper", "around")).alias("_marks"))
    kept = [c for c in docs.columns if c != "text"]
    packed = docs.select("doc_id", "text", F.struct(*kept).alias("_rest"))
    marked = packed.join(marks, "doc_id", "left").select("text", "_marks.key", "_marks.keeper", "_marks.around", "_rest")
    schema = f"text string, removed_words long, kept_in array<long>, _rest {marked.schema['_rest'].dataType.simpleString()}"
    return (marked.mapInArrow(_cut_passages(least_words), schema)
            .select(*(F.col("text") if c == "text" else F.col(f"_rest.`{c}`").alias(c) for c in docs.columns),
                    "removed_words", "kept_in"))


def _later_copies(units: DataFrame) -> DataFrame:
    """(doc_id, key, keeper) of units whose class occurs in an earlier document."""
    keepers = (units.groupBy("class").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
               .where("keeper < last").drop("last"))
    return units.join(keepers, "class").where("doc_id > keeper").select("doc_id", "key", "keeper")


def _keeper_surroundings(plain: DataFrame, repeated: DataFrame) -> DataFrame:
    """(key, around) of every repeated anchor: the words around it in its keeper, one
    row for each place with other words."""
    wanted = (repeated.where(F.col("key").bitwiseAND(1) == 1).select(F.col("keeper").alias("doc_id"), "key").distinct()
              .groupBy("doc_id").agg(F.collect_list("key").alias("keys")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted_keys, counts = batch["keys"].flatten().to_numpy(), pc.list_value_length(batch["keys"]).to_numpy()
            ordered = np.sort(_of_text(wanted_keys, np.repeat(np.arange(len(counts)), counts)))
            for lo, data, offsets in text_chunks(batch["text"]):
                words, _, first = word_hashes(data, offsets)
                runs, at = _runs(words, first)
                here = np.flatnonzero(_among(_of_text(runs, lo + np.searchsorted(first, at, "right") - 1), ordered))
                found = set()
                for part in (here[i:i + ANCHORS_AT_ONCE] for i in range(0, len(here), ANCHORS_AT_ONCE)):
                    found.update(zip(runs[part].tolist(), map(bytes, _surroundings(words, first, at[part])), strict=True))
                yield pa.record_batch({"key": pa.array([k for k, _ in found], pa.int64()),
                                       "around": pa.array([w for _, w in found], pa.binary())})

    return plain.join(wanted, "doc_id").select("text", "keys").mapInArrow(run, "key long, around binary").distinct()


def _paragraph_grams(plain: DataFrame, wanted: DataFrame) -> DataFrame:
    """(key, grams) of the paragraphs in ``wanted`` (doc_id, key), read again from the texts:
    few paragraphs need their shingles, and those of all would fill more space than the texts."""
    keys = cut_lineage(wanted.groupBy("doc_id").agg(F.collect_list("key").alias("keys")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted_keys = np.unique(batch["keys"].flatten().to_numpy())
            for _, data, offsets in text_chunks(batch["text"]):
                _, own, grams, counts = _paragraphs(data, offsets)
                keep = np.isin(own, wanted_keys)
                grams, counts = distinct_sets(grams[np.repeat(keep, counts)], counts[keep])
                ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                short = (grams >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.record_batch({"key": pa.array(own[keep]), "grams": pa.ListArray.from_arrays(ends, pa.array(short))})

    return (plain.join(broadcast_if_small(keys, row_bytes=40), "doc_id").select("text", "keys")
            .mapInArrow(run, "key long, grams array<int>").dropDuplicates(["key"]))


def _similar_paragraphs(plain: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """(key, root) of paragraphs with a similar, unequal one. All distinct paragraphs
    of a band are compared, those of a large band as pairs of tiles. Bands with the
    same smallest key meet in one block, as most hold the same paragraphs."""
    banded = paragraphs.select("key", F.explode("bands").alias("band"))
    shared = cut_lineage(banded.groupBy("band").agg(F.min("key").alias("least"), F.max("key").alias("most"))
                         .where("least < most").select("band", "least"))
    members = cut_lineage(banded.join(broadcast_if_small(shared, row_bytes=16), "band").distinct())
    # Powers of two, so that bands of nearly the same paragraphs have the same tiles.
    sizes = members.groupBy("band").agg(
        F.pow(F.lit(2), F.greatest(F.lit(0), F.ceil(F.log2(F.count(F.lit(1)) / PARAGRAPHS_PER_TILE)))).cast("int").alias("tiles"))
    blocks = members.count() // PARAGRAPHS_PER_TILE + 1
    own = F.pmod(F.hash("key"), F.col("tiles"))
    tiled = cut_lineage(
        members.join(sizes, "band").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("least"), F.lit(blocks))).otherwise(
            F.xxhash64("least", "tiles", F.least("own", "other"), F.greatest("own", "other"))).alias("block"), "key").distinct())
    wanted = cut_lineage(tiled.select("key").distinct())
    texts = _paragraph_grams(plain, paragraphs.select("doc_id", "key").join(broadcast_if_small(wanted, row_bytes=8), "key")
                             .groupBy("key").agg(F.min("doc_id").alias("doc_id")))

    def links(block: pd.DataFrame) -> pd.DataFrame:
        keys, grams = block["key"].to_numpy(), [np.asarray(g) for g in block["grams"]]
        found = prefix_tree_links(grams, np.array([len(g) for g in grams]), SIMILARITY)
        linked = np.flatnonzero(found != np.arange(len(found)))
        return pd.DataFrame({"a": keys[linked], "b": keys[found[linked]]})

    return connected_components(tiled.join(texts, "key").groupBy("block").applyInPandas(links, "a long, b long")
                                ).withColumnRenamed("node", "key")


def _unit_keys(words: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Hash of the word sequence from each of ``begins`` to the next, an even number."""
    if not len(begins):
        return np.zeros(0, np.int64)
    lengths = np.diff(np.append(begins, len(words)))
    place = (np.arange(len(words)) - np.repeat(begins, lengths)).astype(np.uint64)
    return mix(np.add.reduceat(mix(words + place), begins)).view(np.int64) & ~1


def _text_keys(words: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Hash of all words of the texts that start at ``begins``, an even number other than
    that of a line with the same words."""
    return mix(_unit_keys(words, begins).view(np.uint64)).view(np.int64) & ~1


def _units(data: np.ndarray, starts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every line and of every sentence."""
    if not len(starts):
        return starts, starts
    lines = np.cumsum(data == 10)[starts]
    new_line = np.append(True, lines[1:] != lines[:-1])
    new_line[first[first < len(starts)]] = True
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    last = np.maximum.accumulate(np.where(blank, -1, np.arange(len(data))))[np.append(starts[1:], len(data)) - 1]
    stops = np.isin(data[last], np.frombuffer(b".!?", np.uint8))
    return np.flatnonzero(new_line), np.flatnonzero(new_line | np.append(True, stops[:-1]))


def _runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every run of ``ANCHOR_WORDS`` words inside a text, an odd number; its first word)."""
    total, width = words, 1
    for times in (5, ANCHOR_WORDS // 5):  # runs of five words, then runs of those
        parts = [total[j * width:len(total) - (times - 1 - j) * width] for j in range(times)]
        if len(total) <= (times - 1) * width:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        total, width = sum(p * seed for p, seed in zip(parts, _SEEDS, strict=False)), width * times
        total = total ^ (total >> np.uint64(29))
    counts = np.maximum(np.diff(first) - ANCHOR_WORDS + 1, 0)
    at = np.arange(counts.sum()) + np.repeat(first[:-1] - np.cumsum(counts) + counts, counts)
    return mix(total[at]).view(np.int64) | 1, at


def _surroundings(words: np.ndarray, first: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of the words before and after the run at each of ``at``; 0 outside its text."""
    places = at[:, None] + np.concatenate([_BEFORE, _AFTER])
    end = np.searchsorted(first, at, "right")[:, None]
    inside = (places >= first[end - 1]) & (places < first[end])
    return np.where(inside, words[np.where(inside, places, 0)] >> np.uint64(32) | np.uint64(1), 0).astype(np.uint32)


def _shared_around(words: np.ndarray, first: np.ndarray, at: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Places of the words next to the runs at ``at`` that agree with ``around``, without a gap."""
    own = _surroundings(words, first, at)
    same = (own == around) & (own > 0)
    shared = np.hstack([np.logical_and.accumulate(side, 1) for side in np.split(same, [len(_BEFORE)], 1)])
    return (at[:, None] + np.concatenate([_BEFORE, _AFTER]))[shared]


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which ``values`` occur in ``ordered``, a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _of_text(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """``keys`` as hashes that differ from text to text, so that all texts are looked up at once."""
    return keys.view(np.uint64) ^ mix(text.astype(np.uint64) + np.uint64(1))


def _anchors(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each anchor, its text). A text with fewer runs than a window has one anchor."""
    runs, at = _runs(words, first)
    owner = np.searchsorted(first, at, "right") - 1
    least, width = runs.copy(), 1
    while width < ANCHOR_WINDOW:  # minima of wider and wider windows, none beyond its text
        step = min(width, ANCHOR_WINDOW - width)
        same = owner[step:] == owner[:-step]
        least[:-step] = np.where(same, np.minimum(least[:-step], least[step:]), least[:-step])
        width += step
    begins = np.append(True, owner[1:] != owner[:-1])[:len(owner)]
    whole = np.append(owner[ANCHOR_WINDOW - 1:], np.full(ANCHOR_WINDOW - 1, -1))[:len(owner)] == owner
    new = begins | whole & np.append(True, least[1:] != least[:-1])[:len(owner)]
    return least[new], owner[new]


def _unit_and_anchor_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        for lo, data, offsets in text_chunks(batch["text"]):
            words, starts, first = word_hashes(data, offsets)
            filled = np.flatnonzero(np.diff(first))
            found = [_anchors(words, first), (_text_keys(words, first[filled]), filled)]
            for begins in _units(data, starts, first):
                long = np.diff(np.append(begins, len(words))) >= LEAST_SENTENCE
                found.append((_unit_keys(words, begins)[long], np.searchsorted(first, begins[long], "right") - 1))
            keys, owner = (np.concatenate(x) for x in zip(*found, strict=True))
            keys, counts = distinct_sets(keys[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(first) - 1))
            yield pa.record_batch({"doc_id": pa.array(np.repeat(ids[lo:lo + len(counts)], counts), pa.int64(), from_pandas=True),
                                   "key": pa.array(keys)})


def _paragraphs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, key, shingles end to end, number of shingles) of every long enough paragraph."""
    words, starts, first = word_hashes(data, offsets)
    begins, _ = _units(data, starts, first)
    grams, counts = shingle_hashes(words, np.append(begins, len(words)), SHINGLE_WORDS)
    long = counts >= LEAST_PARAGRAPH
    return (np.searchsorted(first, begins[long], "right") - 1, _unit_keys(words, begins)[long],
            grams[np.repeat(long, counts)], counts[long])


def _paragraph_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        for lo, data, offsets in text_chunks(batch["text"]):
            owner, keys, grams, counts = _paragraphs(data, offsets)
            at = np.cumsum(counts) - counts
            minima = [np.minimum.reduceat(grams * seed, at) for seed in _SEEDS] if len(at) else [grams] * len(_SEEDS)
            bands = [mix(sum(mix(m + np.uint64(r)) for r, m in enumerate(minima[b:b + ROWS])) + np.uint64(b))
                     for b in range(0, len(minima), ROWS)]
            yield pa.record_batch({
                "doc_id": pa.array(ids[lo + owner], pa.int64(), from_pandas=True), "key": pa.array(keys),
                "bands": pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * BANDS, pa.int32()),
                                                  pa.array(np.stack(bands, 1).ravel().view(np.int64)))})


def _passage_words(lengths: np.ndarray, hit: np.ndarray, text: np.ndarray, least_words: int) -> np.ndarray:
    """Which sentences to remove: runs of hits inside a text with ``least_words`` words or
    more, and the words between two hits of a run if they are fewer than ``LEAST_SENTENCE``."""
    hits = np.flatnonzero(hit)
    if not len(hits):
        return hit
    other, ends = np.cumsum(lengths * ~hit), np.cumsum(lengths)
    new_run = np.append(True, (other[hits[1:]] - other[hits[:-1]] >= LEAST_SENTENCE) | (text[hits[1:]] != text[hits[:-1]]))
    begin, last = hits[new_run], hits[np.append(new_run[1:], True)]
    long = ends[last] - ends[begin] + lengths[begin] >= least_words
    turns = np.zeros(len(hit) + 1, np.int64)
    turns[begin[long]] += 1
    turns[last[long] + 1] -= 1
    return np.cumsum(turns)[:-1] > 0


def _cut_passages(least_words: int):
    def cut(data: np.ndarray, offsets: np.ndarray, marks: pa.RecordBatch) -> dict[str, pa.Array]:
        """The columns made from a run of texts, all of them at once."""
        n = len(offsets) - 1
        words, starts, first = word_hashes(data, offsets)
        filled = np.flatnonzero(np.diff(first))
        counts = pc.list_value_length(marks["key"]).to_numpy()
        mark_text = np.repeat(np.arange(n), counts)
        mark_keys = marks["key"].flatten().to_numpy()
        marked = _of_text(mark_keys, mark_text)
        ordered = np.sort(marked)

        def all_gone() -> np.ndarray:
            whole = np.ones(n, bool)
            if len(filled):
                whole[filled] = np.logical_and.reduceat(gone, first[filled])
            return whole

        lines, begins = _units(data, starts, first)
        owner = np.searchsorted(first, begins, "right") - 1
        in_line = np.searchsorted(lines, begins, "right") - 1
        own = _of_text(_unit_keys(words, begins), owner)
        of_line = _of_text(_unit_keys(words, lines), np.searchsorted(first, lines, "right") - 1)[in_line]
        lengths = np.diff(np.append(begins, len(words)))
        remove = _passage_words(lengths, _among(own, ordered) | _among(of_line, ordered), owner, least_words)
        gone = np.repeat(remove, lengths)

        runs, at = _runs(words, first)
        run_text = np.searchsorted(first, at, "right") - 1
        runs = _of_text(runs, run_text)
        known = _among(runs, ordered) & ~all_gone()[run_text]
        runs, at = runs[known], at[known]
        for j in range(ANCHOR_WORDS):
            gone[at + j] = True
        if len(at):
            anchors = np.flatnonzero(mark_keys & 1 == 1)
            anchors = anchors[np.argsort(marked[anchors])]
            around = np.frombuffer(b"".join(marks["around"].flatten().take(pa.array(anchors)).to_pylist()), np.uint32)
            around = around.reshape(len(anchors), -1)
            begin, end = (np.searchsorted(marked[anchors], runs, side) for side in ("left", "right"))
            places = np.repeat(at, end - begin)
            which = np.arange(len(places)) + np.repeat(end - np.cumsum(end - begin), end - begin)
            for lo in range(0, len(places), ANCHORS_AT_ONCE):
                part = slice(lo, lo + ANCHORS_AT_ONCE)
                gone[_shared_around(words, first, places[part], around[which[part]])] = True

        whole = _of_text(_text_keys(words, first[filled]), filled)
        copies = _among(whole, ordered) & ~all_gone()[filled]
        gone |= np.repeat(copies, np.diff(first)[filled])

        # A word ends where the next begins; the first of a text has the blanks before it.
        ends = np.append(starts, len(data))[1:]
        starts[first[filled]], ends[first[filled + 1] - 1] = offsets[filled], offsets[filled + 1]
        turns = np.zeros(len(data) + 1, np.int8)
        turns[starts[gone]] += 1
        turns[ends[gone]] -= 1
        left = np.cumsum(turns[:-1], dtype=np.int8) == 0
        removed = np.append(0, np.cumsum(gone))[first]
        used = _among(marked, np.sort(np.concatenate([own[remove], of_line[remove], runs, whole[copies]])))
        keepers = np.unique(np.stack([mark_text[used], marks["keeper"].flatten().to_numpy()[used]]), axis=1)
        return {"text": pa.StringArray.from_buffers(n, pa.py_buffer(np.append(0, np.cumsum(left))[offsets].astype(np.int32)),
                                                    pa.py_buffer(data[left])),
                "removed_words": pa.array(np.diff(removed)),
                "kept_in": pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(keepers[0], np.arange(n + 1)), pa.int32()), pa.array(keepers[1]))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = pc.and_(batch["text"].is_valid(), batch["key"].is_valid())
            same, marks = batch.filter(pc.invert(marked)), batch.filter(marked)
            yield pa.record_batch({"text": same["text"], "removed_words": pa.array(np.zeros(len(same), np.int64)),
                                   "kept_in": pa.array([[]] * len(same), pa.list_(pa.int64())), "_rest": same["_rest"]})
            for lo, data, offsets in text_chunks(marks["text"]):
                part = marks.slice(lo, len(offsets) - 1)
                yield pa.record_batch({**cut(data, offsets, part), "_rest": part["_rest"]})
    return run
