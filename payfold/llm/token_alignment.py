"""Which tokens of one tokenizer match which of another, text by text and corpus-wide.

Both tokenizers encode the whole text. Where both begin a token with a space at the same
byte, the text is cut into windows, mostly single words. Equal pairs of id sequences
recur all the time, so a task aligns each distinct window once and looks up the rest.

Tokenizer A is byte-level BPE, read from a ``tokenizers`` JSON file, and sees a space
before the text; tokenizer B is a SentencePiece model, which adds that space itself.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payfold.llm.pieces import gather
from payfold.llm.words import text_chunks

#: How byte-level BPE splits a text before it merges bytes: English endings, then runs of
#: letters, digits or other signs with the space before them, then white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct windows remembered by a task before it starts anew: bounds its memory.
WINDOWS_KEPT = 500_000


class TokenBytes:
    """The bytes that each token id stands for."""

    def __init__(self, spelled: list[bytes]):
        self.flat = np.frombuffer(b"".join(spelled), np.uint8)
        self.counts = np.array([len(s) for s in spelled], np.int64)
        self.starts = np.cumsum(self.counts) - self.counts
        self.opens_with_space = np.array([s[:1] == b" " for s in spelled])

    def joined(self, ids: np.ndarray) -> bytes:
        return gather(self.flat, self.starts[ids], self.counts[ids]).tobytes()

    def begins(self, ids: np.ndarray) -> np.ndarray:
        """First byte of each token of a text."""
        return np.cumsum(self.counts[ids]) - self.counts[ids]


def _byte_encoder(tokenizer_json: str):
    """(encode function for one text, bytes of its tokens). Raises ``ValueError`` if the
    order of ids is not the order of merges, which the encoder relies on."""
    import tiktoken
    model = json.loads(tokenizer_json)["model"]
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    # The file writes a byte as the character of that number, or as one from 256 on.
    others = iter(range(256, 512))
    byte_of = {chr(b if b in printable else next(others)): b for b in range(256)}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    ids = [model["vocab"][t] for t in merged]
    if ids != sorted(ids):
        raise ValueError("this tokenizer's ids are not in the order of its merges")
    ranks = {bytes(byte_of[c] for c in t): model["vocab"][t] for t in [*byte_of, *merged]}
    spelled = [b""] * (max(model["vocab"].values()) + 1)
    for token, i in ranks.items():
        spelled[i] = token
    encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return encoding.encode_ordinary, TokenBytes(spelled)


def _piece_encoder(model: bytes):
    from sentencepiece import SentencePieceProcessor
    reader = SentencePieceProcessor(model_proto=model)
    spelled = [bytes([int(reader.id_to_piece(i)[3:-1], 16)]) if reader.is_byte(i)
               else b"" if reader.is_control(i) or reader.is_unknown(i)
               else reader.id_to_piece(i).replace("▁", " ").encode() for i in range(reader.get_piece_size())]
    return (lambda text: reader.encode(text, num_threads=1)), TokenBytes(spelled)


@lru_cache(maxsize=2)
def _encoders(tokenizer_json: str, model: bytes):
    return _byte_encoder(tokenizer_json), _piece_encoder(model)


class Aligner:
    """Aligns texts and remembers the windows that it has seen."""

    def __init__(self, tokenizer_json: str, model: bytes):
        (self.encode_a, self.bytes_a), (self.encode_b, self.bytes_b) = _encoders(tokenizer_json, model)
        self.length_a, self.length_b = self.bytes_a.counts.tolist(), self.bytes_b.counts.tolist()
        #: Ids of both sides, as bytes, and what ``align_window`` makes of them.
        self.known: dict[bytes, tuple[str, bytes]] = {}

    def align_window(self, a: list[int], b: list[int]) -> tuple[str, bytes]:
        """(groups as text, links as 64-bit integers) of two id sequences that spell the same bytes."""
        if len(a) == len(b) == 1:
            return f"{a[0]}|{b[0]}", (a[0] << 32 | b[0]).to_bytes(8, "little")
        groups, links, i, j, k, m = [], [], 0, 0, 0, 0
        end_a, end_b = self.length_a[a[0]], self.length_b[b[0]]
        while True:
            if end_a < end_b:
                k += 1
                end_a += self.length_a[a[k]]
            elif end_b < end_a:
                m += 1
                end_b += self.length_b[b[m]]
            else:
                k, m = k + 1, m + 1
                groups.append(f"{a[i]}|{b[j]}" if k - i == m - j == 1 else
                              f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}")
                links.append(a[k - 1] << 32 | b[m - 1])
                if k == len(a):
                    return ";".join(groups), b"".join([x.to_bytes(8, "little") for x in links])
                i, j = k, m
                end_a, end_b = end_a + self.length_a[a[k]], end_b + self.length_b[b[m]]

    def align(self, data: bytes) -> tuple[int, int, str, bytes]:
        """(tokens of A, tokens of B, groups as text, links) of a text in UTF-8."""
        if not data:
            return 0, 0, "", b""
        if len(self.known) > WINDOWS_KEPT:
            self.known.clear()
        text = data.decode()
        ids_a, ids_b = self.encode_a(" " + text), self.encode_b(text)
        a, b = np.array(ids_a, np.int32), np.array(ids_b, np.int32)
        if not self.bytes_a.joined(a) == self.bytes_b.joined(b) == b" " + data:
            return 0, 0, "", b""
        begins_a, begins_b = self.bytes_a.begins(a), self.bytes_b.begins(b)
        anchors = np.intersect1d(begins_a[self.bytes_a.opens_with_space[a]],
                                 begins_b[self.bytes_b.opens_with_space[b]], assume_unique=True)
        # Offsets in bytes, four an id. The ids of B are marked, so no two windows have the same bytes.
        cuts_a = [*(np.searchsorted(begins_a, anchors) * 4).tolist(), 4 * len(a)]
        cuts_b = [*(np.searchsorted(begins_b, anchors) * 4).tolist(), 4 * len(b)]
        raw_a, raw_b = a.tobytes(), (b | 1 << 30).tobytes()
        windows = [raw_a[i:k] + raw_b[j:m] for i, k, j, m in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:], strict=False)]
        found = list(map(self.known.get, windows))
        if None in found:
            for n, window in enumerate(windows):
                if found[n] is None:
                    i, k, j, m = cuts_a[n] // 4, cuts_a[n + 1] // 4, cuts_b[n] // 4, cuts_b[n + 1] // 4
                    found[n] = self.known[window] = self.align_window(ids_a[i:k], ids_b[j:m])
        groups, links = zip(*found, strict=True)
        return len(a), len(b), ";".join(groups), b"".join(links)


def align_tokenizers(docs: DataFrame, tokenizer_path: str, model_path: str) -> DataFrame:
    """``docs`` with ``n_a``, ``n_b`` and ``n_groups`` (tokens of each tokenizer and groups),
    ``groups`` and ``links``.

    A group ends wherever tokens of A and B end at the same byte. ``groups`` lists them in
    order as ``a1,a2|b1;a3|b2,b3``. ``links`` has the last tokens of every group, the id of
    A in the upper 32 bits and that of B in the lower ones.

    Null and empty texts have no tokens, nor have texts that the tokens of either side
    don't spell out again: their counts are 0 and their groups empty. Special tokens are
    plain text. Columns named like the new ones are replaced; all others and repeated rows
    stay. Both files are read by the driver and travel with the tasks, 2 MB in all.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    with open(model_path, "rb") as file:
        models = docs.sparkSession.sparkContext.broadcast((tokenizer, file.read()))
    kept = docs.drop("n_a", "n_b", "n_groups", "groups", "links")
    packed = kept.select("text", F.struct(*kept.columns).alias("_row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*models.value)
        for batch in batches:
            for lo, data, offsets in text_chunks(batch["text"]):
                raw = data.tobytes()
                n_a, n_b, groups, links = zip(*(aligner.align(raw[i:j]) for i, j in zip(
                    offsets.tolist(), offsets[1:].tolist(), strict=False)), strict=True)
                sizes = np.array([len(x) // 8 for x in links])
                flat = np.frombuffer(b"".join(links), np.int64)
                yield pa.record_batch({
                    "_row": batch["_row"].slice(lo, len(n_a)), "n_a": pa.array(n_a, pa.int64()),
                    "n_b": pa.array(n_b, pa.int64()), "n_groups": pa.array(sizes, pa.int64()),
                    "groups": pa.array(groups, pa.string()),
                    "links": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(flat))})

    kind = packed.schema["_row"].dataType.simpleString()
    return packed.mapInArrow(run, f"_row {kind}, n_a long, n_b long, n_groups long, groups string, links array<long>"
                             ).select("_row.*", "n_a", "n_b", "n_groups", "groups", "links")


def link_strengths(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    A link's count is how often the corpus has it. ``n_best`` counts a text's links that no
    other link of the same token of B exceeds, and ``count_sum`` adds up all their counts.
    Reads ``aligned`` twice: pass a written table.

    Of two tokens that end together one ends with the other, so two vocabularies allow at
    most as many different links as their tokens have bytes in all, whatever the corpus:
    their counts, some MB, travel to every task.
    """
    same_b = Window.partitionBy(F.col("link").bitwiseAND(0xFFFFFFFF))
    counted = (aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("best", F.col("n") == F.max("n").over(same_b)).orderBy("link").toArrow())
    table = aligned.sparkSession.sparkContext.broadcast(
        tuple(counted[c].to_numpy() for c in ("link", "n", "best")))
    kept = aligned.drop("n_links", "n_best", "count_sum")
    packed = kept.select("links", F.struct(*(c for c in kept.columns if c != "links")).alias("_row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, n, best = table.value
        for batch in batches:
            ends = np.concatenate([[0], np.cumsum(batch["links"].value_lengths().to_numpy())])
            at = np.searchsorted(link, batch["links"].flatten().to_numpy())
            sums = {"n_best": best[at], "count_sum": n[at]}
            columns = {c: np.diff(np.concatenate([[0], np.cumsum(v, dtype=np.int64)])[ends]) for c, v in sums.items()}
            yield pa.record_batch({"_row": batch["_row"], "n_links": pa.array(np.diff(ends), pa.int64()), **columns})

    kind = packed.schema["_row"].dataType.simpleString()
    return packed.mapInArrow(run, f"_row {kind}, n_links long, n_best long, count_sum long").select(
        "_row.*", "n_links", "n_best", "count_sum")
