"""SentencePiece encoding and decoding with vectorised merge rounds.

The encoder gives the ids of the sentencepiece library for models of byte pair
encoding that keep white space, add a leading space and fall back to bytes.
Distinct words are encoded once: all their symbols lie in one flat array, each
round finds every word's best pair and merges it in all words at once, and finished
words leave, until no pair remains. Texts are then put together by index.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: No piece has a space after another character, so words are encoded on their own.
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_NO_PAIR = np.iinfo(np.int32).max
#: Distinct words remembered by a task before it starts anew: bounds its memory.
WORDS_KEPT = 1_000_000

codecs.register_error("one_mark_a_byte", lambda e: ("�", e.start + 1))


def gather(flat: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``flat[starts[i]:starts[i] + counts[i]]`` for all i, end to end."""
    before = np.cumsum(counts) - counts
    return flat[np.repeat(starts - before, counts) + np.arange(int(counts.sum()))]


class PieceVocabulary:
    """The pieces of a model file and the pairs that merge into them."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        reader = SentencePieceProcessor(model_proto=model)
        ids = range(reader.get_piece_size())
        names = [reader.id_to_piece(i) for i in ids]
        self.size, self.begin, self.end = len(names), reader.bos_id(), reader.eos_id()
        special = [reader.is_control(i) or reader.is_unknown(i) for i in ids]
        is_byte = [reader.is_byte(i) for i in ids]
        known = {n: i for i, n in enumerate(names) if not special[i] and not is_byte[i]}
        if any(re.search(f"[^{SPACE}]{SPACE}", n) for n in known):
            raise ValueError("this model has pieces that span words")

        self.byte_ids = np.array([i for i in ids if is_byte[i]], np.int32)
        self.of_char = np.arange(0x110000, dtype=np.int32) + self.size  # unknown characters: above all ids
        for n, i in known.items():
            if len(n) == 1:
                self.of_char[ord(n)] = i
        order = np.argsort([-reader.get_score(i) for i in ids], kind="stable")
        self.rank = np.empty(self.size, np.int32)  # 0: merges first
        self.rank[order] = np.arange(self.size)
        self.by_rank = order.astype(np.int32)

        pairs = {known[n[:k]] * self.size + known[n[k:]]: i for n, i in known.items()
                 for k in range(1, len(n)) if n[:k] in known and n[k:] in known}
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_rank = self.rank[[pairs[k] for k in self.pair_keys.tolist()]]
        # A merge whose piece can go on to merge before its own equals goes alone.
        self.alone = np.zeros(self.size, bool)
        for key, i in pairs.items():
            for part in divmod(key, self.size):
                self.alone[part] |= self.rank[i] < self.rank[part]

        spelled = [b"" if special[i] else bytes([int(names[i][3:-1], 16)]) if is_byte[i]
                   else names[i].replace(SPACE, " ").encode() for i in ids]
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self.byte_counts = np.array([len(s) for s in spelled])
        self.byte_starts = np.cumsum(self.byte_counts) - self.byte_counts
        self.opens_with_space = np.array([s[:1] == b" " for s in spelled])

    def _ranks(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Rank of the piece that each symbol makes with the next one of its word."""
        left, right = symbols[:-1].astype(np.int64), symbols[1:]
        at = np.searchsorted(self.pair_keys, left * self.size + right)
        at[at == len(self.pair_keys)] = 0
        fits = (self.pair_keys[at] == left * self.size + right) & (right < self.size) & (word[:-1] == word[1:])
        return np.append(np.where(fits, self.pair_rank[at], _NO_PAIR), _NO_PAIR)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words end to end, number of ids of each)."""
        symbols = self.of_char[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done = []
        while len(symbols):
            ranks = self._ranks(symbols, word)
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(begins, len(word)))
            best = np.repeat(np.minimum.reduceat(ranks, begins), lengths)
            ended = best == _NO_PAIR
            done.append((symbols[ended], word[ended]))
            hits = np.flatnonzero((ranks == best) & ~ended)
            # Of hits side by side, which overlap, every second one merges.
            runs = np.append(True, np.diff(hits) > 1)[:len(hits)]
            place = np.arange(len(hits)) - np.maximum.accumulate(np.where(runs, np.arange(len(hits)), 0))
            first = np.append(True, np.diff(word[hits]) > 0)[:len(hits)]
            hits = hits[(place % 2 == 0) & (first | ~self.alone[self.by_rank[ranks[hits]]])]
            symbols = symbols.copy()
            symbols[hits] = self.by_rank[ranks[hits]]
            left = ~ended
            left[hits + 1] = False
            symbols, word = symbols[left], word[left]
        symbols = np.concatenate([d[0] for d in done]) if done else np.zeros(0, np.int32)
        word = np.concatenate([d[1] for d in done]) if done else np.zeros(0, np.int64)
        order = np.argsort(word, kind="stable")
        symbols, word = symbols[order], word[order]
        if (unknown := symbols >= self.size).any():
            spelled = [self.byte_ids[list(chr(c).encode("utf-8", "surrogatepass"))] for c in symbols[unknown] - self.size]
            counts = np.ones(len(symbols), np.int64)
            counts[unknown] = [len(s) for s in spelled]
            word = np.repeat(word, counts)
            is_byte = np.repeat(unknown, counts)
            symbols = np.repeat(symbols, counts)
            symbols[is_byte] = np.concatenate(spelled)
        return symbols, np.bincount(word, minlength=len(words))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, as the library's decode gives it: begin and end
        marks vanish, and one leading space goes."""
        ids = ids[self.byte_counts[ids] > 0]
        data = gather(self.bytes, self.byte_starts[ids], self.byte_counts[ids])
        if len(ids) and self.opens_with_space[ids[0]]:
            data = data[1:]
        return data.tobytes().decode("utf-8", "one_mark_a_byte")


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> PieceVocabulary:
    return PieceVocabulary(model)


class PieceEncoder:
    """Encodes texts and remembers the words that it has seen."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Ids of every text, between the model's begin and end ids."""
        if len(self.known) > WORDS_KEPT:
            self._forget()
        known, before = self.known, len(self.known)
        indexes = []
        for text in texts:
            words = _WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []
            indexes.append(np.array([known.setdefault(w, len(known)) for w in words], np.int32))
        if len(known) > before:
            ids, counts = self.vocabulary.encode_words(list(known)[before:])
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(counts) - counts)
            self.ids, self.counts = np.append(self.ids, ids), np.append(self.counts, counts)
        ends = np.array([self.vocabulary.begin, self.vocabulary.end], np.int32)
        for index in indexes:
            yield np.concatenate([ends[:1], gather(self.ids, self.starts[index], self.counts[index]), ends[1:]])


def _batches(model: bytes, row):
    """Encode each text and give ``row(ids, decoded text)`` as the columns beside the others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model)
        encoder = PieceEncoder(vocabulary)
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                part = batch.slice(lo, 1000)
                columns = [row(ids, vocabulary.decode(ids)) for ids in encoder.encode(part["text"].to_pylist())]
                yield pa.record_batch({"_row": part["_row"], **{c: pa.array([x[c] for x in columns]) for c in columns[0]}})
    return run


def _mapped(docs: DataFrame, model_path: str, row, added: str) -> DataFrame:
    """``model_path`` is a file of the driver; the model, under 1 MB, travels with the tasks."""
    with open(model_path, "rb") as file:
        model = file.read()
    names = [f.split()[0] for f in added.split(", ")]
    kept = docs.drop(*names)
    packed = kept.select("text", F.struct(*kept.columns).alias("_row"))
    kind = packed.schema["_row"].dataType.simpleString()
    return packed.mapInArrow(_batches(model, row), f"_row {kind}, {added}").select("_row.*", *names)


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``piece_ids`` (begin and end ids included) and ``decoded``, the
    text that the ids give back.

    Null and empty texts have just the begin and end ids and decode to an empty text.
    Columns named like the new ones are replaced; all others and repeated rows stay.
    """
    return _mapped(docs, model_path, lambda ids, text: {"piece_ids": ids, "decoded": text},
                   "piece_ids array<int>, decoded string")


def piece_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``n_tokens`` and the SHA-256 of the ids (as little-endian 32-bit
    integers) and of the decoded text: enough to compare two encoders or two runs."""
    return _mapped(docs, model_path, lambda ids, text: {
        "n_tokens": len(ids), "ids_sha256": hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
        "decoded_sha256": hashlib.sha256(text.encode()).hexdigest()},
        "n_tokens long, ids_sha256 string, decoded_sha256 string")
