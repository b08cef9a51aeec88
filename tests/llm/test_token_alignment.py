"""Token alignment against a brute-force version built from the tokenizer libraries."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from payfold.llm.token_alignment import align_tokenizers, link_strengths
from payfold.session import cut_lineage

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_FILE, PIECE_FILE = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
#: Odd texts made up for this test: special tokens as text, rare characters, blanks.
TEXTS = [None, "", " ", "\n", "word", "Tokenization isn't   trivial.", "Tokenization isn't   trivial.",
         "a <|endoftext|> b <s> </s> <0x41> <unk>", "tabs\tand\r\nlines \x0b\x1c end ", "▁marks▁", "naïve café 漢字 🙂🙂 №",
         "x" * 3000, "the quick brown fox " * 5000, "\x00zero\x00", "1234567890 3.14159 10,000"]


def expected(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel
    a, b = Tokenizer.from_file(BYTE_FILE), SentencePieceProcessor(model_file=PIECE_FILE)
    a.encode_special_tokens = True
    plain = ByteLevel(add_prefix_space=False, use_regex=False)
    rows = []
    for text in texts:
        if not text:
            rows.append((0, 0, "", []))
            continue
        coded = a.encode(" " + text, add_special_tokens=False)
        ids = b.encode(text)
        spelled = [bytes([int(p[3:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                   for i in ids for p in [b.id_to_piece(i)]]
        whole = "".join(x for x, _ in plain.pre_tokenize_str(" " + text))
        if "".join(coded.tokens) != whole or b"".join(spelled) != f" {text}".encode():
            rows.append((0, 0, "", []))
            continue
        ends = []
        for lengths in ([len(t) for t in coded.tokens], [len(s) for s in spelled]):
            total, at = 0, {}
            for i, n in enumerate(lengths):
                total += n
                at[total] = i
            ends.append(at)
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            k, m = ends[0][end] + 1, ends[1][end] + 1
            groups.append(",".join(map(str, coded.ids[i:k])) + "|" + ",".join(map(str, ids[j:m])))
            links.append((coded.ids[k - 1], ids[m - 1]))
            i, j = k, m
        rows.append((len(coded.ids), len(ids), ";".join(groups), links))
    return rows


@pytest.fixture(scope="module")
def aligned(spark):
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string")
    return cut_lineage(align_tokenizers(docs, BYTE_FILE, PIECE_FILE))


def test_groups_equal_brute_force(aligned):
    rows = {r["doc_id"]: r for r in aligned.collect()}
    for i, (n_a, n_b, groups, links) in enumerate(expected(TEXTS)):
        r = rows[i]
        assert (r["n_a"], r["n_b"], r["groups"], r["n_groups"]) == (n_a, n_b, groups, len(links)), TEXTS[i]
        assert [(x >> 32, x & 0xFFFFFFFF) for x in r["links"]] == links
    assert rows[9]["n_a"] == 0  # the mark stands for a space, so this text is not spelled out again


def test_strengths_count_links_over_the_corpus(aligned):
    links = [x for *_, x in expected(TEXTS)]
    count = Counter(x for text in links for x in text)
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(n, highest.get(b, 0))
    for r in link_strengths(aligned).collect():
        own = links[r["doc_id"]]
        assert (r["n_links"], r["n_best"], r["count_sum"]) == (
            len(own), sum(count[x] == highest[x[1]] for x in own), sum(count[x] for x in own))


def test_empty_table(spark, aligned):
    none = aligned.select("doc_id", "text").limit(0)
    assert link_strengths(align_tokenizers(none, BYTE_FILE, PIECE_FILE)).count() == 0
    blank = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert link_strengths(align_tokenizers(blank, BYTE_FILE, PIECE_FILE)).first()["count_sum"] == 0
