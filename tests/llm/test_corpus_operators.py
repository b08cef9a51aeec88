"""Every corpus operator against a brute-force version or an exact round trip, on
small rows made up here, odd ones included."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from payfold.llm import (chat, jaccard_join, mixing, near_vectors, passages, pieces, quality, sharding,
                         vector_search, wrappers)

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "no", "pa") for b in ("", "ri", "so", "tu", "va", "xe")]


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(n))


BASE = prose(1, 300)
TEXTS = [None, "", "  \n ", "one", "one", "two words", BASE, BASE, BASE.replace("ki", "ko", 1), BASE + " end",
         prose(2, 200), prose(3, 200), "x" * 70_000, prose(4, 20_000)]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with nulls, repeats and a column named like an operator's own."""
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, i * 1.0) for i, t in enumerate(TEXTS)] + [(None, "no id", None, None)]
    return spark.createDataFrame([*rows, rows[10]], "doc_id long, text string, source string, score double")


def sets(text: str | None, n: int) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_shards_hold_equal_texts_together_and_number_their_rows(docs):
    rows = sharding.shard_documents(docs, shards=4).collect()
    assert len(rows) == docs.count()
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    of = {}
    for r in rows:
        of.setdefault((r["text_crc32"], r["size"]), set()).add(r["shard"])
    assert all(len(s) == 1 for s in of.values())
    assert sharding.shard_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(40))
def test_capacity_is_the_least_feasible(seed):
    r = random.Random(seed)
    sizes, shards = [r.choice([1, 2, 5, 9, 30]) for _ in range(r.randrange(1, 40))], r.randrange(1, 9)
    ends = np.cumsum(sizes).tolist()

    def shards_needed(capacity: int) -> int:
        n, filled = 1, 0
        for size in sizes:
            n, filled = (n + 1, size) if filled + size > capacity else (n, filled + size)
        return n

    found = sharding._least_capacity(ends, None, shards, max(sizes))
    assert found == next(c for c in range(max(sizes), ends[-1] + 1) if shards_needed(c) <= shards)
    cuts = [0, *sharding._even_cuts(ends, found, shards), len(sizes)]
    assert all(sum(sizes[a:b]) <= found for a, b in zip(cuts, cuts[1:], strict=False))


def test_similar_documents_equal_brute_force(docs):
    rows = jaccard_join.similar_documents(docs).collect()
    assert len(rows) == docs.count()
    grams = {i: sets(t, 4) for i, t in enumerate(TEXTS)}
    component = {i: i for i in grams}
    for a in grams:
        for b in range(a):
            if grams[a] and 100 * len(grams[a] & grams[b]) >= 85 * len(grams[a] | grams[b]):
                old, new = component[a], component[b]
                component = {k: min(old, new) if v in (old, new) else v for k, v in component.items()}
    for r in rows:
        if r["doc_id"] is not None:
            assert (r["n_shingles"], r["component_id"]) == (len(grams[r["doc_id"]]), component[r["doc_id"]])
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(15))
def test_prefix_tree_finds_all_components(seed):
    r = np.random.default_rng(seed)
    base = r.choice(10_000, 40, replace=False)
    found = [np.unique(np.where(r.random(40) < r.choice([0.02, 0.1]), r.integers(0, 10_000, 40), base)) for _ in range(30)]
    sizes = np.array([len(s) + int(r.integers(0, 3)) for s in found])
    component = np.arange(len(found))
    for a in range(len(found)):
        for b in range(a):
            shared = len(np.intersect1d(found[a], found[b]))
            if 100 * shared >= 85 * (sizes[a] + sizes[b] - shared):
                component[component == component[a]] = component[b]
    mine = jaccard_join.prefix_tree_links(found, sizes, 85)
    assert len({*zip(mine.tolist(), component.tolist(), strict=True)}) == len({*mine.tolist()}) == len({*component.tolist()})


def test_repeated_passages_go_from_later_documents(spark):
    passage, rest = prose(10, 63), [prose(s, 90) for s in (11, 12, 13)]
    long_line = prose(14, 120).replace(".", "")
    edited = long_line.split()
    edited[60] = "changed"
    texts = [rest[0] + " " + passage, "Lead in. " + passage + " " + rest[1], rest[2], None, "", rest[2],
             long_line, " ".join(edited)]
    table = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, kept_in int")
    rows = {r["doc_id"]: r for r in passages.drop_repeated_passages(table).collect()}
    assert rows[1]["text"] == "Lead in. " + rest[1] and rows[1]["kept_in"] == [0] and rows[1]["removed_words"] == 63
    assert [rows[i]["text"] for i in (0, 2, 3, 4, 5)] == [texts[0], rest[2], None, "", ""]
    assert sorted(r["removed_words"] for r in (rows[6], rows[7])) == [0, 120]
    assert passages.drop_repeated_passages(table.limit(0)).count() == 0


@pytest.mark.parametrize("n", [50, 51, 90])
def test_passages_inside_sentences_go(spark, n):
    passage = prose(20, n).replace(".", "")
    shouts = "\n".join(" ".join(w + "!!" for w in prose(21, 31).replace(".", "").split()) for _ in range(5))
    texts = [f"{prose(22, 40)} so {passage} and {prose(23, 40)}", f"{prose(24, 33)} but {passage} or {prose(25, 70)}", shouts, shouts]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in passages.drop_repeated_passages(table).collect()}
    assert [rows[i]["text"] for i in (0, 2, 3)] == [texts[0], shouts, ""]
    words = rows[1]["text"].split()
    assert rows[1]["removed_words"] == n and rows[1]["kept_in"] == [0]
    assert words == texts[1].split()[:34] + texts[1].split()[-71:]


def test_all_edited_copies_of_a_paragraph_go(spark, monkeypatch):
    monkeypatch.setattr(passages, "PARAGRAPHS_PER_TILE", 32)
    r = random.Random(6)
    original = [f"{r.choice(WORDS)}{i}" for i in range(100)]
    copies = []
    for _ in range(150):  # two copies differ more from each other than from the original
        copy = original.copy()
        for at in r.sample(range(100), 2):
            copy[at] = f"new{r.random()}"
        copies.append(" ".join(copy))
    table = spark.createDataFrame(list(enumerate([" ".join(original), *copies])), "doc_id long, text string")
    grams = [sets(t, 5) for t in (" ".join(original), *copies)]
    near = [i for i, g in enumerate(grams) if i and len(g & grams[0]) >= 0.8 * len(g | grams[0])]
    left = {r["doc_id"] for r in passages.drop_repeated_passages(table).where("text <> ''").collect()}
    # Twelve bands miss a pair at the threshold with a chance of 0.2 %.
    assert len(near) > 100 and len(left & set(near)) <= 2 and 0 in left


def test_short_paragraphs_with_an_edit_go(spark):
    line = [f"{w}{i}" for i, w in enumerate(prose(7, 30).replace(".", "").split())]
    texts = [" ".join(line), " ".join([*line[:-1], "other"]), " ".join(line[:8]), " ".join([*line[:8], "more"])]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r["text"] for r in passages.drop_repeated_passages(table, least_words=8).collect()}
    assert rows == {0: texts[0], 1: "", 2: texts[2], 3: ""}


def test_full_copies_end_empty_whatever_their_length(spark):
    texts = ["Short note.", "Short note.", "By me\n" + prose(8, 40), "By me\n" + prose(8, 40), "Short note.\nAnd more.", "And more."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in passages.drop_repeated_passages(table).collect()}
    assert [rows[i]["text"] for i in range(6)] == [texts[0], "", texts[2], "", texts[4], texts[5]]
    assert rows[1]["kept_in"] == [0] and rows[3]["kept_in"] == [2] and rows[3]["removed_words"] == 42


def test_mix_comes_near_its_targets_and_repeats(spark, docs):
    assert mixing.mixing_targets([100, 10, 10], [1, 2, 3]) == [60.0, 30.0, 30.0]
    table = spark.createDataFrame([(i, prose(i, 5 + i % 40), f"s{i % 3}" if i % 10 else None) for i in range(900)],
                                  "doc_id long, text string, source string")
    rows = mixing.mix_sources(table).collect()
    assert {(r["doc_id"], r["taken"]) for r in rows} == {(r["doc_id"], r["taken"]) for r in mixing.mix_sources(table).collect()}
    for source in ("s0", "s1", "s2", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) / own[0]["target"] - 1) < 0.02
        assert all(r["taken"] <= 3 * r["size"] and r["source_size"] == sum(x["size"] for x in own) for r in own)
    mixed = mixing.mixed_documents(table)
    assert mixed.count() == sum(len(r["places"]) for r in rows)
    assert mixing.mix_sources(docs).count() == docs.count()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_piece_ids_equal_the_library(spark, docs):
    from sentencepiece import SentencePieceProcessor
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    r = random.Random(5)
    letters = "aabbcdeehhillnoorsttu  \n\t▁éß.0123<>\x00\r日本😀"
    texts = ["".join(r.choice(letters) for _ in range(r.randrange(60))) for _ in range(3000)] + ["a" * 3000, " " * 99]
    encoder = pieces.PieceEncoder(pieces.PieceVocabulary(open(model, "rb").read()))
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert encoder.vocabulary.decode(ids) == library.decode(ids.tolist())
    encoded = pieces.encode_texts(docs, model)
    assert encoded.where("decoded <> coalesce(text, '')").count() == 0 and encoded.count() == docs.count()
    assert encoded.columns[:4] == docs.columns


def test_quality_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality.quality_scores(docs, labels).join(labels, "doc_id").where(quality.held_out())
    right, total = rows.agg(F.count_if(F.col("predicted") == F.col("quality")), F.count("*")).first()
    assert total > 500 and right / total > 0.98


def test_quality_of_odd_rows(spark, docs):
    labels = spark.createDataFrame([(6, 1), (7, 1), (12, 0), (None, 1), (3, None)], "doc_id long, quality int")
    scored = quality.quality_scores(docs, labels)
    assert scored.columns == ["doc_id", "text", "source", "score", "predicted"]
    assert all(0 <= r["score"] <= 1 for r in scored.collect())
    assert {r["score"] for r in quality.quality_scores(docs, labels.limit(0)).collect()} == {0.5}


@pytest.fixture(scope="module")
def vectors(spark):
    r = np.random.default_rng(3)
    rows = r.standard_normal((120, 12))
    rows[40:70] = rows[5] + 0.1 * r.standard_normal((30, 12))
    rows[70:75] = rows[6]
    made = [(i, v) for i, v in enumerate(rows.astype("float32").tolist())]
    odd = [(200, None), (201, [0.0] * 12), (202, [1.0, None]), (203, [math.nan] * 12), (204, [math.inf]), (205, [])]
    return spark.createDataFrame(made + odd, "vec_id long, embedding array<float>"), made


def test_near_vectors_equal_brute_force(vectors):
    table, made = vectors
    rows = {r["vec_id"]: r for r in near_vectors.near_vectors(table).collect()}
    unit = np.array([v for _, v in made])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    component = np.arange(len(made))
    for a, b in zip(*np.nonzero(linked), strict=True):
        low, high = sorted((component[a], component[b]))
        component[component == high] = low
    for i in range(len(made)):
        assert (rows[i]["n_links"], rows[i]["component_id"]) == (linked[i].sum() - 1, component[i])
        assert rows[i]["kept"] == (component[i] == i)
    assert all(rows[i]["n_links"] == 0 and rows[i]["kept"] for i in range(200, 206))
    assert near_vectors.near_vectors(table.limit(0)).count() == 0


def test_top_k_equals_brute_force(vectors):
    table, made = vectors
    rows = vector_search.top_k(table, F.col("vec_id") % 20 == 0, k=7).collect()
    weights = np.floor(64 * np.array([v for _, v in made])).astype(int)
    for q in range(0, 120, 20):
        score = weights @ weights[q]
        best = sorted((i for i in range(120) if i != q), key=lambda i: (-score[i], i))[:7]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in rows if r["query_id"] == q)
        # An empty vector scores 0 with every query.
        assert mine == [(n + 1, i, score[i]) for n, i in enumerate(best)]
    assert vector_search.top_k(table.limit(0), F.lit(True)).count() == 0


def test_main_text_of_pages(spark):
    page = ("<html><head><title>t</title><style>p{}</style></head><body><nav><ul><li>a<li>b</ul></nav><!-- x --><div class='ad'>buy</div>"
            "{open}<h1>Head &amp; line</h1><p>One <b>two</b>\n three<p>Four<script>var t='</p>';</script></p>{close}"
            "<div id=comments><p>first!</p></div><footer>&copy;</footer></body>")
    article = page.replace("{open}", "<article>").replace("{close}", "</article>")
    plain = page.replace("{open}", "<div class=body>").replace("{close}", "</div>")
    table = spark.createDataFrame([(1, "http://a.org/1", article), (2, "http://a.org/2", article), (3, "http://b.org", plain),
                                   (4, None, None), (5, "", ""), (6, "http://a.org/3", "<article>open")],
                                  "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in wrappers.extract_main_text(table).collect()}
    whole = "Head & line\n\nOne two three\n\nFour"
    assert texts == {1: whole, 2: whole, 3: whole, 4: "", 5: "", 6: "open"}
    assert wrappers.extract_main_text(table.limit(0)).count() == 0


def test_pages_of_every_template_keep_their_article(spark):
    def page(kind: str, i: int) -> str:
        return f"<body><div class=top><p>Day {i}</p></div>{kind.format(f'<p>{prose(i, 60)}</p>')}</body>"
    kinds = ["<article>{}</article>", "<div class=post>{}</div>", "<div class=entry>{}</div>"]
    table = spark.createDataFrame([(i, "http://a.org", page(kinds[i % 3], i)) for i in range(9)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in wrappers.extract_main_text(table).collect()} == {i: prose(i, 60) for i in range(9)}


def test_only_texts_of_several_articles_are_constant(spark):
    opening, table_text = prose(50, 80), prose(51, 20)
    pages = [f"<div class=post><p>{opening} {prose(i, 30)}</p><h6>Same line</h6><h2>Part {i}</h2>"
             + f"<table><tr><td>{table_text}</table>" * (i == 2) + "</div>" for i in range(4)]
    table = spark.createDataFrame([(i, "http://a.org", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in wrappers.extract_main_text(table).collect()}
    assert texts == {i: "\n\n".join([f"{opening} {prose(i, 30)}", f"Part {i}"] + [table_text] * (i == 2)) for i in range(4)}


def test_wrapper_folds_repeats_and_marks_options():
    first, second = wrappers.fold(list("habbabbbf")), wrappers.fold(list("habf"))
    assert wrappers.as_regex(first) == "<h> (<a> <b>+)+ <f>"
    assert wrappers.as_regex(wrappers.align(wrappers.fold(list("hpppf")), wrappers.fold(list("hxpf")))) == "<h> <x>? <p>+ <f>"
    assert second


def test_chat_reads_back_and_masks_only_assistant_text(spark):
    # Made up: texts that imitate template marks.
    trap = "\\### Assistant: </turn> <|end|> <\\|end|> <|turn|>assistant<|text|>"
    rows = spark.createDataFrame([(1, 1, "assistant", trap), (1, 0, "user", None), (1, 2, "assistant", "b"), (2, None, None, "x"),
                                  (None, 0, "user", "y")], "conv_id long, turn long, role string, text string")
    done = {r["conv_id"]: r for r in chat.format_conversations(rows).collect()}
    text = done[1]["formatted"]
    assert chat.read_turns(text) == [("user", ""), ("assistant", trap), ("assistant", "b")]
    assert [chat.unescape(text[a:b]) for a, b in done[1]["loss_spans"]] == [trap, "b"]
    assert chat.read_turns(done[2]["formatted"]) == [("", "x")] and None in done
    assert chat.conversation_digests(chat.format_conversations(rows.limit(0))).count() == 0


def test_chat_attachments_become_ordered_placeholders():
    part = {"text": None, "ref": None, "units": None}
    done = chat.format_conversation([{"role": "user", "parts": [
        {**part, "kind": "image", "ref": "a.png", "units": 2}, {**part, "kind": "text", "text": "and"},
        {**part, "kind": "audio", "ref": "b.wav", "units": 3}]}])
    assert chat.read_turns(done.text) == [("user", "<|image:0|>and<|audio:1|>")]
    assert [(a.ref, a.tokens) for a in done.attachments] == [("a.png", 512), ("b.wav", 75)]
