"""Hard negatives, ranked search and chat formatting against plain statements of what they compute.

All vectors, texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickstats.llm import chat_format, hard_negatives, ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("shape", [(1, 1, 1), (16, 16, 16), (17, 33, 65), (100, 64, 130), (40, 3, 90), (64, 0, 64)])
def test_recursive_product_is_exact(shape):
    r = np.random.default_rng(1)
    a, b = (r.integers(-(1 << 40), 1 << 40, s) for s in (shape[:2], shape[1:]))
    assert (hard_negatives.product(a, b) == a @ b).all()


def vectors() -> list[tuple]:
    r = random.Random(3)
    numbers = lambda n: [r.choice([-1.0, -0.5, -0.25, 0.0, 0.1, 0.3, 0.7, 1.0]) for _ in range(n)]
    rows = [(i, i % 3, numbers(r.choice([20, 20, 20, 7]))) for i in range(150)]
    rows += [(200 + i, i % 2, rows[10][2]) for i in range(30)]  # ties
    rows += [rows[5], rows[5], (None, 1, numbers(20)), (300, None, numbers(20)), (301, 1, None), (302, 1, [0.5, None]),
             (303, 1, [0.5, float("nan")]), (304, 1, [float("inf")]), (305, 1, [])]
    return [(*x, 9, "x", 1.5, 7) for x in rows]


VECTORS = "vec_id long, label int, embedding array<double>, id long, cell string, score double, `rank` int"


@pytest.mark.parametrize("tiles", [None, (8, 16, 40, 400)])
def test_hard_negatives(spark, monkeypatch, tiles):
    if tiles:  # several tiles, slices and groups
        for name, value in zip(("TILE", "SLICE_ROWS", "GROUP_NUMBERS"), (tiles[:2], *tiles[2:]), strict=True):
            monkeypatch.setattr(hard_negatives, name, value)
    table = spark.createDataFrame(vectors(), VECTORS)
    rows = {}
    for i, label, values, *_ in vectors():
        if None not in (i, label, values) and all(x is not None and math.isfinite(x) for x in values):
            rows[i] = (label, [math.floor(256 * x) for x in values])
    score = lambda a, b: sum(x * y for x, y in zip(rows[a][1], rows[b][1], strict=False))
    expected = set()
    for a in (i for i in rows if i % 10 == 0):
        order = sorted((i for i in rows if i != a), key=lambda i: (-score(a, i), i))
        for p in [i for i in order if rows[i][0] == rows[a][0]][:5]:
            fits = [i for i in order if rows[i][0] != rows[a][0] and 50 * score(a, p) <= 100 * score(a, i) <= 95 * score(a, p)]
            expected |= {(a, p, k + 1, i, score(a, p), score(a, i)) for k, i in enumerate(fits[:3])}
    found = [tuple(x) for x in hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(expected) > 100 and len(found) == len(expected) and set(found) == expected
    assert hard_negatives.hard_negatives(table.where("vec_id < 0"), F.col("vec_id") % 10 == 0).isEmpty()
    assert hard_negatives.hard_negatives(table, F.lit(False)).isEmpty()


def texts() -> list[tuple]:
    r = random.Random(4)
    words = ["the", "of", "Éa", "ça", *("".join(r.choices("abcdeé7", k=r.randint(2, 3))) for _ in range(60))]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = [(i, r.choice([" ", "-", ", "]).join(r.choices(words, weights, k=r.randint(1, 80)))) for i in range(400)]
    rows += [(400 + i, rows[7][1]) for i in range(70)]  # more copies than places
    return rows + [rows[3], rows[3], (None, rows[4][1]), (500, None), (501, ""), (502, " .,"), (503, "THE " * 20_000 + "ab")]


def best_by_hand(docs: list[tuple], items: dict, size: int) -> set[tuple]:
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    counts = [(i, Counter(WORD.findall(lower(text)))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, length, holders = len(counts), sum(c.total() for _, c in counts), Counter(w for _, c in counts for w in c)
    weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for w, n in holders.items()}
    out = set()
    for item, text in items.items():
        scores = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n_docs // length
            score = sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in set(WORD.findall(lower(text))) & c.keys())
            if score:
                scores.append((-score, i is None, i))
        out |= {(item, k + 1, i, -s) for k, (s, _, i) in enumerate(sorted(scores, key=lambda x: x[:2] + (x[2] or 0,))[:size])}
    return out


@pytest.mark.parametrize("limits", [None, (4000, 20, 60)])
def test_ranked_search(spark, monkeypatch, limits):
    if limits:  # small tables, several groups of items and several passes
        for name, value in zip(("TABLE_NUMBERS", "TABLE_WORDS", "WORDS_PER_PASS"), limits, strict=True):
            monkeypatch.setattr(ranked_search, name, value)
    rows = texts()
    items = [(i, rows[i * 11][1]) for i in range(12)] + [(20, None), (21, ""), (22, "unheard"), (23, rows[7][1]), (0, "extra THE"), (None, "ab the")]
    together = {}
    for i, text in items:
        together[i] = f"{together.get(i, '')} {text or ''}"
    docs = spark.createDataFrame([(*x, 1, "w", 5) for x in rows], "doc_id long, text string, length int, words string, item int")
    found = ranked_search.best_documents(
        docs.repartition(3), spark.createDataFrame([(*x, 2.5, "s") for x in items], "item_id int, text string, score double, item string"), 50)
    found = [tuple(x) for x in found.collect()]
    expected = best_by_hand(rows, together, 50)
    assert len(found) == len(expected) and set(found) == expected
    empty = docs.where("doc_id < 0").select("doc_id", "text")
    items = spark.createDataFrame(items, "item_id int, text string")
    assert ranked_search.best_documents(empty, items).isEmpty() and ranked_search.best_documents(docs, items.where("item_id < 0")).isEmpty()


def test_word_counts_of_long_texts(monkeypatch):
    text = ("Aé b-" * 2000 + "x" * 5000 + " b").encode()
    whole = ranked_search.word_counts(text)
    monkeypatch.setattr(ranked_search, "BATCH_BYTES", 7)
    assert ranked_search.word_counts(text) == whole == {b"a\xc3\xa9": 2000, b"b": 2001, b"x" * 5000: 1}


def test_escaping_gives_every_text_back():
    r = random.Random(2)
    bits = ["<", "|", "\\", "[", "/", "INST]", "s>", "<|end|>\n", "<|image|>", "<<SYS>>", "a", "\n", "</s>", "[/INST]", "é"]
    for _ in range(20_000):
        text = "".join(r.choices(bits, k=r.randint(0, 8)))
        hidden = chat_format.escape(text)
        assert chat_format.unescape(hidden) == text
        assert not any(x in hidden for x in ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_typed_parts():
    part = lambda kind, **own: {"kind": kind, **dict.fromkeys(("text", "reference", "width", "height", "seconds", "pages")), **own}
    turns = [
        {"role": "user", "parts": [part("text", text="See <|image|>"), part("image", reference="a.png", width=57, height=28),
                                   part("document", reference="b.pdf", pages=2), part(None, text="<"), part("text", text="|end|>\n")]},
        {"role": "assistant", "parts": [part("text", text="Well"), part("audio", reference="c.wav", seconds=1.5), part("text", text=" [INST]")]},
        {"role": "odd\n\\role<|", "parts": None},
        {"role": None, "parts": [None, part("image")]},
    ]
    found = chat_format.format_turns(turns, chat_format.PartVisitor())
    assert found["text"].startswith("<|turn|>user\nSee <\\|image|><|image|><|document|><\\|end|>\n<|end|>\n<|turn|>assistant\nWell<|audio|> [\\INST]")
    assert [(x["kind"], x["reference"], x["tokens"]) for x in found["attachments"]] == [
        ("image", "a.png", 3), ("document", "b.pdf", 2048), ("audio", "c.wav", 38), ("image", None, 1)]
    assert all(found["text"][x["position"]:].startswith(f"<|{x['kind']}|>") for x in found["attachments"])
    assert found["attachment_tokens"] == 2090 and found["n_turns"] == 4
    assert list(chat_format.loss_texts(found["text"], found["loss"])) == ["Well", " [INST]"]
    assert chat_format.parse_turns(found["text"], found["attachments"]) == [
        {"role": "user", "parts": [{"kind": "text", "text": "See <|image|>"}, {"kind": "image", "reference": "a.png"},
                                   {"kind": "document", "reference": "b.pdf"}, {"kind": "text", "text": "<|end|>\n"}]},
        {"role": "assistant", "parts": [{"kind": "text", "text": "Well"}, {"kind": "audio", "reference": "c.wav"}, {"kind": "text", "text": " [INST]"}]},
        {"role": "odd\n\\role<|", "parts": []},
        {"role": "", "parts": [{"kind": "image", "reference": None}]},
    ]
    with pytest.raises(ValueError, match="video"):
        chat_format.format_turns([{"role": "user", "parts": [part("video")]}], chat_format.PartVisitor())


def test_conversations(spark):
    rows = [(1, 1, "assistant", "b</s>"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, None, None), (3, None, "assistant", ""),
            (None, 0, "user", "x" * 1_000_000), (None, 1, "assistant", "<|end|>\n" * 100_000)]
    messages = spark.createDataFrame([(*x, "t", "l") for x in rows], "conv_id long, turn long, role string, text string, turns string, loss string")
    formatted = chat_format.format_conversations(messages.withColumn("parts", chat_format.text_part(F.col("text"))))
    found = {x["conv_id"]: x for x in formatted.collect()}
    said = lambda i: [(t["role"], "".join(p["text"] for p in t["parts"])) for t in chat_format.parse_turns(found[i]["text"])]
    learnt = lambda i: "".join(chat_format.loss_texts(found[i]["text"], found[i]["loss"]))
    assert said(1) == [("user", "a"), ("user", "a"), ("assistant", "b</s>")] and learnt(1) == "b</s>"
    assert said(2) == [("", "")] and said(3) == [("assistant", "")] and learnt(2) == learnt(3) == ""
    assert said(None) == [("user", "x" * 1_000_000), ("assistant", "<|end|>\n" * 100_000)] and learnt(None) == "<|end|>\n" * 100_000
    empty = messages.where("conv_id < 0").withColumn("parts", chat_format.text_part(F.col("text")))
    assert chat_format.format_conversations(empty).isEmpty()


def test_items_of_a_folder(spark, small):
    from clickstats.llm import queries

    docs = [tuple(x) for x in spark.read.parquet(small + "/documents.parquet").select("doc_id", "text").collect()]
    items = {x["item_id"]: x["text"] for x in spark.read.parquet(small + "/benchmark.parquet").collect()}
    found = [tuple(x) for x in queries.documents_for_items(spark, small).collect()]
    expected = best_by_hand(docs, items, 50)
    assert len(found) == len(expected) and set(found) == expected
