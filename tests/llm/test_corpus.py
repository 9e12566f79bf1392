"""The corpus operators against plain statements of what they compute.

The texts are made up from a few syllables, with copies, shared passages, nulls,
empty texts, repeated rows and columns whose names the operators use themselves.
"""

from __future__ import annotations

import base64
import hashlib
import io
import math
import os
import random
import re
import zipfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from clickstats.llm import (decontamination, lattice, line_chunks, mixing, quality, repeated_spans, sharding, simhash,
                            token_files, web_archives)
from clickstats.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, text_key string, shard string, "
          "word string, start string, `row` string, domain string, root string, bucket string, hash string")


def made_up_texts() -> list[tuple]:
    r = random.Random(5)
    syllable = ["ka", "lo", "mi", "ré", "ta", "Zu", "no", "#", "pe"]
    word = lambda: "".join(r.choices(syllable, k=r.randint(1, 3)))
    passage = [" ".join(word() for _ in range(n)) for n in (12, 40, 60)]
    texts: list[str | None] = [None, "", " \n\t", "one", "two words", "x " * 3000, "y" * 5000]
    for i in range(60):
        parts = ["\n".join(" ".join(word() for _ in range(r.randint(1, 30))) for _ in range(r.randint(1, 6)))]
        if i % 4 == 0:
            parts.insert(r.randint(0, 1), r.choice(passage))
        texts.append(r.choice([" ", "\n", "  "]).join(parts))
    texts += texts[10:20] + [texts[12] + " end"]
    rows = [(i, t, r.choice(["en", "de", None]), r.choice(["a", "b", None])) for i, t in enumerate(texts)]
    rows += [rows[15], rows[15], (None, texts[16], "en", "a"), (None, None, None, None), (3, "another text for three", "en", "b")]
    return [(*x, 1, *"abcdefghi") for x in rows]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts")) + "/documents"
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id < -1")


def same(found, expected):
    order = lambda x: tuple((v is None, v if v is not None else 0) for v in x)
    assert sorted(map(tuple, found), key=order) == sorted(expected, key=order)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_quality_statistics(docs, rows, none):
    expected = []
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        inside = {j for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                         len(lines) - len(set(lines)), len(inside), len(words) < 20 or 100 * len(inside) > 30 * len(words)))
    found = quality.judge(docs, min_group=10)
    same(found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect(), expected)
    assert found.where("base_failed and kept").isEmpty()
    assert quality.judge(none).isEmpty()


def test_quality_outliers_go_and_ordinary_texts_stay(spark):
    r = random.Random(1)
    text = lambda stop: " ".join("".join(r.choices("abcdeilmnorst", k=r.randint(3, 8))) + stop for _ in range(r.randint(40, 200)))
    made = [(i, text("|" if i % 10 == 0 else ""), "en", "a") for i in range(400)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, source string")
    kept = {x.doc_id for x in quality.keep_good(docs).select("doc_id").collect()}
    assert kept == {i for i in range(400) if i % 10}


def simple_fingerprint(text: str | None) -> int:
    words = WORD.findall(lower(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(docs, rows, none):
    prints = [simple_fingerprint(x[1]) for x in rows]
    group = {p: p for p in prints}
    for _ in range(len(group)):
        group = {p: min(group[q] for q in group if (p ^ q).bit_count() <= 3) for p in group}
    ids = defaultdict(list)
    for x, p in zip(rows, prints, strict=True):
        if x[0] is not None:
            ids[group[p]].append(x[0])
    found = simhash.near_duplicates(docs).select("doc_id", F.hex("print"), "component_id").collect()
    same(found, [(x[0], f"{p:X}", min(ids[group[p]], default=None)) for x, p in zip(rows, prints, strict=True)])
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    same(kept.select("doc_id", "text_key").collect(), [(min(x), "a") for x in ids.values()])
    assert simhash.near_duplicates(none).isEmpty()


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_links_join_all_within_the_radius(spark, radius):
    r = random.Random(radius)
    values = [r.getrandbits(64) for _ in range(40)]
    for v in values[:30]:
        for _ in range(4):
            values.append(v ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 5))))
    values = sorted(set(values))
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    links = simhash.links(spark.createDataFrame([(signed(v),) for v in values], "print long"), radius)
    found = {x.node: x.root for x in components(links).collect()}
    root = {v: v for v in values}
    for _ in values:
        root = {v: min((root[w] for w in values if (v ^ w).bit_count() <= radius), key=signed) for v in values}
    assert {signed(v): found.get(signed(v), signed(v)) for v in values} == {signed(v): signed(x) for v, x in root.items()}


def test_components_of_a_long_path(spark):
    nodes = list(range(300))
    random.Random(2).shuffle(nodes)
    edges = spark.createDataFrame(list(zip(nodes, nodes[1:], strict=False)), "node long, other long")
    assert {(x.node, x.root) for x in components(edges).collect()} == {(n, 0) for n in range(1, 300)}


def test_benchmark_hits(spark, docs, rows, none):
    texts = [x[1] or "" for x in rows]
    items = [(1, texts[7]), (2, " ".join(texts[11].split()[:12])), (3, "another text"), (None, "THREE"), (5, None), (6, "#"), (2, texts[30])]
    separators = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    expected = []
    windows = defaultdict(set)
    for name, text in items:
        words = separators.findall(lower(text))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i:i + size])].add("" if name is None else str(name))
    for doc_id, text, *_ in rows:
        words, hit, names = separators.findall(lower(text)), set(), set()
        for size in range(1, 11):
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i:i + size])):
                    names |= found
                    hit |= set(range(i, i + size))
        expected.append((doc_id, len(words), len(hit), sorted(names)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    same(decontamination.benchmark_hits(docs, benchmark).drop("text_key").collect(), expected)
    clean = decontamination.keep_uncontaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(x[2] == 0 for x in expected)
    assert decontamination.benchmark_hits(none, benchmark).isEmpty()
    assert decontamination.benchmark_hits(docs, benchmark.where("false")).where("n_hit > 0").isEmpty()


def test_mix_meets_budgets(spark, docs, none):
    made = [(i, "w " * 10, "en" if i % 4 else "de", f"s{i % 2}") for i in range(2000)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string, source string")
    counted, plan = mixing.mix(table, {"even": "s0", "odd": "s1"}, {"domain": {"even": 3, "odd": 1}, "language": {"en": 1, "de": 3}}, share=0.8)
    taken = {(x.domain, x.language): x.n for x in mixing.take(counted, plan).groupBy("domain", "language").agg(F.sum("n_tokens").alias("n")).collect()}
    # 16,000 tokens: 12,000 to even (de 9,000, en 3,000) and 4,000 to odd, which has no German.
    assert all(abs(taken[k] - n) <= 10 for k, n in {("even", "de"): 9000, ("even", "en"): 3000, ("odd", "en"): 4000}.items())
    copies = Counter(x.doc_id for x in mixing.take(counted, plan).collect())
    assert max(copies.values()) == 2
    mixed = mixing.mixed_documents(docs, {"x": "a"}, {}, share=1.0)
    assert mixed.columns == docs.columns and mixed.count() > 50
    assert mixing.mixed_documents(none, {}, {}).isEmpty()


def test_mix_takes_as_many_tokens_as_there_are(spark):
    made = [(i, "w " * 10, "en", "s" if i % 4 else "t") for i in range(1000)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string, source string")
    in_proportion = mixing.mixed_documents(table, {}, {"origin": {"s": 3, "t": 1}})
    assert sorted(x.doc_id for x in in_proportion.collect()) == list(range(1000))
    assert abs(mixing.mixed_documents(table, {}, {}).count() - 1000) <= 1


@pytest.mark.parametrize("seed", [1, 2, 99])
def test_mix_takes_the_due_part_with_any_seed(spark, seed):
    made = [(i, "w " * 10, "en", "s") for i in range(2000)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string, source string")
    assert abs(mixing.mixed_documents(table, {}, {}, share=0.3, seed=seed).count() - 600) <= 1


def test_full_sources_pass_their_share_to_siblings_first(spark):
    made = [(i, "w " * 10, "en", "s1") for i in range(10)] + [(i, "w " * 10, "en", "s2") for i in range(10, 1000)] + [
        (i, "w " * 10, "en", "t") for i in range(1000, 2000)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string, source string")
    counted, plan = mixing.mix(table, {"s": "^s", "t": "^t"}, {}, share=0.5, max_epochs=1)
    taken = {x.origin: x["count"] for x in mixing.take(counted, plan).groupBy("origin").count().collect()}
    assert taken["s1"] == 10 and abs(taken["s2"] - 490) <= 1 and abs(taken["t"] - 500) <= 1


def test_shards_hold_all_rows_in_equal_parts(docs, rows, none):
    record = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    found = sharding.shuffle_into_shards(docs, record, shards=7, bucket_bytes=5000)
    places = defaultdict(list)
    for x in found.collect():
        places[x.shard].append(x.slot)
    assert sorted(places) == list(range(7))
    assert all(sorted(x) == list(range(len(x))) for x in places.values())
    assert {len(x) for x in places.values()} <= {len(rows) // 7, len(rows) // 7 + 1}
    same(found.select("doc_id", "text", "root").collect(), [(x[0], x[1], "g") for x in rows])
    again = sharding.shuffle_into_shards(docs, record, shards=7, bucket_bytes=5000)
    assert again.exceptAll(found).isEmpty()
    assert sharding.shuffle_into_shards(none, [F.col("doc_id")]).isEmpty()


def test_repeated_spans(docs, rows, none):
    texts = [WORD.findall(x[1] or "") for x in rows]
    seen = Counter(tuple(w[i:i + 9]) for w in texts for i in range(len(w) - 8))
    expected = []
    for x, w in zip(rows, texts, strict=True):
        gone = {j for i in range(len(w) - 8) if seen[tuple(w[i:i + 9])] > 1 for j in range(i, i + 9)}
        expected.append((x[0], len(w), len(gone), " ".join(v for i, v in enumerate(w) if i not in gone)))
    same(repeated_spans.without_repeated_spans(docs, window=9, gram=3).collect(), expected)
    assert repeated_spans.without_repeated_spans(none).isEmpty()


def test_line_chunks(spark, docs, rows, none):
    r = random.Random(3)
    line = lambda: "".join(r.choices("abcdef ", k=20))
    block = [line() for _ in range(40)]
    made = [(1, "\n".join([line(), *block])), (2, "\n".join([line(), line(), *block, line()])), (3, None), (4, "alone")]
    found = {x.doc_id: x for x in line_chunks.without_repeated_chunks(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert found[1].text == made[0][1] and found[3].text is None and found[4].n_removed == 0
    assert found[2].n_removed > 15 and found[2].n_lines == 43
    kept = found[2].text.split("\n")
    assert len(kept) == 43 - found[2].n_removed and set(made[1][1].split("\n")) - set(block) <= set(kept)
    every = line_chunks.without_repeated_chunks(docs)
    assert every.count() == len(rows)
    assert line_chunks.without_repeated_chunks(none).isEmpty()


def test_short_runs_of_lines_are_found_whole(spark):
    r = random.Random(4)
    line = lambda: "".join(r.choices("abcdef", k=20))
    made = []
    for i in range(70):
        block = [line() for _ in range(2 + i % 7)]
        made += [(2 * i, "\n".join([line(), line(), *block, line()])), (2 * i + 1, "\n".join([line(), *block, line(), line()]))]
    found = line_chunks.without_repeated_chunks(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {x.doc_id: x.n_removed for x in found} == {i: i % 2 * (2 + i // 2 % 7) for i in range(140)}

    common = [(1, "a\n\n\nb\n\nc"), (2, "x\n\n\nb\n\ny"), (3, "u\na\n\nb\nv"), (4, "a\na\na\na")]
    found = line_chunks.without_repeated_chunks(spark.createDataFrame(common, "doc_id long, text string")).collect()
    assert {x.doc_id: x.text for x in found} == {1: common[0][1], 2: common[1][1], 3: "u\nv", 4: "a"}


def test_repeated_lines_against_a_plain_search(docs, rows):
    key = lambda text: (xxhash.xxh64_intdigest(text.encode(), 42) + (1 << 63)) % (1 << 64)
    seen, expected = {}, {}
    for doc_id, text in sorted({x[:2] for x in rows if x[1] is not None}, key=lambda x: (x[0] is not None, x[0] or 0, key(x[1]))):
        lines = text.split("\n")
        at = [i for i, x in enumerate(lines) if WORD.search(x)]
        gone = set()
        for i, j in zip(at, at[1:], strict=False):
            if seen.setdefault((lines[i], lines[j]), (doc_id, text, i)) != (doc_id, text, i):
                gone |= set(range(i, j + 1))
        expected[doc_id, text] = ("\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone))
    assert sum(x[2] for x in expected.values()) > 20
    same(line_chunks.without_repeated_chunks(docs).collect(), [(x[0], *expected.get(x[:2], (None, 1, 0))) for x in rows])


PIECES = [b"a", b"b", b"ab", b"ba", b"aba", *(bytes([b]) for b in range(256) if b not in b"ab")]


def test_lattice_sums_all_segmentations():
    scores = dict(zip(PIECES, np.log(np.linspace(0.3, 0.001, len(PIECES))), strict=True))

    def total(word: bytes) -> float:
        return 1.0 if not word else sum(math.exp(s) * total(word[len(p):]) for p, s in scores.items() if word.startswith(p))

    words = [b"abab", b"b", b"aabba", b"abaabac", "é".encode()]
    found = lattice.spelling(words, lattice.Pieces(PIECES), np.array(list(scores.values())))
    assert np.allclose(np.exp(found), [total(w) for w in words])
    counts = lattice.expected_pieces([b"ab"], lattice.Pieces(PIECES), np.array(list(scores.values())))
    whole, parts = math.exp(scores[b"ab"]), math.exp(scores[b"a"] + scores[b"b"])
    assert np.allclose(counts[:3], [parts / (whole + parts)] * 2 + [whole / (whole + parts)])


def test_long_pieces_take_part_in_spelling(tmp_path):
    """Pieces over eight bytes, some of which begin alike or end within each other."""
    long = [b"abababab", b"ababababa", b"babababab", b"abababababab", b"ababababc", b"a" * 40]
    file = tmp_path / "ranks"
    file.write_bytes(b"\n".join(base64.b64encode(p) + b" %d" % i for i, p in enumerate([b"a", b"b", b"ab", *long])))
    pieces = lattice.read_pieces(str(file))
    assert set(long) <= set(pieces)
    logs = np.log(np.linspace(0.001, 0.0001, len(pieces)))

    def total(word: bytes) -> float:
        ways = [1.0]
        for j in range(1, len(word) + 1):
            ways.append(sum(ways[j - len(p)] * math.exp(s) for p, s in zip(pieces, logs, strict=True) if word[:j].endswith(p)))
        return math.log(ways[-1])

    words = [b"ab" * 8, b"ab" * 4 + b"c", b"ab" * 6, b"xabababababay", b"a" * 41, b"ab", b"ababababd"]
    table = lattice.Pieces(pieces)
    assert np.allclose(lattice.spelling(words, table, logs), [total(w) for w in words])
    for word in words:
        counts = lattice.expected_pieces([word], table, logs)
        assert math.isclose(counts @ np.array([len(p) for p in pieces]), len(word))


def test_text_scores(docs, rows, none):
    held = lambda x: (x[0] or 0) % 3 == 1
    training = [x for x in rows if not held(x)]
    counts = Counter(w for x in training for w in WORD.findall(lower(x[1])))
    n, v = sum(counts.values()) + len(training), len(counts) + 1
    base = lambda c: math.log10((c + 1) / (n + v + 1))
    expected = []
    for x in rows:
        words = WORD.findall(lower(x[1]))
        score = sum(base(counts[w]) for w in words) + base(len(training))
        expected.append((x[0], held(x), len(words) + 1, sum(counts[w] > 0 for w in words) + 1, n, round(score, 5)))
    scored = lattice.score_texts(docs, F.coalesce("doc_id", F.lit(0)) % 3 != 1, PIECES)
    same([(*x[:5], round(x.base_score, 5)) for x in scored.collect()], expected)
    assert scored.where("score > 0 or score is null or isnan(score)").isEmpty()
    assert lattice.score_texts(none, F.lit(True), PIECES).isEmpty()
    assert lattice.score_texts(docs, F.lit(False), PIECES).where("score is null").isEmpty()


def test_long_unseen_words_score_by_their_spelling(spark):
    r = random.Random(6)
    known = ["ab", "aba", "bab", "abab", "c", "é"]
    unseen = ["bbab", "".join(r.choices("ab", k=5000)), "".join(r.choices("abcé", k=4000)), "é" * 300]
    made = [(0, " ".join(known + known[:3]), "en"), (1, " ".join(known[:3] * 2), "en"), *((i, w, "de") for i, w in enumerate(unseen, 2))]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    logs = lattice.fit_pieces(spark.createDataFrame([(w,) for w in known], "word string"), PIECES)

    def spelled(word: bytes) -> float:
        total = [0.0]
        for j in range(1, len(word) + 1):
            ways = [total[j - len(p)] + s for p, s in zip(PIECES, logs, strict=True) if word[:j].endswith(p)]
            total.append(max(ways) + math.log(sum(math.exp(x - max(ways)) for x in ways)))
        return total[-1] / math.log(10)

    scores = {x.doc_id: x.score for x in lattice.score_texts(docs, F.col("doc_id") < 2, PIECES).collect()}
    expected = [spelled(w.encode()) for w in unseen]
    assert min(expected) < -1000
    assert np.allclose([scores[i] - scores[2] for i in range(2, 6)], np.array(expected) - expected[0])

    # Without any word seen once, unseen words are still possible.
    twice = docs.where("doc_id > 1").unionByName(spark.createDataFrame([(0, "ab ab c c", "en")], docs.schema))
    assert lattice.score_texts(twice, F.col("doc_id") < 2, PIECES).where("isnan(score) or score = double('-inf')").isEmpty()


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 32])
def test_packed_ids_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 3 * token_files.BLOCK // 2, dtype=np.uint64).astype(np.uint32)
    out = io.BytesIO()
    writer = token_files.Writer(out, bits)
    writer.add(np.array([4, 5]), ids[:70000], np.array([0, 70000]))
    writer.add(np.array([9]), ids[70000:], np.array([len(ids) - 70000]))
    writer.close()
    out.size = lambda: len(out.getvalue())
    reader = token_files.Reader(out)
    assert np.array_equal(reader.ids(0, len(ids)), ids) and np.array_equal(reader.ids(65000, 66000), ids[65000:66000])
    assert np.array_equal(reader.document(2), ids[70000:]) and not len(reader.document(0))
    assert len(token_files.pack(ids, bits)) == -(-len(ids) * bits // 8)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_token_files(docs, rows, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    checksum = lambda ids: zlib.crc32(ids.astype("<u4").tobytes())
    found = token_files.read_documents(token_files.write_ids(docs, path, 2), checksum, "long").orderBy("start").collect()
    coded = [(x[0], [*tokenizer.encode(x[1] or "", add_special_tokens=False).ids, 2]) for x in rows]
    same([(x.doc_id, x.n_tokens, x.digest) for x in found], [(d, len(i), checksum(np.array(i))) for d, i in coded])
    ids = [x.doc_id for x in found]
    assert ids == sorted(ids, key=lambda x: -1 if x is None else x)
    assert [x.start for x in found] == [0, *np.cumsum([x.n_tokens for x in found])[:-1].tolist()]
    assert token_files.read_documents(token_files.write_ids(none, path, 2), checksum, "long").isEmpty()


def test_web_archives(spark):
    big = "<p>é</p>" * 30
    made = [(5, "u", big), (2, "http://x\r\ny", big), (2, "u", big), (7, None, "short"), (8, "u", "short"), (9, "u", None),
            (None, "u", big), (None, "u", "z" * 200), (11, "u", "q" * 300_000)]
    pages = spark.createDataFrame(made, "page_id long, url string, html string")
    archives = web_archives.write_archives(pages, archive_bytes=400)
    expected = []
    for page_id, _, html in made:
        data = (html or "").encode()
        again = html == big and page_id != 2
        expected.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", 2 if again else None,
                         None if again else data))
    found = web_archives.read_archives(archives)
    same([(*x[:5], None if x[5] is None else bytes(x[5])) for x in found.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload").collect()], expected)
    assert web_archives.read_archives(web_archives.write_archives(pages.where("false"))).isEmpty()


def test_members_of_large_archives():
    """A directory in ZIP64 form, as archives over 4 GB or with very many members have."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for i in range(66_000):
            z.writestr(f"m{i}", b"")
        z.writestr("last", b"content")
        z.writestr("packed", b"x" * 100, zipfile.ZIP_DEFLATED)
        z.comment = b"PK and more"
    out.size = lambda: len(out.getvalue())
    members = web_archives.stored_members(out)
    start, length = members["last"]
    assert out.getvalue()[start:start + length] == b"content" and len(members) == 66_001 and "packed" not in members
