"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, pages and vectors are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobwatch.llm import backoff, bpe, decontamination, jaccard, language, pages, quality, repeats, token_files, vectors
from jobwatch.operators.graph import linked_groups

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Copies, edited copies, a shared passage, repeated words, and odd rows."""
    rng = random.Random(5)
    base, passage = words(rng, 120), " ".join(words(rng, 40))
    out: list[tuple[int | None, str | None]] = [(9, None), (3, ""), (4, " \n"), (5, "one two"), (6, "ONE two"), (7, "x" * 49), (8, "x" * 50), (10, "x" * 51)]
    for i in range(20, 50):
        copy = list(base)
        for _ in range(rng.choice([0, 0, 1, 3, 8])):
            copy[rng.randrange(len(copy))] = "new" + str(rng.random())
        out.append((i, " ".join(copy)))
    out += [(i, " ".join(words(rng, 30)) + " " + passage + " don't " + " ".join(words(rng, 30))) for i in range(50, 60)]
    out += [(60, "Of " * 300), (61, "a Of " + "Of " * 100), (62, " ".join(words(rng, 20_000))), (20, "another text with a repeated id " * 3), (None, " ".join(base))]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "s", None, 1) for i, t in texts], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec(bpe.vocabulary_path())


def test_repeated_passages_equal_brute_force(docs, no_docs, texts):
    data = [(i, (t or "").encode()) for i, t in texts]
    first: dict[bytes, int] = {}
    for i, x in data:
        for p in range(len(x) - 49 if i is not None else 0):
            first[x[p : p + 50]] = min(i, first.get(x[p : p + 50], i))
    expected = []
    for i, x in data:
        gone = bytearray(len(x))
        for p in range(len(x) - 49 if i is not None else 0):
            if first[x[p : p + 50]] < i:
                gone[p : p + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(x, gone, strict=True) if not g)
        expected.append((i, len(x), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    assert Counter(map(tuple, repeats.removal_summary(docs).collect())) == Counter(expected)
    assert repeats.removal_summary(no_docs).count() == 0


def test_texts_of_copies_are_not_looked_up(spark):
    # Made-up words. Only the passages around the one changed word need their texts compared.
    text = words(random.Random(8), 200)
    changed = " ".join(text[:100] + ["changed"] + text[101:])
    docs = spark.createDataFrame([(i, " ".join(text)) for i in range(1, 40)] + [(40, changed)], "doc_id long, text string").repartition(8)
    marks = repeats._marks(repeats._segments(docs.withColumn("text_hash", F.hash("text"))))
    looked_up = {r.doc_id: sum(mark % 2 == 0 for mark in r.marks) for r in marks.collect()}
    assert looked_up.keys() == set(range(1, 41))
    assert not any(looked_up[i] for i in range(2, 40)) and 0 < looked_up[40] < 10 and looked_up[1] < 10


def test_index_family_keeps_few_levels():
    family, rng = repeats.IndexFamily(), random.Random(2)
    seen: dict[bytes, int] = {}
    for doc in range(40):
        batch = [f"{rng.randrange(2000):050d}".encode() for _ in range(50)]
        found = family.add(np.array(batch, "S50"), np.full(50, doc))
        assert found.tolist() == [seen.get(x, doc) < doc for x in batch]
        for x in batch:
            seen.setdefault(x, doc)
    assert len(family.levels) <= 1 + math.log2(40)


def test_strings_of_finished_anchors_are_not_kept(monkeypatch):
    # Made-up segments of 60 bytes, which have 11 strings each. The frequent anchor 30 takes many batches.
    rng, kept = random.Random(6), []

    class Watched(repeats.IndexFamily):
        def add(self, strings, docs):
            found = super().add(strings, docs)
            kept.append(sum(len(array) for array, _ in self.levels))
            return found

    monkeypatch.setattr(repeats, "IndexFamily", Watched)
    monkeypatch.setattr(repeats, "BATCH_STRINGS", 1_000)
    rows, expected = [], set()
    for anchor in range(200):
        texts, seen = [rng.randbytes(60) for _ in range(10)], set()
        for doc in range(600 if anchor == 30 else 12):
            text = rng.choice(texts)
            if text in seen:
                expected.add((doc, len(rows), 5, 65))
            seen.add(text)
            rows.append({"anchor": anchor, "doc_id": doc, "text_hash": len(rows), "segment": text, "start": 5, "end": None})
    kinds = pa.schema({"anchor": pa.int32(), "doc_id": pa.int64(), "text_hash": pa.int32(), "segment": pa.binary(), "start": pa.int32(), "end": pa.int32()})
    found = [tuple(r.values()) for batch in repeats._repeats(iter(pa.Table.from_pylist(rows, kinds).to_batches(50))) for r in batch.to_pylist()]
    assert len(found) == len(expected) and set(found) == expected
    assert max(kept) < 2_000


def test_similar_documents_equal_brute_force(docs, no_docs, texts):
    named = docs.filter("doc_id is not null")
    sets = []
    for i, t in texts:
        w = re.findall("[^\x20\x09-\x0d]+", lower(t or ""))
        if i is not None:
            sets.append((i, {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 75 * len(x | y) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min(i for (i, _), h in zip(sets, group, strict=True) if h == g) for g in group}
    expected = Counter((i, len(x), least[g]) for (i, x), g in zip(sets, group, strict=True))
    assert Counter(map(tuple, jaccard.similar_documents(named).collect())) == expected
    assert jaccard.similar_documents(no_docs).count() == 0


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in linked_groups(links).collect()}
    assert found == {**dict.fromkeys(range(101), 0), 200: 200, 201: 200}


def test_encoding_equals_the_tokenizers_library(docs, no_docs, codec, texts):
    own = Tokenizer.from_file(bpe.vocabulary_path())
    rng = random.Random(1)
    parts = ["'s", "'ll", "'", " ", "  ", "\n", "\t", "　", "a", "ll", "é", "日本", "12", "½", "!!", "<|endoftext|>", "<|", "😀", "é", "\x00", "\x85"]
    odd = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3_000)] + ["a" * 5_000]
    data = [t.encode() for t in odd]
    ids, until = codec.encode(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    assert [ids[a:b].tolist() for a, b in zip(until[:-1], until[1:], strict=True)] == [own.encode(t, add_special_tokens=False).ids for t in odd]
    assert codec.decode(ids, until) == data
    digests = Counter((r.n_tokens, r.decoded_sha256) for r in bpe.round_trip(docs, codec).collect())
    assert digests == Counter((len(own.encode(t or "", add_special_tokens=False).ids), hashlib.sha256((t or "").encode()).hexdigest()) for _, t in texts)
    assert bpe.round_trip(no_docs, codec).count() == 0


def test_token_files_hold_all_ids_in_order(spark, docs, no_docs, codec, scratch):
    token_files.write_token_files(docs, codec, f"{scratch}/ids")
    stored = sorted(token_files.token_index(spark, f"{scratch}/ids").collect(), key=lambda r: r.start)
    place = 0
    for r in stored:
        assert r.start == place
        place += r.n_tokens
    assert [r.doc_id for r in stored] == sorted((r.doc_id for r in stored), key=lambda i: -1 if i is None else i)
    plain = Counter((r.doc_id, zlib.crc32(np.array([*r.ids, 0], "<u4").tobytes())) for r in bpe.encode_documents(docs, codec).collect())
    assert Counter((r.doc_id, r.ids_crc32) for r in stored) == plain
    token_files.write_token_files(no_docs, codec, f"{scratch}/none")
    assert token_files.token_index(spark, f"{scratch}/none").count() == 0


def test_contamination_equals_brute_force(spark, docs, no_docs, texts):
    items = [("a", " ".join(texts[10][1].split()[5:25]).upper()), ("b", "one, TWO"), ("c", None), ("d", "--"), ("e", " ".join(texts[40][1].split()[20:45]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[tuple, set] = {}
    for item, t in items:
        w = split.findall(lower(t or ""))
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + n]), set()).add(item)
    expected = []
    for i, t in texts:
        w, hit, found = split.findall(lower(t or "")), set(), set()
        for window, of in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= of
        expected.append((i, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    assert Counter(map(tuple, decontamination.contamination(docs, benchmark).collect())) == Counter(expected)
    whole, decontamination.BLOCK_BYTES = decontamination.BLOCK_BYTES, 100
    try:
        assert Counter(map(tuple, decontamination.contamination(docs, benchmark).collect())) == Counter(expected)
    finally:
        decontamination.BLOCK_BYTES = whole
    assert decontamination.contamination(docs, benchmark.limit(0)).filter("contaminated").count() == 0
    assert decontamination.contamination(no_docs, benchmark).count() == 0


def test_near_duplicate_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 16))
    rows = np.concatenate((base, base[:60] + rng.normal(size=(60, 16)) * 0.2, np.repeat(base[:1], 40, axis=0) * 3))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    group = np.arange(len(rows))
    while (new := np.where(near, group, len(rows)).min(axis=1).clip(max=group)).tolist() != group.tolist():
        group = new
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [1.0]), (1005, []), (1006, [float("inf")] * 16)]
    frame = spark.createDataFrame([*enumerate(rows.tolist()), *odd], "vec_id long, embedding array<double>")
    expected = {(i, n, g, g == i) for i, (n, g) in enumerate(zip(near.sum(axis=1).tolist(), group.tolist(), strict=True))} | {(i, 0, i, True) for i, _ in odd}
    assert set(map(tuple, vectors.near_duplicate_vectors(frame).collect())) == expected
    assert vectors.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_vectors_of_several_lengths_and_repeated_ids(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0]), (4, [1.0, 0.0, 0.0]), (5, [1.0, 0.1, 0.0]), (6, [0.0, 1.0]), (6, [0.0, 0.0, 1.0]), (7, [0.0, 0.0, 3.0]), (8, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    expected = {(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), (4, 1, 4, True), (5, 1, 4, False), (6, 1, 6, True), (7, 1, 6, False), (8, 0, 8, True)}
    found = list(map(tuple, vectors.near_duplicate_vectors(frame).collect()))
    assert len(found) == len(rows)
    assert set(found) == expected


@pytest.mark.parametrize("clustered", [False, True])
def test_probes_reach_most_neighbours_of_many_lists(clustered):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(15_000, 64))
    if clustered:
        x += 2 * rng.normal(size=(200, 64))[rng.integers(0, 200, len(x))]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    # Vectors that the lists were not fitted on, and neighbours with a cosine between 0.9 and 0.95.
    fitted, a = vectors.Quantiser.fit(x[3_000:], 2_000), x[:3_000]
    b = a + rng.normal(size=a.shape) * rng.uniform(0.042, 0.06, size=(len(a), 1))
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    cosine = (a * b).sum(axis=1)
    near = (cosine >= 0.9) & (cosine < 0.95)
    assert near.sum() > 1_000
    lists_a, lists_b = (vectors._nearest(v[near], fitted.centres, fitted.probes) for v in (a, b))
    found = (lists_a == lists_b[:, :1]).any(axis=1) | (lists_b == lists_a[:, :1]).any(axis=1)
    assert found.mean() >= 0.95
    assert fitted.probes < 40


@pytest.mark.parametrize(("numbered_words", "sent_pairs"), [(0, 10), (20, 5), (backoff.NUMBERED_WORDS, 0), (backoff.NUMBERED_WORDS, 30), (backoff.NUMBERED_WORDS, backoff.SENT_PAIRS)])
def test_backoff_scores_equal_plain_counts(docs, no_docs, texts, numbered_words, sent_pairs):
    named = docs.filter("doc_id is not null and doc_id <> 20")
    split = {i: re.findall("[^\x20\x09-\x0d]+", lower(t or "")) for i, t in texts if i not in (None, 20)}
    single = Counter(w for x in split.values() for w in x)
    pairs = Counter(p for x in split.values() for p in zip([None, *x], x, strict=False))
    total = sum(single.values())
    found = {r.doc_id: r for r in backoff.score_documents(named, numbered_words, sent_pairs).collect()}
    assert found.keys() == split.keys()
    for i, x in split.items():
        score = sum(math.log(n / (single[a] if a else len(split))) if (n := pairs[a, b]) >= 2 else math.log(0.4 * single[b] / total) for a, b in zip([None, *x], x, strict=False))
        assert found[i].n_words == len(x)
        assert found[i].log_score == pytest.approx(score, abs=1e-6)
    assert backoff.score_documents(no_docs, numbered_words, sent_pairs).count() == 0


def test_article_text_of_odd_pages(spark):
    page = "<html><body><nav><a href=/>Menu</a></nav><div class='post-12 main'><h1>A &amp; B</h1><p>First\n  part<p>Second<br>line</div><div id=comments><p>Nice!</div><script>x('</p>')</script><footer>End</footer></body></html>"
    rows = [(1, "http://a.org/1", page), (2, "http://A.org/2", page.replace("12", "7")), (3, None, None), (4, "http://b.org", ""), (5, "x", "no tags < here"), (6, "http://b.org/2", "<nav>only menus</nav>")]
    got = {r.page_id: (r.text, r.n_chars) for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "A & B\nFirst part\nSecond line"
    assert got == {1: (text, len(text)), 2: (text, len(text)), 3: ("", 0), 4: ("", 0), 5: ("no tags < here", 14), 6: ("", 0)}


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<div class='layout has-sidebar'><h2>T</h2><p>{a}</div>", "T\n{a}"),
        ("<div class='no-comments'><p>{a}</div>", "{a}"),
        ("<div class=main><div class='post-header'><h1>T</h1></div><p>{a}</div>", "T\n{a}"),
        ("<div class='content-sidebar-wrap'><h1>T</h1><p>{a}</p><div class=sidebar><p>x {a}</div><div id=comments><p>{a} {a} {a}</div></div>", "T\n{a}"),
        ("<div class=site-header><h1>Site</h1></div><div><p>{a}</p></div><div class='comment-list'><p>{a} {a} {a}</div>", "{a}"),
        ("<div class=entry><p>{a}</p><div class='post-comments'><p>{a} {a}</div><div class=ad-box-2><p>{a}</div></div>", "{a}"),
        ("<div class=notice><p>{a}</div>", ""),
    ],
)
def test_names_of_containers(page, text):
    article = "Some words of an article. " * 8 + "End"
    found = pages.blocks("<html><body>" + page.replace("{a}", article))
    path = pages.best_path(found)
    assert ("" if path is None else pages.text_under(found, path)) == text.replace("{a}", article)


def test_models_on_held_out_documents(spark, sf001, no_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.identify_languages(docs, language.fit_languages(docs)).filter("held_out").join(docs, "doc_id").toPandas()
    assert (found.lang_pred == found.lang).mean() > 0.97
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    model = quality.fit_quality(docs, labels)
    scored = quality.score_quality(docs, model).filter("held_out").join(labels, "doc_id").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.95
    assert quality.score_quality(no_docs, quality.fit_quality(no_docs, labels)).count() == 0
    assert language.identify_languages(docs.limit(3), language.fit_languages(no_docs)).filter("lang_pred = 'und'").count() == 3
