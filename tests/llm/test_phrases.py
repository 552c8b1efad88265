"""Collocations against plain counts. All texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from jobwatch.llm import phrases

SCHEMA = "doc_id long, text string, lang string, words string, size int"


def plain_collocations(rows: list[tuple[str | None, str | None]], least: int, best: int = 2_000) -> list[tuple]:
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split("[ \t]+", piece) if w]
            n[lang] += len(words)
            f.update((lang, *words[i : i + k]) for i in range(len(words)) for k in range(1, 5) if i + k <= len(words))
    candidates = {k: a for k, a in f.items() if a >= least and len(k) > 2}
    longer = defaultdict(int)
    for (lang, *words), a in candidates.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                inner = (lang, *words[i : i + size])
                longer[inner] = max(longer[inner], a)
    found = defaultdict(list)
    for (lang, *words), a in candidates.items():
        if 100 * longer[(lang, *words)] < 80 * a:
            cuts = [(f[(lang, *words[:k])], f[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            found[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return sorted((lang, i, p.decode(), -a, l, r, n[lang], -s) for lang, all_ in found.items() for i, (s, a, p, l, r) in enumerate(sorted(all_)[:best], 1))


def test_collocations_equal_plain_counts(spark):
    rng = random.Random(3)
    vocabulary = ["of", "The", "the", "a", "é", "Ñ", "x-y", "\x00z", "ha"]
    rows: list[tuple[str | None, str | None]] = [("en", None), (None, ""), ("en", " ,\t. "), ("fr", "ha " * 80), ("en", "ha\tha  ha")]
    for i in range(400):
        text = "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"]) for _ in range(rng.randint(0, 60)))
        rows.append((rng.choice(["en", "en", "fr", None, "und"]), text + (" all of this Stands as one" if i % 5 == 0 else "")))
    rows += [rows[-1]] * 3
    docs = spark.createDataFrame([(None if i % 7 == 0 else i // 2, t, lang, "w", 1) for i, (lang, t) in enumerate(rows)], SCHEMA).repartition(3)
    for least, best in ((5, 2_000), (12, 7)):
        got = phrases.collocations(docs, least_count=least, best=best).collect()
        assert sorted(tuple(r)[:8] for r in got) == plain_collocations(rows, least, best)
    assert "all of this stands as one" in {r.expression for r in phrases.collocations(docs, least_count=12).collect()}


def test_no_documents_have_no_collocations(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
