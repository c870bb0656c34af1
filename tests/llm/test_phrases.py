"""Phrase mining on small texts made up for these tests, against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyarrow import array, table

from delaycast.llm import phrases

SCHEMA = "n long, lang string, text string, phrase string"  # two columns whose names the operator uses itself


def brute_force(rows: list[tuple], min_count: int, top: int) -> set[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for _, lang, text, _ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            for size in (1, 2, 3):
                counts["und" if lang is None else lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = set()
    for lang, f in counts.items():
        total = sum(c for p, c in f.items() if len(p) == 1)
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        kept = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and p in (q[:2], q[1:]) for q, b in found.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right, total))
        result |= {(lang, i + 1, p.decode(), -a, le, r, n, -s) for i, (s, a, p, le, r, n) in enumerate(sorted(kept)[:top])}
    return result


def odd_rows() -> list[tuple]:
    r = random.Random(3)
    words = ["The", "cat", "sat", "on", "ÉTÉ", "mat", "x y", "日本", "it's", "-"]
    weights = [9, 5, 4, 4, 3, 2, 1, 1, 1, 1]
    texts = ["".join(w + r.choice([" "] * 6 + ["\t", ", ", ".", "\n", " ; ", "  "]) for w in r.choices(words, weights, k=r.randint(1, 60))) for _ in range(150)]
    rows = [(i, r.choice(["en", "fr", None, "und", "a b", ""]), t, "x") for i, t in enumerate(texts)]
    long = " ".join(r.choices(words, weights, k=20000))
    return rows + [(900, "en", None, "x"), (901, None, "", "x"), (902, "fr", " \t\n.", "x"), (903, "en", long, "x"), (5, "en", texts[0], "x"), (5, "en", texts[0], "x")]


def test_equals_counting_every_phrase(spark, monkeypatch):
    rows = odd_rows()
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for min_count, top in ((2, 15), (5, 2000)):
        assert {tuple(r) for r in phrases.collocations(documents, min_count, top).collect()} == brute_force(rows, min_count, top)


def test_blocks_keep_pairs_whole(spark, monkeypatch):
    rows = [{"window": f"a{i // 40} b {i % 7} en", "pair_hash": i // 40, "n": 1} for i in range(400)]
    monkeypatch.setattr(phrases, "ROW_BLOCK", 30)
    batches = table({k: array([r[k] for r in rows]) for k in rows[0]}).to_batches(max_chunksize=9)
    blocks = [set(b["pair_hash"].to_pylist()) for b in phrases._whole_pairs(iter(batches))]
    assert len(blocks) > 5 and sum(map(len, blocks)) == len(set.union(*blocks)) == 10


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
