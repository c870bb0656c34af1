"""The corpus operators on small texts made up for these tests, against plain Python."""

from __future__ import annotations

import os
import random
import re
import string
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from delaycast.llm import decontamination, license_scan, line_dedup, minhash_dedup, quality_classifier, quality_rules
from delaycast.llm import repeats as repeats_of
from delaycast.llm import secret_scan, sentence_pieces, substring_dedup, suffix_dedup
from delaycast.llm.hashing import BYTE_VALUES, RunningHash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, key string, gone int"  # two columns whose names the operators use themselves


def words(n: int, seed: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("abcdeéfgh") for _ in range(r.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base, passage = words(120, 1), words(40, 2)
    near = base[:50] + ["changed"] + base[51:]
    return {
        0: " ".join(base), 1: " ".join(base), 2: " ".join(near), 3: " ".join(words(90, 3) + passage),
        4: "\n".join([" ".join(passage), " ".join(words(60, 4))]), 5: None, 6: "", 7: " \n\t ", 8: "one two",
        9: "again " * 300, 10: " ".join(words(6000, 5)), 11: "one two",
    }


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA)


def repeats(units: dict, length: int) -> dict:
    """Per document a flag for each unit: is it inside a stretch that starts twice?"""
    count = Counter(tuple(u[p:p + length]) for u in units.values() for p in range(len(u) - length + 1))
    flags = {}
    for i, u in units.items():
        flags[i] = [False] * len(u)
        for p in range(len(u) - length + 1):
            if count[tuple(u[p:p + length])] > 1:
                flags[i][p:p + length] = [True] * length
    return flags


def test_repeated_passages(documents, texts):
    units = {i: WORD.findall(t or "") for i, t in texts.items()}
    flags = repeats(units, 35)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substring_dedup.remove_repeated_passages(documents).collect()}
    assert got == {i: (len(u), sum(flags[i]), " ".join(w for w, f in zip(u, flags[i]) if not f)) for i, u in units.items()}


def test_repeated_strings(documents, texts):
    units = {i: (t or "").encode() for i, t in texts.items()}
    flags = repeats(units, 200)
    got = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in suffix_dedup.remove_repeated_strings(documents).collect()}
    assert got == {i: (sum(flags[i]), bytes(b for b, f in zip(u, flags[i]) if not f)) for i, u in units.items()}


def test_contexts_of_a_common_passage_never_meet_in_one_block(spark):
    passage = words(40, 2)
    units = {i: words(5, 2 * i + 100) + passage + words(5, 2 * i + 101) for i in range(1200)}
    rows = spark.createDataFrame([(i, " ".join(u)) for i, u in units.items()], "key long, text string")

    def index(data, offsets, seeds, length):
        assert max(Counter(seeds.tolist()).values()) <= 1000
        return substring_dedup.extend_seeds(data, offsets, seeds, length)

    got = {r.key: {p for s in r.spans for p in range(s["from"], s["to"])} for r in repeats_of.repeated_stretches(rows, index, True, 35, 8).collect()}
    assert got == {i: {p for p, f in enumerate(flags) if f} for i, flags in repeats(units, 35).items()}


def test_counted_stretches_are_the_same(documents, texts, monkeypatch):
    monkeypatch.setattr(repeats_of, "CROWDED", 1)
    test_repeated_passages(documents, texts)
    test_repeated_strings(documents, texts)


def test_stretches_of_a_common_passage_are_counted_in_parts():
    passage = "".join(words(200, 2)).encode()[:600]
    at = 300  # of the seed
    seed = RunningHash(BYTE_VALUES[np.frombuffer(passage, np.uint8)]).of(np.array([at]), np.array([at + 16])).view(np.int64)[0]
    # Made-up contexts that differ in one byte near the start.
    texts = [passage[at - 184: at - 170] + bytes([33 + i]) + passage[at - 169: at + 200] for i in range(90)]
    rows = pa.record_batch({"seed": pa.array([seed] * 90), "content": pa.array(range(90)), "copies": pa.array([1] * 90), "bytes": pa.array(texts)})
    parts = pa.Table.from_batches(repeats_of._parts(iter([rows]), False, 200, 16)).to_pylist()
    assert sum(len(p["stretches"]) for p in parts) == 90 * 185
    cores = Counter(p["core"] for p in parts)
    counted = {p["part"]: len(p["stretches"]) for p in parts if cores[p["core"]] > 1}
    assert sum(counted.values()) < 90 * 185 / 8


def test_texts_are_shuffled_once(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    rows = spark.createDataFrame([(i, f"start{i} {passage} end{i}") for i in range(4)], "doc_id long, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cleaned = suffix_dedup.remove_repeated_strings(rows)
        assert all(r.n_removed for r in cleaned.collect())
        plan = cleaned._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(r"ReusedExchange \[key#\d+L, id#\d+L, text#\d+\]", plan)


def test_near_duplicates(documents):
    got = {r.doc_id: (r.component_id, r.kept) for r in minhash_dedup.near_duplicate_groups(documents).collect()}
    assert got[0] == (0, True) and got[1] == (0, False) and got[2] == (0, False)
    assert got[8] == (8, True) and got[11] == (8, False)
    assert all(got[i] == (i, True) for i in (3, 4, 5, 6, 7, 9, 10))


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_similar_lines_are_all_pairs_within_two_edits(spark):
    r = random.Random(1)
    lines = sorted({"".join(r.choice("abé") for _ in range(r.randint(6, 10))) for _ in range(150)})
    table = spark.createDataFrame(list(enumerate(lines)), "hash long, line string")
    got = {tuple(sorted((p.a, p.b))) for p in line_dedup.similar_lines(table, 2).collect()}
    assert got == {(i, j) for i, a in enumerate(lines) for j, b in enumerate(lines) if i < j and edit_distance(a, b) <= 2}


def test_repeated_lines_leave_the_first(spark):
    line = "This notice stands at the end of many pages."
    rows = [(2, f"{line}\nshort", "x", 1), (1, f"intro\n{line}", "x", 1), (3, line.replace("many", "manx") + "\nshort", "x", 1), (4, None, "x", 1), (5, "", "x", 1)]
    result = line_dedup.without_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert result.columns == ["doc_id", "text", "key", "gone", "n_lines", "n_removed_lines"]
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in result.collect()} == {
        1: (f"intro\n{line}", 0), 2: ("short", 1), 3: ("", 2), 4: (None, 0), 5: ("", 0)}


def test_lines_are_not_written_to_be_compared(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(line_dedup, "run_folder", lambda spark, name: str(tmp_path))
    line = "A line that is long enough to be compared with others."
    rows = spark.createDataFrame([(1, line), (2, line + "!")], "doc_id long, text string")
    assert [r.n_removed_lines for r in line_dedup.without_repeated_lines(rows).orderBy("doc_id").collect()] == [0, 1]
    assert os.listdir(tmp_path) == ["near"]


def test_short_lines_go_only_if_equal(spark):
    rows = [(1, "Contents\n\nitem 1\n \nContents", "x", 1), (2, "Contents\n\nitem 2\n ", "x", 1), (3, "Contents\n\nitem 1\n \nContents", "x", 1)]
    result = line_dedup.without_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in result.collect()} == {
        1: ("Contents\n\nitem 1\n ", 1), 2: ("\nitem 2\n ", 1), 3: ("\n ", 3)}


def test_quality_rules(documents, texts):
    got = {r.doc_id: r.quality for r in quality_rules.with_quality_verdict(documents).collect()}
    for i, text in texts.items():
        found = WORD.findall(text or "")
        assert got[i].n_words == len(found) and got[i].word_chars == sum(map(len, found))
        assert got[i].n_repeat_words == sum(repeats({0: found}, 3)[0])
    assert not got[9].kept and got[9].base_failed


def test_secrets(spark):
    # Invented credentials.
    text = 'é password = "abcdefghijkl" and AKIAABCDEFGHIJKLMN, 0123456789abcdef; token: short'
    rows = [(1, text, "x", 1), (2, None, "x", 1), (3, "Qz7Xk29Vb4Lm81TpWs03Yd", "x", 1), (4, "an_ordinary_identifier_2", "x", 1)]
    r = random.Random(3)
    samples = [("".join(r.choices(string.ascii_letters + string.digits, k=24)), 1) for _ in range(600)]
    samples += [(w, 0) for w in "an ordinary identifier names what it holds in plain words like total_count or user_name".split() * 30]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.find_secrets(spark.createDataFrame(rows, SCHEMA), samples).collect()}
    assert [k for k, _, _ in got[1]] == ["assign", "access", "hex"] and text[got[1][1][1]:got[1][1][2]] == "AKIAABCDEFGHIJKLMN"
    assert got[2] == [] and got[4] == [] and [k for k, _, _ in got[3]] == ["random"]


def test_licenses(spark):
    rows = [(1, "Code. Released under the MIT License.", "x", 1), (2, "GNU General Public License; all rights reserved", "x", 1),
            (3, "the license of the author", "x", 1), (4, None, "x", 1)]
    got = {r.doc_id: (r.places, r.labels) for r in license_scan.find_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: ([], ["mit"]), 2: ([1, 4], ["gpl", "reserved"]), 3: ([], []), 4: ([], [])}


def test_usual_notices_and_whole_licence_texts(spark):
    folder = Path(license_scan.__file__).parent / "licenses"
    notices = {
        "Licensed under the MIT License": ["mit"], "SPDX-License-Identifier: Apache-2.0": ["apache"],
        "Licensed under a Creative Commons Attribution 4.0 International License.": ["cc-by"],
        "Use it under the terms of the ISC license.": ["isc"], "The MIT License is short.": [],
        "Licensed under the Apache License, unlike the MIT License text": ["apache"],
    }
    texts = [(folder / f"{name}.txt").read_text(encoding="utf-8") for _, name, _ in license_scan.TEXTS]
    rows = [(i, t, "x", 1) for i, t in enumerate([*notices, *texts])]
    got = {r.doc_id: r.labels for r in license_scan.find_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i] for i in range(len(notices))] == list(notices.values())
    assert all(label in got[len(notices) + i] for i, (label, _, _) in enumerate(license_scan.TEXTS))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_pieces_match_the_library_and_decode(texts):
    from sentencepiece import SentencePieceProcessor

    path = sentence_pieces.default_model()
    own, library = sentence_pieces.PieceModel(path), SentencePieceProcessor(model_file=path)
    given = [*texts.values(), "  Two  spaces \n", "漢字 🎉\x00", "<s> a" * 9, "", None, "   "]
    for column in (pa.array(given), pa.array(given).slice(len(given) - 4), pa.array([], pa.string())):
        ids = own.encode(column)
        assert ids.to_pylist() == [library.encode(t or "") for t in column.to_pylist()]
        assert own.decode(ids).to_pylist() == [t or "" for t in column.to_pylist()]


def test_benchmark_leaks(spark, documents, texts):
    item = " ".join(words(90, 3)[20:50])
    items = spark.createDataFrame([(7, "".join(c.upper() if c.isascii() else c for c in item)), (8, None), (9, " ".join(words(30, 77)))], "item_id long, text string")
    got = {r.doc_id: [x.item_id for x in r.leaks] for r in decontamination.with_leaks(documents, items).collect()}
    assert got == {i: [7] if i == 3 else [] for i in texts}


def test_quality_is_learnt(spark):
    rows = [(i, " ".join(words(150, i)) if i % 2 else " ".join(w.upper() + "!!" for w in words(150, i)), "x", 1) for i in range(80)]
    table = spark.createDataFrame(rows + [(90, None, "x", 1)], SCHEMA)
    labels = table.where("doc_id < 60").select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    scored = quality_classifier.with_quality_score(table, quality_classifier.fit_quality(table, labels)).where("doc_id >= 60").collect()
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in scored if r.doc_id < 80) and len(scored) == 21


@pytest.mark.parametrize("operator", [
    substring_dedup.remove_repeated_passages, suffix_dedup.remove_repeated_strings, minhash_dedup.near_duplicate_groups,
    line_dedup.without_repeated_lines, quality_rules.with_quality_verdict, license_scan.find_licenses])
def test_empty_tables_give_empty_results(documents, operator):
    assert operator(documents.where("doc_id < 0")).count() == 0
