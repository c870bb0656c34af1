"""Groups of near copies against all pairs compared in plain Python; the texts are made up for the test."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from delaycast.llm.minhash_dedup import _compare, near_duplicate_groups


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def expected(rows: list[tuple]) -> list[tuple]:
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))

    def root(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group[root(i)] = root(j)
    names: dict = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            names[root(i)] = min(names.get(root(i), doc_id), doc_id)
    # A text without words is linked with nothing, so its own id names it.
    named = [names.get(root(i)) if sets[i] else rows[i][0] for i in range(len(rows))]
    return sorted(((d, len(s), c, d == c) for (d, _), s, c in zip(rows, sets, named)), key=str)


def found(spark, rows: list[tuple]) -> list[tuple]:
    groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    return sorted(map(tuple, groups.select("doc_id", "n_shingles", "component_id", "kept").collect()), key=str)


def test_equals_comparing_all_pairs(spark):
    r = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(40):
        base = [r.choice(vocabulary) for _ in range(r.choice([3, 20, 90, 600]))]
        for _ in range(r.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(r.randint(0, max(1, len(base) // 40))):
                copy[r.randrange(len(copy))] = r.choice(vocabulary).upper()
            rows.append((len(rows), " ".join(copy)))
    rows += [(1000, None), (1001, ""), (1002, " \n ")]
    assert found(spark, rows) == expected(rows)


def test_rows_that_repeat_or_lack_an_id_keep_their_links(spark):
    r = random.Random(4)
    first, second, third = ([f"v{r.randrange(10**6)}" for _ in range(100)] for _ in range(3))
    near = lambda words: " ".join(words[:50] + ["changed"] + words[51:])
    rows = [(1, " ".join(first)), (1, " ".join(second)), (2, near(first)), (3, near(second)), (None, " ".join(third)), (4, near(third))]
    assert found(spark, rows) == expected(rows)


def test_sets_on_several_lists_are_linked_once():
    # Two sets of 100 retained values in common meet on the lists of the values 1, 2 and 3.
    values = list(range(100))
    rows = pa.Table.from_pylist([
        {"set": s, "component": s, "value": v, "block": v, "first": True, "n": 100, "least": 75, "sketch": values, "listed": [1, 2, 3]}
        for v in (1, 2, 3) for s in (7, 8)])
    rows = rows.set_column(rows.schema.get_field_index("sketch"), "sketch", rows["sketch"].cast(pa.list_(pa.int32())))
    assert pa.Table.from_batches(_compare(iter(rows.to_batches()), 75)).to_pylist() == [{"a": 7, "b": 8}]


def test_empty_table(spark):
    assert found(spark, []) == []
