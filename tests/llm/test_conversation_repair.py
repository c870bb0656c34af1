"""Conversation repair against every possible sequence of edits; all turns are made up for these tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from delaycast.llm import conversation_repair as repair


def every_repair(codes: str) -> dict[str, int]:
    """Cost of each sequence of edits that gives a legal conversation."""
    ways = {("", ""): 0}  # roles and edits so far

    def inserted(ways: dict) -> dict:
        new = dict(ways)
        for _ in range(2):
            for (roles, edits), cost in list(new.items()):
                for role in "ua":
                    key = (roles + role, edits + "I")
                    new[key] = min(new.get(key, 99), cost + 2)
        return new

    for code in codes:
        new = {}
        for (roles, edits), cost in inserted(ways).items():
            choices = [("", "D", 3)]
            if code != "x":
                choices += [(code.lower(), "K", code.isupper()), *((role, "R", 2 + code.isupper()) for role in "ua")]
            for role, edit, price in choices:
                key = (roles + role, edits + edit)
                if re.fullmatch("s?(ua)*u?", key[0]):
                    new[key] = min(new.get(key, 99), cost + price)
        ways = new
    found: dict[str, int] = {}
    for (roles, edits), cost in inserted(ways).items():
        if re.fullmatch("(s?(ua)+)?", roles):
            found[edits] = min(found.get(edits, 99), cost)
    return found


def test_least_of_all_cheapest_edits():
    cases = ["".join(c) for n in range(4) for c in product("suaoUAx", repeat=n)]
    r = random.Random(1)
    cases += ["".join(r.choices("suaoSUAOx", k=5)) for _ in range(12)]
    for codes in cases:
        assert repair.cheapest_edits(codes) == min((cost, edits) for edits, cost in every_repair(codes).items())[1], codes


def test_long_conversation():
    r = random.Random(2)
    edits = repair.cheapest_edits("".join(r.choices("suaUAx", k=20_000)))
    assert sum(e != "I" for e in edits) == 20_000


@pytest.fixture(scope="module")
def report(spark):
    rows = [
        (1, 0, "system", "Be kind.", 1), (1, 1, "user", "Hello?", 1), (1, 2, "assistant", "Hello!", 1),
        (2, 1, "user", "One.", 1), (2, 1, "user", "One.", 1), (2, 5, "user", "Two", 1),
        (3, None, None, None, 1), (3, None, "assistant", "", 1),
        (None, 2, "assistant", "Yes. \n", 1), (None, 1, "user", "Is it\nso?", 1),
    ]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int")
    return {r.conv_id: tuple(r)[1:] for r in repair.repair_report(frame).collect()}


@pytest.mark.parametrize("conversation, numbers, audit, lines", [
    (1, (0, 0, 0, 0, 0, 0), "KKK", "system:Be kind.\nuser:Hello?\nassistant:Hello!"),
    (2, (3, 0, 1, 1, 2, 6), "KDR", "user:One.\nassistant:Two"),
    (3, (0, 2, 0, 0, 1, 6), "DD", ""),
    (None, (0, 0, 0, 0, 0, 0), "KK", "user:Is it\nso?\nassistant:Yes. \n"),
])
def test_report(report, conversation, numbers, audit, lines):
    assert report[conversation] == (*numbers, audit, sha256(lines.encode()).hexdigest())


def test_no_conversations(spark):
    frame = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    assert repair.repair_report(frame).collect() == []
