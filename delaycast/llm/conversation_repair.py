"""Cheapest repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is an optional system turn and then pairs of a user and
an assistant turn. Turns are kept (free), given another role (2) or deleted (3),
and empty turns are inserted (2); a turn that stays although it is cut off costs
1 more. Of the cheapest repairs, the one whose edits spell the least string is taken.

The repair is found by divide and conquer: from both ends of a stretch, the costs
of the four states that a conversation can be in are carried to its middle, where
the best crossing splits the work in two. So one task holds a byte for each turn
of a conversation, never its texts or a table of all steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaycast.session import run_folder

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
ANY = {0: 2, 1: 2, 2: 3, 3: 2}  # the state after a turn whose role is free to choose
ROLE = {1: "system", 2: "user", 3: "assistant"}
ENDING = {0: "", 1: "II", 2: "I", 3: ""}  # turns inserted at the end
GONE = "x"  # code of a turn that has to go; other codes are initials, upper case where the text is cut off


@lru_cache(maxsize=None)
def steps(code: str) -> tuple[tuple[int, int, str, int], ...]:
    """``state before, state after, edits, cost`` of each way to deal with one turn.

    An insertion stands right before the turn that needs it, and never before a
    deletion: the same edits spell less the other way round.
    """
    found = [(s, s, "D", 3) for s in ROLE | {0: ""}]
    if code != GONE:
        extra = int(code.isupper())
        for before in ANY:
            for inserted, s in (("", before), ("I", ANY[before])):
                if s in NEXT.get(code.lower(), {}):
                    found.append((before, NEXT[code.lower()][s], inserted + "K", extra + 2 * len(inserted)))
                found.append((before, ANY[s], inserted + "R", 2 + extra + 2 * len(inserted)))
    return tuple(found)


def forward(codes: str, start: int) -> dict[int, tuple[int, int]]:
    """``state: (cost, rank)`` after the turns; ranks order the least cheapest edits that lead to each state."""
    at = {start: (0, 0)}
    for code in codes:
        best = {}
        for before, after, edits, cost in steps(code):
            if before in at:
                way = (at[before][0] + cost, at[before][1], edits)
                best[after] = min(best.get(after, way), way)
        order = sorted(best, key=lambda s: best[s][1:])
        at = {s: (best[s][0], rank) for rank, s in enumerate(order)}
    return at


def backward(codes: str, end: int) -> dict[int, int]:
    """``state: cost`` of the way from each state before the turns to ``end``."""
    at = {end: 0}
    for code in reversed(codes):
        best: dict[int, int] = {}
        for before, after, _, cost in steps(code):
            if after in at:
                best[before] = min(best.get(before, at[after] + cost), at[after] + cost)
        at = best
    return at


def _between(codes: str, start: int, end: int) -> str:
    if len(codes) == 1:
        return min((cost, edits) for before, after, edits, cost in steps(codes) if (before, after) == (start, end))[1]
    half = len(codes) // 2
    left, right = forward(codes[:half], start), backward(codes[half:], end)
    # All edits up to the middle differ between states, so their order decides between equal costs.
    middle = min((left[s][0] + right[s], left[s][1], s) for s in left if s in right)[2]
    return _between(codes[:half], start, middle) + _between(codes[half:], middle, end)


def cheapest_edits(codes: str) -> str:
    """K, R, D and I for each turn kept, given another role, deleted and inserted, in order."""
    if not codes:
        return ""
    end = min((cost + 2 * len(ENDING[s]), rank, s) for s, (cost, rank) in forward(codes, 0).items())[2]
    return _between(codes, 0, end) + ENDING[end]


_remembered = lru_cache(maxsize=10_000)(cheapest_edits)


def with_faults(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv_id, place, turn, role, text, fault, misplaced``: turns in order, from place 1.

    Turns are ordered by number, those without one first, then by role and text.
    ``fault`` is the first that holds: ``blank``, ``duplicate`` (of an earlier
    turn's role and text) or ``truncated`` (no closing mark), else null.
    ``misplaced`` marks roles that can't follow the turn before.

    Null roles and texts count as one space. Rows without a conversation form one of
    their own. An empty table gives no rows; other columns are left out.
    """
    rows = conversations.select(
        F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = rows.withColumn("place", F.row_number().over(in_order).cast("long"))
    rows = rows.withColumn("before", F.lag(F.substring("role", 1, 1)).over(Window.partitionBy("conv_id").orderBy("place")))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    fault = (
        F.when(~F.regexp_like("text", F.lit("[^\\x20\\x09-\\x0D]")), "blank").when(again, "duplicate")
        .when(~F.regexp_like("text", F.lit("[.!?][\\x20\\x09-\\x0D]*\\z")), "truncated"))
    follows = F.concat("before", F.substring("role", 1, 1)).isin("su", "ua", "au")
    return rows.select("conv_id", "place", "turn", "role", "text", fault.alias("fault"), F.coalesce(~follows, F.lit(False)).alias("misplaced"))


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of whole conversations from ``conv_id, code`` in order."""
    def edits(conversation, codes: str) -> Iterator[pa.RecordBatch]:
        state, place, step, rows = 0, 0, 0, []
        for edit in _remembered(codes) if len(codes) < 100 else cheapest_edits(codes):
            step += 1
            place += edit != "I"
            if edit != "D":
                kept = edit == "K" and codes[place - 1].lower()
                state = NEXT[kept][state] if kept else ANY[state]
            rows.append((conversation, step, None if edit == "I" else place, edit, None if edit == "D" else ROLE[state]))
            if len(rows) == 10_000:
                yield batch_of(rows)
                rows = []
        yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names=["conv_id", "step", "place", "edit", "new_role"])

    types, current, codes = None, None, []
    for batch in batches:
        types = types or [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.string(), pa.string()]
        for conversation, code in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if codes and conversation != current:
                yield from edits(current, "".join(codes))
                codes = []
            current = conversation
            codes.append(code)
    if codes:
        yield from edits(current, "".join(codes))


def repaired_turns(faults: DataFrame) -> DataFrame:
    """``conv_id, step, edit, role, text, turn, fault`` of each edit, in order of ``step``; for rows of ``with_faults``.

    ``edit`` is K, R, D or I for a turn kept, given another role, deleted or
    inserted. Inserted turns have an empty text. Deleted turns are listed with the
    role and text they had. ``faults`` is read twice, so it should be a stored table.
    """
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    kind = faults.schema["conv_id"].dataType.simpleString()
    edits = faults.select("conv_id", "place", code.alias("code")).repartition("conv_id").sortWithinPartitions("conv_id", "place").select(
        "conv_id", "code").mapInArrow(_edits, f"conv_id {kind}, step long, place long, edit string, new_role string")
    turns = faults.select(F.col("conv_id").alias("id"), F.col("place").alias("at"), "role", "text", "turn", "fault")
    role = F.when(F.col("edit").isin("R", "I"), F.col("new_role")).otherwise(F.col("role"))
    return edits.join(turns, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("place") == F.col("at")), "left").select(
        "conv_id", "step", "edit", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"), "turn", "fault")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Audit and hash of each conversation from ``conv_id, edit, line`` in order, holding one line at a time."""
    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array(["".join(audit)]), pa.array([digest.hexdigest()])], names=["conv_id", "audit", "repaired_sha256"])

    kind, current, audit, digest, lines = None, None, [], sha256(), 0
    for batch in batches:
        kind = batch.schema.field(0).type
        for conversation, edit, line in zip(*(batch.column(k).to_pylist() for k in range(3))):
            if audit and conversation != current:
                yield row()
                audit, digest, lines = [], sha256(), 0
            current = conversation
            audit.append(edit)
            if edit != "D":
                digest.update(("\n" * (lines > 0) + line).encode())
                lines += 1
    if audit:
        yield row()


def repair_report(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults and its repair.

    ``gaps`` counts turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` count faults, ``illegal`` roles that
    can't follow the turn before. ``cost`` and ``audit`` are the repair's cost and
    edits; ``repaired_sha256`` is the hash of its lines ``role:text``. Nulls and
    empty tables: see ``with_faults``.
    """
    spark = conversations.sparkSession
    folder = run_folder(spark, "conversation-faults")
    with_faults(conversations, id_col, turn_col, role_col, text_col).write.parquet(folder)
    faults = spark.read.parquet(folder)
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    found = faults.groupBy("conv_id").agg(
        F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.count_if("misplaced").alias("illegal"))

    repaired = repaired_turns(faults)
    kind = faults.schema["conv_id"].dataType.simpleString()
    digests = repaired.select("conv_id", "step", "edit", F.concat("role", F.lit(":"), "text").alias("line")).repartition("conv_id").sortWithinPartitions(
        "conv_id", "step").select("conv_id", "edit", "line").mapInArrow(_digests, f"conv_id {kind}, audit string, repaired_sha256 string")
    price = F.when(F.col("edit") == "D", 3).otherwise(F.when(F.col("edit") == "K", 0).otherwise(2) + F.when(F.col("fault") == "truncated", 1).otherwise(0))
    costs = repaired.groupBy(F.col("conv_id").alias("id")).agg(F.sum(price).alias("cost"))
    digests = digests.withColumnRenamed("conv_id", "of")
    return found.join(costs, F.col("conv_id").eqNullSafe(F.col("id"))).join(digests, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
