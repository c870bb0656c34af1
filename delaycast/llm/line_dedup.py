"""Removing lines that repeat an earlier line but for a few edits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.llm.expressions import let
from delaycast.session import run_folder

EDITS = 2
MIN_CHARS = 30  # shorter lines, such as list items and headings, differ by a few edits without being repeats
NOT_BLANK = "[^\\x20\\x09-\\x0D]"


def _key(segment: int, length: Column, part: Column) -> Column:
    return F.xxhash64(F.lit(segment), length, part)


def _segment(length: Column, i: int, edits: int) -> tuple[Column, Column]:
    """Start (from 0) and length of segment ``i``; the last takes what is left."""
    each = F.floor(length / (edits + 1)).cast("int")
    return each * i, (length - each * edits if i == edits else each)


def segment_keys(line: Column, length: Column, edits: int) -> Column:
    """The line cut into one more segment than edits, so a similar line has one of them unchanged."""
    parts = (_segment(length, i, edits) for i in range(edits + 1))
    return F.array(*(_key(i, length, F.substring(line, at + 1, size)) for i, (at, size) in enumerate(parts)))


def probe_keys(line: Column, length: Column, edits: int) -> Column:
    """Substrings that can equal a segment of a similar line that is as long or up to ``edits`` shorter."""
    keys = []
    for shorter in range(edits + 1):
        other = length - shorter
        for i in range(edits + 1):
            at, size = _segment(other, i, edits)
            # At most i edits lie before segment i, and the others behind it.
            for move in range(max(-i, shorter - (edits - i)), min(i, shorter + (edits - i)) + 1):
                keys.append(_key(i, other, F.substring(line, at + move + 1, size)))
    return F.array(*keys)


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Is the edit distance of two texts at most ``edits``?

    For each character of ``a``, bit ``j`` of the ``d``-th number tells whether the
    text so far turns into the first ``i + j - edits`` characters of ``b`` with
    ``d`` edits. Only this band of lengths around the diagonal can succeed.
    """
    band = (1 << (2 * edits + 1)) - 1

    def closed(row: list[Column]) -> list[Column]:
        for d in range(1, edits + 1):  # a character of b left out of a
            row[d] = row[d].bitwiseOR(F.shiftleft(row[d - 1], 1)).bitwiseAND(F.lit(band))
        return row

    def moved(state: Column, equal: Column) -> Column:
        old = [state[f"d{d}"] for d in range(edits + 1)]
        row = [old[d].bitwiseAND(equal) if d == 0 else
               old[d].bitwiseAND(equal).bitwiseOR(old[d - 1]).bitwiseOR(F.shiftright(old[d - 1], 1))
               for d in range(edits + 1)]
        return F.struct(*(x.cast("int").alias(f"d{d}") for d, x in enumerate(closed(row))))

    def reached(a: Column, b: Column) -> Column:
        """The band after the last character, from both texts' arrays of characters."""
        def step(state: Column, i: Column) -> Column:
            equal = reduce(lambda x, y: x + y, (
                F.when(F.get(a, i) == F.get(b, i + (j - edits)), F.lit(1 << j)).otherwise(F.lit(0)) for j in range(2 * edits + 1)))
            return let(equal, lambda e: moved(state, e))
        return F.aggregate(F.sequence(F.lit(0), F.size(a) - 1), start, step)

    start = F.struct(*(F.lit(sum(1 << (edits + j) for j in range(d + 1))).alias(f"d{d}") for d in range(edits + 1)))
    final = let(F.split(a, ""), lambda x: let(F.split(b, ""), lambda y: reached(x, y)))[f"d{edits}"]
    return F.getbit(final, F.length(b) - F.length(a) + edits) == 1


def mostly_alike(a: Column, b: Column, edits: int) -> Column:
    """True for all texts within ``edits`` edits, false for most others, by a few substring searches.

    Each edit changes one piece of ``a`` at most, and moves the others no further than ``edits`` places.
    """
    pieces = 4 * edits
    each = F.greatest(F.floor(F.length(a) / pieces).cast("int"), F.lit(1))
    found = [F.contains(F.substring(b, F.greatest(each * i + 1 - edits, F.lit(1)), each + 2 * edits), F.substring(a, each * i + 1, each))
             for i in range(pieces)]
    return sum(f.cast("int") for f in found) >= pieces - edits


def similar_lines(lines: DataFrame, edits: int) -> DataFrame:
    """``a, b``: hashes of different lines within ``edits`` edits, from ``hash, line``."""
    length = F.length("line")
    index = lines.select(F.col("hash").alias("a"), length.alias("la"), F.explode(segment_keys(F.col("line"), length, edits)).alias("key"))
    probes = lines.select(F.col("hash").alias("b"), length.alias("lb"), F.explode(probe_keys(F.col("line"), length, edits)).alias("key"))
    pairs = index.join(probes, "key").where((F.col("la") < F.col("lb")) | (F.col("a") < F.col("b"))).select("a", "b").distinct()
    text = lambda name: lines.select(F.col("hash").alias(name), F.col("line").alias(f"{name}_line"))
    return pairs.join(text("a"), "a").join(text("b"), "b").where(
        mostly_alike(F.col("a_line"), F.col("b_line"), edits) & within_edits(F.col("a_line"), F.col("b_line"), edits)).select("a", "b")


def without_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """All columns, with repeated lines gone from the text, plus ``n_lines`` and ``n_removed_lines``.

    A line goes if an earlier one, by id and place in the text, equals it but for
    ``edits`` inserted, left out or changed characters. Lines are judged on the
    texts as given, so the first of its kind always stays. Lines under
    ``min_chars`` characters go only if an earlier one is exactly equal. Blank
    lines stay.

    A null text stays null and an empty one empty; both have no removed lines.
    Null ids come first in order; rows that repeat id and text are told apart by
    nothing and keep the same lines. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "repeated-lines")
    key = F.xxhash64(id_col, text_col)
    places = documents.select(F.col(id_col).alias("id"), key.alias("key"), F.posexplode(F.split(text_col, "\n")).alias("at", "line")).where(
        F.regexp_like("line", F.lit(NOT_BLANK))).withColumn("hash", F.xxhash64("line"))
    first = places.groupBy("hash").agg(F.min(F.struct("id", "at", "key")).alias("first"))
    # Not written: the lines are shuffled by hash once, and every later use of them by hash starts from there.
    lines = places.where(F.length("line") >= min_chars).groupBy("hash").agg(F.min("line").alias("line"))
    similar_lines(lines, edits).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    # The earliest line that each line is like, itself included.
    neighbours = near.unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b")))
    earlier = neighbours.join(first, neighbours.b == first.hash).groupBy("a").agg(F.min("first").alias("other"))
    judged = first.join(earlier, first.hash == earlier.a, "left").select(
        "hash", F.least("first", F.coalesce("other", "first")).alias("first"))
    gone = places.join(judged, "hash").where(
        (F.col("key") != F.col("first.key")) | (F.col("at") != F.col("first.at"))).groupBy("key").agg(F.collect_set("at").alias("gone"))
    kept = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("gone", i))
    names = [c for c in documents.columns if c not in ("n_lines", "n_removed_lines")]
    # The columns travel in a struct, so none of their names can clash with those used here.
    rows = documents.select(F.struct("*").alias("row"), key.alias("key"), F.col(text_col).alias("text")).join(gone, "key", "left")
    new_text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return rows.select(
        *((new_text if c == text_col else F.col("row").getField(c)).alias(c) for c in names),
        F.coalesce(F.when(F.col("text").isNotNull(), F.size(F.split("text", "\n"))), F.lit(0)).alias("n_lines"),
        F.coalesce(F.when(F.col("gone").isNotNull(), F.size("gone")), F.lit(0)).alias("n_removed_lines"))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its lines, how many repeat an earlier one, and the text without those."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(documents).select("doc_id", "n_lines", "n_removed_lines", "text")
