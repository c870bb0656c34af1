"""Finding every fixed-length stretch of text that occurs more than once.

A stretch is ``length`` consecutive units (words or bytes) of one document.
Among the short unit sequences inside it, the one with the smallest hash is its
seed; equal stretches have equal seeds, wherever they stand. Neighbouring
stretches mostly share a seed and form a run, so a corpus has far fewer runs
than stretches, and only runs whose seed occurs twice can hold a repeat.

The runs of repeated seeds are cut out of their documents, equal ones once, and
meet by seed in blocks, where a caller's index decides which of their stretches
repeat. A block holds whole seeds, so seeds with more than ``CROWDED`` runs don't
go there: their stretches are counted by hash in aggregates, wherever they
are, and those of equal parts of runs only once. Everything between is a join or an aggregate by seed or document, so no step
holds more than one block or one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.hashing import BYTE_VALUES, RunningHash, text_chunks, word_bounds, word_hashes
from delaycast.session import run_folder

BLOCK_BYTES = 1 << 19
PIECE = 1 << 16
CROWDED = 1000  # runs of one seed that still fit into a block

# Finds repeated stretches in a block: contents' bytes and offsets, seed per
# content, length -> per content boundaries and a flag per stretch start.
BlockIndex = Callable[[np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]]


def units(data: np.ndarray, offsets: np.ndarray, of_words: bool):
    """``starts, ends, unit values, units before each text`` of words or bytes."""
    if of_words:
        starts, ends, before = word_bounds(data, offsets)
        return starts, ends, word_hashes(data, starts, ends), before
    at = np.arange(len(data))
    return at, at + 1, BYTE_VALUES[data], offsets


def leftmost_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the first smallest value in each window of ``width`` values.

    Only the upper 44 bits of a value count, as the position takes the others.
    """
    low = np.uint64(PIECE * 16 - 1)
    at = np.empty(max(len(values) - width + 1, 0), dtype=np.int64)
    for first in range(0, len(at), PIECE):  # pieces that stay in the processor's cache
        best = values[first: first + PIECE + width - 1] & ~low
        best |= np.arange(len(best), dtype=np.uint64)
        span = 1
        while span < width:
            step = min(span, width - span)
            best = np.minimum(best[step:], best[:-step])
            span += step
        at[first: first + PIECE] = first + (best & low).astype(np.int64)
    return at


def stretch_starts(before: np.ndarray, length: int) -> np.ndarray:
    """Positions at which a stretch fits into its text."""
    change = np.zeros(before[-1] + 1, dtype=np.int64)
    fits = np.diff(before) >= length
    np.add.at(change, before[:-1][fits], 1)
    np.add.at(change, before[1:][fits] - length + 1, -1)
    return np.flatnonzero(np.cumsum(change)[:-1] > 0)


def _runs(batches: Iterator[pa.RecordBatch], of_words: bool, length: int, seed_length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        for first, _, data, offsets in text_chunks(batch.column(1)):
            _, _, values, before = units(data, offsets, of_words)
            fits = stretch_starts(before, length)
            if not len(fits):
                continue
            hashes = RunningHash(values)
            at = np.arange(len(values) - seed_length + 1)
            seeds = hashes.of(at, at + seed_length)
            chosen = leftmost_minimum(seeds, length - seed_length + 1)[fits]
            head = np.flatnonzero(np.r_[True, (np.diff(chosen) != 0) | (np.diff(fits) != 1)])
            start, count = fits[head], np.diff(np.r_[head, len(fits)])
            text = np.searchsorted(before, start, side="right") - 1
            yield pa.RecordBatch.from_arrays([
                pa.array(keys[first + text]),
                pa.array((start - before[text]).astype(np.int32)),
                pa.array(count.astype(np.int32)),
                pa.array(seeds[chosen[head]].view(np.int64)),
                pa.array(hashes.of(start, start + count + length - 1).view(np.int64)),
            ], names=["key", "start", "n", "seed", "content"])


def _cut(batches: Iterator[pa.RecordBatch], of_words: bool, length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of each wanted run of a document."""
    for batch in batches:
        runs = batch.column("runs")
        for first, end, data, offsets in text_chunks(batch.column("text")):
            starts, ends, _, before = units(data, offsets, of_words)
            part = runs.slice(first, end - first)
            run = part.flatten()
            text = np.repeat(np.arange(end - first), np.diff(part.offsets.to_numpy()))
            start = before[text] + run.field("start").to_numpy()
            stop = start + run.field("n").to_numpy() + length - 2
            raw = data.tobytes()
            yield pa.RecordBatch.from_arrays([
                run.field("seed"), run.field("content"), run.field("copies"),
                pa.array([raw[a:b] for a, b in zip(starts[start].tolist(), ends[stop].tolist())], pa.binary()),
            ], names=["seed", "content", "copies", "bytes"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about a quarter of ``BLOCK_BYTES``."""
    for batch in batches:
        rows = max(1, batch.num_rows * BLOCK_BYTES // (4 * max(batch.nbytes, 1)))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, regrouped into tables of about ``BLOCK_BYTES`` that hold all rows of their keys."""
    held: list[pa.RecordBatch] = []
    for piece in _pieces(batches):
        held.append(piece)
        if sum(p.nbytes for p in held) < BLOCK_BYTES or held[0][key][0] == piece[key][-1]:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _search(batches: Iterator[pa.RecordBatch], index: BlockIndex, length: int) -> Iterator[pa.RecordBatch]:
    for block in whole_groups(batches, "seed"):
        if not block.num_rows:
            continue
        size = pa.compute.binary_length(block["bytes"]).to_numpy()
        data = np.frombuffer(b"".join(block["bytes"].to_pylist()), dtype=np.uint8)
        before, repeated = index(data, np.r_[0, np.cumsum(size)], block["seed"].to_numpy(), length)
        # A content that several documents share repeats as a whole.
        repeated |= np.repeat(block["copies"].to_numpy() > 1, np.diff(before))
        on = np.zeros(len(repeated) + 2, dtype=np.int8)
        fits = stretch_starts(before, length)
        on[fits + 1] = repeated[fits]
        begin, stop = np.flatnonzero(np.diff(on) == 1), np.flatnonzero(np.diff(on) == -1)
        row = np.searchsorted(before, begin, side="right") - 1
        yield pa.RecordBatch.from_arrays([
            block["seed"].combine_chunks().take(pa.array(row)), block["content"].combine_chunks().take(pa.array(row)),
            pa.array((begin - before[row]).astype(np.int32)), pa.array((stop - before[row] + length - 1).astype(np.int32)),
        ], names=["seed", "content", "from", "to"])


def _parts(batches: Iterator[pa.RecordBatch], of_words: bool, length: int, seed_length: int) -> Iterator[pa.RecordBatch]:
    """Each content in parts of neighbouring stretches, with the hash of every stretch.

    Parts are counted from the seed, so equal stretches are in parts of the same
    number. What all stretches of such a part have in common is its core.
    """
    width = max(1, round((length - seed_length + 1) ** 0.5))  # about as many stretches in a part as parts in a content
    for batch in batches:
        wanted = batch.column("seed").to_numpy().view(np.uint64)
        for first, end, data, offsets in text_chunks(batch.column("bytes").cast(pa.large_binary()).cast(pa.large_string(), safe=False)):
            _, _, values, before = units(data, offsets, of_words)
            hashes = RunningHash(values)
            at = np.arange(len(values) - seed_length + 1)
            found = np.flatnonzero(hashes.of(at, at + seed_length) == np.repeat(wanted[first:end], np.diff(before))[at])
            # All stretches hold the seed, so it is the first one from the start of the last stretch on.
            seed = found[np.searchsorted(found, before[1:] - length)]
            start = stretch_starts(before, length)
            text = np.searchsorted(before, start, side="right") - 1
            part = (seed[text] - start) // width
            head = np.flatnonzero(np.r_[True, (np.diff(part) != 0) | (np.diff(text) != 0)])
            edges = np.r_[head, len(start)]
            text, part, begin = text[head], part[head], start[head]
            core = seed[text] - part * width
            row = pa.array(first + text)
            yield pa.RecordBatch.from_arrays([
                batch.column("seed").take(row), batch.column("content").take(row), batch.column("copies").take(row),
                pa.array((begin - before[text]).astype(np.int32)),
                pa.array(hashes.of(core, core - width + 1 + length).view(np.int64)),
                pa.array(hashes.of(begin, begin + np.diff(edges) + length - 1).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(hashes.of(start, start + length).view(np.int64))),
            ], names=["seed", "content", "copies", "start", "core", "part", "stretches"])


def _counted(contents: DataFrame, of_words: bool, length: int, seed_length: int) -> DataFrame:
    """``seed, content, from, to`` of repeated stretches, without bringing a seed's contents together.

    Most parts of a passage that many documents share are equal, and most others
    share their core with none. Only what is left is counted stretch by stretch.
    """
    parts = contents.mapInArrow(
        lambda b: _parts(b, of_words, length, seed_length),
        "seed long, content long, copies long, start int, core long, part long, stretches array<long>")
    cores = parts.groupBy("seed", "core").agg(F.sum("copies").alias("n")).where("n > 1").select("seed", "core")
    alike = parts.join(cores, ["seed", "core"], "left_semi")
    stretches = alike.groupBy("seed", "part").agg(F.sum("copies").alias("copies"), F.first("stretches").alias("stretches")).select(
        "seed", "part", "copies", F.posexplode("stretches").alias("at", "stretch"))
    repeated = stretches.groupBy("seed", "stretch").agg(F.sum("copies").alias("n")).where("n > 1").select("seed", "stretch")
    places = stretches.join(repeated, ["seed", "stretch"], "left_semi").groupBy("seed", "part").agg(F.collect_set("at").alias("places"))
    whole = alike.join(places, ["seed", "part"]).groupBy("seed", "content").agg(
        F.array_sort(F.flatten(F.collect_list(F.transform("places", lambda x: x + F.col("start"))))).alias("at"))
    # Neighbouring stretches become one span.
    edges = lambda step: F.filter("at", lambda x, i: F.coalesce(F.get("at", i + step) != x + step, F.lit(True)))
    return whole.select("seed", "content", F.explode(F.arrays_zip(edges(-1).alias("from"), edges(1).alias("to"))).alias("span")).select(
        "seed", "content", F.col("span.from").alias("from"), (F.col("span.to") + length).alias("to"))


def with_row_key(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``key, id, text``: rows equal in id and text share a key, whatever else repeats or is null."""
    return documents.select(
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"),
        F.col(id_col).alias("id"), F.col(text_col).alias("text"),
    )


def repeated_stretches(rows: DataFrame, index: BlockIndex, of_words: bool, length: int, seed_length: int) -> DataFrame:
    """``key, spans``: per document the stretches [from, to), in units, that also start elsewhere."""
    spark = rows.sparkSession
    runs = rows.select("key", "text").mapInArrow(
        lambda b: _runs(b, of_words, length, seed_length), "key long, start int, n int, seed long, content long")
    often = runs.groupBy("seed").count().where("count > 1").select("seed", (F.col("count") > CROWDED).alias("crowded"))
    folder = run_folder(spark, "repeated-runs")
    runs.join(often, "seed").write.parquet(folder)
    shared = spark.read.parquet(folder)

    distinct = shared.groupBy("seed", "content", "crowded").agg(
        F.min(F.struct("key", "start", "n")).alias("r"), F.count("*").alias("copies"))

    def contents(runs: DataFrame) -> DataFrame:
        wanted = runs.groupBy("r.key").agg(
            F.collect_list(F.struct("r.start", "r.n", "seed", "content", "copies")).alias("runs"))
        # All columns of the rows, as callers join the same rows to the spans again: so the texts are shuffled once.
        return rows.join(wanted, "key").mapInArrow(
            lambda b: _cut(b, of_words, length), "seed long, content long, copies long, bytes binary")

    found = (
        contents(distinct.where("not crowded")).repartition("seed").sortWithinPartitions("seed")
        .mapInArrow(lambda b: _search(b, index, length), "seed long, content long, `from` int, `to` int")
    ).unionByName(_counted(contents(distinct.where("crowded")), of_words, length, seed_length))
    return (
        shared.join(found, ["seed", "content"])
        .groupBy("key")
        .agg(F.collect_set(F.struct((F.col("start") + F.col("from")).alias("from"),
                                    (F.col("start") + F.col("to")).alias("to"))).alias("spans"))
    )


def covered(spans: pa.Array, before: np.ndarray) -> np.ndarray:
    """Flag per unit of a chunk: does any of its text's spans cover it?"""
    span = spans.flatten()
    text = np.repeat(np.arange(len(spans)), np.diff(spans.offsets.to_numpy()) if len(spans) else [])
    change = np.zeros(before[-1] + 1, dtype=np.int64)
    np.add.at(change, before[text] + span.field("from").to_numpy(), 1)
    np.add.at(change, before[text] + span.field("to").to_numpy(), -1)
    return np.cumsum(change)[:-1] > 0
