"""Removing byte strings that occur more than once, with a run-length suffix index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from delaycast.llm.hashing import BYTE_VALUES, RunningHash, text_chunks
from delaycast.llm.repeats import covered, repeated_stretches, with_row_key

SEED_BYTES = 16
PACKED = 7  # bytes that fit, with an end mark, into one 64-bit sort key


def suffix_order(data: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Suffixes of all contents in sorted order; ``end`` is where each byte's content ends.

    Suffixes are sorted by their first bytes, then those still tied by the rank
    of what follows, over twice the length each time. A suffix that ends counts
    as smaller than its continuations, and equal suffixes of different contents
    keep the order of their contents.
    """
    n = len(data)
    at = np.arange(n)
    padded = np.r_[data.astype(np.uint64) + np.uint64(1), np.zeros(PACKED, np.uint64)]
    key = np.zeros(n, dtype=np.uint64)
    for i in range(PACKED):
        key = (key << np.uint64(9)) | np.where(at + i < end, padded[i: i + n], np.uint64(0))
    order = np.argsort(key)
    sorted_key = key[order]
    fresh = np.r_[True, sorted_key[1:] != sorted_key[:-1]]
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, at, 0))
    depth = PACKED
    while True:
        tied = np.flatnonzero(~(fresh & np.r_[fresh[1:], True]))
        if not len(tied):
            return order
        suffix = order[tied]
        following = suffix + depth
        ended = following >= end[suffix]
        # Suffixes that have ended come first, by content, then the others by rank.
        then = np.where(ended, end[suffix], rank[np.minimum(following, n - 1)] + (n + 1))
        key = rank[suffix] * (2 * n + 1) + then
        by = np.argsort(key)
        order[tied] = suffix = suffix[by]
        key = key[by]
        new = np.r_[True, key[1:] != key[:-1]]
        fresh[tied] = new
        rank[suffix] = np.maximum.accumulate(np.where(new, tied, 0))
        depth *= 2


def common_length(hashes: RunningHash, a: np.ndarray, b: np.ndarray, end: np.ndarray, least: int) -> np.ndarray:
    """Length of the common start of suffixes ``a`` and ``b``, or 0 if below ``least``."""
    result = np.zeros(len(a), dtype=np.int64)
    room = np.minimum(end[a] - a, end[b] - b)
    long = np.flatnonzero(room >= least)
    long = long[hashes.of(a[long], a[long] + least) == hashes.of(b[long], b[long] + least)]
    a, b, high = a[long], b[long], room[long]
    low = np.full(len(long), least)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes.of(a, a + middle) == hashes.of(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    result[long] = low
    return result


def long_matches(data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose next ``length`` bytes also start elsewhere in the block.

    The Burrows-Wheeler transform lists, in suffix order, the byte before each
    suffix. Inside a run of equal bytes the match with the neighbouring suffix
    is the previous position's match less one byte, so matches are compared only
    at the ends of runs and carried along the text from there. Repetitive text
    has few runs.
    """
    n = len(data)
    repeated = np.zeros(n, dtype=bool)
    if n == 0:
        return offsets, repeated
    end = np.repeat(offsets[1:], np.diff(offsets))
    order = suffix_order(data, end)
    before = data[order - 1].astype(np.int16)
    before[np.isin(order, offsets)] = -1  # nothing stands before a content's first byte
    parted = (before[1:] != before[:-1]) | (before[1:] == -1)
    hashes = RunningHash(BYTE_VALUES[data])
    upper, lower = order[:-1][parted], order[1:][parted]
    match = common_length(hashes, upper, lower, end, length)
    at = np.arange(n)
    for sampled, outer in ((lower, order[0]), (upper, order[-1])):
        known = np.full(n, -1, dtype=np.int64)
        known[sampled] = match
        known[outer] = 0
        last = np.maximum.accumulate(np.where(known >= 0, at, 0))
        repeated |= known[last] - (at - last) >= length
    return offsets, repeated


def _drop_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, spans = batch.column("id"), batch.column("spans")
        for first, end, data, offsets in text_chunks(batch.column("text")):
            gone = covered(spans.slice(first, end - first), offsets)
            starts = gone & ~np.r_[False, gone[:-1]]
            starts[offsets[:-1][offsets[:-1] < len(data)]] |= gone[offsets[:-1][offsets[:-1] < len(data)]]
            removed = np.r_[0, np.cumsum(gone)][offsets]
            left = data[~gone].tobytes()
            edges = (offsets - removed).tolist()
            yield pa.RecordBatch.from_arrays([
                ids.slice(first, end - first),
                pa.array(np.diff(offsets)),
                pa.array(np.diff(removed)),
                pa.array(np.diff(np.r_[0, np.cumsum(starts)][offsets])),
                pa.array([left[a:b] for a, b in zip(edges, edges[1:])], pa.binary()),
            ], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept``: each text's UTF-8 bytes without repeated strings.

    A string of ``length`` bytes is repeated if it also starts anywhere else, in
    the same document too; matches never cross documents. All bytes that such
    strings cover go, judged on the texts as given; ``n_spans`` counts the
    unbroken stretches removed. What is left may split a character, so it is
    returned as bytes.

    A null or empty text has no bytes. Rows equal in id and text count as
    several documents, so their strings are repeated. An empty table gives an
    empty result. Other columns are ignored.
    """
    rows = with_row_key(documents, id_col, text_col)
    spans = repeated_stretches(rows, long_matches, False, length, min(SEED_BYTES, length))
    kind = documents.schema[id_col].dataType.simpleString()
    return (
        rows.join(spans, "key", "left")
        .select("id", "text", F.coalesce("spans", F.expr("cast(array() as array<struct<`from`:int,`to`:int>>)")).alias("spans"))
        .mapInArrow(_drop_bytes, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumnRenamed("id", id_col)
    )


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its bytes, those in 200-byte strings found elsewhere, and a digest of the rest."""
    cleaned = remove_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
