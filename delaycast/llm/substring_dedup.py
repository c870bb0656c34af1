"""Removing word sequences that occur more than once, by seed and extend."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.llm.hashing import RunningHash, text_chunks, word_bounds, word_hashes
from delaycast.llm.repeats import covered, repeated_stretches, with_row_key

SEED_WORDS = 8


def extend_seeds(data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of ``length`` words on which contents with the same seed agree.

    Every stretch holds its content's seed, so it is that seed extended by some
    words to the left and the rest to the right. Each division of the words
    between the two sides is compared over all contents of a seed at once, which
    costs the same per content however many share the seed.
    """
    starts, ends, before = word_bounds(data, offsets)
    hashes = RunningHash(word_hashes(data, starts, ends))
    count = np.maximum(np.diff(before) - length + 1, 0)
    first = np.repeat(before[:-1], count)
    at = first + np.arange(len(first)) - np.repeat(np.cumsum(count) - count, count)
    same = np.stack([np.repeat(seeds, count), hashes.of(at, at + length).view(np.int64)])
    order = np.lexsort(same)
    equal = (np.diff(same[:, order]) == 0).all(axis=0)
    repeated = np.zeros(before[-1], dtype=bool)
    repeated[at[order[:-1][equal]]] = True
    repeated[at[order[1:][equal]]] = True
    return before, repeated


def _drop_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, spans = batch.column("id"), batch.column("spans")
        for first, end, data, offsets in text_chunks(batch.column("text")):
            starts, ends, before = word_bounds(data, offsets)
            gone = covered(spans.slice(first, end - first), before)
            raw = data.tobytes()
            words = [None if g else raw[a:b] for a, b, g in zip(starts.tolist(), ends.tolist(), gone.tolist())]
            kept = [b" ".join(w for w in words[a:b] if w is not None).decode() for a, b in zip(before[:-1], before[1:])]
            yield pa.RecordBatch.from_arrays([
                ids.slice(first, end - first),
                pa.array(np.diff(before)),
                pa.array(np.diff(np.r_[0, np.cumsum(gone)][before])),
                pa.array(kept),
            ], names=["id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 35) -> DataFrame:
    """``id, n_words, n_removed, kept_text``: each text without the words of repeated passages.

    A passage is ``length`` consecutive words, parted by ASCII white space; it is
    repeated if the same words also start anywhere else, in the same document
    too. All of its occurrences go, judged on the texts as given. Kept words are
    joined by single spaces.

    A null or empty text has no words. Rows equal in id and text count as
    several documents, so their passages are repeated. An empty table gives an
    empty result. Other columns are ignored.
    """
    rows = with_row_key(documents, id_col, text_col)
    spans = repeated_stretches(rows, extend_seeds, True, length, min(SEED_WORDS, length))
    kind = documents.schema[id_col].dataType.simpleString()
    return (
        rows.join(spans, "key", "left")
        .select("id", "text", F.coalesce("spans", F.expr("cast(array() as array<struct<`from`:int,`to`:int>>)")).alias("spans"))
        .mapInArrow(_drop_words, f"id {kind}, n_words long, n_removed long, kept_text string")
        .withColumnRenamed("id", id_col)
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, those in passages of 35 words found elsewhere, and a digest of the rest."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
